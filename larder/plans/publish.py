"""Writing the intermediate and star tables, and the checks declared on them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from larder.operators.quality import Rule, quality_report
from larder.plans import star
from larder.sources.tables import write_table

# The 23 checks declared on the intermediate and star tables.
DECLARED_CHECKS = [
    Rule("flatten_listings", "product_id", "not_null"),
    Rule("flatten_listings", "ean", "not_null"),
    Rule("flatten_listings", "product_id", "unique"),
    Rule("flatten_registry", "ean", "not_null"),
    Rule("merge_products", "product_id", "not_null"),
    Rule("merge_products", "ean", "not_null"),
    Rule("merge_products", "product_id", "unique"),
    Rule("dim_category", "category_id", "not_null"),
    Rule("dim_category", "category_id", "unique"),
    Rule("dim_vendor", "vendor_id", "not_null"),
    Rule("dim_vendor", "vendor_id", "unique"),
    Rule("dim_price", "price_id", "not_null"),
    Rule("dim_price", "price_id", "unique"),
    Rule("fact_product", "product_id", "not_null"),
    Rule("fact_product", "ean", "not_null"),
    Rule("fact_product", "category_id", "not_null"),
    Rule("fact_product", "vendor_id", "not_null"),
    Rule("fact_product", "price_id", "not_null"),
    Rule("fact_product", "product_id", "unique"),
    Rule("fact_product", "category_id", "relationships", "dim_category", "category_id"),
    Rule("fact_product", "vendor_id", "relationships", "dim_vendor", "vendor_id"),
    Rule("fact_product", "price_id", "relationships", "dim_price", "price_id"),
    Rule("fact_product", "store_code", "relationships", "dim_store", "store_code"),
]


def publish(df: DataFrame, out_root: str, name: str) -> DataFrame:
    """Write ``df`` as ``<out_root>/<name>``, replacing it, and read it back.

    Reading the written table back cuts the lineage: later steps start from
    stored files, so a lost executor never recomputes the upstream plan.
    """
    path = f"{out_root.rstrip('/')}/{name}"
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def build_intermediate(raw_listings: DataFrame, raw_registry: DataFrame, out_root: str,
                       **merge_options) -> dict[str, DataFrame]:
    """Write the flattened listings and registry, then the merged table."""
    tables = {
        "flatten_listings": publish(star.flatten_listings(raw_listings), out_root, "flatten_listings"),
        "flatten_registry": publish(star.flatten_registry(raw_registry), out_root, "flatten_registry"),
    }
    merged = star.merge_products(tables["flatten_listings"], tables["flatten_registry"],
                                 **merge_options)
    tables["merge_products"] = publish(merged, out_root, "merge_products")
    return tables


def build_star(merged: DataFrame, out_root: str, *, min_products: int = 2,
               unknown_member: bool = False, one_per_code: bool = False) -> dict[str, DataFrame]:
    """Write the four dimensions and the fact from the stored merged table."""
    out = {
        "dim_category": publish(star.dim_category(merged, min_products), out_root, "dim_category"),
        "dim_vendor": publish(star.dim_vendor(merged, unknown_member), out_root, "dim_vendor"),
        "dim_price": publish(star.dim_price(merged), out_root, "dim_price"),
        "dim_store": publish(star.dim_store(merged, one_per_code), out_root, "dim_store"),
    }
    out["fact_product"] = publish(star.fact_product(merged, out["dim_store"]), out_root,
                                  "fact_product")
    return out


def rebuild_star(raw_listings: DataFrame, raw_registry: DataFrame, out_root: str,
                 **options) -> tuple[dict[str, DataFrame], DataFrame]:
    """Rebuild every intermediate and star table, then check them.

    The merged table is written before any dimension, so all of them read the
    same stored rows.  Returns the published tables and the quality report;
    the tables stay published whatever the report says.
    """
    merge_keys = {"empty_is_missing", "null_category_as_empty", "whole_word"}
    merge_options = {k: v for k, v in options.items() if k in merge_keys}
    star_options = {k: v for k, v in options.items() if k not in merge_keys}
    tables = build_intermediate(raw_listings, raw_registry, out_root, **merge_options)
    tables.update(build_star(tables["merge_products"], out_root, **star_options))
    report = quality_report(tables, DECLARED_CHECKS)
    return tables, report


class QualityCheckFailed(RuntimeError):
    """Raised after publishing when at least one declared check fails."""


def enforce(report: DataFrame) -> None:
    """Fail the run if any check failed (the tables stay published)."""
    failed = report.filter("failures > 0").select("table_name", "column_name", "rule").collect()
    if failed:
        names = ", ".join(f"{r.table_name}.{r.column_name} {r.rule}" for r in failed)
        raise QualityCheckFailed(f"{len(failed)} data checks failed: {names}")
