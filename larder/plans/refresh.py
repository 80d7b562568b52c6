"""End-to-end runs: the weekly incremental refresh and the first full load.

Both extract from stored feed responses, look barcodes up in the registry
snapshot, land what they fetched as dated NDJSON objects, append those objects
to the raw tables, rebuild the star from the raw tables and check it.  Every
fetched batch is landed before it is reused, so a recomputation never repeats
an extraction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from larder import schemas
from larder.operators import relational as rel
from larder.plans import jobs, publish
from larder.sources import feeds, landing

LISTING_TABLE = "kassal_product_data"
REGISTRY_TABLE = "vda_product_data"
STORE_TABLE = "kassal_store_data"


def keyed_lookup(keys: DataFrame, registry: DataFrame, key: str = "gtin",
                 key_name: str = "gtin_key") -> DataFrame:
    """Every registry row whose barcode, read as an integer, equals a lookup key.

    Keys are distinct, so no registry row is repeated by the join; repeated
    registry rows stay, and keys with no record simply give no rows.
    """
    from larder.functions.text import integer_key
    return registry.withColumn(key_name, integer_key(key)).join(keys, key_name, "inner")


def lookup_misses(keys: DataFrame, registry: DataFrame, key: str = "gtin",
                  key_name: str = "gtin_key") -> DataFrame:
    """Lookup keys that found no registry record."""
    from larder.functions.text import integer_key
    found = registry.select(integer_key(key).alias(key_name)).dropna()
    return keys.join(found, key_name, "left_anti")


def _land_records(records: DataFrame, root: str, table: str, stamp: str) -> str:
    """Land feed records (VARIANT ``rec``) as NDJSON text, exactly as received."""
    path = f"{root.rstrip('/')}/{table}_{stamp}.ndjson"
    records.select(F.to_json("rec").alias("value")).write.mode("overwrite").text(path)
    return path


def _land_rows(rows: DataFrame, root: str, table: str, stamp: str) -> str:
    path = f"{root.rstrip('/')}/{table}_{stamp}.ndjson"
    landing.write_ndjson(rows, path)
    return path


def _feed_records(pages: DataFrame) -> DataFrame:
    """Every record of every included page as a VARIANT, with its created_at text."""
    parsed = feeds.parse_pages(pages)
    data = F.try_variant_get(F.col("envelope"), "$.data", "array<variant>")
    recs = feeds.included_pages(parsed).select("scan_id", "page",
                                               F.posexplode(data).alias("pos", "rec"))
    return recs.withColumn("created_at_text",
                           F.try_variant_get("rec", "$.created_at", "string"))


def raw_table(spark: SparkSession, raw_root: str, kind: str, existing: DataFrame | None = None) -> DataFrame:
    """A raw table: rows that exist elsewhere, and those that runs loaded below ``raw_root``."""
    rows, columns = existing, StructType([*schemas.schema(kind), StructField("batch_date", DateType())])
    try:
        loads = spark.read.schema(columns).parquet(f"{raw_root}/{schemas.RAW_TABLES[kind]}")
        rows = loads if rows is None else rows.unionByName(loads, allowMissingColumns=True)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    if rows is None:
        rows = spark.createDataFrame([], columns)
    return rows


def _load_and_rebuild(spark: SparkSession, job: str, landing_root: str, batch_date: str, raw_root: str, out_root: str,
                      raw_listings: DataFrame | None = None, raw_registry: DataFrame | None = None) -> dict[str, DataFrame]:
    stamp = jobs.stamp_of(batch_date)
    lines = landing.read_landed_batch(spark, landing_root, stamp)
    # A run keeps its rows in a part of its own, so a retry replaces these and nothing else.
    loaded = jobs.reload_batch(lines, batch_date, raw_root, replace=True, load=f"{job}-{stamp}")
    tables, report = publish.rebuild_star(raw_table(spark, raw_root, "listings", raw_listings),
                                          raw_table(spark, raw_root, "registry", raw_registry), out_root)
    rejected = loaded["report"].where("files_rejected > 0").select(
        "table_name", F.lit(None).cast("string").alias("column_name"), F.lit("landed objects load").alias("rule"),
        F.col("files_rejected").alias("failures"))
    return {"report": report.unionByName(rejected), "loads": loaded["report"], "rejected": loaded["rejected"], **tables}


def _look_up(spark: SparkSession, landing_root: str, stamp: str, registry: DataFrame) -> DataFrame:
    """Land the registry records of the landed listings' barcodes; returns keys without a record."""
    landed = landing.read_landed(spark, f"{landing_root}/{LISTING_TABLE}_{stamp}.ndjson")
    keys = rel.distinct_keys(landed.select(
        F.try_variant_get(F.try_parse_json("value"), "$.ean", "string").alias("ean")), "ean")
    _land_rows(keyed_lookup(keys, registry).drop("gtin_key", "batch_date"), landing_root, REGISTRY_TABLE, stamp)
    return lookup_misses(keys, registry)


def incremental_refresh(spark: SparkSession, product_pages: DataFrame, registry: DataFrame,
                        raw_listings: DataFrame | None, raw_registry: DataFrame | None,
                        root: str, run_ts: dt.datetime, days: int = 5) -> dict[str, DataFrame]:
    """The weekly run.

    Extracts the listings created since the cutoff (run date minus ``days``) from the
    newest-first product scans, looks their barcodes up, lands both batches as
    ``<table>_<cutoff>.ndjson``, loads them under the cutoff date, rebuilds the star and
    checks it.  ``raw_listings`` and ``raw_registry`` are tables that exist already; they are
    read where they are, never copied or changed.  New rows go to ``<root>/raw``, where a
    retried run replaces only its own.  A week without new listings still rebuilds and
    checks the star.

    Returns the published tables, ``loads``, ``rejected`` (landed objects with a bad line),
    ``misses`` (lookup keys without a record) and ``report``: the declared checks, and a
    failure for each table with rejected objects, so that ``publish.enforce`` stops the run.
    """
    cutoff = jobs.cutoff_of(run_ts, days)
    stamp, batch_date = cutoff.strftime("%Y%m%d"), cutoff.isoformat()
    landing_root = f"{root}/landing"
    recent = feeds.incremental_scan(_feed_records(product_pages), cutoff=cutoff)
    misses = spark.createDataFrame([], "gtin_key bigint")
    if not recent.isEmpty():
        _land_records(recent, landing_root, LISTING_TABLE, stamp)
        misses = _look_up(spark, landing_root, stamp, registry)
    return {"misses": misses, **_load_and_rebuild(spark, "weekly", landing_root, batch_date, f"{root}/raw", f"{root}/star",
                                                 raw_listings, raw_registry)}


def initial_load(spark: SparkSession, product_pages: DataFrame, store_pages: DataFrame,
                 chains: DataFrame, registry: DataFrame, root: str,
                 run_ts: dt.datetime) -> dict[str, DataFrame]:
    """The first full load: every listing and store from the feeds, their registry
    records, landed with dated names, appended to empty raw tables, star built
    and checked."""
    stamp, batch_date = run_ts.strftime("%Y%m%d"), run_ts.date().isoformat()
    landing_root, raw_root = f"{root}/landing", f"{root}/raw"
    _land_records(_feed_records(product_pages), landing_root, LISTING_TABLE, stamp)
    # Pages that name no chain belong to no other scan, so they stay.
    chain_codes = F.broadcast(chains.select(F.col("code").alias("known_chain")).distinct())
    stores = store_pages.join(chain_codes, F.col("chain").isNull() | (F.col("chain") == F.col("known_chain")), "left_semi")
    _land_records(_feed_records(stores), landing_root, STORE_TABLE, stamp)
    misses = _look_up(spark, landing_root, stamp, registry)
    return {"misses": misses, **_load_and_rebuild(spark, "first", landing_root, batch_date, raw_root, f"{root}/star")}


def registry_refresh(spark: SparkSession, raw_listings: DataFrame, registry: DataFrame, root: str) -> dict[str, DataFrame]:
    """Look up every listing batch in the registry, land the records and load them back.

    One join serves all batches.  The records that a batch finds land together as
    ``<root>/landing/vda_product_data_<yyyyMMdd>.ndjson`` and are loaded from there, under
    the strict rules, into ``<root>/raw/raw_registry`` with the batch's date; running it
    again replaces those parts.  A batch that finds nothing lands nothing.

    Returns ``lookups`` (``batch_date``, ``gtin_key`` and ``records`` found, 0 included),
    ``status`` of each landed object, and ``loaded``, the rows appended.
    """
    from larder.functions.text import integer_key
    keys = raw_listings.select("batch_date", integer_key("ean").alias("gtin_key")).dropna().distinct()
    found_path, landing_root, raw_root = f"{root}/found", f"{root}/landing", f"{root}/raw"
    (keyed_lookup(keys, registry.drop("batch_date")).withColumn("found_by", F.col("batch_date"))
     .write.mode("overwrite").partitionBy("found_by").parquet(found_path))
    found = spark.read.parquet(found_path)
    for date, in found.select("found_by").distinct().orderBy("found_by").collect():
        records = found.where(F.col("found_by") == F.lit(date)).drop("found_by", "batch_date", "gtin_key")
        _land_rows(records, landing_root, REGISTRY_TABLE, date.strftime("%Y%m%d"))
    lines = landing.read_lines(landing.read_landed_batch(spark, landing_root, "*"))
    status = landing.check_objects(lines, ["registry"]).checkpoint()
    stamp = F.regexp_extract("path", r"_([0-9]{8})\.ndjson/", 1)
    loaded = landing.accepted_records(lines, status, "registry", keep=("path",)).withColumn("batch_date", F.to_date(stamp, "yyyyMMdd"))
    landing.append_raw(loaded.drop("path"), f"{raw_root}/{schemas.RAW_TABLES['registry']}", replace=True)
    counts = found.groupBy("batch_date", "gtin_key").agg(F.count(F.lit(1)).alias("records"))
    lookups = keys.join(counts, ["batch_date", "gtin_key"], "left").fillna(0, ["records"])
    return {"lookups": lookups, "status": status, "loaded": raw_table(spark, raw_root, "registry")}
