"""What the chains sell and what they ask for it: category levels and price levels."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators import relational as rel
from larder.plans import star


def category_rollup(raw_listings: DataFrame) -> DataFrame:
    """Products and median price at every level of the category hierarchy.

    A product (the latest listing of a barcode) counts in each beginning of its category
    path, from the empty one to the whole.  Equal prices of a path are counted before the
    median is taken, so the path that holds every product gathers prices, not products.
    """
    by_depth = F.array_sort(F.transform("category", lambda item, place: F.struct(
        item["depth"].isNull().alias("unknown"), item["depth"].alias("depth"), place.alias("place"), item["name"].alias("name"))))
    path = F.coalesce(F.transform(by_depth, lambda item: item["name"]), F.array().cast("array<string>"))
    price = F.when(~F.isnan("current_price"), F.col("current_price"))
    rows = rel.filter_valid_key(raw_listings, "ean").select("ean", "updated_at", "id", price.alias("price"), path.alias("path"))
    products = rel.latest_per_key(rows, ["ean"], [*star.listing_order(), F.col("price").asc_nulls_last(), F.col("path").asc()])
    beginnings = F.transform(F.sequence(F.lit(0), F.size("path")), lambda level: F.slice("path", F.lit(1), level))
    counted = products.select("price", F.explode(beginnings).alias("category_path")).groupBy("category_path", "price").agg(F.count("*").alias("n"))
    return counted.groupBy("category_path").agg(F.sum("n").alias("products"), F.expr("percentile(price, 0.5, n)").alias("median_price")).select(
        "category_path", F.size("category_path").alias("level"), "products", "median_price")


def _least_squares(chains: list[str], shared: dict[tuple[str, str], float], surplus: dict[str, float]) -> list[tuple[float, str]]:
    """Level and group code per chain, from the normal equations left when barcodes are eliminated."""
    weights = np.array([[shared.get((a, b), 0.0) for b in chains] for a in chains])
    # The shortest solution averages 0 in every group of connected chains.
    levels = np.linalg.pinv(np.diag(weights.sum(axis=1)) - weights, hermitian=True) @ np.array([surplus[a] for a in chains])
    group = np.arange(len(chains))
    for _ in chains:
        group = np.where(weights > 0, group[None, :], len(chains)).min(axis=1)
    return [(float(np.exp(level)), chains[k]) for level, k in zip(levels, group, strict=True)]


def chain_price_level(raw_listings: DataFrame) -> DataFrame:
    """How dear each retail chain is, compared only through products that chains share.

    Fits the logarithm of every offer as a level of its barcode plus a level of its chain, by
    least squares.  Barcodes offered by the same chains are summed up first, and what leaves
    the cluster is one number per pair of chains.
    """
    offers = star.chain_offers(raw_listings).where("price > 0 and price < double('infinity')")
    baskets = (offers.groupBy("ean").agg(F.array_sort(F.collect_list(F.struct("code", F.ln("price").alias("level")))).alias("offers"))
               .where(F.size("offers") > 1))
    mean = F.aggregate("offers", F.lit(0.0), lambda total, x: total + x["level"]) / F.size("offers")
    baskets = baskets.select("offers", F.col("offers.code").alias("codes"), mean.alias("mean"))
    surplus = (baskets.select("mean", F.inline("offers")).groupBy("code")
               .agg(F.count("*").alias("products"), F.sum(F.col("level") - F.col("mean")).alias("surplus")).collect())
    sets = baskets.groupBy("codes").agg((F.count("*") / F.size("codes")).alias("weight"))
    shared = (sets.select("codes", "weight", F.explode("codes").alias("a")).select("a", "weight", F.explode("codes").alias("b"))
              .groupBy("a", "b").agg(F.sum("weight").alias("weight")).collect())
    chains = sorted(x.code for x in surplus)
    fitted = _least_squares(chains, {(x.a, x.b): x.weight for x in shared}, {x.code: x.surplus for x in surplus}) if chains else []
    products = {x.code: x.products for x in surplus}
    return raw_listings.sparkSession.createDataFrame(
        [(code, level, products[code], group) for code, (level, group) in zip(chains, fitted, strict=True)],
        "store_code string, price_level double, products long, group_code string")
