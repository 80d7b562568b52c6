"""Vendors that are one company under several names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.keys import hash_key
from larder.functions.text import normalize_vendor
from larder.session import new_work_dir
from larder.sources.tables import write_table


def _stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = new_work_dir(spark, label)
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def linked_companies(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``vendor_id`` and ``company_id``, the smallest vendor reachable over shared ``gln`` values.

    Every step hands the smallest company of each location number to all its vendors, then
    jumps to the company of that company, so long chains of vendors shrink quickly.  Steps
    are stored, so a lost executor never repeats earlier ones.
    """
    found = _stored(spark, links.select("vendor_id", F.col("vendor_id").alias("company_id")).distinct(), "companies")
    while True:
        least = links.join(found, "vendor_id").groupBy("gln").agg(F.min("company_id").alias("least"))
        nearest = links.join(least, "gln").groupBy("vendor_id").agg(F.min("least").alias("least"))
        further = found.select(F.col("vendor_id").alias("least"), F.col("company_id").alias("further"))
        step = nearest.join(further, "least").join(found, "vendor_id").select(
            "vendor_id", F.col("further").alias("company_id"), (F.col("further") != F.col("company_id")).alias("moved"))
        step = _stored(spark, step, "companies")
        found = step.drop("moved")
        if step.where("moved").isEmpty():
            return found


def vendor_companies(spark: SparkSession, raw_listings: DataFrame, raw_registry: DataFrame) -> DataFrame:
    """Each cleaned vendor name with its company: the vendors linked by shared location numbers.

    Names come from all loads of both sources and are cleaned as in the merged table, so
    ``vendor_id`` fits the vendor dimension.  A vendor without a location number stands alone.
    """
    names = (raw_registry.select(F.col("firmaNavn").alias("name"), "gln")
             .unionByName(raw_listings.select(F.col("vendor").alias("name"), F.lit(None).cast("long").alias("gln"))).distinct()
             .select(normalize_vendor("name").alias("vendor_name"), "gln").where("vendor_name != ''").distinct())
    names = _stored(spark, names.select(hash_key("vendor_name").alias("vendor_id"), "vendor_name", "gln"), "vendor-names")
    links = names.where("gln is not null").select("vendor_id", "gln")
    companies = linked_companies(spark, links)
    numbers = (links.join(companies, "vendor_id").select("company_id", "gln").distinct()
               .groupBy("company_id").agg(F.array_sort(F.collect_list("gln")).alias("company_glns")))
    return (names.select("vendor_id", "vendor_name").distinct().join(companies, "vendor_id", "left").join(numbers, "company_id", "left")
            .select("vendor_id", "vendor_name", F.coalesce("company_id", "vendor_id").alias("company_id"),
                    F.coalesce("company_glns", F.array().cast("array<bigint>")).alias("company_glns")))
