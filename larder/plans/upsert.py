"""Keep a table of the latest listing per barcode by upserting weekly batches.

The table is stored as what each batch contributed: its own winner per barcode.
Reading it picks the winner among those.  So an upsert costs as much as its
batch, never as much as the table, and a repeated batch changes no result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import relational as rel
from larder.plans import star


def upsert_batch(batch: DataFrame, table_root: str) -> None:
    """Merge the rows of one ``batch_date`` into the table at ``table_root``.

    A batch row replaces the stored row only if it wins under the same rule as a full
    rebuild (newest ``updated_at``, NULL last, then the larger id), so late losers change
    nothing, whatever the order of the batches.  The batch's part of the table is replaced,
    so running a batch again leaves the stored rows as they were.
    """
    winners = rel.latest_per_key(star.listing_rows(rel.filter_valid_key(batch, "ean"), keep=("batch_date",)),
                                 ["batch_date", "ean"], star.flattened_order())
    (winners.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_date").parquet(table_root))


def upsert_batches(spark: SparkSession, raw: DataFrame, table_root: str) -> DataFrame:
    """Upsert every ``batch_date`` of raw rows in ascending order, and return the table."""
    for date, in raw.select("batch_date").distinct().orderBy("batch_date").collect():
        upsert_batch(raw.where(F.col("batch_date").eqNullSafe(F.lit(date))), table_root)
    return current_listings(spark, table_root)


def current_listings(spark: SparkSession, table_root: str) -> DataFrame:
    """The latest listing per barcode over all batches upserted so far."""
    return rel.latest_per_key(spark.read.parquet(table_root).drop("batch_date"), ["ean"], star.flattened_order())


def compact(spark: SparkSession, table_root: str, new_root: str) -> DataFrame:
    """Store the current table alone in ``new_root``, a new folder to go on with."""
    current = rel.latest_per_key(spark.read.parquet(table_root), ["ean"], star.flattened_order())
    current.write.partitionBy("batch_date").parquet(new_root)
    return current_listings(spark, new_root)
