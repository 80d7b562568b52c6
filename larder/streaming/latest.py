"""The latest listing per barcode, maintained from a stream of raw listing rows.

There is no watermark: a barcode may be updated after any delay, so its state
is kept for good.  The state is one row per barcode, spread over the state
store's partitions by key, and each micro-batch combines its own rows per
barcode before touching state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.operators import relational as rel
from larder.plans import star

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Columns the maintained table carries.
LATEST_COLUMNS = ["ean", "product_id", "updated_at", "product_name", "vendor_name",
                  "current_price", "allergens"]


def _rank_key() -> F.Column:
    """Orders candidates: a known time beats NULL, later beats earlier, then the larger id."""
    return F.struct(F.col("updated_at").isNotNull().alias("has_ts"), F.col("updated_at").alias("ts"),
                    F.col("id").isNotNull().alias("has_id"), F.col("id").alias("id"))


def latest_state(rows: DataFrame) -> DataFrame:
    """Streaming aggregate: per valid barcode, the winning row so far."""
    valid = rel.filter_valid_key(rows, "ean")
    payload = F.struct(F.col("id").alias("product_id"), "updated_at",
                       F.col("name").alias("product_name"), F.col("vendor").alias("vendor_name"),
                       "current_price", star.listing_allergens().alias("allergens"))
    best = valid.groupBy("ean").agg(F.max_by(payload, _rank_key()).alias("best"))
    return best.select("ean", *[F.col(f"best.{c}").alias(c) for c in LATEST_COLUMNS[1:]])


def run_latest_stream(spark: SparkSession, source_path: str, schema: StructType,
                      checkpoint: str, out_path: str, max_files: int | None = None,
                      glob: str | None = None) -> None:
    """Maintain the latest listing per barcode from raw listing files as they arrive.

    Each micro-batch emits the barcodes whose winner changed (update mode) and
    writes them under ``batch_id=<n>``, replacing any earlier attempt of the
    same batch; the state and source offsets live in ``checkpoint``.  The
    source is a folder of Parquet files (optionally narrowed by ``glob``);
    files added later are picked up by the next run.
    """
    # Barcode state grows with the catalogue and is never expired, so keep it
    # in RocksDB rather than on the JVM heap (a restart reuses the provider the
    # checkpoint was created with).
    key = "spark.sql.streaming.stateStore.providerClass"
    if "RocksDB" not in (spark.conf.get(key, "") or ""):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    rows = reader.parquet(source_path)
    query = (latest_state(rows).writeStream.outputMode("update")
             .foreachBatch(lambda df, bid: df.write.mode("overwrite")
                           .parquet(f"{out_path}/batch_id={bid}"))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_latest(spark: SparkSession, out_path: str) -> DataFrame:
    """The current table: each barcode's row from the last batch that changed it."""
    updates = spark.read.parquet(out_path)
    w = Window.partitionBy("ean").orderBy(F.col("batch_id").desc())
    return (updates.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select(*LATEST_COLUMNS))
