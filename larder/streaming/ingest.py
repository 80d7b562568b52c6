"""Load landed listing objects as a file stream, each object exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources import landing


def load_batch(batch: DataFrame, batch_id: int, table_path: str, rejects_path: str,
               kind: str = "listings") -> None:
    """Strictly load one micro-batch of landed lines into the raw table.

    The file source hands every object to exactly one micro-batch, whole, so
    a bad line can reject its object here.  Both outputs are written under
    ``batch_id=<n>`` with overwrite: a batch replayed after a failure
    replaces its own earlier attempt instead of appending twice.
    """
    lines = landing.number_lines(batch)
    good = landing.read_lines(lines).where(landing.route_kind() == kind)
    status = landing.check_objects(good, [kind]).checkpoint()
    rows = landing.accepted_records(good, status, kind)
    rows.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")
    (status.filter(F.col("status") == "rejected")
     .write.mode("overwrite").parquet(f"{rejects_path}/batch_id={batch_id}"))


def stream_ingest(spark: SparkSession, landing_root: str, checkpoint: str, table_path: str,
                  rejects_path: str, kind: str = "listings", max_files: int | None = None,
                  max_bytes: int | None = None) -> None:
    """Run the landing stream until every landed object has been loaded once.

    The file source records the objects it has handed out in ``checkpoint``;
    a restart resumes after them, so nothing is lost or loaded twice.  The
    trigger processes what has landed and stops, which suits a scheduled run.

    ``max_bytes`` limits a micro-batch by the size of its objects (one larger object is a
    batch of its own), so a landing of many small objects takes few batches;
    ``max_files`` limits it by their number.
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    source = reader.load(landing_root).select(
        "value", F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"))
    query = (source.writeStream
             .foreachBatch(lambda df, bid: load_batch(df, bid, table_path, rejects_path, kind))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows appended by the stream so far, without the batch id."""
    return spark.read.parquet(table_path).drop("batch_id")
