"""Loading jobs: reload a landed batch, bulk-load one object, land a batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from larder import schemas
from larder.sources import landing


def stamp_of(batch_date: str) -> str:
    """``2024-02-07`` -> ``20240207``."""
    return batch_date.replace("-", "")


def cutoff_of(run_ts: dt.datetime, days: int) -> dt.date:
    """The extraction cutoff of a run: its UTC date minus the look-back."""
    if run_ts.tzinfo is not None:
        run_ts = run_ts.astimezone(dt.timezone.utc)
    return run_ts.date() - dt.timedelta(days=days)


def reload_batch(lines: DataFrame, batch_date: str, raw_root: str, prefix: str = "",
                 replace: bool = False, load: str | None = None) -> dict[str, DataFrame]:
    """Load one date's landed objects into the raw tables.

    Objects named ``*_<yyyyMMdd>.ndjson`` (or part files in such a directory)
    are routed by name; unrouted ones are reported, not loaded.  Each routed
    object loads whole or not at all.  Accepted rows are appended to
    ``<raw_root>/raw_listings`` etc. under the batch date (``replace=True``
    overwrites that date's partition instead).  With ``load``, the rows go to a
    part of each table of that name, and ``replace`` touches nothing outside it.

    Returns ``report`` (per routed table: files loaded and rejected, rows
    loaded), ``status`` (per object), ``rejected`` and ``unrouted``.
    """
    stamp = stamp_of(batch_date)
    selected = landing.discover_batch(landing.objects(lines), prefix, stamp, separator="_")
    routes = landing.route_files(selected)
    routed = routes.filter(F.col("schema").isNotNull())
    # Selection is a predicate on each line's own path: no line is shuffled.
    # The batch's lines feed the check and three appends, so they are
    # checkpointed once instead of being read and numbered four times.
    good = landing.read_lines(lines).filter(F.col("path").startswith(prefix)
                                            & landing.selected_for(stamp, "_")).checkpoint()
    # One row per object: checkpointed so the appends and the report reuse it.
    status = landing.check_objects(good).checkpoint()
    for kind in schemas.SCHEMAS_ORDER:
        rows = landing.accepted_records(good, status, kind, keep=())
        table = f"{raw_root.rstrip('/')}/{schemas.RAW_TABLES[kind]}"
        landing.append_raw(rows, f"{table}/load={load}" if load else table, batch_date,
                           replace=replace)
    per_object = routed.select("path", "table_name").join(status, "path", "left")
    report = per_object.groupBy("table_name").agg(
        F.count_if(F.col("status") == "loaded").alias("files_loaded"),
        F.count_if(F.col("status") == "rejected").alias("files_rejected"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_loaded"))
    report = report.select("table_name", F.lit(batch_date).cast("date").alias("batch_date"),
                           F.col("files_loaded").cast("bigint"), F.col("files_rejected").cast("bigint"),
                           F.col("rows_loaded").cast("bigint"))
    return {"report": report, "status": status,
            "rejected": status.filter(F.col("status") == "rejected"),
            "unrouted": routes.filter(F.col("schema").isNull())}


def bulk_load(lines: DataFrame, path: str, kind: str, table_path: str,
              batch_date: str | None = None) -> tuple[str, int]:
    """Load one whole object with the fixed schema, or nothing if any line is bad.

    The object is checked in full first; rows are appended only when every
    non-blank line fits, so a bad record never leaves a partial load.
    Returns the status ('loaded' or 'failed') and the rows loaded.
    """
    obj = landing.read_lines(lines.filter(F.col("path") == path)) if path.endswith(".ndjson") \
        else lines.filter((F.col("path") == path) & (F.col("value") != ""))
    checked = obj.withColumn("_v", F.try_parse_json("value")).select(
        landing.line_problem("_v", kind).alias("problem"))
    counts = checked.agg(F.count(F.lit(1)).alias("n"),
                         F.count_if(F.col("problem").isNotNull()).alias("bad")).first()
    if counts["bad"] > 0:
        return "failed", 0
    rows = obj.select(*landing.typed_record(F.try_parse_json("value"), kind))
    landing.append_raw(rows, table_path, batch_date)
    return "loaded", int(counts["n"])


def bulk_load_file(spark, path: str, kind: str, table_path: str,
                   batch_date: str | None = None) -> tuple[str, int]:
    """Load one large landed object straight from its path, whole or not at all.

    The file is read in parallel splits; every non-blank line is checked
    against the schema of ``kind`` first, and rows are appended only if all
    fit.  The number of rows written is observed during the write itself.
    """
    lines = spark.read.text(path).filter(F.col("value") != "")
    parsed = lines.withColumn("_v", F.try_parse_json("value"))
    bad = parsed.filter(landing.line_problem("_v", kind).isNotNull()).limit(1).count()
    if bad:
        return "failed", 0
    obs = Observation("bulk_load")
    rows = parsed.select(*landing.typed_record(F.col("_v"), kind))
    landing.append_raw(rows.observe(obs, F.count(F.lit(1)).alias("rows")), table_path, batch_date)
    return "loaded", int(obs.get["rows"])


def land_batch(batch: DataFrame, root: str, table: str, run_ts: dt.datetime, days: int = 5,
               skip_empty: bool = True) -> tuple[str, str, int]:
    """Publish a batch as ``<root>/<table>_<yyyyMMdd>.ndjson``.

    The stamp is the cutoff's date (run date minus ``days``), not the run's.
    An empty batch writes nothing.  Returns (path, stamp, records written);
    the count is observed while writing, with no second pass over the data.
    """
    stamp = cutoff_of(run_ts, days).strftime("%Y%m%d")
    path = f"{root.rstrip('/')}/{table}_{stamp}.ndjson"
    if skip_empty and batch.isEmpty():
        return path, stamp, 0
    obs = Observation("landed")
    landing.write_ndjson(batch.observe(obs, F.count(F.lit(1)).alias("records")), path)
    return path, stamp, int(obs.get["records"])
