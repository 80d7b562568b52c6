"""Named Parquet tables under a root folder, and the materialize step."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write a Parquet table; ``overwrite`` replaces what was there."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, root: str, name: str) -> DataFrame:
    """Replace the table ``name`` with the result of ``df``; later steps read it by name.

    Each result is written to a new folder below ``<root>/<name>``; only then is
    the name pointed there.  So the plan may read the table it replaces, and a
    failed write leaves the old version in place.  Old folders stay for readers
    that still use them.
    """
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/{name}/version={uuid.uuid4().hex}"
    df.write.parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)
