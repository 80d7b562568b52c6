"""Helpers that the corpus operators share: stored intermediate tables and text buffers."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import new_work_dir

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1000


def stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and return it as read from there."""
    path = f"{new_work_dir(spark, label)}/table.parquet"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """Hint a broadcast for a stored table of ids if it has at most ``rows`` rows.

    A larger one is joined by shuffling, as Spark plans it.
    """
    return F.broadcast(df) if df.count() <= rows else df


def with_group_columns(rows: DataFrame, groups: DataFrame, key: str, copies: str = "copies") -> DataFrame:
    """Give every row the columns of its group of equal ``key`` values.

    ``groups`` is a stored table with one row per key and its number of ``copies``.  Groups
    that hold over a thousandth of all rows, at most a thousand, are broadcast, so none of
    them gathers in one task; the others are joined by shuffling.
    """
    limit = (groups.agg(F.sum(copies)).first()[0] or 0) // 1000
    large = F.broadcast(groups.where(F.col(copies) > limit).drop(copies))
    small = groups.where(F.col(copies) <= limit).drop(copies)
    return rows.join(large, key).unionByName(rows.join(large.select(key), key, "left_anti").join(small, key))


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One table of a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, all others take the letters from U+0100 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    moved = [x for x in range(256) if x not in printable]
    return {chr(x): x for x in printable} | {chr(256 + k): x for k, x in enumerate(moved)}


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def release_memory() -> None:
    """Give freed memory back to the machine.

    Python workers serve task after task, and allocators keep what was freed, so without
    this a worker holds the most that any of its tasks ever took.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES, most_rows: int = SLICE_ROWS) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut record batches into slices of about ``limit`` text bytes and at most ``most_rows`` rows.

    Yields each slice with its texts as one byte buffer and the offsets of the
    rows in it (one more than rows).  NULL texts are empty.  A text longer than
    the limit makes a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "").cast(pa.large_binary())
        _, offset_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
            last = min(max(last, first + 1), first + most_rows, len(texts))
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last
    release_memory()
