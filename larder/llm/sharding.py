"""Cutting a corpus into shards of nearly equal size without splitting equal texts.

Groups of equal texts stand in the order of their hash.  A shard is a stretch of that
order, and the shards minimise the largest size: a binary search finds the smallest
capacity for which taking as many groups as fit, shard after shard, places all of them.
The search reads sums over stretches of the order and looks into a stretch only where a
cut may fall, so the driver sees a few thousand numbers however many groups there are.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.frames import stored, table

SHARDS = 8
#: A stretch of the hash order is cut into this many parts when it is looked into.
PARTS_BITS = 10
HASH_BITS = 60


def text_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32`` and the group hash of each row.

    A NULL text counts as empty: size 1, checksum 0, grouped with empty texts.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - HASH_BITS).alias("place"))


def _cuts(sizes: list[int], capacity: int, shards: int, whole: list[bool]) -> list[int] | None:
    """Greedy check: the first stretch of each next shard, or None if ``shards`` do not suffice.

    Stretches that are not ``whole`` may be divided anywhere; a cut inside one is reported as
    that stretch's index.
    """
    ends = [0, *accumulate(sizes)]
    at, cuts = 0, []
    for _ in range(shards):
        reach = at + capacity
        if reach >= ends[-1]:
            return cuts
        k = bisect_right(ends, reach) - 1
        at = ends[k] if whole[k] else reach
        if at == reach - capacity:
            return None  # one group is larger than the capacity
        cuts.append(k)
    return None


def _smallest(sizes: list[int], shards: int, whole: list[bool]) -> int:
    low, high = -(-sum(sizes) // shards) - 1, sum(sizes)
    while high - low > 1:
        middle = (low + high) // 2
        if _cuts(sizes, middle, shards, whole) is None:
            low = middle
        else:
            high = middle
    return high


def shard_bounds(groups: DataFrame, shards: int) -> list[int]:
    """The first ``place`` of every shard but the first, for the smallest largest shard.

    ``groups`` has one row per group: ``place`` (below 2**60, unique) and ``size``.
    """
    stretches = [(0, HASH_BITS, 0)]  # first place, bits of its width, size
    inside = [0]
    while True:
        width = stretches[inside[0]][1]
        below = max(0, width - PARTS_BITS)
        chosen = [stretches[k][0] for k in inside]
        wanted = F.shiftright("place", width).isin([x >> width for x in chosen]) if width < HASH_BITS else F.lit(True)
        parts = (groups.where(wanted).groupBy(F.shiftleft(F.shiftright("place", below), below).alias("first"))
                 .agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect())
        left = [x for k, x in enumerate(stretches) if k not in set(inside)]
        stretches = sorted(left + [(r["first"], 0 if r["n"] == 1 else below, r["size"]) for r in parts])
        if not stretches:
            return []
        sizes, whole = [x[2] for x in stretches], [x[1] == 0 for x in stretches]
        capacity = _smallest(sizes, shards, [True] * len(sizes))
        cuts = _cuts(sizes, capacity, shards, [True] * len(sizes))
        least = _smallest(sizes, shards, whole)
        # Every capacity that may still be the smallest lies between the two; look where its cuts fall.
        doubtful = set()
        if least < capacity:
            early, late = _cuts(sizes, least, shards, whole), _cuts(sizes, capacity, shards, whole)
            for k in range(len(early)):
                first = min(early[k], cuts[k] if k < len(cuts) else early[k])
                last = max(early[k], late[k] if k < len(late) else len(sizes) - 1)
                doubtful |= {j for j in range(first, last + 1) if not whole[j]}
        if not doubtful:
            return [stretches[k][0] for k in cuts]
        widest = max(stretches[k][1] for k in doubtful)
        inside = [k for k in sorted(doubtful) if stretches[k][1] == widest]


def numbered(spark: SparkSession, rows: DataFrame, part: str, order: list[str]) -> DataFrame:
    """Add ``slot``: gapless numbers from 0 within ``part``, following ``order``.

    Rows are range-partitioned by ``order`` and numbered per partition, then shifted by what
    earlier partitions hold of the part, so a large part never meets in one task.
    """
    ranged = stored(spark, rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("row", F.monotonically_increasing_id()), "ranged")
    task = F.shiftright("row", 33).alias("task")
    counts = ranged.groupBy(part, task).agg(F.count("*").alias("n"), F.min("row").alias("first"))
    before = F.sum("n").over(Window.partitionBy(part).orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.withColumn("before", F.coalesce(before, F.lit(0))).select(part, "task", "first", "before")
    return (ranged.withColumn("task", task).join(counts, [part, "task"])
            .withColumn("slot", F.col("row") - F.col("first") + F.col("before")).drop("row", "task", "first", "before"))


def shard_documents(spark: SparkSession, docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Place every row of ``docs`` in a shard, equal texts together, sizes nearly equal.

    Adds nothing to the texts: the result has ``doc_id``, ``size``, ``text_crc32``, ``shard``
    and ``slot``.  With few groups some shards may stay empty.  Repeated rows get slots of
    their own, and an empty table gives an empty result.
    """
    rows = stored(spark, text_sizes(docs), "sizes")
    groups = stored(spark, rows.groupBy("place").agg(F.sum("size").alias("size")), "groups")
    bounds = shard_bounds(groups, shards)
    shard: Column = sum((F.when(F.col("place") >= x, 1).otherwise(0) for x in bounds), F.lit(0))
    placed = rows.withColumn("shard", shard.cast("int"))
    return numbered(spark, placed, "shard", ["place", "doc_id"]).drop("place")


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight shards of ``documents``, nearly equal in bytes, equal texts in one shard."""
    return shard_documents(spark, table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
