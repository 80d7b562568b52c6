"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.frames import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest one: the larger neighbours of each node, or the smaller ones.

    ``edges`` run from the larger node ``a`` to the smaller ``b``.
    """
    around = edges.select("a", "b")
    if larger:
        around = around.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = around.join(least, "a")
    if larger:
        linked = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = (joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                  .union(least.select("a", F.col("least").alias("b"))))
    return linked.distinct()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node of ``edges``.

    ``edges`` has two long columns ``a`` and ``b`` in any order; loops and NULLs are ignored.
    Alternates the two star operations until nothing changes, which takes about as many
    steps as the logarithm of the longest path.
    """
    current = stored(spark, edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .distinct(), "edges")
    signature = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = current.select(signature).first()[0]
    while before[0]:
        current = stored(spark, _star(_star(current, True), False), "edges")
        after = current.select(signature).first()[0]
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        current.select("b", "b").distinct())
