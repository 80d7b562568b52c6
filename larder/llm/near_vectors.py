"""Near-duplicate embeddings by counting collisions on one-dimensional projections.

Each vector is projected on many random directions, and every projection is sorted.  A
vector's window on a projection holds the others close to it there.  Similar vectors meet in
most windows, so only pairs that meet in enough of them are compared in full.  The number
asked for follows from the similarity: a pair at the limit misses it once in a million.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.frames import stored, table

PROJECTIONS = 48
#: Half the width of a window, in distances of a pair at the limit.
WINDOW = 1.2
MISSED = 1e-6
#: Windows begin and end at one of this many even cuts of a sorted projection, rounded outwards.
CUTS = 128
#: Vectors of one label are compared in blocks of about this many.
BLOCK = 8192
#: Windows of this many vectors are counted together.
TOGETHER = 64


def needed_collisions(projections: int = PROJECTIONS, window: float = WINDOW, missed: float = MISSED) -> int:
    """The largest count that a pair at the limit fails to reach with a chance of at most ``missed``."""
    meets = erf(window / sqrt(2))
    below = 0.0
    for count in range(projections + 1):
        below += comb(projections, count) * meets ** count * (1 - meets) ** (projections - count)
        if below > missed:
            return count
    return projections


def in_at_least(sets: Iterable[np.ndarray], needed: int) -> np.ndarray:
    """The bits that are set in at least ``needed`` of some bit sets of one shape.

    All bits are counted at once: ``places[k]`` holds sets that count ``2 ** k`` each, and
    three of one place add up to one there and one in the next.
    """
    places: list[list[np.ndarray]] = [[]]
    shape = None
    for one in sets:
        shape, k = one.shape, 0
        places[0].append(one)
        while len(places[k]) == 3:
            a, b, c = places[k]
            odd = a ^ b
            places[k] = [odd ^ c]
            if k + 1 == len(places):
                places.append([])
            places[k + 1].append((a & b) | (odd & c))
            k += 1
    reached = np.full(shape, ~np.uint64(0))
    k = 0
    while k < len(places) or needed >> k:
        here = places[k] if k < len(places) else []
        carry = None
        if len(here) == 3:
            a, b, c = here
            here, carry = [a ^ b ^ c], (a & b) | ((a ^ b) & c)
        elif len(here) == 2:
            here, carry = [here[0] ^ here[1]], here[0] & here[1]
        if carry is not None:
            if k + 1 == len(places):
                places.append([])
            places[k + 1].append(carry)
        digit = here[0] if here else np.zeros(shape, np.uint64)
        reached = digit & reached if needed >> k & 1 else digit | reached
        k += 1
    return reached


def linked_pairs(queries: np.ndarray, data: np.ndarray, similarity: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each query (a unit vector) the rows of ``data`` whose cosine is at least ``similarity``."""
    if not len(data):
        return
    directions = np.random.default_rng(17).standard_normal((queries.shape[1], PROJECTIONS))
    half, needed = WINDOW * sqrt(2 - 2 * similarity), needed_collisions()
    at, placed = queries @ directions, data @ directions
    size = len(data)
    cuts = np.linspace(0, size, CUTS + 1).astype(np.int64)
    rank = np.full(-(-size // 64) * 64, size)
    before, first, last = [], [], []
    for k in range(PROJECTIONS):
        order = np.argsort(placed[:, k])
        rank[order] = np.arange(size)
        # Row c: the set of all vectors before cut c.
        before.append(np.packbits(rank < cuts[:, None], axis=1).view(np.uint64))
        values = placed[order, k]
        first.append(np.searchsorted(cuts, np.searchsorted(values, at[:, k] - half, "left"), "right") - 1)
        last.append(np.searchsorted(cuts, np.searchsorted(values, at[:, k] + half, "right"), "left"))
    for start in range(0, len(queries), TOGETHER):
        part = slice(start, start + TOGETHER)
        met = in_at_least((x[b[part]] ^ x[a[part]] for x, a, b in zip(before, first, last, strict=True)), needed).view(np.uint8)
        for row, close in enumerate(met, start):
            some = np.flatnonzero(close)
            found = np.flatnonzero(np.unpackbits(close[some]))
            found = some[found >> 3] * 8 + (found & 7)
            yield row, found[data[found] @ queries[row] >= similarity]


def _block_links(similarity: float):
    def run(group: pa.Table) -> pa.Table:
        asks = group.column("asks").to_numpy().astype(bool)
        names, place = np.unique(group.column("node").to_numpy(), return_inverse=True)
        copies = group.column("copies").to_numpy()
        vectors = pc.list_flatten(group.column("vector")).to_numpy().reshape(len(place), -1)
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        asking, asked = place[asks], place[~asks]
        # A block meets itself with every vector on both sides; other blocks meet once.
        itself = len(names) < len(place)
        links = np.zeros(len(names), np.int64)
        label = np.arange(len(names))

        def top(x: int) -> int:
            while label[x] != x:
                x = label[x]
            return int(x)

        for row, found in linked_pairs(vectors[asks], vectors[~asks], similarity):
            found = found[asked[found] != asking[row]]
            if not len(found):
                continue
            links[asking[row]] += copies[~asks][found].sum()
            if not itself:
                links[asked[found]] += copies[asks][row]
            around = np.append(asked[found], asking[row])
            tops = [top(x) for x in np.unique(label[around]).tolist()]
            label[tops] = label[around] = min(tops)
        return pa.table({"a": names, "b": names[[top(x) for x in range(len(names))]], "links": links})

    return run


def near_vectors(spark: SparkSession, vectors: DataFrame, similarity: float = 0.93) -> DataFrame:
    """Link rows of ``vectors`` with equal ``label`` and a cosine of at least ``similarity``.

    Returns ``vec_id``, ``n_links`` and ``component_id`` (the smallest id reachable) per row.
    Rows without a label and vectors that are NULL, empty, zero or hold NULL or non-finite
    components link with nothing; vectors of different length never link.  Equal vectors are
    compared once and count as linked.  An empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                          F.col("embedding").cast("array<double>").alias("vector"))
    usable = F.col("label").isNotNull() & F.expr(
        "coalesce(forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) "
        "and exists(vector, x -> x != 0), false)")
    good = stored(spark, rows.where(usable), "vectors")
    groups = stored(spark, good.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "nodes")
    kinds = groups.groupBy("label", F.size("vector").alias("length")).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = groups.withColumn("length", F.size("vector")).join(kinds, ["label", "length"]).withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    later = F.explode(F.sequence(F.col("block"), F.col("blocks") - 1))
    earlier = F.explode(F.sequence(F.lit(0), F.col("block")))
    asking = placed.select("label", "length", F.col("block").alias("i"), later.alias("j"), "node", "copies", "vector", F.lit(1).alias("asks"))
    asked = placed.select("label", "length", earlier.alias("i"), F.col("block").alias("j"), "node", "copies", "vector", F.lit(0).alias("asks"))
    links = stored(spark, asking.union(asked).groupBy("label", "length", "i", "j")
                   .applyInArrow(_block_links(similarity), "a long, b long, links long"), "links")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    found = connected_components(spark, links.select("a", "b"))
    nodes = (groups.join(counts, "node", "left").join(found.withColumnRenamed("id", "node"), "node", "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    linked = good.join(nodes, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    return linked.union(rows.where(~usable).select("vec_id", F.lit(0).cast("long"), "vec_id"))


def near_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings with equal label and a cosine of at least 0.93."""
    return near_vectors(spark, table(spark, sf_dir, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
