"""Whitening of embeddings in which many vectors are repeated.

Vectors are rounded to a grid, so that copies become identical, and identical ones are
grouped.  The covariance is fitted on the groups, each weighing one or its number of
copies, from centred matrix products summed over the tasks.  Every distinct vector is
whitened once, and the results are joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.frames import stored, table, with_group_columns

STEPS_PER_UNIT = 256
COMPONENTS = 4
LARGEST_DECIMAL = 10 ** 38


def grid_vector(vector: Column, steps: int = STEPS_PER_UNIT) -> Column:
    """Entries as whole numbers of grid steps, rounded down; NULL if an entry is missing or not finite."""
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The column ``x`` of a batch as a matrix of whole numbers."""
    column = batch.column("x")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _weight(batch: pa.RecordBatch, by_copies: bool) -> np.ndarray:
    return batch.column("copies").to_numpy() if by_copies else np.ones(batch.num_rows, np.int64)


def exact_sums(x: np.ndarray, weight: np.ndarray) -> list[int]:
    """Weighted column sums of 64-bit numbers, without overflow."""
    halves = (x >> 32).astype(object), (x & 0xFFFFFFFF).astype(object)
    if int(weight.sum()) < 1 << 30:
        halves = x >> 32, x & 0xFFFFFFFF
    high, low = (weight @ half for half in halves)
    return [(int(a) << 32) + int(b) for a, b in zip(high, low, strict=True)]


def dimension_sums(groups: DataFrame, by_copies: bool) -> tuple[int, list[int]]:
    """The weight of all groups and the exact weighted sum of every dimension."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                weight = _weight(batch, by_copies)
                sums = exact_sums(_matrix(batch), weight)
                yield pa.record_batch({
                    "dimension": pa.array(range(len(sums)), pa.int32()),
                    "weight": pa.array([int(weight.sum())] * len(sums), pa.int64()),
                    "total": pa.array([Decimal(s) for s in sums], pa.decimal128(38, 0))})

    parts = groups.mapInArrow(run, "dimension int, weight long, total decimal(38,0)")
    found = parts.groupBy("dimension").agg(F.sum("weight"), F.sum("total")).orderBy("dimension").collect()
    return (found[0][1], [int(row[2]) for row in found]) if found else (0, [])


def covariance(groups: DataFrame, n: int, sums: list[int], by_copies: bool) -> np.ndarray:
    """Covariance with divisor ``n``; vectors are centred before they are multiplied."""
    mean = np.array([float(Fraction(s, n)) for s in sums])
    rows, columns = np.triu_indices(len(sums))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            if batch.num_rows:
                centred = _matrix(batch) - mean
                total += (centred * _weight(batch, by_copies)[:, None]).T @ centred
        yield pa.record_batch({"i": pa.array(rows, pa.int32()), "j": pa.array(columns, pa.int32()),
                               "value": pa.array(total[rows, columns])})

    out = np.zeros((len(mean), len(mean)))
    for i, j, value in groups.mapInArrow(run, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value")).collect():
        out[i, j] = out[j, i] = value / n
    return out


def _identity_error(whitened: DataFrame, n: int, size: int, by_copies: bool) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity."""
    weight = F.col("copies") if by_copies else F.lit(1)
    entry = [F.col("whitened")[i] for i in range(size)]
    mean = whitened.agg(*[F.sum(weight * e) / n for e in entry]).first()
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    found = whitened.agg(*[F.sum(weight * (entry[i] - mean[i]) * (entry[j] - mean[j])) / n for i, j in pairs]).first()
    return max(abs(value - (i == j)) for (i, j), value in zip(pairs, found, strict=True))


def whiten(spark: SparkSession, vectors: DataFrame, column: str = "embedding", id_column: str = "vec_id",
           components: int = COMPONENTS, steps: int = STEPS_PER_UNIT, by_copies: bool = False) -> DataFrame:
    """Whiten every vector along the leading components of the distinct vectors.

    Each distinct grid vector weighs one in the fit, or its number of copies with
    ``by_copies``.  Returns, per row with a usable vector, ``n`` (weight of the fit),
    ``deviation`` (sum of squares of n times the vector minus the dimension sums, exact;
    NULL beyond 38 digits), ``whitened`` and ``explained`` (one entry per component, by
    falling variance) and ``identity_error``.

    Rows whose vector is NULL or holds a missing or non-finite entry are left out.  Shorter
    vectors are filled up with zeros to the longest; repeated rows and ids stay, and other
    columns are ignored.  Directions without variance are no components, so a table with
    fewer independent vectors has fewer, and one distinct vector alone has none.
    """
    rows = vectors.select(F.col(id_column).alias("id"), grid_vector(F.col(column), steps).alias("x")).where("x is not null")
    size = rows.agg(F.max(F.size("x"))).first()[0] or 0
    rows = rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("x"))))
    groups = stored(spark, rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    n, sums = dimension_sums(groups, by_copies) if size else (0, [])
    found = covariance(groups, n, sums, by_copies) if n else np.zeros((0, 0))
    variance, direction = np.linalg.eigh(found) if n else (np.zeros(0), found)
    order = np.argsort(-variance, kind="stable")[:components]
    order = order[variance[order] > variance.max(initial=0) * size * np.finfo(float).eps]
    explained = (variance[order] / np.trace(found)).tolist()
    projection = direction[:, order] / np.sqrt(variance[order])
    mean = np.array([float(Fraction(s, n)) for s in sums])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch)
            largest = max(n * max(abs(int(x.min(initial=0))), abs(int(x.max(initial=0)))), *map(abs, sums), 1)
            whole = np.int64 if size * (2 * largest) ** 2 < 1 << 63 else object
            deviation = ((x.astype(whole) * n - np.array(sums, whole)) ** 2).sum(1).tolist()
            yield pa.record_batch({
                "x": batch.column("x"), "copies": batch.column("copies"),
                "deviation": pa.array([Decimal(d) if d < LARGEST_DECIMAL else None for d in deviation], pa.decimal128(38, 0)),
                "whitened": pa.array(list((x - mean) @ projection), pa.list_(pa.float64()))})

    schema = "x array<long>, copies long, deviation decimal(38,0), whitened array<double>"
    if not explained:
        return spark.createDataFrame([], f"`{id_column}` {rows.schema['id'].dataType.simpleString()}, n long, "
                                         "deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double")
    whitened = stored(spark, groups.mapInArrow(run, schema), "whitened")
    error = _identity_error(whitened, n, len(explained), by_copies)
    return with_group_columns(rows, whitened, "x").select(
        F.col("id").alias(id_column), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, explained)).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per vector of ``embeddings`` and leading component, numbered from 1."""
    found = whiten(spark, table(spark, sf_dir, "embeddings"))
    entries = found.select("vec_id", "n", F.expr("try_cast(deviation as bigint)").alias("deviation"), "identity_error",
                           F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "entry"))
    return entries.select("vec_id", (F.col("at") + 1).cast("int").alias("component"), "n", "deviation",
                          "entry.whitened", "entry.explained", "identity_error")
