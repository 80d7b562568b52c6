"""Projections, filters, joins, aggregations, windows and set operations.

Each function is generic over column names; the grocery-specific choices live in
:mod:`larder.plans.star`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import checkpoint_root
from larder.functions.text import integer_key


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# -- projections and filters -------------------------------------------------

def conform_columns(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Select and rename fields into a shared vocabulary: ``{output: source}``."""
    return df.select(*[_col(src).alias(dst) for dst, src in mapping.items()])


def filter_valid_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is NULL or exactly ''; no trimming, so ' ' stays."""
    return df.filter(F.col(key).isNotNull() & (F.col(key) != ""))


def filter_any_present(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where at least one of the columns is not NULL ('' is present)."""
    cond = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in cols])
    return df.filter(cond)


def extract_fields(df: DataFrame, paths: Mapping[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Lift struct fields to top-level columns: ``{output: 'struct.field'}``.

    A NULL struct gives NULL fields.
    """
    return df.select(*keep, *[F.col(path).alias(name) for name, path in paths.items()])


def prefer_source(rules: Mapping[str, Sequence[Column | str]]) -> list[Column]:
    """First non-NULL value per output column, sources in priority order.

    ``''`` counts as a value.  Returns columns to pass to ``select``.
    """
    return [F.coalesce(*[_col(c) for c in sources]).alias(name) for name, sources in rules.items()]


# -- joins ---------------------------------------------------------------------

def enrich_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left outer equi-join on the key compared as exact strings.

    Every left row stays; right-only keys are dropped; NULL never matches.
    """
    return left.join(right, on=key, how="left")


def keep_repeated(df: DataFrame, key: str, min_count: int = 2) -> DataFrame:
    """Rows whose key occurs at least ``min_count`` times.

    The repeated keys are stored before the join: adaptive execution splits a hot
    key across tasks only if neither side of the join is an aggregate.
    """
    checkpoint_root(df.sparkSession)
    keys = repeated_keys(df, key, min_count).select(key).checkpoint()
    return df.join(keys, on=key, how="left_semi")


# -- aggregations ----------------------------------------------------------------

def distinct_keys(df: DataFrame, key: str, name: str = "gtin_key") -> DataFrame:
    """Distinct barcodes read as integers; values that are not integers are skipped."""
    return df.select(integer_key(key).alias(name)).dropna().distinct()


def distinct_rows(df: DataFrame, cols: Sequence[Column | str]) -> DataFrame:
    """``SELECT DISTINCT`` over the columns; NULLs compare equal."""
    return df.select(*[_col(c) for c in cols]).distinct()


def repeated_keys(df: DataFrame, key: str, min_count: int = 2,
                  count_name: str = "count") -> DataFrame:
    """Keys with at least ``min_count`` rows, and their counts."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
            .filter(F.col(count_name) >= min_count))


def collect_distinct(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Distinct non-NULL values per group as an ascending array; [] if none.

    The set is built partially on each map task, so a hot group ships only its
    distinct values.
    """
    return df.groupBy(*keys).agg(F.array_sort(F.collect_set(value)).alias(name))


def row_digest(df: DataFrame) -> Column:
    """128 bits that stand for a whole row: equal rows, nested values and NULLs included, have equal digests.

    A shuffle by it moves 16 bytes a row, however wide the rows are.
    """
    text = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    # Zeros are equal whatever their sign.
    signless = F.when(text.contains(":-0.0"), F.regexp_replace(text, r'(?<!\\)":-0\.0(?=[,}])', '":0.0')).otherwise(text)
    return F.unhex(F.md5(signless))


def count_rows(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Rows and distinct rows per group.

    Rows are first counted per digest (combined map-side, so repeated copies
    collapse early); the group totals come from that.
    """
    per_row = df.select(*group_cols, row_digest(df).alias("_row")).groupBy(*group_cols, "_row").agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy(*group_cols).agg(F.sum("_copies").alias("records"),
                                            F.count(F.lit(1)).alias("distinct_records"))


def duplicate_rows(df: DataFrame, columns: Sequence[str], copies_name: str = "copies") -> DataFrame:
    """``columns`` of each whole row that occurs more than once, with its number of copies."""
    return (df.select(*columns, row_digest(df).alias("_row")).groupBy(*columns, "_row")
            .agg(F.count(F.lit(1)).alias(copies_name)).filter(F.col(copies_name) > 1).drop("_row"))


# -- windows -------------------------------------------------------------------

def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   rank_name: str | None = None) -> DataFrame:
    """Keep the first row per key under ``order`` (newest first, then tie-breaks).

    NULL keys form one group.  The ``row_number() = 1`` filter plans as a
    window group limit on both sides of the exchange, so each map task sends at
    most one row per key and a hot key does not land whole on one reducer.
    """
    rn = rank_name or "_rn"
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1)
    return out if rank_name else out.drop(rn)


def one_per_key(df: DataFrame, key: str, order: Sequence[Column | str],
                payload: Sequence[str]) -> DataFrame:
    """One row per key: the smallest under ``order``, as an aggregate.

    Implemented as ``min`` of a struct, which combines partially on every map
    task, so a key holding a large share of rows never gathers in one task.
    """
    ordered = [_col(c) for c in order]
    packed = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(ordered)],
                      *[F.col(p).alias(p) for p in payload])
    return df.groupBy(key).agg(F.min(packed).alias("_pick")) \
        .select(key, *[F.col(f"_pick.{p}").alias(p) for p in payload])


# -- sorts and limits ---------------------------------------------------------------

def newest_sample(df: DataFrame, order: Sequence[Column], n: int = 100,
                  rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows under ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-n merged once, so only
    ``n`` rows per task move.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(rank_name, F.row_number().over(w))


# -- set operations --------------------------------------------------------------------

def union_batches(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name, keeping duplicates and NULLs."""
    return reduce(lambda a, b: a.unionByName(b), dfs)
