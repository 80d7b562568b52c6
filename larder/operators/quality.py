"""Declared data checks: NULLs, duplicate keys and broken references.

Each check has a violation query (rows to inspect) and a failure count; the
report gathers the counts of many checks into one DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

REPORT_COLUMNS = ["table_name", "column_name", "rule", "failures"]


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, col: str, count_name: str = "occurrences") -> DataFrame:
    """One row per non-NULL value occurring more than once, with its count."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) > 1))


def check_relationship(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    parent_keys = parent.select(F.col(pk).alias(fk)).filter(F.col(fk).isNotNull())
    return child.filter(F.col(fk).isNotNull()).join(parent_keys, on=fk, how="left_anti")


@dataclass(frozen=True)
class Rule:
    """One declared check: ``rule`` is 'not_null', 'unique' or 'relationships'."""
    table: str
    column: str
    rule: str
    parent: str | None = None
    parent_column: str | None = None


def _failures(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> list[DataFrame]:
    out = []
    not_null: dict[str, list[Rule]] = {}
    for r in rules:
        if r.rule == "not_null":
            not_null.setdefault(r.table, []).append(r)
    # All NULL counts of one table come from a single scan.
    for table, group in not_null.items():
        agg = tables[table].agg(*[F.count_if(F.col(r.column).isNull()).alias(f"c{i}")
                                  for i, r in enumerate(group)])
        stack = ", ".join(f"'{r.column}', c{i}" for i, r in enumerate(group))
        out.append(agg.selectExpr(f"'{table}' AS table_name",
                                  f"stack({len(group)}, {stack}) AS (column_name, failures)")
                   .selectExpr("table_name", "column_name", "'not_null' AS rule", "failures"))
    for r in rules:
        if r.rule == "unique":
            bad = check_unique(tables[r.table], r.column)
            out.append(bad.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(r.table).alias("table_name"), F.lit(r.column).alias("column_name"),
                F.lit("unique").alias("rule"), "failures"))
        elif r.rule == "relationships":
            bad = check_relationship(tables[r.table].select(r.column), r.column,
                                     tables[r.parent], r.parent_column or r.column)
            out.append(bad.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(r.table).alias("table_name"), F.lit(r.column).alias("column_name"),
                F.lit("relationships").alias("rule"), "failures"))
    return out


def quality_report(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: (table_name, column_name, rule, failures)."""
    parts = _failures(tables, rules)
    report = reduce(lambda a, b: a.unionByName(b), parts)
    return report.select(*REPORT_COLUMNS[:3], F.col("failures").cast("bigint").alias("failures"))


def holds_value(field: StructField) -> Column:
    """True if a field is filled.

    NULL, an empty array and text of spaces, tabs and line breaks alone are not; a struct
    is if any of its members is not NULL; every number is, 0 and NaN included.
    """
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (ArrayType, MapType)):
        filled = F.size(value) > 0
    elif isinstance(field.dataType, StringType):
        filled = value.rlike(r"[^ \t\r\n]")
    elif isinstance(field.dataType, StructType):
        filled = reduce(or_, [value[name].isNotNull() for name in field.dataType.names], F.lit(False))
    else:
        filled = value.isNotNull()
    return F.coalesce(filled, F.lit(False))


def field_completeness(df: DataFrame, table_name: str, load: str = "batch_date") -> DataFrame:
    """Profile every field of every load against the load before.

    One row per ``load`` and other top-level field: ``row_count``, ``filled``, ``share`` and
    ``previous_share`` (that of the table's next earlier load, NULL for the first).  All
    fields are counted in one pass; only these counts, a row per load and field, are
    compared afterwards.
    """
    fields = [f for f in df.schema if f.name != load]
    counts = df.groupBy(load).agg(F.count(F.lit(1)).alias("row_count"), F.array(*(
        F.struct(F.lit(f.name).alias("column_name"), F.count_if(holds_value(f)).alias("filled")) for f in fields)).alias("fields"))
    shares = (counts.select(load, "row_count", F.inline("fields"))
              .withColumn("share", F.col("filled") / F.col("row_count")))
    before = F.lag("share").over(Window.partitionBy("column_name").orderBy(load))
    return shares.select(F.lit(table_name).alias("table_name"), load, "column_name", "row_count", "filled", "share",
                         before.alias("previous_share"))
