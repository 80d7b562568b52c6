"""Shared helpers: comparable rows and DuckDB views over a table folder."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["raw_listings", "raw_registry", "raw_stores", "feed_pages", "landed_lines", "chains"]


def norm(v):
    """A hashable, engine-neutral form of a value (nested rows, decimals, UTC times)."""
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def duck_rows(con, sql):
    return sorted((norm(tuple(r)) for r in con.execute(sql).fetchall()), key=repr)


def shuffle_records(df):
    """Records written by each shuffle of an executed DataFrame, outermost first."""
    out = []

    def walk(node):
        name = node.nodeName()
        inner = node.plan() if "QueryStage" in name else node
        if "Exchange" in inner.nodeName() and "Broadcast" not in inner.nodeName():
            metrics = inner.metrics()
            if metrics.contains("shuffleRecordsWritten"):
                out.append(metrics.apply("shuffleRecordsWritten").value())
        children = inner.children().iterator()
        while children.hasNext():
            walk(children.next())

    plan = df._jdf.queryExecution().executedPlan()
    walk(plan.executedPlan() if plan.nodeName().startswith("AdaptiveSparkPlan") else plan)
    return out
