"""Plain-Python versions of the feed and landing reports, for comparison.

They read the same tables with DuckDB and walk them one row at a time, which
is only workable because the test tables are small.
"""

import datetime as dt
import json
import re

import duckdb

LISTING_KEYS = {"updated_at", "created_at", "nutrition", "store", "allergens", "current_price",
                "current_unit_price", "price_history", "vendor", "ingredients", "labels", "category",
                "image", "weight_unit", "url", "weight", "ean", "id", "brand", "description", "name"}


def pages(folder):
    rows = duckdb.sql(f"SELECT scan_id, feed, chain, page, fetched_at, body FROM '{folder}/feed_pages.parquet'").fetchall()
    by_scan = {}
    for scan, feed, chain, page, fetched, body in rows:
        by_scan.setdefault(scan, {})[page] = (feed, chain, fetched, body)
    return by_scan


def _parse(body):
    if body is None:
        return None
    try:
        return json.loads(body)
    except ValueError:
        return None


def walk(folder, feed):
    """(scan, page, pos, record) of every included page, and (scan, failed page, lost) cuts."""
    out, cuts = [], []
    for scan, pg in pages(folder).items():
        if next(iter(pg.values()))[0] != feed:
            continue
        p = 1
        while p in pg:
            env = _parse(pg[p][3])
            if env is None:
                cuts.append((scan, p, sum(1 for x in pg if x > p)))
                break
            data = env.get("data") if isinstance(env, dict) else None
            for i, rec in enumerate(data if isinstance(data, list) else []):
                out.append((scan, p, i, rec))
            nxt = (env.get("links") or {}).get("next") if isinstance(env, dict) else None
            if not isinstance(nxt, str):
                break
            p += 1
    return out, cuts


def incremental(folder, days=5):
    recs, _ = walk(folder, "products")
    first_fetch = {scan: pg[1][2] for scan, pg in pages(folder).items() if 1 in pg}
    kept, stopped = [], set()
    for scan, page, pos, rec in sorted(recs, key=lambda r: (r[0], r[1], r[2])):
        if scan in stopped:
            continue
        fetched = first_fetch[scan]
        cutoff = fetched.astimezone(dt.timezone.utc).date() - dt.timedelta(days=days)
        text = rec.get("created_at") if isinstance(rec, dict) else None
        try:
            day = dt.date.fromisoformat(text[:10]) if isinstance(text, str) else None
        except ValueError:
            day = None
        if day is None or day < cutoff:
            stopped.add(scan)
            continue
        kept.append((scan, page, pos, rec.get("id"), day, cutoff))
    return kept


def lines(folder):
    return duckdb.sql(f"SELECT path, line_no, value FROM '{folder}/landed_lines.parquet'").fetchall()


def object_name(path):
    base = path.rsplit("/", 1)[-1]
    parent = path.rsplit("/", 2)[-2] if path.count("/") >= 1 else ""
    return parent if (not base.endswith(".ndjson") and parent.endswith(".ndjson")) else base


def route(path):
    name = object_name(path)
    if not name.endswith(".ndjson"):
        return None
    for needle, kind in [("kassal_product", "listings"), ("kassal_store", "stores"), ("vda_product", "registry")]:
        if needle in name:
            return kind
    return "unrouted"


def table_name(path):
    return re.sub(r"_[0-9]{8}$", "", re.sub(r"\.ndjson$", "", object_name(path)))


def _fits(value, dtype, lenient=()):
    """(unknown member?, bad type?) of a parsed JSON value against a Spark type."""
    from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType, TimestampType
    if value is None:
        return False, False
    if isinstance(dtype, StructType):
        if not isinstance(value, dict):
            return False, True
        fields = {f.name: f.dataType for f in dtype.fields}
        unknown = any(k not in fields for k in value)
        bad = False
        for k, v in value.items():
            if k not in fields:
                continue
            if k in lenient:
                bad |= isinstance(v, (dict, list))
                continue
            u, b = _fits(v, fields[k])
            unknown |= u
            bad |= b
        return unknown, bad
    if isinstance(dtype, ArrayType):
        if not isinstance(value, list):
            return False, True
        res = [_fits(v, dtype.elementType) for v in value]
        return any(u for u, _ in res), any(b for _, b in res)
    if isinstance(value, bool):
        return False, not isinstance(dtype, StringType)
    if isinstance(dtype, LongType):
        if isinstance(value, int):
            return False, False
        if isinstance(value, float):
            return False, value != int(value)
        return False, not (isinstance(value, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", value) is not None)
    if isinstance(dtype, DoubleType):
        if isinstance(value, (int, float)):
            return False, False
        return False, not (isinstance(value, str) and
                           re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", value) is not None)
    if isinstance(dtype, TimestampType):
        if not isinstance(value, str):
            return False, True
        try:
            dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
            return False, False
        except ValueError:
            return False, True
    if isinstance(dtype, StringType):
        return False, isinstance(value, (dict, list))
    return False, False


def load_status(folder, schema_of):
    """Per routed object: (schema, status, rows, first bad line, reason)."""
    objs = {}
    for path, n, v in lines(folder):
        kind = route(path)
        if kind in (None, "unrouted") or v == "":
            continue
        objs.setdefault(path, (kind, []))[1].append((n, v))
    out = {}
    for path, (kind, rows) in objs.items():
        bad = None
        for n, v in sorted(rows):
            try:
                obj = json.loads(v)
            except ValueError:
                obj = None
            if not isinstance(obj, dict):
                reason = "not_json"
            else:
                unknown, wrong = _fits(obj, schema_of(kind), ("mengde",) if kind == "registry" else ())
                reason = "unknown_field" if unknown else "bad_type" if wrong else None
            if reason:
                bad = (n, reason)
                break
        out[path] = (kind, "rejected" if bad else "loaded", 0 if bad else len(rows),
                     bad[0] if bad else None, bad[1] if bad else None)
    return out
