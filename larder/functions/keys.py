"""Surrogate keys: canonical JSON, MD5 hashes and UUID-shaped ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key given to any row whose hash input is NULL.
SENTINEL = "00000000-0000-0000-0000-000000000000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_json(c: Column | str) -> Column:
    """Compact JSON of an array of structs, in field order, with nulls written out.

    Non-ASCII text stays UTF-8.  A NULL array is written as ``[]``, as a stored
    array is never NULL.
    """
    col = _col(c)
    return F.coalesce(F.to_json(col, {"ignoreNullFields": "false"}), F.lit("[]"))


def hash_key(*cols: Column | str, sentinel: str = SENTINEL) -> Column:
    """Lower-case hex MD5 of the inputs' UTF-8 bytes joined with no separator.

    If any input is NULL the result is ``sentinel``; ``''`` is a value.
    """
    return F.coalesce(F.md5(F.concat(*[_col(c) for c in cols])), F.lit(sentinel))


def row_id(*keys: Column | str) -> Column:
    """A UUID-shaped id (8-4-4-4-12 hex groups) derived from the keys' MD5.

    Stable across runs, so every table built from one merged run agrees on it
    without the merged table having to be stored first.
    """
    digest = F.md5(F.concat(*[_col(k) for k in keys]))
    return F.concat_ws("-", digest.substr(1, 8), digest.substr(9, 4), digest.substr(13, 4),
                       digest.substr(17, 4), digest.substr(21, 12))
