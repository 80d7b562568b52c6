"""Array and struct functions for the nested listing and registry fields."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

DECIMAL_TYPE = "decimal(38,9)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_if_null(c: Column | str, element_type: DataType | str) -> Column:
    """A stored array is never NULL: a missing one reads back as empty."""
    return F.coalesce(_col(c), F.array().cast(f"array<{element_type}>" if isinstance(element_type, str)
                                             else f"array<{element_type.simpleString()}>"))


def cast_decimal(c: Column | str, decimal_type: str = DECIMAL_TYPE) -> Column:
    """Fixed-point amount, rounded half away from zero; NULL (or overflow) gives NULL."""
    return _col(c).try_cast(decimal_type)


def reshape_array(arr: Column | str, fields: Mapping[str, str | None],
                  types: Mapping[str, str] | None = None) -> Column:
    """Rebuild each element as a struct of new fields, keeping array order.

    ``fields`` maps each output name to an input field, or to None for a typed
    NULL (its type from ``types``, default string).  Amount-like fields listed in
    ``types`` as decimals are cast with :func:`cast_decimal`.  NULL gives [].
    """
    types = dict(types or {})

    def build(e: Column) -> Column:
        parts = []
        for out_name, in_name in fields.items():
            kind = types.get(out_name, "string")
            value = F.lit(None).cast(kind) if in_name is None else e[in_name]
            if in_name is not None and kind.startswith("decimal"):
                value = cast_decimal(value, kind)
            elif in_name is not None and out_name in types:
                value = value.cast(kind)
            parts.append(value.alias(out_name))
        return F.struct(*parts)

    element = ", ".join(f"{name}: {types.get(name, 'string')}" for name in fields)
    return F.coalesce(F.transform(_col(arr), build), F.array().cast(f"array<struct<{element}>>"))


def prefer_array(primary: Column | str, fallback: Column | str,
                 empty_is_missing: bool = False) -> Column:
    """The whole primary array unless it is NULL (or, optionally, empty)."""
    a, b = _col(primary), _col(fallback)
    missing = a.isNull() | (F.size(a) == 0) if empty_is_missing else a.isNull()
    return F.when(missing, b).otherwise(a)


def prefer_complete(primary: Sequence[Column | str], fallback: Sequence[Column | str],
                    names: Sequence[str]) -> Column:
    """A struct of the primary values if all are present, else of the fallback's.

    Values are never mixed across the two sources: the fallback tuple is taken
    as it is, even when some or all of it is NULL.
    """
    prim = [_col(c) for c in primary]
    fall = [_col(c) for c in fallback]
    complete = F.lit(True)
    for c in prim:
        complete = complete & c.isNotNull()
    return F.when(complete, F.struct(*[c.alias(n) for c, n in zip(prim, names)])) \
        .otherwise(F.struct(*[c.alias(n) for c, n in zip(fall, names)]))
