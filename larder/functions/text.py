"""String functions: vendor clean-up, allergen text, numeric parsing of text."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legal-form suffixes stripped from vendor names, tried in this order.
VENDOR_SUFFIXES = ["A/S", "AS", "AS.", "AB", "SA", "SA.", "AS (STABBURET)",
                   "STORHUSHOLDNING.", "HOLDING"]

# Allergen flags that mean "contains or may contain", per source.
LISTING_ALLERGEN_FLAGS = ["YES", "CAN_CONTAIN_TRACES"]
REGISTRY_ALLERGEN_FLAGS = ["Inneholder", "Kan inneholde"]

# White space as the cleaning rules understand it: space, tab, LF, FF and CR.
# Java's \s would also match a vertical tab, so it is spelled out.
_WS = "[ \\t\\n\\f\\r]"


def _suffix_pattern(suffixes: Sequence[str], whole_word: bool) -> str:
    alternatives = "|".join(re.escape(s).replace("\\ ", " ") for s in suffixes)
    lead = f"(?:^|{_WS}+)" if whole_word else f"{_WS}*"
    # \z is the very end of the text; $ would also match before a final line break.
    return f"{lead}(?:{alternatives}){_WS}*\\z"


def normalize_vendor(c: Column | str, suffixes: Sequence[str] = VENDOR_SUFFIXES,
                     whole_word: bool = False) -> Column:
    """Upper-case a vendor name and strip one trailing legal suffix.

    By default the suffix needs no white space before it, so ``TAPAS`` loses its
    ``AS``; ``whole_word=True`` strips it only after white space or when it is the
    whole value.  NULL stays NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.upper(col), _suffix_pattern(suffixes, whole_word), "")


def join_matching(arr: Column | str, flag: str, accepted: Sequence[str], label: str,
                  sep: str = ", ") -> Column:
    """Join the non-NULL ``label`` of array elements whose ``flag`` is accepted.

    Matching is exact and case-sensitive, array order is kept and nothing is
    de-duplicated.  No match, an empty array or a NULL array give NULL, never ''.
    """
    col = F.col(arr) if isinstance(arr, str) else arr
    picked = F.transform(
        F.filter(col, lambda e: e[flag].isin(list(accepted)) & e[label].isNotNull()),
        lambda e: e[label])
    return F.when(F.size(picked) > 0, F.array_join(picked, sep))


def parse_decimal_comma(c: Column | str) -> Column:
    """Read text written with a decimal comma as a double.

    Every comma becomes a dot; the result must then be a plain decimal number
    (optional sign, digits, at most one dot), else NULL: ``'1,5'`` is 1.5 and
    ``'1.234,5'``, ``'abc'``, ``''`` and ``'1d'`` are NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    dotted = F.translate(col, ",", ".")
    plain = dotted.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z")
    return F.when(plain, dotted.try_cast("double"))


def integer_key(c: Column | str) -> Column:
    """A barcode read as an integer, as the registry lookup takes it.

    Surrounding white space is ignored; the rest must be an optional sign and
    ASCII digits.  Leading zeros are lost (``'007'`` is 7); anything else is NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(col, r"^\s+|\s+\z", "")
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+\z"), trimmed.try_cast("bigint"))
