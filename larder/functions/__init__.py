"""Column expressions: every function here returns a native Spark Column."""

from larder.functions.dates import batch_window, iso_date, to_instant, utc_date
from larder.functions.keys import SENTINEL, canonical_json, hash_key, row_id
from larder.functions.nested import (cast_decimal, empty_if_null, prefer_array,
                                     prefer_complete, reshape_array)
from larder.functions.text import (LISTING_ALLERGEN_FLAGS, REGISTRY_ALLERGEN_FLAGS,
                                   VENDOR_SUFFIXES, integer_key, join_matching,
                                   normalize_vendor, parse_decimal_comma)

__all__ = [
    "SENTINEL", "LISTING_ALLERGEN_FLAGS", "REGISTRY_ALLERGEN_FLAGS", "VENDOR_SUFFIXES",
    "batch_window", "canonical_json", "cast_decimal", "empty_if_null", "hash_key",
    "integer_key", "iso_date", "join_matching", "normalize_vendor", "parse_decimal_comma",
    "prefer_array", "prefer_complete", "reshape_array", "row_id", "to_instant", "utc_date",
]
