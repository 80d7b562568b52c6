"""Counting whole rows by their digests equals counting the rows themselves."""

import datetime as dt
from collections import Counter

from larder.operators import relational as rel

SCHEMA = "part int, name string, other string, amounts array<struct<code string, amount double>>, seen timestamp"


def test_rows_that_differ_in_one_nested_value_or_null(spark):
    seen = dt.datetime(2024, 1, 1, 0, 0, 0, 1)
    data = [(1, "a", None, [("x", 1.0)], seen), (1, "a", None, [("x", 1.0)], seen), (1, None, "a", [("x", 1.0)], seen),
            (1, "a", None, [("x", None)], seen), (1, "a", None, [(None, 1.0)], seen), (1, "a", None, [], seen), (1, "a", None, None, seen),
            (1, "a", None, [("x", 1.0)], seen.replace(microsecond=2)), (1, "a", "null", [("x", 1.0)], seen),
            (2, 'q":-0.0,', "", [("x", -0.05)], None), (2, 'q":0.0,', "", [("x", 0.05)], None), (2, 'q":0.0,', "", [("x", -0.05)], None),
            (None, None, None, None, None), (None, None, None, None, None)]
    df = spark.createDataFrame(data, SCHEMA)
    copies = Counter(repr(x) for x in data)
    parts = {part: (sum(x[0] == part for x in data), len({repr(x) for x in data if x[0] == part})) for part in (1, 2, None)}
    assert {r.part: (r.records, r.distinct_records) for r in rel.count_rows(df, ["part"]).collect()} == parts
    found = rel.duplicate_rows(df, ["part", "name"]).collect()
    assert sorted((r.part or 0, r.copies) for r in found) == [(0, 2), (1, 2)] and len([x for x in copies.values() if x > 1]) == 2


def test_zeros_of_either_sign_are_equal(spark):
    df = spark.createDataFrame([(1, "a", None, [("x", 0.0)], None), (1, "a", None, [("x", -0.0)], None)], SCHEMA)
    assert rel.duplicate_rows(df, ["name"]).first().copies == 2
