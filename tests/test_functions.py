"""Column functions on small hand-made rows, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from larder.functions import (SENTINEL, batch_window, canonical_json, hash_key, integer_key,
                              iso_date, join_matching, normalize_vendor, parse_decimal_comma,
                              prefer_complete, row_id)


def test_join_matching_keeps_order_and_skips_nulls(spark):
    df = spark.createDataFrame(
        [([("YES", "Milk"), ("NO", "Egg"), ("CAN_CONTAIN_TRACES", "Nuts"), ("YES", None)],),
         ([("NO", "Egg")],), ([],), (None,), ([("yes", "Milk")],)],
        "a array<struct<contains: string, display_name: string>>")
    got = [r[0] for r in df.select(join_matching("a", "contains", ["YES", "CAN_CONTAIN_TRACES"],
                                                 "display_name")).collect()]
    assert got == ["Milk, Nuts", None, None, None, None]


def test_parse_decimal_comma(spark):
    df = spark.createDataFrame([("1,5",), ("2",), ("1.234,5",), ("abc",), ("",), ("1d",), (None,), ("-0,25",)], "s string")
    assert [r[0] for r in df.select(parse_decimal_comma("s")).collect()] == \
        [1.5, 2.0, None, None, None, None, None, -0.25]


def test_normalize_vendor_needs_no_space_before_the_suffix(spark):
    names = ["Fjord as", "Fjord A/S", "Fjord AS.", "Fjord AS (Stabburet)", "Tapas", "Nord ASA",
             "Fjord Holding AS", "AS", "Bær AB \t", None]
    df = spark.createDataFrame([(n,) for n in names], "v string")
    got = [r[0] for r in df.select(normalize_vendor("v")).collect()]
    assert got == ["FJORD", "FJORD", "FJORD", "FJORD", "TAP", "NORD A", "FJORD HOLDING", "", "BÆR", None]


def test_normalize_vendor_whole_word(spark):
    names = ["Tapas", "Nord ASA", "Fjord A/S", "Fjord AS (Stabburet)", "AS", "Fjord AS."]
    df = spark.createDataFrame([(n,) for n in names], "v string")
    got = [r[0] for r in df.select(normalize_vendor("v", whole_word=True)).collect()]
    assert got == ["TAPAS", "NORD ASA", "FJORD", "FJORD", "", "FJORD"]


def test_canonical_json_and_hash(spark):
    df = spark.createDataFrame([([(1, None, "Dairy")], "x"), (None, "x"), ([(2, 0, "Bær")], None)],
                               "c array<struct<id: bigint, depth: bigint, name: string>>, r string")
    out = df.select(canonical_json("c").alias("j"), hash_key(canonical_json("c"), "r").alias("h")).collect()
    assert out[0].j == '[{"id":1,"depth":null,"name":"Dairy"}]'
    assert out[1].j == "[]"
    assert out[2].j == '[{"id":2,"depth":0,"name":"Bær"}]'
    assert out[2].h == SENTINEL
    assert len(out[0].h) == 32 and out[0].h == out[0].h.lower()


def test_hash_key_empty_string_is_a_value(spark):
    df = spark.createDataFrame([("",), (None,)], "v string")
    got = [r[0] for r in df.select(hash_key("v")).collect()]
    assert got == ["d41d8cd98f00b204e9800998ecf8427e", SENTINEL]


def test_row_id_is_uuid_shaped_md5(spark):
    df = spark.createDataFrame([("7000000000010",)], "e string")
    rid = df.select(row_id("e")).first()[0]
    assert [len(p) for p in rid.split("-")] == [8, 4, 4, 4, 12]


def test_integer_key(spark):
    df = spark.createDataFrame([("007",), ("7",), ("",), (None,), ("x7",), (" 12 ",), ("+3",)], "e string")
    assert [r[0] for r in df.select(integer_key("e")).collect()] == [7, 7, None, None, None, 12, 3]


def test_iso_date_keeps_the_strings_own_day(spark):
    df = spark.createDataFrame([("2024-01-02T00:30:00+02:00",), ("junk",), (None,), ("2024-13-40T00:00:00Z",)], "s string")
    assert [r[0] for r in df.select(iso_date("s")).collect()] == [dt.date(2024, 1, 2), None, None, None]


def test_batch_window(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 0, 0),)], "t timestamp")
    cutoff, stamp = batch_window("t", 5)
    r = df.select(cutoff.alias("c"), stamp.alias("s")).first()
    assert r.c == dt.date(2024, 1, 2) and r.s == "20240102"


def test_prefer_complete_never_mixes_sources(spark):
    df = spark.createDataFrame([(500.0, None, 0.5, "kg"), (500.0, None, None, None), (1.0, "g", 2.0, "kg")],
                               "lw double, lu string, rw double, ru string")
    pair = prefer_complete(["lw", "lu"], ["rw", "ru"], ["w", "u"])
    got = [tuple(r[0]) for r in df.select(pair).collect()]
    assert got == [(0.5, "kg"), (None, None), (1.0, "g")]


def test_dates_do_not_depend_on_the_session_time_zone(spark):
    df = spark.createDataFrame([("2024-01-06T23:30:00Z",)], "s string").select(F.col("s").cast("timestamp").alias("t"))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        cutoff, stamp = batch_window("t", 5)
        r = df.select(cutoff.alias("c"), stamp.alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r.c == dt.date(2024, 1, 1) and r.s == "20240101"


def _python_clean(name, whole_word):
    import re
    ws = "[ \\t\\n\\f\\r]"
    alts = "|".join(re.escape(s) for s in ["A/S", "AS", "AS.", "AB", "SA", "SA.", "AS (STABBURET)",
                                           "STORHUSHOLDNING.", "HOLDING"])
    lead = f"(?:^|{ws}+)" if whole_word else f"{ws}*"
    return re.sub(f"{lead}(?:{alts}){ws}*\\Z", "", name.upper(), count=1)


def test_normalize_vendor_matches_a_python_model(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    parts = st.sampled_from(["Fjord", "Nord", "Tapas", "AS", "A/S", "AS.", "AB", "SA", "SA.", "ASA",
                             "(Stabburet)", "Holding", "Storhusholdning.", " ", "\t", "\n", "ø", "Bær"])

    @settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(st.lists(parts, max_size=5).map("".join), min_size=1, max_size=30))
    def check(names):
        df = spark.createDataFrame([(n,) for n in names], "v string")
        got = df.select(normalize_vendor("v").alias("a"), normalize_vendor("v", whole_word=True).alias("b")).collect()
        for name, r in zip(names, got):
            assert r.a == _python_clean(name, False), name
            assert r.b == _python_clean(name, True), name

    check()
