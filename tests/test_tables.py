"""Stored tables: replacing a table by what is read from it, folders of part files, shared folders."""

import os
import types

import pytest

from larder import queries
from larder.functions.text import parse_decimal_comma
from larder.plans import star
from larder.plans.upsert import compact, upsert_batches
from larder.session import checkpoint_root
from larder.sources import feeds, landing
from larder.sources.tables import materialize


def rows(df):
    return sorted(map(repr, df.collect()))


def test_a_table_can_be_replaced_by_a_result_read_from_it(spark, tmp_path):
    materialize(spark.range(10), str(tmp_path), "numbers_made_up")
    back = materialize(spark.table("numbers_made_up").where("id > 4"), str(tmp_path), "numbers_made_up")
    assert sorted(r.id for r in back.collect()) == [5, 6, 7, 8, 9]


@pytest.mark.parametrize("parts", [None, 3])
def test_stream_reads_a_file_and_a_folder(spark, data_root, tmp_path, parts):
    folder = f"{data_root}/sf0.001"
    if parts:
        folder = str(tmp_path)
        spark.read.parquet(f"{data_root}/sf0.001/raw_listings.parquet").repartition(parts).write.parquet(f"{folder}/raw_listings.parquet")
    got = queries.stream_latest_listings(spark, folder).select("ean", "product_id")
    assert rows(got) == rows(queries.flatten_listings(spark, folder).select("ean", "product_id"))


def test_a_later_upsert_continues_from_the_stored_table(spark, data_root, tmp_path):
    raw = spark.read.parquet(f"{data_root}/sf0.001/raw_listings.parquet")
    dates = sorted(r.batch_date for r in raw.select("batch_date").distinct().collect())
    early, late = raw.where(raw.batch_date < dates[3]), raw.where(raw.batch_date >= dates[3])
    full = rows(star.flatten_listings(raw).select("ean", "product_id", "updated_at"))
    root = str(tmp_path / "table")
    upsert_batches(spark, late, root)
    for _ in range(2):  # the second time changes nothing
        assert rows(upsert_batches(spark, early, root).select("ean", "product_id", "updated_at")) == full
    assert rows(compact(spark, root, str(tmp_path / "compact")).select("ean", "product_id", "updated_at")) == full


def test_pages_stored_after_the_last_one_are_no_failure(spark):
    # Made-up scan: page 1 points nowhere, yet a failed page 2 was stored.
    pages = spark.createDataFrame([(1, "products", None, 1, '{"data": [], "links": {"next": null}}'), (1, "products", None, 2, None)],
                                  "scan_id long, feed string, chain string, page int, body string")
    assert feeds.scan_rejects(pages).count() == 0


def test_a_decimal_with_a_line_break_is_no_number(spark):
    values = spark.createDataFrame([("1,5",), ("1,5\n",)], "v string").select(parse_decimal_comma("v").alias("v"))
    assert [r.v for r in values.collect()] == [1.5, None]


def test_only_the_wanted_date_is_read(spark, tmp_path):
    (tmp_path / "a b+c").mkdir()
    root = tmp_path / "a b+c"
    (root / "t_20240101.ndjson").write_text("{}\n[]\n")
    (root / "t_20240102.ndjson").mkdir()
    (root / "t_20240102.ndjson" / "part-0").write_text("{}\n")
    for stamp, lines in (("20240101", 2), ("20240102", 1), ("20240103", 0)):
        got = landing.read_landed_batch(spark, str(root), stamp)
        assert got.count() == lines
        assert all(stamp in os.path.basename(x) or lines == 1 for x in got.inputFiles())
        assert all("/a b+c/" in r.path for r in got.collect())


def test_a_cluster_needs_a_shared_folder():
    unset = types.SimpleNamespace(conf=types.SimpleNamespace(get=lambda key, default: default),
                                  sparkContext=types.SimpleNamespace(master="spark://made-up:7077", getCheckpointDir=lambda: None))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(unset)


def test_price_comparison(spark):
    # Made-up offers: (ean, chain, id, day, price).
    offers = [("1", "A", 1, 1, 5.0), ("1", "A", 2, 2, 7.0), ("1", "B", 3, 1, 7.0), ("1", "C", 4, 1, 9.0), ("1", "D", 5, 1, 1.0),
              ("1", "D", 6, 2, None), ("2", "A", 7, None, float("nan")), ("", "A", 8, 1, 1.0), ("3", None, 9, 1, 1.0)]
    raw = spark.createDataFrame(offers, "ean string, code string, id long, day int, current_price double").selectExpr(
        "ean", "named_struct('code', code) as store", "id", "timestamp_seconds(day) as updated_at", "current_price")
    assert [tuple(r) for r in star.price_comparison(raw).collect()] == [("1", 3, 7.0, 9.0, ["A", "B"])]


def test_history_points_keep_every_element(spark, data_root):
    folder = f"{data_root}/sf0.001"
    merged = queries.merge_products(spark, folder)
    expected = merged.selectExpr("sum(size(price_history))").first()[0]
    assert queries.price_history_points(spark, folder).count() == expected
