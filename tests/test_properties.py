"""Properties: a Python model of latest-per-barcode, re-appending, upserting."""

import datetime as dt
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder import queries as q
from larder.plans import publish
from tests.helpers import rows

EANS = st.sampled_from(["1", "01", "1 ", " ", "", None, "2"])
TIMES = st.one_of(st.none(), st.integers(1, 4).map(lambda d: dt.datetime(2024, 1, d)))
IDS = st.one_of(st.none(), st.integers(1, 5))


def _model(records):
    """Latest listing per valid barcode: newest time (NULL last), then larger id (NULL last)."""
    best = {}
    for r in records:
        if r["ean"] in (None, ""):
            continue
        key = (r["updated_at"] is not None, r["updated_at"] or dt.datetime.min,
               r["id"] is not None, r["id"] or 0)
        cur = best.get(r["ean"])
        if cur is None or key > cur[0]:
            best[r["ean"]] = (key, r)
        elif key == cur[0]:
            best[r["ean"]] = (key, None)  # a full tie: any tied row may win
    return best


def test_appending_a_batch_again_changes_no_star_table(spark, data_root, tmp_path):
    raw = spark.read.parquet(f"{data_root}/sf0.01/raw_listings.parquet")
    reg = spark.read.parquet(f"{data_root}/sf0.01/raw_registry.parquet")
    batch = raw.filter(F.col("batch_date") == F.lit("2024-02-07").cast("date"))
    once, _ = publish.rebuild_star(raw, reg, str(tmp_path / "once"))
    twice, _ = publish.rebuild_star(raw.unionByName(batch), reg.unionByName(reg), str(tmp_path / "twice"))
    for name in ["merge_products", "dim_category", "dim_vendor", "dim_price", "dim_store", "fact_product"]:
        assert rows(once[name]) == rows(twice[name]), name


def test_weekly_upserts_equal_a_full_rebuild(spark, data_root):
    folder = f"{data_root}/sf0.01"
    upserted = q.upsert_latest_listings(spark, folder)
    full = q.flatten_listings(spark, folder).select(*upserted.columns)
    assert rows(upserted) == rows(full)


def test_streamed_latest_equals_a_full_rebuild(spark, data_root):
    folder = f"{data_root}/sf0.01"
    streamed = q.stream_latest_listings(spark, folder)
    full = q.flatten_listings(spark, folder).select("ean", "product_id", "updated_at", "product_name",
                                                    "vendor_name", "current_price", "allergens")
    assert rows(streamed) == rows(full)


def test_upsert_and_stream_keep_every_barcode_on_odd_rows(spark, data_root):
    folder = f"{data_root}/odd"
    full = {r.ean: r.updated_at for r in q.flatten_listings(spark, folder).collect()}
    for report in (q.upsert_latest_listings, q.stream_latest_listings):
        got = {r.ean: r.updated_at for r in report(spark, folder).collect()}
        # Rows tied on every ordering key may differ; the winning time may not.
        assert got == full, report.__name__
