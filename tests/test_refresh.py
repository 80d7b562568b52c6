"""The weekly run lands and loads exactly the recent records, then checks the star."""

import datetime as dt

from pyspark.sql import functions as F

from larder.plans import refresh
from larder.sources import feeds


def test_incremental_refresh_loads_the_recent_records(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    pages = spark.read.parquet(f"{folder}/feed_pages.parquet").filter(F.col("feed") == "products")
    registry = spark.read.parquet(f"{folder}/raw_registry.parquet")
    run_ts = dt.datetime(2024, 3, 24, 12, tzinfo=dt.timezone.utc)
    out = refresh.incremental_refresh(spark, pages, registry, None, None, str(tmp_path), run_ts, days=5)
    recent = feeds.incremental_scan(feeds.paged_scan(pages, with_text=True), cutoff=dt.date(2024, 3, 19))
    loads = {r.table_name: r for r in out["loads"].collect()}
    assert loads["kassal_product_data"].rows_loaded == recent.count()
    assert loads["kassal_product_data"].files_rejected == 0
    raw = spark.read.parquet(str(tmp_path / "raw" / "raw_listings"))
    assert sorted(r.id for r in raw.collect()) == sorted(r.id for r in recent.collect())
    assert {r.batch_date for r in raw.select("batch_date").distinct().collect()} == {dt.date(2024, 3, 19)}
    assert out["report"].count() == 23


def test_a_retried_refresh_adds_nothing(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    pages = spark.read.parquet(f"{folder}/feed_pages.parquet").filter(F.col("feed") == "products")
    registry = spark.read.parquet(f"{folder}/raw_registry.parquet")
    run_ts = dt.datetime(2024, 3, 24, 12, tzinfo=dt.timezone.utc)
    for _ in range(2):
        refresh.incremental_refresh(spark, pages, registry, None, None, str(tmp_path), run_ts, days=5)
    raw = spark.read.parquet(str(tmp_path / "raw" / "raw_listings"))
    recent = feeds.incremental_scan(feeds.paged_scan(pages, with_text=True), cutoff=dt.date(2024, 3, 19))
    assert raw.count() == recent.count()


def test_a_quiet_week_still_builds_and_checks_the_star(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    pages = spark.read.parquet(f"{folder}/feed_pages.parquet").filter(F.col("feed") == "products")
    registry = spark.read.parquet(f"{folder}/raw_registry.parquet")
    raw = spark.read.parquet(f"{folder}/raw_listings.parquet")
    out = refresh.incremental_refresh(spark, pages, registry, raw, registry, str(tmp_path), dt.datetime(2030, 1, 1))
    assert out["report"].count() == 23 and out["fact_product"].count() > 0


def test_a_rejected_object_fails_the_report(spark, tmp_path):
    import json

    import pytest

    from larder.plans import publish
    # Made-up feed page whose record has a field that no schema knows.
    body = json.dumps({"data": [{"id": 1, "ean": "7", "surprise": 1, "created_at": "2024-03-20T00:00:00+01:00"}], "links": {"next": None}})
    pages = spark.createDataFrame([(1, "products", None, 1, body)], "scan_id long, feed string, chain string, page int, body string")
    registry = spark.createDataFrame([], "gtin string, batch_date date")
    out = refresh.incremental_refresh(spark, pages, registry, None, None, str(tmp_path), dt.datetime(2024, 3, 24))
    assert [r.gtin_key for r in out["misses"].collect()] == [7]
    assert out["rejected"].count() == 1
    with pytest.raises(publish.QualityCheckFailed, match="landed objects load"):
        publish.enforce(out["report"])


def test_initial_load_keeps_store_pages_without_a_chain(spark, tmp_path):
    import json
    page = lambda i: json.dumps({"data": [{"id": i, "name": f"s{i}"}], "links": {"next": None}})
    schema = "scan_id long, feed string, chain string, page int, body string"
    stores = spark.createDataFrame([(1, "stores", None, 1, page(1)), (2, "stores", "A", 1, page(2)), (3, "stores", "B", 1, page(3))], schema)
    chains = spark.createDataFrame([("A",)], "code string")
    registry = spark.createDataFrame([], "gtin string, batch_date date")
    refresh.initial_load(spark, spark.createDataFrame([], schema), stores, chains, registry, str(tmp_path), dt.datetime(2024, 3, 24))
    assert sorted(r.id for r in refresh.raw_table(spark, str(tmp_path / "raw"), "stores").collect()) == [1, 2]


def test_registry_refresh_lands_and_loads_what_it_finds(spark, data_root, tmp_path):
    from larder.plans import refresh
    tables = [spark.read.parquet(f"{data_root}/odd/{name}.parquet") for name in ("raw_listings", "raw_registry")]
    for _ in range(2):  # a second run replaces what the first loaded
        out = refresh.registry_refresh(spark, *tables, str(tmp_path))
    found = {r.batch_date: r.records for r in out["lookups"].groupBy("batch_date").agg({"records": "sum"})
             .withColumnRenamed("sum(records)", "records").collect() if r.records}
    assert found and {r.batch_date: r["count"] for r in out["loaded"].groupBy("batch_date").count().collect()} == found
    assert {r.status for r in out["status"].collect()} == {"loaded"}
    stamps = {p.name for p in (tmp_path / "landing").iterdir()}
    assert stamps == {f"vda_product_data_{d:%Y%m%d}.ndjson" for d in found}
