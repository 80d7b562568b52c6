"""Live extraction against an in-process fake feed (made-up URLs and records)."""

import json

from pyspark.sql import functions as F

from larder.sources import feeds
from larder.sources.fetch import fetch_scans, lookup_records

PAGES = {
    "https://feed.example.test/a?page=1": {"data": [{"id": 1}, {"id": 2}], "links": {"next": "https://feed.example.test/a?page=2"}},
    "https://feed.example.test/a?page=2": {"data": [{"id": 3}], "links": {"next": None}},
    "https://feed.example.test/b?page=1": {"data": [{"id": 4}], "links": {"next": "https://feed.example.test/b?page=2"}},
}


def fake_fetch(url):
    page = PAGES.get(url)
    return json.dumps(page) if page is not None else None


def test_fetch_scans_follows_links_and_stops_on_failure(spark):
    starts = spark.createDataFrame([(1, "products", None, "https://feed.example.test/a?page=1"),
                                    (2, "products", None, "https://feed.example.test/b?page=1")],
                                   "scan_id bigint, feed string, chain string, url string")
    pages = fetch_scans(starts, fake_fetch)
    got = sorted((r.scan_id, r.page, r.body is None) for r in pages.collect())
    assert got == [(1, 1, False), (1, 2, False), (2, 1, False), (2, 2, True)]
    records = feeds.paged_scan(pages)
    assert sorted(r.id for r in records.collect()) == [1, 2, 3, 4]
    assert [(r.scan_id, r.failed_page) for r in feeds.scan_rejects(pages).collect()] == [(2, 2)]


def test_lookup_retries_and_reports_status(spark):
    def flaky(key):
        if key == 3:
            raise RuntimeError("made-up outage")
        return [{"gtin": str(key), "produktnavn": "x"}] * (key % 2)

    keys = spark.createDataFrame([(1,), (2,), (3,)], "gtin_key bigint")
    out = lookup_records(keys, flaky, attempts=2, backoff=lambda n: 0.0, parallelism=2)
    got = sorted((r.gtin_key, r.status, r.attempts) for r in out.collect())
    assert got == [(1, "found", 1), (2, "none", 1), (3, "failed", 2)]
    rec = out.filter(F.col("status") == "found").first().record
    assert json.loads(rec)["gtin"] == "1"
