"""Feed page scans on hand-made responses; the URLs are made up for the tests."""

import datetime as dt
import json

from larder.sources import feeds


FAILED = object()


def _page(scan, page, records, nxt=True, body=None, feed="products", chain=None):
    if body is FAILED:
        body = None
    elif body is None:
        link = f"https://feed.example.test/p?page={page + 1}" if nxt else None
        body = json.dumps({"data": records, "links": {"next": link}})
    return (scan, feed, chain, page, dt.datetime(2024, 1, 7), body)


SCHEMA = "scan_id bigint, feed string, chain string, page int, fetched_at timestamp, body string"


def test_failed_page_ends_the_scan(spark):
    pages = spark.createDataFrame([
        _page(1, 1, [{"id": 1}, {"id": 2}]), _page(1, 2, None, body=FAILED), _page(1, 3, [{"id": 3}]),
        _page(2, 1, [{"id": 4}], nxt=False), _page(2, 2, [{"id": 5}]),
        _page(3, 1, [{"id": 6}]), _page(3, 2, None, body='{"data": [{"id": 7}'),
        _page(4, 1, [{"id": 8}]), _page(4, 3, [{"id": 9}]),
        _page(5, 1, None, body='{"links": {"next": null}}')], SCHEMA)
    got = sorted(r.id for r in feeds.paged_scan(pages).collect())
    assert got == [1, 2, 4, 6, 8]
    rejects = {r.scan_id: (r.failed_page, r.pages_lost) for r in feeds.scan_rejects(pages).collect()}
    assert rejects == {1: (2, 1), 3: (2, 0)}


def test_incremental_scan_stops_at_first_older_record(spark):
    recs = [{"id": i, "created_at": f"2024-01-0{d}T10:00:00+01:00"} for i, d in enumerate([3, 2, 1, 4])]
    pages = spark.createDataFrame([_page(1, 1, recs, nxt=False)], SCHEMA)
    records = feeds.paged_scan(pages, with_text=True)
    kept = feeds.incremental_scan(records, pages, days=5)
    assert sorted(r.id for r in kept.collect()) == [0, 1]
