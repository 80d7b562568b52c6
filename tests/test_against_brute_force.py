"""Feed and landing reports equal plain-Python walks of the same tables."""

import datetime as dt

import pytest

from larder import queries as q
from tests import brute

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("sf", FOLDERS)
def test_paged_scan_and_rejects(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    recs, cuts = brute.walk(folder, "products")
    expected = sorted((s, p, i, r.get("id"), r.get("ean")) for s, p, i, r in recs)
    got = sorted((r.scan_id, r.page, r.pos, r.id, r.ean) for r in q.paged_scan(spark, folder).collect())
    assert got == expected
    _, store_cuts = brute.walk(folder, "stores")
    got_cuts = sorted((r.scan_id, r.failed_page, r.pages_lost) for r in q.feed_scan_rejects(spark, folder).collect())
    assert got_cuts == sorted(cuts + store_cuts)


@pytest.mark.parametrize("sf", FOLDERS)
def test_incremental_scan(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    expected = sorted((s, p, i, rid, day, cut) for s, p, i, rid, day, cut in brute.incremental(folder))
    got = sorted((r.scan_id, r.page, r.pos, r.id, r.created_date, r.cutoff)
                 for r in q.incremental_scan(spark, folder).collect())
    assert got == expected


@pytest.mark.parametrize("sf", FOLDERS)
def test_grouped_scan(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    recs, _ = brute.walk(folder, "stores")
    import duckdb
    chains = {r[0] for r in duckdb.sql(f"SELECT code FROM '{folder}/chains.parquet'").fetchall()}
    scan_chain = {s: next(iter(pg.values()))[1] for s, pg in brute.pages(folder).items()}
    expected = sorted((scan_chain[s], s, p, i, r.get("id"), r.get("group"))
                      for s, p, i, r in recs if scan_chain[s] in chains)
    got = sorted((r.chain, r.scan_id, r.page, r.pos, r.id, r.store_group)
                 for r in q.grouped_scan(spark, folder).collect())
    assert got == expected


@pytest.mark.parametrize("sf", FOLDERS)
def test_routing_reports(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    lines = brute.lines(folder)
    paths = {p for p, _, _ in lines}
    routed = {p: brute.route(p) for p in paths if brute.route(p) is not None}
    got = {r.path: (r.table_name, r.schema) for r in q.route_files(spark, folder).collect()}
    assert got == {p: (brute.table_name(p), None if k == "unrouted" else k) for p, k in routed.items()}
    unrouted = {r.path: r.lines for r in q.unrouted_files(spark, folder).collect()}
    assert unrouted == {p: sum(1 for x, _, _ in lines if x == p) for p, k in routed.items() if k == "unrouted"}
    kept = sorted((p, n, v) for p, n, v in lines if p in routed and v != "")
    assert sorted(tuple(r) for r in q.read_lines(spark, folder).collect()) == kept
    selected = sorted(r.path for r in q.discover_batch(spark, folder).collect())
    assert selected == sorted(p for p in paths if p.startswith(q.LANDING_PREFIX)
                              and (p.endswith("20240207.ndjson") or p.rsplit("/", 1)[0].endswith("20240207.ndjson")))


@pytest.mark.parametrize("sf", FOLDERS)
def test_csv_uploads(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    lines = brute.lines(folder)
    csv = {}
    for p, n, v in lines:
        if p.startswith(q.UPLOAD_PREFIX) and p.endswith(".csv"):
            csv.setdefault(p, {})[n] = v
    expected = []
    for p, rows in csv.items():
        header = rows[1].split(",")
        for n, v in rows.items():
            if n > 1 and v != "":
                rec = dict(zip(header, v.split(",")))
                expected.append((p, n, rec.get("vendor"), rec.get("gln")))
    got = sorted(tuple(r) for r in q.scan_csv_uploads(spark, folder).collect())
    assert got == sorted(expected)


def test_batch_window(spark, data_root):
    folder = f"{data_root}/sf0.01"
    first = {}
    for s, pg in brute.pages(folder).items():
        fetched = pg[min(pg)][2].astimezone(dt.timezone.utc)
        cutoff = fetched.date() - dt.timedelta(days=5)
        first[s] = (cutoff, fetched.date() - dt.timedelta(days=2), cutoff.strftime("%Y%m%d"))
    got = {r.scan_id: (r.cutoff, r.reload_cutoff, r.stamp) for r in q.batch_window(spark, folder).collect()}
    assert got == first
