"""Streams and upserts end where a full rebuild ends, whatever the arrival order."""

import datetime as dt

from larder.plans import star
from larder.plans.upsert import upsert_batches
from larder.streaming.ingest import read_ingested, stream_ingest
from larder.streaming.latest import read_latest, run_latest_stream


def _expected(raw):
    flat = star.flatten_listings(raw)
    return sorted((r.ean, r.product_id) for r in flat.collect())


def test_small_objects_share_a_micro_batch(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for n in range(40):  # records made up for the test
        (landing / f"kassal_product_data_202401{n:02}.ndjson").write_text(f'{{"id": {n}}}\n{{"id": {n}}}\n', encoding="utf-8")
    for limit, batches in ((10_000, 1), (400, 3)):
        out = tmp_path / str(limit)
        for _ in range(2):
            stream_ingest(spark, str(landing), f"{out}/checkpoint", f"{out}/rows", f"{out}/rejects", max_bytes=limit)
        assert sorted(r.id for r in read_ingested(spark, f"{out}/rows").collect()) == sorted([*range(40)] * 2)
        assert len(list((out / "rows").glob("batch_id=*"))) == batches
