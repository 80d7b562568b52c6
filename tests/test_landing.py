"""Landing: line numbering from files, strict loading, NDJSON round trips.

Every record and object name below is made up for the tests.
"""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from larder import queries
from larder.plans import jobs
from larder.sources import landing

GOOD = json.dumps({"id": 1, "ean": "7000000000001", "name": "Test æøå", "weight": "2.5",
                   "nutrition": [{"display_name": "Fat", "amount": "1.5", "unit": "g"}],
                   "store": {"code": "S", "name": "Shop", "url": None, "logo": None},
                   "updated_at": "2024-01-02T00:30:00+02:00"})


def test_numbering_moves_no_line(spark, tmp_path):
    (tmp_path / "vda_product_data_20240207.ndjson").write_text('{"gtin": "1"}\n' * 3, encoding="utf-8")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the files were large
    try:
        lines = landing.read_landed(spark, str(tmp_path))
        plan = lines._jdf.queryExecution().executedPlan().toString()
        assert [r.line_no for r in lines.orderBy("line_no").collect()] == [1, 2, 3]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_read_landed_numbers_lines_per_file(spark, tmp_path):
    root = tmp_path / "landing"
    (root / "kassal_product_data_20240207.ndjson").mkdir(parents=True)
    texts = {"kassal_product_data_20240207.ndjson/part-0.json": [f'{{"id": {i}}}' for i in range(500)],
             "vda_product_data_20240207.ndjson": ["", '{"gtin": "1"}', ""]}
    for name, lines in texts.items():
        (root / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        got = landing.read_landed(spark, str(root)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.relpath(r.path.replace("file:", ""), root), {})[r.line_no] = r.value
    for name, lines in texts.items():
        assert by_file[name] == {i + 1: v for i, v in enumerate(lines)}


def _lines(spark, objects):
    rows = [(path, i + 1, v) for path, vals in objects.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "path string, line_no int, value string")


def test_strict_load_rejects_whole_objects(spark):
    base = "gs://bucket/landing/"
    lines = _lines(spark, {
        base + "kassal_product_data_20240207.ndjson": [GOOD, "", GOOD],
        base + "kassal_product_data_20240208.ndjson": [GOOD, '{"id": 1, "extra": 2}', "nope"],
        base + "kassal_product_data_20240209.ndjson": [GOOD, '{"id": 1.5}'],
        base + "kassal_product_data_20240210.ndjson": ['{"store": {"code": "S", "zip": 1}}'],
        base + "vda_product_data_20240207.ndjson": ['{"gtin": "1", "mengde": "1,5"}', '{"gtin": "2", "mengde": "abc"}'],
        base + "price_snapshot_20240207.ndjson": ['{"ean": "1"}'],
    })
    routes = landing.route_files(landing.objects(lines))
    status = {r.path.rsplit("/", 1)[1]: r for r in
              landing.check_objects(landing.read_lines(lines)).collect()}
    assert status["kassal_product_data_20240207.ndjson"].rows == 2
    bad = status["kassal_product_data_20240208.ndjson"]
    assert (bad.status, bad.first_bad_line, bad.reason) == ("rejected", 2, "unknown_field")
    assert status["kassal_product_data_20240209.ndjson"].reason == "bad_type"
    assert status["kassal_product_data_20240210.ndjson"].reason == "unknown_field"
    assert status["vda_product_data_20240207.ndjson"].status == "loaded"
    assert "price_snapshot_20240207.ndjson" not in status
    unrouted = routes.filter(F.col("schema").isNull()).collect()
    assert [r.table_name for r in unrouted] == ["price_snapshot"]
    statuses = landing.check_objects(landing.read_lines(lines))
    reg = {r.gtin: r.mengde for r in landing.accepted_records(landing.read_lines(lines), statuses, "registry").collect()}
    assert reg == {"1": 1.5, "2": None}
    lst = landing.accepted_records(landing.read_lines(lines), statuses, "listings").first()
    assert lst.weight == 2.5 and float(lst.nutrition[0].amount) == 1.5 and lst.labels == []


def test_reload_batch_is_idempotent_in_replace_mode(spark, tmp_path):
    base = "gs://bucket/landing/"
    lines = _lines(spark, {base + "kassal_product_data_20240207.ndjson": [GOOD, GOOD],
                           base + "kassal_product_data_2024-02-07.ndjson": [GOOD]})
    raw = str(tmp_path / "raw")
    for _ in range(2):
        out = jobs.reload_batch(lines, "2024-02-07", raw, replace=True)
        report = out["report"].collect()
    assert [(r.table_name, r.files_loaded, r.rows_loaded) for r in report] == [("kassal_product_data", 1, 2)]
    assert spark.read.parquet(f"{raw}/raw_listings").count() == 2


def test_bulk_load_file_is_all_or_nothing(spark, tmp_path):
    good = tmp_path / "kassal_product_data_20240103.ndjson"
    good.write_text("\n".join([GOOD, "", GOOD, GOOD]) + "\n", encoding="utf-8")
    bad = tmp_path / "kassal_product_data_20240104.ndjson"
    bad.write_text("\n".join([GOOD, '{"id": "x"}']) + "\n", encoding="utf-8")
    table = str(tmp_path / "raw_listings")
    assert jobs.bulk_load_file(spark, str(good), "listings", table, "2024-01-03") == ("loaded", 3)
    assert jobs.bulk_load_file(spark, str(bad), "listings", table, "2024-01-04") == ("failed", 0)
    assert spark.read.parquet(table).count() == 3


def test_bulk_load_of_listed_lines_is_all_or_nothing(spark, tmp_path):
    lines = _lines(spark, {"in/a_20240103.ndjson": [GOOD, "", GOOD], "in/b_20240103.ndjson": [GOOD, "nope"], "in/c_20240103.ndjson": [""]})
    table = str(tmp_path / "raw_listings")
    assert jobs.bulk_load(lines, "in/b_20240103.ndjson", "listings", table, "2024-01-03") == ("failed", 0)
    assert not os.path.exists(table)
    assert jobs.bulk_load(lines, "in/a_20240103.ndjson", "listings", table, "2024-01-03") == ("loaded", 2)
    assert jobs.bulk_load(lines, "in/c_20240103.ndjson", "listings", table, "2024-01-03") == ("loaded", 0)
    assert [(r.id, r.ean, str(r.batch_date)) for r in spark.read.parquet(table).collect()] == [(1, "7000000000001", "2024-01-03")] * 2


def test_lookup_keys_come_from_accepted_listings_of_the_date(spark, tmp_path):
    base = queries.LANDING_PREFIX
    barcodes = lambda *values: [json.dumps({"ean": x}) for x in values]
    lines = _lines(spark, {
        base + "kassal_product_data_20240207.ndjson": barcodes("0012", "12", "", None, "x1", "7038010000010"),
        base + "more/kassal_product_data_20240207.ndjson": barcodes("13") + ["nope"],  # rejected whole
        base + "kassal_product_data_20240208.ndjson": barcodes("14"),
        base + "vda_product_data_20240207.ndjson": [json.dumps({"gtin": "15"})]})
    lines.write.parquet(str(tmp_path / "landed_lines.parquet"))
    assert sorted(r.gtin_key for r in queries.landed_lookup_keys(spark, str(tmp_path)).collect()) == [12, 7038010000010]


def test_csv_uploads_at_any_depth(spark, tmp_path):
    # Vendor names and location numbers made up for the test.
    deep = tmp_path / "uploads" / "2024" / "03"
    deep.mkdir(parents=True)
    (deep / "vendors.csv").write_text("vendor,gln\nFjord Mat,7080000000001\nBær AS,7080000000002\n", encoding="utf-8")
    (tmp_path / "uploads" / "notes.txt").write_text("not a csv\n", encoding="utf-8")
    rows = landing.read_csv_uploads(spark, str(tmp_path / "uploads")).collect()
    assert sorted((r.vendor, r.gln) for r in rows) == [("Bær AS", "7080000000002"), ("Fjord Mat", "7080000000001")]
    assert all(r.path.endswith("vendors.csv") for r in rows)


def test_landing_round_trip_is_exact(spark, data_root, tmp_path):
    from tests.helpers import rows
    raw = spark.read.parquet(f"{data_root}/sf0.01/raw_listings.parquet").drop("batch_date")
    root = tmp_path / "landing"
    landing.write_ndjson(raw, str(root / "kassal_product_data_20240207.ndjson"))
    lines = landing.read_landed(spark, str(root))
    good = landing.read_lines(lines)
    status = landing.check_objects(good)
    assert {r.status for r in status.collect()} == {"loaded"}
    back = landing.accepted_records(good, status, "listings", keep=())
    # A NULL array is written as null and loads back as an empty array.
    arrays = [f.name for f in raw.schema.fields if f.dataType.typeName() == "array"]
    expected = raw.select(*[F.coalesce(F.col(c), F.array().cast(raw.schema[c].dataType)).alias(c)
                            if c in arrays else F.col(c) for c in raw.columns])
    assert rows(back.select(*raw.columns)) == rows(expected)
