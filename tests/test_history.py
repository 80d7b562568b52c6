"""Histories, price changes, field profiles and allergen conflicts on rows made up here."""

import datetime as dt
import math

import duckdb
import pytest

from larder import queries as q
from tests.helpers import duck


def _filled(value, kind):
    if isinstance(value, dict):
        return any(x is not None for x in value.values())
    return bool(value.strip(" \t\r\n")) if isinstance(value, str) else len(value) > 0 if isinstance(value, list) else value is not None


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_field_profile_equals_a_walk_over_all_rows(spark, data_root, sf):
    expected = {}
    for name in ("raw_listings", "raw_registry", "raw_stores"):
        table = duckdb.sql(f"SELECT * FROM '{data_root}/{sf}/{name}.parquet'")
        loads = {}
        for row in table.fetchall():
            record = dict(zip(table.columns, row))
            loads.setdefault(record.pop("batch_date"), []).append(record)
        before = {}
        for date, records in sorted(loads.items()):
            for column in records[0]:
                filled = sum(_filled(r[column], column) for r in records)
                expected[name, date, column] = (len(records), filled, filled / len(records), before.get(column))
                before[column] = filled / len(records)
    found = {(r.table_name, r.batch_date, r.column_name): tuple(r[3:]) for r in q.field_completeness(spark, f"{data_root}/{sf}").collect()}
    assert found == expected


def test_upserting_a_batch_again_stores_nothing_more(spark, data_root, tmp_path):
    from larder.plans import upsert
    raw = spark.read.parquet(f"{data_root}/sf0.001/raw_listings.parquet")
    table = str(tmp_path / "latest")
    first = upsert.upsert_batches(spark, raw, table)
    stored, current = spark.read.parquet(table).count(), first.count()
    upsert.upsert_batches(spark, raw, table)
    assert spark.read.parquet(table).count() == stored
    assert upsert.current_listings(spark, table).count() == current == duck(f"{data_root}/sf0.001").execute(
        "SELECT count(DISTINCT ean) FROM raw_listings WHERE ean <> ''").fetchone()[0]


def test_parts_in_nested_folders_belong_to_their_object(spark):
    from larder.sources import landing
    paths = ["gs://b/vda_product_data_20240207.ndjson/batch=1/part-0.json", "gs://b/x.ndjson/kassal_store_data.ndjson/a/b/c", "gs://b/kassal_product_data_20240207.ndjson",
             "gs://b/other/part-0.json"]
    lines = spark.createDataFrame([(p, 1, "{}") for p in paths], "path string, line_no int, value string")
    found = {r.path: (r.table_name, r.schema) for r in landing.route_files(landing.objects(lines)).collect()}
    assert found == {paths[0]: ("vda_product_data", "registry"), paths[1]: ("kassal_store_data", "stores"), paths[2]: ("kassal_product_data", "listings")}
    assert {r.path for r in landing.discover_batch(landing.objects(lines), "gs://b/", "20240207").collect()} == {paths[0], paths[2]}
