"""The command line runs reports and the two end-to-end jobs."""

import datetime as dt

from pyspark.sql import functions as F

from larder.__main__ import main
from larder.sources import feeds


def test_report_writes_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "stores")
    assert main(["report", "dim_store", "--tables", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_a_weekly_refresh_adds_to_the_first_load(spark, data_root, tmp_path, capsys):
    tables, root = f"{data_root}/sf0.001", str(tmp_path / "grocery")
    inputs = ["--pages", f"{tables}/feed_pages.parquet", "--registry", f"{tables}/raw_registry.parquet", "--root", root]
    pages = spark.read.parquet(f"{tables}/feed_pages.parquet").where("feed = 'products'")
    records = feeds.paged_scan(pages, with_text=True)
    loaded = lambda: {str(r.batch_date): r["count"] for r in spark.read.parquet(f"{root}/raw/raw_listings").groupBy("batch_date").count().collect()}

    status = main(["first-load", "--chains", f"{tables}/chains.parquet", "--date", "2024-01-02", *inputs])
    assert status == bool(capsys.readouterr().err.strip())
    assert loaded() == {"2024-01-02": records.count()}
    main(["weekly-refresh", "--date", "2024-03-24", *inputs])
    recent = feeds.incremental_scan(records, cutoff=dt.date(2024, 3, 19)).count()
    assert recent > 0 and loaded() == {"2024-01-02": records.count(), "2024-03-19": recent}
    assert spark.read.parquet(f"{root}/star/fact_product").where(F.col("ean").isNull()).isEmpty()
