"""Command line: run a report or a job over a folder of tables.

    python -m larder report merge_products --tables /data/raw [--out /data/out/merged]
    python -m larder rebuild-star --listings /data/raw_listings --registry /data/raw_registry --out /data/star
    python -m larder reload-batch --landing /data/landing --date 2024-02-07 --raw /data/raw [--replace]
    python -m larder first-load --pages /data/feed_pages --chains /data/chains --registry /data/registry --root /data/grocery
    python -m larder weekly-refresh --pages /data/feed_pages --registry /data/registry --root /data/grocery [--date 2024-03-24]

``first-load`` and ``weekly-refresh`` take stored response pages of the feeds and a snapshot of the
registry, and keep landed objects, raw tables and the star below ``--root``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import DataFrame

from larder import queries
from larder.plans import publish, refresh
from larder.session import build_session


def _reports() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(queries, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == queries.__name__)


def _run_time(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def _checked(report: DataFrame) -> int:
    """Show the checks; 1 if any of them failed."""
    report.show(50, truncate=False)
    try:
        publish.enforce(report)
    except publish.QualityCheckFailed as err:
        print(err, file=sys.stderr)
        return 1
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="larder", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument("--input-bytes", type=int, default=None,
                        help="size of the input, to size shuffle partitions")
    sub = parser.add_subparsers(dest="command", required=True)

    rep = sub.add_parser("report", help="run one report over a folder of <table>.parquet files")
    rep.add_argument("name", choices=_reports())
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out", help="write the result as Parquet here instead of printing it")

    star = sub.add_parser("rebuild-star", help="rebuild and check the star schema")
    star.add_argument("--listings", required=True)
    star.add_argument("--registry", required=True)
    star.add_argument("--out", required=True)

    reload = sub.add_parser("reload-batch", help="load one date's landed objects into the raw tables")
    reload.add_argument("--landing", required=True)
    reload.add_argument("--date", required=True, help="batch date, yyyy-MM-dd")
    reload.add_argument("--raw", required=True)
    reload.add_argument("--replace", action="store_true", help="replace the date instead of appending")

    first = sub.add_parser("first-load", help="load all listings and stores of the feeds and build the star")
    first.add_argument("--chains", required=True, help="table of the chains whose stores are loaded")
    weekly = sub.add_parser("weekly-refresh", help="load the listings created lately and rebuild the star")
    weekly.add_argument("--days", type=int, default=5, help="how far the run looks back")
    weekly.add_argument("--listings", help="raw listings kept elsewhere, read but never changed")
    for job in (first, weekly):
        job.add_argument("--pages", required=True, help="table of stored feed responses")
        job.add_argument("--registry", required=True, help="snapshot of the supplier registry")
        job.add_argument("--root", required=True, help="folder that the runs keep their tables in")
        job.add_argument("--date", type=_run_time, default=dt.datetime.now(dt.timezone.utc), help="UTC date of the run (default: today)")

    args = parser.parse_args(argv)
    spark = build_session(args.master, input_bytes=args.input_bytes)

    if args.command == "report":
        df = getattr(queries, args.name)(spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)
        return 0
    if args.command == "rebuild-star":
        return _checked(publish.rebuild_star(spark.read.parquet(args.listings), spark.read.parquet(args.registry), args.out)[1])
    if args.command in ("first-load", "weekly-refresh"):
        pages, registry = spark.read.parquet(args.pages), spark.read.parquet(args.registry)
        products = pages.where("feed = 'products'")
        if args.command == "first-load":
            result = refresh.initial_load(spark, products, pages.where("feed = 'stores'"), spark.read.parquet(args.chains),
                                          registry, args.root, args.date)
        else:
            listings = spark.read.parquet(args.listings) if args.listings else None
            result = refresh.incremental_refresh(spark, products, registry, listings, None, args.root, args.date, args.days)
        result["loads"].show(truncate=False)
        return _checked(result["report"])
    from larder.plans import jobs
    from larder.sources import landing
    out = jobs.reload_batch(landing.read_landed_batch(spark, args.landing, jobs.stamp_of(args.date)), args.date, args.raw,
                            replace=args.replace)
    out["report"].show(truncate=False)
    out["rejected"].show(truncate=False)
    out["unrouted"].show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
