"""What changed over time: periods of unchanged listings and monthly price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.dates import utc_date
from larder.operators import relational as rel

LISTING_STATE = ["ean", "name", "ingredients", "weight", "weight_unit"]


def state_periods(versions: DataFrame, key: str, time: str, load: str, state: list[str]) -> DataFrame:
    """Merge neighbouring versions with the same state into periods.

    A key's versions follow ``time``; rows without a key or time are ignored.  Of several
    versions at one time the latest ``load`` counts, then the smallest state.  NULLs compare
    equal, and so do NaNs.  A period lasts until the next one starts (``valid_to``, NULL for
    the last), so periods leave no gaps, and a state that returns later opens a new one.
    """
    # Repeated loads of a version collapse before the shuffle; the window then sees one row per time.
    newest_first = F.struct((-F.unix_date(load)).alias("age"), F.struct(*state).alias("state"))
    single = (versions.where(F.col(key).isNotNull() & F.col(time).isNotNull())
              .groupBy(key, time).agg(F.min(newest_first).getField("state").alias("state")))
    ordered = Window.partitionBy(key).orderBy(time)
    starts = (single.withColumns({"first": F.row_number().over(ordered) == 1, "before": F.lag("state").over(ordered)})
              .where(F.col("first") | ~F.col("state").eqNullSafe(F.col("before"))))
    return starts.select(key, F.col(time).alias("valid_from"), F.lead(time).over(ordered).alias("valid_to"), "state.*")


def listing_history(raw_listings: DataFrame) -> DataFrame:
    """Periods in which a listing's barcode, name, ingredients and weight stayed the same."""
    return state_periods(raw_listings, "id", "updated_at", "batch_date", LISTING_STATE)


def monthly_price_change(raw_listings: DataFrame) -> DataFrame:
    """Price change per chain and month, every barcode compared with itself a month earlier.

    Loads repeat old history, so equal price points count once.  A barcode's price of a UTC
    month is the mean of its points; the chain's change is the geometric mean over barcodes
    that have a price in the month and in the one directly before.
    """
    points = (rel.filter_valid_key(raw_listings, "ean").where(F.col("store.code").isNotNull())
              .select("ean", F.col("store.code").alias("store_code"), F.inline("price_history"))
              .where("date is not null and price > 0 and price < double('infinity')")
              .distinct())
    monthly = (points.groupBy("ean", "store_code", F.trunc(utc_date("date"), "month").alias("month"))
               .agg(F.ln(F.avg("price")).alias("level")))
    ordered = Window.partitionBy("ean", "store_code").orderBy("month")
    changes = monthly.withColumns({"last_month": F.lag("month").over(ordered), "change": F.col("level") - F.lag("level").over(ordered)})
    return (changes.where(F.col("last_month") == F.add_months("month", -1))
            .groupBy("store_code", "month")
            .agg(F.count(F.lit(1)).alias("products"), F.exp(F.avg("change")).alias("price_change")))
