"""Date helpers for feed cut-offs and batch stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: Column | str) -> Column:
    """Calendar date of an ISO-8601 string in the string's own offset.

    Takes the first ten characters, so ``2024-01-02T00:30:00+02:00`` is
    2024-01-02; converting to a UTC timestamp first could shift the day.  NULL
    when missing or not a date.
    """
    head = _col(c).substr(1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), head.try_cast("date"))


def to_instant(c: Column | str) -> Column:
    """The instant of an ISO-8601 timestamp string with an offset (or ``Z``)."""
    return _col(c).try_cast("timestamp")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / 86_400_000_000).cast("int"))


def batch_window(run_ts: Column | str, days: int = 5) -> tuple[Column, Column]:
    """Extraction cutoff and batch stamp of a run.

    The cutoff is the UTC calendar date of the run minus ``days``; the stamp
    that names landed objects is the cutoff's date as ``yyyyMMdd``.
    """
    cutoff = F.date_sub(utc_date(run_ts), days)
    return cutoff, F.date_format(cutoff, "yyyyMMdd")
