"""Helpers shared by the jobs: the reporting clock and derived time ranges."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from yieldlab.session import resolve_as_of

TS_FORMAT = "%Y-%m-%d %H:%M:%S"


def clock(spark: SparkSession, as_of: str | None) -> datetime:
    return datetime.strptime(resolve_as_of(spark, as_of), TS_FORMAT)


def fmt(ts: datetime) -> str:
    return ts.strftime(TS_FORMAT)


def last_hours(spark: SparkSession, as_of: str | None, hours: int = 24) -> tuple[str, str]:
    """[as_of - hours, as_of) as strings."""
    end = clock(spark, as_of)
    return fmt(end - timedelta(hours=hours)), fmt(end)


def months_before(ts: datetime, months: int) -> datetime:
    """The same instant ``months`` calendar months earlier (day clipped to month length)."""
    y, m = divmod(ts.year * 12 + (ts.month - 1) - months, 12)
    m += 1
    day = ts.day
    while True:
        try:
            return ts.replace(year=y, month=m, day=day)
        except ValueError:
            day -= 1


def previous_month(spark: SparkSession, as_of: str | None) -> tuple[str, str]:
    """The calendar month before the one holding the last instant before ``as_of``."""
    end = clock(spark, as_of)
    last = end - timedelta(microseconds=1)
    start = last.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    return fmt(start), fmt(end)


def report_year(spark: SparkSession, as_of: str | None) -> int:
    """Year of the last instant before ``as_of``."""
    return (clock(spark, as_of) - timedelta(microseconds=1)).year
