"""Report windows resolved from the data.

Windows are computed by one global aggregate and applied as scalar subqueries,
so they stay inside the lazy plan: Spark runs the small aggregate first and
inlines the bound into the filter of the big side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dashboard shift: 07:00 to 19:00 of the newest day with data.
SHIFT_START_HOUR = 7
SHIFT_END_HOUR = 19


def day_start(ts: Column) -> Column:
    """Midnight of the calendar day of a TIMESTAMP_NTZ value, as TIMESTAMP_NTZ."""
    return F.to_date(ts).cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    """Start of the hour of a TIMESTAMP_NTZ value, computed without any time zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def month_start(ts: Column) -> Column:
    """First instant of the month of a TIMESTAMP_NTZ value."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def plus_hours(ts: Column, hours: int | Column) -> Column:
    h = hours if isinstance(hours, Column) else F.lit(hours)
    return ts + F.make_dt_interval(F.lit(0), h.cast("int"))


def newest_day(units: DataFrame) -> Column:
    """Scalar: calendar day of the newest test_time in ``units`` (null when empty).

    The newest unit row is also the newest run overall, so callers may pass the
    run table itself and skip the per-serial aggregation.
    """
    return F.to_date(units.select(F.max("test_time")).scalar())


def shift_bounds(units: DataFrame, start_hour: int = SHIFT_START_HOUR,
                 end_hour: int = SHIFT_END_HOUR) -> tuple[Column, Column]:
    """(start, end) scalar columns of the dashboard window on the newest day."""
    day = newest_day(units).cast("timestamp_ntz")
    return plus_hours(day, start_hour), plus_hours(day, end_hour)


def in_window(start: Column, end: Column, ts: str = "test_time") -> Column:
    """Half-open [start, end) predicate."""
    return (F.col(ts) >= start) & (F.col(ts) < end)


def dashboard_window(runs: DataFrame, start_hour: int = SHIFT_START_HOUR,
                     end_hour: int = SHIFT_END_HOUR) -> DataFrame:
    """One row describing the dashboard window, or no row for an empty table."""
    bounds = runs.agg(F.max("test_time").alias("newest")).where(F.col("newest").isNotNull())
    day = F.to_date("newest")
    start = plus_hours(day.cast("timestamp_ntz"), start_hour)
    end = plus_hours(day.cast("timestamp_ntz"), end_hour)
    label = F.concat(F.date_format(day, "yyyy-MM-dd"),
                     F.lit(f" {start_hour:02d}:00-{end_hour:02d}:00"))
    return bounds.select(
        F.lit("latest_day").alias("scope"),
        day.alias("day"),
        start.alias("window_start"),
        end.alias("window_end"),
        label.alias("window_label"),
    )


def rf_day(runs: DataFrame, as_of: str) -> Column:
    """Scalar: newest calendar day before the day after ``as_of`` on which any unit has its newest run.

    Takes runs or units; only serials and times are read.
    """
    limit = F.date_add(F.to_date(F.lit(as_of)), 1).cast("timestamp_ntz")
    newest = runs.groupBy("sn").agg(F.max("test_time").alias("newest")).where(F.col("newest") < limit)
    return F.to_date(newest.select(F.max("newest")).scalar())


def rf_window(units: DataFrame, day: Column) -> DataFrame:
    """The RF analysis day: its active hour count and newest non-empty work order.

    ``units`` are latest runs per serial, at least those of ``day`` (see
    :func:`rf_day`). One row, with nulls when there is no such day.
    """
    that_day = units.where(F.to_date("test_time") == day)
    named = F.when(F.col("work_order").isNotNull() & (F.col("work_order") != ""),
                   F.struct("test_time", "id", "work_order"))
    return that_day.agg(
        F.count_distinct(F.hour("test_time")).alias("hour_slots"),
        F.max(named).alias("_wo"),
    ).select(
        day.alias("day"),
        F.col("hour_slots").cast("bigint").alias("hour_slots"),
        F.col("_wo.work_order").alias("work_order"),
    )
