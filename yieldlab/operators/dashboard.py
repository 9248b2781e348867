"""Dashboard reports over units (the latest run of every serial).

Every function takes the latest-per-serial table (see
:func:`yieldlab.operators.units.latest_per_unit`) and, where the report is
windowed, the window bounds as columns. Aggregations are plain Spark
aggregates: each task combines its rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlab.functions.classify import unit_retried
from yieldlab.functions.rounding import exact_mean, percent
from yieldlab.operators.windows import (
    hour_start,
    in_window,
    month_start,
    plus_hours,
)


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def yield_summary(units: DataFrame, start: Column, end: Column) -> DataFrame:
    """Unit counts, yield, retry rate and mean throughput of units in [start, end).

    One row always: an empty window gives zeros. Means skip nulls and are 0 when
    no value exists; percentages are 0 when there is no unit.
    """
    win = units.where(in_window(start, end))
    agg = win.agg(
        F.count(F.lit(1)).alias("total_units"),
        _count_if(F.col("result")).alias("pass_units"),
        _count_if(~F.col("result")).alias("fail_units"),
        _count_if(unit_retried()).alias("retry_units"),
        exact_mean(F.col("avg_24g")).alias("avg_24g"),
        exact_mean(F.col("avg_5g")).alias("avg_5g"),
    )
    return agg.select(
        "total_units", "pass_units", "fail_units", "retry_units",
        F.coalesce("avg_24g", F.lit(0.0)).alias("avg_24g"),
        F.coalesce("avg_5g", F.lit(0.0)).alias("avg_5g"),
        percent(F.col("retry_units"), F.col("total_units")).alias("retry_rate_pct"),
        percent(F.col("pass_units"), F.col("total_units")).alias("yield_pct"),
        start.alias("window_start"),
        end.alias("window_end"),
    )


def pass_fail_split(units: DataFrame, start: Column, end: Column) -> DataFrame:
    """Pass, fail and total units in the window; zeros when it is empty."""
    return units.where(in_window(start, end)).agg(
        _count_if(F.col("result")).alias("pass_units"),
        _count_if(~F.col("result")).alias("fail_units"),
        F.count(F.lit(1)).alias("total_units"),
    )


def throughput_histogram(units: DataFrame, start: Column, end: Column,
                         width_24g: int = 10, width_5g: int = 50) -> DataFrame:
    """Counts of units per throughput bin and band; null values and empty bins left out."""
    win = units.where(in_window(start, end)).select("avg_24g", "avg_5g")
    long = win.select(
        F.explode(F.array(
            F.struct(F.lit("2.4G").alias("band"), F.col("avg_24g").alias("v"),
                     F.lit(width_24g).alias("w")),
            F.struct(F.lit("5G").alias("band"), F.col("avg_5g").alias("v"),
                     F.lit(width_5g).alias("w")),
        )).alias("b")
    ).select("b.*").where(F.col("v").isNotNull())
    binned = long.select(
        "band", "w", (F.floor(F.col("v") / F.col("w")) * F.col("w")).cast("bigint").alias("bin_start")
    )
    counts = binned.groupBy("band", "bin_start", "w").agg(F.count(F.lit(1)).alias("units"))
    return counts.select(
        "band", "bin_start",
        F.concat_ws("-", F.col("bin_start").cast("string"),
                    (F.col("bin_start") + F.col("w")).cast("string")).alias("label"),
        "units",
    )


def available_years(units: DataFrame, as_of: str, runs: DataFrame | None = None) -> DataFrame:
    """Distinct years with units, newest first; the year of ``as_of`` when there are none.

    There are units exactly when there are runs, so emptiness is checked on
    ``runs`` when given (a cheap count) instead of on the unit table.
    """
    years = units.select(F.year("test_time").alias("year")).distinct()
    probe = runs if runs is not None else units
    empty = ~probe.select(F.lit(1)).limit(1).exists()
    fallback = years.sparkSession.range(1).where(empty).select(
        F.year(F.to_timestamp(F.lit(as_of))).alias("year"))
    return years.unionByName(fallback).orderBy(F.desc("year"))


def product_summary(units: DataFrame, start: Column, end: Column) -> DataFrame:
    """Units and newest test time per non-empty product in the window, newest first."""
    win = units.where(in_window(start, end) & F.col("product_model").isNotNull()
                      & (F.col("product_model") != ""))
    return (win.groupBy("product_model")
            .agg(F.max("test_time").alias("latest_test_time"), F.count(F.lit(1)).alias("units"))
            .orderBy(F.desc("latest_test_time"), "product_model"))


def work_order_summary(units: DataFrame, start: Column, end: Column) -> DataFrame:
    """Per (work_order, product_model) as stored: span, counts, yield, throughput, retries."""
    win = units.where(in_window(start, end))
    agg = win.groupBy("work_order", "product_model").agg(
        F.min("test_time").alias("start_time"),
        F.max("test_time").alias("end_time"),
        F.count(F.lit(1)).alias("total"),
        _count_if(F.col("result")).alias("passed"),
        _count_if(~F.col("result")).alias("failed"),
        _count_if(unit_retried()).alias("retried"),
        exact_mean(F.col("avg_24g")).alias("avg_24g"),
        exact_mean(F.col("avg_5g")).alias("avg_5g"),
    )
    return agg.select(
        "work_order", "product_model", "start_time", "end_time", "total", "passed", "failed",
        percent(F.col("passed"), F.col("total")).alias("yield_pct"),
        F.coalesce("avg_24g", F.lit(0.0)).alias("avg_24g"),
        F.coalesce("avg_5g", F.lit(0.0)).alias("avg_5g"),
        percent(F.col("retried"), F.col("total")).alias("retry_rate_pct"),
    ).orderBy(F.desc("end_time"), "work_order", "product_model")


def daily_yield_history(units: DataFrame, start_hour: int = 7, end_hour: int = 19) -> DataFrame:
    """The shift summary for every day: each unit counts on the day of its latest run."""
    shift = units.where((F.hour("test_time") >= start_hour) & (F.hour("test_time") < end_hour))
    agg = shift.groupBy(F.to_date("test_time").alias("day")).agg(
        F.count(F.lit(1)).alias("total_units"),
        _count_if(F.col("result")).alias("pass_units"),
        _count_if(unit_retried()).alias("retry_units"),
    )
    return agg.select(
        "day", "total_units", "pass_units", "retry_units",
        percent(F.col("pass_units"), F.col("total_units")).alias("yield_pct"),
        percent(F.col("retry_units"), F.col("total_units")).alias("retry_rate_pct"),
    )


def _hour_spine(spark, first: Column, hours: int) -> DataFrame:
    """``hours`` consecutive hour buckets from ``first``; no row when ``first`` is null."""
    return (spark.range(hours)
            .select(plus_hours(first, F.col("id")).alias("bucket_time"))
            .where(F.col("bucket_time").isNotNull()))


def hourly_yield_trend(units: DataFrame, start: Column, hours: int = 12) -> DataFrame:
    """Yield and units for each hour of the window starting at ``start``; empty hours are 0."""
    end = plus_hours(start, hours)
    per_hour = (units.where(in_window(start, end))
                .groupBy(hour_start(F.col("test_time")).alias("bucket_time"))
                .agg(F.count(F.lit(1)).alias("n"), _count_if(F.col("result")).alias("p")))
    spine = _hour_spine(units.sparkSession, start, hours)
    return spine.join(per_hour, "bucket_time", "left").select(
        "bucket_time",
        percent(F.coalesce("p", F.lit(0)), F.coalesce("n", F.lit(0))).alias("yield_pct"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("total_units"),
    ).orderBy("bucket_time")


def monthly_yield_trend(units: DataFrame, year: int) -> DataFrame:
    """Monthly yield and units of one year, from its first to its last month with data.

    Months in between without units show 0; a year without units gives one zero
    row for January.
    """
    lo = F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    hi = F.make_timestamp_ntz(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    in_year = units.where((F.col("test_time") >= lo) & (F.col("test_time") < hi))
    per_month = (in_year.groupBy(month_start(F.col("test_time")).alias("bucket_time"))
                 .agg(F.count(F.lit(1)).alias("n"), _count_if(F.col("result")).alias("p")))
    span = per_month.agg(F.min("bucket_time").alias("lo"), F.max("bucket_time").alias("hi"))
    months = span.select(F.explode(F.sequence(
        F.to_date(F.coalesce("lo", lo)), F.to_date(F.coalesce("hi", lo)),
        F.expr("interval 1 month"))).alias("m")).select(
        F.col("m").cast("timestamp_ntz").alias("bucket_time"))
    return months.join(per_month, "bucket_time", "left").select(
        "bucket_time",
        percent(F.coalesce("p", F.lit(0)), F.coalesce("n", F.lit(0))).alias("yield_pct"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("total_units"),
    ).orderBy("bucket_time")
