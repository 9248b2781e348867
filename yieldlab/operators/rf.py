"""Radio-frequency reports over the units of the RF day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlab.functions.rounding import exact_mean, round_half_up
from yieldlab.operators.windows import hour_start, plus_hours


def _day_units(units: DataFrame, day: Column) -> DataFrame:
    return units.where(F.to_date("test_time") == day)


def _spine(units: DataFrame, day: Column, hours: int = 24) -> DataFrame:
    return (units.sparkSession.range(hours)
            .select(plus_hours(day.cast("timestamp_ntz"), F.col("id")).alias("bucket_time"))
            .where(F.col("bucket_time").isNotNull()))


def rf_throughput_trend(units: DataFrame, day: Column) -> DataFrame:
    """Mean 2.4G and 5G throughput per hour of ``day``; 0 for hours without values."""
    per_hour = _day_units(units, day).groupBy(hour_start(F.col("test_time")).alias("bucket_time")).agg(
        exact_mean(F.col("avg_24g")).alias("a24"), exact_mean(F.col("avg_5g")).alias("a5"))
    return _spine(units, day).join(per_hour, "bucket_time", "left").select(
        "bucket_time",
        F.coalesce("a24", F.lit(0.0)).alias("avg_24g"),
        F.coalesce("a5", F.lit(0.0)).alias("avg_5g"),
    ).orderBy("bucket_time")


def rf_percentile_trend(units: DataFrame, day: Column) -> DataFrame:
    """Exact interpolated p50/p90/p95 of 5G throughput per hour of ``day``; 0 when empty.

    ``percentile`` keeps a count per distinct value, so memory per hour grows with
    the number of distinct throughput figures, not with the number of units.
    """
    vals = _day_units(units, day).where(F.col("avg_5g").isNotNull())
    per_hour = vals.groupBy(hour_start(F.col("test_time")).alias("bucket_time")).agg(
        F.percentile(F.col("avg_5g"), [0.5, 0.9, 0.95]).alias("p"))
    out = _spine(units, day).join(per_hour, "bucket_time", "left")
    cols = [F.coalesce(round_half_up(F.col("p")[i]), F.lit(0.0)).alias(name)
            for i, name in enumerate(["p50_5g", "p90_5g", "p95_5g"])]
    return out.select("bucket_time", *cols).orderBy("bucket_time")


def top_unstable_units(units: DataFrame, day: Column, limit: int = 20) -> DataFrame:
    """Units of ``day`` with the highest 5G throughput deviation."""
    rows = _day_units(units, day).where(F.col("std_5g").isNotNull())
    top = rows.orderBy(F.desc("std_5g"), F.desc("test_time"), "sn").limit(limit)
    return top.select("sn", "work_order", "test_time", round_half_up(F.col("std_5g")).alias("std_5g"))


def latest_work_order_hourly(units: DataFrame, lookback_days: int = 2) -> DataFrame:
    """Units per hour over the last days with data of the newest named work order.

    The work order is that of the newest unit with a non-empty work order; the
    days are the ``lookback_days`` newest days having its units; each day gets
    24 hour rows with 0 for empty hours.
    """
    named = units.where(F.col("work_order").isNotNull() & (F.col("work_order") != ""))
    newest_wo = named.select(F.max(F.struct("test_time", "id", "work_order"))["work_order"]).scalar()
    wo_units = units.where(F.col("work_order") == newest_wo)
    days = (wo_units.select(F.to_date("test_time").alias("day")).distinct()
            .orderBy(F.desc("day")).limit(lookback_days))
    counts = wo_units.groupBy(F.to_date("test_time").alias("day"),
                              F.hour("test_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("units"))
    spine = days.select("day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return spine.join(counts, ["day", "hour"], "left").select(
        newest_wo.alias("work_order"), "day", F.col("hour").cast("int").alias("hour"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
    ).orderBy("day", "hour")
