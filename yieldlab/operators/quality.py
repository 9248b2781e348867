"""Failure, retry and work-order quality reports over units."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldlab.functions.classify import alert_level, alert_tag, fail_reason, unit_attempts
from yieldlab.functions.rounding import exact_mean, percent

def newest_first():
    """Ordering newest run first, ties broken by the greater id."""
    return [F.desc("test_time"), F.desc("id")]


def recent_failures(units: DataFrame, limit: int = 200) -> DataFrame:
    """The newest failed units with measurements and a failure reason (top-k by time)."""
    failed = units.where(~F.col("result")).select(
        "id", "test_time", "sn", "work_order", "product_model", "avg_24g", "avg_5g",
        "rssi_before_5g", "rssi_after_5g", "rssi_delta_5g", "band_result_24g",
        "band_result_5g", "bt_result", fail_reason().alias("fail_reason"))
    return failed.orderBy(*newest_first()).limit(limit)


def retry_risk(units: DataFrame, limit: int = 200) -> DataFrame:
    """The newest retried units with their attempts and a risk class (medium or high)."""
    scored = units.select(
        "id", "test_time", "sn", "work_order", "product_model", "avg_5g", "rssi_delta_5g",
        unit_attempts().alias("attempts"))
    risky = scored.where(F.col("attempts") > 1).withColumn(
        "retry_risk",
        F.when((F.col("attempts") >= 3) | (F.col("rssi_delta_5g") <= -20), "high")
        .otherwise("medium"))
    return risky.orderBy(*newest_first()).limit(limit)


def top_fail_reasons(units: DataFrame, top: int = 3) -> DataFrame:
    """Per work order the most frequent failure reasons of failed units, ranked 1..top.

    Counting happens before ranking, so the window only sees at most six
    reasons per work order however many units failed.
    """
    counts = (units.where(~F.col("result"))
              .groupBy("work_order", fail_reason().alias("fail_reason"))
              .agg(F.count(F.lit(1)).alias("units")))
    rank = F.row_number().over(
        Window.partitionBy("work_order").orderBy(F.desc("units"), "fail_reason"))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= top)
            .select("work_order", "rank", "fail_reason", "units"))


def work_order_scorecard(units: DataFrame) -> DataFrame:
    """All-time unit counts, yield, mean throughput and alert level per work order."""
    agg = units.groupBy("work_order").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("result")).cast("bigint").alias("passed"),
        F.count_if(~F.col("result")).cast("bigint").alias("failed"),
        exact_mean(F.col("avg_24g")).alias("avg_24g"),
        exact_mean(F.col("avg_5g")).alias("avg_5g"),
    )
    y = percent(F.col("passed"), F.col("total"))
    return agg.select("work_order", "total", "passed", "failed", y.alias("yield_pct"),
                      "avg_24g", "avg_5g").select(
        "*", alert_level(F.col("yield_pct")).alias("alert_level"),
        alert_tag(F.col("yield_pct")).alias("alert_tag"))


def fails_text(reasons: DataFrame) -> DataFrame:
    """Per work order, ranked reasons as '<reason>(<n> units)' joined by ', '."""
    item = F.struct("rank", F.format_string("%s(%d units)", "fail_reason", "units").alias("t"))
    return reasons.groupBy("work_order").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(item)), lambda s: s["t"]), ", ")
        .alias("fails_text"))
