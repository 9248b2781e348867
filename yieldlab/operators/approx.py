"""Approximate aggregates for very long histories.

Sketch-based aggregates keep a fixed-size buffer per group, so they merge
map-side and never hold a group's values in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_daily_units(runs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day and product: exact run count and a HyperLogLog++ estimate of distinct serials."""
    return runs.groupBy(F.to_date("test_time").alias("day"), "product_model").agg(
        F.count(F.lit(1)).alias("runs"),
        F.approx_count_distinct("sn", rsd).alias("units_approx"),
    )


def approx_rf_percentiles(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day and product: approximate p50/p90/p95 of 5G throughput and the value count.

    ``percentile_approx`` with ``accuracy`` A bounds the rank error by n / A.
    """
    vals = runs.where(F.col("avg_5g").isNotNull())
    agg = vals.groupBy(F.to_date("test_time").alias("day"), "product_model").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("avg_5g", [0.5, 0.9, 0.95], accuracy).alias("p"))
    return agg.select("day", "product_model", "n", F.col("p")[0].alias("p50_5g"),
                      F.col("p")[1].alias("p90_5g"), F.col("p")[2].alias("p95_5g"))
