"""Forecast jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yieldlab.operators import forecast as ops
from yieldlab.sources.tables import read_runs


def early_fail_forecast(spark: SparkSession, data_dir: str, learn_until: str = "2025-11-01 00:00:00") -> DataFrame:
    """The chance that a run's 5G test fails, from its warm-up seconds, so that stations can stop hopeless tests."""
    return ops.early_fail_forecast(read_runs(spark, data_dir), learn_until)
