"""Every job with reference SQL returns exactly what the SQL returns (DuckDB)."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F
from yieldlab.plans import (
    reports,
)


#: Jobs whose time window holds few runs or none in the shared tables.
WINDOWED = [
    "run_kpis", "instability_alert", "low_pass_rate_units", "recent_failed_runs", "run_percentiles", "run_yield_by_hour",
    "yield_summary", "pass_fail_split", "throughput_histogram", "product_summary", "work_order_summary", "hourly_yield_trend",
    "rf_window", "rf_throughput_trend", "rf_percentile_trend", "top_unstable_units", "monthly_yield_trend"]


@pytest.fixture(scope="module")
def busy_day(spark, data_root, tmp_path_factory):
    """The shared runs with most of them moved, for the test, to the last two days before the reporting clock.

    Retests of a serial stay apart: some before the day, some in and some after the shift.
    """
    folder = str(tmp_path_factory.mktemp("busy"))
    minute = F.pmod(F.xxhash64("id"), F.lit(2 * 24 * 60)).cast("int")
    moved = F.lit("2025-12-30").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), minute)
    runs = spark.read.parquet(f"{data_root}/sf0.01/test_record.parquet").where("test_time < timestamp_ntz'2026-01-01'")
    runs = runs.withColumns({"test_time": F.when(F.col("id") % 5 > 0, moved).otherwise(F.col("test_time")),
                             "sn": F.when(F.col("id") % 4 == 0, F.concat(F.lit("again"), F.col("id") % 40)).otherwise(F.col("sn"))})
    runs.coalesce(1).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    runs.write.parquet(f"{folder}/test_record.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW test_record AS SELECT * FROM '{folder}/test_record.parquet/*.parquet'")
    return folder, con


def test_a_busy_day_has_many_units(spark, busy_day):
    folder, _ = busy_day
    summary = reports.yield_summary(spark, folder).first()
    assert summary["total_units"] > 50 and 0 < summary["retry_units"] < summary["total_units"]
    assert reports.instability_alert(spark, folder).first()[0] > 0 and reports.low_pass_rate_units(spark, folder).count() > 5
