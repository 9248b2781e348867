"""Jobs over the whole run history: alert timeline, devices, escapes, archive growth, all dashboard filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yieldlab.operators import history as ops
from yieldlab.operators.filters import FilteredDashboard
from yieldlab.operators.units import latest_per_unit
from yieldlab.plans.reports import SUMMARY_COLS
from yieldlab.session import shared_dir, stage
from yieldlab.sources.tables import read_log_files, read_runs


def work_order_alert_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each work order's alert level changed, to see when a problem first showed."""
    return ops.work_order_alert_timeline(read_runs(spark, data_dir))


def resolve_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device behind every serial, so that relabelled or mistyped units count once."""
    return ops.resolve_units(read_runs(spark, data_dir))


def retest_escapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per work order that passed only after failing in another one."""
    return ops.retest_escapes(read_runs(spark, data_dir))


def archive_growth_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs that arrived per folder and day against those ingested, to find stations whose logs get lost."""
    return ops.archive_growth_by_folder(read_log_files(spark, data_dir), read_runs(spark, data_dir))


def dashboard_for_every_filter(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The dashboard of every work-order and product filter, for its latest day and each year.

    Writes ``yield_trend`` and ``throughput`` to a fresh folder; returns the summaries.
    """
    out = out_dir or shared_dir(spark, "filtered-dashboard")
    board = FilteredDashboard(stage(latest_per_unit(read_runs(spark, data_dir), SUMMARY_COLS)))
    board.yield_trend().write.parquet(f"{out}/yield_trend")
    board.throughput_distribution().write.parquet(f"{out}/throughput")
    return board.summary()
