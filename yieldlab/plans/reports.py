"""Report jobs over the run table: unit dashboards, RF charts, run-level panels.

Unit reports first reduce the run table to each serial's latest run, over the
whole history, and then window or group those units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlab.operators import approx, briefs, dashboard, quality, rf, runs as run_ops
from yieldlab.operators.units import latest_per_unit, latest_since
from yieldlab.operators.windows import dashboard_window as window_row
from yieldlab.operators.windows import rf_day, rf_window as rf_window_row, shift_bounds
from yieldlab.plans.common import last_hours, previous_month, report_year
from yieldlab.session import resolve_as_of
from yieldlab.sources.tables import read_runs

# Columns each family of unit reports needs from a unit's latest run.
YIELD_COLS = ["sn", "id", "test_time", "result", "avg_24g", "avg_5g",
              "attempt_count_24g", "attempt_count_5g"]
SUMMARY_COLS = YIELD_COLS + ["work_order", "product_model"]
FAILURE_COLS = SUMMARY_COLS + ["rssi_before_5g", "rssi_after_5g", "rssi_delta_5g",
                               "band_result_24g", "band_result_5g", "bt_result", "std_5g"]


def _units(spark: SparkSession, data_dir: str, cols=SUMMARY_COLS) -> tuple[DataFrame, DataFrame]:
    runs = read_runs(spark, data_dir)
    return runs, latest_per_unit(runs, cols)


def _shift_units(spark: SparkSession, data_dir: str, cols: list[str],
                 count_runs: bool = False) -> tuple[DataFrame, Column, Column]:
    """Units with a run since the dashboard window began, and the window; older runs are not read for them."""
    runs = read_runs(spark, data_dir)
    start, end = shift_bounds(runs)
    return latest_since(runs, start, cols, count_runs), start, end


def _rf_units(spark: SparkSession, data_dir: str, as_of: str | None, cols: list[str]) -> tuple[DataFrame, Column]:
    """Units with a run since the RF day began, and that day."""
    runs = read_runs(spark, data_dir)
    day = rf_day(runs, resolve_as_of(spark, as_of))
    return latest_since(runs, day.cast("timestamp_ntz"), cols), day


# --- units and windows ---------------------------------------------------------------

def latest_per_unit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every serial's newest run with all stored columns and its run count."""
    return latest_per_unit(read_runs(spark, data_dir))


def dashboard_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """07:00-19:00 of the newest day with data, with its label."""
    return window_row(read_runs(spark, data_dir).select("test_time"))


def rf_window(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """The RF day, its active hours and newest non-empty work order."""
    return rf_window_row(*_rf_units(spark, data_dir, as_of, ["sn", "id", "test_time", "work_order"]))


# --- dashboard ------------------------------------------------------------------------

def yield_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit counts, yield, retry rate and mean throughput in the dashboard window."""
    return dashboard.yield_summary(*_shift_units(spark, data_dir, YIELD_COLS, count_runs=True))


def pass_fail_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.pass_fail_split(*_shift_units(spark, data_dir, ["sn", "id", "test_time", "result"]))


def throughput_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.throughput_histogram(*_shift_units(spark, data_dir, ["sn", "id", "test_time", "avg_24g", "avg_5g"]))


def available_years(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    runs, units = _units(spark, data_dir, ["sn", "id", "test_time"])
    return dashboard.available_years(units, resolve_as_of(spark, as_of), runs)


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.product_summary(*_shift_units(spark, data_dir, ["sn", "id", "test_time", "product_model"]))


def work_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.work_order_summary(*_shift_units(spark, data_dir, SUMMARY_COLS, count_runs=True))


def daily_yield_history(spark: SparkSession, data_dir: str) -> DataFrame:
    _, units = _units(spark, data_dir, ["sn", "id", "test_time", "result",
                                        "attempt_count_24g", "attempt_count_5g"])
    return dashboard.daily_yield_history(units)


def hourly_yield_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    units, start, _ = _shift_units(spark, data_dir, ["sn", "id", "test_time", "result"])
    return dashboard.hourly_yield_trend(units, start)


def monthly_yield_trend(spark: SparkSession, data_dir: str, year: int | None = None,
                        as_of: str | None = None) -> DataFrame:
    year = year if year is not None else report_year(spark, as_of)
    start = F.make_timestamp_ntz(*map(F.lit, (year, 1, 1, 0, 0, 0)))
    return dashboard.monthly_yield_trend(
        latest_since(read_runs(spark, data_dir), start, ["sn", "id", "test_time", "result"]), year)


# --- failures and work orders -----------------------------------------------------------

def recent_failures(spark: SparkSession, data_dir: str, limit: int = 200) -> DataFrame:
    _, units = _units(spark, data_dir, FAILURE_COLS)
    return quality.recent_failures(units, limit)


def retry_risk(spark: SparkSession, data_dir: str, limit: int = 200) -> DataFrame:
    _, units = _units(spark, data_dir, FAILURE_COLS)
    return quality.retry_risk(units, limit)


def top_fail_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    _, units = _units(spark, data_dir, FAILURE_COLS)
    return quality.top_fail_reasons(units)


def work_order_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    _, units = _units(spark, data_dir, ["sn", "id", "test_time", "result", "work_order",
                                        "avg_24g", "avg_5g"])
    return quality.work_order_scorecard(units)


def work_order_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """English and Chinese quality briefs per work order from scorecard and top reasons."""
    _, units = _units(spark, data_dir, FAILURE_COLS)
    score = quality.work_order_scorecard(units)
    reasons = quality.fails_text(quality.top_fail_reasons(units))
    return briefs.work_order_briefs(score, reasons)


# --- RF day -----------------------------------------------------------------------------

def rf_throughput_trend(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    units, day = _rf_units(spark, data_dir, as_of, ["sn", "id", "test_time", "avg_24g", "avg_5g"])
    return rf.rf_throughput_trend(units, day)


def rf_percentile_trend(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    units, day = _rf_units(spark, data_dir, as_of, ["sn", "id", "test_time", "avg_5g"])
    return rf.rf_percentile_trend(units, day)


def top_unstable_units(spark: SparkSession, data_dir: str, as_of: str | None = None,
                       limit: int = 20) -> DataFrame:
    units, day = _rf_units(spark, data_dir, as_of, ["sn", "id", "test_time", "work_order", "std_5g"])
    return rf.top_unstable_units(units, day, limit)


def latest_work_order_hourly(spark: SparkSession, data_dir: str, lookback_days: int = 2) -> DataFrame:
    _, units = _units(spark, data_dir, ["sn", "id", "test_time", "work_order"])
    return rf.latest_work_order_hourly(units, lookback_days)


# --- run-level panels and views ------------------------------------------------------------

def unstable_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_ops.unstable_units(read_runs(spark, data_dir))


def fail_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_ops.fail_detail(read_runs(spark, data_dir))


def run_yield_by_work_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_ops.run_yield_by_work_order(read_runs(spark, data_dir))


def run_kpis(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return run_ops.run_kpis(read_runs(spark, data_dir), *last_hours(spark, as_of))


def run_yield_by_hour(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return run_ops.run_yield_by_hour(read_runs(spark, data_dir), *last_hours(spark, as_of))


def run_percentiles(spark: SparkSession, data_dir: str, start: str | None = None,
                    end: str | None = None, as_of: str | None = None) -> DataFrame:
    d_start, d_end = previous_month(spark, as_of)
    return run_ops.run_percentiles(read_runs(spark, data_dir), start or d_start, end or d_end)


def instability_alert(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return run_ops.instability_alert(read_runs(spark, data_dir), resolve_as_of(spark, as_of))


def work_order_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_ops.work_order_inventory(read_runs(spark, data_dir))


def product_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_ops.product_inventory(read_runs(spark, data_dir))


def work_order_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_ops.work_order_activity(read_runs(spark, data_dir))


# Work order examined by the single-work-order reports unless another is given.
DEFAULT_WORK_ORDER = "8810-25999001"


def work_order_products(spark: SparkSession, data_dir: str,
                        work_order: str = DEFAULT_WORK_ORDER) -> DataFrame:
    return run_ops.work_order_products(read_runs(spark, data_dir), work_order)


def product_fail_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_ops.product_fail_rates(read_runs(spark, data_dir))


def radio_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_ops.radio_pass_rates(read_runs(spark, data_dir))


def low_pass_rate_units(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return run_ops.low_pass_rate_units(read_runs(spark, data_dir), *last_hours(spark, as_of))


def browse_records(spark: SparkSession, data_dir: str, limit: int = 500) -> DataFrame:
    return run_ops.browse_records(read_runs(spark, data_dir), limit)


def recent_failed_runs(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return run_ops.recent_failed_runs(read_runs(spark, data_dir), *last_hours(spark, as_of))


def scope_records(spark: SparkSession, data_dir: str, work_order: str | None = "N/A",
                  product_model: str | None = "RX-410", start: str | None = "2025-10-01 00:00:00",
                  end: str | None = "2026-01-01 00:00:00") -> DataFrame:
    """Run rows of one work order and product in a time range (admin browser filter)."""
    return run_ops.scope_records(read_runs(spark, data_dir), work_order, product_model, start, end)


def station_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-level yield and mean throughput per test station (from the log header) and product."""
    return run_ops.station_yield(read_runs(spark, data_dir))


def approx_daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_units(read_runs(spark, data_dir))


def approx_rf_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_rf_percentiles(read_runs(spark, data_dir))

