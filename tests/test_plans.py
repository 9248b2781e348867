"""Physical plans stay JVM-side and read only the columns each report needs."""

import re

import pytest

from yieldlab.plans import desktop, ingest, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")

# Report jobs whose result does not contain the log text.
NO_LOG_JOBS = [
    reports.yield_summary, reports.work_order_summary, reports.hourly_yield_trend,
    reports.monthly_yield_trend, reports.daily_yield_history, reports.recent_failures,
    reports.retry_risk, reports.top_fail_reasons, reports.work_order_scorecard,
    reports.work_order_briefs, reports.rf_window, reports.rf_percentile_trend,
    reports.top_unstable_units, reports.latest_work_order_hourly, reports.run_kpis,
    reports.run_yield_by_work_order, reports.radio_pass_rates, reports.scope_records,
    reports.browse_records, reports.approx_daily_units, desktop.batch_yield_report,
    desktop.serial_range_summary, desktop.missing_serial_ranges, ingest.pending_files,
    ingest.plan_ingest,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", NO_LOG_JOBS, ids=[j.__name__ for j in NO_LOG_JOBS])
def test_no_python_and_no_log_text(spark, data_root, job):
    d = f"{data_root}/sf0.001"
    plan = _plan(job(spark, d))
    assert not any(node in plan for node in PYTHON_NODES)
    if job is not ingest.plan_ingest:
        for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
            assert "raw_log" not in schema


def test_time_filters_reach_the_scan(spark, data_root):
    plan = _plan(reports.run_kpis(spark, f"{data_root}/sf0.001"))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(test_time", plan)


def test_purge_filter_reaches_the_scan(spark, data_root):
    from yieldlab.operators import maintenance as ops
    from yieldlab.sources.tables import read_runs
    runs = read_runs(spark, f"{data_root}/sf0.001")
    plan = _plan(ops.purge_before(runs, "2025-10-01 00:00:00"))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(test_time", plan)


def test_a_years_trend_reads_only_runs_since_it_began(spark, data_root):
    plan = _plan(reports.monthly_yield_trend(spark, f"{data_root}/sf0.001", 2025))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(test_time,2025-01-01", plan)
