"""Run-level reports: every stored run counts, not only each serial's latest.

These are the stored views, the live-panel queries and the admin inventories.
They filter and aggregate the run table directly, so time filters are pushed
down to the Parquet scan and only the referenced columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlab.functions.classify import attempt_retried, blank_to_na, wifi_result
from yieldlab.functions.rounding import exact_mean, percent
from yieldlab.schema import RUN_COLUMNS

def newest_first():
    """Ordering newest run first, ties broken by the greater id."""
    return [F.desc("test_time"), F.desc("id")]


def _ts(value: str) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def time_range(runs: DataFrame, start: str, end: str) -> DataFrame:
    """Runs with start <= test_time < end."""
    return runs.where((F.col("test_time") >= _ts(start)) & (F.col("test_time") < _ts(end)))


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def scope_records(runs: DataFrame, work_order: str | None = None,
                  product_model: str | None = None, start: str | None = None,
                  end: str | None = None) -> DataFrame:
    """Run rows filtered by time range, work order and product; raw_log left out.

    ``None`` or ``'ALL'`` means no filter; work order ``'N/A'`` means null or
    empty. All given filters apply together.
    """
    out = runs
    if start is not None:
        out = out.where(F.col("test_time") >= _ts(start))
    if end is not None:
        out = out.where(F.col("test_time") < _ts(end))
    if work_order not in (None, "ALL"):
        if work_order == "N/A":
            out = out.where(F.col("work_order").isNull() | (F.col("work_order") == ""))
        else:
            out = out.where(F.col("work_order") == work_order)
    if product_model not in (None, "ALL"):
        if product_model == "N/A":
            out = out.where(F.col("product_model").isNull() | (F.col("product_model") == ""))
        else:
            out = out.where(F.col("product_model") == product_model)
    return out.select(*[c for c in RUN_COLUMNS if c != "raw_log"])


def unstable_units(runs: DataFrame) -> DataFrame:
    """Runs with 5G deviation above 5 or an RSSI drop below -20 dBm, newest first."""
    cond = (F.col("std_5g") > 5) | (F.col("rssi_delta_5g") < -20)
    return runs.where(F.coalesce(cond, F.lit(False))).select(
        "id", "sn", "work_order", "product_model", "test_time", "avg_5g", "std_5g",
        "rssi_before_5g", "rssi_after_5g", "rssi_delta_5g", "attempt_count_5g", "result",
    ).orderBy(F.desc("test_time"), F.desc("id"))


def fail_detail(runs: DataFrame) -> DataFrame:
    """Every failed run with identity and radio columns, newest first."""
    return runs.where(~F.col("result")).select(
        "id", "test_time", "sn", "wifi_mac", "bt_mac", "work_order", "product_model",
        "avg_24g", "avg_5g", "std_5g", "rssi_delta_24g", "rssi_delta_5g",
        "attempt_count_24g", "attempt_count_5g", "band_result_24g", "band_result_5g",
        "bt_result", "source_file",
    ).orderBy(F.desc("test_time"), F.desc("id"))


def run_yield_by_work_order(runs: DataFrame) -> DataFrame:
    """Run-level yield per (work_order, product_model); means to one decimal."""
    agg = runs.groupBy("work_order", "product_model").agg(
        F.count(F.lit(1)).alias("total_runs"),
        _count_if(F.col("result")).alias("passed"),
        _count_if(~F.col("result")).alias("failed"),
        exact_mean(F.col("avg_24g"), 1).alias("avg_24g"),
        exact_mean(F.col("avg_5g"), 1).alias("avg_5g"),
        _count_if(attempt_retried()).alias("_retried"),
        F.min("test_time").alias("first_test"),
        F.max("test_time").alias("last_test"),
    )
    return agg.select(
        "work_order", "product_model", "total_runs", "passed", "failed",
        percent(F.col("passed"), F.col("total_runs")).alias("yield_pct"),
        "avg_24g", "avg_5g",
        percent(F.col("_retried"), F.col("total_runs")).alias("retry_rate_pct"),
        "first_test", "last_test",
    )


def run_kpis(runs: DataFrame, start: str, end: str) -> DataFrame:
    """Yield, run count and attempt-based retry rate in [start, end); rates null when empty."""
    agg = time_range(runs, start, end).agg(
        F.count(F.lit(1)).alias("total_runs"),
        _count_if(F.col("result")).alias("_p"),
        _count_if(attempt_retried()).alias("_r"),
    )
    return agg.select(
        "total_runs",
        percent(F.col("_p"), F.col("total_runs"), zero_when_empty=False).alias("yield_pct"),
        percent(F.col("_r"), F.col("total_runs"), zero_when_empty=False).alias("retry_rate_pct"),
    )


def hour_bucket(col: str = "test_time") -> Column:
    c = F.col(col)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def run_yield_by_hour(runs: DataFrame, start: str, end: str) -> DataFrame:
    """Yield per hour with runs in [start, end); hours without runs are absent."""
    agg = time_range(runs, start, end).groupBy(hour_bucket().alias("bucket_time")).agg(
        F.count(F.lit(1)).alias("runs"), _count_if(F.col("result")).alias("_p"))
    return agg.select("bucket_time", "runs",
                      percent(F.col("_p"), F.col("runs")).alias("yield_pct")).orderBy("bucket_time")


def run_percentiles(runs: DataFrame, start: str, end: str) -> DataFrame:
    """Exact interpolated p50/p90/p95 of 5G throughput in [start, end), unrounded."""
    vals = time_range(runs, start, end).where(F.col("avg_5g").isNotNull())
    agg = vals.agg(F.percentile(F.col("avg_5g"), [0.5, 0.9, 0.95]).alias("p"),
                   F.count(F.lit(1)).alias("n"))
    return agg.select(F.col("p")[0].alias("p50_5g"), F.col("p")[1].alias("p90_5g"),
                      F.col("p")[2].alias("p95_5g"), "n")


def instability_alert(runs: DataFrame, as_of: str, threshold: float = 5.0) -> DataFrame:
    """Runs of the hour before ``as_of`` whose 5G deviation exceeds ``threshold``."""
    end = _ts(as_of)
    start = end - F.expr("interval 1 hour")
    hour = runs.where((F.col("test_time") > start) & (F.col("test_time") <= end))
    return hour.agg(_count_if(F.col("std_5g") > threshold).alias("unstable_runs"))


def work_order_inventory(runs: DataFrame) -> DataFrame:
    """Runs per work order and product with null and empty merged into 'N/A'."""
    return (runs.groupBy(blank_to_na(F.col("work_order")).alias("work_order"),
                         blank_to_na(F.col("product_model")).alias("product_model"))
            .agg(F.count(F.lit(1)).alias("runs"), _count_if(F.col("result")).alias("passed"),
                 F.min("test_time").alias("first_test"), F.max("test_time").alias("last_test"))
            .orderBy(F.desc("last_test"), "work_order", "product_model"))


def product_inventory(runs: DataFrame) -> DataFrame:
    """Runs and newest test time per product with null and empty merged into 'N/A'."""
    return (runs.groupBy(blank_to_na(F.col("product_model")).alias("product_model"))
            .agg(F.count(F.lit(1)).alias("runs"), F.max("test_time").alias("last_test"))
            .orderBy(F.desc("last_test"), "product_model"))


def work_order_activity(runs: DataFrame) -> DataFrame:
    """Per (work_order, product_model) as stored: runs, newest run and pass rate."""
    agg = runs.groupBy("work_order", "product_model").agg(
        F.count(F.lit(1)).alias("runs"), F.max("test_time").alias("last_test"),
        _count_if(F.col("result")).alias("_p"))
    return agg.select("work_order", "product_model", "runs", "last_test",
                      percent(F.col("_p"), F.col("runs")).alias("pass_rate_pct")
                      ).orderBy(F.desc("last_test"), "work_order", "product_model")


def work_order_products(runs: DataFrame, work_order: str) -> DataFrame:
    """Run count per product inside one work order, largest first."""
    return (runs.where(F.col("work_order") == work_order).groupBy("product_model")
            .agg(F.count(F.lit(1)).alias("runs")).orderBy(F.desc("runs"), "product_model"))


def product_fail_rates(runs: DataFrame) -> DataFrame:
    """Per product: fail and pass counts and rates, worst first."""
    agg = runs.groupBy("product_model").agg(
        F.count(F.lit(1)).alias("runs"), _count_if(~F.col("result")).alias("failed"),
        _count_if(F.col("result")).alias("passed"))
    return agg.select(
        "product_model", "runs", "failed", "passed",
        percent(F.col("failed"), F.col("runs")).alias("fail_rate_pct"),
        percent(F.col("passed"), F.col("runs")).alias("pass_rate_pct"),
    ).orderBy(F.desc("fail_rate_pct"), "product_model")


def radio_pass_rates(runs: DataFrame) -> DataFrame:
    """Per (product_model, work_order): WiFi, Bluetooth and joint pass counts and rates."""
    wifi = wifi_result()
    bt = F.col("bt_result")
    agg = runs.groupBy("product_model", "work_order").agg(
        F.count(F.lit(1)).alias("runs"),
        _count_if(wifi).alias("wifi_pass"),
        _count_if(bt).alias("bt_pass"),
        _count_if(wifi & bt).alias("both_pass"))
    return agg.select(
        "product_model", "work_order", "runs", "wifi_pass", "bt_pass", "both_pass",
        percent(F.col("wifi_pass"), F.col("runs")).alias("wifi_pass_pct"),
        percent(F.col("bt_pass"), F.col("runs")).alias("bt_pass_pct"))


def low_pass_rate_units(runs: DataFrame, start: str, end: str, below: float = 90.0) -> DataFrame:
    """Serial groups in [start, end) whose unrounded pass percentage is below ``below``."""
    agg = time_range(runs, start, end).groupBy("work_order", "product_model", "sn").agg(
        F.count(F.lit(1)).alias("runs"), _count_if(F.col("result")).alias("passed"))
    rate = F.col("passed") * F.lit(100.0) / F.col("runs")
    return (agg.select("work_order", "product_model", "sn", "runs", "passed", rate.alias("pass_rate"))
            .where(F.col("passed") * 100 < F.col("runs") * F.lit(below))
            .orderBy("pass_rate", "work_order", "product_model", "sn"))


def browse_records(runs: DataFrame, limit: int = 500) -> DataFrame:
    """The newest runs for the admin browser, with a three-valued WiFi result."""
    return runs.select(
        "id", "test_time", "sn", "work_order", "product_model", "result", "avg_24g", "avg_5g",
        "bt_result", "source_file", wifi_result().alias("wifi_result"),
    ).orderBy(*newest_first()).limit(limit)


def recent_failed_runs(runs: DataFrame, start: str, end: str, limit: int = 100) -> DataFrame:
    """The newest failed runs in [start, end)."""
    return time_range(runs, start, end).where(~F.col("result")).select(
        "id", "test_time", "sn", "work_order", "product_model", "avg_24g", "avg_5g",
        "band_result_24g", "band_result_5g", "bt_result",
    ).orderBy(*newest_first()).limit(limit)


# The first line of a station log names the test station, as in
# "=== RF stress test v3.3.3  station QC-12 ===".
STATION_RE = r"^[^\n]*?station\s+(\S+)"


def station_yield(runs: DataFrame) -> DataFrame:
    """Run-level yield and mean throughput per test station and product.

    The station comes from the header line of the stored log; runs whose log
    names no station form the group with a null station. Only the header is
    matched (the pattern is anchored to the first line).
    """
    station = F.nullif(F.regexp_extract(F.col("raw_log"), STATION_RE, 1), F.lit(""))
    agg = runs.groupBy(station.alias("station"), "product_model").agg(
        F.count(F.lit(1)).alias("runs"),
        _count_if(F.col("result")).alias("passed"),
        exact_mean(F.col("avg_24g")).alias("avg_24g"),
        exact_mean(F.col("avg_5g")).alias("avg_5g"),
        F.min("test_time").alias("first_test"),
        F.max("test_time").alias("last_test"),
    )
    return agg.select("station", "product_model", "runs", "passed",
                      percent(F.col("passed"), F.col("runs")).alias("yield_pct"),
                      "avg_24g", "avg_5g", "first_test", "last_test")
