"""Classifiers over run columns: failure reason, WiFi verdict, retry, alert level."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Failure reasons, in the order they are tested.
FAIL_5G = "5G check failed"
FAIL_24G = "2.4G check failed"
FAIL_BT = "BT ping failed"
MISSING_5G = "Missing 5G throughput"
MISSING_24G = "Missing 2.4G throughput"
FAIL_FINAL = "Final test failed"

# Alert thresholds on the rounded yield percentage, and their labels and tags.
ALERT_NORMAL_MIN = 99.2
ALERT_WARNING_MIN = 98.5


def fail_reason() -> Column:
    """First matching reason for a failed run; a null verdict is not a failure."""
    return (
        F.when(F.col("band_result_5g") == F.lit(False), FAIL_5G)
        .when(F.col("band_result_24g") == F.lit(False), FAIL_24G)
        .when(F.col("bt_result") == F.lit(False), FAIL_BT)
        .when(F.col("avg_5g").isNull(), MISSING_5G)
        .when(F.col("avg_24g").isNull(), MISSING_24G)
        .otherwise(FAIL_FINAL)
    )


def wifi_result() -> Column:
    """Three-valued WiFi verdict: false if a band failed, true if a band passed, else null."""
    b24, b5 = F.col("band_result_24g"), F.col("band_result_5g")
    return (
        F.when((b24 == F.lit(False)) | (b5 == F.lit(False)), F.lit(False))
        .when((b24 == F.lit(True)) | (b5 == F.lit(True)), F.lit(True))
        .otherwise(F.lit(None).cast("boolean"))
    )


def attempt_retried() -> Column:
    """Run-level retry: either band needed more than one attempt."""
    return F.coalesce(
        (F.col("attempt_count_24g") > 1) | (F.col("attempt_count_5g") > 1), F.lit(False)
    )


def unit_retried() -> Column:
    """Unit-level retry: tested more than once, or a band needed another attempt."""
    return (F.col("sn_runs") > 1) | attempt_retried()


def unit_attempts() -> Column:
    """Attempts of a unit: the greatest of its run count and both band attempt counts."""
    return F.greatest(
        F.col("sn_runs").cast("bigint"),
        F.col("attempt_count_24g").cast("bigint"),
        F.col("attempt_count_5g").cast("bigint"),
    )


def alert_level(yield_pct: Column) -> Column:
    """NORMAL, WARNING or ALARM from a rounded yield percentage."""
    return (
        F.when(yield_pct >= ALERT_NORMAL_MIN, "NORMAL")
        .when(yield_pct >= ALERT_WARNING_MIN, "WARNING")
        .otherwise("ALARM")
    )


def alert_tag(yield_pct: Column) -> Column:
    """Short tag matching :func:`alert_level`: ok, warn or err."""
    return (
        F.when(yield_pct >= ALERT_NORMAL_MIN, "ok")
        .when(yield_pct >= ALERT_WARNING_MIN, "warn")
        .otherwise("err")
    )


def blank_to_na(col: Column) -> Column:
    """Merge null and empty strings into the 'N/A' label used by admin inventories."""
    return F.when(col.isNull() | (col == ""), F.lit("N/A")).otherwise(col)
