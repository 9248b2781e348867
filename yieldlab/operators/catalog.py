"""Folder catalogues of run logs built from file names alone, and the desktop reports.

A catalogue never opens a file: the name carries time, serial, MACs and outcome.
Every report here is grouped by folder (and serial), so folders are processed
in parallel and each aggregate combines map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlab.functions.names import (
    CATALOG_ONE_MAC_RE,
    CATALOG_TWO_MAC_RE,
    base_name,
    folder_of,
    name_timestamp,
)
from yieldlab.functions.rounding import percent, python_round2

# Outcomes a catalogue keeps, and the misspelling read as TERMINATED.
OUTCOMES = ["PASS", "FAIL", "TERMINATED"]
MISSPELT_TERMINATED = "TERNINATED"


def scan_run_catalog(files: DataFrame) -> DataFrame:
    """(folder, file_name, test_time, sn, mac, outcome) for every catalogued log.

    Names must end in exactly '.txt' and hold no 'dummy' in any case. The
    two-MAC form is tried before the one-MAC form; two MACs are joined with '_'.
    Outcomes other than PASS, FAIL and TERMINATED and impossible dates are dropped.
    """
    name = base_name(F.col("path"))
    two = name.rlike(CATALOG_TWO_MAC_RE)
    one = ~two & name.rlike(CATALOG_ONE_MAC_RE)

    def field(i2: int, i1: int):
        return F.when(two, F.regexp_extract(name, CATALOG_TWO_MAC_RE, i2)).when(
            one, F.regexp_extract(name, CATALOG_ONE_MAC_RE, i1))

    raw_outcome = F.upper(field(6, 5))
    outcome = F.when(raw_outcome == MISSPELT_TERMINATED, "TERMINATED").otherwise(raw_outcome)
    mac = F.when(two, F.concat_ws("_", field(4, 4), field(5, 5))).otherwise(field(4, 4))
    rows = files.select(
        folder_of(F.col("path")).alias("folder"),
        name.alias("file_name"),
        name_timestamp(field(1, 1), field(2, 2)).alias("test_time"),
        field(3, 3).alias("sn"),
        mac.alias("mac"),
        outcome.alias("outcome"),
    )
    keep = (F.col("file_name").endswith(".txt") & ~F.upper(F.col("file_name")).contains("DUMMY")
            & F.col("outcome").isin(OUTCOMES) & F.col("test_time").isNotNull())
    return rows.where(keep)


def latest_run_per_serial(catalog: DataFrame) -> DataFrame:
    """Newest entry per (folder, sn): greatest test_time, ties by greatest file name."""
    newest = F.max(F.struct("test_time", "file_name", "mac", "outcome")).alias("_r")
    return catalog.groupBy("folder", "sn").agg(newest).select(
        "folder", "sn", "_r.test_time", "_r.mac", "_r.outcome", "_r.file_name")


def _pct(count: str, total: str):
    """Percent as the desktop report prints it: two decimals of the double ratio."""
    return F.when(F.col(total) > 0, python_round2(F.col(count) / F.col(total) * F.lit(100.0))) \
        .otherwise(F.lit(0.0))


def batch_yield_report(catalog: DataFrame) -> DataFrame:
    """Per folder over each serial's newest entry: counts and rates of every outcome."""
    units = latest_run_per_serial(catalog)
    agg = units.groupBy("folder").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("outcome") == "PASS").cast("bigint").alias("pass"),
        F.count_if(F.col("outcome") == "FAIL").cast("bigint").alias("fail"),
        F.count_if(F.col("outcome") == "TERMINATED").cast("bigint").alias("terminated"),
        F.min("test_time").alias("first_date"),
        F.max("test_time").alias("last_date"),
    ).withColumn("_ft", F.col("fail") + F.col("terminated"))
    return agg.select(
        "folder", "total", "pass", "fail", "terminated",
        _pct("pass", "total").alias("pass_pct"),
        _pct("fail", "total").alias("fail_pct"),
        _pct("terminated", "total").alias("terminated_pct"),
        _pct("_ft", "total").alias("fail_or_terminated_pct"),
        "first_date", "last_date",
    )


def unit_attempt_summary(catalog: DataFrame) -> DataFrame:
    """Per (folder, sn): attempts, retests, terminated count, best and final outcome."""
    agg = catalog.groupBy("folder", "sn").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("outcome") == "TERMINATED").cast("bigint").alias("terminated"),
        F.bool_or(F.col("outcome") == "PASS").alias("_any_pass"),
        F.bool_or(F.col("outcome") == "FAIL").alias("_any_fail"),
        F.max(F.struct("test_time", "file_name", "outcome"))["outcome"].alias("final_result"),
    )
    best = (F.when(F.col("_any_pass"), "PASS").when(F.col("_any_fail"), "FAIL")
            .otherwise("TERMINATED"))
    return agg.select("folder", "sn", "attempts", (F.col("attempts") - 1).alias("retests"),
                      "terminated", best.alias("best_result"), "final_result")


def retest_history(catalog: DataFrame) -> DataFrame:
    """Per (folder, sn) tested at least twice: outcomes in time order as one line."""
    item = F.struct("test_time", "file_name", F.concat(
        F.col("outcome"), F.lit("@"), F.date_format("test_time", "yyyy-MM-dd HH:mm:ss")).alias("t"))
    agg = catalog.groupBy("folder", "sn").agg(F.count(F.lit(1)).alias("_n"),
                                              F.collect_list(item).alias("_items"))
    return agg.where(F.col("_n") >= 2).select(
        "folder", "sn", (F.col("_n") - 1).alias("retests"),
        F.array_join(F.transform(F.array_sort("_items"), lambda x: x["t"]), " -> ").alias("history"))


def export_run_list(catalog: DataFrame) -> DataFrame:
    """The desktop run list: each serial's newest entry per folder, in time order."""
    units = latest_run_per_serial(catalog)
    return units.select(
        "folder",
        F.date_format("test_time", "yyyy-MM-dd").alias("Date"),
        F.date_format("test_time", "HH:mm:ss").alias("Time"),
        F.col("sn").alias("SN"), F.col("mac").alias("MAC"), F.col("outcome").alias("Result"),
        F.col("file_name").alias("Filename"), "test_time",
    )


def first_pass_yield(catalog: DataFrame) -> DataFrame:
    """Per folder, units that passed at their first test, those that passed in the end, and retests.

    A unit's entries are ordered by (test_time, file_name). FAIL and TERMINATED
    both count as not passed. Entries are reduced per unit before the shuffle.
    """
    entry = F.struct("test_time", "file_name", (F.col("outcome") == "PASS").alias("ok"))
    units = catalog.groupBy("folder", "sn").agg(F.min(entry)["ok"].alias("first"), F.max(entry)["ok"].alias("last"),
                                                F.count(F.lit(1)).alias("entries"))
    agg = units.groupBy("folder").agg(
        F.count(F.lit(1)).alias("units"), F.count_if("first").alias("first_pass"), F.count_if("last").alias("final_pass"),
        F.count_if(~F.col("first") & F.col("last")).alias("recovered"), F.count_if(F.col("entries") > 1).alias("retested_units"),
        (F.sum("entries") - F.count(F.lit(1))).alias("total_retests"))
    return agg.select("*", percent(F.col("first_pass"), F.col("units")).alias("first_pass_pct"),
                      percent(F.col("final_pass"), F.col("units")).alias("final_pass_pct"))
