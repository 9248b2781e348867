"""Desktop report jobs over folder catalogues of the log archive.

The catalogue reads only file paths (Parquet column pruning skips the log
bytes), so these jobs scan names, never contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlab.operators import catalog as cat
from yieldlab.operators import serials
from yieldlab.session import shared_dir
from yieldlab.sources.tables import read_log_files


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.scan_run_catalog(read_log_files(spark, data_dir).select("path"))


def scan_run_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogued run log: folder, name, time, serial, MAC and outcome."""
    return _catalog(spark, data_dir)


def latest_run_per_serial(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.latest_run_per_serial(_catalog(spark, data_dir))


def batch_yield_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.batch_yield_report(_catalog(spark, data_dir))


def unit_attempt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.unit_attempt_summary(_catalog(spark, data_dir))


def retest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.retest_history(_catalog(spark, data_dir))


def first_pass_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folder, how many units passed at once, how many only after retests, and all retests."""
    return cat.first_pass_yield(_catalog(spark, data_dir))


def serial_range_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return serials.serial_range_summary(_catalog(spark, data_dir))


def missing_serial_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return serials.missing_serial_ranges(_catalog(spark, data_dir)).select(
        "folder", "range_start", "range_end", "count", "label")


def missing_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    return serials.missing_serials(_catalog(spark, data_dir))


def _text_report(lines: DataFrame, path: str) -> None:
    """Write (folder, part, key, line) rows as text, one folder per report.

    A global sort range-partitions the lines, so a very large folder spreads
    over several consecutive tasks; its report is the concatenation of its part
    files in name order.
    """
    (lines.orderBy("folder", "part", "key").select("folder", "line")
     .write.partitionBy("folder").text(path))


def folder_test_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The desktop report for every folder.

    Writes, partitioned by folder: the run list and attempt summary as CSV, the
    yield and retest report and the serial continuity report as text. Returns
    the yield figures joined with the continuity counts (null when a folder has
    fewer than two numeric serials).
    """
    out = out_dir or shared_dir(spark, "folder-report")
    catalog = _catalog(spark, data_dir)
    yields = cat.batch_yield_report(catalog)
    ranges = serials.serial_range_summary(catalog)

    cat.export_run_list(catalog).orderBy("folder", "test_time", "SN").drop("test_time").write \
        .partitionBy("folder").option("header", True).csv(f"{out}/run_list")
    attempts = cat.unit_attempt_summary(catalog)
    attempts.select("folder", F.col("sn").alias("SN"), F.col("attempts").alias("Attempts"),
                    F.col("retests").alias("Retest"), F.col("terminated").alias("Terminated"),
                    F.col("best_result").alias("Result"), F.col("final_result").alias("Final Result")
                    ).write.partitionBy("folder").option("header", True).csv(f"{out}/attempt_summary")

    def header(df: DataFrame, items) -> DataFrame:
        rows = [F.struct(F.lit(i).alias("n"), line.alias("line")) for i, line in enumerate(items)]
        return df.select("folder", F.explode(F.array(*rows)).alias("x")).select(
            "folder", F.lit(0).alias("part"), F.lpad(F.col("x.n").cast("string"), 4, "0").alias("key"),
            "x.line")

    head = header(yields, [
        F.format_string("%d units tested (newest run of each)", "total"),
        F.format_string("  passed      %d (%.2f%%)", "pass", "pass_pct"),
        F.format_string("  failed      %d (%.2f%%)", "fail", "fail_pct"),
        F.format_string("  terminated  %d (%.2f%%)", "terminated", "terminated_pct"),
        F.lit("Units tested more than once, runs from first to last:"),
    ])
    retests = cat.retest_history(catalog).select(
        "folder", F.lit(1).alias("part"), F.col("sn").alias("key"),
        F.format_string("  %s  %s", "sn", "history").alias("line"))
    _text_report(head.unionByName(retests), f"{out}/yield_report")

    gaps = serials.missing_serial_ranges(catalog)
    cont_head = header(ranges, [
        F.format_string("Serials from %s to %s", F.col("low").cast("string"), F.col("high").cast("string")),
        F.format_string("  %s of %s were tested, %s were not:", F.col("present").cast("string"),
                        F.col("expected").cast("string"), F.col("missing").cast("string")),
    ])
    gap_lines = gaps.select(
        "folder", F.lit(1).alias("part"),
        F.lpad(F.col("range_start").cast("string"), 40, "0").alias("key"),
        F.concat(F.lit("  "), F.col("label")).alias("line"))
    _text_report(cont_head.unionByName(gap_lines), f"{out}/sn_sequence_check")

    return yields.join(ranges.select("folder", "present", "expected", "missing"), "folder", "left") \
        .select("folder", "total", "pass", "fail", "terminated", "pass_pct", "present", "expected",
                "missing")
