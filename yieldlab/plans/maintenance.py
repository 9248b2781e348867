"""Maintenance jobs: each reads the run table of a data folder and writes the
changed table to a fresh folder (under ``spark.checkpoint.dir`` unless given)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlab.operators import extract
from yieldlab.operators import maintenance as ops
from yieldlab.operators.units import latest_per_unit
from yieldlab.plans.common import clock, fmt, months_before
from yieldlab.plans.reports import DEFAULT_WORK_ORDER
from yieldlab.schema import MEASUREMENT_COLUMNS
from yieldlab.session import resolve_as_of, shared_dir
from yieldlab.sources.files import write_files
from yieldlab.sources.tables import read_admin_requests, read_runs


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write a table to a fresh folder and read it back.

    Run tables are sorted by test_time inside each written file, so Parquet
    row-group statistics let time-window reports skip most of a file.
    """
    out = df.sortWithinPartitions("test_time") if "test_time" in df.columns else df
    out.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def delete_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply queued delete requests; write the remaining table; report rows per request."""
    out = out_dir or shared_dir(spark, "delete-records")
    runs, reqs = read_runs(spark, data_dir), read_admin_requests(spark, data_dir)
    _write(ops.apply_deletes(runs, reqs), f"{out}/test_record.parquet")
    return ops.delete_report(runs, reqs)


def delete_with_audit(spark: SparkSession, data_dir: str, work_order: str = DEFAULT_WORK_ORDER,
                      as_of: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Delete one work order's runs, archiving them with a deletion time.

    Writes ``archive`` (removed rows plus deleted_at) and ``test_record`` (the
    rest); together they hold every original row once. Returns the preview.
    """
    out = out_dir or shared_dir(spark, "delete-audit")
    runs = read_runs(spark, data_dir)
    removed, kept = ops.split_on(runs, F.col("work_order") == work_order)
    preview = ops.delete_preview(removed, work_order)
    deleted_at = F.lit(resolve_as_of(spark, as_of)).cast("timestamp_ntz")
    _write(removed.withColumn("deleted_at", deleted_at), f"{out}/archive.parquet")
    _write(kept, f"{out}/test_record.parquet")
    return preview


def purge_before(spark: SparkSession, data_dir: str, cutoff: str | None = None,
                 as_of: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Retention: keep runs at or after ``cutoff`` (default: three months before as_of)."""
    cut = cutoff or fmt(months_before(clock(spark, as_of), 3))
    out = out_dir or shared_dir(spark, "purge-before")
    return _write(ops.purge_before(read_runs(spark, data_dir), cut), f"{out}/test_record.parquet")


def purge_keep_recent(spark: SparkSession, data_dir: str, as_of: str | None = None,
                      keep: int = 5, out_dir: str | None = None) -> DataFrame:
    """Drop runs older than three months except in the ``keep`` highest work orders."""
    cut = fmt(months_before(clock(spark, as_of), 3))
    out = out_dir or shared_dir(spark, "purge-keep")
    return _write(ops.purge_keep_recent(read_runs(spark, data_dir), cut, keep),
                  f"{out}/test_record.parquet")


def backfill_metadata(spark: SparkSession, data_dir: str, dry_run: bool = False,
                      out_dir: str | None = None) -> DataFrame:
    """Move work orders out of generic product folders; ``dry_run`` only counts."""
    runs = read_runs(spark, data_dir)
    if dry_run:
        return ops.backfill_count(runs)
    out = out_dir or shared_dir(spark, "backfill")
    return _write(ops.backfill_metadata(runs), f"{out}/test_record.parquet")


def export_raw_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored log text of requested records, each written as ``<id>/<file_name>``.

    Files hold exactly the stored text; a record without one gets an empty file.
    """
    out = out_dir or shared_dir(spark, "export-logs")
    logs = ops.export_raw_logs(read_runs(spark, data_dir), read_admin_requests(spark, data_dir))
    write_files(logs.select(F.concat_ws("/", F.col("id").cast("string"), "file_name").alias("path"), "content"), out)
    return logs


def export_run_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """CSV run list of each serial's latest run, with header, ordered by date and time."""
    runs = read_runs(spark, data_dir)
    units = latest_per_unit(runs, ["sn", "id", "test_time", "product_model", "wifi_mac", "result",
                                   "source_file"])
    report = ops.export_run_report(units).orderBy("Date", "Time", "SN")
    report.write.option("header", True).csv(out_dir or shared_dir(spark, "run-report"))
    return report


def snapshot_and_verify(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy the run table, read the copy back and compare counts on both sides."""
    out = out_dir or shared_dir(spark, "snapshot")
    source = read_runs(spark, data_dir)
    source.write.parquet(f"{out}/test_record.parquet")
    copy = spark.read.schema(source.schema).parquet(f"{out}/test_record.parquet")
    return ops.snapshot_checks(source, copy)


def reparse_run_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recompute every stored run's measurements from its stored log, after a change of extraction rules.

    Writes the new run table, ``changes`` (id, column, old and new value) and
    ``unreadable`` (ids whose log could not be read, with the problem). Logs are
    parsed and written once: the written table holds one column more,
    ``problem``, which readers of run tables leave out.
    """
    out = out_dir or shared_dir(spark, "reparse")
    runs = read_runs(spark, data_dir)
    _write(extract.reparse_runs(runs), f"{out}/test_record.parquet").where("problem is not null").select(
        "id", "problem").write.parquet(f"{out}/unreadable")
    table = read_runs(spark, out)
    ops.table_changes(runs, table, "id", MEASUREMENT_COLUMNS).write.parquet(f"{out}/changes")
    return table
