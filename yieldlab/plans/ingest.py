"""Ingest jobs: from the log archive to the run table.

The archive is read either from a stored table in binaryFile shape
(``log_files`` of a data folder) or straight from a directory tree with
:func:`yieldlab.sources.archive.read_archive`; both feed the same operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlab.operators import extract, uploads
from yieldlab.operators import ingest as ingest_ops
from yieldlab.operators.units import latest_per_unit, merge_latest
from yieldlab.schema import RUN_SCHEMA
from yieldlab.session import resolve_as_of, shared_dir, written
from yieldlab.sources.archive import read_archive
from yieldlab.sources.tables import read_log_files, read_runs, read_upload_audit


def parsed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive file with identity, figures, flags and reject reason."""
    return extract.parse_logs(read_log_files(spark, data_dir))


def staged_archive(spark: SparkSession, data_dir: str, text: bool = True) -> DataFrame:
    """The parsed archive, written once for jobs that read it in several branches.

    Without ``text`` the log text is left out, for jobs that only need names,
    hashes and flags.
    """
    parsed = parsed_archive(spark, data_dir)
    return written(parsed if text else parsed.drop("raw_log"), "parsed-archive")


def extract_run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide run record per ingestible log file, keyed by path."""
    return extract.extract_run_records(parsed_archive(spark, data_dir))


def log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive files the ingest refuses, with the reason."""
    return extract.log_rejects(parsed_archive(spark, data_dir))


def scan_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive files the ingest picks up: .txt in any case whose name fits the grammar."""
    ided = extract.identify(read_log_files(spark, data_dir).select("path"))
    return ided.where(F.col("_reason").isNull() | (F.col("_reason") == "date")).select(
        "path", "file_name")


def extract_run_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time, serial, MACs and verdict from each file name; reason names a refused name."""
    ided = extract.identify(read_log_files(spark, data_dir).select("path"))
    return ided.select("path", "file_name", "test_time", "sn", "wifi_mac", "bt_mac", "result",
                       F.col("_reason").alias("reason"))


def extract_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product and work order of each archive file from its folders."""
    ided = extract.identify(read_log_files(spark, data_dir).select("path"))
    return ided.select("path", "product_model", "work_order")


def fingerprint_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHA-256 (lower-case hex) of every archive file's original bytes."""
    files = read_log_files(spark, data_dir)
    return files.select("path", F.sha2(F.col("content"), 256).alias("file_hash"))


def clean_log_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text of every log with a good name and the count of removed NUL bytes."""
    return parsed_archive(spark, data_dir).where(F.col("raw_log").isNotNull()).select(
        "path", "raw_log", "sanitized_nul_bytes")


def sectionize_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line with its position and the section in force."""
    return extract.sectionize_logs(read_log_files(spark, data_dir))


def band_throughput_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept log and band: throughput mean, min, max, deviation and sample count."""
    return extract.unpivot_bands(parsed_archive(spark, data_dir),
                                 ["avg", "min", "max", "std", "samples"])


def band_signal_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept log and band: RSSI before and after the test and their difference."""
    return extract.unpivot_bands(parsed_archive(spark, data_dir),
                                 ["rssi_before", "rssi_after", "rssi_delta"])


def band_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept log and band: last attempt number and last verdict."""
    return extract.unpivot_bands(parsed_archive(spark, data_dir), ["attempt_count", "band_result"])


def bluetooth_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept log: ping latency mean, min and max, loss and verdict."""
    return parsed_archive(spark, data_dir).where(F.col("reason").isNull()).select(
        "path", "bt_avg_latency", "bt_min_latency", "bt_max_latency", "bt_loss_rate", "bt_result")


def log_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse-warning flags and removed NUL bytes per ingestible file."""
    return extract.log_quality_flags(parsed_archive(spark, data_dir))


# --- loading into the run table ------------------------------------------------------------

def _job_time(spark: SparkSession, as_of: str | None) -> Column:
    return F.lit(resolve_as_of(spark, as_of)).cast("timestamp_ntz")


def _write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table to a fresh folder and read it back.

    Run tables are sorted by test_time inside each written file, so Parquet
    row-group statistics let time-window reports skip most of a file.
    """
    out = df.sortWithinPartitions("test_time") if "test_time" in df.columns else df
    out.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ingest_logs_append(spark: SparkSession, data_dir: str, as_of: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Skip-mode ingest of the archive into a new run table written to a fresh folder.

    Side outputs in the same folder: ``rejects`` (refused files with reasons) and
    ``summary`` (batch totals). Returns the new table as read back from storage.
    """
    out = out_dir or shared_dir(spark, "ingest-append")
    parsed = staged_archive(spark, data_dir)
    runs = read_runs(spark, data_dir)
    jt = _job_time(spark, as_of)
    extract.log_rejects(parsed).write.parquet(f"{out}/rejects")
    ingest_ops.ingest_summary(parsed, runs).write.parquet(f"{out}/summary")
    records = parsed.where(F.col("reason").isNull())
    return _write_table(ingest_ops.append_new_records(records, runs, jt), f"{out}/test_record.parquet")


def ingest_logs_upsert(spark: SparkSession, data_dir: str, as_of: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Overwrite-mode ingest into a new run table written to a fresh folder.

    Side outputs: ``rejects`` and ``counts`` (inserted and overwritten rows).
    """
    out = out_dir or shared_dir(spark, "ingest-upsert")
    parsed = staged_archive(spark, data_dir)
    runs = read_runs(spark, data_dir)
    extract.log_rejects(parsed).write.parquet(f"{out}/rejects")
    records = parsed.where(F.col("reason").isNull())
    ingest_ops.plan_ingest(records, runs, "overwrite").groupBy("action").count().write.parquet(
        f"{out}/counts")
    table = ingest_ops.upsert_records(records, runs, _job_time(spark, as_of))
    return _write_table(table, f"{out}/test_record.parquet")


def plan_ingest(spark: SparkSession, data_dir: str, mode: str = "skip") -> DataFrame:
    """Dry run labelling each ingestible file; nothing is written."""
    records = staged_archive(spark, data_dir, text=False).where(F.col("reason").isNull())
    return ingest_ops.plan_ingest(records, read_runs(spark, data_dir), mode)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch totals of a skip-mode ingest of the archive."""
    return ingest_ops.ingest_summary(staged_archive(spark, data_dir, text=False), read_runs(spark, data_dir))


def ingest_audit_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-file upload log of a skip-mode ingest, also written as CSV with the
    uploader's header (Index, Filename, Status, Message)."""
    log = ingest_ops.ingest_audit_log(staged_archive(spark, data_dir, text=False), read_runs(spark, data_dir))
    out = out_dir or shared_dir(spark, "upload-log")
    log.select(F.col("row_index").alias("Index"), F.col("file_name").alias("Filename"),
               F.col("status").alias("Status"), F.col("message").alias("Message")).write.option(
        "header", True).csv(out)
    return log


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive files each folder still has to upload after its newest upload log."""
    return uploads.pending_files(read_log_files(spark, data_dir).select("path"),
                                 read_upload_audit(spark, data_dir))


def _upload(spark: SparkSession, data_dir: str, out: str, job_time: Column,
            declared: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Ingest the pending files in skip mode; returns the new run table and the upload log rows.

    ``declared`` gives run columns values for the whole batch. Next to the run
    table, ``upload_audit`` is written with the old and the new upload logs, so
    that a resumed upload over the new folder finds nothing left to do.
    """
    files, audit, runs = read_log_files(spark, data_dir), read_upload_audit(spark, data_dir), read_runs(spark, data_dir)
    pending = written(uploads.pending_files(files.select("path"), audit).select("path"))
    parsed = extract.parse_logs(files.join(pending, "path", "left_semi"))
    parsed = written(parsed.withColumns({c: F.lit(v) for c, v in (declared or {}).items()}), "parsed-archive")
    log = written(uploads.resumable_upload(parsed, runs))
    audit.unionByName(uploads.next_upload_logs(audit, log, job_time)).write.parquet(f"{out}/upload_audit.parquet")
    records = parsed.where(F.col("reason").isNull())
    return _write_table(ingest_ops.append_new_records(records, runs, job_time), f"{out}/test_record.parquet"), log


def resumable_upload(spark: SparkSession, data_dir: str, as_of: str | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Upload the pending files of every folder in skip mode.

    Writes the grown run table, the upload logs as a table that the next upload
    resumes from, and one log per folder (CSV with header Index, Filename,
    Status, Message, partitioned by folder) to a fresh folder; returns the
    upload log rows.
    """
    out = out_dir or shared_dir(spark, "resumable-upload")
    _, log = _upload(spark, data_dir, out, _job_time(spark, as_of))
    log.select("folder", F.col("row_index").alias("Index"), F.col("file_name").alias("Filename"),
               F.col("status").alias("Status"), F.col("message").alias("Message")).write.partitionBy(
        "folder").option("header", True).csv(f"{out}/upload_logs")
    return log.select("folder", "row_index", "file_name", "status", "message")


def upload_declared_batch(spark: SparkSession, data_dir: str, product: str = "RX-410",
                          work_order: str = "8810-26000001", as_of: str | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Upload all pending files under one product and work order, whatever their folders say.

    Writes the new run table and the upload logs, old and new, to a fresh
    folder; returns the run table.
    """
    out = out_dir or shared_dir(spark, "declared-upload")
    table, _ = _upload(spark, data_dir, out, _job_time(spark, as_of), {"product_model": product, "work_order": work_order})
    return table


def merge_latest_units(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Latest-per-serial state refreshed with the runs a skip-mode ingest would add."""
    runs = read_runs(spark, data_dir)
    cols = ["id", "test_time", "result", "work_order", "product_model"]
    state = latest_per_unit(runs, ["sn", *cols])
    records = staged_archive(spark, data_dir).where(F.col("reason").isNull())
    new = ingest_ops.new_records(records, runs, _job_time(spark, as_of))
    return merge_latest(state, new, cols).select("sn", *cols, "sn_runs")


def ingest_archive_dir(spark: SparkSession, archive_root: str, run_table: str,
                       out_dir: str | None = None, mode: str = "skip",
                       as_of: str | None = None) -> DataFrame:
    """Ingest log files straight from a directory tree into a new run table.

    ``archive_root`` is read recursively with Spark's binaryFile source (files
    are split across tasks by size); ``run_table`` is the stored run table. The
    new table and the rejects are written to a fresh folder; ``mode`` is
    'skip' (first path wins, stored hashes skipped) or 'overwrite'.
    """
    if mode not in ("skip", "overwrite"):
        raise ValueError("mode must be 'skip' or 'overwrite'")
    out = out_dir or shared_dir(spark, "ingest-dir")
    parsed = written(extract.parse_logs(read_archive(spark, archive_root)), "parsed-archive")
    runs = spark.read.schema(RUN_SCHEMA).parquet(run_table)
    jt = _job_time(spark, as_of)
    extract.log_rejects(parsed).write.parquet(f"{out}/rejects")
    records = parsed.where(F.col("reason").isNull())
    change = ingest_ops.append_new_records if mode == "skip" else ingest_ops.upsert_records
    return _write_table(change(records, runs, jt), f"{out}/test_record.parquet")
