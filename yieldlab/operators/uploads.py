"""Desktop-style uploads: resume from the newest upload log of each folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlab.functions.names import base_name, folder_of, is_txt
from yieldlab.operators.ingest import upload_statuses
from yieldlab.operators.sequence import number_rows

# Statuses of an upload log row that mark a file as handled.
PROCESSED_STATUSES = ["inserted", "duplicate", "error"]


def processed_names(audit: DataFrame) -> DataFrame:
    """(folder, file_name) handled by the newest upload log of each folder.

    A log belongs to the folder its path holds before '/_outfiles/'; the newest
    has the greatest (log_mtime, upload_log). Names are trimmed, statuses
    trimmed and lower-cased; null or empty names are ignored.
    """
    logs = audit.select(
        F.regexp_extract("upload_log", r"^(.*)/_outfiles/", 1).alias("folder"), "upload_log",
        "log_mtime", "filename", "status")
    logs = logs.where(F.col("upload_log").contains("/_outfiles/"))
    newest = logs.groupBy("folder").agg(
        F.max(F.struct("log_mtime", "upload_log"))["upload_log"].alias("upload_log"))
    rows = logs.join(newest, ["folder", "upload_log"])
    name = F.trim(F.col("filename"))
    done = rows.where(F.lower(F.trim(F.col("status"))).isin(PROCESSED_STATUSES)
                      & name.isNotNull() & (name != ""))
    return done.select("folder", name.alias("file_name")).distinct()


def pending_files(files: DataFrame, audit: DataFrame) -> DataFrame:
    """Archive .txt files not yet handled by their folder's newest upload log."""
    txt = files.select("path", base_name(F.col("path")).alias("file_name"),
                       folder_of(F.col("path")).alias("folder")).where(is_txt(F.col("file_name")))
    return txt.join(processed_names(audit), ["folder", "file_name"], "left_anti").select(
        "path", "file_name", "folder")


def resumable_upload(parsed_pending: DataFrame, runs: DataFrame) -> DataFrame:
    """Upload log rows for the pending files: per folder, index by path, status, message.

    ``parsed_pending`` is the parsed archive restricted to pending files. Skip-mode
    rules decide inserted versus duplicate; files without a record are errors.
    """
    statuses = upload_statuses(parsed_pending, runs).withColumn(
        "folder", folder_of(F.col("path")))
    numbered = number_rows(statuses, ["path"], partition_by=["folder"], name="row_index")
    return numbered.select("folder", "row_index", "file_name", "status", "message",
                           "record_id", "path")


def next_upload_logs(audit: DataFrame, uploaded: DataFrame, job_time: Column) -> DataFrame:
    """One new upload log for every folder of ``uploaded``, in the form of ``audit``.

    Only a folder's newest log tells a resumed upload what is done. So the new
    one also lists the files that the newest log before it counts as handled,
    and is dated after it.
    """
    newest = audit.where(F.col("upload_log").contains("/_outfiles/")).groupBy(
        F.regexp_extract("upload_log", r"^(.*)/_outfiles/", 1).alias("folder")).agg(F.max("log_mtime").alias("before"))
    folders = uploaded.groupBy("folder").agg(F.max("row_index").alias("uploaded")).join(newest, "folder", "left").select(
        "folder", "uploaded", F.greatest(job_time, F.col("before") + F.expr("interval 1 second")).alias("log_mtime"))
    old = number_rows(processed_names(audit).join(folders, "folder"), ["file_name"], ["folder"], name="n").select(
        "folder", (F.col("uploaded") + F.col("n")).alias("row_index"), "file_name", F.lit("duplicate").alias("status"),
        F.lit("handled by an earlier upload").alias("message"))
    rows = uploaded.select(old.columns).unionByName(old).join(folders, "folder")
    name = F.concat(F.col("folder"), F.lit("/_outfiles/db_upload_log_"), F.date_format("log_mtime", "yyyyMMdd_HHmmss"), F.lit(".csv"))
    return rows.select(name.alias("upload_log"), "log_mtime", F.col("row_index").cast("long").alias("row_index"),
                       F.col("file_name").alias("filename"), "status", "message")
