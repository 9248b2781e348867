"""Readers for the stored tables of a data folder.

A data folder holds one Parquet dataset per table: ``test_record`` (the run
table), ``log_files`` (the log archive in binaryFile shape), ``upload_audit``
(rows of desktop upload logs) and ``admin_requests`` (queued admin actions).
Each reader applies the fixed schema, so Parquet column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yieldlab.schema import (
    ADMIN_REQUEST_SCHEMA,
    LOG_FILE_SCHEMA,
    RUN_SCHEMA,
    UPLOAD_AUDIT_SCHEMA,
)

RUN_TABLE = "test_record"
LOG_FILES_TABLE = "log_files"
UPLOAD_AUDIT_TABLE = "upload_audit"
ADMIN_REQUESTS_TABLE = "admin_requests"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run table: one row per ingested log."""
    return spark.read.schema(RUN_SCHEMA).parquet(table_path(data_dir, RUN_TABLE))


def read_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log archive stored as a table of (path, modification_time, length, content)."""
    return spark.read.schema(LOG_FILE_SCHEMA).parquet(table_path(data_dir, LOG_FILES_TABLE))


def read_upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the desktop uploader's CSV upload logs."""
    return spark.read.schema(UPLOAD_AUDIT_SCHEMA).parquet(table_path(data_dir, UPLOAD_AUDIT_TABLE))


def read_admin_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queued admin requests against the run table."""
    return spark.read.schema(ADMIN_REQUEST_SCHEMA).parquet(table_path(data_dir, ADMIN_REQUESTS_TABLE))
