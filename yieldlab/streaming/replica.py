"""A live copy of the run table from two streams: stored runs and delete requests.

Both streams are kept as tables, and deletions take effect when the copy is
read. So a request may arrive before the rows it removes, and order never
matters. Spark's file sink records which files each batch has written, so a
batch repeated after a restart is not read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yieldlab.operators.maintenance import DELETE_RECORD, DELETE_WORK_ORDER, NA
from yieldlab.schema import ADMIN_REQUEST_SCHEMA, RUN_COLUMNS, RUN_SCHEMA


def start_copy(rows: DataFrame, key: str, out_path: str, checkpoint: str, available_now: bool = True,
               interval: str = "30 seconds") -> StreamingQuery:
    """Append each row of a stream to ``out_path`` once, however often its ``key`` arrives; resumes from ``checkpoint``."""
    writer = rows.dropDuplicates([key]).writeStream.format("parquet").option("path", out_path).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def without_deleted(runs: DataFrame, requests: DataFrame) -> DataFrame:
    """Runs that no delete request removes; a request removes only rows stored up to its own time.

    Only the newest request per record and per work order matters. Runs without
    a storage time are older than every request.
    """
    action = F.lower(F.trim("action"))

    def newest(kind: str, column: str, key: str) -> DataFrame:
        return requests.where((action == kind) & F.col(column).isNotNull()).groupBy(F.col(column).alias(key)).agg(
            F.max("requested_at").alias("until"))

    covered = F.col("created_at").isNull() | (F.col("created_at") <= F.col("until"))
    records, orders = newest(DELETE_RECORD, "record_id", "_record"), newest(DELETE_WORK_ORDER, "work_order", "_order")
    order = F.coalesce(F.nullif(runs["work_order"], F.lit("")), F.lit(NA))
    kept = runs.join(records, (runs["id"] == F.col("_record")) & covered, "left_anti")
    return kept.join(orders, (order == F.col("_order")) & covered, "left_anti").select(*RUN_COLUMNS)


def read_replica(spark: SparkSession, runs_path: str, requests_path: str) -> DataFrame:
    """The live copy as of the batches written so far."""
    return without_deleted(spark.read.schema(RUN_SCHEMA).parquet(runs_path),
                           spark.read.schema(ADMIN_REQUEST_SCHEMA).parquet(requests_path))
