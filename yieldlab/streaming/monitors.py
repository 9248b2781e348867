"""Live monitors over the run table read as a stream.

Each monitor is a stateful streaming aggregation with a checkpoint, so a
restart resumes from the stored state. There is no watermark: a late run
revises its hour, exactly as a batch recomputation would. State holds one row
per hour (or per serial for the unit table), never the runs themselves.
Hourly monitors rewrite their small full answer each micro-batch; the unit
table, one row per serial, is kept as a changelog instead: each micro-batch
appends only the serials it changed, tagged with the batch id, and readers take
the newest entry per serial. Both sinks make a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yieldlab.functions.classify import attempt_retried
from yieldlab.functions.rounding import percent
from yieldlab.operators.runs import hour_bucket
from yieldlab.schema import RUN_SCHEMA


def run_stream(spark: SparkSession, table_path: str, max_files_per_trigger: int | None = None
               ) -> DataFrame:
    """The run table as a stream of rows from the Parquet files under ``table_path``."""
    reader = spark.readStream.schema(RUN_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path)


def hourly_yield_state(runs: DataFrame) -> DataFrame:
    """Per test hour: runs, passes and attempt-based retries (streaming aggregate)."""
    return runs.groupBy(hour_bucket().alias("bucket_time")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.coalesce(F.col("result"), F.lit(False))).alias("passed"),
        F.count_if(attempt_retried()).alias("retried"))


def hourly_yield_view(state: DataFrame) -> DataFrame:
    return state.select("bucket_time", "runs",
                        percent(F.col("passed"), F.col("runs")).alias("yield_pct"),
                        percent(F.col("retried"), F.col("runs")).alias("retry_rate_pct"))


def instability_state(runs: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Per test hour: runs whose 5G deviation exceeds ``threshold``."""
    return runs.groupBy(hour_bucket().alias("bucket_time")).agg(
        F.count_if(F.coalesce(F.col("std_5g") > threshold, F.lit(False))).alias("unstable_runs"))


def instability_view(state: DataFrame) -> DataFrame:
    return state.where(F.col("unstable_runs") > 0).select(
        "bucket_time", F.col("unstable_runs").cast("bigint").alias("unstable_runs"))


UNIT_STATE_COLUMNS = ["id", "test_time", "result", "work_order", "product_model"]


def latest_units_state(runs: DataFrame) -> DataFrame:
    """Per serial: the newest run by (test_time, id) and the run count."""
    rest = [c for c in UNIT_STATE_COLUMNS if c not in ("test_time", "id")]
    return runs.groupBy("sn").agg(F.max(F.struct("test_time", "id", *rest)).alias("_r"),
                                  F.count(F.lit(1)).alias("sn_runs"))


def latest_units_view(state: DataFrame) -> DataFrame:
    return state.select("sn", *[F.col(f"_r.{c}").alias(c) for c in UNIT_STATE_COLUMNS], "sn_runs")


def start_complete(state: DataFrame, view, out_path: str, checkpoint: str,
                   available_now: bool = True, interval: str = "30 seconds") -> StreamingQuery:
    """Run a streaming aggregate, rewriting ``out_path`` with the full answer per batch."""
    def write(batch: DataFrame, _epoch: int) -> None:
        view(batch).write.mode("overwrite").parquet(out_path)

    writer = state.writeStream.outputMode("complete").option("checkpointLocation", checkpoint) \
        .foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start()


def start_changelog(state: DataFrame, view, out_path: str, checkpoint: str,
                    available_now: bool = True, interval: str = "30 seconds") -> StreamingQuery:
    """Run a streaming aggregate in update mode, appending changed rows with their batch id."""
    def write(batch: DataFrame, epoch: int) -> None:
        view(batch).withColumn("_epoch", F.lit(epoch).cast("bigint")).write.mode("append") \
            .parquet(out_path)

    writer = state.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start()


def read_changelog(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Current rows of a changelog: per key, the row of the newest batch."""
    log = spark.read.parquet(path)
    cols = [c for c in log.columns if c not in (key, "_epoch")]
    newest = log.groupBy(key).agg(F.max(F.struct("_epoch", *cols)).alias("_r"))
    return newest.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])
