"""Jobs that trace faults: repairs, log messages, station bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yieldlab.operators import diagnosis as ops
from yieldlab.sources.tables import read_runs


def repair_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often units of a product fail for a reason, how many recover, and how long that takes."""
    return ops.repair_turnaround(read_runs(spark, data_dir))


def log_message_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kind of log message, to find those that announce failures or came with new firmware."""
    return ops.log_message_catalogue(read_runs(spark, data_dir))


def station_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much higher or lower each station reads 5G throughput on the same units."""
    return ops.station_bias(read_runs(spark, data_dir))
