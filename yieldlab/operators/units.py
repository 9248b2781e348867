"""Units: the newest run of every serial, over the whole history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlab.schema import RUN_COLUMNS

# Columns most unit reports read; raw_log is left out unless asked for.
UNIT_COLUMNS = [c for c in RUN_COLUMNS if c != "raw_log"]


def latest_per_unit(runs: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """For each ``sn`` its run with the greatest (test_time, id), plus ``sn_runs``.

    Computed over the whole table before any filter: a retest moves a unit out of
    its earlier day and work order. The plan is one aggregation keyed by serial:
    each task keeps only the newest row and a count per serial before the
    shuffle, so a serial tested thousands of times (a golden unit) costs one
    shuffled row per task rather than one per run. Only ``columns`` are carried.
    """
    wanted = list(columns) if columns is not None else list(RUN_COLUMNS)
    carried = [c for c in wanted if c not in ("sn", "test_time", "id", "sn_runs")]
    newest = F.max(F.struct("test_time", "id", *carried)).alias("_newest")
    agg = runs.groupBy("sn").agg(newest, F.count(F.lit(1)).alias("sn_runs"))
    out = [c for c in wanted if c != "sn_runs"]
    select = [F.col("sn") if c == "sn" else F.col(f"_newest.{c}").alias(c) for c in out]
    return agg.select(*select, "sn_runs")


def latest_since(runs: DataFrame, start: Column, columns: Sequence[str], count_runs: bool = False) -> DataFrame:
    """The rows of :func:`latest_per_unit` whose run is at or after ``start``.

    A unit has its newest run there exactly if it has any, so older runs are not
    aggregated and the time filter reaches the scan. With ``count_runs``,
    ``sn_runs`` still counts the whole history, but only of these units and from
    two columns; without, it is left out.
    """
    recent = latest_per_unit(runs.where(F.col("test_time") >= start), columns)
    if not count_runs:
        return recent.drop("sn_runs")
    older = (runs.where(F.col("test_time") < start).select("sn").join(recent.select("sn"), "sn", "left_semi")
             .groupBy("sn").agg(F.count(F.lit(1)).alias("_older")))
    return recent.join(older, "sn", "left").withColumn(
        "sn_runs", F.col("sn_runs") + F.coalesce("_older", F.lit(0))).drop("_older")


def merge_latest(state: DataFrame, new_runs: DataFrame,
                 columns: Sequence[str] = ("id", "test_time", "result", "work_order", "product_model")
                 ) -> DataFrame:
    """Fold newly ingested runs into a stored latest-per-serial table.

    ``state`` holds one row per serial with ``sn_runs``; ``new_runs`` are plain runs.
    The result equals recomputing over old plus new runs: a late run older than
    the stored latest only raises ``sn_runs``. Both sides are reduced per serial
    first, so the merge shuffles one row per serial and side.
    """
    cols = [c for c in columns if c not in ("sn", "sn_runs")]
    for needed in ("test_time", "id"):
        if needed not in cols:
            cols.append(needed)
    rest = [c for c in cols if c not in ("test_time", "id")]
    batch = latest_per_unit(new_runs, ["sn", *cols])
    both = state.select("sn", *cols, "sn_runs").unionByName(batch.select("sn", *cols, "sn_runs"))
    merged = both.groupBy("sn").agg(
        F.max(F.struct("test_time", "id", *rest)).alias("_newest"),
        F.sum("sn_runs").alias("sn_runs"),
    )
    return merged.select("sn", *[F.col(f"_newest.{c}").alias(c) for c in cols], "sn_runs")
