"""The nightly run: several steps over the run table that continue where an interrupted run stopped."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlab.operators import extract, maintenance
from yieldlab.operators.ingest import new_records
from yieldlab.operators.quality import work_order_scorecard
from yieldlab.operators.units import latest_per_unit
from yieldlab.plans.ingest import parsed_archive
from yieldlab.schema import RUN_COLUMNS
from yieldlab.session import resolve_as_of, shared_dir
from yieldlab.sources.tables import read_admin_requests, read_log_files, read_runs

_JOURNAL = "step string, path string"


class Steps:
    """Named steps of a job, each of which writes one table below ``folder``.

    A journal notes a step once its table is complete. Another run over the
    same folder takes noted tables as they are and repeats only the rest, each
    in a fresh folder, so a half-written table is never read or replaced.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._note("start", "")
        journal = spark.read.schema(_JOURNAL).parquet(f"{folder}/journal")
        self.done = {r["step"]: r["path"] for r in journal.where("step <> 'start'").collect()}

    def _note(self, step: str, path: str) -> None:
        self.spark.createDataFrame([(step, path)], _JOURNAL).coalesce(1).write.mode("append").parquet(f"{self.folder}/journal")

    def table(self, step: str, make: Callable[[], DataFrame]) -> DataFrame:
        """The table of ``step``, made and written unless an earlier run finished it."""
        if step not in self.done:
            path = f"{self.folder}/{step}-{uuid.uuid4().hex[:12]}"
            make().write.parquet(path)
            self._note(step, path)
            self.done[step] = path
        return self.spark.read.parquet(self.done[step])


def nightly_refresh(spark: SparkSession, data_dir: str, as_of: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Ingest new logs, apply queued deletions, repair lineage, check a copy of the run table, score every work order.

    Deletions concern runs stored before this run only; logs that are still in
    the archive come back at the next one. Besides the new run table
    (``test_record``) the folder holds ``rejects``, ``deleted`` runs with their
    deletion time, the ``copy`` and its ``checks``. Give ``out_dir`` of an
    interrupted run to continue it. Returns the scorecard of the new run table.
    """
    steps = Steps(spark, out_dir or shared_dir(spark, "nightly"))
    job_time = F.lit(resolve_as_of(spark, as_of)).cast("timestamp_ntz")
    runs = read_runs(spark, data_dir)
    parsed = steps.table("parsed", lambda: parsed_archive(spark, data_dir))
    steps.table("rejects", lambda: extract.log_rejects(parsed))
    added = steps.table("added", lambda: new_records(parsed.where("reason is null"), runs, job_time).select(RUN_COLUMNS))

    marked = maintenance.mark_deletions(runs, read_admin_requests(spark, data_dir))
    steps.table("deleted", lambda: marked.where("marked").drop("marked").withColumn("deleted_at", job_time))
    kept = marked.where("not marked").drop("marked")
    table = steps.table("test_record", lambda: maintenance.backfill_metadata(kept.unionByName(added))
                        .sortWithinPartitions("test_time"))

    copy = steps.table("copy", lambda: table)
    checks = steps.table("checks", lambda: maintenance.snapshot_checks(table, copy))
    if not checks.where("not matches").isEmpty():
        raise RuntimeError(f"the copy of the run table differs from it, see {steps.done['checks']}")
    units = lambda: latest_per_unit(table, ["sn", "id", "test_time", "result", "work_order", "avg_24g", "avg_5g"])
    return steps.table("scorecard", lambda: work_order_scorecard(units()))
