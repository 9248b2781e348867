"""The nightly run: what it returns, and that interruptions change nothing."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import duck, duck_rows, rows_of
from yieldlab.operators.maintenance import GENERIC_FOLDERS
from yieldlab.plans import ingest, nightly
from yieldlab.plans.reports_sql import WORK_ORDER_SCORECARD_SQL
from yieldlab.sources.tables import read_admin_requests, read_runs


def test_deletions_spare_new_runs_and_lineage_is_repaired(spark, data_root, tmp_path):
    d, out = f"{data_root}/sf0.01", str(tmp_path / "night")
    score = nightly.nightly_refresh(spark, d, out_dir=out)
    paths = {r["step"]: r["path"] for r in spark.read.parquet(f"{out}/journal").collect()}
    columns = ["id", "file_hash", "product_model", "work_order"]
    stored = {r["id"] for r in read_runs(spark, d).select("id").collect()}
    asked = [(r["action"].strip().lower(), r["record_id"], r["work_order"]) for r in read_admin_requests(spark, d).collect()]
    ids = {i for a, i, _ in asked if a == "delete_record"}
    orders = {w for a, _, w in asked if a == "delete_work_order"}
    want, deleted = set(), set()
    for i, file_hash, product, order in ingest.ingest_logs_append(spark, d).select(columns).collect():
        if i in stored and (i in ids or (order or "N/A") in orders):
            deleted.add(i)
        elif (product or "").lower() in GENERIC_FOLDERS and order:
            want.add((i, file_hash, order, None))
        else:
            want.add((i, file_hash, product, order))
    assert {tuple(r) for r in spark.read.parquet(paths["test_record"]).select(columns).collect()} == want
    assert {r["id"] for r in spark.read.parquet(paths["deleted"]).where("deleted_at is not null").collect()} == deleted
    con = duck(d)
    con.execute(f"CREATE OR REPLACE VIEW test_record AS SELECT * FROM '{paths['test_record']}/*.parquet'")
    assert duck_rows(con, WORK_ORDER_SCORECARD_SQL) == (score.columns, rows_of(score))


def test_a_run_stopped_after_any_step_ends_alike(spark, data_root, tmp_path, monkeypatch):
    d, out = f"{data_root}/sf0.001", str(tmp_path / "stopped")
    whole, note = nightly.Steps.table, nightly.Steps._note

    def stop_after_writing(self, step, make):
        fresh = step not in self.done
        table = whole(self, step, make)
        if fresh:
            raise InterruptedError(step)
        return table

    def stop_before_noting(self, step, path):
        if step == "test_record":
            raise InterruptedError(step)
        note(self, step, path)

    monkeypatch.setattr(nightly.Steps, "table", stop_after_writing)
    stops = []
    while not stops or stops[-1] != "scorecard":
        monkeypatch.setattr(nightly.Steps, "_note", stop_before_noting if stops and stops[-1] == "deleted" and len(stops) == 4 else note)
        with pytest.raises(InterruptedError) as stopped:
            nightly.nightly_refresh(spark, d, out_dir=out)
        stops.append(str(stopped.value))
    monkeypatch.undo()
    assert stops == ["parsed", "rejects", "added", "deleted", "test_record", "test_record", "copy", "checks", "scorecard"]
    ended = nightly.nightly_refresh(spark, d, out_dir=out)
    assert rows_of(ended) == rows_of(nightly.nightly_refresh(spark, d))
    journal = spark.read.parquet(f"{out}/journal").where(F.col("step") != "start")
    assert journal.count() == journal.select("step").distinct().count() == 8
