"""Maintenance jobs keep their promises on the shared tables."""

from datetime import datetime

from pyspark.sql import functions as F

from tests.helpers import made_runs, rows_of
from yieldlab.operators import maintenance as ops
from yieldlab.plans import maintenance
from yieldlab.schema import ADMIN_REQUEST_SCHEMA, MEASUREMENT_COLUMNS, RUN_COLUMNS
from yieldlab.sources.tables import read_admin_requests, read_runs


def test_backfill_twice_equals_once(spark, data_root):
    runs = read_runs(spark, f"{data_root}/sf0.1").drop("raw_log")
    once = ops.backfill_metadata(read_runs(spark, f"{data_root}/sf0.1")).drop("raw_log")
    twice = ops.backfill_metadata(ops.backfill_metadata(read_runs(spark, f"{data_root}/sf0.1"))).drop("raw_log")
    assert rows_of(once) == rows_of(twice)
    changed = ops.backfill_count(read_runs(spark, f"{data_root}/sf0.1")).collect()[0][0]
    diff = once.join(runs, "id").where(~once["product_model"].eqNullSafe(runs["product_model"])).count()
    assert changed == diff


def test_repeated_deletes_remove_nothing_more(spark, data_root):
    d = f"{data_root}/sf0.1"
    runs, reqs = read_runs(spark, d), read_admin_requests(spark, d)
    once = ops.apply_deletes(runs, reqs)
    twice = ops.apply_deletes(once, reqs)
    assert once.count() == twice.count()
    report = ops.delete_report(runs, reqs)
    by_key = report.groupBy("action").agg(F.sum("deleted")).collect()
    assert runs.count() - once.count() <= sum(r[1] for r in by_key)


def test_audit_split_keeps_every_row_once(spark, data_root):
    runs = read_runs(spark, f"{data_root}/sf0.1")
    removed, kept = ops.split_on(runs, F.col("work_order") == "8810-25999001")
    ids = [r[0] for r in removed.select("id").union(kept.select("id")).collect()]
    assert sorted(ids) == sorted(r[0] for r in runs.select("id").collect())


def test_raw_logs_are_exported_byte_for_byte_under_their_names(spark, tmp_path):
    texts = {1: "line\nlast line without an end", 2: "", 3: None, 4: "é\n\n", 5: "not asked for"}
    names = {1: "C:\\logs\\a b.txt", 2: "x/y/same.txt", 3: "same.txt", 4: None, 5: "z.txt"}
    runs = [dict(id=i, sn="A", test_time=datetime(2026, 1, 1), result=True, raw_log=t, source_file=names[i]) for i, t in texts.items()]
    made_runs(spark, runs).write.parquet(f"{tmp_path}/in/test_record.parquet")
    asked = [(i, None, " Export_Log", r, None, None) for i, r in enumerate([1, 2, 3, 3, 4, 99])]
    spark.createDataFrame(asked, ADMIN_REQUEST_SCHEMA).write.parquet(f"{tmp_path}/in/admin_requests.parquet")
    assert maintenance.export_raw_logs(spark, f"{tmp_path}/in", f"{tmp_path}/out").count() == 4
    found = {str(p.relative_to(tmp_path / "out")): p.read_bytes() for p in (tmp_path / "out").rglob("*") if p.is_file()}
    assert found == {"1/a b.txt": texts[1].encode(), "2/same.txt": b"", "3/same.txt": b"", "4/log_4.txt": "é\n\n".encode()}


def test_reparse_restores_measurements_and_then_changes_nothing(spark, data_root, tmp_path):
    """Some stored measurements are spoilt and some logs made unreadable for the test."""
    runs = read_runs(spark, f"{data_root}/sf0.01")
    spoilt = runs.withColumns({
        "avg_5g": F.when(F.col("id") % 3 == 0, -1.0).otherwise(F.col("avg_5g")),
        "bt_result": F.when(F.col("id") % 5 != 0, F.col("bt_result")),
        "raw_log": F.when(F.col("id") % 7 == 0, None).when(F.col("id") % 7 == 1, F.lit(
            "Starting 5G Band Test\n[SUM]  16.0.1-17.00  sec  1 MBytes  400 Mbits/sec")).when(F.col("id") % 7 == 2, "")
        .otherwise(F.col("raw_log"))})
    spoilt.write.parquet(f"{tmp_path}/in/test_record.parquet")
    spoilt = read_runs(spark, f"{tmp_path}/in")
    table = maintenance.reparse_run_table(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert table.columns == RUN_COLUMNS
    readable, rest = "id % 7 > 2", "id % 7 < 2"
    assert rows_of(table.where(readable)) == rows_of(runs.where(readable))
    assert rows_of(table.where(rest)) == rows_of(spoilt.where(rest))
    empty = table.where("id % 7 = 2").select(MEASUREMENT_COLUMNS).distinct().collect()
    assert [{k: v for k, v in r.asDict().items() if v is not None} for r in empty] == [
        {"samples_24g": 0, "samples_5g": 0, "attempt_count_24g": 1, "attempt_count_5g": 1}]
    problems = dict(spark.read.parquet(f"{tmp_path}/out/unreadable").groupBy("problem").count().collect())
    assert problems == {"text": runs.where("id % 7 = 0").count(), "interval": runs.where("id % 7 = 1").count()}
    old, new = ({r["id"]: r for r in t.select("id", "avg_5g").collect()} for t in (spoilt, table))
    changes = spark.read.parquet(f"{tmp_path}/out/changes").where("column = 'avg_5g'").collect()
    assert {r["id"]: (r["old"], r["new"]) for r in changes} == {
        i: tuple(None if v is None else str(v) for v in (old[i]["avg_5g"], new[i]["avg_5g"])) for i in old if old[i] != new[i]}
    maintenance.reparse_run_table(spark, f"{tmp_path}/out", f"{tmp_path}/again")
    assert spark.read.parquet(f"{tmp_path}/again/changes").count() == 0
