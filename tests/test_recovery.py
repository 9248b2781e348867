"""Rebuilding and catching up the run table, against plain versions; the live replica under late and repeated input."""

import datetime

import pytest
from pyspark.sql import functions as F

from tests.helpers import made_runs
from yieldlab.schema import ADMIN_REQUEST_SCHEMA
from yieldlab.streaming import monitors, replica

DAY = datetime.datetime(2025, 12, 1)


def day(n):
    return DAY + datetime.timedelta(days=n)


def test_the_replica_does_not_depend_on_order_or_repeats(spark, tmp_path):
    runs = made_runs(spark, [dict(id=1, sn="A", work_order="W", created_at=day(1)), dict(id=2, sn="B", work_order="W", created_at=day(3)),
                             dict(id=3, sn="C", work_order="", created_at=None), dict(id=4, sn="D", work_order="V", created_at=day(9))])
    asked = spark.createDataFrame([(1, day(2), " Delete_Work_Order", None, "W", None), (2, day(0), "delete_work_order", None, "N/A", None),
                                   (3, day(5), "delete_record", 4, None, None), (4, day(9), "export_log", 4, None, None)], ADMIN_REQUEST_SCHEMA)
    source, out = str(tmp_path / "in"), str(tmp_path / "out")

    def arrive(run_ids, request_ids):
        runs.where(F.col("id").isin(run_ids)).write.mode("append").parquet(f"{source}/runs")
        asked.where(F.col("request_id").isin(request_ids)).write.mode("append").parquet(f"{source}/requests")
        replica.start_copy(monitors.run_stream(spark, f"{source}/runs"), "id", f"{out}/runs", f"{out}/c1").awaitTermination()
        stream = spark.readStream.schema(ADMIN_REQUEST_SCHEMA).parquet(f"{source}/requests")
        replica.start_copy(stream, "request_id", f"{out}/requests", f"{out}/c2").awaitTermination()
        return [r["id"] for r in replica.read_replica(spark, f"{out}/runs", f"{out}/requests").orderBy("id").collect()]

    assert arrive([4, 3], [1]) == [3, 4]
    assert arrive([1, 2, 3], [2, 1]) == [2, 4]
    assert arrive([1, 4], [3, 4]) == [2, 4]
