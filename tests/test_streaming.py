"""Streams end where the batch jobs end, and a restart resumes from the checkpoint."""

import glob
import re

from pyspark.sql import functions as F

from tests.helpers import rows_of
from yieldlab.operators.units import latest_per_unit
from yieldlab.streaming import monitors


def test_monitors_resume_and_take_late_runs(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from yieldlab.operators import runs as run_ops
    d = f"{data_root}/sf0.01"
    runs = spark.read.parquet(f"{d}/test_record.parquet")
    src = str(tmp_path / "src")
    newer = runs.where(F.col("test_time") >= "2025-11-15")
    older = runs.where(F.col("test_time") < "2025-11-15")
    newer.write.parquet(f"{src}/a")
    unit_ck, hour_ck = str(tmp_path / "uck"), str(tmp_path / "hck")
    unit_out, hour_out = str(tmp_path / "units"), str(tmp_path / "hours")

    def run_once():
        stream = monitors.run_stream(spark, f"{src}/*")
        q1 = monitors.start_changelog(monitors.latest_units_state(stream),
                                      monitors.latest_units_view, unit_out, unit_ck)
        q1.awaitTermination()
        stream = monitors.run_stream(spark, f"{src}/*")
        q2 = monitors.start_complete(monitors.hourly_yield_state(stream),
                                     monitors.hourly_yield_view, hour_out, hour_ck)
        q2.awaitTermination()

    run_once()
    older.write.parquet(f"{src}/b")
    run_once()
    cols = ["sn", *monitors.UNIT_STATE_COLUMNS, "sn_runs"]
    got = monitors.read_changelog(spark, unit_out, "sn").select(*cols)
    assert rows_of(got) == rows_of(latest_per_unit(runs, cols).select(*cols))
    hourly = spark.read.parquet(hour_out).select("bucket_time", "runs", "yield_pct")
    batch = run_ops.run_yield_by_hour(runs, "2000-01-01 00:00:00", "2100-01-01 00:00:00")
    assert rows_of(hourly) == rows_of(batch.select("bucket_time", "runs", "yield_pct"))
