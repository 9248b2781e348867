"""Reports over zone-less test times do not depend on the session time zone."""

import pytest

from tests.helpers import rows_of
from yieldlab.plans import reports

JOBS = [reports.yield_summary, reports.hourly_yield_trend, reports.monthly_yield_trend,
        reports.daily_yield_history, reports.rf_throughput_trend, reports.run_yield_by_hour,
        reports.latest_work_order_hourly]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_answer_in_any_zone(spark, data_root, job):
    d = f"{data_root}/sf0.01"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = rows_of(job(spark, d))
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        local = rows_of(job(spark, d))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == local


def test_name_times_ignore_summer_time(spark):
    from pyspark.sql import functions as F

    from yieldlab.functions.names import name_timestamp

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        # 02:30 does not exist on this day in Berlin, and 30 February exists nowhere.
        times = spark.createDataFrame([("20250330", "023000"), ("20250230", "010000")], "d string, t string")
        got = [r[0] for r in times.select(name_timestamp(F.col("d"), F.col("t")).cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2025-03-30 02:30:00", None]
