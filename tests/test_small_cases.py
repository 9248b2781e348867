"""Hand-worked cases and properties of the unit reports on tables the tests build."""

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from yieldlab.functions.names import name_timestamp
from yieldlab.functions.rounding import python_round2, round_half_up
from yieldlab.operators import catalog, dashboard, runs as run_ops
from yieldlab.operators.units import latest_per_unit
from yieldlab.operators.windows import shift_bounds
from yieldlab.schema import RUN_SCHEMA


def _runs(spark, rows):
    out = []
    for r in rows:
        full = {f.name: None for f in RUN_SCHEMA.fields}
        full.update(attempt_count_24g=1, attempt_count_5g=1)
        full.update(r)
        out.append(tuple(full[f.name] for f in RUN_SCHEMA.fields))
    return spark.createDataFrame(out, RUN_SCHEMA)


def _t(day, hour):
    return datetime.datetime(2026, 2, day, hour, 0)


def test_latest_is_taken_before_the_window(spark):
    runs = _runs(spark, [
        dict(id=1, sn="A", work_order="W1", test_time=_t(2, 8), result=False),
        dict(id=2, sn="A", work_order="W2", test_time=_t(3, 7), result=True),
        dict(id=3, sn="B", work_order="W2", test_time=_t(3, 9), result=True),
        dict(id=4, sn="B", work_order="W2", test_time=_t(3, 9), result=False),
        dict(id=5, sn="C", work_order="W2", test_time=_t(3, 19), result=True),
    ])
    units = latest_per_unit(runs)
    assert sorted(r["id"] for r in units.collect()) == [2, 4, 5]
    start, end = shift_bounds(runs)
    s = dashboard.yield_summary(units, start, end).collect()[0]
    assert (s["total_units"], s["yield_pct"], s["retry_rate_pct"]) == (2, 50.0, 100.0)
    w1_units = units.where(F.col("work_order") == "W1").count()
    w1_runs = run_ops.run_yield_by_work_order(runs).where(F.col("work_order") == "W1").collect()
    assert w1_units == 0 and w1_runs[0]["failed"] == 1


def test_attempt_summary(spark):
    schema = "folder string, file_name string, test_time timestamp_ntz, sn string, mac string, outcome string"
    rows = [("/f", f"n{i}.txt", _t(3, 8 + i), "S1", "m", o)
            for i, o in enumerate(["FAIL", "PASS", "TERMINATED"])]
    r = catalog.unit_attempt_summary(spark.createDataFrame(rows, schema)).collect()[0]
    assert (r["attempts"], r["retests"], r["terminated"]) == (3, 2, 1)
    assert (r["best_result"], r["final_result"]) == ("PASS", "TERMINATED")


def test_two_rounding_rules(spark):
    df = spark.createDataFrame([(2.675,), (0.125,)], "x double")
    got = df.select(python_round2(F.col("x")).alias("py"), round_half_up(F.col("x")).alias("q")).collect()
    assert [(r["py"], r["q"]) for r in got] == [(2.67, 2.68), (0.12, 0.13)]


RUN_ROWS = st.lists(
    st.tuples(st.sampled_from(["S1", "S2", "S3", "s1", "S1 "]), st.integers(0, 30),
              st.booleans(), st.integers(1, 3), st.sampled_from([None, "W1", "", "W2"])),
    min_size=0, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=RUN_ROWS)
def test_unit_properties(spark, rows):
    base = datetime.datetime(2026, 1, 1, 6, 0)
    runs = _runs(spark, [dict(id=i + 1, sn=sn, test_time=base + datetime.timedelta(hours=h),
                              result=ok, attempt_count_5g=att, work_order=wo)
                         for i, (sn, h, ok, att, wo) in enumerate(rows)])
    units = latest_per_unit(runs)
    got = units.agg(F.count(F.lit(1)), F.sum("sn_runs")).collect()[0]
    assert got[0] == len({r[0] for r in rows})
    assert (got[1] or 0) == len(rows)
    start, end = shift_bounds(runs)
    s = dashboard.yield_summary(units, start, end).collect()[0]
    assert s["pass_units"] + s["fail_units"] == s["total_units"]
    spread = latest_per_unit(runs.repartition(7))
    assert sorted(map(tuple, units.collect())) == sorted(map(tuple, spread.collect()))


def test_mean_ties_round_half_up(spark):
    from yieldlab.operators import quality
    runs = _runs(spark, [
        dict(id=1, sn="A", work_order="W", test_time=_t(3, 8), result=True, avg_24g=95.43, avg_5g=1.0),
        dict(id=2, sn="B", work_order="W", test_time=_t(3, 9), result=True, avg_24g=95.44, avg_5g=2.0),
    ])
    card = quality.work_order_scorecard(latest_per_unit(runs)).collect()[0]
    assert (card["avg_24g"], card["avg_5g"]) == (95.44, 1.5)
    by_wo = run_ops.run_yield_by_work_order(runs).collect()[0]
    assert (by_wo["avg_24g"], by_wo["avg_5g"]) == (95.4, 1.5)


def test_names_with_impossible_times_give_none(spark):
    names = ["20250330_023060", "20250330_023059", "00000101_000000", "20250230_010101", "20250330_240000", "20240229_236000"]
    digits = spark.createDataFrame([tuple(n.split("_")) for n in names], "d string, t string")
    got = [r[0] for r in digits.select(name_timestamp(F.col("d"), F.col("t"))).collect()]
    assert got == [None, datetime.datetime(2025, 3, 30, 2, 30, 59), None, None, None, None]
