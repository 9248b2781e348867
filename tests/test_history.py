"""Jobs over the whole run history: laws between reports, and cases the shared tables lack, on runs the tests invent."""

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import duck, duck_rows, made_runs, rows_of
from yieldlab.operators import history as ops
from yieldlab.operators.filters import FilteredDashboard
from yieldlab.operators.quality import work_order_scorecard
from yieldlab.operators.sequence import with_previous, with_running_sums
from yieldlab.operators.units import latest_per_unit
from yieldlab.plans import history, history_sql, reports
from yieldlab.sources.tables import read_runs

START = datetime.datetime(2026, 2, 1)


def at(hours):
    return START + datetime.timedelta(hours=hours)


def test_previous_row_and_running_sums_of_a_group_over_many_slices(spark):
    """Nine of ten rows belong to one group, so it fills most slices."""
    rng = random.Random(1)
    rows = [(rng.choice([None, "a", "b"]) if i % 10 == 0 else "hot", i, rng.randint(-5, 5)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, i long, v long").repartition(5)
    got = with_running_sums(with_previous(df, ["k"], ["i"], ["v"]), ["k"], ["i"], {"total": "v"}).collect()
    last, total, want = {}, {}, set()
    for k, i, v in rows:
        total[k] = total.get(k, 0) + v
        want.add((k, i, last.get(k), total[k]))
        last[k] = v
    assert {(r["k"], r["i"], r["previous"] and r["previous"]["v"], r["total"]) for r in got} == want
    assert len(got) == len(rows)


def test_last_alert_level_is_the_scorecards(spark, data_root):
    runs = read_runs(spark, f"{data_root}/sf0.1")
    last = ops.work_order_alert_timeline(runs).groupBy("work_order").agg(
        F.max_by("new_level", F.struct("test_time", "id")).alias("level")).collect()
    scores = {r["work_order"]: r["alert_level"] for r in work_order_scorecard(latest_per_unit(runs)).collect()}
    assert {r["work_order"]: r["level"] for r in last if r["level"]} == scores


def test_alert_levels_follow_a_unit_between_work_orders(spark):
    runs = made_runs(spark, [
        dict(id=1, sn="A", work_order="W1", test_time=at(1), result=False),
        dict(id=2, sn="A", work_order="W1", test_time=at(2), result=True),
        dict(id=3, sn="A", work_order=None, test_time=at(2), result=True),
        dict(id=4, sn="B", work_order=None, test_time=at(3), result=False)])
    got = [tuple(r)[1:] for r in ops.work_order_alert_timeline(runs).orderBy("id", F.desc("work_order")).collect()]
    assert got == [(1, at(1), None, "ALARM", 1, 0.0), (2, at(2), "ALARM", "NORMAL", 1, 100.0),
                   (3, at(2), "NORMAL", None, 0, None), (3, at(2), None, "NORMAL", 1, 100.0),
                   (4, at(3), "NORMAL", "ALARM", 2, 50.0)]


def test_devices_are_found_over_long_chains_and_shared_addresses(spark):
    chain = [dict(id=i, sn=f"C{i:03d}", wifi_mac=f"aa{i // 2}", bt_mac=f"BB{(i + 1) // 2}", test_time=at(i), result=i == 59)
             for i in range(60)]
    star = [dict(id=100 + i, sn=f"S{i:03d}", wifi_mac="ff" if i % 2 else "FF", bt_mac="", test_time=at(0), result=i == 199)
            for i in range(200)]
    alone = [dict(id=500, sn="X", wifi_mac="BB3", bt_mac="ff", test_time=at(0), result=True),
             dict(id=501, sn="Y", wifi_mac="", bt_mac=None, test_time=at(0), result=True)]
    got = {r["sn"]: tuple(r)[1:] for r in ops.resolve_units(made_runs(spark, chain + star + alone)).collect()}
    want = {r["sn"]: ("C000", 60, 60, True) for r in chain} | {r["sn"]: ("S000", 200, 200, True) for r in star}
    assert got == want | {"X": ("X", 1, 1, True), "Y": ("Y", 1, 1, True)}


def test_an_escape_counts_once_per_work_order(spark):
    runs = made_runs(spark, [
        dict(id=1, sn="A", work_order="W1", test_time=at(1), result=False),
        dict(id=2, sn="A", work_order=" W1", test_time=at(2), result=False),
        dict(id=3, sn="A", work_order="W2", test_time=at(3), result=False),
        dict(id=4, sn="A", work_order="W3 ", test_time=at(4), result=True),
        dict(id=5, sn="B", work_order="W1", test_time=at(1), result=False),
        dict(id=6, sn="B", work_order=" ", test_time=at(2), result=True),
        dict(id=7, sn="C", work_order=None, test_time=at(1), result=False),
        dict(id=8, sn="C", work_order="W3", test_time=at(2), result=True)])
    assert rows_of(ops.retest_escapes(runs)) == [("W1", 0, 1), ("W2", 0, 1), ("W3", 1, 0)]


def test_unfiltered_dashboard_equals_the_yield_summary(spark, data_root):
    d = f"{data_root}/sf0.1"
    every = history.dashboard_for_every_filter(spark, d).where("work_order = 'ALL' and product_model = 'ALL'")
    summary = reports.yield_summary(spark, d)
    assert rows_of(every.where("scope = 'latest_day'").select(summary.columns)) == rows_of(summary)
    total = every.where("scope = 'year'").agg(F.sum("total_units")).first()[0]
    assert total == read_runs(spark, d).select("sn").distinct().count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_filtered_trends_and_distributions_match_sql(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    if not os.path.isdir(d):
        pytest.skip(f"{d} missing")
    board = FilteredDashboard(latest_per_unit(read_runs(spark, d)))
    for df, sql in ((board.yield_trend(), history_sql.FILTERED_YIELD_TREND_SQL),
                    (board.throughput_distribution(), history_sql.FILTERED_THROUGHPUT_SQL)):
        cols, expected = duck_rows(duck(d), sql)
        assert df.columns == cols
        assert rows_of(df) == expected
