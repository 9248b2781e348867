"""Repairs, log messages and station bias on runs the tests invent."""

import datetime
import random

import numpy as np

from tests.helpers import made_runs, rows_of
from yieldlab.operators import diagnosis as ops
from yieldlab.operators.units import latest_per_unit
from yieldlab.sources.tables import read_runs

START = datetime.datetime(2025, 3, 30)


def at(hours):
    return START + datetime.timedelta(hours=hours)


def test_an_episode_lasts_from_the_first_failure_to_the_next_pass(spark):
    verdicts = {"A": "FFPPFP", "B": "PF", "C": "PP", "D": "FFFP"}
    runs = made_runs(spark, [
        dict(id=100 * ord(sn) + i, sn=sn, test_time=at(i * i), result=v == "P", product_model="P1", avg_5g=1.0, avg_24g=1.0)
        for sn, text in verdicts.items() for i, v in enumerate(text)])
    # Recovered: A after 2 runs and 4 hours, A after 1 run and 9 hours, D after 3 runs and 9 hours.
    assert rows_of(ops.repair_turnaround(runs)) == [("P1", "Final test failed", 4, 3, 1, 2.0, 9.0)]


def test_open_episodes_are_the_units_that_failed_last(spark, data_root):
    runs = read_runs(spark, f"{data_root}/sf0.1")
    still_open = ops.repair_turnaround(runs).selectExpr("sum(still_open)").first()[0]
    assert still_open == latest_per_unit(runs, ["sn", "result"]).where("not result").count()


def test_messages_differ_only_by_words_without_digits(spark):
    logs = ["RSSI: -48 dBm\nRSSI:  -5\tdBm \n\n a1:b:é2x ok", "a" * 200_000 + "\nRSSI: -7 dBm", None]
    runs = made_runs(spark, [dict(id=i, sn="A", test_time=at(i), result=i == 0, raw_log=t) for i, t in enumerate(logs)])
    got = {r["message"]: (r["runs"], r["failed_runs"], r["fail_pct"], r["first_seen"]) for r in ops.log_message_catalogue(runs).collect()}
    assert got == {"RSSI: -# dBm": (2, 1, 50.0, at(0)), "#é# ok": (1, 0, 0.0, at(0)), "a" * 200_000: (1, 1, 100.0, at(1))}


def _readings(seed):
    """(unit, station, reading): two groups of stations without common units, and a station alone."""
    rng = random.Random(seed)
    groups = [["S1", "S2", "S3", "S4"], ["T1", "T2"]]
    rows = [("alone", "U", 500.0)]
    for i in range(80):
        stations = groups[i % 4 == 0]
        first = rng.randrange(len(stations) - 1)
        for s in rng.choices(stations[first:first + 2], k=rng.randint(1, 5)):
            rows.append((f"u{i}", s, 600 + i + 7 * stations.index(s) + rng.gauss(0, 3)))
    return rows


def _table(spark, rows):
    return made_runs(spark, [dict(id=i, sn=u, test_time=at(i), result=True, avg_5g=y, raw_log=f"test station {s} x\nstation no")
                             for i, (u, s, y) in enumerate(rows)])


def test_station_offsets_equal_a_direct_least_squares_fit(spark):
    rows = _readings(3)
    units, stations = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    matrix = np.zeros((len(rows), len(units) + len(stations)))
    for i, (u, s, _) in enumerate(rows):
        matrix[i, units.index(u)] = matrix[i, len(units) + stations.index(s)] = 1
    fit = np.linalg.lstsq(matrix, np.array([r[2] for r in rows]), rcond=None)[0][len(units):]
    want = {}
    for letter in "STU":
        group = [s for s in stations if s[0] == letter]
        centre = np.mean([fit[stations.index(s)] for s in group])
        want |= {s: (group[0], fit[stations.index(s)] - centre) for s in group}
    got = {r["station"]: r for r in ops.station_bias(_table(spark, rows)).collect()}
    assert got.keys() == want.keys()
    for s, (group, offset) in want.items():
        assert got[s]["comparable_group"] == group and abs(got[s]["offset_5g"] - offset) < 2e-6
        assert got[s]["runs"] == sum(r[1] == s for r in rows) and got[s]["units"] == len({r[0] for r in rows if r[1] == s})


def test_no_readings_give_no_stations(spark):
    assert ops.station_bias(made_runs(spark, [dict(id=1, sn="A", test_time=at(0), result=True, avg_5g=float("nan"), raw_log="station X")])).count() == 0
