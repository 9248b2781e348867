"""Serial continuity against a brute-force listing on small catalogues."""

import datetime

from yieldlab.operators import serials

SCHEMA = "folder string, file_name string, test_time timestamp_ntz, sn string, mac string, outcome string"


def _catalog(spark, sns, folder="/f"):
    t0 = datetime.datetime(2026, 1, 1)
    rows = [(folder, f"n{i}.txt", t0 + datetime.timedelta(minutes=i), sn, "m", "PASS")
            for i, sn in enumerate(sns)]
    return spark.createDataFrame(rows, SCHEMA)


def test_gaps_and_labels(spark):
    cat = _catalog(spark, ["SN001", "SN002", "SN005", "SN007", "A1B2", "SN002"])
    summary = serials.serial_range_summary(cat).collect()[0]
    assert (int(summary["low"]), int(summary["high"]), summary["present"]) == (1, 7, 4)
    assert (int(summary["expected"]), int(summary["missing"])) == (7, 3)
    labels = sorted(r["label"] for r in serials.missing_serial_ranges(cat).collect())
    assert labels == ["SN003 ~ SN004", "SN006"]
    listed = sorted(r["serial"] for r in serials.missing_serials(cat).collect())
    assert listed == ["SN003", "SN004", "SN006"]


def test_matches_brute_force_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(serials, "GAP_BLOCK", 8)
    monkeypatch.setattr(serials, "LIST_CHUNK", 5)
    nums = [3, 4, 9, 10, 11, 30, 31, 47, 90]
    cat = _catalog(spark, [f"X{n}Y" for n in nums])
    expected = [n for n in range(min(nums), max(nums) + 1) if n not in nums]
    got = sorted(int(r["number"]) for r in serials.missing_serials(cat).collect())
    assert got == expected
    assert all(r["serial"].startswith("X") and r["serial"].endswith("Y")
               for r in serials.missing_serials(cat).collect())


def test_single_serial_is_not_analysed(spark):
    assert serials.serial_range_summary(_catalog(spark, ["SN1", "ABC"])).count() == 0
