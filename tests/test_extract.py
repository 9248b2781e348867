"""Log extraction on small hand-written logs (all log text here is made up for the tests)."""

import datetime

import pytest
from pyspark.sql import functions as F

from yieldlab.operators import extract
from yieldlab.schema import LOG_FILE_SCHEMA

GOLDEN = """boot RSSI: -30 dBm
Starting 2.4G Band Test
RSSI: -40 dBm
Attempt 1/3
[SUM]  14.00-15.00  sec  1.2 MBytes  10.0 Mbits/sec
[SUM]  15.00-16.00  sec  9.5 MBytes  80.0 Mbits/sec
Result: FAILED avg 45.0 MBits/sec, RSSI after test: -47 dBm
Attempt 2/3
[SUM]  15.00-16.00  sec  10.7 MBytes  90.0 Mbits/sec
[SUM]  16.00-17.00  sec  11.9 MBytes  100.0 Mbits/sec
[SUM]   0.00-17.00  sec  150 MBytes  74.0 Mbits/sec
Result: PASSED avg 95.0 MBits/sec, RSSI after test: -44 dBm
Starting 5G Band Test
RSSI: -45 dBm
[SUM]  15.00-16.00  sec  47.7 MBytes  400 Mbits/sec
[SUM]  16.00-17.00  sec  50.1 MBytes  420 Mbits/sec
[SUM]  17.00-18.00  sec  122 MBytes  1.02 Gbits/sec
Result: PASSED avg 410 MBits/sec, RSSI after test: -66 dBm
l2ping 00:1F:7B:6C:11:E5
44 bytes from 00:1F:7B:6C:11:E5 id 0 time 10.50ms
44 bytes from 00:1F:7B:6C:11:E5 id 1 time 20.50ms
3 sent, 2 received, 33% loss
BT Test Result: PASS
"""

NAME = "20260203_082710_1001_aa01_AA02_PASS.txt"


def _files(spark, rows):
    data = [(p, datetime.datetime(2026, 1, 1), len(c), bytearray(c)) for p, c in rows]
    return spark.createDataFrame(data, LOG_FILE_SCHEMA)


def _parse(spark, rows):
    return {r["path"]: r for r in extract.parse_logs(_files(spark, rows)).collect()}


def test_golden_log(spark):
    path = f"/d/MODEL-A/5101-260108007/{NAME}"
    r = _parse(spark, [(path, GOLDEN.encode())])[path]
    assert r["reason"] is None
    assert (r["product_model"], r["work_order"], r["sn"]) == ("MODEL-A", "5101-260108007", "1001")
    assert (r["wifi_mac"], r["bt_mac"], r["result"]) == ("AA01", "AA02", True)
    assert (r["avg_24g"], r["min_24g"], r["max_24g"], r["std_24g"], r["samples_24g"]) == (
        90.0, 80.0, 100.0, 8.16, 3)
    assert (r["rssi_before_24g"], r["rssi_after_24g"], r["rssi_delta_24g"]) == (-40.0, -44.0, -4.0)
    assert (r["attempt_count_24g"], r["band_result_24g"]) == (2, True)
    assert (r["avg_5g"], r["min_5g"], r["max_5g"], r["std_5g"], r["samples_5g"]) == (
        410.0, 400.0, 420.0, 10.0, 2)
    assert (r["rssi_before_5g"], r["rssi_after_5g"], r["rssi_delta_5g"]) == (-45.0, -66.0, -21.0)
    assert (r["attempt_count_5g"], r["band_result_5g"]) == (1, True)
    assert (r["bt_avg_latency"], r["bt_min_latency"], r["bt_max_latency"], r["bt_loss_rate"],
            r["bt_result"]) == (15.5, 10.5, 20.5, 33.0, True)
    assert [r[c] for c in extract.FLAG_COLUMNS] == [0, 0, 0, 0, 0]
    assert r["sanitized_nul_bytes"] == 0


def test_variants(spark):
    crlf = GOLDEN.replace("\n", "\r\n").replace("boot", "bo\x00ot\x00").encode()
    warm_only = "Starting 2.4G Band Test\n[SUM]  1.00-2.00 sec 1 MBytes 8.0 Mbits/sec\n"
    no_bt_result = GOLDEN.replace("BT Test Result: PASS\n", "")
    no_latency = "\n".join(l for l in GOLDEN.splitlines() if "time " not in l)
    rows = {
        "/d/P/a/" + NAME.replace("1001", "2001"): b"",
        "/d/P/b/" + NAME.replace("1001", "2002"): crlf,
        "/d/P/c/" + NAME.replace("1001", "2003"): warm_only.encode(),
        "/d/P/d/" + NAME.replace("1001", "2004"): no_bt_result.encode(),
        "/d/P/e/" + NAME.replace("1001", "2005"): no_latency.encode(),
    }
    out = _parse(spark, list(rows.items()))
    empty, dos, warm, nobt, nolat = (out[p] for p in rows)
    assert empty["reason"] is None and empty["avg_24g"] is None and empty["samples_24g"] == 0
    assert (empty["attempt_count_24g"], empty["attempt_count_5g"]) == (1, 1)
    assert [empty[c] for c in extract.FLAG_COLUMNS] == [1, 1, 1, 1, 0]
    assert dos["avg_24g"] == 90.0 and dos["sanitized_nul_bytes"] == 2
    assert "\r" not in dos["raw_log"] and "\x00" not in dos["raw_log"]
    assert warm["avg_24g"] is None and warm["samples_24g"] == 0 and warm["warn_missing_tp_24g"] == 0
    assert nobt["bt_result"] is None and nobt["warn_missing_bt_result"] == 1
    assert nolat["bt_avg_latency"] is None and nolat["bt_loss_rate"] is None
    assert nolat["bt_result"] is None and nolat["warn_missing_bt_result"] == 0


@pytest.mark.parametrize("name,reason", [
    ("20260203_082710_1002_AA01_FAIL.txt", "name"),
    ("20260203_082710_1004_AA01_AA02_pass.TXT", None),
    ("20260203_082710_A_5_AA01_AA02_FAIL.txt", None),
    ("20260230_082710_1006_AA01_AA02_PASS.txt", "date"),
    ("notes.csv", "extension"),
])
def test_name_rules(spark, name, reason):
    path = f"/d/MODEL-A/{name}"
    r = _parse(spark, [(path, b"")])[path]
    assert r["reason"] == reason
    if name.startswith("20260203_082710_A_5"):
        assert r["sn"] == "A_5" and r["result"] is False


def test_bad_interval_rejects_file(spark):
    text = "Starting 5G Band Test\n[SUM]  16.0.1-17.00  sec  50 MBytes  420 Mbits/sec\n"
    path = f"/d/M/{NAME}"
    assert _parse(spark, [(path, text.encode())])[path]["reason"] == "interval"


def test_lineage_without_work_order(spark):
    rows = [("/d/MODEL-A/" + NAME, b""), ("/d/MODEL-A/2024-001/" + NAME, b"")]
    df = extract.parse_logs(_files(spark, rows)).select("path", "product_model", "work_order")
    got = {r["path"]: (r["product_model"], r["work_order"]) for r in df.collect()}
    assert got["/d/MODEL-A/" + NAME] == ("MODEL-A", None)
    assert got["/d/MODEL-A/2024-001/" + NAME] == ("2024-001", None)


def test_no_python_udf_in_plan(spark):
    df = extract.parse_logs(_files(spark, [("/d/M/" + NAME, GOLDEN.encode())]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "Exchange" not in plan
    assert F is not None


def test_sectionize_golden_log(spark):
    path = "/d/M/" + NAME
    rows = extract.sectionize_logs(_files(spark, [(path, GOLDEN.encode())])).orderBy("pos").collect()
    lines = GOLDEN.splitlines()
    assert [r["pos"] for r in rows][:len(lines)] == list(range(1, len(lines) + 1))
    assert [r["line"] for r in rows][:len(lines)] == lines
    sections = [r["section"] for r in rows]
    assert sections[0] is None
    assert sections[1:12] == ["2.4G"] * 11
    assert sections[12:18] == ["5G"] * 6
    assert all(s == "Bluetooth" for s in sections[18:len(lines)])
