"""Ingest into the run table on small built inputs (log text made up for the tests)."""

import datetime

from pyspark.sql import functions as F

from tests.test_extract import GOLDEN, NAME, _files
from yieldlab.operators import extract
from yieldlab.operators.sequence import number_rows
from yieldlab.schema import RUN_SCHEMA



def job_time():
    return F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")


def _stored(spark, hashes):
    rows = []
    for i, h in enumerate(hashes, start=1):
        row = {f.name: None for f in RUN_SCHEMA.fields}
        row.update(id=i * 10, sn=f"S{i}", test_time=datetime.datetime(2025, 1, 1), result=True,
                   file_hash=h)
        rows.append(tuple(row[f.name] for f in RUN_SCHEMA.fields))
    return spark.createDataFrame(rows, RUN_SCHEMA)


def _batch(spark):
    other = GOLDEN.replace("10.50ms", "11.50ms")
    rows = [
        ("/b/P/" + NAME.replace("1001", "3003"), GOLDEN.encode()),
        ("/a/P/" + NAME.replace("1001", "3001"), GOLDEN.encode()),
        ("/c/P/" + NAME.replace("1001", "3002"), other.encode()),
        ("/c/P/" + NAME.replace("1001", "3004"), b"already stored"),
        ("/c/P/readme.txt", b"x"),
    ]
    return extract.parse_logs(_files(spark, rows))


def test_number_rows_matches_sorted_order(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 7).cast("string").alias("g"),
        F.sha2(F.col("id").cast("string"), 256).alias("k"))
    got = number_rows(df, ["k"], partition_by=["g"], name="n", num_partitions=13).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r["g"], []).append((r["k"], r["n"]))
    for rows in by_group.values():
        rows.sort()
        assert [n for _, n in rows] == list(range(1, len(rows) + 1))
