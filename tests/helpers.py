"""Comparison helpers shared by the tests."""

import datetime
import decimal
import math

import duckdb

from yieldlab.schema import RUN_SCHEMA

TABLES = ["test_record", "log_files", "upload_audit", "admin_requests"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def duck_rows(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(norm(v) for v in r) for r in res.fetchall()), key=_key)


def made_runs(spark, rows):
    """A run table of the given values; the other columns are null, attempt counts 1."""
    blank = dict.fromkeys(RUN_SCHEMA.names) | {"attempt_count_24g": 1, "attempt_count_5g": 1}
    return spark.createDataFrame([tuple((blank | row).values()) for row in rows], RUN_SCHEMA)
