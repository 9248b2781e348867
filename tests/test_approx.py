"""Sketch-based aggregates stay within their stated error against exact answers."""

import bisect

from pyspark.sql import functions as F

from yieldlab.plans import reports


def test_approx_daily_units_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.1"
    approx = reports.approx_daily_units(spark, d)
    runs = spark.read.parquet(f"{d}/test_record.parquet")
    exact = runs.groupBy(F.to_date("test_time").alias("day"), "product_model").agg(
        F.count(F.lit(1)).alias("runs_exact"), F.count_distinct("sn").alias("units_exact"))
    e = exact.withColumnRenamed("day", "e_day").withColumnRenamed("product_model", "e_pm")
    cond = (approx["day"] == e["e_day"]) & approx["product_model"].eqNullSafe(e["e_pm"])
    rows = approx.join(e, cond, "full").collect()
    assert all(r["runs"] == r["runs_exact"] for r in rows)
    good = sum(abs(r["units_approx"] - r["units_exact"]) <= 0.05 * r["units_exact"] for r in rows)
    assert good >= 0.95 * len(rows)


def test_approx_percentiles_rank_within_one_percent(spark, data_root):
    d = f"{data_root}/sf0.1"
    approx = {(r["day"], r["product_model"]): r for r in reports.approx_rf_percentiles(spark, d).collect()}
    runs = spark.read.parquet(f"{d}/test_record.parquet").where("avg_5g is not null")
    groups = runs.groupBy(F.to_date("test_time").alias("day"), "product_model").agg(
        F.sort_array(F.collect_list("avg_5g")).alias("v")).collect()
    assert len(groups) == len(approx)
    for g in groups:
        r = approx[(g["day"], g["product_model"])]
        n = len(g["v"])
        assert r["n"] == n
        for q, col in ((0.5, "p50_5g"), (0.9, "p90_5g"), (0.95, "p95_5g")):
            lo = bisect.bisect_left(g["v"], r[col])
            hi = bisect.bisect_right(g["v"], r[col])
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
