"""The early forecast separates failures, and reads nothing after the warm-up."""

from pyspark.sql import functions as F

from tests.helpers import rows_of
from yieldlab.operators.forecast import early_fail_forecast
from yieldlab.sources.tables import read_runs

UNTIL = "2025-11-01 00:00:00"


def test_failures_get_the_higher_chance(spark, data_root):
    scored = early_fail_forecast(read_runs(spark, f"{data_root}/sf0.1"), UNTIL).collect()
    bad, good = ([r["fail_chance"] for r in scored if r["failed"] is failed] for failed in (True, False))
    assert min(len(bad), len(good)) >= 30 and all(0 <= r["fail_chance"] <= 1 for r in scored)
    assert sum((b > g) + (b == g) / 2 for b in bad for g in good) > 0.75 * len(bad) * len(good)


def test_later_text_and_other_columns_change_no_chance(spark, data_root):
    runs = read_runs(spark, f"{data_root}/sf0.1")
    scored = F.col("test_time") >= F.lit(UNTIL).cast("timestamp_ntz")
    # Everything from the first counted 5G second on is replaced by made-up lines.
    changed = F.regexp_replace("raw_log", r"(?s)(Starting 5G Band Test.*?\[SUM\]\s+15\.00-16\.00\s+sec).*", "$1 1 MBytes 1.0 Mbits/sec\nTesting 2.4G\nRSSI: -99 dBm")
    other = runs.withColumns({"raw_log": F.when(scored, changed).otherwise(F.col("raw_log")),
                              "avg_5g": F.when(scored, 0.0).otherwise(F.col("avg_5g"))})
    assert other.where(scored).join(runs.select("id", F.col("raw_log").alias("old")), "id").where("raw_log <> old").count() > 100
    assert rows_of(early_fail_forecast(other, UNTIL)) == rows_of(early_fail_forecast(runs, UNTIL))


def test_without_both_outcomes_all_chances_are_equal(spark, data_root):
    runs = read_runs(spark, f"{data_root}/sf0.01")
    for known in (runs.where("test_time >= '2025-11-01'"), runs.where("test_time >= '2025-11-01' or band_result_5g")):
        assert early_fail_forecast(known, UNTIL).select("fail_chance").distinct().count() == 1
