"""Foretelling from the warm-up seconds of a run whether its 5G test will fail."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlab.functions.text import INTERVAL_RE, RSSI_RE, SECTION_24G, SECTION_5G, THROUGHPUT_RE, WARMUP_SECONDS, lines_of
from yieldlab.operators.extract import _labelled, _once
from yieldlab.session import written

# Throughput still climbs in the first seconds; the level shows from here on.
SETTLED_SECONDS = 5

SIGNALS = ["level_5g", "lowest_5g", "spread_5g", "rssi_5g", "level_24g", "silent"]


def _starts_at(line: Column) -> Column:
    """Second at which the interval of a throughput line starts; null for other lines."""
    return F.regexp_extract(line, INTERVAL_RE, 1).try_cast("double")


def _numbers(lines: Column, pattern: str) -> Column:
    return F.filter(F.transform(lines, lambda l: F.regexp_extract(l, pattern, 1).try_cast("double")), lambda v: v.isNotNull())


def _mean(values: Column) -> Column:
    return F.try_divide(F.aggregate(values, F.lit(0.0), lambda total, v: total + v), F.size(values))


def warm_up_signals(runs: DataFrame) -> DataFrame:
    """``runs`` without their log but with what it shows before the first 5G second that counts.

    The log is cut before the first 5G throughput line that starts after the
    warm-up; nothing later is read. Signals are null where a log does not show
    them, and ``silent`` is 1 for logs that never get that far.
    """
    labelled = _labelled(runs).drop("_lines", "_lab")
    counts = lambda x: (x["s"] == str(SECTION_5G)) & F.coalesce(_starts_at(x["l"]) >= WARMUP_SECONDS, F.lit(False))
    marked = _once(labelled, F.array_position(F.transform("_zip", counts), True).cast("int"), "_end")
    early = _once(marked, F.when(F.col("_end") > 0, F.slice("_zip", 1, F.col("_end") - 1)), "_early")
    bands = _once(early, F.struct(lines_of(F.col("_early"), SECTION_5G).alias("b5"), lines_of(F.col("_early"), SECTION_24G).alias("b24")), "_bands")
    settled = lambda lines: _numbers(F.filter(lines, lambda l: _starts_at(l) >= SETTLED_SECONDS), THROUGHPUT_RE)
    read = _once(bands, F.struct(settled(F.col("_bands.b5")).alias("t5"), settled(F.col("_bands.b24")).alias("t24"),
                                             _numbers(F.col("_bands.b5"), RSSI_RE).alias("rssi")), "_read")
    t5 = F.col("_read.t5")
    return read.select(*[c for c in runs.columns if c != "raw_log"], _mean(t5).alias("level_5g"), F.array_min(t5).alias("lowest_5g"),
                       (F.array_max(t5) - F.array_min(t5)).alias("spread_5g"), _mean(F.col("_read.rssi")).alias("rssi_5g"),
                       _mean(F.col("_read.t24")).alias("level_24g"), F.col("_early").isNull().cast("double").alias("silent"))


def early_fail_forecast(runs: DataFrame, learn_until: str) -> DataFrame:
    """``fail_chance`` of the 5G test for every run from ``learn_until`` on, learned from the runs before.

    A logistic regression on :func:`warm_up_signals`. Missing signals take the
    mean of the learned runs. If those all ended alike, or there are none, every
    run gets the same chance. Runs without a 5G verdict or a log are left out.
    """
    cases = runs.where("band_result_5g is not null and raw_log is not null").select(
        "id", "test_time", (~F.col("band_result_5g")).alias("failed"), "raw_log")
    cases = written(warm_up_signals(cases))
    since = F.lit(learn_until).cast("timestamp_ntz")
    known, new = cases.where(F.col("test_time") < since), cases.where(F.col("test_time") >= since)
    facts = known.agg(F.avg(F.col("failed").cast("double")).alias("share"), *(F.avg(c).alias(c) for c in SIGNALS)).first()
    if facts["share"] in (None, 0.0, 1.0):
        return new.select("id", "failed", F.lit(0.5 if facts["share"] is None else facts["share"]).alias("fail_chance"))
    filled = {c: F.coalesce(c, F.lit(facts[c] or 0.0)) for c in SIGNALS}
    table = known.select(F.col("failed").cast("double").alias("label"), *(v.alias(c) for c, v in filled.items()))
    model = LogisticRegression(regParam=0.001).fit(VectorAssembler(inputCols=SIGNALS, outputCol="features").transform(table))
    odds = F.lit(float(model.intercept))
    for name, weight in zip(SIGNALS, model.coefficients):
        odds = odds + filled[name] * float(weight)
    return new.select("id", "failed", (1 / (1 + F.exp(-odds))).alias("fail_chance"))
