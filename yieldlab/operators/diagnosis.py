"""Where faults come from: repairs of failed units, messages in the logs, stations that read high or low."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlab.functions.classify import fail_reason
from yieldlab.functions.rounding import percent
from yieldlab.operators.components import connected_components
from yieldlab.operators.sequence import with_running_sums
from yieldlab.session import written

# The station named in the first line of a log, up to the next white space.
HEADER_STATION_RE = r"^[^\n]*?station (\S*)"

# A longest run of ASCII letters, digits and colons that holds a digit. It can only
# start where such a run starts, so long words without digits are read once.
VALUE_RE = r"(?<![A-Za-z0-9:])[A-Za-z:]*+[0-9][A-Za-z0-9:]*+"


def _seconds_between(start: Column, end: Column) -> Column:
    """Exact seconds between two zone-less times, whatever the session's time zone."""
    part = lambda unit: F.extract(F.lit(unit), end - start)
    return ((part("DAY") * 24 + part("HOUR")) * 60 + part("MINUTE")) * 60 + part("SECOND")


def repair_turnaround(runs: DataFrame) -> DataFrame:
    """Per product and failure reason: how often units fail, how many recover, after how many runs and hours.

    An episode runs from a unit's first failure since its last pass to its next
    pass. Passes before a run number the episodes of a unit, so each is one group
    of an aggregation, and a unit tested very often spreads over many tasks.
    Runs without a verdict are left out.
    """
    slim = runs.where(F.col("result").isNotNull()).select(
        "id", "sn", "test_time", "result", "product_model", fail_reason().alias("fail_reason"),
        F.col("result").cast("int").alias("passed"))
    numbered = with_running_sums(slim, ["sn"], ["test_time", "id"], {"passes": "passed"})
    first_fail = F.min(F.when(~F.col("result"), F.struct("test_time", "id", "product_model", "fail_reason")))
    episodes = numbered.groupBy("sn", (F.col("passes") - F.col("passed")).alias("episode")).agg(
        first_fail.alias("start"), F.max(F.when(F.col("result"), F.col("test_time"))).alias("repaired"),
        F.count(F.lit(1)).alias("tests")).where(F.col("start").isNotNull())
    recovered = F.col("repaired").isNotNull()
    return episodes.groupBy("start.product_model", "start.fail_reason").agg(
        F.count(F.lit(1)).alias("episodes"), F.count_if(recovered).alias("recovered"),
        F.count_if(~recovered).alias("still_open"),
        F.avg(F.when(recovered, F.col("tests") - 1)).alias("avg_runs"),
        (F.median(_seconds_between(F.col("start.test_time"), F.col("repaired")).cast("double")) / 3600).alias("median_hours"))


def log_message_catalogue(runs: DataFrame) -> DataFrame:
    """Every kind of log message with the runs that hold it, their failure rate and its first and last appearance.

    Words with digits become '#', so lines that differ only in their values are
    one message. Each log is reduced to its distinct messages where it is read;
    only counts per message are shuffled.
    """
    text = F.regexp_replace(F.regexp_replace("raw_log", VALUE_RE, "#"), r"[ \t]+", " ")
    messages = F.array_distinct(F.transform(F.split(text, "\n"), lambda line: F.trim(line)))
    held = runs.select("result", "test_time", F.explode(messages).alias("message")).where("message <> ''")
    counts = held.groupBy("message").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(~F.col("result")).alias("failed_runs"),
        F.min("test_time").alias("first_seen"), F.max("test_time").alias("last_seen"))
    return counts.select("message", "runs", "failed_runs", percent(F.col("failed_runs"), F.col("runs")).alias("fail_pct"),
                         "first_seen", "last_seen")


def _fit_offsets(patterns: DataFrame, excess: DataFrame) -> DataFrame:
    """``station`` and ``offset``: the least-squares station offsets, by conjugate gradients.

    ``patterns`` says how often units ran on which stations, ``excess`` how far a
    station's readings add up above the means of its units. Each step costs one
    pass over the patterns; about as many steps as there are stations suffice.
    """
    size = patterns.groupBy("pattern").agg(F.sum("tests").alias("size"))
    patterns = written(patterns.join(size, "pattern"))
    weight = F.sum(F.col("units") * F.col("tests") * (1 - F.col("tests") / F.col("size")))
    start = patterns.groupBy("station").agg(weight.alias("weight")).join(excess, "station")
    state = written(start.select("station", "weight", F.lit(0.0).alias("offset"), F.col("excess").alias("rest"),
                                 (F.col("excess") / F.col("weight")).alias("way")))
    error = first_error = state.agg(F.sum(F.col("rest") * F.col("rest") / F.col("weight"))).first()[0] or 0.0
    for _ in range(2 * state.count()):
        if error <= 1e-24 * first_error:
            break
        ways = patterns.join(state.select("station", "way"), "station")
        means = ways.groupBy("pattern").agg((F.sum(F.col("tests") * F.col("way")) / F.first("size")).alias("mean"))
        pull = ways.join(means, "pattern").groupBy("station").agg(
            F.sum(F.col("units") * F.col("tests") * (F.col("way") - F.col("mean"))).alias("pull"))
        pulled = written(state.join(pull, "station"))
        length = error / pulled.agg(F.sum(F.col("way") * F.col("pull"))).first()[0]
        moved = pulled.select("station", "weight", "way", (F.col("offset") + length * F.col("way")).alias("offset"),
                              (F.col("rest") - length * F.col("pull")).alias("rest"))
        before, error = error, moved.agg(F.sum(F.col("rest") * F.col("rest") / F.col("weight"))).first()[0]
        state = written(moved.withColumn("way", F.col("rest") / F.col("weight") + error / before * F.col("way")))
    return state.select("station", "offset")


def station_bias(runs: DataFrame) -> DataFrame:
    """How much higher or lower each test station reads 5G throughput on the same units.

    Every reading of a passed run is taken as the unit's level plus the station's
    offset; offsets fit all readings best by least squares. Only stations linked
    by common units, directly or in a chain, compare: the offsets of such a group
    add up to 0. Units seen by one station say nothing about offsets. The others
    are reduced to how often they ran where, which is a small table however many
    units there are.
    """
    reading = F.col("avg_5g")
    finite = reading.isNotNull() & ~F.isnan(reading) & (F.abs(reading) < float("inf"))
    station = F.regexp_extract("raw_log", HEADER_STATION_RE, 1)
    cells = written(runs.where(F.col("result") & finite).select("sn", station.alias("station"), "avg_5g").where(
        "station <> ''").groupBy("sn", "station").agg(F.count(F.lit(1)).alias("tests"), F.sum("avg_5g").alias("total")))
    units = cells.groupBy("sn").agg(F.sort_array(F.collect_list(F.struct("station", "tests"))).alias("pattern"),
                                    (F.sum("total") / F.sum("tests")).alias("mean")).where(F.size("pattern") > 1)
    units = written(units)
    excess = cells.join(units.select("sn", "mean"), "sn").groupBy("station").agg(
        F.sum(F.col("total") - F.col("tests") * F.col("mean")).alias("excess"))
    patterns = written(units.groupBy("pattern").agg(F.count(F.lit(1)).alias("units")))
    links = patterns.select(F.col("pattern")[0]["station"].alias("a"), F.explode("pattern.station").alias("b"))
    groups = connected_components(links).select(F.col("id").alias("station"), F.col("component").alias("comparable_group"))
    offsets = _fit_offsets(patterns.select("pattern", "units", F.explode("pattern").alias("at")).select(
        "pattern", "units", "at.station", "at.tests"), excess).join(groups, "station")
    centres = offsets.groupBy("comparable_group").agg(F.avg("offset").alias("centre"))
    centred = offsets.join(centres, "comparable_group").select(
        "station", "comparable_group", F.round(F.col("offset") - F.col("centre"), 6).alias("offset_5g"))
    totals = cells.groupBy("station").agg(F.sum("tests").alias("runs"), F.count(F.lit(1)).alias("units"))
    return totals.join(centred, "station", "left").select(
        "station", F.coalesce("comparable_group", "station").alias("comparable_group"), "runs", "units",
        F.coalesce("offset_5g", F.lit(0.0)).alias("offset_5g"))
