"""The dashboard computed ahead for every work-order and product filter.

Units are first counted per work order, product and hour. These small cells, not
the units, are then repeated for each filter they meet, so the number of passes
over the units does not depend on the number of filters. Every window of the
dashboard starts and ends at a full hour, so hourly cells are enough for all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlab.functions.classify import unit_retried
from yieldlab.functions.rounding import EXACT, percent
from yieldlab.operators.windows import SHIFT_END_HOUR, SHIFT_START_HOUR, day_start, hour_start, plus_hours
from yieldlab.session import stage

ALL = "ALL"
FILTERS = ["work_order", "product_model"]
SCOPE = ["scope", "year", *FILTERS, "window_start", "window_end"]
_SUMS = ["units", "passed", "retried", "sum_24g", "n_24g", "sum_5g", "n_5g"]


def _per_filter(cells: DataFrame, keys: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """Add up ``cells`` for each filter they meet: the exact value or ``ALL`` in each filter column."""
    for column in FILTERS:
        value = F.col(column)
        named = F.when(value.isNotNull() & ~value.isin("", ALL), value)
        choices = F.explode(F.array_compact(F.array(F.lit(ALL), named)))
        cells = cells.select(*(c for c in cells.columns if c != column), choices.alias(column))
    return cells.groupBy(*FILTERS, *keys).agg(*(F.sum(s).alias(s) for s in sums))


def _year_start(year: Column) -> Column:
    return F.make_timestamp_ntz(year, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def _in_scopes(cells: DataFrame, newest: DataFrame) -> DataFrame:
    """Each cell once for its calendar year and once for the shift of its filter's newest day.

    ``inside`` is false for cells of other days, which keep a filter without
    units in its shift in the result.
    """
    day = day_start(F.col("newest"))
    start, end = plus_hours(day, SHIFT_START_HOUR), plus_hours(day, SHIFT_END_HOUR)
    year = F.year("hour")
    scopes = F.array(
        F.struct(F.lit("latest_day").alias("scope"), F.lit(None).cast("int").alias("year"), start.alias("window_start"),
                 end.alias("window_end"), ((F.col("hour") >= start) & (F.col("hour") < end)).alias("inside")),
        F.struct(F.lit("year").alias("scope"), year.alias("year"), _year_start(year).alias("window_start"),
                 _year_start(year + 1).alias("window_end"), F.lit(True).alias("inside")))
    return cells.join(newest, FILTERS).select(*cells.columns, F.explode(scopes).alias("s")).select(*cells.columns, "s.*")


class FilteredDashboard:
    """Summary, yield trend and throughput distribution of every filter, from the latest run of every unit.

    A filter is a work order and a product, each a value that occurs or ``ALL``.
    Null, empty and literal ``ALL`` values cannot be filtered by; such units
    count under ``ALL``. Scopes are the shift of the filter's newest day and
    each calendar year of its units.
    """

    def __init__(self, units: DataFrame):
        exact = lambda c: F.sum(F.col(c).cast(EXACT))
        hourly = units.groupBy(*FILTERS, hour_start(F.col("test_time")).alias("hour")).agg(
            F.count(F.lit(1)).alias("units"), F.count_if("result").alias("passed"), F.count_if(unit_retried()).alias("retried"),
            exact("avg_24g").alias("sum_24g"), F.count("avg_24g").alias("n_24g"),
            exact("avg_5g").alias("sum_5g"), F.count("avg_5g").alias("n_5g"))
        cells = stage(_per_filter(hourly, ["hour"], _SUMS))
        self.newest = stage(cells.groupBy(FILTERS).agg(F.max("hour").alias("newest")))
        self.cells = _in_scopes(cells, self.newest)
        self.units = units

    def summary(self) -> DataFrame:
        """A row per filter and scope with the figures of the yield summary; zeros for an empty window."""
        inside = lambda c: F.coalesce(F.sum(F.when(F.col("inside"), F.col(c))), F.lit(0))
        sums = self.cells.groupBy(SCOPE).agg(*(inside(c).alias(c) for c in _SUMS))

        def mean(band: str) -> Column:
            total, n = F.col(f"sum_{band}").cast("decimal(28,10)"), F.col(f"n_{band}").cast("decimal(12,0)")
            return F.coalesce(F.round(F.try_divide(total, n), 2).cast("double"), F.lit(0.0)).alias(f"avg_{band}")

        return sums.select(
            *SCOPE, F.col("units").alias("total_units"), F.col("passed").alias("pass_units"),
            (F.col("units") - F.col("passed")).alias("fail_units"), F.col("retried").alias("retry_units"),
            mean("24g"), mean("5g"), percent(F.col("retried"), F.col("units")).alias("retry_rate_pct"),
            percent(F.col("passed"), F.col("units")).alias("yield_pct"))

    def yield_trend(self) -> DataFrame:
        """Yield and units for every hour of the shift, or every month from a year's first to its last with units."""
        month = F.make_timestamp_ntz(F.year("hour"), F.month("hour"), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        bucket = F.when(F.col("scope") == "year", month).otherwise(F.col("hour"))
        buckets = self.cells.groupBy(*SCOPE, F.when(F.col("inside"), bucket).alias("at")).agg(
            F.sum("units").alias("units"), F.sum("passed").alias("passed"))
        # At most twelve entries per filter and scope.
        found = buckets.groupBy(SCOPE).agg(
            F.min(F.month("at")).alias("first"), F.max(F.month("at")).alias("last"),
            F.map_from_entries(F.collect_list(F.when(F.col("at").isNotNull(), F.struct(
                "at", F.struct("units", "passed").alias("counts"))))).alias("counts"))
        hours = F.transform(F.sequence(F.lit(0), F.lit(SHIFT_END_HOUR - SHIFT_START_HOUR - 1)),
                            lambda h: plus_hours(F.col("window_start"), h))
        months = F.transform(F.sequence("first", "last"), lambda m: F.make_timestamp_ntz(
            F.col("year"), m, F.lit(1), F.lit(0), F.lit(0), F.lit(0)))
        spine = found.select(*SCOPE, "counts", F.explode(
            F.when(F.col("scope") == "year", months).otherwise(hours)).alias("bucket_time"))
        count = lambda name: F.coalesce(F.try_element_at("counts", F.col("bucket_time"))[name], F.lit(0))
        return spine.select("scope", "year", *FILTERS, "bucket_time", percent(count("passed"), count("units")).alias("yield_pct"),
                            count("units").alias("total_units"))

    def throughput_distribution(self, width_24g: int = 10, width_5g: int = 50) -> DataFrame:
        """Units per throughput bin and band; bins without units are left out."""
        bins = F.array(*(F.struct(F.lit(band).alias("band"), (F.floor(F.col(c) / width) * width).cast("bigint").alias("bin_start"),
                                  F.lit(width).alias("width"))
                         for band, c, width in (("2.4G", "avg_24g", width_24g), ("5G", "avg_5g", width_5g))))
        binned = self.units.select(*FILTERS, hour_start(F.col("test_time")).alias("hour"), F.explode(bins).alias("b")).select(
            *FILTERS, "hour", "b.*").where("bin_start is not null")
        keys = ["hour", "band", "bin_start", "width"]
        cells = _per_filter(binned.groupBy(*FILTERS, *keys).agg(F.count(F.lit(1)).alias("units")), keys, ["units"])
        counts = _in_scopes(cells, self.newest).where("inside").groupBy(
            "scope", "year", *FILTERS, "band", "bin_start", "width").agg(F.sum("units").alias("units"))
        label = F.concat_ws("-", F.col("bin_start").cast("string"), (F.col("bin_start") + F.col("width")).cast("string"))
        return counts.select("scope", "year", *FILTERS, "band", "bin_start", label.alias("label"), "units")
