"""Consecutive row numbers in a global or per-group order, without a global sort task.

``row_number()`` over an unpartitioned window moves every row into one task,
and a window partitioned by a hot group does the same for that group. Here the
rows are range-partitioned on (group, order) so every task holds a contiguous
slice; each task numbers its slice locally, a small table of per-slice counts
gives each slice its starting offset, and the offsets are joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldlab.session import stage

# Bits of monotonically_increasing_id() that hold the record number within a partition.
_LOW_BITS = 33


def number_rows(df: DataFrame, order_by: Sequence[str], partition_by: Sequence[str] = (),
                name: str = "row_number", num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order_by`` order within each ``partition_by`` group.

    ``order_by`` together with ``partition_by`` must identify rows uniquely so the
    numbering is deterministic. The numbered slices are checkpointed once (in
    the shared checkpoint folder), so the offset table and the rows always come
    from the same slicing and a lost executor does not re-slice the data.
    """
    spark = df.sparkSession
    keys = [*partition_by, *order_by]
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    mask = (1 << _LOW_BITS) - 1
    sliced = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_mid", F.monotonically_increasing_id()))
    sliced = sliced.select("*", F.shiftright("_mid", _LOW_BITS).alias("_slice"),
                           F.col("_mid").bitwiseAND(F.lit(mask)).alias("_pos")).drop("_mid")
    # The slices come from sampled range bounds; both readers below (per-slice
    # counts and the rows) must see the same slices, so they are materialised
    # once rather than recomputed per branch.
    sliced = stage(sliced)
    group_cols = [F.col(c) for c in partition_by]
    counts = sliced.groupBy("_slice", *group_cols).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("_slice", *partition_by, "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = sliced.join(offsets, ["_slice", *partition_by])
    return joined.withColumn(name, F.col("_offset") + F.col("_pos") - F.col("_first") + 1).drop(
        "_slice", "_pos", "_first", "_offset")


def _sliced(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` in contiguous slices of ``keys`` order, numbered by ``_slice`` and kept in the checkpoint folder."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return stage(df.repartitionByRange(n, *keys).withColumn("_slice", F.spark_partition_id()))


def with_previous(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str],
                  columns: Sequence[str], name: str = "previous") -> DataFrame:
    """Add ``name``, a struct of ``columns`` of the row before in each group; null for a group's first row.

    A group of any size spreads over slices. Only the last row of every slice is
    carried to the next one, so the broadcast table has at most a row per slice.
    """
    sliced = _sliced(df, [*partition_by, *order_by])
    window = Window.partitionBy("_slice", *partition_by).orderBy(*order_by)
    ends = sliced.groupBy("_slice").agg(F.max(F.struct(
        F.struct(*partition_by).alias("of"), F.struct(*order_by).alias("at"), F.struct(*columns).alias("row"))).alias("_end"))
    carried = ends.select(F.lead("_slice").over(Window.orderBy("_slice")).alias("_slice"), "_end")
    joined = sliced.withColumn(name, F.lag(F.struct(*columns)).over(window)).join(F.broadcast(carried), "_slice", "left")
    from_before = F.when(F.col("_end.of").eqNullSafe(F.struct(*partition_by)), F.col("_end.row"))
    return joined.withColumn(name, F.coalesce(F.col(name), from_before)).drop("_slice", "_end")


def with_running_sums(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str],
                      sums: dict[str, str]) -> DataFrame:
    """Add for each ``name: column`` of ``sums`` the sum of the column up to and including the row, per group.

    Each slice sums its own rows. A group that began in an earlier slice gets
    the total of the slices before as an offset; that concerns at most the first
    group of every slice, so the broadcast table has at most a row per slice.
    """
    sliced = _sliced(df, [*partition_by, *order_by])
    window = (Window.partitionBy("_slice", *partition_by).orderBy(*order_by)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = sliced.withColumns({name: F.sum(column).over(window) for name, column in sums.items()})
    slices = Window.partitionBy(*partition_by).orderBy("_slice")
    before = slices.rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.groupBy("_slice", *partition_by).agg(*(F.sum(c).alias(f"_total_{c}") for c in set(sums.values())))
    offsets = totals.select(
        F.col("_slice").alias("_at"), F.struct(*partition_by).alias("_of"), F.lag("_slice").over(slices).alias("_earlier"),
        *(F.sum(f"_total_{c}").over(before).alias(f"_before_{name}") for name, c in sums.items())
    ).where("_earlier is not null")
    joined = summed.join(F.broadcast(offsets), (F.col("_slice") == F.col("_at"))
                         & F.struct(*partition_by).eqNullSafe(F.col("_of")), "left")
    return joined.select(*df.columns, *(
        (F.col(name) + F.coalesce(F.col(f"_before_{name}"), F.lit(0))).alias(name) for name in sums))
