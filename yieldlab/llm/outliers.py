"""Outliers among groups of number vectors, by robust estimates of each group's centre and scatter.

The minimum covariance determinant looks for the share ``CORE`` of a group's
rows whose covariance matrix has the smallest determinant: the dense core that
outliers cannot pull. From a starting centre and scatter, each step measures
every row's Mahalanobis distance, keeps the closest rows and takes their mean
and covariance, which never raises the determinant. Two starts are followed, the
quartiles of each number and the covariance of all rows, and the better end is used.

Every step is a pair of aggregates over all rows. Distances and numbers are
rounded before their percentiles are taken, so a group of any size needs only a
bounded table of counts in a task, and results do not depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlab.operators.components import written

#: Share of a group's rows that its estimates rest on.
CORE = 0.75
STEPS = 12


def chi_square_share(x: float, size: int) -> float:
    """The chance that ``size`` (even) squared standard normal numbers add up to less than ``x``."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(size // 2))


def chi_square_bound(share: float, size: int) -> float:
    """The value below which the sum of ``size`` (even) squared standard normal numbers falls with chance ``share``."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, size) < share else (low, middle)
    return high


def _same_group(groups: Sequence[str]) -> Column:
    same = F.lit(True)
    for i, name in enumerate(groups):
        same = same & F.col(name).eqNullSafe(F.col(f"group_{i}"))
    return same


def _distance(size: int) -> Column:
    """Squared Mahalanobis distance of the array ``x`` from ``centre`` under the inverse scatter ``inverse``."""
    off = [F.col("x")[i] - F.col("centre")[i] for i in range(size)]
    terms = [(1 if i == j else 2) * off[i] * off[j] * F.col("inverse")[i * size + j]
             for i in range(size) for j in range(i, size)]
    return sum(terms[1:], terms[0])


def _moments(size: int) -> list[Column]:
    """Aggregates: the means of ``x`` and of all products of two of its numbers."""
    x = [F.col("x")[i] for i in range(size)]
    return [F.array(*(F.avg(v) for v in x)).alias("centre"),
            F.array(*(F.avg(a * b) for a in x for b in x)).alias("products")]


def _scatter(moments: DataFrame, size: int, floor: float, factor: float) -> DataFrame:
    """Turn moments into a centre, the inverse of the scatter matrix and its log-determinant."""
    keys = [c for c in moments.columns if c not in ("centre", "products")]

    def invert(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            centre = np.array(batch.column("centre").to_pylist(), float).reshape(-1, size)
            products = np.array(batch.column("products").to_pylist(), float).reshape(-1, size, size)
            scatter = factor * (products - centre[:, :, None] * centre[:, None, :]) + floor ** 2 * np.eye(size)
            inverse = np.linalg.inv(scatter).reshape(-1, size * size)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in keys), batch.column("centre"),
                 pa.array(list(inverse), pa.list_(pa.float64())), pa.array(np.linalg.slogdet(scatter)[1])],
                names=[*keys, "centre", "inverse", "spread"])

    kinds = ", ".join(f"{k} {moments.schema[k].dataType.simpleString()}" for k in keys)
    return moments.mapInArrow(invert, f"{kinds}, centre array<double>, inverse array<double>, spread double")


def robust_scatter(rows: DataFrame, groups: Sequence[str], size: int, floor: float) -> DataFrame:
    """Centre and inverse scatter of the array ``x`` (``size`` numbers, even) in each group of ``rows``.

    Returns ``group_0``, ``group_1``, ... (the values of ``groups``), ``centre``
    and ``inverse``. ``floor`` is the least spread that matters: it is added to
    the scatter in every direction, so equal rows and tiny groups have estimates too.
    """
    keys = [f"group_{i}" for i in range(len(groups))]
    rows = rows.select(*(F.col(g).alias(k) for g, k in zip(groups, keys)), "x")
    core = chi_square_bound(CORE, size)
    factor = CORE / chi_square_share(core, size + 2)

    quartiles = [F.percentile(F.round(F.col("x")[i], 3), [0.25, 0.5, 0.75]) for i in range(size)]
    spread = [(q[2] - q[0]) / 1.349 for q in quartiles]
    centre = [q[1] for q in quartiles]
    apart = rows.groupBy(keys).agg(
        F.array(*centre).alias("centre"),
        F.array(*(centre[i] * centre[j] + (spread[i] * spread[i] if i == j else F.lit(0.0))
                  for i in range(size) for j in range(size))).alias("products"))
    starts = apart.withColumn("start", F.lit(0)).unionByName(
        rows.groupBy(keys).agg(*_moments(size)).withColumn("start", F.lit(1)))
    estimates = written(_scatter(starts, size, floor, 1.0))
    total = None
    for _ in range(STEPS):
        near = F.round(F.log(_distance(size) + 1e-9), 2)
        now = estimates.select(*(F.col(k).alias(f"of_{k}") for k in keys), "start", "centre", "inverse")
        same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]
        measured = rows.join(now, same).select(*keys, "start", "x", near.alias("near"))
        cuts = measured.groupBy(*keys, "start").agg(F.percentile("near", CORE).alias("cut"))
        cuts = cuts.select(*(F.col(k).alias(f"at_{k}") for k in keys), F.col("start").alias("at_start"), "cut")
        same = [F.col(k).eqNullSafe(F.col(f"at_{k}")) for k in keys] + [F.col("start") == F.col("at_start")]
        closest = measured.join(cuts, same).where("near <= cut").groupBy(*keys, "start").agg(*_moments(size))
        estimates = written(_scatter(closest, size, floor, factor))
        before, total = total, estimates.agg(F.sum("spread")).first()[0]
        if total is None or before is not None and abs(before - total) < 1e-6 * (1 + abs(total)):
            break
    best = estimates.groupBy(keys).agg(F.min_by(F.struct("centre", "inverse"), F.struct("spread", "start")).alias("best"))
    return best.select(*keys, "best.centre", "best.inverse")


def outlier_distance(rows: DataFrame, scatter: DataFrame, groups: Sequence[str], size: int) -> DataFrame:
    """``rows`` with ``distance``, the squared Mahalanobis distance of ``x`` from its group's centre.

    Null where the group has no estimate.
    """
    return rows.join(scatter, _same_group(groups), "left").select(*rows.columns, _distance(size).alias("distance"))
