"""Rounding and ratio helpers.

Reports round half away from zero on the decimal value, as SQL databases
round numerics. Means are taken over exact decimals, and percentages are
computed in decimal arithmetic, so a value such as 95.435 rounds to 95.44
whatever the binary representation of the inputs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal type used for summing measurements before rounding.
EXACT = "decimal(38,10)"


def round_half_up(col: Column, scale: int = 2) -> Column:
    """Round a numeric column half away from zero on its decimal value; returns double."""
    return F.round(col.cast(EXACT), scale).cast("double")


def exact_mean(col: Column, scale: int = 2) -> Column:
    """Aggregate: mean of non-null values in exact decimals, rounded; null if none."""
    return F.round(F.avg(col.cast(EXACT)), scale).cast("double")


def percent(part: Column, whole: Column, scale: int = 2, zero_when_empty: bool = True) -> Column:
    """``part`` as a percentage of ``whole``, rounded half up.

    With ``zero_when_empty`` a zero ``whole`` gives 0, otherwise null.
    """
    ratio = F.round(
        F.try_divide(part.cast("decimal(20,0)") * F.lit(100), whole.cast("decimal(20,0)")), scale
    ).cast("double")
    if zero_when_empty:
        return F.coalesce(ratio, F.lit(0.0))
    return ratio


def python_round2(col: Column) -> Column:
    """Round a double to 2 decimals the way Python's ``round(x, 2)`` does.

    Python rounds the exact binary value half to even; ``format_number``
    formats the exact binary value the same way.
    """
    return F.when(col.isNull(), F.lit(None).cast("double")).otherwise(
        F.call_function("format_number", col, F.lit("0.00")).cast("double")
    )
