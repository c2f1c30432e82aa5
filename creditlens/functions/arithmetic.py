"""Arithmetic with the division and missing-value rules of the credit features.

Spark's ``/`` raises on a zero divisor under ANSI mode and ``try_divide``
returns null, which would turn "debt with no credit" into "no debt".  The
feature rules instead need x/0 = +/-Infinity by the sign of x, 0/0 missing,
and null whenever either side is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")
# Largest finite 32-bit float, used to clamp infinities before model fitting.
FLOAT32_MAX = 3.4028234663852886e38


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double: x/0 is +/-inf, 0/0 and null sides are null."""
    num = numerator.cast("double")
    den = denominator.cast("double")
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(
            den == 0,
            F.when(num > 0, F.lit(POS_INF)).when(num < 0, F.lit(NEG_INF)),
        )
        .otherwise(num / den)
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Ratio of two sums that are never null: 0/0 becomes 0, x/0 stays infinite."""
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def nan_to_null(column: Column) -> Column:
    """Read NaN as missing, so comparisons with it are unknown rather than true."""
    return F.when(F.isnan(column), F.lit(None).cast("double")).otherwise(column)


def clamp_to_float32(column: Column) -> Column:
    """Replace +/-inf by +/- the largest float32, keeping the order of values."""
    value = column.cast("double")
    return (
        F.when(value == F.lit(POS_INF), F.lit(FLOAT32_MAX))
        .when(value == F.lit(NEG_INF), F.lit(-FLOAT32_MAX))
        .otherwise(value)
    )
