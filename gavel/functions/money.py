"""Money arithmetic in exact decimals.

Money is ``decimal(18,4)`` and rates ``decimal(12,8)``; their product is exact in
``decimal(31,12)``, and Spark's ``round`` on decimals rounds half up, so every
rounded figure here is exact rather than a binary-float approximation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 4)
RATE = DecimalType(12, 8)
SUM_MONEY = DecimalType(28, 4)


def half_up(col: Column, scale: int, precision: int = 18) -> Column:
    """Round half up to ``scale`` places and fix the result type."""
    return F.round(col, scale).cast(DecimalType(precision, scale))


def times_rate(amount: Column, rate: Column, scale: int = 4, precision: int = 18) -> Column:
    """``amount × rate`` rounded half up; NULL when either side is NULL."""
    return half_up(amount * rate, scale, precision)


def percent_of(amount: Column, percent: Column, scale: int = 4) -> Column:
    """``amount × percent / 100`` rounded half up to ``scale`` places.

    Rounding ``x / 100`` at ``scale`` places equals rounding ``x`` at ``scale - 2``
    places and shifting, which keeps the division exact.
    """
    shifted = F.round(amount * percent, scale - 2) * F.lit(0.01).cast(DecimalType(2, 2))
    return shifted.cast(DecimalType(18, scale))


def ratio(numerator: Column, denominator: Column, scale: int, as_double: bool = True) -> Column:
    """``numerator / denominator`` rounded half up; NULL on a zero or NULL divisor."""
    # (28,4) / (28,4) keeps 10 fraction digits in Spark's decimal division,
    # so the final half-up rounding sees the exact leading digits.
    num = numerator.cast(DecimalType(28, 4))
    den = denominator.cast(DecimalType(28, 4))
    value = F.round(F.try_divide(num, F.when(den != 0, den)), scale)
    return value.cast("double") if as_double else value.cast(DecimalType(18, scale))


def normalize_money(df, columns, scale: int = 4):
    """Lenient casts of money columns to ``decimal(18, scale)``: text or float
    values are parsed and rounded half up; unreadable values become NULL."""
    out = df
    for c in columns:
        parsed = F.round(F.col(c).cast("string").try_cast(DecimalType(38, 18)), scale)
        out = out.withColumn(c, parsed.try_cast(DecimalType(18, scale)))
    return out
