"""Exact rounding of ratios of integers.

Means, shares and percentages are reported rounded half up (ties away
from zero).  Rounding a double can land on the wrong side of a tie, so
these helpers work on the integer numerator and denominator with
38-digit decimals and exact integral division, which holds at any scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(38,0)"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def int_div(a: Column, b: Column) -> Column:
    """Floor of a / b for non-negative integer columns, computed exactly."""
    a = a.cast(_DEC)
    b = b.cast(_DEC)
    return ((a - a % b) / b).cast("long")


def ratio_half_up(numerator: str | Column, denominator: str | Column, decimals: int) -> Column:
    """numerator / denominator rounded half up to `decimals` places, as a double.

    Both inputs are integers.  Null when either is null or the denominator is 0.
    """
    num = _c(numerator).cast(_DEC)
    den = _c(denominator).cast(_DEC)
    scale = 10**decimals
    twice_scaled = F.lit(2 * scale).cast(_DEC) * F.abs(num) + F.abs(den)
    units = int_div(twice_scaled, F.lit(2).cast(_DEC) * F.abs(den))
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -units).otherwise(units)
    value = signed.cast("double") / float(scale)
    return F.when(num.isNull() | den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(value)


def mean_of_tenths(tenths_sum: str | Column, count: str | Column, decimals: int = 2) -> Column:
    """Mean rating from a sum of whole tenths and a row count, half up."""
    return ratio_half_up(_c(tenths_sum), _c(count) * F.lit(10), decimals)


def round_half_up(value: str | Column, decimals: int) -> Column:
    """Half-up rounding of a double as it is written in decimal.

    Spark casts a double by its shortest decimal form, so 2.675 rounds to
    2.68 although the nearest binary fraction lies just below the tie.
    """
    v = _c(value)
    exact = v.cast("decimal(38,18)")
    return F.round(exact, decimals).cast("double")


def exact_sum(value: str | Column) -> Column:
    """Sum of doubles as 38-digit decimals: exact at 18 places, so the total
    does not depend on the order in which partial sums are merged."""
    return F.sum(_c(value).cast("decimal(38,18)"))


def rmse_of(error: Column) -> Column:
    """Root mean square of an error column, reproducible bit for bit across runs."""
    return F.sqrt(exact_sum(error * error).cast("double") / F.count(error))
