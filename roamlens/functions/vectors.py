"""Factor-vector expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two numeric arrays, in double, summed left to right; arrays of unequal length are an error."""
    a, b = _c(a), _c(b)
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    total = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(a) != F.size(b), F.raise_error(F.lit("factor vectors differ in length"))).otherwise(total)


def norm(a: str | Column) -> Column:
    """Euclidean length of a numeric array."""
    return F.sqrt(dot(a, a))
