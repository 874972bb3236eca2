"""Column expressions that define a usable rating and its exact integer form.

A rating is usable when both ids are present and the score is a finite
number in [1.0, 5.0] that sits on the 0.1 grid (within 1e-6).  Usable
ratings are carried as whole tenths (a long) so that sums and means are
exact in every engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds of the rating scale and the grid tolerance.
RATING_MIN = 1.0
RATING_MAX = 5.0
GRID_TOLERANCE = 1e-6

# Reasons a feed row cannot be used, in the order they are checked.
REJECT_REASONS = (
    "null_user",
    "null_dest",
    "null_rating",
    "not_finite",
    "out_of_range",
    "off_grid",
)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_finite(rating: str | Column) -> Column:
    r = _c(rating)
    return ~F.isnan(r) & (F.abs(r) != F.lit(float("inf")))


def in_range(rating: str | Column) -> Column:
    r = _c(rating)
    return (r >= F.lit(RATING_MIN)) & (r <= F.lit(RATING_MAX))


def on_grid(rating: str | Column) -> Column:
    r = _c(rating)
    return F.abs(r - F.rint(r * 10) / 10) <= F.lit(GRID_TOLERANCE)


def is_valid_rating(user: str = "user_id", item: str = "dest_id", rating: str = "rating") -> Column:
    """True exactly for rows that count as ratings; never null.

    A plain conjunction: a null id or rating makes its null check false,
    and the whole conjunction false, so no null escapes.  Kept free of
    wrappers so that Spark pushes the null checks and range bounds into
    the Parquet scan.
    """
    r = F.col(rating)
    return (
        F.col(user).isNotNull()
        & F.col(item).isNotNull()
        & r.isNotNull()
        & in_range(r)
        & is_finite(r)
        & on_grid(r)
    )


def reject_reason(user: str = "user_id", item: str = "dest_id", rating: str = "rating") -> Column:
    """The first reason a row is unusable, or null for a usable row."""
    r = F.col(rating)
    return (
        F.when(F.col(user).isNull(), "null_user")
        .when(F.col(item).isNull(), "null_dest")
        .when(r.isNull(), "null_rating")
        .when(~is_finite(r), "not_finite")
        .when(~in_range(r), "out_of_range")
        .when(~on_grid(r), "off_grid")
    )


def tenths(rating: str | Column = "rating") -> Column:
    """A usable rating as a whole number of tenths (long)."""
    return F.rint(_c(rating) * 10).cast("long")


def from_tenths(t: str | Column) -> Column:
    """Whole tenths back to the rating double (35 -> 3.5)."""
    return _c(t).cast("double") / 10.0
