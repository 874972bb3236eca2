"""Data quality of the rating feed: usable rows, rejects, repeats and orphans.

Counts that involve other tables are taken over per-id aggregates of the
feed rather than over its rows, so a destination that holds a large
share of all ratings is one pre-aggregated row by the time it meets the
catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlens.functions.ratings import (
    in_range,
    is_finite,
    is_valid_rating,
    on_grid,
    reject_reason,
)

FEED_COLUMNS = ("user_id", "dest_id", "rating", "rated_at", "received_at", "source")

# Checks of the feed report, in report order.
CHECKS = (
    "null_user",
    "null_dest",
    "null_rating",
    "not_finite",
    "out_of_range",
    "off_grid",
    "unknown_destination",
    "unknown_traveler",
    "exact_repeat",
    "rerated_pair",
)


def valid_ratings(feed: DataFrame, columns=("user_id", "dest_id", "rating")) -> DataFrame:
    """The usable rows of the feed, repeats kept, projected to `columns`."""
    return feed.filter(is_valid_rating()).select(*columns)


def quarantine_ratings(feed: DataFrame) -> DataFrame:
    """Every unusable feed row, as stored, with the first reason it fails."""
    return (
        feed.select(*FEED_COLUMNS)
        .withColumn("reason", reject_reason())
        .filter(F.col("reason").isNotNull())
    )


def dedupe_exact(feed: DataFrame) -> DataFrame:
    """One copy of each distinct feed row; nulls and NaN compare equal.

    The distinct aggregate combines on the map side, so a row repeated
    many times collapses before the shuffle.
    """
    return feed.select(*FEED_COLUMNS).dropDuplicates()


def orphan_ids(feed: DataFrame, destinations: DataFrame, travelers: DataFrame) -> DataFrame:
    """Feed ids missing from the catalogue or the traveler profiles.

    Returns ``kind, id, num_rows``: kind 'destination' or 'traveler', and
    how many feed rows carry the id, whatever their rating.
    """
    dest_counts = (
        feed.filter(F.col("dest_id").isNotNull())
        .groupBy(F.col("dest_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("num_rows"))
        .join(destinations.select(F.col("dest_id").alias("id")), "id", "left_anti")
        .select(F.lit("destination").alias("kind"), "id", "num_rows")
    )
    user_counts = (
        feed.filter(F.col("user_id").isNotNull())
        .groupBy(F.col("user_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("num_rows"))
        .join(travelers.select(F.col("user_id").alias("id")), "id", "left_anti")
        .select(F.lit("traveler").alias("kind"), "id", "num_rows")
    )
    return dest_counts.unionByName(user_counts)


def feed_report(feed: DataFrame, destinations: DataFrame, travelers: DataFrame) -> DataFrame:
    """How many feed rows fail each check; every check listed, 0 if none fail.

    Each check is a branch that reads only the columns it needs from the
    columnar feed: one global aggregate for the per-row checks, a group-by
    of all columns for exact repeats, a group-by of the id pair for
    re-ratings, and per-id counts anti-joined with the catalogue and the
    profiles for unknown ids.  Every group-by combines on the map side, so
    a hot key or a much-repeated row is reduced before the shuffle, and
    each branch ends in one row, so nothing large is cached or collected.
    """
    r = F.col("rating")

    def n(cond):
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")

    def rows(df: DataFrame, names) -> DataFrame:
        cells = [F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("failed")) for c in names]
        return df.select(F.explode(F.array(*cells)).alias("c")).select("c.check", "c.failed")

    per_row = rows(
        feed.select("user_id", "dest_id", "rating").agg(
            n(F.col("user_id").isNull()).alias("null_user"),
            n(F.col("dest_id").isNull()).alias("null_dest"),
            n(r.isNull()).alias("null_rating"),
            n(r.isNotNull() & ~is_finite(r)).alias("not_finite"),
            n(r.isNotNull() & is_finite(r) & ~in_range(r)).alias("out_of_range"),
            n(r.isNotNull() & is_finite(r) & in_range(r) & ~on_grid(r)).alias("off_grid"),
        ),
        CHECKS[:6],
    )

    def beyond_first(df: DataFrame, keys, check: str) -> DataFrame:
        # Rows past the first of each group: group sizes minus one, summed.
        counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        return rows(counted.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias(check)), [check])

    def unknown(key: str, known: DataFrame, check: str) -> DataFrame:
        per_id = feed.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
        missing = per_id.join(known.select(key), key, "left_anti")
        return rows(missing.agg(F.coalesce(F.sum("_c"), F.lit(0)).alias(check)), [check])

    with_ids = feed.filter(F.col("user_id").isNotNull() & F.col("dest_id").isNotNull())
    stacked = (
        per_row.unionByName(unknown("dest_id", destinations, "unknown_destination"))
        .unionByName(unknown("user_id", travelers, "unknown_traveler"))
        .unionByName(beyond_first(feed.select(*FEED_COLUMNS), FEED_COLUMNS, "exact_repeat"))
        .unionByName(beyond_first(with_ids.select("user_id", "dest_id"), ("user_id", "dest_id"), "rerated_pair"))
    )
    order = F.array(*[F.lit(c) for c in CHECKS])
    return stacked.orderBy(F.array_position(order, F.col("check"))).select("check", "failed")
