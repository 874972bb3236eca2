"""Profiles of the ratings: counts, sparsity, distributions and top lists.

All operators take usable ratings (``user_id, dest_id, rating`` and,
where needed, ``rated_at``) and return DataFrames.  Aggregations run
before any join with the catalogue, so the join sees one row per
destination however skewed the ratings are; means are exact over whole
tenths and rounded half up.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamlens.functions.exact import mean_of_tenths, ratio_half_up
from roamlens.functions.ratings import from_tenths, tenths
from roamlens.operators.joins import broadcast_if_small


def dataset_counts(ratings: DataFrame) -> DataFrame:
    """Rating rows, distinct travelers and distinct rated destinations, in one aggregate."""
    return ratings.agg(
        F.count(F.lit(1)).alias("num_ratings"),
        F.count_distinct("user_id").alias("num_travelers"),
        F.count_distinct("dest_id").alias("num_destinations"),
    )


def with_sparsity(counts: DataFrame) -> DataFrame:
    """Adds sparsity_pct = 100 (1 - n / (u m)), exact, half up to 1 decimal."""
    cells = F.col("num_travelers").cast("decimal(38,0)") * F.col("num_destinations").cast("decimal(38,0)")
    empty = cells - F.col("num_ratings").cast("decimal(38,0)")
    pct = ratio_half_up(empty * F.lit(100), cells, 1)
    return counts.withColumn("sparsity_pct", F.when(F.col("num_ratings") > 0, pct))


def matrix_sparsity(ratings: DataFrame) -> DataFrame:
    """Share of the traveler-by-destination matrix without a rating, in percent."""
    return with_sparsity(dataset_counts(ratings)).select("sparsity_pct")


def rating_distribution(ratings: DataFrame, limit: int | None = None) -> DataFrame:
    """Rows per rating value, lowest value first; the lowest `limit` values if given."""
    dist = (
        ratings.groupBy(tenths("rating").alias("_t"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(from_tenths("_t").alias("rating"), "count")
        .orderBy("rating")
    )
    return dist.limit(limit) if limit is not None else dist


def destination_totals(ratings: DataFrame, key: str = "dest_id") -> DataFrame:
    """Per key: rating count and the exact sum of ratings in tenths."""
    return ratings.groupBy(key).agg(
        F.count(F.lit(1)).alias("num_ratings"),
        F.sum(tenths("rating")).alias("tenths_sum"),
    )


def destination_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per rated destination: num_ratings and the mean rounded half up to 2 decimals."""
    return destination_totals(ratings).select(
        "dest_id", "num_ratings", mean_of_tenths("tenths_sum", "num_ratings").alias("avg_rating")
    )


def filter_min_support(stats: DataFrame, min_ratings: int = 5) -> DataFrame:
    """Keep groups with at least `min_ratings` ratings (inclusive)."""
    return stats.filter(F.col("num_ratings") >= F.lit(min_ratings))


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    # Global top-k: the limit plans as TakeOrderedAndProject, so only k
    # rows per partition travel; the rank window then sees k rows.
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def most_rated_destinations(ratings: DataFrame, destinations: DataFrame, k: int = 10) -> DataFrame:
    """The k catalogue destinations with most ratings; ties by smaller id."""
    counts = ratings.groupBy("dest_id").agg(F.count(F.lit(1)).alias("num_ratings"))
    named = counts.join(destinations.select("dest_id", "name"), "dest_id")
    order = [F.col("num_ratings").desc(), F.col("dest_id").asc()]
    return _ranked(named, order, k).select("rank", "dest_id", "name", "num_ratings")


def highest_rated_destinations(
    ratings: DataFrame, destinations: DataFrame, k: int = 10, min_ratings: int = 5
) -> DataFrame:
    """The k catalogue destinations with the best rounded mean among those with enough ratings."""
    stats = filter_min_support(destination_rating_stats(ratings), min_ratings)
    named = stats.join(destinations.select("dest_id", "name"), "dest_id")
    order = [F.col("avg_rating").desc(), F.col("dest_id").asc()]
    return _ranked(named, order, k).select("rank", "dest_id", "name", "avg_rating", "num_ratings")


def preview(ratings: DataFrame, n: int = 10, order: Iterable[str] = ("user_id", "dest_id", "rating")) -> DataFrame:
    """The first n rows in a fixed order, numbered from 1 as ``position``."""
    order = list(order)
    top = ratings.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order))).select(
        "position", *[c for c in ratings.columns]
    )


def traveler_activity_stats(ratings: DataFrame) -> DataFrame:
    """Per traveler: counts, mean, extremes and the span of rating times."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("num_ratings"),
        F.count_distinct("dest_id").alias("num_destinations"),
        mean_of_tenths(F.sum(tenths("rating")), F.count(F.lit(1))).alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def known_travelers(ratings: DataFrame, user_ids: Iterable[int]) -> DataFrame:
    """The distinct requested travelers that have ratings; the filter reaches the scan."""
    ids = sorted({int(u) for u in user_ids})
    return ratings.filter(F.col("user_id").isin(ids)).select("user_id").distinct()


def attach_destination_names(ratings: DataFrame, destinations: DataFrame) -> DataFrame:
    """Ratings with catalogue names; ratings of unknown destinations drop out."""
    names = broadcast_if_small(destinations.select("dest_id", "name"))
    return ratings.join(names, "dest_id").select("user_id", "dest_id", "rating", "name")


def number_within(df: DataFrame, partition_cols: list, order: list, name: str = "position") -> DataFrame:
    """Number rows 1..n within each partition in the given order.

    Rows equal in every column are interchangeable, so they are first
    collapsed to one row with a count (combined on the map side); the
    window then orders distinct rows only, and each is expanded back to
    its consecutive positions.  A group with many repeated rows stays
    small in the window.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*partition_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(w), F.lit(0))
    return (
        counted.withColumn("_before", before)
        .withColumn(name, F.explode(F.sequence(F.col("_before") + 1, F.col("_before") + F.col("_n"))))
        .withColumn(name, F.col(name).cast("int"))
        .drop("_n", "_before")
    )


def traveler_history(ratings: DataFrame, destinations: DataFrame, user_ids: Iterable[int]) -> DataFrame:
    """Every rating of the requested travelers with names, best first, numbered per traveler."""
    ids = sorted({int(u) for u in user_ids})
    mine = ratings.filter(F.col("user_id").isin(ids)).select("user_id", "dest_id", "rating")
    named = attach_destination_names(mine, destinations)
    numbered = number_within(named, ["user_id"], [F.col("rating").desc(), F.col("dest_id").asc()])
    return numbered.select("user_id", "position", "dest_id", "name", "rating")
