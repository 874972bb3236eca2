"""Bounded-memory summaries of the rating feed.

* Distinct raters per destination: a HyperLogLog++ sketch per
  destination (fixed size whatever the traffic), with an exact count
  for destinations whose estimate is small, where sketch error matters
  most in relative terms.
* Median rating per destination: a usable rating takes one of 41
  values, so a per-destination histogram of at most 41 counters gives
  the exact median without sorting the ratings.
* Heavy destinations: per-destination counts are combined on the map
  side in the same pass that totals the feed; only destinations above
  the share threshold are kept.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamlens.functions.ratings import from_tenths, tenths

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.015
# Estimates at or below this are replaced by exact counts.
EXACT_BELOW = 400


def approx_distinct_raters(ratings: DataFrame) -> DataFrame:
    """Per destination, the estimated number of distinct raters (exact when small)."""
    approx = ratings.groupBy("dest_id").agg(F.approx_count_distinct("user_id", DISTINCT_RSD).alias("_est"))
    small = approx.filter(F.col("_est") <= EXACT_BELOW).select("dest_id")
    exact = (
        ratings.select("dest_id", "user_id")
        .join(small, "dest_id", "left_semi")
        .distinct()
        .groupBy("dest_id")
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    return approx.join(exact, "dest_id", "left").select(
        "dest_id", F.greatest(F.coalesce("_exact", "_est"), F.lit(1)).cast("long").alias("approx_raters")
    )


def rating_median(ratings: DataFrame) -> DataFrame:
    """Per destination, the rating at rank ceil(n / 2) in ascending order."""
    hist = ratings.groupBy("dest_id", tenths("rating").alias("t")).agg(F.count(F.lit(1)).alias("c"))
    upto = Window.partitionBy("dest_id").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy("dest_id")
    ranked = hist.withColumn("_cum", F.sum("c").over(upto)).withColumn("_n", F.sum("c").over(total))
    target = F.ceil(F.col("_n") / 2)
    first_hit = Window.partitionBy("dest_id").orderBy("t")
    return (
        ranked.filter(F.col("_cum") >= target)
        .withColumn("_r", F.row_number().over(first_hit))
        .filter(F.col("_r") == 1)
        .select("dest_id", from_tenths("t").alias("approx_median"))
    )


def heavy_destinations(ratings: DataFrame, share: float = 0.01) -> DataFrame:
    """Destinations holding at least `share` of all ratings, with their counts.

    Returns ``dest_id, approx_count``.  One pass over the ratings: the
    per-destination counts (combined on the map side) are kept for the
    duration of the call, the grand total is one aggregate of them, and
    at most 1 / share destinations can qualify, so the answer is a small,
    bounded set of rows.
    """
    spark = ratings.sparkSession
    counts = ratings.groupBy("dest_id").agg(F.count(F.lit(1)).alias("approx_count"))
    counts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = counts.agg(F.sum("approx_count").alias("n")).first()["n"] or 0
        heavy = counts.filter(F.col("approx_count") >= F.lit(share * total)).collect()
    finally:
        counts.unpersist()
    return spark.createDataFrame([(r["dest_id"], r["approx_count"]) for r in heavy], "dest_id long, approx_count long")
