"""Destination scores that allow for strict and generous travelers.

Each rating is explained as the overall mean m plus a deviation a of its
traveler and a deviation b of its destination.  The deviations minimise
sum (rating - m - a - b)^2 + reg_param (sum n a^2 + sum n b^2), n being the
number of ratings behind each.

With the travelers' deviations given, the best b of a destination is the mean
of its rests (rating - m - a), divided by 1 + reg_param, and likewise the other
way round.  Doing both in turn brings every deviation closer to the solution by
q = 1 / (1 + reg_param)^2 at least.  Hence the distance to the solution is at most
the last change / (1 - q), which decides when to stop.  Chebyshev's weights on
the last two states take far fewer turns than plain repetition.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlens.functions.ratings import tenths
from roamlens.operators.joins import broadcast_if_small
from roamlens.sources.workspace import stored


def kept_by_traveler(pairs: DataFrame) -> DataFrame:
    """The rows, persisted by traveler and in order, so that sums and joins by traveler shuffle nothing."""
    partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.repartition(partitions, "user_id").sortWithinPartitions("user_id").persist(StorageLevel.MEMORY_AND_DISK)


def fair_scores(valid: DataFrame, reg_param: float = 0.1, tolerance: float = 1e-5) -> tuple[DataFrame, DataFrame]:
    """Scores per destination, and each traveler's deviation (user_id, num_ratings, deviation).

    Destinations have num_ratings, avg_rating (their plain mean) and
    fair_rating, which is m + b to within `tolerance` and not clipped to the
    scale.  Repeated ratings count each time.  Ratings are first summed per
    traveler and destination, and each turn shuffles only sums per destination.
    """
    if reg_param <= 0:
        raise ValueError("reg_param must be positive: without it the deviations are not unique")
    pairs = stored(
        valid.groupBy("user_id", "dest_id").agg(F.count("*").alias("n"), F.sum(tenths("rating")).alias("t")), "rated-pairs"
    )
    count, total = pairs.agg(F.sum("n"), F.sum("t")).first()
    mean = total / (10 * count) if count else 0.0

    kept = kept_by_traveler(pairs)

    def best(key: str, other: str, known: DataFrame, pairs: DataFrame = kept) -> DataFrame:
        """Deviations of one side, given those of the other."""
        rest = F.col("t") / 10 - F.col("n") * (F.col("deviation") + mean)
        sums = pairs.join(known.select(other, "deviation"), other).groupBy(key)
        return sums.agg(F.sum("n").alias("num_ratings"), (F.sum(rest) / F.sum("n") / (1 + reg_param)).alias("deviation"))

    q = 1 / (1 + reg_param) ** 2
    step, spread = 2 / (2 - q), q / (2 - q)
    scores = pairs.groupBy("dest_id").agg((F.sum("t") / (10 * F.sum("n"))).alias("avg_rating"))
    state = stored(scores.select("dest_id", "avg_rating", F.lit(0.0).alias("deviation"), F.lit(0.0).alias("before")), "deviations")
    weight = 1.0
    while True:
        travelers = best("user_id", "dest_id", broadcast_if_small(state.select("dest_id", "deviation")))
        found = best("dest_id", "user_id", travelers).withColumnRenamed("deviation", "found")
        change = F.col("found") - F.col("deviation")
        ahead = weight * (step * change + F.col("deviation") - F.col("before")) + F.col("before")
        turn = stored(state.join(found, "dest_id").withColumn("ahead", ahead), "deviations")
        if (turn.agg(F.max(F.abs(change))).first()[0] or 0.0) <= tolerance * (1 - q):
            break
        state = turn.select("dest_id", "avg_rating", F.col("ahead").alias("deviation"), F.col("deviation").alias("before"))
        weight = 1 / (1 - spread**2 / 2) if weight == 1.0 else 1 / (1 - spread**2 * weight / 4)
    kept.unpersist()
    fair = turn.select("dest_id", "num_ratings", "avg_rating", (F.col("found") + mean).alias("fair_rating"))
    final = turn.select("dest_id", F.col("found").alias("deviation"))
    return fair, best("user_id", "dest_id", broadcast_if_small(final), pairs)
