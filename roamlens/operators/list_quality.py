"""Measures of recommendation lists against what travelers went on to like."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlens.operators.recommend import first_unseen, liked_destinations, popularity_positions, rated_pairs
from roamlens.operators.topk import top_k_pairs
from roamlens.sources.workspace import stored


def _gain(ranks: Column) -> Column:
    """Sum of 1 / log2(rank + 1) over an array of ranks, in rank order."""
    return F.aggregate(F.array_sort(ranks), F.lit(0.0), lambda total, rank: total + 1 / F.log2(rank + 1))


def list_quality(lists: DataFrame, liked: DataFrame, k: int) -> DataFrame:
    """Means over the travelers of `liked` (user_id, dest_id): hit rate, precision, recall and NDCG of lists of k.

    A traveler without a list counts as one whose list has no hit.  Without travelers the means are null.
    """
    found = liked.join(lists.select("user_id", "dest_id", "rank"), ["user_id", "dest_id"], "left")
    each = found.groupBy("user_id").agg(F.count("*").alias("m"), F.count("rank").alias("h"), F.collect_list("rank").alias("ranks"))
    best = _gain(F.sequence(F.lit(1), F.least(F.col("m"), F.lit(k)).cast("int")))
    return each.agg(
        F.count("*").alias("num_travelers"),
        F.avg((F.col("h") > 0).cast("double")).alias("hit_rate"),
        F.avg(F.col("h") / k).alias("precision_at_k"),
        F.avg(F.col("h") / F.col("m")).alias("recall_at_k"),
        F.avg(_gain(F.col("ranks")) / best).alias("ndcg_at_k"),
    )


def compare_recommenders(
    train: DataFrame, test: DataFrame, user_factors: DataFrame, item_factors: DataFrame, k: int = 5
) -> DataFrame:
    """One row for the factor model and one for popularity, judged on the same travelers.

    Judged are travelers with a vector who like (4.0 or more) a destination
    with a vector in the test rows.  Lists leave out what a traveler has in the
    training rows; popularity is the number of training rows.
    """
    liked = liked_destinations(test, item_factors).join(user_factors.select("user_id"), "user_id", "left_semi")
    liked = stored(liked, "liked")
    judged = liked.select("user_id").distinct()
    items = item_factors.select("dest_id")
    seen = rated_pairs(train).join(judged, "user_id", "left_semi")
    model = top_k_pairs(user_factors.join(judged, "user_id", "left_semi"), item_factors, k, exclude=seen)
    counts = train.groupBy("dest_id").agg(F.count("*").alias("num_ratings"))
    popularity = items.join(counts, "dest_id", "left").fillna(0, ["num_ratings"])
    popular = first_unseen(judged, seen, popularity_positions(popularity), k)
    measured = [
        list_quality(lists, liked, k).select(F.lit(name).alias("recommender"), "*")
        for name, lists in (("model", model), ("popular", popular))
    ]
    return measured[0].unionByName(measured[1])
