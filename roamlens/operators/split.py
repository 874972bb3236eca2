"""Reproducible train / validation / test splits.

A rating's split is decided by a seeded draw on its traveler and
destination ids alone, so every row of a pair lands in the same split,
and the result is the same for any row order or partitioning (unlike
``randomSplit``).  Factor-model training also needs deterministic input,
which this gives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlens.functions.draws import draw_unit
from roamlens.functions.exact import ratio_half_up

DEFAULT_SEED = 42
TWO_WAY = (("train", 0.8), ("test", 0.2))
THREE_WAY = (("train", 0.6), ("validation", 0.2), ("test", 0.2))


def split_label(
    splits: Sequence[tuple[str, float]] = TWO_WAY,
    seed: int = DEFAULT_SEED,
    user_col: str = "user_id",
    item_col: str = "dest_id",
) -> Column:
    """The split name of each row from cumulative weights over one draw."""
    x = draw_unit(seed, F.col(user_col), F.col(item_col))
    total = float(sum(w for _, w in splits))
    expr = None
    bound = 0.0
    for name, weight in splits[:-1]:
        bound += weight
        cut = round(bound / total, 12)
        expr = F.when(x < F.lit(cut), name) if expr is None else expr.when(x < F.lit(cut), name)
    last = splits[-1][0]
    return F.lit(last) if expr is None else expr.otherwise(last)


def split_ratings(
    ratings: DataFrame,
    splits: Sequence[tuple[str, float]] = TWO_WAY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Ratings with a ``split`` column."""
    return ratings.withColumn("split", split_label(splits, seed))


def train_test(ratings: DataFrame, train_weight: float = 0.8, seed: int = DEFAULT_SEED, method: str = "hash"):
    """The train and test parts of a two-way split.

    ``method="hash"`` (the default) draws on the pair's ids and is stable
    under any partitioning; ``method="random"`` uses ``randomSplit``, whose
    result depends on how the input is partitioned.
    """
    if method == "random":
        train, test = ratings.randomSplit([train_weight, 1.0 - train_weight], seed=seed)
        return train, test
    if method != "hash":
        raise ValueError(f"unknown split method: {method}")
    labelled = split_ratings(ratings, (("train", train_weight), ("test", 1.0 - train_weight)), seed)
    return (
        labelled.filter(F.col("split") == "train").drop("split"),
        labelled.filter(F.col("split") == "test").drop("split"),
    )


def train_validation_test(ratings: DataFrame, splits=THREE_WAY, seed: int = DEFAULT_SEED):
    """The three parts of a three-way split."""
    labelled = split_ratings(ratings, splits, seed)
    return tuple(labelled.filter(F.col("split") == name).drop("split") for name, _ in splits)


def split_summary(labelled: DataFrame, names: Sequence[str] = ("train", "test")) -> DataFrame:
    """Rows and exact share of each split (half up, 4 decimals), plus the total.

    One aggregate over the labelled rows; splits without rows still appear.
    """
    counts = labelled.agg(
        *[F.sum(F.when(F.col("split") == n, 1).otherwise(0)).cast("long").alias(n) for n in names],
        F.count(F.lit(1)).alias("total"),
    )
    rows = F.array(
        *[F.struct(F.lit(n).alias("split"), F.lit(i).alias("_i"), F.col(n).alias("num_rows")) for i, n in enumerate(names)],
        F.struct(F.lit("total").alias("split"), F.lit(len(names)).alias("_i"), F.col("total").alias("num_rows")),
    )
    return (
        counts.select(F.explode(rows).alias("r"), "total")
        .select(
            "r.split",
            F.coalesce(F.col("r.num_rows"), F.lit(0)).cast("long").alias("num_rows"),
            ratio_half_up(F.col("r.num_rows"), F.col("total"), 4).alias("share"),
            "r._i",
        )
        .orderBy("_i")
        .drop("_i")
    )
