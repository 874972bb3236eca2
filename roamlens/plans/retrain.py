"""Refitting the factor model on the rating feed, and promoting it if it predicts the newest ratings better."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlens.operators import als, factors
from roamlens.operators.quality import valid_ratings
from roamlens.sources.model_store import ModelStore
from roamlens.sources.workspace import stored

PUBLISHED, RETRAINED = "published", "retrained"
# Ranges of values that are counted in one pass of the search for a quantile.
RANGES = 4096


def smallest_covering(values: DataFrame, column: str, numerator: int, denominator: int) -> int | None:
    """The smallest value of a long column that at least numerator / denominator of its values don't exceed.

    Exact, and without a sort: each pass counts the values in up to RANGES
    ranges and goes on inside the one that holds the answer.
    """
    total, low, high = values.agg(F.count(column), F.min(column), F.max(column)).first()
    if not total:
        return None
    wanted = -(-total * numerator // denominator)
    while low < high:
        width = -(-(high - low + 1) // RANGES)
        inside = values.where(F.col(column).between(low, high))
        counts = inside.groupBy(F.expr(f"({column} - {low}L) div {width}L").alias("at")).count().orderBy("at").collect()
        for at, count in counts:
            if count >= wanted:
                low, high = low + at * width, min(high, low + (at + 1) * width - 1)
                break
            wanted -= count
    return low


def retrain_and_promote(
    spark: SparkSession, feed: DataFrame, store: ModelStore, seed: int = 42, blocks: int | None = None
) -> DataFrame:
    """Fit on the oldest 80 % of ratings by time, and serve the new model only if its error on the rest is lower.

    Both models are judged on the same rows: later ones whose traveler and
    destination were trained and are in the served model.  The new vectors are
    saved as version `retrained` in any case.  Returns one row: cutoff,
    num_train, num_holdout, num_scored, published_rmse, retrained_rmse, promoted.
    """
    timed = valid_ratings(feed, ("user_id", "dest_id", "rating", "rated_at")).where("rated_at is not null")
    timed = stored(timed.withColumn("at", F.unix_micros("rated_at")).drop("rated_at"), "timed")
    cutoff = smallest_covering(timed, "at", 4, 5)
    num_train = num_holdout = num_scored = 0
    published_rmse = retrained_rmse = None
    if cutoff is not None:
        train, holdout = timed.where(F.col("at") <= cutoff).drop("at"), timed.where(F.col("at") > cutoff).drop("at")
        num_train, num_holdout = train.count(), holdout.count()
        store.save(RETRAINED, *als.factor_tables(als.train_als(train, seed=seed, blocks=blocks, **als.DEFAULT_CONFIG)))
        present, new = store.load(store.served()), store.load(RETRAINED)
        # Both predictions are made while the rows lie by traveler; rows that one model can't score drop out.
        rows = factors.predict(holdout, *new).withColumnRenamed("prediction", "retrained")
        rows = stored(factors.predict(rows, *present).select("rating", "prediction", "retrained"), "scored")
        published_rmse, num_scored = factors.rmse(rows).first()
        retrained_rmse, _ = factors.rmse(rows, prediction="retrained").first()
    promoted = retrained_rmse is not None and retrained_rmse < published_rmse
    if promoted:
        store.serve(RETRAINED)
    row = (cutoff, num_train, num_holdout, num_scored, published_rmse, retrained_rmse, promoted)
    schema = "at long, num_train long, num_holdout long, num_scored long, published_rmse double, retrained_rmse double, promoted boolean"
    return spark.createDataFrame([row], schema).select(F.timestamp_micros("at").alias("cutoff"), *[x.split()[0] for x in schema.split(", ")[1:]])
