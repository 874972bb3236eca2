"""Vectors for travelers that a factor model has not seen, without refitting it.

With the destination vectors v fixed, a traveler's vector u minimises
sum (rating - u.v)^2 + reg_param n |u|^2 over their n ratings.  That needs only
the sums of v v^T and of rating v, which Spark adds up per traveler in any
order, and then one small linear system each.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlens.functions.ratings import tenths
from roamlens.operators.joins import broadcast_if_small

# Ship this module's code with the tasks that run it, so executors need
# only NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_in(valid: DataFrame, user_factors: DataFrame, item_factors: DataFrame, reg_param: float = 0.1) -> DataFrame:
    """user_id and features (array<double>) of travelers without a vector who rated destinations that have one.

    Repeated ratings count each time.  A traveler's vector depends only on their own
    ratings and the destination vectors.
    """
    sized = item_factors.select(F.max(F.size("features"))).first()[0]
    rank = max(sized or 0, 1)
    vectors = broadcast_if_small(item_factors.select("dest_id", F.transform("features", lambda x: x.cast("double")).alias("_v")))
    rows = valid.join(user_factors.select("user_id"), "user_id", "left_anti").join(vectors, "dest_id")
    entry = [F.col("_v")[i] for i in range(rank)]
    # Ratings add up as whole tenths, so that most sums are exact.
    sums = rows.groupBy("user_id").agg(
        F.count("*").alias("n"),
        F.array(*[F.sum(entry[i] * entry[j]) for i in range(rank) for j in range(i, rank)]).alias("squares"),
        F.array(*[F.sum(x * tenths("rating")) for x in entry]).alias("weighted"),
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        upper = np.triu_indices(rank)
        for batch in batches:
            if batch.empty:
                continue
            matrix = np.zeros((len(batch), rank, rank))
            matrix[:, upper[0], upper[1]] = matrix[:, upper[1], upper[0]] = np.stack(batch["squares"].to_numpy())
            matrix += reg_param * batch["n"].to_numpy()[:, None, None] * np.eye(rank)
            found = np.linalg.solve(matrix, np.stack(batch["weighted"].to_numpy())[..., None] / 10)[..., 0]
            yield pd.DataFrame({"user_id": batch["user_id"], "features": list(found)})

    return sums.mapInPandas(solve, "user_id long, features array<double>")
