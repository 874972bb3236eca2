"""Trained models: factor invariants, id checks, tuning choices and planted preferences."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from roamlens.operators import  tuning
from roamlens.sources.tables import Tables


def test_select_model_keeps_default_on_ties_and_nan(spark):
    rows = [
        (1, 0, 10, 0.1, 10, 1.2), (1, 1, 5, 0.1, 10, 1.2), (1, 2, 5, 0.1, 10, 1.3),
        (2, 0, 10, 0.1, 10, float("nan")), (2, 1, 5, 0.1, 10, 1.0),
        (3, 0, 10, 0.1, 10, 1.5), (3, 1, 5, 0.1, 10, None), (3, 2, 5, 0.1, 10, 1.1), (3, 3, 5, 0.1, 10, 1.1),
    ]
    df = spark.createDataFrame(rows, "run_id long, trial int, rank int, reg_param double, max_iter int, rmse double")
    got = {r["run_id"]: r["selected_trial"] for r in tuning.select_model(df).collect()}
    assert got == {1: 0, 2: 0, 3: 2}
    ranked = {(r["run_id"], r["trial"]): (r["improved"], r["is_best"]) for r in tuning.rank_trials(df).collect()}
    assert ranked[(3, 2)] == (True, True) and ranked[(3, 3)] == (False, False) and ranked[(3, 1)] == (False, False)


def test_split_methods(spark):
    from roamlens.operators import split

    df = spark.range(2000).select(F.col("id").alias("user_id"), (F.col("id") % 7).alias("dest_id"), F.lit(3.0).alias("rating"))
    a_train, a_test = split.train_test(df)
    b_train, _ = split.train_test(df.repartition(5))
    assert sorted(r[0] for r in a_train.select("user_id").collect()) == sorted(r[0] for r in b_train.select("user_id").collect())
    assert a_train.count() + a_test.count() == 2000
    r_train, r_test = split.train_test(df, method="random")
    assert r_train.count() + r_test.count() == 2000
