"""Reading a log of tuning runs: improvements, winners and model choice.

A run has trial 0 (the default configuration) and trials 1..n of the
grid, each with a holdout RMSE that may be NaN (failed fit) or null
(interrupted run).  Windows are partitioned by run, and a run holds a
handful of trials, so every window group is tiny.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamlens.functions.grading import rmse_grade


def _finite(col: str = "rmse"):
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def rank_trials(trials: DataFrame, run_col: str = "run_id") -> DataFrame:
    """Grid trials (trial >= 1) with ``improved`` and ``is_best`` flags.

    improved: finite and strictly below every finite RMSE of earlier
    trials of the run.  is_best: the lowest finite RMSE of the run, the
    earliest trial on ties.
    """
    grid = trials.filter(F.col("trial") >= 1).withColumn("_fin", _finite())
    finite_rmse = F.when(F.col("_fin"), F.col("rmse"))
    earlier = Window.partitionBy(run_col).orderBy("trial").rowsBetween(Window.unboundedPreceding, -1)
    best_before = F.min(finite_rmse).over(earlier)
    improved = F.col("_fin") & (best_before.isNull() | (F.col("rmse") < best_before))
    order = Window.partitionBy(run_col).orderBy(F.col("_fin").desc(), F.col("rmse").asc(), F.col("trial").asc())
    is_best = F.col("_fin") & (F.row_number().over(order) == 1)
    return grid.select(
        run_col, "trial", "rmse",
        F.coalesce(improved, F.lit(False)).alias("improved"),
        F.coalesce(is_best, F.lit(False)).alias("is_best"),
    )


def select_model(trials: DataFrame, run_col: str = "run_id") -> DataFrame:
    """Per run: the best grid trial if its RMSE is strictly below the default's, else trial 0."""
    best = rank_trials(trials, run_col).filter("is_best").select(run_col, F.col("trial").alias("_cand"),
                                                                  F.col("rmse").alias("_cand_rmse"))
    default = trials.filter(F.col("trial") == 0).select(run_col, F.col("rmse").alias("_def_rmse"))
    chosen = default.join(best, run_col, "left").select(
        run_col,
        F.when(
            _finite("_def_rmse") & _finite("_cand_rmse") & (F.col("_cand_rmse") < F.col("_def_rmse")),
            F.col("_cand"),
        )
        .otherwise(F.lit(0))
        .cast("int")
        .alias("selected_trial"),
    )
    picked = trials.select(run_col, F.col("trial").alias("selected_trial"), "rank", "reg_param", "max_iter", "rmse")
    return chosen.join(picked, [run_col, "selected_trial"]).select(
        run_col, "selected_trial", "rank", "reg_param", "max_iter", "rmse"
    )


def grade_trials(trials: DataFrame, run_col: str = "run_id") -> DataFrame:
    """Every logged trial with its RMSE grade."""
    return trials.select(run_col, "trial", "rmse", rmse_grade("rmse").alias("grade"))
