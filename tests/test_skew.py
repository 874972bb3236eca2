"""Jobs stay exact when one destination and one traveler each hold a third of all rows."""

import os

import numpy as np
import pandas as pd
import pytest

from conftest import data_dir
from oracle_compare import compare
from roamlens.plans import queries
from roamlens.plans.oracles import ORACLE_SQL

OTHER_TABLES = (
    "destinations", "destination_categories", "travelers", "traveler_factors", "destination_factors",
    "upload_lines", "tuning_runs", "param_grid",
)


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    base = str(tmp_path_factory.mktemp("skewed"))
    for t in OTHER_TABLES:
        os.symlink(os.path.join(data_dir("sf0.001"), f"{t}.parquet"), os.path.join(base, f"{t}.parquet"))
    n = 9000
    i = np.arange(n)
    user = np.where(i % 3 == 0, 1, i % 211 + 2)
    dest = np.where(i % 3 == 1, 7, i % 34 + 1)
    rating = ((i * 7) % 41 + 10) / 10.0
    t0 = pd.Timestamp("2025-01-01", tz="UTC")
    rated = t0 + pd.to_timedelta(i * 37, unit="min")
    received = rated + pd.to_timedelta((i % 5) * 600, unit="min")
    df = pd.DataFrame({
        "user_id": pd.array(user, dtype="Int64"), "dest_id": pd.array(dest, dtype="Int64"), "rating": rating,
        "rated_at": rated, "received_at": received, "source": np.where(i % 2 == 0, "web", " App "),
    })
    # Ratings made up for the test; irregular rows: nulls, NaN, off-grid and out-of-range
    # scores, and exact repeats of hot-key rows.
    odd = df.iloc[:12].copy()
    odd.loc[odd.index[0], "user_id"] = pd.NA
    odd.loc[odd.index[1], "dest_id"] = pd.NA
    odd.loc[odd.index[2], "rating"] = np.nan
    odd.loc[odd.index[3], "rating"] = 3.47
    odd.loc[odd.index[4], "rating"] = 7.0
    repeats = df[df["dest_id"] == 7].iloc[:300]
    pd.concat([df, odd, repeats]).to_parquet(
        os.path.join(base, "ratings.parquet"), index=False, coerce_timestamps="us", allow_truncated_timestamps=True
    )
    return base


@pytest.mark.parametrize("name", [
    "dataset_counts", "destination_rating_stats", "most_rated_destinations", "attach_destination_names",
    "traveler_history", "personalized_plan", "popular_unseen_recommendations", "recommend_unseen",
    "validate_ratings", "upsert_ratings",
     "approx_rating_median", "approx_top_destinations",
])
def test_skewed_keys(spark, skewed_dir, name):
    assert compare(getattr(queries, name)(spark, skewed_dir), skewed_dir, ORACLE_SQL[name]) == []
