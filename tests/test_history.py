"""Restored states of the current ratings, features without later knowledge, and fair scores."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roamlens.operators.fair_scores import fair_scores
from roamlens.operators.history import rating_versions, ratings_as_of, training_features
from roamlens.plans.merges import latest_per_pair

FEED = "user_id long, dest_id long, rating double, rated_at timestamp, received_at timestamp, source string"
START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def feed_rows(seed, rows, users, dests):
    """Ratings at few distinct times, so that many coincide; some without a rating time or unusable."""
    draw = random.Random(seed)

    def at():
        return START + dt.timedelta(minutes=20 * draw.randint(0, 40))

    return [
        (draw.randint(1, users), draw.choice([7, draw.randint(1, dests)]), draw.choice([1.0, 2.5, 4.0, 9.0]),
         draw.choice([at(), at(), None]), at(), draw.choice(["web", "app", None]))
        for _ in range(rows)
    ]


def test_every_past_state_is_restored(spark):
    feed = spark.createDataFrame(feed_rows(1, 300, 4, 9), FEED)
    versions = rating_versions(feed).persist()
    for minutes in (0, 20, 333, 400, 900):
        when = START + dt.timedelta(minutes=minutes)
        known = latest_per_pair(feed.where((F.col("received_at") <= when) & (F.col("rating") < 5)))
        want = known.select("user_id", "dest_id", "rating", "rated_at")
        got = ratings_as_of(versions, when)
        assert got.count() == want.count()
        assert got.exceptAll(want).isEmpty()
    changes = versions.groupBy("user_id", "dest_id").agg(F.sum(F.col("valid_to").isNull().cast("int")).alias("open"))
    assert changes.where("open <> 1").isEmpty()
    versions.unpersist()
    with pytest.raises(ValueError):
        ratings_as_of(versions, dt.datetime(2025, 3, 1))


def test_features_know_only_what_came_before(spark):
    rows = feed_rows(2, 250, 5, 6)
    rows += rows[:20]
    labels = {1: {"sea"}, 2: {"sea", "art", "food"}, 3: {"art", "food"}, 7: {"food", "sea"}, 5: {"snow"}}
    categories = [(d, f" {x.upper()} ") for d, own in labels.items() for x in own] + [(1, "sea"), (4, None)]
    found = training_features(spark.createDataFrame(rows, FEED), spark.createDataFrame(categories, "dest_id long, category string"))
    usable = [r for r in set(rows) if r[2] <= 5 and r[3] is not None]
    want = []
    for user, dest, rating, rated_at, _, _ in usable:
        known = [r for r in usable if max(r[3], r[4]) < rated_at]
        own = [r for r in known if r[0] == user]
        same = [r for r in known if r[1] == dest]
        taste = [r for r in own if labels.get(r[1], set()) & labels.get(dest, set())]
        row = [user, dest, rating, rated_at.timestamp()]
        for part in (own, same, taste):
            row += [len(part), round(sum(r[2] for r in part) / len(part), 9) if part else -1]
        want.append(tuple(row))
    got = [
        (r.user_id, r.dest_id, r.rating, r.micros / 1e6, *[-1 if x is None else round(x, 9) for x in r[5:]])
        for r in found.select(*found.columns[:4], F.unix_micros("rated_at").alias("micros"), *found.columns[4:]).collect()
    ]
    assert sorted(got) == sorted(want)


def test_ratings_are_not_shuffled_per_category_combination(spark, capsys):
    feed = spark.createDataFrame(feed_rows(3, 50, 5, 6), FEED)
    features = training_features(feed, spark.createDataFrame([(1, "sea"), (1, "art")], "dest_id long, category string"))
    capsys.readouterr()
    features.explain()
    moved = [line for line in capsys.readouterr().out.split("\n") if "Exchange hashpartitioning" in line]
    assert moved and not any("labels" in line for line in moved)


def test_history_of_an_empty_feed(spark):
    feed = spark.createDataFrame([], FEED)
    assert rating_versions(feed).isEmpty()
    assert training_features(feed, spark.createDataFrame([], "dest_id long, category string")).isEmpty()
    assert fair_scores(feed)[0].isEmpty()


def test_fair_scores_solve_the_least_squares_problem(spark):
    draw = random.Random(5)
    # Generous travelers rate mostly low ids; the last pair is connected with nothing else.
    rows = [(u, draw.randint(0, 9) if u % 2 else draw.randint(5, 19), (35 + 15 * (u % 2) - draw.randint(0, 20)) / 10)
            for u in range(40) for _ in range(1 + u % 7)]
    rows += [(99, 99, 1.0)] + [(3, 4, 5.0)] * 50
    users, dests = sorted({u for u, _, _ in rows}), sorted({d for _, d, _ in rows})
    left = np.zeros((len(rows), len(users) + len(dests)))
    for i, (u, d, _) in enumerate(rows):
        left[i, users.index(u)] = left[i, len(users) + dests.index(d)] = 1
    ratings = np.array([x for _, _, x in rows])
    penalty = np.diag(np.sqrt(0.1 * left.sum(axis=0)))
    right = np.r_[ratings - ratings.mean(), np.zeros(len(penalty))]
    best = np.linalg.lstsq(np.vstack([left, penalty]), right, rcond=None)[0]
    scores, travelers = fair_scores(spark.createDataFrame(rows, "user_id long, dest_id long, rating double"))
    scores = {r.dest_id: r for r in scores.collect()}
    np.testing.assert_allclose([scores[d].fair_rating for d in dests], ratings.mean() + best[len(users):], atol=1e-5)
    assert scores[4].num_ratings == sum(d == 4 for _, d, _ in rows)
    assert scores[99].avg_rating == 1.0
    found = {r.user_id: r.deviation for r in travelers.collect()}
    np.testing.assert_allclose([found[u] for u in users], best[:len(users)], atol=1e-5)


def test_sums_and_joins_by_traveler_do_not_shuffle_the_kept_pairs(spark, capsys):
    from roamlens.operators.fair_scores import kept_by_traveler

    pairs = spark.createDataFrame([(u, d, 1) for u in range(20) for d in range(5)], "user_id long, dest_id long, n long")
    kept = kept_by_traveler(pairs)
    sums = kept.groupBy("user_id").agg({"n": "sum"}).hint("merge")
    joined = kept.join(sums, "user_id")
    assert joined.count() == 100
    capsys.readouterr()
    joined.explain()
    above = [line for line in capsys.readouterr().out.split("\n") if "Exchange" in line]
    assert all("REPARTITION_BY_NUM" in line for line in above)  # only the one that was made when they were kept
    kept.unpersist()
