"""Common likes, derived travelers, model versions and deletion requests."""

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from roamlens.operators.co_likes import also_liked
from roamlens.operators.fold_in import fold_in
from roamlens.plans import erasure, retrain
from roamlens.sources.model_store import ModelStore
from roamlens.sources.versioned import VersionedTable

RATED = "user_id long, dest_id long, rating double"


@pytest.mark.parametrize("part_likes", [500, 4])
def test_also_liked_with_a_traveler_who_likes_everything(spark, part_likes):
    draw = random.Random(8)
    likes = {(u, d) for u in range(60) for d in draw.sample(range(30), draw.randint(1, 6))} | {(99, d) for d in range(30)}
    likers, both = Counter(d for _, d in likes), Counter()
    own = defaultdict(list)
    for u, d in likes:
        own[u].append(d)
    for ids in own.values():
        both.update(itertools.permutations(ids, 2))
    want = []
    for d in range(30):
        lifts = [(Fraction(n * len(own), likers[d] * likers[y]), n, -y) for (x, y), n in both.items() if x == d and n >= 3]
        for rank, (lift, n, other) in enumerate(sorted((x for x in lifts if x[0] > 1), reverse=True)[:4], 1):
            want.append((d, rank, -other, f"n{-other}", n, pytest.approx(float(lift))))
    names = spark.createDataFrame([(d, f"n{d}") for d in range(30)], "dest_id long, name string")
    frame = spark.createDataFrame(sorted(likes), "user_id long, dest_id long")
    found = also_liked(frame, names, k=4, min_both=3, part_likes=part_likes).collect()
    assert sorted(map(tuple, found)) == want


def test_derived_vectors_solve_the_least_squares_problem(spark):
    draw = random.Random(2)
    items = {d: [draw.randint(0, 47) / 32 for _ in range(4)] for d in range(20)}
    rows = [(u, d, draw.randint(10, 50) / 10) for u in range(30) for d in draw.choices(range(25), k=u + 1)]
    features = "features array<float>"
    found = fold_in(
        spark.createDataFrame(rows, RATED), spark.createDataFrame([(3, [1.0] * 4)], f"user_id long, {features}"),
        spark.createDataFrame(list(items.items()), f"dest_id long, {features}"),
    ).collect()
    assert {r.user_id for r in found} == {u for u, d, _ in rows if d in items} - {3}
    for r in found:
        own = [(items[d], rating) for u, d, rating in rows if u == r.user_id and d in items]
        # The penalty as further rows of an ordinary least-squares problem.
        left = np.vstack([[v for v, _ in own], np.sqrt(0.1 * len(own)) * np.eye(4)])
        right = np.r_[[x for _, x in own], np.zeros(4)]
        np.testing.assert_allclose(r.features, np.linalg.lstsq(left, right, rcond=None)[0], atol=1e-9)


def test_smallest_covering_value(spark, monkeypatch):
    monkeypatch.setattr(retrain, "RANGES", 5)
    draw = random.Random(1)
    for values in ([7], [3, 3, 3], [-(10**15), 0, 10**15], [draw.randint(-500, 500) for _ in range(333)]):
        frame = spark.createDataFrame([(x,) for x in values], "at long")
        want = next(x for x in sorted(values) if sum(y <= x for y in values) * 5 >= 4 * len(values))
        assert retrain.smallest_covering(frame, "at", 4, 5) == want
    assert retrain.smallest_covering(spark.createDataFrame([], "at long"), "at", 4, 5) is None


def test_a_better_model_is_served_and_a_worse_one_is_not(spark, scratch):
    draw = random.Random(6)
    users = {u: [draw.choice([0.5, 1.0, 1.5]), 1.0] for u in range(40)}
    items = {d: [draw.choice([1.0, 2.0]), draw.choice([0.5, 1.0, 2.0])] for d in range(15)}
    feed = [(u, d, float(np.dot(users[u], items[d])), 1_700_000_000 + draw.randint(0, 10**6)) for u in users for d in items]
    frame = spark.createDataFrame(feed, f"{RATED}, at long").selectExpr("user_id", "dest_id", "rating", "timestamp_seconds(at) as rated_at")
    flat = {u: [0.0, 0.0] for u in users}
    for name, vectors, better in (("exact", users, False), ("flat", flat, True)):
        store = ModelStore(spark, f"{scratch}/{name}")
        features = "features array<float>"
        store.save("published", spark.createDataFrame(list(vectors.items()), f"user_id long, {features}"),
                   spark.createDataFrame(list(items.items()), f"dest_id long, {features}"))
        store.serve("published")
        row = retrain.retrain_and_promote(spark, frame, store).first()
        assert row.promoted is better
        assert store.served() == ("retrained" if better else "published")
        assert row.num_train + row.num_holdout == len(feed)
        assert store.load("retrained")[0].count() == len(users)
        if better:
            assert store.rollback() == store.served() == "published"
            assert store.load("published")[0].count() == len(users)


def test_a_stopped_deletion_goes_on_where_it_was(spark, scratch):
    # Upload lines made up for the test.
    lines = ['10,3,4', '"0010";5;1', "﻿u10 ,1,2", "110,10,3", "x,10,1", "", "10", "1 0,2,2", None]
    data = {
        "ratings": spark.createDataFrame([(1, 2, 3.0), (10, 2, 3.0), (10, 2, 3.0), (None, 2, 1.0)], RATED),
        "upload_lines": spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_name string, line_no int, line string"),
    }

    def tables(root):
        found = {name: VersionedTable(spark, f"{scratch}/{root}/{name}") for name in data}
        for name, table in found.items():
            table.commit(data[name])
        return found

    whole = tables("whole")
    report = [tuple(r) for r in erasure.erase_travelers(spark, whole, [10, 555], "a").collect()]
    assert report == [("ratings", 2, 2), ("upload_lines", 4, 5)]
    assert [r.line for r in whole["upload_lines"].read().orderBy("line_no").collect()] == ["110,10,3", "x,10,1", "", "1 0,2,2", None]

    stopped = tables("stopped")
    erasure.erase_travelers(spark, {"ratings": stopped["ratings"]}, [10, 555], "a")
    assert [tuple(r) for r in erasure.erase_travelers(spark, stopped, [10, 555], "a").collect()] == report
    again = erasure.erase_travelers(spark, stopped, [10, 555], "b").collect()
    assert [tuple(r) for r in again] == [("ratings", 0, 2), ("upload_lines", 0, 5)]


def test_only_ratings_of_new_travelers_are_excluded_from_their_lists(spark, monkeypatch):
    from conftest import data_dir
    from roamlens.plans import queries

    excluded = []

    def noted(*args, exclude, **options):
        excluded.append(exclude)
        return top_k_pairs(*args, exclude=exclude, **options)

    top_k_pairs = queries.top_k_pairs
    monkeypatch.setattr(queries, "top_k_pairs", noted)
    base = data_dir("sf0.001")
    lists = queries.recommend_for_new_travelers(spark, base)
    known = queries.Tables(spark, base).traveler_factors.select("user_id")
    assert lists.count() > 0
    assert excluded[0].count() > 0 and excluded[0].join(known, "user_id", "left_semi").count() == 0


def test_reasons_are_sought_in_one_row_per_traveler(spark, capsys):
    from roamlens.operators.recommend import explained

    vectors = {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [2.0, 0.1], 4: [3.0, 0.0], 5: [0.0, 0.0]}
    items = spark.createDataFrame(list(vectors.items()), "dest_id long, features array<float>")
    names = spark.createDataFrame([(d, f"n{d}") for d in vectors], "dest_id long, name string")
    # Traveler 7 likes 2, 3 (twice) and 4; 8 likes only a place without direction.
    valid = spark.createDataFrame([(7, 2, 4.0), (7, 3, 5.0), (7, 3, 4.5), (7, 4, 4.0), (8, 5, 5.0), (8, 1, 3.9)], RATED)
    served = spark.createDataFrame([(7, 1, 1), (7, 2, 5), (8, 1, 2), (9, 1, 1)], "user_id long, rank int, dest_id long")
    found = explained(served, valid, items, names)
    assert sorted(map(tuple, found.collect())) == [
        (7, 1, 1, 4, "n4", 1.0), (7, 2, 5, None, None, None), (8, 1, 2, None, None, None), (9, 1, 1, None, None, None),
    ]
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert "collect_list" in plan and "max_by" not in plan
