"""Blocked top-k agrees with brute force, with ties, exclusions and several chunks."""

import itertools
import random

import numpy as np

from roamlens.operators import topk
from roamlens.operators.recommend import cold_start_recommendations, popular_unseen, similar_destinations
from roamlens.operators.topk import select_top_k, top_k_pairs


def _factors(spark, ids, col, seed):
    rnd = random.Random(seed)
    # Multiples of 1/4 in a tiny range force many exactly equal scores.
    rows = [(i, [rnd.choice([0.0, 0.25, 0.5]) for _ in range(3)]) for i in ids]
    return rows, spark.createDataFrame(rows, f"{col} long, features array<float>")


def _brute(users, items, k, exclude=frozenset()):
    out = []
    for u, uf in users:
        scored = sorted(
            ((-float(np.dot(uf, f)), i) for i, f in items if (u, i) not in exclude)
        )[:k]
        out += [(u, r + 1, i, -s) for r, (s, i) in enumerate(scored)]
    return sorted(out)


def test_select_top_k_ties_go_to_smaller_column():
    key = np.array([[1.0, 2.0, 2.0, -np.inf], [0.0, 0.0, 0.0, 0.0]])
    rows, cols, rank = select_top_k(key, 2)
    assert list(zip(rows, cols, rank)) == [(0, 1, 1), (0, 2, 2), (1, 0, 1), (1, 1, 2)]


def test_top_k_matches_brute_force(spark):
    users, udf = _factors(spark, range(1, 41), "user_id", 1)
    items, idf = _factors(spark, range(100, 130), "dest_id", 2)
    expected = _brute(users, items, 4)
    for chunks in (1, 3):
        got = sorted(tuple(r) for r in top_k_pairs(udf, idf, 4, n_chunks=chunks, n_blocks=3).collect())
        assert got == expected


def test_lists_are_exact_where_few_destinations_are_scored():
    import pandas as pd

    rng = np.random.default_rng(5)
    users, items = rng.normal(size=(700, 4)), rng.normal(size=(5000, 4)).round(1)
    items[::7] = items[3]  # many equal vectors
    items[11] = np.nan
    seen = np.unique(np.r_[rng.integers(0, 700 * 5000, 3000), np.arange(4990)], axis=0)  # the first user rated nearly all
    left = pd.DataFrame({"_uid": np.r_[np.arange(700), seen // 5000], "_f": [*users, *[None] * len(seen)]})
    left["_seen"] = np.r_[np.full(700, np.nan), seen % 5000]
    right = pd.DataFrame({"_iid": np.arange(5000), "_f": list(items)})
    lengths = np.linalg.norm(users, axis=1)[:, None] * np.linalg.norm(items, axis=1)
    with np.errstate(invalid="ignore"):
        cosines = users @ items.T / lengths
    for cosine, scores in ((False, users @ items.T), (True, cosines)):
        key = np.nan_to_num(np.round(scores, 9), nan=-np.inf)
        key[seen // 5000, seen % 5000] = -np.inf
        best = np.argsort(-key, axis=1, kind="stable")[:, :6]
        got = topk._group_top_k(6, cosine, 9)(left, right).sort_values(["_uid", "_rank"])
        assert got["_iid"].tolist() == best.ravel().tolist()

    near = users[topk.neighbourhoods(users, 50)[0]]
    assert len(topk.Catalogue(np.delete(items, 11, axis=0)).worth_scoring(near, 6, 0.0)) < 2500


def test_few_directions_are_compared_for_near_ones():
    rng = np.random.default_rng(6)
    directions = rng.uniform(size=(20_000, 4))
    directions /= np.linalg.norm(directions, axis=1)[:, None]
    near = directions[topk.neighbourhoods(directions, 50)[0]]
    rows = topk.Catalogue(directions, unit=True).worth_scoring(near, 6, 1e-12)
    assert len(rows) < 3000
    best = np.argpartition(-(near @ directions.T), 6, axis=1)[:, :6]
    assert np.isin(best, rows).all()
    assert len(topk.Catalogue(directions).worth_scoring(near, 6, 1e-12)) > 2 * len(rows)


def test_exclusions_are_exact_and_lists_shrink(spark):
    users, udf = _factors(spark, range(1, 11), "user_id", 3)
    items, idf = _factors(spark, range(1, 8), "dest_id", 4)
    rated = {(u, i) for u, i in itertools.product(range(1, 11), range(1, 8)) if (u * i) % 3 == 0}
    rated |= {(1, i) for i in range(1, 8)}  # traveler 1 rated everything
    rated |= {(2, i) for i in range(1, 5)}  # with 6 from the rule above, traveler 2 has 5 and 7 left
    seen = spark.createDataFrame(sorted(rated) + [(2, 1)], "user_id long, dest_id long")
    got = sorted(tuple(r) for r in top_k_pairs(udf, idf, 3, exclude=seen, n_chunks=2).collect())
    assert got == _brute(users, items, 3, rated)
    assert not [r for r in got if r[0] == 1]
    assert len([r for r in got if r[0] == 2]) == 2


def test_k_above_catalogue_returns_each_item_once(spark):
    users, udf = _factors(spark, [7], "user_id", 5)
    items, idf = _factors(spark, [1, 2, 3], "dest_id", 6)
    got = top_k_pairs(udf, idf, 10).collect()
    assert sorted(r["dest_id"] for r in got) == [1, 2, 3]


def test_similar_destinations_skips_self_and_zero_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 1.0]), (4, [0.0, 0.0]), (5, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "dest_id long, features array<float>")
    got = {(r["dest_id"], r["rank"]): r["similar_dest_id"] for r in similar_destinations(df, 2).collect()}
    assert got[(1, 1)] == 2 and got[(1, 2)] == 5
    assert all(d != 4 and s != 4 for (d, _), s in got.items())
    assert all(d != s for (d, _), s in got.items())


def test_popular_unseen_matches_brute_force(spark):
    ratings = [(u, d, 3.0) for u in range(1, 9) for d in range(1, 12) if (u + d) % 3 != 0 or d < 3]
    ratings += [(1, 99, 4.0)]  # destination missing from the catalogue
    valid = spark.createDataFrame(ratings, "user_id long, dest_id long, rating double")
    catalogue = spark.createDataFrame([(d,) for d in range(1, 15)], "dest_id long")
    got = sorted(tuple(r) for r in popular_unseen(valid, valid, catalogue, 3).collect())
    counts = {}
    for _, d, _ in ratings:
        counts[d] = counts.get(d, 0) + 1
    popular = sorted((d for d in counts if d < 15), key=lambda d: (-counts[d], d))
    expected = []
    for u in sorted({r[0] for r in ratings}):
        seen = {d for uu, d, _ in ratings if uu == u}
        picks = [d for d in popular if d not in seen][:3]
        expected += [(u, i + 1, d, counts[d]) for i, d in enumerate(picks)]
    assert got == sorted(expected)


def test_personalized_plan_can_keep_rated_destinations(spark):
    from roamlens.operators.recommend import personalized_plan

    users, udf = _factors(spark, [1, 2], "user_id", 8)
    items, idf = _factors(spark, range(1, 9), "dest_id", 9)
    catalogue = spark.createDataFrame([(d, f"Place {d}") for d in range(1, 9)], "dest_id long, name string")
    ratings = spark.createDataFrame([(1, d, 4.0) for d in range(1, 6)], "user_id long, dest_id long, rating double")
    kept = personalized_plan(ratings, ratings, catalogue, udf, idf, [1, 2], k=3, exclude_seen=False)
    got = sorted((r["user_id"], r["rank"], r["dest_id"]) for r in kept.filter("section = 'suggestion'").collect())
    assert got == [(u, rank, i) for u, rank, i, _ in _brute(users, items, 3)]
    history = kept.filter("section = 'history'").count()
    assert history == 5


def test_many_rated_pairs_make_more_groups(spark, monkeypatch):
    """Few travelers with very many rated pairs: groups follow the pairs, and the lists stay exact."""
    users, udf = _factors(spark, range(1, 5), "user_id", 10)
    items, idf = _factors(spark, range(1, 60), "dest_id", 11)
    rated = {(u, i) for u in range(1, 5) for i in range(1, 60) if (u + i) % 5}
    seen = spark.createDataFrame(sorted(rated) * 2, "user_id long, dest_id long")
    monkeypatch.setattr(topk, "GROUPS_PER_CORE", 0)

    def found():
        rows = top_k_pairs(udf, idf, 4, exclude=seen)
        return sorted(tuple(r) for r in rows.collect()), rows.rdd.getNumPartitions()

    expected = _brute(users, items, 4, rated)
    assert found() == (expected, 1)
    monkeypatch.setattr(topk, "GROUP_PAIRS", 20)
    got, partitions = found()
    assert got == expected and partitions == -(-2 * len(rated) // 20)
    monkeypatch.setattr(topk, "MAX_PARTITIONS", 3)
    assert found() == (expected, 3)


def test_popularity_positions_run_over_id_ranges_and_counts(spark):
    from roamlens.operators.recommend import popularity_positions

    counts = {i * 30_000: 1 + (i % 7 == 0) for i in range(1, 40)} | {5: 1, 6: 1, 2**33: 1}
    got = popularity_positions(spark.createDataFrame(list(counts.items()), "dest_id long, num_ratings long"))
    order = sorted(counts, key=lambda d: (-counts[d], d))
    assert {r["dest_id"]: r["pos"] for r in got.collect()} == {d: i + 1 for i, d in enumerate(order)}


def test_positions_below_the_head_are_matched_too(spark, monkeypatch):
    from roamlens.operators import recommend

    monkeypatch.setattr(recommend, "HEAD_POSITIONS", 2)
    test_popular_unseen_matches_brute_force(spark)


def test_cold_travelers_with_an_unknown_style_choose_from_all(spark):
    ratings = spark.createDataFrame([(u, d, float(d)) for u in range(5) for d in (1, 2, 3)], "user_id long, dest_id long, rating double")
    catalogue = spark.createDataFrame([(1,), (2,), (3,)], "dest_id long")
    categories = spark.createDataFrame([(1, "beach"), (2, "beach")], "dest_id long, category string")
    styles = [(10, " Beach"), (11, " "), (12, "casinos"), (13, None)]
    travelers = spark.createDataFrame(styles, "user_id long, primary_style string")
    factors = spark.createDataFrame([], "user_id long, features array<float>")
    got = cold_start_recommendations(ratings, ratings, catalogue, categories, travelers, factors).orderBy("user_id", "rank").collect()
    lists = {u: [r["dest_id"] for r in got if r["user_id"] == u] for u, _ in styles}
    assert lists == {10: [2, 1], 11: [3, 2, 1], 12: [3, 2, 1], 13: [3, 2, 1]}


def test_popular_unseen_looks_up_only_free_positions(spark):
    """A traveler with many rated destinations brings k rows to the lookup, not one for each of these."""
    from roamlens.operators.recommend import first_unseen

    ordered = spark.range(1, 301).selectExpr("id AS dest_id", "id AS pos")
    rated = spark.range(1, 201).selectExpr("1L AS user_id", "id AS dest_id")
    picked = first_unseen(spark.createDataFrame([(1,), (2,)], "user_id long"), rated.union(rated), ordered, 2)
    assert sorted(tuple(r) for r in picked.select("user_id", "rank", "dest_id").collect()) == [
        (1, 1, 201), (1, 2, 202), (2, 1, 1), (2, 2, 2)
    ]
    assert "LeftAnti" not in picked._jdf.queryExecution().optimizedPlan().toString()


def test_category_coverage_makes_the_lists_once(spark):
    from roamlens.operators.recommend import category_coverage, recommend_all

    users = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "user_id long, features array<float>")
    items = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "dest_id long, features array<float>")
    members = spark.createDataFrame([(1, "beach")], "dest_id long, category string")
    covered = category_coverage(recommend_all(users, items, 2), members)
    assert [tuple(map(str, r)) for r in covered.collect()] == [("beach", "2", "0.5", "2")]
    assert "FlatMapCoGroupsInPandas" not in covered._jdf.queryExecution().optimizedPlan().toString()
