"""Bounded-memory summaries stay within their error bounds against exact counts."""

from conftest import data_dir
from oracle_compare import duckdb_rows
from roamlens.plans import queries
from roamlens.plans.oracles import _VALID


def test_distinct_raters_error_bounds(spark):
    base = data_dir("sf0.01")
    got = {r[0]: r[1] for r in queries.approx_distinct_raters(spark, base).collect()}
    _, rows = duckdb_rows(base, f"WITH {_VALID} SELECT dest_id, count(DISTINCT user_id) FROM valid GROUP BY dest_id")
    exact = dict(rows)
    assert set(got) == set(exact)
    assert all(got[d] == exact[d] for d in exact if exact[d] <= 100)
    assert all(got[d] > 0 for d in got)
    errors = sorted(abs(got[d] - exact[d]) / exact[d] for d in exact)
    assert errors[int(0.99 * len(errors)) - 1] <= 0.06
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 <= 0.02


def test_heavy_destinations_hold_their_share(spark):
    base = data_dir("sf0.01")
    got = {r[0]: r[1] for r in queries.approx_top_destinations(spark, base).collect()}
    _, rows = duckdb_rows(base, f"WITH {_VALID} SELECT dest_id, count(*) FROM valid GROUP BY dest_id")
    counts = dict(rows)
    total = sum(counts.values())
    assert {d for d, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[d] >= 0.009 * total and abs(got[d] - counts[d]) <= 0.001 * total for d in got)
