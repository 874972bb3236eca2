"""Edge cases: empty input, category tiers, tiny catalogues and end-to-end run laws."""

from roamlens.operators import split

EMPTY = "user_id long, dest_id long, rating double"


def test_large_dimensions_are_not_broadcast(spark):
    from roamlens.operators.joins import broadcast_if_small, table_bytes

    rows = spark.createDataFrame([(1, "a" * 1000, [0.5] * 9), (2, None, None)], "id long, name string, v array<double>")
    size = table_bytes(rows)
    assert 1000 < size < 1300 and table_bytes(rows.limit(0)) == 0
    # The hint is visible in the logical plan of the result only when the table fits.
    hinted = [broadcast_if_small(rows, most)._jdf.queryExecution().logical().toString() for most in (size, size - 1)]
    assert "broadcast" in hinted[0] and "broadcast" not in hinted[1]
