"""Column expressions: draws, exact rounding, validity and grades."""

import math

import numpy as np
from pyspark.sql import functions as F

from roamlens.functions.draws import draw_u32
from roamlens.functions.exact import mean_of_tenths, ratio_half_up
from roamlens.functions.ratings import is_valid_rating, reject_reason


def test_draw_matches_md5_prefix(spark):
    row = spark.range(1).select(draw_u32(42, F.lit(1), F.lit(18)).alias("h")).first()
    assert row["h"] == 4123352198


def test_ratio_half_up_is_exact_on_ties(spark):
    df = spark.createDataFrame(
        [(3125, 1000), (-3125, 1000), (1, 3), (2, 3), (5, 0), (0, 7)], "num long, den long"
    )
    got = [r[0] for r in df.select(ratio_half_up("num", "den", 2)).collect()]
    assert got == [3.13, -3.13, 0.33, 0.67, None, 0.0]


def test_mean_of_tenths_rounds_half_up(spark):
    # 31.25 tenths on average is a mean of 3.125, which rounds to 3.13.
    df = spark.createDataFrame([(125, 4), (35, 1)], "t long, n long")
    assert [r[0] for r in df.select(mean_of_tenths("t", "n")).collect()] == [3.13, 3.5]


def test_validity_and_first_reason(spark):
    rows = [
        (1, 2, 3.5), (None, 2, 3.5), (1, None, None), (1, 2, None), (1, 2, float("nan")),
        (1, 2, float("inf")), (1, 2, 0.0), (1, 2, 5.1), (1, 2, 3.47), (1, 2, 1.0), (1, 2, 5.0),
        (1, 2, 3.4000000001),
    ]
    df = spark.createDataFrame(rows, "user_id long, dest_id long, rating double")
    got = [(r[0], r[1]) for r in df.select(is_valid_rating(), reject_reason()).collect()]
    assert got == [
        (True, None), (False, "null_user"), (False, "null_dest"), (False, "null_rating"),
        (False, "not_finite"), (False, "not_finite"), (False, "out_of_range"), (False, "out_of_range"),
        (False, "off_grid"), (True, None), (True, None), (True, None),
    ]


def test_name_keys_ignore_case_spaces_and_accent_composition(spark):
    from roamlens.operators.names import normalize_destination_names

    # Made-up place names: the same name composed, decomposed, padded and in capitals.
    rows = [(1, "Café  Hill"), (2, "  CAFÉ hill "), (3, "Café Hill"), (4, None), (5, "Other")]
    df = spark.createDataFrame(rows, "dest_id long, name string")
    got = {r["dest_id"]: (r["name_clean"], r["name_key"], r["dup_count"]) for r in normalize_destination_names(df).collect()}
    assert got[1] == ("Café Hill", "café hill", 3)
    assert got[2] == ("CAFÉ hill", "café hill", 3)
    assert got[3][1] == "café hill"
    assert got[4] == (None, None, 0)
    assert got[5][2] == 1


def test_ratio_half_up_matches_exact_fractions(spark):
    import random
    from fractions import Fraction

    rnd = random.Random(7)
    pairs = [(rnd.randint(-10**12, 10**12), rnd.randint(1, 10**9)) for _ in range(2000)]
    pairs += [(2 * k + 1, 2 * 10**d) for k in range(50) for d in range(1, 4)]  # exact ties at the last kept place
    df = spark.createDataFrame(pairs, "num long, den long")
    got = [r[0] for r in df.select(ratio_half_up("num", "den", 2)).collect()]

    def half_up(num, den, places=2):
        scaled = Fraction(abs(num), den) * 10**places
        units = int(scaled) + (1 if scaled - int(scaled) >= Fraction(1, 2) else 0)
        return (-units if num < 0 else units) / 10**places

    assert got == [half_up(n, d) for n, d in pairs]
