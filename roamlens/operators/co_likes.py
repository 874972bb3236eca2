"""What travelers who liked one destination also liked, from counts of common likes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamlens.functions.exact import int_div
from roamlens.operators.joins import broadcast_if_small
from roamlens.sources.workspace import stored

# Likes of one traveler that are paired in one row; more are cut into parts of about this size.
PART_LIKES = 500
_WIDE = "decimal(38,0)"


def common_likes(likes: DataFrame, part_likes: int = PART_LIKES) -> DataFrame:
    """a, b (a < b) and num_both: how many travelers like both destinations.

    `likes` has distinct (user_id, dest_id).  A traveler with very many likes
    has a pair for each two of them.  Their likes are cut into parts, and every two
    parts meet in a row of their own, so the pairs form in many tasks and are
    counted there before anything is shuffled.
    """
    own = Window.partitionBy("user_id")
    parts = F.ceil(F.count("*").over(own) / part_likes).cast("int")
    dealt = likes.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("dest_id"), "parts").cast("int"))
    lists = dealt.groupBy("user_id", "parts", "part").agg(F.collect_list("dest_id").alias("ids"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    met = lists.select("user_id", "part", "ids", other).groupBy(
        "user_id", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    ).agg(F.count("*").alias("lists"), F.min_by("ids", "part").alias("first"), F.max_by("ids", "part").alias("second"))
    met = met.where("low = high or lists = 2")  # a part can be empty
    # A part that meets itself has each pair twice; two parts have each pair once.
    pairs = met.select("low", "high", F.explode("first").alias("one"), "second").select(
        "low", "high", "one", F.explode("second").alias("two")
    ).where("low <> high or one < two")
    return pairs.groupBy(F.least("one", "two").alias("a"), F.greatest("one", "two").alias("b")).agg(F.count("*").alias("num_both"))


def also_liked(likes: DataFrame, destinations: DataFrame, k: int = 5, min_both: int = 5, part_likes: int = PART_LIKES) -> DataFrame:
    """Per destination, the k others that its likers like most above chance.

    lift = num_both x N / (likers of the first x likers of the second), with N
    travelers who like anything.  Only pairs with at least `min_both` common
    likers and a lift above 1 count.  They go by lift, compared as exact
    fractions, then larger num_both, then smaller id.
    """
    likes = stored(likes, "likes")
    likers = likes.groupBy("dest_id").agg(F.count("*").alias("likers")).where(F.col("likers") >= min_both)
    likers = stored(likers, "likers")
    everyone = likes.select("user_id").distinct().count()
    frequent = likes.join(broadcast_if_small(likers.select("dest_id")), "dest_id", "left_semi").select("user_id", "dest_id")
    pairs = common_likes(frequent, part_likes).where(F.col("num_both") >= min_both)
    both_ways = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("dest_id"), F.col("b").alias("also_dest_id"), "num_both"),
        F.struct(F.col("b").alias("dest_id"), F.col("a").alias("also_dest_id"), "num_both"),
    )).alias("x")).select("x.*")
    counted = both_ways.join(broadcast_if_small(likers), "dest_id").join(
        broadcast_if_small(likers.select(F.col("dest_id").alias("also_dest_id"), F.col("likers").alias("also_likers"))), "also_dest_id"
    )
    together = F.col("num_both").cast(_WIDE) * F.lit(everyone).cast(_WIDE)
    expected = F.col("likers").cast(_WIDE) * F.col("also_likers").cast(_WIDE)
    lift = (together.cast("double") / expected.cast("double")).alias("lift")
    # For one destination, lift goes by num_both / also_likers.  Different fractions of numbers
    # up to 10^9 are at least 10^-18 apart, so 18 decimal places order them exactly.
    share = int_div(F.col("num_both").cast(_WIDE) * F.lit(10**18).cast(_WIDE), F.col("also_likers")).alias("_share")
    above = counted.where(together > expected).select("dest_id", "also_dest_id", "num_both", lift, share)
    w = Window.partitionBy("dest_id").orderBy(F.desc("_share"), F.desc("num_both"), "also_dest_id")
    best = above.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    names = destinations.select(F.col("dest_id").alias("also_dest_id"), "name")
    return best.join(broadcast_if_small(names), "also_dest_id").select("dest_id", "rank", "also_dest_id", "name", "num_both", "lift")
