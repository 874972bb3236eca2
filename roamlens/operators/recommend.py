"""Recommendations from a factor model and from popularity.

A model is a pair of factor tables (see ``roamlens.operators.factors``);
the factors of a trained ALS model fit the same shape.  "Rated" always
means that some feed row carries the pair, whatever its rating.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamlens.functions.exact import mean_of_tenths, ratio_half_up, round_half_up
from roamlens.functions.ratings import tenths
from roamlens.functions.vectors import dot, norm
from roamlens.operators.categories import memberships
from roamlens.operators.geography import distance_km, located
from roamlens.operators.joins import broadcast_if_small
from roamlens.operators.near_topk import near_top_k
from roamlens.operators.profile import number_within
from roamlens.operators.topk import as_lists, top_k_pairs
from roamlens.sources.workspace import stored


def rated_pairs(feed: DataFrame) -> DataFrame:
    """Distinct (user_id, dest_id) of feed rows with both ids, any rating."""
    return (
        feed.select("user_id", "dest_id")
        .filter(F.col("user_id").isNotNull() & F.col("dest_id").isNotNull())
        .dropDuplicates()
    )


def recommend_all(user_factors: DataFrame, item_factors: DataFrame, k: int = 5) -> DataFrame:
    """Top-k pairs for every traveler with a vector, rated ones included."""
    return top_k_pairs(user_factors, item_factors, k)


def recommend_all_lists(user_factors: DataFrame, item_factors: DataFrame, k: int = 5) -> DataFrame:
    """Per traveler, the top k as an ordered array of (dest_id, score)."""
    return as_lists(recommend_all(user_factors, item_factors, k))


def flatten_recommendations(lists: DataFrame, decimals: int = 2) -> DataFrame:
    """One row per list element with its 1-based rank and the score rounded half up."""
    return lists.select("user_id", F.posexplode("recommendations").alias("_pos", "_r")).select(
        "user_id",
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_r.dest_id").alias("dest_id"),
        round_half_up(F.col("_r.score").cast("double"), decimals).alias("predicted_rating"),
    )


def named_recommendations(flat: DataFrame, destinations: DataFrame) -> DataFrame:
    """Flattened recommendations of catalogue destinations with their names.

    The catalogue filter applies after the top k are chosen, so ranks
    may have gaps.
    """
    return flat.join(destinations.select("dest_id", "name"), "dest_id").select(
        "user_id", "rank", "dest_id", "name", "predicted_rating"
    )


def recommend_subset(
    user_factors: DataFrame, item_factors: DataFrame, user_ids: Iterable[int], k: int = 5
) -> DataFrame:
    """Top-k pairs for the requested travelers only; ids without a vector give nothing."""
    ids = sorted({int(u) for u in user_ids})
    return top_k_pairs(user_factors.filter(F.col("user_id").isin(ids)), item_factors, k)


def recommend_unseen(
    user_factors: DataFrame,
    item_factors: DataFrame,
    feed: DataFrame,
    k: int = 5,
    user_ids: Iterable[int] | None = None,
) -> DataFrame:
    """Per traveler, the k best destinations they have not rated."""
    users = user_factors
    seen = feed.select("user_id", "dest_id")
    if user_ids is not None:
        ids = sorted({int(u) for u in user_ids})
        users = users.filter(F.col("user_id").isin(ids))
        seen = seen.filter(F.col("user_id").isin(ids))
    return top_k_pairs(users, item_factors, k, exclude=seen)


def recommendation_coverage(pairs: DataFrame, item_factors: DataFrame, feed: DataFrame) -> DataFrame:
    """Reach of top-k lists over the catalogue and how many entries are already rated."""
    flagged = pairs.join(
        rated_pairs(feed).withColumn("_rated", F.lit(1)), ["user_id", "dest_id"], "left"
    )
    per_item = flagged.groupBy("dest_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("_rated", F.lit(0))).alias("r")
    )
    totals = per_item.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("num_rows"),
        F.count(F.lit(1)).alias("num_destinations"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("already_rated_rows"),
    )
    vectors = item_factors.agg(F.count(F.lit(1)).alias("_items"))
    # Both sides are single-row aggregates; stacking them keeps one final aggregate.
    stacked = totals.select(
        "num_rows", "num_destinations", "already_rated_rows", F.lit(None).cast("long").alias("_items")
    ).unionByName(
        vectors.select(
            F.lit(None).cast("long").alias("num_rows"),
            F.lit(None).cast("long").alias("num_destinations"),
            F.lit(None).cast("long").alias("already_rated_rows"),
            "_items",
        )
    )
    agg = stacked.agg(*[F.max(c).alias(c) for c in ["num_rows", "num_destinations", "already_rated_rows", "_items"]])
    return agg.select(
        "num_rows",
        "num_destinations",
        ratio_half_up("num_destinations", "_items", 4).alias("coverage"),
        "already_rated_rows",
    )


def catalogue_items(item_factors: DataFrame, destinations: DataFrame) -> DataFrame:
    """Factor rows of destinations that have a catalogue row."""
    return item_factors.join(destinations.select("dest_id"), "dest_id", "left_semi")


def refresh_recommendations(
    user_factors: DataFrame, item_factors: DataFrame, feed: DataFrame, destinations: DataFrame, k: int = 5
) -> DataFrame:
    """Per traveler, the k best unrated catalogue destinations, with names and exact scores."""
    items = catalogue_items(item_factors, destinations)
    pairs = top_k_pairs(user_factors, items, k, exclude=feed.select("user_id", "dest_id"))
    return pairs.join(destinations.select("dest_id", "name"), "dest_id").select(
        "user_id", "rank", "dest_id", "name", "score"
    )


def popularity_positions(popularity: DataFrame) -> DataFrame:
    """Position 1..n of each destination by num_ratings descending, then id.

    Ids are unique, so a range of 2^16 ids holds a bounded number of
    destinations.  Position = (destinations before this count and id range)
    + (rank by id inside them).  The first term comes from a histogram,
    the second from windows over one count and range, so even a long tail
    of destinations with one rating never meets in one window.
    """
    ranged = popularity.withColumn("_range", F.shiftright("dest_id", 16))
    hist = ranged.groupBy("num_ratings", "_range").agg(F.count(F.lit(1)).alias("_m"))
    before = Window.orderBy(F.col("num_ratings").desc(), "_range").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("_above", F.coalesce(F.sum("_m").over(before), F.lit(0))).drop("_m")
    inside = Window.partitionBy("num_ratings", "_range").orderBy("dest_id")
    return (
        ranged.withColumn("_at", F.row_number().over(inside))
        .join(hist, ["num_ratings", "_range"])
        .withColumn("pos", F.col("_above") + F.col("_at"))
        .drop("_above", "_at", "_range")
    )


# Leading positions of a shared list, which nearly every traveler needs.
HEAD_POSITIONS = 1000


def match_positions(candidates: DataFrame, lists: DataFrame, keys: list[str]) -> DataFrame:
    """Join wanted list positions (`pos` and other keys) to the lists that hold them.

    All travelers want the first positions, so as join keys these would each
    gather all travelers in one place.  The heads of the lists are short and are
    broadcast (if they measure small); only travelers with very many rated
    destinations want positions further down, and those are joined by key.
    """
    head, tail = F.col("pos") <= HEAD_POSITIONS, F.col("pos") > HEAD_POSITIONS
    return (
        candidates.where(head)
        .join(broadcast_if_small(lists.where(head)), keys)
        .unionByName(candidates.where(tail).join(lists.where(tail), keys))
    )


def first_unseen(travelers: DataFrame, rated: DataFrame, ordered: DataFrame, k: int) -> DataFrame:
    """Per traveler, the first k destinations of a list that they have not rated, with their rank.

    `ordered` has dest_id and pos (from 1).  A traveler's rated positions are
    gathered in one row, which tells the free ones among the first k + (rated);
    only these are looked up.  Rated pairs may repeat.
    """
    ordered = stored(ordered, "ordered")
    places = broadcast_if_small(ordered.select("dest_id", "pos"))
    seen = rated.join(places, "dest_id").groupBy("user_id").agg(F.collect_set("pos").alias("_seen"))
    taken = F.coalesce("_seen", F.array().cast("array<long>"))
    first = F.sequence(F.lit(1).cast("long"), F.size(taken) + F.lit(k).cast("long"))
    free = F.slice(F.array_except(first, taken), 1, k)
    wanted = travelers.join(seen, "user_id", "left").select("user_id", F.posexplode(free).alias("_at", "pos"))
    return match_positions(wanted, ordered, ["pos"]).withColumn("rank", F.col("_at") + 1).drop("_at")


def popular_unseen(valid: DataFrame, feed: DataFrame, destinations: DataFrame, k: int = 5) -> DataFrame:
    """Per traveler with ratings, the k most-rated catalogue destinations they have not rated.

    The popularity order is the same for everyone, so a traveler's answer
    lies among the first k + (their rated destinations) of it: work is
    linear in travelers and rated pairs.
    """
    popularity = (
        valid.groupBy("dest_id")
        .agg(F.count(F.lit(1)).alias("num_ratings"))
        .join(destinations.select("dest_id"), "dest_id", "left_semi")
    )
    travelers = valid.select("user_id").distinct()
    picked = first_unseen(travelers, feed.select("user_id", "dest_id"), popularity_positions(popularity), k)
    return picked.select("user_id", "rank", "dest_id", "num_ratings")


def similar_destinations(item_factors: DataFrame, k: int = 5, tie_decimals: int = 12) -> DataFrame:
    """Per destination, the k most similar others by cosine of their vectors.

    All-zero vectors are left out; ties compare after rounding to
    `tie_decimals` places, then go to the smaller id.
    """
    nonzero = item_factors.filter(dot("features", "features") > 0)
    selves = nonzero.select(F.col("dest_id").alias("user_id"), F.col("dest_id").alias("similar_dest_id"))
    pairs = top_k_pairs(
        nonzero.withColumnRenamed("dest_id", "user_id"),
        nonzero.withColumnRenamed("dest_id", "similar_dest_id"),
        k,
        item_col="similar_dest_id",
        exclude=selves,
        cosine=True,
        tie_decimals=tie_decimals,
    )
    return pairs.select(
        F.col("user_id").alias("dest_id"), "rank", "similar_dest_id", F.col("score").alias("similarity")
    )


def personalized_plan(
    valid: DataFrame,
    feed: DataFrame,
    destinations: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    user_ids: Iterable[int],
    k: int = 5,
    exclude_seen: bool = True,
) -> DataFrame:
    """For the requested travelers: rating history next to k new suggestions.

    Section 'history' lists their ratings of catalogue destinations, best
    first (value = rating); section 'suggestion' the k best-scoring
    catalogue destinations with vectors they never rated (value = score);
    with ``exclude_seen=False`` rated destinations may be suggested too.
    """
    ids = sorted({int(u) for u in user_ids})
    mine = valid.filter(F.col("user_id").isin(ids)).select("user_id", "dest_id", "rating")
    named = mine.join(destinations.select("dest_id", "name"), "dest_id")
    history = number_within(
        named, ["user_id"], [F.col("rating").desc(), F.col("dest_id").asc()], "rank"
    ).select("user_id", F.lit("history").alias("section"), "rank", "dest_id", "name", F.col("rating").alias("value"))
    seen = feed.filter(F.col("user_id").isin(ids)).select("user_id", "dest_id")
    items = catalogue_items(item_factors, destinations)
    picks = top_k_pairs(
        user_factors.filter(F.col("user_id").isin(ids)), items, k, exclude=seen if exclude_seen else None
    )
    suggestions = picks.join(destinations.select("dest_id", "name"), "dest_id").select(
        "user_id", F.lit("suggestion").alias("section"), "rank", "dest_id", "name", F.col("score").alias("value")
    )
    return history.unionByName(suggestions)


def category_coverage(pairs: DataFrame, destination_categories: DataFrame) -> DataFrame:
    """Per category: top-k list entries of its member destinations, their share of all entries,
    and how many travelers get at least one such entry.

    A destination in two categories counts in both; entries of destinations
    in no category count only in the total.
    """
    # The lists are read twice, but making them is the main work.
    pairs = stored(pairs.select("user_id", "dest_id"), "listed")
    members = memberships(destination_categories)
    per_cat = pairs.join(members, "dest_id").groupBy("category").agg(
        F.count(F.lit(1)).alias("num_entries"), F.count_distinct("user_id").alias("num_travelers")
    )
    total = pairs.agg(F.count(F.lit(1)).alias("_total"))
    stacked = per_cat.select("category", "num_entries", "num_travelers", F.lit(None).cast("long").alias("_total"))
    stacked = stacked.unionByName(
        total.select(
            F.lit(None).cast("string").alias("category"),
            F.lit(None).cast("long").alias("num_entries"),
            F.lit(None).cast("long").alias("num_travelers"),
            "_total",
        )
    )
    # One row per category plus the total row: a tiny table, so one window over it.
    w = Window.partitionBy(F.lit(1))
    return (
        stacked.withColumn("_all", F.max("_total").over(w))
        .filter(F.col("category").isNotNull())
        .select("category", "num_entries", ratio_half_up("num_entries", "_all", 4).alias("share"), "num_travelers")
    )


ANY_CATEGORY = "any"


def best_rated_positions(lists: DataFrame) -> DataFrame:
    """Adds `pos`, the place of each destination in its category's list.

    The best exact mean comes first, then more ratings, then the smaller id.
    Destinations are ordered among those whose mean agrees in the first digits;
    how many lie above comes from counts, so no task sorts a whole list.
    """
    mean = F.col("_t") / F.col("num_ratings")
    lists = lists.withColumn("_level", F.floor(mean * 100))
    above = Window.partitionBy("category").orderBy(F.col("_level").desc()).rowsBetween(Window.unboundedPreceding, -1)
    levels = lists.groupBy("category", "_level").agg(F.count(F.lit(1)).alias("_m"))
    levels = levels.select("category", "_level", F.coalesce(F.sum("_m").over(above), F.lit(0)).alias("_above"))
    inside = Window.partitionBy("category", "_level").orderBy(mean.desc(), F.col("num_ratings").desc(), "dest_id")
    ranked = lists.withColumn("_at", F.row_number().over(inside)).join(levels, ["category", "_level"])
    return ranked.withColumn("pos", F.col("_above") + F.col("_at")).drop("_level", "_above", "_at")


def cold_start_recommendations(
    valid: DataFrame,
    feed: DataFrame,
    destinations: DataFrame,
    destination_categories: DataFrame,
    travelers: DataFrame,
    user_factors: DataFrame,
    k: int = 5,
    min_ratings: int = 5,
) -> DataFrame:
    """For travelers without a factor vector: the best-rated unrated destinations of their stated style.

    A traveler's list is the catalogue destinations of their primary style
    (trimmed, lower-cased; all catalogue destinations when no style is
    stated or it has no list) with at least `min_ratings` usable ratings, ordered by exact
    mean rating, then rating count, then smaller id.  Every traveler of a
    category shares that order, so, as for the popularity baseline, a
    traveler needs only the first k + (their rated destinations in it)
    positions: work stays linear in travelers and rated pairs.
    """
    stats = (
        valid.join(destinations.select("dest_id"), "dest_id", "left_semi")
        .groupBy("dest_id")
        .agg(F.count(F.lit(1)).alias("num_ratings"), F.sum(tenths("rating")).alias("_t"))
        .filter(F.col("num_ratings") >= F.lit(min_ratings))
    )
    stats = stored(stats, "destination-means")
    lists = stats.join(memberships(destination_categories), "dest_id").unionByName(
        stats.withColumn("category", F.lit(ANY_CATEGORY))
    )
    listed = lists.select(F.col("category").alias("listed")).distinct()
    lists = stored(best_rated_positions(lists), "best-rated")
    cold = (
        travelers.join(user_factors.select("user_id"), "user_id", "left_anti")
        .join(listed, F.lower(F.trim(F.col("primary_style"))) == F.col("listed"), "left")
        .select("user_id", F.coalesce("listed", F.lit(ANY_CATEGORY)).alias("category"))
    )
    rated = rated_pairs(feed).join(cold.select("user_id"), "user_id", "left_semi")
    seen_in_list = (
        rated.join(cold, "user_id")
        .join(lists.select("category", "dest_id"), ["category", "dest_id"], "left_semi")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_seen"))
    )
    candidates = cold.join(seen_in_list, "user_id", "left").select(
        "user_id", "category",
        F.explode(F.sequence(F.lit(1), F.lit(k) + F.coalesce(F.col("_seen"), F.lit(0)))).alias("pos"),
    )
    picked = match_positions(candidates, lists, ["category", "pos"]).join(rated, ["user_id", "dest_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy("pos")
    return (
        picked.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(
            "user_id", F.col("rank").cast("int"), "dest_id", "category",
            mean_of_tenths("_t", "num_ratings").alias("avg_rating"), "num_ratings",
        )
    )


def nearby_recommendations(
    user_factors: DataFrame,
    item_factors: DataFrame,
    feed: DataFrame,
    destinations: DataFrame,
    locations: DataFrame,
    radius_km: float = 100.0,
    k: int = 5,
) -> DataFrame:
    """Per traveler with a vector, the k best unrated catalogue destinations within the radius of one they have rated.

    near_dest_id is the closest rated destination (ties to the smaller id) and
    distance_km how far it is.
    """
    places = located(locations)
    items = catalogue_items(item_factors, destinations)
    best = near_top_k(user_factors, items, places, feed.select("user_id", "dest_id"), radius_km, k)
    spots = broadcast_if_small(places)
    near_spots = spots.select(*[F.col(c).alias(f"near_{c}") for c in ("dest_id", "latitude", "longitude")])
    return (
        best.join(broadcast_if_small(destinations.select("dest_id", "name")), "dest_id")
        .join(spots, "dest_id")
        .join(broadcast_if_small(near_spots), "near_dest_id")
        .select(
            "user_id", "rank", "dest_id", "name", "score", "near_dest_id",
            distance_km("latitude", "longitude", "near_latitude", "near_longitude").alias("distance_km"),
        )
    )


def likes(valid: DataFrame, among: DataFrame, at_least: float = 4.0) -> DataFrame:
    """(user_id, dest_id) of usable ratings of at least `at_least`, for destinations in `among`; pairs may repeat."""
    liked = valid.where(tenths("rating") >= round(at_least * 10)).select("user_id", "dest_id")
    return liked.join(broadcast_if_small(among.select("dest_id")), "dest_id", "left_semi").select("user_id", "dest_id")


def liked_destinations(valid: DataFrame, among: DataFrame, at_least: float = 4.0) -> DataFrame:
    """Distinct `likes`."""
    return likes(valid, among, at_least).distinct()


def explained(
    recommendations: DataFrame, valid: DataFrame, item_factors: DataFrame, destinations: DataFrame, tie_decimals: int = 12
) -> DataFrame:
    """Each recommendation with the liked destination of its traveler that is most similar to it.

    Similarity is the cosine of the factor vectors, compared after rounding;
    ties go to the smaller id.  All-zero vectors are similar to nothing.  The
    vectors a traveler likes are gathered in one row, which each of their
    recommendations searches, so no row is made for a compared pair.
    """
    vectors = catalogue_items(item_factors, destinations).withColumn("_norm", norm("features")).where("_norm > 0")
    vectors = broadcast_if_small(vectors.select("dest_id", "features", "_norm").dropDuplicates(["dest_id"]))
    liked = likes(valid, vectors).repartition("user_id").join(vectors, "dest_id")
    liked = liked.groupBy("user_id").agg(F.collect_list(F.struct("dest_id", "features", "_norm")).alias("_liked"))

    def compared(reason):
        similarity = dot("features", reason["features"]) / (F.col("_norm") * reason["_norm"])
        return F.struct(
            F.round(similarity, tie_decimals).alias("order"), (-reason["dest_id"]).alias("id"), similarity.alias("similarity")
        )

    names = destinations.select(F.col("dest_id").alias("because_dest_id"), F.col("name").alias("because_name"))
    return (
        recommendations.select("user_id", "rank", "dest_id")
        .join(liked, "user_id", "left")
        .join(vectors, "dest_id", "left")
        .withColumn("_best", F.when(F.col("_norm").isNotNull(), F.array_max(F.transform("_liked", compared))))
        .select("user_id", "rank", "dest_id", (-F.col("_best.id")).alias("because_dest_id"), F.col("_best.similarity"))
        .join(broadcast_if_small(names), "because_dest_id", "left")
        .select("user_id", "rank", "dest_id", "because_dest_id", "because_name", "similarity")
    )
