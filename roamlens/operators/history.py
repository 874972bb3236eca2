"""What was known when: past states of the current ratings, and features free of later knowledge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamlens.functions.ratings import is_valid_rating, tenths
from roamlens.operators.categories import memberships
from roamlens.operators.joins import broadcast_if_small
from roamlens.operators.quality import FEED_COLUMNS
from roamlens.sources.workspace import stored

MICROS_PER_WEEK = 7 * 24 * 3_600_000_000
# A destination takes part in one sum per combination of its categories.
MAX_CATEGORIES = 12


def rating_versions(feed: DataFrame) -> DataFrame:
    """Every period in which the current-ratings table held the same rating and rated_at for a pair.

    valid_from is the arrival that brought the values, valid_to the next
    change, null for the present state.  The latest rating wins as in the
    current-ratings table (later rated_at, a null one being oldest; then later
    received_at; then higher rating), so late and repeated rows that change
    nothing start no period.  Arrivals at the same instant are one change, and
    are reduced to one row before the shuffle.
    """
    arrived = F.struct(F.col("rated_at").isNotNull().alias("dated"), "rated_at", "received_at", "rating")
    instants = (
        feed.filter(is_valid_rating())
        .groupBy("user_id", "dest_id", F.col("received_at").alias("valid_from"))
        .agg(F.max(arrived).alias("_best"))
    )
    pair = Window.partitionBy("user_id", "dest_id").orderBy("valid_from")
    so_far = instants.withColumn("_best", F.max("_best").over(pair))
    values = F.struct("_best.rating", "_best.rated_at")
    before = so_far.withColumn("_before", F.lag(values).over(pair))
    changes = before.where(F.col("_before").isNull() | ~values.eqNullSafe(F.col("_before")))
    return changes.select(
        "user_id", "dest_id", "valid_from", F.lead("valid_from").over(pair).alias("valid_to"), "_best.rating", "_best.rated_at"
    )


def ratings_as_of(versions: DataFrame, when: dt.datetime | Column) -> DataFrame:
    """user_id, dest_id, rating and rated_at of every pair as the current-ratings table had them at a time.

    A datetime needs a time zone, so that the session's does not change its meaning.
    """
    if isinstance(when, dt.datetime):
        if when.tzinfo is None:
            raise ValueError("the time needs a time zone")
        when = F.timestamp_micros(F.lit((when - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)))
    held = (F.col("valid_from") <= when) & (F.col("valid_to").isNull() | (F.col("valid_to") > when))
    return versions.where(held).select("user_id", "dest_id", "rating", "rated_at")


def category_combinations(destination_categories: DataFrame) -> DataFrame:
    """dest_id and all non-empty combinations of its categories, each sorted."""
    labels = memberships(destination_categories).where("category is not null").groupBy("dest_id")
    labels = labels.agg(F.sort_array(F.collect_set("category")).alias("labels"))
    most = labels.agg(F.max(F.size("labels"))).first()[0] or 0
    if most > MAX_CATEGORIES:
        raise ValueError(f"a destination has {most} categories; at most {MAX_CATEGORIES} can be combined")
    chosen = "filter(labels, (label, i) -> shiftright(mask, i) % 2 = 1)"
    masks = "sequence(1, shiftleft(1, size(labels)) - 1)"
    return labels.select("dest_id", F.expr(f"transform({masks}, mask -> {chosen})").alias("combinations"))


def earlier_sums(events: DataFrame, keys: list[str], carried: list[str]) -> DataFrame:
    """For each asking event, the count and tenths of the telling events of its keys with an earlier `at`.

    Events have `at` in microseconds, `asks`, and n and t, which are 0 where
    they ask.  Sums run within a key's weeks; each week starts with the total
    of the weeks before it.  So the events of a hot key are spread over many
    tasks, and only its weekly totals meet in one.
    """
    events = events.withColumn("week", F.floor(F.col("at") / MICROS_PER_WEEK))
    weeks = events.groupBy(*keys, "week").agg(F.sum("n").alias("n"), F.sum("t").alias("t"))
    past = Window.partitionBy(*keys).orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    opening = weeks.select(*keys, "week", F.sum("n").over(past).alias("n"), F.sum("t").over(past).alias("t")).where("n > 0")
    rows = events.unionByName(opening.withColumn("asks", F.lit(False)), allowMissingColumns=True)
    # The opening total has no time and comes first; at equal times, asking comes before telling.
    order = [F.col("at").asc_nulls_first(), F.col("asks").desc()]
    running = Window.partitionBy(*keys, "week").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    sums = rows.select(*keys, *carried, "asks", F.sum("n").over(running).alias("n"), F.sum("t").over(running).alias("t"))
    return sums.where("asks").drop("asks")


def training_features(feed: DataFrame, destination_categories: DataFrame) -> DataFrame:
    """Every distinct usable rating with a rated_at, beside what was known just before it.

    A rating is known once it has been both given and received.  Counts and
    means cover the known ratings of the same traveler, of the same
    destination, and of the same traveler for destinations that share a
    category.  For the last, sums over combinations of categories are added
    and subtracted in turn (inclusion and exclusion), so that a rating that
    shares several categories counts once and ratings need not meet in pairs.

    Each rating moves twice: to its destination, and with what was found there
    to its traveler, where it is copied for each combination.
    """
    rows = feed.select(*FEED_COLUMNS).filter(is_valid_rating() & F.col("rated_at").isNotNull()).dropDuplicates()
    combinations = broadcast_if_small(stored(category_combinations(destination_categories), "combinations"))
    given, received = F.unix_micros("rated_at"), F.unix_micros("received_at")
    rows = stored(
        rows.select("user_id", "dest_id", "rating", "rated_at", F.greatest(given, received).alias("known")), "distinct-ratings"
    )
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    asks = F.struct(given.alias("at"), F.lit(True).alias("asks"), none.alias("n"), none.alias("t"))
    tells = F.struct(F.col("known").alias("at"), F.lit(False).alias("asks"), one.alias("n"), tenths("rating").cast("long").alias("t"))

    row = ["user_id", "rating", "rated_at", "known"]
    events = rows.select("dest_id", *row, asks.alias("event")).unionByName(
        rows.select("dest_id", tells.alias("event")), allowMissingColumns=True
    )
    found = earlier_sums(events.select("dest_id", *row, "event.*"), ["dest_id"], row)
    found = found.withColumnsRenamed({"n": "dest_n", "t": "dest_t"})

    # The ratings of a traveler stay together from here on.  No labels stand for all their ratings.
    own = found.repartition("user_id").join(combinations, "dest_id", "left")
    every = F.array(F.array().cast("array<string>"))
    own = own.withColumn("labels", F.explode(F.concat(every, F.coalesce("combinations", F.array().cast("array<array<string>>")))))
    row = ["user_id", "dest_id", "rating", "rated_at", "dest_n", "dest_t"]
    own = own.select(*row, "labels", F.explode(F.array(asks, tells)).alias("event")).select(*row, "labels", "event.*")
    before = Window.partitionBy("user_id", "labels").orderBy("at", F.col("asks").desc()).rowsBetween(Window.unboundedPreceding, 0)
    sums = own.select(*row, "labels", "asks", F.sum("n").over(before).alias("n"), F.sum("t").over(before).alias("t")).where("asks")

    # Rows that differ in arrival or channel only have the same features, and are each given.
    whole = F.size("labels") == 0
    sign = F.when(F.size("labels") % 2 == 0, -1).otherwise(1)
    summed = sums.groupBy(*row).agg(
        F.count(F.when(whole, 1)).alias("copies"),
        *[F.sum(F.when(whole, F.col(c)).otherwise(0)).alias(f"traveler_{c}") for c in ("n", "t")],
        *[F.sum(F.when(whole, 0).otherwise(F.col(c) * sign)).alias(f"taste_{c}") for c in ("n", "t")],
    )
    columns = []
    for of in ("traveler", "dest", "taste"):
        n, t = (F.col(f"{of}_{c}") if of == "dest" else F.expr(f"{of}_{c} div copies") for c in ("n", "t"))
        columns += [n.alias(f"{of}_num"), F.when(n > 0, t / (n * 10)).alias(f"{of}_avg")]
    return summed.select(*row[:4], *columns, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy")).drop("_copy")
