"""Merging the rating feed into keyed tables, one received day at a time.

A run merges all pending days (or the first ``max_days`` of them) in one
shuffle and records them in the table's commit log, with the number of feed
rows that each had.  A day is pending when that number differs from the feed's,
so rows that arrive behind newer days are merged too.  To find them, a run
reads the arrival times of the whole feed, and other columns of pending days
only.  A rerun without new rows writes nothing, and a stopped job resumes at
the first unmerged day.

A run writes only a reduced segment of its own days (merge on read), so
its cost follows the new data rather than the table; readers combine
the live segments, and once there are more than ``max_segments`` of
them a run folds them all into one (compaction).

* ``upsert_ratings``: one row per (user_id, dest_id), the latest rating
  winning (later rated_at, a null rated_at being oldest; then later
  received_at; then higher rating), so late rows never overwrite newer
  ones and batch boundaries do not matter.
* ``incremental_destination_stats``: counts, exact sums of tenths and the
  latest received_at per destination and day; a day that is merged again
  replaces what was stored of it, and readers add the days up.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlens.functions.exact import mean_of_tenths
from roamlens.functions.ratings import is_valid_rating, tenths
from roamlens.operators.joins import broadcast_if_small
from roamlens.operators.quality import FEED_COLUMNS
from roamlens.sources.versioned import VersionedTable

MICROS_PER_DAY = 86_400_000_000
# Live segments kept before a run folds them into one.
MAX_SEGMENTS = 16


def received_day(col: str = "received_at"):
    """UTC day number of a timestamp, independent of the session time zone."""
    return F.floor(F.unix_micros(F.col(col)) / F.lit(MICROS_PER_DAY)).cast("long")


def day_start(day: int):
    """First instant of a UTC day, as a constant that reaches the scan's filter."""
    return F.timestamp_micros(F.lit(day * MICROS_PER_DAY))


def merged_days(table: VersionedTable) -> dict[int, int]:
    """The feed rows that each merged day had when it was merged last."""
    head = table.head()
    merged: dict[int, int] = {}
    for _, day, count in sorted(tuple(map(int, x.split(":"))) for x in (head.applied if head else ())):
        merged[day] = count
    return merged


def pending_days(feed: DataFrame, merged: dict[int, int], max_days: int | None = None) -> dict[int, int]:
    """Days whose number of feed rows has changed, oldest first, with that number; at most `max_days` of them."""
    counts = feed.groupBy(received_day().alias("_day")).agg(F.count(F.lit(1)).alias("_n")).collect()
    days = sorted((r["_day"], r["_n"]) for r in counts if merged.get(r["_day"]) != r["_n"])
    return dict(days[:max_days])


def rows_of_days(feed: DataFrame, days: Iterable[int]) -> DataFrame:
    """Usable rows of the days; their range of times reaches the scan."""
    days, received = sorted(days), F.col("received_at")
    rows = feed.filter((received >= day_start(days[0])) & (received < day_start(days[-1] + 1)))
    if len(days) <= days[-1] - days[0]:
        rows = rows.filter(received_day().isin(days))
    return rows.filter(is_valid_rating())


def _keys(table: VersionedTable, days: dict[int, int]) -> list[str]:
    head = table.head()
    return [f"{0 if head is None else head.version + 1}:{day}:{count}" for day, count in days.items()]


def _latest_key():
    # Order of "later": has rated_at, rated_at, received_at, rating, then source for determinism.
    return F.struct(
        F.col("rated_at").isNotNull().alias("_has"),
        F.col("rated_at"),
        F.col("received_at"),
        F.col("rating"),
        F.col("source"),
    )


def latest_per_pair(rows: DataFrame) -> DataFrame:
    """One row per (user_id, dest_id): the latest by the merge order (map-side combined)."""
    best = rows.groupBy("user_id", "dest_id").agg(F.max(_latest_key()).alias("_b"))
    return best.select(
        "user_id", "dest_id", "_b.rating", "_b.rated_at", "_b.received_at", "_b.source"
    )


def upsert_ratings(
    spark: SparkSession,
    feed: DataFrame,
    table_root: str,
    max_days: int | None = None,
    max_segments: int = MAX_SEGMENTS,
) -> DataFrame:
    """Merge pending days of the feed into the current-ratings table; return the table."""
    table = VersionedTable(spark, table_root)
    days = pending_days(feed, merged_days(table), max_days)
    if days:
        incoming = latest_per_pair(rows_of_days(feed, days).select(*FEED_COLUMNS))
        _commit_segment(table, incoming, days, max_segments, latest_per_pair)
    out = table.read()
    if out is None:
        return spark.createDataFrame([], feed.select(*FEED_COLUMNS).schema)
    return latest_per_pair(out.select(*FEED_COLUMNS))


def _commit_segment(table: VersionedTable, incoming: DataFrame, days, max_segments: int, reduce) -> None:
    head = table.head()
    if head is not None and len(head.live) >= max_segments:
        # Compaction: fold every live segment and the new days into one.
        current = table.read()
        table.commit(reduce(current.unionByName(incoming)), applied=_keys(table, days), replace=True)
    else:
        table.commit(incoming, applied=_keys(table, days), replace=False)


def _day_totals(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num_ratings"),
        F.sum(tenths("rating")).alias("tenths_sum"),
        F.max("received_at").alias("last_received_at"),
    )


def _sum_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("dest_id").agg(
        F.sum("num_ratings").alias("num_ratings"),
        F.sum("tenths_sum").alias("tenths_sum"),
        F.max("last_received_at").alias("last_received_at"),
    )


def _merged_totals(table: VersionedTable) -> DataFrame | None:
    """Stored totals that count: those of each day by the last segment that has it."""
    rows = table.read()
    if rows is None:
        return None
    last = rows.groupBy("day").agg(F.max("segment").alias("segment"))
    return rows.join(broadcast_if_small(last), ["day", "segment"], "left_semi")


def _merge_totals(table: VersionedTable, feed: DataFrame, days: dict[int, int], max_segments: int) -> None:
    head = table.head()
    segment = F.lit(0 if head is None else head.version + 1).cast("long").alias("segment")
    columns = ["dest_id", "day", "num_ratings", "tenths_sum", "last_received_at", segment]
    incoming = _day_totals(rows_of_days(feed, days).withColumn("day", received_day()), "dest_id", "day").select(*columns)
    fold = head is not None and len(head.live) >= max_segments
    if fold:
        kept = _merged_totals(table)
        incoming = incoming.unionByName(kept.filter(~F.col("day").isin(list(days))).select(*columns))
    table.commit(incoming, applied=_keys(table, days), replace=fold)


def incremental_destination_stats(
    spark: SparkSession,
    feed: DataFrame,
    table_root: str,
    max_days: int | None = None,
    max_segments: int = MAX_SEGMENTS,
) -> DataFrame:
    """Add pending days' per-destination totals into the stored table; return the statistics."""
    table = VersionedTable(spark, table_root)
    days = pending_days(feed, merged_days(table), max_days)
    if days:
        _merge_totals(table, feed, days, max_segments)
    out = _merged_totals(table)
    if out is None:
        return spark.createDataFrame(
            [], "dest_id long, num_ratings long, rating_sum double, avg_rating double, last_received_at timestamp"
        )
    return _sum_totals(out).select(
        "dest_id",
        F.col("num_ratings").cast("long"),
        (F.col("tenths_sum") / 10.0).alias("rating_sum"),
        mean_of_tenths("tenths_sum", "num_ratings").alias("avg_rating"),
        "last_received_at",
    )


def recompute_destination_stats(feed: DataFrame) -> DataFrame:
    """The same statistics from scratch, for checking the incremental table."""
    t = _day_totals(feed.filter(is_valid_rating()), "dest_id")
    return t.select(
        "dest_id", "num_ratings", (F.col("tenths_sum") / 10.0).alias("rating_sum"),
        mean_of_tenths("tenths_sum", "num_ratings").alias("avg_rating"), "last_received_at",
    )
