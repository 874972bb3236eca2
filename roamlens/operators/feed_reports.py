"""Operational reports over the rating feed: channels, drift and arrival delays.

All three are single aggregations with map-side combining, so a channel
or destination that holds a large share of the feed is reduced before
the shuffle.  Times are bucketed from epoch microseconds, independent of
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlens.functions.exact import mean_of_tenths, ratio_half_up
from roamlens.functions.ratings import is_valid_rating, tenths

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Arrival-delay buckets (received_at minus rated_at), upper bounds in hours, in report order.
DELAY_BUCKETS = (("early", 0), ("within_1h", 1), ("within_1d", 24), ("within_7d", 168), ("within_30d", 720))
DELAY_OVERFLOW = "over_30d"


def clean_source(col: str = "source"):
    """Channel name trimmed and lower-cased; 'unknown' when missing."""
    return F.coalesce(F.lower(F.trim(F.col(col))), F.lit("unknown"))


def source_quality(feed: DataFrame) -> DataFrame:
    """Per cleaned channel: rows, usable rows, unusable rows and the usable share (half up, 4 decimals)."""
    per = feed.groupBy(clean_source().alias("source")).agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.sum(F.when(is_valid_rating(), 1).otherwise(0)).cast("long").alias("num_valid"),
    )
    return per.select(
        "source", "num_rows", "num_valid",
        (F.col("num_rows") - F.col("num_valid")).alias("num_invalid"),
        ratio_half_up("num_valid", "num_rows", 4).alias("valid_share"),
    )


def month_of(col: str = "rated_at"):
    """First day of the UTC month of a timestamp, as a date."""
    day = F.floor(F.unix_micros(F.col(col)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.trunc(F.date_from_unix_date(day), "month")


def rating_drift_by_month(valid: DataFrame) -> DataFrame:
    """Per destination and UTC month of rating time: count and exact mean, next to the mean of all its ratings, dated or not."""
    dated = valid.filter(F.col("rated_at").isNotNull())
    monthly = dated.groupBy("dest_id", month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("num_ratings"), F.sum(tenths("rating")).alias("t")
    )
    overall = valid.groupBy("dest_id").agg(F.count(F.lit(1)).alias("_n"), F.sum(tenths("rating")).alias("_t"))
    return monthly.join(overall, "dest_id").select(
        "dest_id", "month", "num_ratings",
        mean_of_tenths("t", "num_ratings").alias("avg_rating"),
        mean_of_tenths("_t", "_n").alias("overall_avg_rating"),
    )


def delay_bucket(rated_at: str = "rated_at", received_at: str = "received_at"):
    delay = F.unix_micros(F.col(received_at)) - F.unix_micros(F.col(rated_at))
    expr = F.when(delay < 0, DELAY_BUCKETS[0][0])
    for name, hours in DELAY_BUCKETS[1:]:
        expr = expr.when(delay <= F.lit(hours * MICROS_PER_HOUR), name)
    return expr.otherwise(DELAY_OVERFLOW)


def late_arrival_profile(valid: DataFrame) -> DataFrame:
    """Per cleaned channel and delay bucket: usable rows with a rating time, and the bucket's share of the channel."""
    dated = valid.filter(F.col("rated_at").isNotNull())
    per = dated.groupBy(clean_source().alias("source"), delay_bucket().alias("delay_bucket")).agg(
        F.count(F.lit(1)).alias("num_rows")
    )
    totals = per.groupBy("source").agg(F.sum("num_rows").alias("_total"))
    return per.join(totals, "source").select(
        "source", "delay_bucket", "num_rows", ratio_half_up("num_rows", "_total", 4).alias("share")
    )
