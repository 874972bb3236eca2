"""Streaming the rating feed into clean tables and running statistics.

The feed is read with Structured Streaming from Parquet files using a
declared schema.  Every sink is written by ``foreachBatch`` into a
folder named after the micro-batch id, with overwrite: if a batch is
replayed after a failure, it rewrites the same folder, so together with
the checkpointed source offsets each batch lands exactly once, and a
restarted query resumes where it stopped.

* ``stream_clean_ratings``: usable rows, each distinct row once, and a
  quarantine of unusable rows with their reason.  A batch is compared with
  the stored rows of the times it covers, so rows may arrive in any order.
* ``stream_destination_stats``: the same distinct rows, reduced per
  batch to per-destination partial sums; the current statistics are the
  sum of the partials.
* ``stream_hourly_destination_counts``: per destination and hour of
  rating time; rows received more than a day after they were rated (or
  without a rating time) go to a late-rows table instead.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roamlens.functions.exact import mean_of_tenths
from roamlens.functions.ratings import is_valid_rating, reject_reason, tenths
from roamlens.operators.quality import FEED_COLUMNS

FEED_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("dest_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)
MICROS_PER_HOUR = 3_600_000_000
LATE_AFTER_MICROS = 86_400_000_000


@dataclass
class StreamSettings:
    """Where a streaming job keeps its output and progress, and how it triggers.

    With ``available_now`` (the default) a query processes what has landed
    and stops, which suits scheduled runs; otherwise it polls every minute
    and keeps running, so start it with ``wait=False`` and stop it yourself.
    """

    output_root: str
    checkpoint_root: str
    max_files_per_trigger: int | None = None
    available_now: bool = True


def read_feed_stream(spark: SparkSession, source: str, settings: StreamSettings) -> DataFrame:
    """The feed as a stream: a folder of Parquet files, or one local Parquet file."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if settings.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", settings.max_files_per_trigger)
    local = source[len("file:"):] if source.startswith("file:") else source
    if "://" not in source and os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def _run(df: DataFrame, name: str, sink, settings: StreamSettings):
    writer = df.writeStream.foreachBatch(sink).option(
        "checkpointLocation", f"{settings.checkpoint_root}/{name}"
    )
    writer = writer.trigger(availableNow=True) if settings.available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _write_new_rows(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Write the batch's usable rows that no other batch has stored; return them as stored.

    The batch's own folder is left out of the comparison, so a replay writes the same rows.
    """
    spark = batch.sparkSession
    rows = batch.filter(is_valid_rating()).select(*FEED_COLUMNS).dropDuplicates()
    # As numbers: a local time that the clock change repeats would lose which of the two it was.
    first, last = rows.agg(F.min(F.unix_micros("received_at")), F.max(F.unix_micros("received_at"))).first()
    if batch_id and first is not None:
        schema = T.StructType([*FEED_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
        stored = _read_batches(spark, path, schema).filter(
            (F.col("batch_id") != batch_id) & F.col("received_at").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
        )
        new, old = rows.alias("new"), stored.alias("old")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in FEED_COLUMNS]
        rows = new.join(old, same, "left_anti")
    rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return spark.read.schema(FEED_SCHEMA).parquet(f"{path}/batch_id={batch_id}")


def stream_clean_ratings(spark: SparkSession, source: str, settings: StreamSettings, wait: bool = True):
    """Start the clean-table and quarantine queries; return them (finished if `wait`)."""
    stream = read_feed_stream(spark, source, settings)
    rejected = stream.withColumn("reason", reject_reason()).filter(F.col("reason").isNotNull())
    queries = [
        _run(stream, "clean", lambda rows, n: _write_new_rows(rows, n, f"{settings.output_root}/clean"), settings),
        _run(rejected, "quarantine", _batch_writer(f"{settings.output_root}/quarantine"), settings),
    ]
    if wait:
        for q in queries:
            q.awaitTermination()
    return queries


def clean_table(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    return _read_batches(spark, f"{settings.output_root}/clean", FEED_SCHEMA).select(*FEED_COLUMNS)


def quarantine_table(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    schema = T.StructType(FEED_SCHEMA.fields + [T.StructField("reason", T.StringType())])
    return _read_batches(spark, f"{settings.output_root}/quarantine", schema).select(*FEED_COLUMNS, "reason")


_STATS_PARTIAL = "dest_id long, num_ratings long, tenths_sum long, last_received_at timestamp"


def stream_destination_stats(spark: SparkSession, source: str, settings: StreamSettings, wait: bool = True):
    """Start the per-destination statistics query over deduplicated usable rows."""
    stream = read_feed_stream(spark, source, settings)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = _write_new_rows(batch, batch_id, f"{settings.output_root}/dest_stats_rows")
        partial = rows.groupBy("dest_id").agg(
            F.count(F.lit(1)).alias("num_ratings"),
            F.sum(tenths("rating")).alias("tenths_sum"),
            F.max("received_at").alias("last_received_at"),
        )
        partial.write.mode("overwrite").parquet(f"{settings.output_root}/dest_stats/batch_id={batch_id}")

    q = _run(stream, "dest_stats", write, settings)
    if wait:
        q.awaitTermination()
    return q


def destination_stats_table(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    partials = _read_batches(spark, f"{settings.output_root}/dest_stats", _STATS_PARTIAL)
    totals = partials.groupBy("dest_id").agg(
        F.sum("num_ratings").alias("num_ratings"),
        F.sum("tenths_sum").alias("tenths_sum"),
        F.max("last_received_at").alias("last_received_at"),
    )
    return totals.select(
        "dest_id", F.col("num_ratings").cast("long"), mean_of_tenths("tenths_sum", "num_ratings").alias("avg_rating"),
        "last_received_at",
    )


def is_late(rated_at: str = "rated_at", received_at: str = "received_at"):
    """Received more than a day after it was rated, or no rating time."""
    return F.col(rated_at).isNull() | (
        F.unix_micros(F.col(received_at)) - F.unix_micros(F.col(rated_at)) > F.lit(LATE_AFTER_MICROS)
    )


def hour_start(col: str = "rated_at"):
    """Start of the UTC hour containing the timestamp, independent of the session time zone."""
    micros = F.unix_micros(F.col(col))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


_HOURLY_PARTIAL = "dest_id long, window_start timestamp, num_ratings long, tenths_sum long"


def stream_hourly_destination_counts(spark: SparkSession, source: str, settings: StreamSettings, wait: bool = True):
    """Start the hourly per-destination counting query with a late-rows side output."""
    stream = read_feed_stream(spark, source, settings).filter(is_valid_rating())

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("_late", is_late())
        batch.persist()
        try:
            batch.filter("_late").drop("_late").write.mode("overwrite").parquet(
                f"{settings.output_root}/late/batch_id={batch_id}"
            )
            (
                batch.filter(~F.col("_late"))
                .groupBy("dest_id", hour_start().alias("window_start"))
                .agg(F.count(F.lit(1)).alias("num_ratings"), F.sum(tenths("rating")).alias("tenths_sum"))
                .write.mode("overwrite")
                .parquet(f"{settings.output_root}/hourly/batch_id={batch_id}")
            )
        finally:
            batch.unpersist()

    q = _run(stream, "hourly", write, settings)
    if wait:
        q.awaitTermination()
    return q


def hourly_counts_table(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    partials = _read_batches(spark, f"{settings.output_root}/hourly", _HOURLY_PARTIAL)
    totals = partials.groupBy("dest_id", "window_start").agg(
        F.sum("num_ratings").alias("num_ratings"), F.sum("tenths_sum").alias("tenths_sum")
    )
    return totals.select(
        "dest_id", "window_start", F.col("num_ratings").cast("long"),
        mean_of_tenths("tenths_sum", "num_ratings").alias("avg_rating"),
    )


def late_rows_table(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    return _read_batches(spark, f"{settings.output_root}/late", FEED_SCHEMA).select(*FEED_COLUMNS)
