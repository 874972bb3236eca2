"""Ingesting partner uploads into the rating store.

Accepted lines are appended to the store and rejected lines to a
quarantine table, each keyed by (file_name, line_no).  Lines already in
a table are skipped (an anti join on the key), so ingesting the same
files again adds nothing.  Tables are stored in parts by file name, and only
the parts of the files at hand are compared, so a run's cost follows its
uploads rather than everything ever stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlens.sources.uploads import parse_upload_lines

KEY = ["file_name", "line_no"]
# Folders that a table's files are dealt to.
PARTS = 64


@dataclass
class IngestResult:
    accepted: DataFrame
    rejected: DataFrame


def _part():
    return F.pmod(F.xxhash64("file_name"), F.lit(PARTS)).cast("int")


def _append_new(rows: DataFrame, parts: list[int], path: str) -> DataFrame:
    """Append rows whose key is not stored yet; return the whole table."""
    spark, fresh = rows.sparkSession, rows.withColumn("part", _part())
    schema = fresh.schema
    try:
        existing = spark.read.schema(schema).parquet(path).where(F.col("part").isin(parts))
    except AnalysisException:
        existing = None
    if existing is not None:
        fresh = fresh.join(existing.select("part", *KEY), ["part", *KEY], "left_anti")
    # One file per part where it is small; a part with a very large upload is split.
    fresh.hint("rebalance", "part").write.mode("append").partitionBy("part").parquet(path)
    return spark.read.schema(schema).parquet(path).drop("part")


def ingest_uploads(spark: SparkSession, upload_lines: DataFrame, store_path: str, quarantine_path: str) -> IngestResult:
    """Parse uploads, append new accepted lines to the store and new rejects to quarantine."""
    parts = [r.part for r in upload_lines.select(_part().alias("part")).distinct().collect()]
    parsed = parse_upload_lines(upload_lines)
    return IngestResult(_append_new(parsed.accepted, parts, store_path), _append_new(parsed.rejected, parts, quarantine_path))
