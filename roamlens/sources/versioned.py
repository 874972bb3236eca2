"""A Parquet table made of committed segments, with a commit log.

Each write goes to a new segment folder; only after it is complete does
a small commit record name the live segments, so a job that fails half
way leaves the previous state in place.  A commit either appends its
segment to the live ones (merge on read: readers combine the segments)
or replaces them all (a full rewrite, or a compaction of the segments).
Each commit record lists every batch key (for example the days of a
feed) merged so far, which makes merges idempotent: a key already
committed is never merged again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG_SCHEMA = "version long, applied array<string>, live array<long>"


@dataclass(frozen=True)
class Commit:
    version: int
    applied: frozenset
    live: tuple


class VersionedTable:
    """A table folder with ``data/v=<n>`` segments and a ``_log`` of commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _data_path(self, version: int) -> str:
        return f"{self.root}/data/v={version:08d}"

    def _log_path(self, version: int) -> str:
        return f"{self.root}/_log/{version:08d}"

    def _log(self) -> DataFrame | None:
        try:
            return (
                self.spark.read.schema(_LOG_SCHEMA)
                .option("recursiveFileLookup", "true")
                .json(f"{self.root}/_log")
            )
        except AnalysisException:
            return None

    def head(self) -> Commit | None:
        """The last commit, its live segments and every batch key merged so far (one small row)."""
        log = self._log()
        if log is None:
            return None
        row = log.agg(
            F.max("version").alias("version"),
            F.max_by("live", "version").alias("live"),
            F.max_by("applied", "version").alias("applied"),
        ).first()
        if row is None or row["version"] is None:
            return None
        return Commit(int(row["version"]), frozenset(row["applied"] or []), tuple(row["live"] or []))

    def read(self) -> DataFrame | None:
        """All live segments as one DataFrame, or None before the first commit."""
        head = self.head()
        if head is None:
            return None
        return self.spark.read.parquet(*[self._data_path(v) for v in head.live])

    def commit(self, df: DataFrame, applied=(), replace: bool = True) -> int:
        """Write df as a new segment; make it the only live one, or add it to the live ones."""
        head = self.head()
        version = 0 if head is None else head.version + 1
        live = [version] if replace or head is None else list(head.live) + [version]
        # A folder for this version can only be left over from an attempt of
        # this table's own writer that never committed; it is replaced.
        df.write.mode("overwrite").parquet(self._data_path(version))
        # Each record carries every key merged so far, so the latest record alone describes the table.
        merged = set(head.applied) if head is not None else set()
        merged |= {str(a) for a in applied}
        record = self.spark.createDataFrame([(version, sorted(merged), live)], _LOG_SCHEMA)
        record.coalesce(1).write.mode("overwrite").json(self._log_path(version))
        return version
