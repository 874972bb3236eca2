"""Versions of a factor model, one of which is served.

A version holds both vector tables.  Which version is served is said by the
newest record of a log, so both tables change together, and the version served
before stays for a rollback.  One writer at a time is assumed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "entry long, version string"
USER_VECTORS = "user_id long, features array<float>"
ITEM_VECTORS = "dest_id long, features array<float>"


class ModelStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def save(self, version: str, user_factors: DataFrame, item_factors: DataFrame) -> None:
        """Write both vector tables of a new version; it isn't served yet."""
        user_factors.write.parquet(f"{self.root}/{version}/travelers")
        item_factors.write.parquet(f"{self.root}/{version}/destinations")

    def load(self, version: str) -> tuple[DataFrame, DataFrame]:
        read = self.spark.read
        users = read.schema(USER_VECTORS).parquet(f"{self.root}/{version}/travelers")
        return users, read.schema(ITEM_VECTORS).parquet(f"{self.root}/{version}/destinations")

    def history(self) -> list[str]:
        """The versions served so far, the present one last."""
        try:
            log = self.spark.read.schema(_LOG).option("recursiveFileLookup", "true").json(f"{self.root}/served")
        except AnalysisException:
            return []
        return [r.version for r in log.orderBy("entry").collect()]

    def served(self) -> str | None:
        return (self.history() or [None])[-1]

    def serve(self, version: str) -> None:
        """Serve this version from now on."""
        entry = len(self.history())
        record = self.spark.range(1).select(F.lit(entry).cast("long").alias("entry"), F.lit(version).alias("version"))
        record.coalesce(1).write.json(f"{self.root}/served/{entry:08d}")

    def rollback(self) -> str:
        """Serve the version again that was served before the present one."""
        present = self.served()
        earlier = [x for x in self.history() if x != present]
        if not earlier:
            raise ValueError("no earlier version was served")
        self.serve(earlier[-1])
        return earlier[-1]
