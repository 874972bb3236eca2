"""Loading the rating service's tables.

Every table is a Parquet dataset named after the table inside one base
folder.  The service's tables are read with declared schemas (no
footer-based schema inference or merging); callers select the columns
they need so that only those are scanned, and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Table names of the rating service.
RATINGS = "ratings"
DESTINATIONS = "destinations"
DESTINATION_CATEGORIES = "destination_categories"
DESTINATION_LOCATIONS = "destination_locations"
TRAVELERS = "travelers"
UPLOAD_LINES = "upload_lines"
TRAVELER_FACTORS = "traveler_factors"
DESTINATION_FACTORS = "destination_factors"
TUNING_RUNS = "tuning_runs"
PARAM_GRID = "param_grid"

RATINGS_COLUMNS = ("user_id", "dest_id", "rating", "rated_at", "received_at", "source")

# Declared schemas of the service's tables.
SCHEMAS = {
    RATINGS: "user_id bigint, dest_id bigint, rating double, rated_at timestamp, received_at timestamp, source string",
    DESTINATIONS: "dest_id bigint, name string, country string, added_at timestamp",
    DESTINATION_CATEGORIES: "dest_id bigint, category string",
    DESTINATION_LOCATIONS: "dest_id bigint, region string, latitude double, longitude double",
    TRAVELERS: "user_id bigint, home_country string, joined_at timestamp, primary_style string, secondary_style string",
    UPLOAD_LINES: "file_name string, line_no int, line string",
    TRAVELER_FACTORS: "user_id bigint, features array<float>",
    DESTINATION_FACTORS: "dest_id bigint, features array<float>",
    TUNING_RUNS: "run_id bigint, trial int, rank int, reg_param double, max_iter int, rmse double, finished_at timestamp",
    PARAM_GRID: "trial int, rank int, reg_param double, max_iter int",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of the base folder, with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessors for the tables of one base folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def _load(self, name: str) -> DataFrame:
        return load_table(self.spark, self.base_dir, name)

    @property
    def ratings(self) -> DataFrame:
        return self._load(RATINGS)

    @property
    def destinations(self) -> DataFrame:
        return self._load(DESTINATIONS)

    @property
    def destination_categories(self) -> DataFrame:
        return self._load(DESTINATION_CATEGORIES)

    @property
    def destination_locations(self) -> DataFrame:
        return self._load(DESTINATION_LOCATIONS)

    @property
    def travelers(self) -> DataFrame:
        return self._load(TRAVELERS)

    @property
    def upload_lines(self) -> DataFrame:
        return self._load(UPLOAD_LINES)

    @property
    def traveler_factors(self) -> DataFrame:
        return self._load(TRAVELER_FACTORS)

    @property
    def destination_factors(self) -> DataFrame:
        return self._load(DESTINATION_FACTORS)

    @property
    def tuning_runs(self) -> DataFrame:
        return self._load(TUNING_RUNS)

    @property
    def param_grid(self) -> DataFrame:
        return self._load(PARAM_GRID)
