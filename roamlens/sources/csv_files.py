"""Rating and catalogue CSV files.

Ratings files have the header ``userId,destId,rating``; catalogue files
``destId,name``.  Reads use declared schemas, never inference.  Writes
quote a field only when it holds a comma, a double quote or a line
break, doubling inner quotes, and keep outer spaces; a null is an empty
field.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATINGS_HEADER = ("userId", "destId", "rating")
DESTINATIONS_HEADER = ("destId", "name")
_BAD_LINE = "_bad_line"

# Writer and reader options shared by both file kinds.
_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
    "enforceSchema": "false",
}


@dataclass
class CsvRead:
    """Typed rows and the lines that did not parse."""

    rows: DataFrame
    bad_lines: DataFrame

    def bad_line_count(self) -> int:
        return self.bad_lines.count()


def write_ratings_csv(
    ratings: DataFrame,
    path: str,
    mode: str = "errorifexists",
    user_col: str = "user_id",
    item_col: str = "dest_id",
    rating_col: str = "rating",
) -> None:
    """Write ratings as CSV files with a header, one file per partition.

    ``mode="overwrite"`` replaces what the folder holds; the default refuses
    to touch an existing folder.
    """
    out = ratings.select(
        F.col(user_col).alias(RATINGS_HEADER[0]),
        F.col(item_col).alias(RATINGS_HEADER[1]),
        F.col(rating_col).cast("double").alias(RATINGS_HEADER[2]),
    )
    out.write.mode(mode).options(**_WRITE_OPTIONS).csv(path)


def read_ratings_csv(spark: SparkSession, path: str, infer_schema: bool = False) -> CsvRead:
    """Read ratings CSV files with the declared schema and a required header.

    Fields are read as text and converted with ``try_cast``; a line whose
    field count is wrong or whose non-empty field does not convert is
    returned apart in ``bad_lines`` instead of turning into nulls.  Empty
    fields are nulls and ``NaN`` stays NaN.

    ``infer_schema=True`` lets Spark infer the column types instead (an
    extra pass over the files, and unparsable values become nulls); it
    exists for files whose exact types are unknown.
    """
    if infer_schema:
        raw = spark.read.options(**_READ_OPTIONS).option("inferSchema", "true").csv(path)
        rows = raw.select(
            F.col(RATINGS_HEADER[0]).alias("user_id"),
            F.col(RATINGS_HEADER[1]).alias("dest_id"),
            F.col(RATINGS_HEADER[2]).alias("rating"),
        )
        return CsvRead(rows, rows.limit(0).select(F.lit("").alias("line")))
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in RATINGS_HEADER] + [T.StructField(_BAD_LINE, T.StringType())]
    )
    raw = (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS)
        .option("multiLine", "false")  # ratings hold no line breaks, so large files can be split
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _BAD_LINE)
        .csv(path)
    )
    user_text, dest_text, rating_text = (F.col(c) for c in RATINGS_HEADER)
    user = user_text.try_cast("long")
    dest = dest_text.try_cast("long")
    rating = rating_text.try_cast("double")
    bad = (
        F.col(_BAD_LINE).isNotNull()
        | (user_text.isNotNull() & user.isNull())
        | (dest_text.isNotNull() & dest.isNull())
        | (rating_text.isNotNull() & rating.isNull())
    )
    typed = raw.select(
        user.alias("user_id"), dest.alias("dest_id"), rating.alias("rating"),
        bad.alias("_bad"), F.coalesce(F.col(_BAD_LINE), F.concat_ws(",", *RATINGS_HEADER)).alias("_text"),
    )
    rows = typed.filter(~F.col("_bad")).select("user_id", "dest_id", "rating")
    bad_lines = typed.filter(F.col("_bad")).select(F.col("_text").alias("line"))
    return CsvRead(rows, bad_lines)


def write_destinations_csv(
    destinations: DataFrame,
    path: str,
    mode: str = "errorifexists",
    item_col: str = "dest_id",
    name_col: str = "name",
) -> None:
    """Write the catalogue in id order; file names follow the id order.

    ``mode="overwrite"`` replaces what the folder holds; the default refuses
    to touch an existing folder.
    """
    out = destinations.select(
        F.col(item_col).alias(DESTINATIONS_HEADER[0]),
        F.col(name_col).alias(DESTINATIONS_HEADER[1]),
    ).orderBy(DESTINATIONS_HEADER[0])
    out.write.mode(mode).options(**_WRITE_OPTIONS).csv(path)


def read_destinations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue CSV, keeping quoted commas, quotes, spaces and accents."""
    schema = T.StructType(
        [
            T.StructField(DESTINATIONS_HEADER[0], T.LongType()),
            T.StructField(DESTINATIONS_HEADER[1], T.StringType()),
        ]
    )
    raw = spark.read.schema(schema).options(**_READ_OPTIONS).option("mode", "FAILFAST").csv(path)
    return raw.select(
        F.col(DESTINATIONS_HEADER[0]).alias("dest_id"),
        F.col(DESTINATIONS_HEADER[1]).alias("name"),
    )


def written_data_lines(spark: SparkSession, path: str, header: tuple) -> DataFrame:
    """The data lines of CSV files written by this module, with the file they came from.

    Header lines are dropped.  Returns ``file``, ``line``.
    """
    header_line = ",".join(header)
    return (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(F.input_file_name().alias("file"), F.col("value").alias("line"))
        .filter(F.col("line") != header_line)
    )


def numbered_catalogue_lines(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue records numbered from 1 in file-name order, then id order, each as its text in the file.

    Offsets come from per-file counts (one small row per file, so the ordering
    window over them is tiny); within a file, the ids restore the writer's
    order.  A name that holds a line break is one record.
    """
    name = F.coalesce(F.col("name"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(name, F.lit('"'), F.lit('""')), F.lit('"'))
    field = F.when(name.rlike("[,\"\r\n]"), quoted).otherwise(name)
    records = read_destinations_csv(spark, path).select(
        F.input_file_name().alias("file"), "dest_id", F.concat_ws(",", F.col("dest_id").cast("string"), field).alias("line")
    )
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = records.groupBy("file").count().select("file", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("file").orderBy("dest_id")
    return records.join(offsets, "file").select(
        (F.col("_offset") + F.row_number().over(within)).cast("long").alias("position"), "line"
    )
