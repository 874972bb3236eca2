"""Parsing partner CSV uploads that arrive as text lines.

Each line is cleaned (one trailing carriage return and one leading
byte-order mark dropped), blank lines and header lines are skipped, and
the rest must be exactly three comma-separated fields: two unsigned
decimal ids below 2^63 and a decimal rating on the 0.1 grid in
[1.0, 5.0].  Fields may be padded with spaces and wrapped in one pair of
double quotes.  One anchored pattern takes an acceptable line apart; the
reason is worked out for rejected lines only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlens.functions.ratings import RATING_MAX, RATING_MIN

# The ratings header once spaces are removed and case is ignored.
HEADER_KEY = "userid,destid,rating"
_BOM = "﻿"


# A rating from 1 to 5 with at most one decimal that is not zero.
_RATING = r"0*(?:[1-4](?:\.[0-9]0*)?|5(?:\.0+)?)"
_FIELD = r"\x20*({q}?)({value})\{n}\x20*"
ACCEPTED = (
    r"\A\x{FEFF}?"
    + ",".join(_FIELD.format(q='"', value=v, n=2 * i + 1) for i, v in enumerate(("[0-9]+", "[0-9]+", _RATING)))
    + r"\r?\z"
)


@dataclass
class ParsedUploads:
    accepted: DataFrame
    rejected: DataFrame


def _clean_line(line: Column) -> Column:
    no_cr = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
    return F.when(no_cr.startswith(_BOM), no_cr.substr(F.lit(2), F.length(no_cr))).otherwise(no_cr)


def _clean_field(field: Column) -> Column:
    trimmed = F.trim(field)
    quoted = trimmed.startswith('"') & trimmed.endswith('"') & (F.length(trimmed) >= 2)
    return F.when(quoted, trimmed.substr(F.lit(2), F.length(trimmed) - 2)).otherwise(trimmed)


def _unsigned_id(field: Column) -> Column:
    return F.when(field.rlike(r"\A[0-9]+\z"), field.try_cast("long"))


def parse_upload_lines(
    lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no", text_col: str = "line"
) -> ParsedUploads:
    """Split upload lines into typed ratings and rejected lines with a reason."""
    raw = lines.select(
        F.col(file_col).alias("file_name"), F.col(line_no_col).cast("int").alias("line_no"), F.col(text_col).alias("line")
    )
    user, dest, rating = (F.regexp_extract("line", ACCEPTED, group) for group in (2, 4, 6))
    fits = F.col("line").rlike(ACCEPTED) & user.try_cast("long").isNotNull() & dest.try_cast("long").isNotNull()
    accepted = raw.filter(fits).select(
        "file_name", "line_no", user.try_cast("long").alias("user_id"), dest.try_cast("long").alias("dest_id"),
        rating.try_cast("double").alias("rating"),
    )
    text = _clean_line(F.col("line"))
    skip = (F.trim(text) == "") | (F.lower(F.regexp_replace(text, " ", "")) == HEADER_KEY)
    rejected = raw.filter(~fits & ~skip).select("file_name", "line_no", "line", _reason(F.split(text, ",", -1)).alias("reason"))
    return ParsedUploads(accepted, rejected)


def _reason(fields: Column) -> Column:
    """Why a line is no rating: the first check that its fields fail."""
    number = _clean_field(F.get(fields, 2))
    rating = F.when(number.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), number.try_cast("double"))
    return (
        F.when(F.size(fields) != 3, "field_count")
        .when(_unsigned_id(_clean_field(F.get(fields, 0))).isNull(), "bad_user_id")
        .when(_unsigned_id(_clean_field(F.get(fields, 1))).isNull(), "bad_dest_id")
        .when(rating.isNull(), "bad_rating")
        .when((rating < RATING_MIN) | (rating > RATING_MAX), "rating_out_of_range")
        .otherwise("rating_off_grid")
    )
