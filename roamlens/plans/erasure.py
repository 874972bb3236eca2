"""Deletion requests: removing all rows of given travelers from the service's tables.

Each table is replaced in one commit, which also records what the request
removed from it.  A job that stops between two tables can be run again with the
same request: finished tables are left alone and reported as recorded.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlens.sources.tables import RATINGS, TRAVELER_FACTORS, TRAVELERS, UPLOAD_LINES
from roamlens.sources.versioned import VersionedTable

ERASED_FROM = (RATINGS, TRAVELERS, UPLOAD_LINES, TRAVELER_FACTORS)


def belongs_to(table: str, ids: Iterable[int]) -> Column:
    """True for rows of these travelers, false (never null) for all others.

    An upload line is a traveler's if the first number in its first field is
    their id, whatever stands around it and whether or not the line is valid.
    """
    wanted = sorted({int(x) for x in ids})
    if table == UPLOAD_LINES:
        first = F.regexp_extract(F.split_part(F.translate("line", ";", ","), F.lit(","), F.lit(1)), "[0-9]+", 0)
        number = F.regexp_replace(first, "^0+(?=[0-9])", "")
        return F.coalesce(number.isin([str(x) for x in wanted]), F.lit(False))
    return F.coalesce(F.col("user_id").isin(wanted), F.lit(False))


def erase_travelers(
    spark: SparkSession, tables: dict[str, VersionedTable], ids: Iterable[int], request: str
) -> DataFrame:
    """Remove the travelers from each table; one row per table: table_name, rows_removed, rows_kept.

    `request` names the deletion request.  A new request for the same travelers
    finds nothing left to remove, and writes nothing.
    """
    ids = list(ids)
    report = []
    for name, table in tables.items():
        done = [x.rsplit("|", 2) for x in table.head().applied if x.rsplit("|", 2)[0] == request]
        if done:
            report.append((name, int(done[0][1]), int(done[0][2])))
            continue
        rows = table.read()
        theirs = belongs_to(name, ids)
        removed = rows.where(theirs).count()
        kept = rows.count() - removed
        if removed:
            table.commit(rows.where(~theirs), applied=[f"{request}|{removed}|{kept}"])
        report.append((name, removed, kept))
    return spark.createDataFrame(report, "table_name string, rows_removed long, rows_kept long")
