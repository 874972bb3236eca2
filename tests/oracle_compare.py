"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "ratings", "destinations", "destination_categories", "destination_locations", "travelers", "upload_lines",
    "traveler_factors", "destination_factors", "tuning_runs", "param_grid",
)


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("", "")
    if isinstance(v, bool):
        return ("b", str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", f"{v:.9g}" if abs(v) >= 1e-300 else "0")
    if isinstance(v, int):
        return ("i", str(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if hasattr(v, "is_integer") and not isinstance(v, float):
        return ("f", f"{float(v):.9g}")
    return ("s", str(v))


def normalized(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, base_dir: str, sql: str) -> list[str]:
    """Differences between the Spark rows and the SQL rows, as a multiset; empty when equal."""
    cols, expected = duckdb_rows(base_dir, sql)
    problems = []
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in cols]:
        problems.append(f"columns {spark_df.columns} != {cols}")
        return problems
    got = Counter(normalized(tuple(r) for r in spark_df.collect()))
    want = Counter(normalized(expected))
    if sum(got.values()) != sum(want.values()):
        problems.append(f"row count {sum(got.values())} != {sum(want.values())}")
    missing = list((want - got).elements())[:5]
    extra = list((got - want).elements())[:5]
    if missing or extra:
        problems.append(f"missing {missing} extra {extra}")
    return problems
