"""Join helpers for dimension tables that meet skewed fact rows.

Tables read from storage (catalogue, categories, factor tables) are
broadcast only after measuring them under a fixed bound in bytes.  Dimensions
computed by an aggregate in the same plan are not measured (that would
compute them twice): adaptive execution measures their materialized
size at runtime and turns the join into a broadcast join when it is
small, or splits skewed partitions of a shuffle join when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Largest dimension shipped whole to every task.
BROADCAST_MAX_BYTES = 64 << 20


def table_bytes(rows: DataFrame) -> int:
    """About how much memory the rows take: a word per column, and the length of what has no fixed width."""
    size = F.lit(8 * (len(rows.columns) + 2))
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)):
            size = size + F.coalesce(F.octet_length(F.col(f"`{field.name}`").cast("string")), F.lit(0))
    return rows.agg(F.sum(size.cast("long"))).first()[0] or 0


def broadcast_if_small(dim: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark a dimension for broadcast only after measuring it under the bound.

    Above the bound the dimension is returned as is, and the planner uses
    a shuffle join, where adaptive execution splits skewed keys.
    """
    return F.broadcast(dim) if table_bytes(dim) <= max_bytes else dim
