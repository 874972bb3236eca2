"""Exact top-k by inner product with an impact-ordered index, score at a time.

Candidates lie in blocks.  A block's postings are cut into segments by the size
of the impact (the component's absolute value), largest first.  Queries add up
the segments one by one.  What is still missing from a score is at most the
query's length times the length of the candidate's unread components, so after
each segment the possible members of the top k are known for sure.  Reading
stops once few are left or nothing is missing, and those are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES = 8192
QUERIES = 1024
# Reading stops when a query has at most this many possible members for each wanted one, on average.
SPARE = 4


def integer_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and floor(scale * x) of each component; vectors with null or non-finite components are left out."""
    usable = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.where(usable & ~F.coalesce(odd, F.lit(True))).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"),
    )


def as_matrix(vectors: pa.ListScalar, width: int = 0) -> np.ndarray:
    """Rows of a list of integer lists; short rows are filled up with zeros."""
    lists = vectors.values
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    sizes = np.diff(lists.offsets.to_numpy())
    width = max(width, int(sizes.max(initial=0)))
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def impact_segments(block: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The block's components by falling power of two, each time with the length of what is left per candidate."""
    size = np.abs(block)
    rest = block.astype(np.float64)
    top = int(size.max(initial=0)).bit_length()
    for power in range(top, 0, -1):
        now = size >> (power - 1) == 1
        rest = np.where(now, 0.0, rest)
        yield np.where(now, block, 0), np.sqrt((rest * rest).sum(axis=1))


def best_of_block(query_ids, queries, ids, block, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query the ids and exact scores of the block's k best (ties: smaller id first), its own id left out."""
    length = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
    # Whole numbers below 2^24 are exact in single precision.
    kind = np.float32 if np.abs(block).max(initial=0) * np.abs(queries).sum(axis=1).max(initial=0) < 2**24 else np.float64
    scores = np.zeros((len(queries), len(block)), kind)
    own = query_ids[:, None] == ids
    scores[own] = -np.inf
    possible = ~own
    wanted = min(k, len(block))
    for segment, rest in impact_segments(block):
        scores += queries.astype(kind) @ segment.T.astype(kind)
        if rest.max(initial=0) * 4 > np.sqrt((block.astype(np.float64) ** 2).sum(axis=1)).max(initial=0):
            continue  # too much is missing to rule anything out
        # A relative 1e-6 covers the rounding of the bounds themselves.
        slack = (length[:, None] * rest * (1 + 1e-6)).astype(kind)
        floor = np.partition(scores - slack, len(block) - wanted, axis=1)[:, len(block) - wanted]
        possible = (scores + slack >= (floor - np.abs(floor) * kind(1e-6))[:, None]) & ~own
        if possible.sum() <= SPARE * k * len(queries):
            break
    for row in range(len(queries)):
        at = np.flatnonzero(possible[row])
        exact = block[at] @ queries[row]
        best = np.lexsort((ids[at], -exact))[:k]
        yield row, ids[at][best], exact[best]


def top_inner_products(embeddings: DataFrame, k: int = 20, every: int = 20, scale: int = 64) -> DataFrame:
    """The k highest-scoring other vectors of every query: query_id, rank, vec_id, score.

    Queries are the vectors whose id is divisible by `every`.  Scores are
    inner products of the scaled whole-number components; ties go to the
    smaller vec_id.  Vectors that are null, hold null or non-finite components
    or have no id take no part; shorter vectors count as filled up with zeros.
    Rows that repeat an id are candidates of their own and one query.
    """
    vectors = integer_vectors(embeddings, scale)
    count = vectors.count()
    blocks, query_blocks = max(1, math.ceil(count / CANDIDATES)), max(1, math.ceil(count / every / QUERIES))

    def packed(rows: DataFrame, number: int, prefix: str) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(number))
        lists = [F.collect_list(c).alias(f"{prefix}_{c}") for c in ("vec_id", "vector")]
        return rows.groupBy(block.alias(f"{prefix}_block")).agg(*lists)

    queries = vectors.where(F.col("vec_id") % every == 0).dropDuplicates(["vec_id"])
    left = packed(queries, query_blocks, "q").withColumn("c_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = packed(vectors, blocks, "c").withColumn("q_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    pairs = left.withColumn("q_block", F.col("q_block").cast("int")).join(
        right.withColumn("c_block", F.col("c_block").cast("int")), ["q_block", "c_block"]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                query_ids, query_rows, ids, block_rows = (batch.column(c)[row] for c in range(4))
                queries, block = as_matrix(query_rows), as_matrix(block_rows)
                width = max(queries.shape[1], block.shape[1])
                queries, block = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, block))
                query_ids, ids = (x.values.to_numpy(zero_copy_only=False) for x in (query_ids, ids))
                found = [(np.full(len(i), query_ids[q]), i, s) for q, i, s in best_of_block(query_ids, queries, ids, block, k)]
                columns = [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    found = pairs.select("q_vec_id", "q_vector", "c_vec_id", "c_vector").mapInArrow(
        run, "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
