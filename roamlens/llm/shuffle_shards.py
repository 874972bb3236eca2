"""Reproducible shuffle of documents into shards of equal row counts.

Every document gets a global row number, and a Feistel network permutes the
numbers.  The permuted number gives the shard and the slot in it, so any row's
place can be computed from its number, the row count and the seed.

The network works on pairs (high, low) with high below ceil(sqrt(N)); that
square-like domain is at most a few numbers larger than N.  A number that lands
outside of the N rows is sent through the network again until it lands inside
(cycle walking), which keeps the mapping one to one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows numbered together in one window.
BLOCK_ROWS = 100_000
ROUNDS = 6
# A walk leaves the domain's surplus with odds of at least 1 - 1/sqrt(N) a step.
MOST_STEPS = 64


def numbered(rows: DataFrame, key: str, count: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add `row_number`: 0 to count - 1, without sorting all rows in one place.

    Rows are dealt to blocks by a hash of all their columns, counted per block, and
    numbered by `key` inside it.  The order depends on the rows alone, not on
    how they are partitioned.  Equal rows are interchangeable.
    """
    blocks = max(1, math.ceil(count / block_rows))
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64(*rows.columns), F.lit(blocks)))
    sizes = dealt.groupBy("_block").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_block", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_block").orderBy(key, *[c for c in rows.columns if c != key])
    return (
        dealt.withColumn("_at", F.row_number().over(inside) - 1)
        .join(offsets, "_block")
        .select(*rows.columns, (F.col("_offset") + F.col("_at")).alias("row_number"))
    )


def permuted(number: Column, count: int, seed: int) -> Column:
    """The place of row `number` in a pseudo-random order of `count` rows."""
    high = max(1, math.isqrt(max(count - 1, 0)) + 1)
    low = max(1, math.ceil(count / high))

    def once(x: Column) -> Column:
        halves = F.struct((x / F.lit(low)).cast("long").alias("h"), F.pmod(x, F.lit(low)).alias("l"))

        def both(s: Column, k: Column) -> Column:
            h = F.pmod(s["h"] + F.pmod(F.xxhash64(k, s["l"]), F.lit(high)), F.lit(high))
            return F.struct(h.alias("h"), s["l"].alias("l"))

        def other(s: Column, k: Column) -> Column:
            return F.struct(s["h"].alias("h"), F.pmod(s["l"] + F.pmod(F.xxhash64(k, s["h"]), F.lit(low)), F.lit(low)).alias("l"))

        keys = F.array(*[F.lit(seed * ROUNDS + k).cast("long") for k in range(ROUNDS)])
        return F.aggregate(keys, halves, lambda s, k: other(both(s, k), k), lambda s: s["h"] * F.lit(low) + s["l"])

    first = once(number)
    walk = F.aggregate(
        F.sequence(F.lit(1), F.lit(MOST_STEPS)), first, lambda x, _: F.when(x < count, x).otherwise(once(x))
    )
    return F.when(first < count, first).otherwise(walk)


def shuffle_into_shards(documents: DataFrame, shards: int = 24, seed: int = 17) -> DataFrame:
    """Shard and slot of every document; shard sizes differ by one row at most.

    Returns doc_id, size (UTF-8 bytes of the text, null: none, plus 8),
    text_crc32 (null text: that of no bytes), law ('rows'), shard, slot
    (gapless from 0 in each shard), grown_shard (null: all rows move when the
    shard count changes) and row_number.  Repeated rows and null doc_ids get
    places of their own; other columns are not read; no rows give no rows.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    count = documents.count()
    place = numbered(rows, "doc_id", count).withColumn("place", permuted(F.col("row_number"), count, seed))
    fits = F.when(F.col("place") < count, F.col("place")).otherwise(F.raise_error(F.lit("a walk did not end")))
    return place.withColumn("place", fits).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )
