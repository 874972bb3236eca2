"""The trie of all conversation prefixes, built by halving its height.

Conversations that begin alike can share the memory and compute of their first
turns.  The trie says which prefixes exist, who shares them and what sharing
saves.  It may be as deep as the longest conversation, so it isn't built turn by
turn.  As in a van Emde Boas layout, a trie of height 2^k is cut at half depth
into an upper trie and the forest below it, and both are cut again in the same
way.  Each cut prefix gets a name, under which its lower trie hangs.  Totals go
the other way: the total of each lower trie is grafted onto the upper one.

Names and totals are merged in any order, so no cut waits for another: the tries
of all heights are cut in the same three shuffles.  A conversation with very
many turns spreads over many rows and tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamlens.sources.workspace import stored

# Consecutive turn numbers that are counted in one window.
NUMBERED_TOGETHER = 4096
# Range of conversation ids that one row of a digest's input covers.
JOINED_IDS = 256


@dataclass
class PrefixTrie:
    """`nodes` has a row per distinct prefix, `ends` one per conversation, at the node where it ends.

    nodes: node (the prefix's 128-bit name), depth, conv_id (smallest member),
    parent_conv_id (the parent's; null for the root), n_convs (members),
    n_children, n_leaves (childless nodes at or below it) and saved_bytes (at
    or below it, UTF-8 bytes of each node's last text, once for every member but one).
    ends: node, conv_id.
    """

    nodes: DataFrame
    ends: DataFrame


def turn_positions(turns: DataFrame, ties: list[str]) -> DataFrame:
    """Number the turns of each conversation from 1, as `position`.

    They go by turn, null first, and turns of equal number by the columns `ties`.
    """
    order = [F.col(x).asc_nulls_first() for x in ["turn", *ties]]
    part = F.coalesce(F.floor(F.col("turn") / NUMBERED_TOGETHER), F.lit(-(2**62)))
    turns = turns.withColumn("_part", part)
    before = Window.partitionBy("conv_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = turns.groupBy("conv_id", "_part").agg(F.count("*").alias("_size"))
    parts = parts.select("conv_id", "_part", F.sum("_size").over(before).alias("_before")).where("_before > 0")
    inside = F.row_number().over(Window.partitionBy("conv_id", "_part").orderBy(*order))
    numbered = turns.withColumn("_at", inside).join(parts, ["conv_id", "_part"], "left")
    return numbered.withColumn("position", F.col("_at") + F.coalesce("_before", F.lit(0))).drop("_part", "_at", "_before")


def _carried(turns: DataFrame, values: list[str], merge: Callable, upward: bool) -> DataFrame:
    """The turns (conv_id, position, height) with each value merged over all turns above, or with `upward` below.

    A turn lies in one trie of each height up to its conversation's.  There,
    one half gives what it merges to, and each turn of the other half takes it.
    """
    cuts = F.explode(F.when(F.col("height") > 0, F.sequence(F.lit(1), "height")))
    halves = turns.select("conv_id", "position", cuts.alias("cut"), *values).select(
        "conv_id", "position", "cut", *values,
        F.expr("shiftright(position, cut)").alias("trie"),
        (F.expr("shiftright(position, cut - 1) & 1") == int(upward)).alias("gives"),
    )
    trie = ["conv_id", "cut", "trie"]
    given = halves.where("gives").groupBy(trie).agg(*[merge(x).alias(x) for x in values])
    taken = halves.where("not gives").select("position", *trie).join(given, trie)
    return taken.groupBy("conv_id", "position").agg(*[merge(x).alias(x) for x in values])


def _named_prefixes(turns: DataFrame) -> DataFrame:
    """The turns with the name of the prefix that each completes (`node`) and of the one before it (`parent`)."""
    above = _carried(turns, ["a", "b"], F.bit_xor, upward=False)
    above = above.select("conv_id", "position", F.struct("a", "b").alias("parent"))
    nothing = F.lit(0).cast("long")
    parent = F.coalesce("parent", F.struct(nothing.alias("a"), nothing.alias("b")))
    node = F.struct(*[F.col(x).bitwiseXOR(parent[x]).alias(x) for x in ("a", "b")])
    named = turns.join(above, ["conv_id", "position"], "left")
    return named.select("conv_id", "position", "height", "is_end", "turn_bytes", node.alias("node"), parent.alias("parent"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie over turns (conv_id, turn, role, text); two turns are equal when role and text are.

    Null roles and texts count as empty.  Turns are ordered by `turn`, null
    first; equal turn numbers in one conversation are put in an order that
    depends on their contents alone, and a repeated row is a further turn.
    Ids in `conversations` (conv_id) count as members of the root even without
    turns.  Rows with a null conv_id belong to no conversation and are left
    out.  Without any conversation there is no node.  Other columns are not read.
    """
    role, text = (F.coalesce(x, F.lit("")) for x in ("role", "text"))
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.octet_length(text).cast("long").alias("turn_bytes"),
        F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256).alias("digest"),
    )
    turns = turn_positions(turns, ["digest"]).select(
        "conv_id", F.col("position").cast("long"), "turn_bytes",
        F.xxhash64("position", "digest").alias("a"), F.xxhash64("digest", "position").alias("b"),
    )
    turns = stored(turns, "turns")
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    nothing = F.lit(0).cast("long")
    roots = ids.distinct().select("conv_id", *[nothing.alias(x) for x in ("position", "turn_bytes", "a", "b")])
    turns = turns.union(roots)
    lasts = turns.groupBy("conv_id").agg(F.max("position").alias("last"))
    height = F.length(F.bin("last")).alias("height")
    turns = turns.join(lasts, "conv_id").select(*turns.columns, height, (F.col("position") == F.col("last")).alias("is_end"))
    prefixes = stored(_named_prefixes(turns), "prefixes")

    nodes = prefixes.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("position").alias("depth"), F.count("*").alias("n_convs"),
        F.first("turn_bytes").alias("turn_bytes"), F.first("parent").alias("parent"),
    )
    nodes = stored(nodes, "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"])

    # A node's smallest member brings its share; no conversation is that of two nodes of one depth.
    shares = nodes.select(
        "conv_id", F.col("depth").alias("position"), (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        (F.col("turn_bytes") * (F.col("n_convs") - 1)).alias("saved_bytes"),
    )
    sums = ["n_leaves", "saved_bytes"]
    shares = prefixes.join(shares, ["conv_id", "position"], "left").fillna(0, sums)
    shares = stored(shares.select("node", "conv_id", "position", "height", *sums), "shares")
    below = _carried(shares, sums, F.sum, upward=True)
    grafted = shares.select("node", "conv_id", "position").join(below, ["conv_id", "position"])
    totals = shares.select("node", *sums).union(grafted.select("node", *sums))
    totals = totals.groupBy("node").agg(*[F.sum(x).alias(x) for x in sums])

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    root = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    nodes = nodes.where("depth > 0").join(parents, "parent").unionByName(root).join(totals, "node").select(
        "node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", *sums
    )
    return PrefixTrie(nodes, prefixes.where("is_end").select("node", "conv_id"))


def digest_ids(ends: DataFrame) -> DataFrame:
    """Per node, `ends_sha256`: the hash of its conv_ids in ascending order, joined by commas.

    A node can have any number of ids.  They arrive in order, a few hundred to
    a row, and are hashed as they pass, so no task holds them all.
    """
    runs = ends.groupBy("node", F.floor(F.col("conv_id") / JOINED_IDS).alias("run")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(x.to_pylist() for x in batch.columns)):
                if node == (a, b):
                    digest.update(b",")
                else:
                    if node is not None:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (a, b), hashlib.sha256()
                digest.update(ids.encode())
            yield _digest_batch(done)
        if node is not None:
            yield _digest_batch([(*node, digest.hexdigest())])

    ordered = runs.repartition("node").sortWithinPartitions("node", "run").select("node.a", "node.b", "ids")
    found = ordered.mapInArrow(run, "a long, b long, ends_sha256 string")
    return found.select(F.struct("a", "b").alias("node"), "ends_sha256")


def _digest_batch(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    kinds = (pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds)], ["a", "b", "ends_sha256"])


def node_report(trie: PrefixTrie) -> DataFrame:
    """The trie's nodes by their smallest member and depth, with a hash of the conversations that end there."""
    nothing = F.lit(hashlib.sha256().hexdigest())
    return trie.nodes.join(digest_ids(trie.ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"), F.coalesce("ends_sha256", nothing).alias("ends_sha256"),
    )
