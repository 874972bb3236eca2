"""Exact join of documents whose sets of 5-word shingles overlap by 75 % or more.

1. Every text becomes a set of shingle fingerprints; documents with equal sets
   count as one from here on.
2. Documents are dealt to groups by short MinHash bands, so that the search can
   be spread over a cluster.  At the threshold a pair misses all bands with odds
   of 3 in 10^10, and with less above it.
3. Inside a group the shingles are hashed into classes, and the counts per class
   are a document's point in an R-tree.  The overlap of two documents is at most
   the sum of the smaller count of each class, which holds for whole branches
   by their largest counts.  Pairs that survive are verified on their sets.

Only what connects documents is kept: a document that has been reached is not
compared again within its group, so a group of copies costs one pass, not all
its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlens.llm.text_arrays import SpanHasher, mix, scans, word_spans, word_windows
from roamlens.operators.components import components
from roamlens.sources.workspace import stored

WIDTH = 5
PERCENT = 75
BANDS, BAND_ROWS = 40, 3
# Bands that are searched first; the others then skip groups that are connected already.
FIRST_BANDS = 6
CLASSES = 64
BRANCHES = 16
# Shingles of one group that a task holds; larger groups are cut into blocks.
GROUP_SHINGLES = 2_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_draw = np.random.default_rng(71)
_FLIPS = _draw.integers(0, 2**63, size=BANDS * BAND_ROWS, dtype=np.uint64)
_FACTORS = _draw.integers(0, 2**63, size=BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each text's distinct shingles, and the n + 1 bounds of the texts in them.

    A text of fewer than WIDTH words has its whole word sequence as the only shingle.
    """
    starts, ends = word_spans(data, bounds)
    words = SpanHasher(_LOWER[data])(starts, ends)
    firsts = np.searchsorted(starts, bounds)
    at, shingles = word_windows(words, firsts, WIDTH)
    owner = np.searchsorted(firsts, at, side="right") - 1
    counts = np.diff(firsts)
    for few in range(1, WIDTH):
        short = np.flatnonzero(counts == few)
        whole = np.full(len(short), few, np.uint64)
        for k in range(few):
            whole = mix(whole * np.uint64(31) + words[firsts[short] + k])
        owner, shingles = np.concatenate([owner, short]), np.concatenate([shingles, whole])
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(bounds)))


def signatures(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, two fingerprints of the whole set, and the MinHash bands (none for an empty set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in scans(batch.column(1)):
                shingles, edges = shingle_sets(data, bounds)
                sizes = np.diff(edges)
                filled = np.flatnonzero(sizes)
                begin = edges[:-1][filled]
                prints = np.zeros((2, len(sizes)), np.uint64)
                bands = np.zeros((len(filled), BANDS), np.uint64)
                if len(filled):
                    prints[0, filled] = np.add.reduceat(mix(shingles), begin)
                    prints[1, filled] = np.add.reduceat(mix(shingles ^ _FLIPS[0]), begin)
                for band in range(BANDS if len(filled) else 0):
                    key = np.full(len(filled), band + 1, np.uint64)
                    for k in range(band * BAND_ROWS, (band + 1) * BAND_ROWS):
                        least = np.minimum.reduceat((shingles ^ _FLIPS[k]) * _FACTORS[k], begin)
                        key = mix(key * np.uint64(31) + least)
                    bands[:, band] = key
                edges = np.concatenate(([0], np.cumsum((sizes > 0) * BANDS))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(sizes)),
                        pa.array(sizes.astype(np.int64)),
                        *[pa.array(x.view(np.int64)) for x in prints],
                        pa.ListArray.from_arrays(edges, bands.ravel().view(np.int64)),
                    ],
                    ["doc_id", "n_shingles", "print_a", "print_b", "bands"],
                )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>")


def sets_of(documents: DataFrame) -> DataFrame:
    """doc_id and its sorted shingle fingerprints, eight bytes each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in scans(batch.column(1)):
                shingles, edges = shingle_sets(data, bounds)
                packed = pa.Array.from_buffers(
                    pa.binary(), len(edges) - 1, [None, pa.py_buffer((edges * 8).astype(np.int32)), pa.py_buffer(shingles)]
                )
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(edges) - 1), packed], ["doc_id", "shingles"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, shingles binary")


class CountTree:
    """R-tree over class counts: each branch knows the largest count per class and its range of set sizes."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.points = np.stack([np.bincount((s % np.uint64(CLASSES)).astype(np.int64), minlength=CLASSES) for s in sets])
        # Sets of like size and like first counts share a branch.
        self.order = np.lexsort((self.points[:, 1], self.points[:, 0], self.sizes))
        self.levels = [(self.points[self.order], self.sizes[self.order], self.sizes[self.order])]
        while len(self.levels[-1][0]) > BRANCHES:
            top, low, high = self.levels[-1]
            cuts = np.arange(0, len(top), BRANCHES)
            self.levels.append((np.maximum.reduceat(top, cuts), np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)))

    def near(self, at: int, open_: np.ndarray) -> np.ndarray:
        """Members still open whose overlap with member `at` may reach the threshold."""
        point, size = self.points[at], self.sizes[at]
        nodes = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            top, low, high = (x[nodes] for x in self.levels[depth])
            bound = np.minimum(np.minimum(top, point).sum(axis=1), np.minimum(high, size))
            # |A and B| >= p |A or B| means |A and B| (100 + p) >= p (|A| + |B|).
            nodes = nodes[bound * (100 + PERCENT) >= PERCENT * (size + low)]
            if depth:
                below = len(self.levels[depth - 1][0])
                nodes = (nodes[:, None] * BRANCHES + np.arange(BRANCHES)).ravel()
                nodes = nodes[nodes < below]
        found = self.order[nodes]
        return found[open_[found]]


def connect(ids: np.ndarray, sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links (id, smallest id) for the connected documents of a group."""
    tree, open_ = CountTree(sets), np.ones(len(ids), bool)
    for first in np.argsort(ids, kind="stable"):
        if not open_[first]:
            continue
        open_[first] = False
        queue = [first]
        while queue:
            at = queue.pop()
            near = tree.near(at, open_)
            if not len(near):
                continue
            joined = np.concatenate([sets[x] for x in near])
            spot = np.minimum(np.searchsorted(sets[at], joined), len(sets[at]) - 1)
            begin = np.concatenate(([0], np.cumsum(tree.sizes[near])[:-1]))
            common = np.add.reduceat((sets[at][spot] == joined).astype(np.int64), begin)
            linked = near[common * (100 + PERCENT) >= PERCENT * (tree.sizes[at] + tree.sizes[near])]
            open_[linked] = False
            queue += linked.tolist()
            for other in linked:
                yield int(ids[other]), int(ids[first])


def links_within(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (high, low) among the members (key, doc_id) of each group."""

    def run(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        found = list(connect(ids, [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]))
        columns = zip(*found) if found else ((), ())
        return pa.table([pa.array(x, pa.int64()) for x in columns], ["high", "low"])

    joined = groups.join(sets, "doc_id").select("key", "doc_id", "shingles")
    return joined.groupBy("key").applyInArrow(run, "high long, low long").where("high > low")


def groups_of(members: DataFrame) -> DataFrame:
    """Groups of at least two open components; of groups with equal members, one.

    Gives per key the number of blocks that the group is cut into, and its smallest member.
    """
    per_key = members.groupBy("key").agg(
        F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("doc_id")).alias("a"),
        F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("b"),
        F.min("doc_id").alias("pivot"),
        F.sum("n_shingles").alias("shingles"),
        F.min("component").alias("lowest"),
        F.max("component").alias("highest"),
    )
    open_ = per_key.where("lowest < highest")
    once = open_.groupBy("n", "a", "b", "pivot", "shingles").agg(F.min("key").alias("key"))
    return once.select("key", "pivot", F.ceil(F.col("shingles") / GROUP_SHINGLES).cast("int").alias("blocks"))


def cut(shingles: Column) -> Column:
    """Number of blocks for so many shingles."""
    return F.greatest(F.lit(1), F.ceil(shingles / GROUP_SHINGLES)).cast("int")


def dealt(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the groups, one key per block.

    A large group is cut into blocks, each with the group's smallest member
    added, which joins most copies.
    """
    block = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    blocks = F.when(F.col("doc_id") == F.col("pivot"), every).otherwise(F.array(block))
    rows = members.join(groups, "key").withColumn("block", F.explode(blocks))
    return rows.select(F.xxhash64("key", "block").alias("key"), "doc_id")


def meetings(members: DataFrame, groups: DataFrame) -> DataFrame:
    """What is still apart in groups of several blocks, one key per meeting.

    The largest component of a group stays in its blocks, since its members are
    connected.  The others are strays: each block of theirs visits each block
    of that component and each other block of strays.  So a million copies with
    a few strays are sent once, not once per block.
    """
    rows = members.join(groups.where("blocks > 1").select("key"), "key")
    parts = rows.groupBy("key", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    largest = F.max_by(F.struct("component", "size"), F.struct("n", "component")).alias("home")
    sizes = parts.groupBy("key").agg(largest, F.sum("size").alias("size")).select(
        "key", F.col("home.component").alias("home"), cut(F.col("home.size")).alias("blocks"), cut(F.col("size") - F.col("home.size")).alias("strays")
    )
    rows = rows.join(sizes, "key").withColumn("at_home", F.col("component") == F.col("home"))
    own, other = F.when(F.col("at_home"), F.col("blocks")).otherwise(F.col("strays")), F.col("other")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(2)), own).cast("int"))
    visited = F.when(F.col("at_home"), F.col("strays")).otherwise(F.col("blocks"))
    across = rows.withColumn("other", F.explode(F.sequence(F.lit(0), visited - 1)))
    home, stray = (F.when(F.col("at_home") == side, F.col("block")).otherwise(other) for side in (True, False))
    across = across.select(F.xxhash64("key", F.lit(0), home, stray).alias("key"), "doc_id")
    among = rows.where("not at_home").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("strays") - 1)))
    among = among.where("strays = 1 or other <> block")
    return across.union(among.select(F.xxhash64("key", F.lit(1), F.least("block", "other"), F.greatest("block", "other")).alias("key"), "doc_id"))


def link_near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Words are lower-cased (A-Z) and split at ASCII white space.  component_id
    is the smallest doc_id that links lead to, the document's own included.
    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows that repeat an id must repeat the text and are reported each; a row
    without an id gets the component of the documents equal to it, or null.
    Other columns are not read.
    """
    signed = stored(signatures(documents), "signatures")
    same = ["n_shingles", "print_a", "print_b"]
    distinct = stored(
        signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands")),
        "distinct",
    )
    ids = distinct.where("first is not null").select(F.col("first").alias("doc_id"), "n_shingles", "bands")

    def members(low: int, high: int, known: DataFrame | None) -> DataFrame:
        rows = ids.select("doc_id", "n_shingles", F.explode(F.slice("bands", low + 1, high - low)).alias("key"))
        if known is None:
            return rows.withColumn("component", F.col("doc_id"))
        rows = rows.join(known.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        return rows.withColumn("component", F.coalesce("component", "doc_id"))

    every = members(0, BANDS, None)
    mates = every.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("key")
    wanted = every.join(mates, "key", "left_semi").select("doc_id").distinct()
    sets = stored(sets_of(documents.join(wanted, "doc_id", "left_semi")).dropDuplicates(["doc_id"]), "sets")

    links, known = None, None
    for low, high in ((0, FIRST_BANDS), (FIRST_BANDS, BANDS)):
        for pairs in (False, True):
            rows = members(low, high, known)
            groups = stored(groups_of(rows), "groups")
            if pairs and groups.where("blocks > 1").isEmpty():
                continue
            met = meetings(rows, groups) if pairs else dealt(rows, groups)
            found = stored(links_within(met, sets), "found")
            links = found if links is None else links.union(found)
            known = components(links)
    return (
        signed.join(distinct.select(*same, "first"), same, "left")
        .join(known.withColumnRenamed("id", "first"), "first", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
    )
