"""Exact per-traveler top-k over a factor model, computed in blocks.

Scoring every traveler against every destination is a dense matrix
product.  Instead of emitting traveler-destination pairs as rows, the
travelers are hashed into ``n_blocks`` blocks and the destinations into
``n_chunks`` chunks; every (block, chunk) group is one pandas call that
multiplies the two factor matrices with NumPy and keeps the k best per
traveler.  Travelers are copied once per chunk and destinations once per
block, so the shuffle is ``users * n_chunks + items * n_blocks`` rows
and every group holds a bounded number of vectors, however large the
tables grow.  With several chunks, the per-chunk winners (at most
``k * n_chunks`` per traveler) are merged by a window.

Pairs to exclude (for example destinations a traveler already rated)
travel with the traveler rows of the group that owns the pair, so the
exclusion is exact and never needs over-fetching.  Ties in score go to
the smaller destination id.

Inside a group, near travelers are scored together, and only against boxes of
near destinations that can reach their lists (see ``Catalogue``).
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ship this module's code with the tasks that run it, so executors need
# only NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Traveler rows per block and destination rows per chunk (upper bounds).
USER_BLOCK_ROWS = 200_000
ITEM_CHUNK_ROWS = 300_000
# Items per box and users scored together (upper bounds).
BOX_ROWS = 64
USERS_AT_ONCE = 256
# Scoring groups per core when the tables are small.
GROUPS_PER_CORE = 4
# Excluded pairs per group (upper bound on average; hashing spreads them evenly).
GROUP_PAIRS = 2_000_000
# Groups beyond this number share partitions, where they are scored one after another.
MAX_PARTITIONS = 10_000
# Largest score matrix (cells) materialized at once inside a group.
MAX_CELLS = 4_000_000

_OUT_SCHEMA = "_uid long, _rank int, _iid long, _score double, _key double"


def _stack(values) -> np.ndarray:
    if len(values) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=np.float64) for v in values])


def select_top_k(scores: np.ndarray, k: int, floors: np.ndarray | None = None, tie_decimals: int | None = None):
    """Row-wise top k of a score matrix whose columns are in ascending id order.

    Excluded cells hold -inf.  Returns (row, column, rank) arrays with
    ranks 1..k per row; equal scores (after rounding, if asked for) keep column
    order (smaller id first).  `floors` holds a score per row that its k best
    reach, if known; otherwise it is searched for.
    """
    m, n = scores.shape
    if m == 0 or n == 0 or k <= 0:
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, empty
    if floors is None:
        keys = scores if tie_decimals is None else np.round(scores, tie_decimals)
        kk = min(k, n)
        mask = keys >= np.partition(keys, n - kk, axis=1)[:, n - kk, None]
    else:
        mask = scores >= floors[:, None]
    rows, cols = np.divmod(np.flatnonzero(mask), n)
    found = scores[rows, cols]
    rows, cols, found = (x[np.isfinite(found)] for x in (rows, cols, found))
    order = np.lexsort((cols, -found if tie_decimals is None else -np.round(found, tie_decimals), rows))
    rows, cols = rows[order], cols[order]
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    rank = np.arange(rows.size) - np.repeat(starts, np.diff(starts, append=rows.size)) + 1
    keep = rank <= k
    return rows[keep], cols[keep], rank[keep]


def neighbourhoods(vecs: np.ndarray, size: int) -> list[np.ndarray]:
    """Row numbers in groups of at most `size` near vectors, halved again and again where they are widest."""
    parts, done = [np.arange(len(vecs))], []
    while parts:
        part = parts.pop()
        if len(part) <= size:
            done.append(part)
            continue
        inside = vecs[part]
        half = len(part) // 2
        order = np.argpartition(inside[:, np.argmax(np.ptp(inside, axis=0))], half)
        parts += [part[order[:half]], part[order[half:]]]
    return done


def leave_out(scores: np.ndarray, cols: np.ndarray, rows: np.ndarray, items: np.ndarray) -> None:
    """Set the cells of excluded (row, item) pairs to -inf in scores of the items `cols`, which ascend."""
    at = np.minimum(np.searchsorted(cols, items), len(cols) - 1)
    there = cols[at] == items
    scores[rows[there], at[there]] = -np.inf


class Catalogue:
    """Item vectors in boxes, so that the best items of near users are found without scoring all.

    No item scores above the best corner of its box.  Among vectors of length 1,
    a score is 1 - distance^2 / 2, so none scores above the nearest point of a
    ball around its box, which tells much more.  Boxes whose bound lies below a
    score that enough items are known to reach are left out.
    """

    def __init__(self, vecs: np.ndarray, unit: bool = False):
        self.vecs = vecs
        boxes = neighbourhoods(vecs, BOX_ROWS)
        self.order = np.concatenate(boxes)
        self.sizes = np.array([len(box) for box in boxes])
        self.starts = np.cumsum(self.sizes) - self.sizes
        inside = vecs[self.order]
        low, high = (f.reduceat(inside, self.starts, axis=0) for f in (np.minimum, np.maximum))
        self.corners = np.hstack([high, low]).T.copy()
        self.largest = np.abs(vecs).max(axis=0)
        self.centres = (low + high) / 2 if unit else None
        if unit:
            off = ((inside - np.repeat(self.centres, self.sizes, axis=0)) ** 2).sum(axis=1)
            self.radii = np.sqrt(np.maximum.reduceat(off, self.starts))

    def _rows(self, boxes: np.ndarray) -> np.ndarray:
        inside = np.zeros(len(self.sizes), dtype=bool)
        inside[boxes] = True
        return np.sort(self.order[np.repeat(inside, self.sizes)])

    def _bounds(self, users: np.ndarray) -> np.ndarray:
        """A score per user and box that no item of the box exceeds."""
        if self.centres is None:
            return np.hstack([np.maximum(users, 0), np.minimum(users, 0)]) @ self.corners
        away = users @ (-2 * self.centres.T)
        away += (users**2).sum(axis=1)[:, None] + (self.centres**2).sum(axis=1)
        np.sqrt(np.maximum(away, 0, out=away), out=away)
        away -= self.radii
        np.maximum(away, 0, out=away)
        return 1 - away * away / 2

    def worth_scoring(
        self, users: np.ndarray, k: int, slack: float, excluded: tuple | None = None, floors: np.ndarray | None = None
    ) -> np.ndarray:
        """Rows, ascending, that hold the k best items of each user and all within `slack` of them.

        `excluded` holds user and item numbers of pairs that don't count, ascending by
        user.  `floors`, if given, is filled with a score per user that the k best reach.
        """
        left_out, items = excluded or (np.zeros(0, dtype=int), np.zeros(0, dtype=int))
        wanted = k + np.bincount(left_out, minlength=1).max()
        everything = wanted * 2 >= len(self.vecs) or len(self.sizes) == 1
        if everything:
            first = np.arange(len(self.vecs))
        else:
            bounds = self._bounds(users)
            # The boxes that promise most to someone, and enough further ones.
            promising = np.argsort(-bounds.max(axis=0), kind="stable")
            enough = 1 + np.searchsorted(np.cumsum(self.sizes[promising]), 2 * wanted)
            first = self._rows(np.union1d(promising[:enough], np.argmax(bounds, axis=1)))
        reached = np.empty(len(users)) if floors is None else floors
        step = max(1, MAX_CELLS // len(first))
        last = max(len(first) - k, 0)
        for start in range(0, len(users), step):
            scores = users[start : start + step] @ self.vecs[first].T
            here = slice(*np.searchsorted(left_out, [start, start + step]))
            leave_out(scores, first, left_out[here] - start, items[here])
            reached[start : start + step] = np.partition(scores, last, axis=1)[:, last]
        # Sums of products differ in their last digits with the order of adding.
        reached -= slack + 1e-9 * (np.abs(users) @ self.largest)
        return first if everything else self._rows(np.flatnonzero((bounds >= reached[:, None]).any(axis=0)))


def finite_vectors(ids: pd.Series, features: pd.Series):
    """Ids and vectors of the rows whose vectors are finite; others have no score."""
    vectors = _stack(features.to_numpy())
    finite = np.isfinite(vectors).all(axis=1)
    return ids.to_numpy(dtype=np.int64)[finite], vectors[finite]


def _group_top_k(k: int, cosine: bool, tie_decimals: int | None):
    slack = 0.0 if tie_decimals is None else 2 * 10.0**-tie_decimals

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({c: [] for c in ["_uid", "_rank", "_iid", "_score", "_key"]})
        vec_rows = left[left["_f"].notna()]
        seen_rows = left[left["_seen"].notna()]
        if vec_rows.empty or right.empty or k <= 0:
            return empty
        uids, users = finite_vectors(vec_rows["_uid"], vec_rows["_f"])
        items = right.sort_values("_iid", kind="stable")
        iids, vecs = finite_vectors(items["_iid"], items["_f"])
        unorm, inorm = np.ones(len(users)), np.ones(len(vecs))
        if cosine:
            unorm, inorm = np.sqrt((users * users).sum(axis=1)), np.sqrt((vecs * vecs).sum(axis=1))
            uids, users, unorm = uids[unorm > 0], users[unorm > 0], unorm[unorm > 0]
            iids, vecs, inorm = iids[inorm > 0], vecs[inorm > 0], inorm[inorm > 0]
        if len(uids) == 0 or len(iids) == 0:
            return empty
        catalogue = Catalogue(vecs / inorm[:, None], unit=cosine)

        # Near users are scored together, but apart from those with many more excluded items.
        r = pd.Index(uids).get_indexer(seen_rows["_uid"].to_numpy(dtype=np.int64))
        c = pd.Index(iids).get_indexer(seen_rows["_seen"].to_numpy(dtype=np.int64))
        r, c = r[(r >= 0) & (c >= 0)], c[(r >= 0) & (c >= 0)]
        level = np.log2(np.maximum(k + np.bincount(r, minlength=len(uids)), BOX_ROWS)).astype(int)
        batches = []
        for some in (np.flatnonzero(level == x) for x in np.unique(level)):
            batches += [some[near] for near in neighbourhoods(users[some] / unorm[some, None], USERS_AT_ONCE)]
        by_user = np.argsort(r, kind="stable")
        r, c = r[by_user], c[by_user]

        out = []
        for batch in batches:
            first, last = np.searchsorted(r, batch), np.searchsorted(r, batch, side="right")
            row = np.repeat(np.arange(len(batch)), last - first)
            item = c[np.arange(len(row)) + np.repeat(first - np.cumsum(last - first) + last - first, last - first)]
            floors = np.empty(len(batch))
            cols = catalogue.worth_scoring(users[batch] / unorm[batch, None], k, slack, (row, item), floors)
            step = max(1, MAX_CELLS // len(cols))
            for start in range(0, len(batch), step):
                some = batch[start : start + step]
                scores = users[some] @ vecs[cols].T
                if cosine:
                    scores /= unorm[some, None] * inorm[None, cols]
                here = slice(*np.searchsorted(row, [start, start + step]))
                leave_out(scores, cols, row[here] - start, item[here])
                rr, cc, rank = select_top_k(scores, k, floors[start : start + step], tie_decimals)
                score = scores[rr, cc]
                key = score if tie_decimals is None else np.round(score, tie_decimals)
                out.append((uids[some][rr], rank, iids[cols[cc]], score, key))
        found = dict(zip(empty.columns, map(np.concatenate, zip(*out))))
        return pd.DataFrame(found).astype({"_rank": np.int32})

    return run


def top_k_pairs(
    users: DataFrame,
    items: DataFrame,
    k: int,
    *,
    user_col: str = "user_id",
    item_col: str = "dest_id",
    features_col: str = "features",
    exclude: DataFrame | None = None,
    cosine: bool = False,
    tie_decimals: int | None = None,
    n_blocks: int | None = None,
    n_chunks: int | None = None,
) -> DataFrame:
    """The k best items per user by dot product (or cosine), best first.

    ``exclude`` holds (user_col, item_col) pairs that may not be returned;
    pairs may repeat, and those with a null are ignored.
    Returns ``user_col, rank, item_col, score``; a user gets
    min(k, eligible items) rows.  ``tie_decimals`` rounds scores before
    ranking so that near-equal values tie.
    """
    spark = users.sparkSession
    u = users.select(F.col(user_col).cast("long").alias("_uid"), F.col(features_col).alias("_f")).filter(
        F.col("_f").isNotNull()
    )
    i = items.select(F.col(item_col).cast("long").alias("_iid"), F.col(features_col).alias("_f")).filter(
        F.col("_f").isNotNull()
    )
    if n_chunks is None:
        n_chunks = max(1, math.ceil(i.count() / ITEM_CHUNK_ROWS))
    if n_blocks is None:
        # Several groups per core even out the hash placement of groups on partitions.
        groups_wanted = GROUPS_PER_CORE * spark.sparkContext.defaultParallelism
        excluded = 0 if exclude is None else exclude.count()
        n_blocks = max(
            1,
            math.ceil(u.count() / USER_BLOCK_ROWS),
            math.ceil(excluded / (GROUP_PAIRS * n_chunks)),
            groups_wanted // n_chunks,
        )

    def block_of(col):
        return F.pmod(F.xxhash64(col), F.lit(n_blocks)).cast("int")

    def chunk_of(col):
        return F.pmod(F.xxhash64(col), F.lit(n_chunks)).cast("int")

    all_chunks = F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1)))
    all_blocks = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))

    left = u.select(
        block_of(F.col("_uid")).alias("_ub"), all_chunks.alias("_ic"), "_uid", "_f",
        F.lit(None).cast("long").alias("_seen"),
    )
    if exclude is not None:
        pairs = (
            exclude.select(F.col(user_col).cast("long").alias("_uid"), F.col(item_col).cast("long").alias("_seen"))
            .filter(F.col("_uid").isNotNull() & F.col("_seen").isNotNull())
            .dropDuplicates()
        )
        left = left.unionByName(
            pairs.select(
                block_of(F.col("_uid")).alias("_ub"), chunk_of(F.col("_seen")).alias("_ic"), "_uid",
                F.lit(None).cast(u.schema["_f"].dataType).alias("_f"), "_seen",
            )
        )
    right = i.select(all_blocks.alias("_ub"), chunk_of(F.col("_iid")).alias("_ic"), "_iid", "_f")

    # Factor rows are few bytes but each group is a dense matrix product:
    # one partition per group as far as possible, set explicitly so adaptive
    # execution keeps the groups apart.
    groups = min(n_blocks * n_chunks, MAX_PARTITIONS)
    left = left.repartition(groups, "_ub", "_ic")
    right = right.repartition(groups, "_ub", "_ic")
    scored = (
        left.groupBy("_ub", "_ic")
        .cogroup(right.groupBy("_ub", "_ic"))
        .applyInPandas(_group_top_k(k, cosine, tie_decimals), schema=_OUT_SCHEMA)
    )
    if n_chunks > 1:
        w = Window.partitionBy("_uid").orderBy(F.col("_key").desc(), F.col("_iid").asc())
        scored = scored.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k)
    return scored.select(
        F.col("_uid").alias(user_col),
        F.col("_rank").cast("int").alias("rank"),
        F.col("_iid").alias(item_col),
        F.col("_score").alias("score"),
    )


def as_lists(pairs: DataFrame, user_col: str = "user_id", item_col: str = "dest_id") -> DataFrame:
    """Per user, the ranked pairs as an ordered array of (item, score) structs."""
    ordered = F.array_sort(F.collect_list(F.struct("rank", item_col, "score")))
    return pairs.groupBy(user_col).agg(
        F.transform(ordered, lambda s: F.struct(s[item_col].alias(item_col), s["score"].alias("score"))).alias(
            "recommendations"
        )
    )
