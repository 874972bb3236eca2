"""Quality classifier trained by two views that teach each other.

One view sees the text (its words, pairs of neighbouring words, the words' endings and their
repetition), the other what is known about the page (language, source, length and
layout).  Every feature is hashed to a cell, and a cell's weight says how much more often
it stands in good documents than in poor ones.

Both views start from labelled documents.  In each round all documents are scored, and every one
that a view is sure about counts as an example for the other.  Labelled documents that
neither was trained on then weigh the kinds of features and the two views
against each other, which also makes the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlens.llm.text_arrays import SpanHasher, scans, utf8_buffer, word_spans, word_windows
from roamlens.sources.workspace import stored

# At most so many labels are used.
LABELLED = 6000
ROUNDS = 4
# A view passes on documents that it gives at least this probability.
SURE = 0.97
# Cells for words, pairs, endings and repetition; for language, source and four measures of the layout.
TEXT = (1 << 18, 1 << 18, 1 << 12, 2)
PAGE = (1 << 12, 1 << 16, 64, 64, 64, 64)
FIRST = np.cumsum((0, *TEXT, *PAGE))
# Occurrences without a leaning that are added to each cell, so that rare features weigh little.
NEUTRAL = 2.0
# Parts in which the counts of all tasks are added up, and branches that add up some tasks each before.
PARTS, BRANCHES = 16, 256
ACCEPTED_FROM = 0.5

Features = list[tuple[np.ndarray, np.ndarray]]


def features(batch: pa.RecordBatch, row: int, data: np.ndarray, bounds: np.ndarray) -> Features:
    """Per kind of feature, the text and the cell of each occurrence in the texts from `row` on; columns 0 to 2 are lang, source and text."""
    count = len(bounds) - 1
    starts, ends = word_spans(data, bounds)
    firsts = np.searchsorted(starts, bounds)
    docs, words = np.arange(count), np.maximum(np.diff(firsts), 1)
    owner = np.repeat(docs, np.diff(firsts))
    hasher = SpanHasher(data)
    whole = hasher(starts, ends)
    at, pairs = word_windows(whole, firsts, 2)
    again = np.zeros(len(starts), np.uint64)
    again[1:] = (whole[1:] == whole[:-1]) & (owner[1:] == owner[:-1])
    found = [(owner, whole), (owner[at], pairs), (owner, hasher(np.maximum(starts, ends - 2), ends)), (owner, again)]

    for k in range(2):
        names, edges = utf8_buffer(batch.column(k).slice(row, count))
        found.append((docs, SpanHasher(names)(edges[:-1], edges[1:])))
    size = np.diff(bounds)
    lines = np.concatenate(([0], np.cumsum(data == 0x0A)))
    lines = lines[bounds[1:]] - lines[bounds[:-1]] + 1
    for measure, steps in ((size, 4), (size / lines, 4), (words / lines, 4), (size / words, 16)):
        found.append((docs, np.minimum(np.log1p(measure) * steps, 63).astype(np.uint64)))
    sizes = np.array(TEXT + PAGE, np.uint64)
    return [(of, (value % n).astype(np.int64) + first) for (of, value), n, first in zip(found, sizes, FIRST)]


def leanings(found: Features, weights: np.ndarray, count: int) -> np.ndarray:
    """Mean weight of each text's features, one column per kind."""
    sums = [np.bincount(of, weights[cells], minlength=count) for of, cells in found]
    return np.stack([x / np.maximum(np.bincount(of, minlength=count), 1) for x, (of, _) in zip(sums, found)], axis=1)


def weights_of(counts: np.ndarray) -> np.ndarray:
    """Log-odds of each cell from its occurrences in poor (row 0) and good documents (row 1); 0 if it has none."""
    weights = np.zeros(FIRST[-1], "f4")
    for low, high in zip(FIRST, FIRST[1:]):
        total = counts[:, low:high].sum(axis=1, keepdims=True)
        if total.all():
            poor, good = np.log((counts[:, low:high] + NEUTRAL * total / total.sum()) / total)
            weights[low:high] = good - poor
    return weights


def fit(rows: np.ndarray, good: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps; the last weight is the constant."""
    rows = np.hstack([rows, np.ones((len(rows), 1))])
    weights = np.zeros(rows.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (good - p) - ridge * weights
        curve = (rows * (p * (1 - p) + 1e-6)[:, None]).T @ rows + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def logit(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(rows @ weights[:-1] + weights[-1], -30, 30)


@dataclass(frozen=True)
class Model:
    """Weights of the cells, of the kinds of features in the text view and in the page view, and of the two views."""

    cells: np.ndarray
    text: np.ndarray
    page: np.ndarray
    joint: np.ndarray

    def __call__(self, found: Features, count: int) -> list[np.ndarray]:
        seen = leanings(found, self.cells, count)
        views = np.stack([logit(seen[:, : len(TEXT)], self.text), logit(seen[:, len(TEXT) :], self.page)], axis=1)
        return [1 / (1 + np.exp(-x)) for x in (*views.T, logit(views, self.joint))]


@dataclass(frozen=True)
class Labels:
    """Labelled documents by id; those that are held out train neither view."""

    ids: np.ndarray
    good: np.ndarray
    held: np.ndarray

    def places(self, ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Which of the ids have a label, and where it stands."""
        given = ids.fill_null(0).to_numpy()
        at = np.minimum(np.searchsorted(self.ids, given), len(self.ids) - 1)
        known = (self.ids[at] == given) & ids.is_valid().to_numpy(zero_copy_only=False)
        return known, at[known]


def count_cells(documents: DataFrame, labels: Labels, model: Model | None = None) -> np.ndarray:
    """Occurrences of each cell in poor and in good documents.

    Labelled documents count by their label, others for each view by what the other view is sure of.
    """

    def answers(ids: pa.Array, found: Features) -> np.ndarray:
        """Per view and text 0 for poor, 1 for good, -1 for neither."""
        result = np.full((2, len(ids)), -1)
        if model is not None:
            text, page, _ = model(found, len(ids))
            for own, other in zip(result, (page, text)):
                own[other >= SURE] = 1
                own[other <= 1 - SURE] = 0
        known, at = labels.places(ids)
        result[:, known] = np.where(labels.held[at], -1, labels.good[at])
        return result

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, FIRST[-1]), np.int64)
        for batch in batches:
            for row, data, bounds in scans(batch.column(2)):
                found = features(batch, row, data, bounds)
                views = answers(batch.column(3).slice(row, len(bounds) - 1), found)
                for k, (of, cells) in enumerate(found):
                    answer = views[int(k >= len(TEXT))][of]
                    for kind in range(2):
                        np.add.at(counts[kind], cells[answer == kind], 1)
        codec, parts = pa.Codec("zstd", 1), np.array_split(counts.ravel(), PARTS)
        columns = [pa.array(range(PARTS), pa.int32()), pa.array([len(x) for x in parts], pa.int32())]
        columns.append(pa.array([codec.compress(x.tobytes(), asbytes=True) for x in parts], pa.binary()))
        yield pa.RecordBatch.from_arrays(columns, ["part", "cells", "counts"])

    def add(table: pa.Table) -> pa.Table:
        codec, cells = pa.Codec("zstd"), table["cells"][0].as_py()
        total = np.zeros(cells, np.int64)
        for part in table["counts"]:
            total += np.frombuffer(codec.decompress(part.as_buffer(), cells * 8), np.int64)
        packed = pa.Codec("zstd", 1).compress(total.tobytes(), asbytes=True)
        return pa.table([table["part"][:1], table["cells"][:1], pa.array([packed], pa.binary())], ["part", "cells", "counts"])

    rows = documents.select("lang", "source", "text", F.col("doc_id").cast("long"))
    sums = "part int, cells int, counts binary"
    branch = (F.spark_partition_id() % BRANCHES).alias("branch")
    rows = rows.mapInArrow(run, sums).select("*", branch).groupBy("part", "branch").applyInArrow(add, sums)
    rows = sorted(rows.groupBy("part").applyInArrow(add, sums).collect())
    found = b"".join(pa.Codec("zstd").decompress(r["counts"], r["cells"] * 8, asbytes=True) for r in rows)
    return np.frombuffer(found, np.int64).reshape(2, -1) if found else np.zeros((2, FIRST[-1]), np.int64)


def weighed(counts: np.ndarray, sample: DataFrame, labels: Labels) -> Model:
    """A model with the cells' weights from `counts` and all others from the labelled documents held out."""
    weights = weights_of(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in scans(batch.column(2)):
                seen = leanings(features(batch, row, data, bounds), weights, len(bounds) - 1)
                ids = batch.column(3).slice(row, len(seen))
                yield pa.RecordBatch.from_arrays([ids, pa.array([x.tobytes() for x in seen], pa.binary())], ["doc_id", "seen"])

    rows = sample.select("lang", "source", "text", F.col("doc_id").cast("long")).mapInArrow(run, "doc_id long, seen binary")
    found = sorted(rows.collect())
    seen = np.array([np.frombuffer(r["seen"]) for r in found])[labels.held]
    good = labels.good[labels.held].astype(float)
    views = [seen[:, : len(TEXT)], seen[:, len(TEXT) :]]
    own = [fit(x, good) for x in views]
    return Model(weights, *own, fit(np.stack([logit(x, w) for x, w in zip(views, own)], axis=1), good, ridge=0.1))


def train(documents: DataFrame, labels: DataFrame) -> Model | None:
    """A model from all documents and a bounded sample of the labels by hash of the id; None if they lack good or poor documents."""
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = documents.select("doc_id").distinct().join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)
    # The sample has a fixed bound, so its ids can go to every task.
    sample = documents.select("doc_id", "lang", "source", "text").join(F.broadcast(known), "doc_id").dropDuplicates(["doc_id"])
    sample = stored(sample, "labelled")
    rows = sorted((r[0], r[1] > 0) for r in sample.select(F.col("doc_id").cast("long"), "quality").collect())
    ids, good = np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], bool)
    held = np.zeros(len(ids), bool)
    for kind in (False, True):
        held[np.flatnonzero(good == kind)[::3]] = True
    if len(np.unique(good[~held])) < 2:
        return None
    given = Labels(ids, good, held)
    model = weighed(count_cells(sample, given), sample, given)
    for _ in range(ROUNDS):
        model = weighed(count_cells(documents, given, model), sample, given)
    return model


def classify_quality(documents: DataFrame, labels: DataFrame, others: list[str] | None = None) -> DataFrame:
    """Score every document: doc_id, text_score, page_score, quality_score and accepted, then `others`.

    The scores are probabilities of good quality by the text view, the page
    view and both.  Null texts count as empty, null languages and sources as a
    name of their own; repeated rows are scored alike.  Without both good and
    poor labelled documents, scores are null and all documents are accepted.
    """
    model = train(documents, labels)
    names, others = ["text_score", "page_score", "quality_score", "accepted"], others or []
    # Texts are large, so a column that is also asked for goes to the task once.
    sent = ["lang", "source", "text", "doc_id"]
    sent += [c for c in others if c not in sent]
    rows = documents.select(*sent[:3], F.col("doc_id").cast("long").alias("doc_id"), *[F.col(c).alias(f"_{c}") for c in sent[4:]])
    places = [sent.index(c) for c in others]
    schema = documents.select(F.col("doc_id").cast("long").alias("doc_id")).schema
    for name in names:
        schema = schema.add(name, "boolean" if name == "accepted" else "double")
    for field in documents.select(*others).schema:
        schema = schema.add(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in scans(batch.column(2)):
                part = batch.slice(row, len(bounds) - 1)
                if model is None:
                    scores = [pa.nulls(len(part), pa.float64())] * 3 + [pa.array([True] * len(part))]
                else:
                    scores = [pa.array(x) for x in model(features(batch, row, data, bounds), len(part))]
                    scores.append(pa.array(scores[2].to_numpy() >= ACCEPTED_FROM))
                yield pa.RecordBatch.from_arrays([part.column(3), *scores, *[part.column(k) for k in places]], schema.names)

    return rows.mapInArrow(run, schema)
