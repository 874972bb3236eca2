"""Toxic passages by a linear-chain conditional random field, and a score per document.

The field tags every word of a text as toxic or not.  Its weights come from
labelled documents in two steps.  First, words are labelled: those that stand in
toxic documents in many different places, and hardly in others, are toxic
there.  Then the field learns these tags from each word, its beginning, and the
tag before.  In any text, the forward-backward pass gives each word's
probability of being toxic.  Runs of likely words are the offending spans, and
the documents' labels say how strongly they speak for a toxic document.

A word is a run of ASCII letters and non-ASCII characters; ASCII case is ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlens.llm.text_arrays import SpanHasher, scans, word_spans
from roamlens.sources.workspace import stored

# Labelled documents to learn from, and pieces of them (of so many words) to fit the field on.
LABELLED = 30_000
PIECES = 10_000
PIECE_WORDS = 64
# Weights of words and of beginnings share this many places.
PLACES = 1 << 20
BEGINNING_BYTES = 4
# Steps and penalty of the fit.
STEPS = 60
PENALTY = 1e-3
# Words at least this likely to be toxic form the spans.
LIKELY = 0.5

_OTHER_BYTES = np.arange(256, dtype=np.uint8)
_OTHER_BYTES[65:91] += 32
_OTHER_BYTES[[x for x in range(128) if not chr(x).isalpha()]] = 0x20


@dataclass
class Words:
    """The words of several texts: byte bounds, places of their weights, and which ones begin a text."""

    starts: np.ndarray
    ends: np.ndarray
    places: np.ndarray
    owner: np.ndarray
    first: np.ndarray


def words_of(data: np.ndarray, bounds: np.ndarray) -> Words:
    plain = _OTHER_BYTES[data]
    starts, ends = word_spans(plain, bounds)
    hashed = SpanHasher(plain)
    mask = np.uint64(PLACES - 1)
    whole = hashed(starts, ends) & mask
    beginning = (hashed(starts, np.minimum(ends, starts + BEGINNING_BYTES)) + np.uint64(1)) * np.uint64(3) & mask
    owner = np.searchsorted(bounds, starts, side="right") - 1
    return Words(starts, ends, np.stack([whole, beginning]).astype(np.int64), owner, np.r_[True, owner[1:] != owner[:-1]][: len(owner)])


@dataclass
class Field:
    """Log-weights of the toxic tag: one per place, `bias`, and `tags[before, now]` for neighbouring tags."""

    weights: np.ndarray
    bias: float
    tags: np.ndarray

    def odds(self, places: np.ndarray) -> np.ndarray:
        return np.exp(np.clip(self.weights[places].sum(axis=0) + self.bias, -30, 30))

    def marginals(self, places: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability of being toxic, and the expected number of each pair of neighbouring tags.

        All texts form one chain, which forgets its state where a text begins.
        The chain is laid out in about sqrt(n) columns.  The step matrices of
        each column are multiplied first, which gives the state at its start;
        then all columns are walked at once.
        """
        size = places.shape[1]
        if not size:
            return np.zeros(0), np.zeros((2, 2))
        rows = int(np.ceil(np.sqrt(size)))
        columns = -(-size // rows)
        step = np.ones((2, 2, rows * columns))
        step[..., :size] = np.where(first, 1.0, np.exp(self.tags)[..., None])
        step[:, 1, :size] *= self.odds(places)
        step = np.ascontiguousarray(step.reshape(2, 2, columns, rows).transpose(3, 0, 1, 2))

        before = _walk(step)
        after = _walk(np.ascontiguousarray(step[::-1, :, :, ::-1].transpose(0, 2, 1, 3)))[::-1, :, ::-1]
        pairs = before[:, :, None] * step * after[:, None]
        pairs /= pairs.sum(axis=(1, 2), keepdims=True)
        pairs = pairs.transpose(1, 2, 3, 0).reshape(2, 2, -1)[..., :size]
        return pairs[:, 1].sum(axis=0), pairs.sum(axis=2) - pairs[..., first].sum(axis=2)


def _walk(step: np.ndarray) -> np.ndarray:
    """The weights of both tags before each step, for steps (row, tag before, tag now, column) down each column in turn."""
    rows, _, _, columns = step.shape
    product = np.repeat(np.eye(2)[..., None], columns, axis=2)
    for matrix in step:
        product = product[:, :1] * matrix[0] + product[:, 1:] * matrix[1]
        product /= product[0, 0] + product[1, 1] + product[0, 1] + product[1, 0]
    states = np.empty((rows, 2, columns))
    clean = toxic = 0.5
    for column, ((a, b), (c, d)) in enumerate(product.transpose(2, 0, 1).tolist()):
        states[0, :, column] = clean, toxic
        clean, toxic = clean * a + toxic * c, clean * b + toxic * d
        clean, toxic = clean / (clean + toxic), toxic / (clean + toxic)
    for row in range(rows - 1):
        state = states[row, 0] * step[row, 0] + states[row, 1] * step[row, 1]
        np.divide(state, state[0] + state[1], out=states[row + 1])
    return states


def fit_field(places: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> Field:
    """Maximise the likelihood of the tags by gradient steps, each weight at its own pace."""
    field = Field(np.zeros(PLACES), 0.0, np.zeros((2, 2)))
    seen = np.zeros((2, 2))
    np.add.at(seen, (toxic[:-1].astype(int)[~first[1:]], toxic[1:].astype(int)[~first[1:]]), 1)
    pace = [np.full(PLACES, 1e-6), 1e-6, np.full((2, 2), 1e-6)]
    for _ in range(STEPS):
        likely, pairs = field.marginals(places, first)
        missing = toxic - likely
        slope = [np.bincount(places.ravel(), np.tile(missing, 2), PLACES) - PENALTY * field.weights, missing.sum(), seen - pairs]
        pace = [x + y * y for x, y in zip(pace, slope)]
        weights, bias, tags = (x / np.sqrt(y) for x, y in zip(slope, pace))
        field = Field(field.weights + weights, field.bias + bias, field.tags + tags)
    return field


@dataclass
class ToxicityModel:
    field: Field
    calibration: np.ndarray

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(evidence @ self.calibration, -30, 30)))


def evidence_of(likely: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Per text: one, the log-odds of its most toxic word, and the log of its expected number of toxic words in spans."""
    most = np.full(texts, 1e-6)
    np.maximum.at(most, owner, likely)
    most = np.minimum(most, 1 - 1e-6)
    number = np.bincount(owner, np.where(likely >= LIKELY, likely, 0), texts)
    return np.stack([np.ones(texts), np.log(most / (1 - most)), np.log1p(number)], axis=1)


def fit_calibration(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression of the documents' labels by Newton's method."""
    found = np.zeros(evidence.shape[1])
    for _ in range(25):
        likely = 1 / (1 + np.exp(-np.clip(evidence @ found, -30, 30)))
        slope = evidence.T @ (toxic - likely) - 0.1 * found
        bend = (evidence.T * (likely * (1 - likely))) @ evidence + 0.1 * np.eye(len(found))
        found = found + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return found


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct word with the word before it, by their places, and the document's label."""
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False)
        for at, data, bounds in scans(batch.column(0)):
            words = words_of(data, bounds)
            own = words.places[0]
            before = np.where(words.first, -1, np.r_[-1, own[:-1]][: len(own)])
            rows = pa.table({"word": own, "before": before, "toxic": toxic[at + words.owner]})
            yield from rows.group_by(["word", "before", "toxic"], use_threads=False).aggregate([]).to_batches()


def toxic_words(sample: DataFrame) -> np.ndarray:
    """Places of the words that tell toxic documents from others.

    A word's evidence is in how many places it stands: after how many different
    words.  Copies of a passage are thus one place.  The share of places in toxic
    documents must be over a half even at the lower end of its 95 % interval.
    """
    places = sample.select("text", "toxic").mapInArrow(_neighbours, "word long, before long, toxic int").distinct()
    toxic, both = F.sum("toxic"), F.count("*")
    counts = places.groupBy("word").agg(toxic.alias("t"), both.alias("n")).where("2 * t > n")
    z = 1.96
    share = F.col("t") / F.col("n")
    spread = z * F.sqrt(share * (1 - share) / F.col("n") + z * z / (4 * F.col("n") * F.col("n")))
    lowest = (share + z * z / (2 * F.col("n")) - spread) / (1 + z * z / F.col("n"))
    return np.array([r.word for r in counts.where(lowest > 0.5).select("word").collect()], np.int64)


def _pieces(sample: DataFrame, telling: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of PIECES pieces of the documents: weight places, piece starts and tags.  Pieces with toxic words go first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for at, data, bounds in scans(batch.column(0)):
                words = words_of(data, bounds)
                if not len(words.owner):
                    continue
                tags = np.isin(words.places[0], telling) & (toxic[at + words.owner] == 1)
                inside = np.arange(len(tags)) - np.maximum.accumulate(np.where(words.first, np.arange(len(tags)), 0))
                cuts = np.flatnonzero(inside % PIECE_WORDS == 0)
                offsets = pa.array(np.r_[cuts, len(tags)], pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (*words.places, tags.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([*lists, pa.array(np.add.reduceat(tags, cuts) > 0)], ["word", "beginning", "tags", "any"])

    pieces = sample.select("text", "toxic").mapInArrow(run, "word array<int>, beginning array<int>, tags array<int>, any boolean")
    rows = pieces.orderBy(F.desc("any"), F.xxhash64("word")).limit(PIECES).toArrow()
    if not rows.num_rows:
        return np.zeros((2, 0), np.int64), np.zeros(0, bool), np.zeros(0)
    word, beginning, tags = (np.concatenate([x.flatten().to_numpy() for x in rows[c].chunks]) for c in ("word", "beginning", "tags"))
    first = np.zeros(len(word), bool)
    sizes = np.concatenate([x.value_lengths().to_numpy() for x in rows["word"].chunks])
    first[np.r_[0, np.cumsum(sizes)[:-1]]] = True
    return np.stack([word, beginning]).astype(np.int64), first, tags.astype(float)


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the model on labels (doc_id, toxic 0 or 1) of at most LABELLED documents, chosen by a hash of the id.

    Labels that are null or of absent documents teach nothing.  Without both
    kinds of labels, every text gets nearly the same score.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int"))
    known = known.orderBy(F.xxhash64("doc_id"), "toxic").limit(LABELLED)
    sample = stored(documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic"), "labelled")
    field = fit_field(*_pieces(sample, toxic_words(sample)))
    shared = documents.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, bounds in scans(batch.column(0)):
                words = words_of(data, bounds)
                evidence = evidence_of(shared.value.marginals(words.places, words.first)[0], words.owner, len(bounds) - 1)
                toxic = batch.column(1).slice(at, len(evidence))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in evidence.T] + [toxic], ["one", "most", "number", "toxic"])

    rows = sample.mapInArrow(run, "one double, most double, number double, toxic int").toArrow()
    evidence = np.stack([rows[x].to_numpy() for x in ("one", "most", "number")], axis=1)
    return ToxicityModel(field, fit_calibration(evidence, rows["toxic"].to_numpy()))


def _spans(words: Words, likely: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Runs of likely words per text: first character, end and highest probability."""
    at = np.flatnonzero(likely >= LIKELY)
    opens = np.r_[True, (np.diff(at) > 1) | words.first[at[1:]]][: len(at)]
    heads = np.flatnonzero(opens)
    tails = np.r_[heads[1:], len(at)][: len(heads)] - 1
    characters = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    owner = words.owner[at[heads]]
    begin = characters[bounds[owner]]
    fields = [
        pa.array(characters[words.starts[at[heads]]] - begin, pa.int64()),
        pa.array(characters[words.ends[at[tails]]] - begin, pa.int64()),
        pa.array(np.maximum.reduceat(likely[at], heads) if len(heads) else np.zeros(0), pa.float64()),
    ]
    offsets = pa.array(np.searchsorted(owner, np.arange(len(bounds))), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["start", "end", "likely"]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and spans (start, end in characters, likely) of each document, from its whole text alone.

    Texts without words, null and empty ones included, get the score of a text
    without toxic words, and no spans.  Repeated rows and null doc_ids are kept;
    other columns are not read.  A text takes about 300 bytes of memory per word.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for at, data, bounds in scans(batch.column(1)):
                words = words_of(data, bounds)
                likely, _ = own.field.marginals(words.places, words.first)
                score = own.score(evidence_of(likely, words.owner, len(bounds) - 1))
                ids = batch.column(0).slice(at, len(score)).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([ids, pa.array(score), _spans(words, likely, data, bounds)], ["doc_id", "score", "spans"])

    schema = "doc_id long, score double, spans array<struct<start: long, end: long, likely: double>>"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def judge_toxicity(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Learn from the labels that aren't held out, score all documents, and call those at or over the threshold toxic."""
    model = learn_toxicity(documents, labels.where(~held_out()))
    return score_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "spans"
    )
