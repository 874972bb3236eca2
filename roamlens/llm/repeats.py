"""Removal of long passages that stand earlier in the corpus already.

A byte goes when a string of LENGTH bytes that covers it also starts earlier.
Only the order of equal strings matters, so suffixes are compared to LENGTH
bytes, one bucket at a time, and most are never written down:

* A cover sample stands for all suffixes.  Of the GRAM-byte strings inside a
  LENGTH-byte window the one with the smallest hash is its sample point; equal
  windows have equal points, and neighbouring windows mostly share one.
* Windows that share a point form a run.  Runs are sorted in buckets by the
  point's string and then by a fingerprint of everything that the run covers, which
  settles long ties without looking at the text again.  A run that is not the first of
  its kind is a repeat as a whole.
* Where one string stands in runs that differ, a repeated passage begins or
  ends.  Only there are single windows compared, in buckets of their own.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlens.llm.text_arrays import SpanHasher, mix, scans
from roamlens.sources.workspace import stored

LENGTH = 100
GRAM = 40
# Sorted at once by a task.
BUCKET_BYTES = 16 << 20
# The low bits of a packed (hash, position) hold the position in a scan; a longer text cannot be scanned.
_PLACE_BITS = np.uint64(31)

OPEN, WITNESS, REPEAT, UNSETTLED = range(4)
RUN = np.dtype([("gram", "u4"), ("whole", "u8"), ("doc", "i8"), ("start", "i4"), ("count", "u1"), ("state", "u1")])


def packed(records: np.ndarray) -> bytes:
    """Records field by field, which compresses better than row by row."""
    return b"".join(np.ascontiguousarray(records[name]).tobytes() for name in records.dtype.names)


def unpacked(blobs: pa.ChunkedArray) -> np.ndarray:
    parts = []
    for blob in blobs:
        raw = blob.as_buffer()
        part, at = np.empty(len(raw) // RUN.itemsize, RUN), 0
        for name in RUN.names:
            kind = RUN[name]
            part[name] = np.frombuffer(raw, kind, len(part), at)
            at += kind.itemsize * len(part)
        parts.append(part)
    return np.concatenate(parts)


def runs_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All runs of windows in the texts of a buffer, and the text that each lies in; starts are in the buffer."""
    if np.diff(bounds).max(initial=0) < LENGTH:
        return np.zeros(0, RUN), np.zeros(0, np.int64)
    hasher, span = SpanHasher(data), LENGTH - GRAM + 1
    at = np.arange(len(data) - GRAM + 1)
    grams = hasher(at, at + GRAM)
    least = (grams >> _PLACE_BITS << _PLACE_BITS) | at.astype(np.uint64)
    reach = 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    point = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)

    long = np.flatnonzero(np.diff(bounds) >= LENGTH)
    change = np.zeros(len(point) + 1, np.int64)
    np.add.at(change, bounds[long], 1)
    np.add.at(change, bounds[long + 1] - LENGTH + 1, -1)
    inside = np.cumsum(change)[: len(point)] > 0
    first = inside.copy()
    first[1:] &= ~inside[:-1] | (point[1:] != point[:-1])
    first[bounds[long]] = True
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)

    runs = np.zeros(len(starts), RUN)
    runs["gram"] = (grams[point[starts]] & np.uint64(0xFFFFFFFF)) | np.uint64(1)
    shape = ((point[starts] - starts) * LENGTH + ends - starts).astype(np.uint64)
    runs["whole"] = mix(hasher(starts, ends + LENGTH) ^ mix(shape + np.uint64(1)))
    runs["start"], runs["count"] = starts, ends - starts + 1
    return runs, np.searchsorted(bounds, starts, side="right") - 1


def settle(runs: np.ndarray, single: bool = False) -> np.ndarray:
    """Mark open runs that repeat an earlier one, and those whose sample string also stands in other runs.

    For `single` windows only repeats are marked.  Returns the runs by document and start.
    """
    if not len(runs):
        return runs
    runs = runs[np.lexsort((runs["start"], runs["doc"], runs["whole"], runs["gram"]))]
    new_gram, new_whole = np.ones((2, len(runs)), bool)
    new_gram[1:] = runs["gram"][1:] != runs["gram"][:-1]
    new_whole[1:] = new_gram[1:] | (runs["whole"][1:] != runs["whole"][:-1])
    first = np.flatnonzero(new_whole)[np.cumsum(new_whole) - 1]
    # The same place twice is one document given twice, not a repeat.
    later = (runs["doc"] != runs["doc"][first]) | (runs["start"] != runs["start"][first])
    open_ = runs["state"] == OPEN
    if not single:
        gram = np.cumsum(new_gram) - 1
        mixed = np.bincount(gram, new_whole + 2 * (runs["state"] == WITNESS)) > 1
        runs["state"][open_ & mixed[gram]] = UNSETTLED
    runs["state"][open_ & later] = REPEAT
    return runs[np.lexsort((runs["start"], runs["doc"]))]


def to_buckets(runs: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row per bucket: open runs by sample string, or by content if they have none; settled ones by document."""
    key = np.where(runs["gram"] > 0, runs["gram"], runs["whole"])
    key = np.where(runs["state"] >= REPEAT, runs["doc"].astype(np.uint64), key)
    bucket = mix(key) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    runs, bucket = runs[order], bucket[order]
    cuts = np.flatnonzero(np.concatenate(([len(runs) > 0], bucket[1:] != bucket[:-1]))[: len(runs)])
    blobs = [packed(x) for x in np.split(runs, cuts[1:])] if len(runs) else []
    return pa.RecordBatch.from_arrays([pa.array(bucket[cuts].astype(np.int32)), pa.array(blobs, pa.binary())], ["bucket", "runs"])


def by_document(rows: DataFrame) -> DataFrame:
    """Per document the (start, count) pairs of its repeated and of its unsettled windows; settled runs lie in its bucket."""

    def run(table: pa.Table) -> pa.Table:
        runs = unpacked(table["runs"])
        runs = runs[np.lexsort((runs["start"], runs["doc"]))]
        ids, cuts = np.unique(runs["doc"], return_index=True)
        columns = [[], []]
        for part in np.split(runs, cuts[1:]):
            for column, state in zip(columns, (REPEAT, UNSETTLED)):
                chosen = part[part["state"] == state]
                column.append(np.stack([chosen["start"], chosen["count"].astype("i4")], axis=1).tobytes())
        return pa.table([pa.array(ids, pa.int64()), *[pa.array(x, pa.binary()) for x in columns]], ["doc_id", "repeats", "unsettled"])

    return rows.groupBy("bucket").applyInArrow(run, "doc_id long, repeats binary, unsettled binary")


def find_runs(documents: DataFrame, buckets: int) -> DataFrame:
    """Settle the runs of all documents, first within a batch and then by bucket.

    What a batch can settle alone goes on as a result.  Of a string that stands in several of
    its runs only one witness goes to the string's bucket, so a passage
    that very many documents share does not fill one bucket.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = batch.column(0).to_numpy(), []
            for row, data, bounds in scans(batch.column(1)):
                runs, owner = runs_of(data, bounds)
                runs["doc"], runs["start"] = ids[row + owner], runs["start"] - bounds[owner]
                parts.append(runs)
            runs = settle(np.concatenate(parts)) if parts else np.zeros(0, RUN)
            unsettled = runs[runs["state"] == UNSETTLED]
            _, one = np.unique(unsettled["gram"], return_index=True)
            witnesses = unsettled[one]
            witnesses["state"] = WITNESS
            runs = np.concatenate([runs, witnesses])
            yield to_buckets(runs, buckets)

    rows = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return settled(rows.mapInArrow(run, "bucket int, runs binary"), buckets)


def settled(rows: DataFrame, buckets: int, single: bool = False) -> DataFrame:
    """Settle the open runs of each bucket; the settled ones go to the buckets of their documents."""

    def run(table: pa.Table) -> pa.Table:
        runs = unpacked(table["runs"])
        open_ = runs["state"] < REPEAT
        runs = np.concatenate([settle(runs[open_], single), runs[~open_]])
        return pa.Table.from_batches([to_buckets(runs[runs["state"] >= REPEAT], buckets)])

    return rows.groupBy("bucket").applyInArrow(run, "bucket int, runs binary")


def compressed(documents: DataFrame, others: list[str]) -> DataFrame:
    """doc_id, the packed text (null: empty) and its size, and the other columns; texts then take less room when moved."""
    schema = documents.select(F.col("doc_id").cast("long").alias("doc_id"), *others).schema
    schema = schema.add("size", "long").add("packed", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 1)
        for batch in batches:
            raw = [x.as_buffer() if x.is_valid else b"" for x in batch.column(batch.num_columns - 1)]
            added = [pa.array([len(x) for x in raw], pa.int64()), pa.array([codec.compress(x, asbytes=True) for x in raw], pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], schema.names)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), *others, "text").mapInArrow(run, schema)


def within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... count - 1 for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def unpacked_spans(spans: pa.BinaryScalar) -> np.ndarray:
    """Rows of start and count."""
    return np.frombuffer(spans.as_buffer(), "i4").reshape(-1, 2).astype(np.int64)


def compare_windows(texts: DataFrame, unsettled: DataFrame, buckets: int) -> DataFrame:
    """Settle single windows where runs that share a string differ."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            parts = [np.zeros(0, RUN)]
            for doc, size, text, packed_spans in zip(*batch.columns):
                data = np.frombuffer(codec.decompress(text.as_buffer(), size.as_py()), np.uint8)
                spans = unpacked_spans(packed_spans)
                starts = np.repeat(spans[:, 0], spans[:, 1]) + within(spans[:, 1])
                starts = np.unique(starts[starts + LENGTH <= len(data)])
                windows = np.zeros(len(starts), RUN)
                windows["whole"] = SpanHasher(data)(starts, starts + LENGTH)
                windows["doc"], windows["start"], windows["count"] = doc.as_py(), starts, 1
                parts.append(windows)
            windows = settle(np.concatenate(parts), single=True)
            yield to_buckets(merged(windows), buckets)

    rows = texts.join(unsettled, "doc_id").select("doc_id", "size", "packed", "unsettled")
    return settled(rows.mapInArrow(run, "bucket int, runs binary"), buckets, single=True)


def merged(windows: np.ndarray) -> np.ndarray:
    """Repeated windows that follow each other as runs of up to 200; others as they are."""
    if not len(windows):
        return windows
    follows = np.zeros(len(windows), bool)
    repeat = windows["state"] == REPEAT
    follows[1:] = repeat[1:] & repeat[:-1] & (windows["doc"][1:] == windows["doc"][:-1])
    follows[1:] &= windows["start"][1:] == windows["start"][:-1] + 1
    at = np.arange(len(windows))
    head = np.maximum.accumulate(np.where(follows, 0, at))
    first = np.flatnonzero((at - head) % 200 == 0)
    runs = windows[first].copy()
    runs["count"] = np.diff(np.append(first, len(windows)))
    return runs


def without_repeats(documents: DataFrame, found: DataFrame, others: list[str], with_text: bool) -> DataFrame:
    """Cut the repeated windows out of every document."""
    texts = compressed(documents, others)
    rows = texts.join(found.select("doc_id", "repeats"), "doc_id", "left")
    schema = rows.select("doc_id", *others).schema
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, "long")
    schema = schema.add("kept_sha256", "string")
    schema = schema.add("text", "string") if with_text else schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            results = []
            for size, text, spans in zip(*batch.columns[-3:]):
                data = codec.decompress(text.as_buffer(), size.as_py(), asbytes=True)
                removed = cuts = 0
                if spans.is_valid:
                    starts, counts = unpacked_spans(spans).T
                    change = np.zeros(len(data) + 1, np.int64)
                    np.add.at(change, starts, 1)
                    np.add.at(change, np.minimum(starts + counts + LENGTH - 1, len(data)), -1)
                    gone = np.cumsum(change)[:-1] > 0
                    removed, cuts = int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())
                    data = np.frombuffer(data, np.uint8)[~gone].tobytes()
                result = (size.as_py(), removed, cuts, hashlib.sha256(data).hexdigest())
                results.append((*result, data.decode(errors="ignore")) if with_text else result)
            kinds = [pa.int64()] * 3 + [pa.string()] * 2
            columns = [pa.array(x, kind) for x, kind in zip(zip(*results), kinds)]
            if columns:
                yield pa.RecordBatch.from_arrays([*batch.columns[:-3], *columns], schema.names)

    return rows.select("doc_id", *others, "size", "packed", "repeats").mapInArrow(run, schema)


def remove_repeats(documents: DataFrame, others: list[str] | None = None, with_text: bool = False) -> DataFrame:
    """Remove every byte of a LENGTH-byte string that also starts earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or further left in the
    same one; strings are judged on the input and don't cross documents.
    Returns doc_id, the columns named in `others`, n_bytes, n_removed, n_spans
    (removed stretches), kept_sha256 and, on request, the remaining `text`,
    where a character that was cut in two is dropped.  Null texts are empty.
    Documents without an id are left whole; rows that repeat an id must repeat the text,
    count as one document and are each returned.
    """
    cores = documents.sparkSession.sparkContext.defaultParallelism
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # About one run in 30 bytes.  Buckets send to each other's documents, so more of them than the
    # data and the cores need would only cut the same runs into many more rows.
    buckets = max(4 * cores, math.ceil(size / 30 * RUN.itemsize / BUCKET_BYTES))

    runs = stored(find_runs(documents, buckets), "runs")
    unsettled = by_document(runs).where(F.length("unsettled") > 0)
    windows = stored(compare_windows(compressed(documents, []), unsettled, buckets), "windows")
    return without_repeats(documents, by_document(runs.union(windows)), others or [], with_text)
