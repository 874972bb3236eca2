"""How the tokens of two tokenizers line up in the same texts.

A byte-level BPE file (A) and a piece model (B) cut each text into tokens.
Where tokens of both end at the same byte, the text falls into groups; tokens
that share a byte are linked.  How many documents link two ids says which
ids stand for each other, for instance to start one model's embeddings from
another's.

Tasks do this on Arrow columns for many texts at once.  Token lists are
flattened, running sums of the tokens' byte lengths give their ends, and a hash
join on the ends brings both sides together.  Each batch counts its id pairs,
and Spark adds the counts up.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlens.llm.bpe import BYTE_CHARACTERS
from roamlens.llm.text_arrays import scans
from roamlens.sources.workspace import stored

# Bytes of text aligned at once; a longer text is aligned alone, in about 400 bytes of memory per byte.
ALIGNED_BYTES = 1 << 20
# How byte-level vocabularies of this kind split a text into words.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Id pairs, those of most documents, whose counts every task gets (about 50 bytes each).
SHARED_PAIRS = 500_000

_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "a array<int>, b array<int>, links array<int>"
)


@dataclass
class Alignment:
    """`documents`: token, group and link counts per row of the input (see `align_documents`).

    `pairs`: a, b, n_docs (documents that link the two ids), is_best (no other
    b has more documents for this a).
    """

    documents: DataFrame
    pairs: DataFrame


class Vocabulary:
    """The bytes of each token id, and the ids in decimal with each separator that may follow."""

    def __init__(self, tokens: list[bytes], ends_group: str):
        self.tokens = pa.array(tokens, pa.binary())
        self.sizes = np.array([len(x) for x in tokens], np.int64)
        self.written = pa.array([f"{n}{after}" for after in (",", ends_group, "") for n in range(len(tokens))], pa.binary())

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The tokens' bytes, one after the other."""
        return _bytes_of(self.tokens.take(pa.array(ids)))


def _bytes_of(strings: pa.Array) -> np.ndarray:
    data = strings.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


class Aligner:
    """Both tokenizers, read from the contents of their files."""

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        spec = json.loads(byte_level)
        vocabulary, special = spec["model"]["vocab"], {x["content"] for x in spec["added_tokens"]}
        merged = [vocabulary["".join(x.split(" ") if isinstance(x, str) else x)] for x in spec["model"]["merges"]]
        if any(x >= y for x, y in zip(merged, merged[1:])):
            raise ValueError("the ids of a byte-level vocabulary must be in the order of its merges")
        byte_of = {chr(BYTE_CHARACTERS.get(x, x)): x for x in range(256)}
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for name, number in vocabulary.items():
            if name not in special:
                tokens[number] = bytes(map(byte_of.__getitem__, name))
        # Special tokens are left out: their strings in a text are plain text.
        ranks = {x: number for number, x in enumerate(tokens) if x}
        self.first = Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=pieces)
        self.a = Vocabulary(tokens, "|")
        numbers = range(self.second.get_piece_size())
        names = map(self.second.id_to_piece, numbers)
        self.b = Vocabulary(
            [bytes([int(x[3:5], 16)]) if self.second.is_byte(n) else x.replace("▁", " ").encode() for n, x in zip(numbers, names)], ";"
        )

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each tokenizer's ids and their bounds (see `_flat`); none for texts that they don't spell out."""
        spaced = [" " + x if x else "" for x in texts]
        lists = [self.first.encode_ordinary(x) for x in spaced], self.second.encode(texts, num_threads=1)
        sides = [_flat(x) for x in lists]
        spelled = [v.joined(ids) for v, (ids, _) in zip((self.a, self.b), sides)]
        expected = np.frombuffer("".join(spaced).encode(), np.uint8)
        if all(np.array_equal(x, expected) for x in spelled):
            return sides
        for at, text in enumerate(spaced):
            plain = np.frombuffer(text.encode(), np.uint8)
            if not all(np.array_equal(v.joined(np.array(x[at], np.int32)), plain) for v, x in zip((self.a, self.b), lists)):
                lists[0][at] = lists[1][at] = []
        return [_flat(x) for x in lists]


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def _flat(lists: list) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one array, and the n + 1 bounds of the lists in it."""
    bounds = np.cumsum([0, *map(len, lists)])
    return np.fromiter(chain.from_iterable(lists), np.int32, bounds[-1]), bounds


def _side(name: str, ids: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary) -> pa.Table:
    """One row per token: its end in the texts as laid end to end, its text's place and its id."""
    column = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
    ends = pc.cumulative_sum(pa.array(vocabulary.sizes[ids]))
    return pa.table({"end": ends, f"row_{name}": pc.list_parent_indices(column), name: pc.list_flatten(column)})


def align(aligner: Aligner, texts: list[str]) -> tuple[pa.Table, np.ndarray, np.ndarray, list[bytes]]:
    """The linked token pairs (row, a, b, closes) in text order, and per text its A and B tokens and its groups.

    Groups are written as `a1,a2|b1;a3|b2,b3`.

    Between two neighbouring token ends lie bytes of one token of each kind,
    so every such stretch is one link.  `closes` marks those that end a group.
    """
    (ids_a, bounds_a), (ids_b, bounds_b) = aligner.encode(texts)
    side_a, side_b = _side("a", ids_a, bounds_a, aligner.a), _side("b", ids_b, bounds_b, aligner.b)
    met = side_a.join(side_b, "end", join_type="full outer", use_threads=False).sort_by("end")
    closes = pc.and_(pc.is_valid(met["a"]), pc.is_valid(met["b"]))
    links = pa.table({
        "row": pc.fill_null_backward(pc.cast(met["row_a"], pa.int64())),
        "a": pc.fill_null_backward(met["a"]), "b": pc.fill_null_backward(met["b"]), "closes": closes,
    })

    # Each group's A ids and then its B ids: a token's place is its own number plus the other side's tokens before it.
    ends_a, ends_b = side_a["end"].to_numpy(), side_b["end"].to_numpy()
    common = met.filter(closes)["end"].to_numpy()
    group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
    until_a, until_b = np.searchsorted(ends_a, common, "right"), np.searchsorted(ends_b, common, "right")
    place_a = np.arange(len(ends_a)) + np.r_[0, until_b][group_a]
    place_b = np.arange(len(ends_b)) + until_a[group_b]
    after_a = (common[group_a] == ends_a).astype(np.int64)
    after_b = (common[group_b] == ends_b).astype(np.int64)
    after_b[bounds_b[1:][np.diff(bounds_b) > 0] - 1] = 2
    size_a = len(aligner.a.sizes)
    which = np.empty(len(ends_a) + len(ends_b), np.int64)
    which[place_a] = after_a * size_a + side_a["a"].to_numpy()
    which[place_b] = len(aligner.a.written) + after_b * len(aligner.b.sizes) + side_b["b"].to_numpy()
    written = pa.concat_arrays([aligner.a.written, aligner.b.written]).take(pa.array(which))
    starts = np.frombuffer(written.buffers()[1], np.int32)[: len(which) + 1][bounds_a + bounds_b] if len(which) else bounds_a
    whole = _bytes_of(written).tobytes()
    return links, np.diff(bounds_a), np.diff(bounds_b), [whole[x:y] for x, y in zip(starts[:-1], starts[1:])]


def _aligned_batch(aligner: Aligner, ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
    links, n_a, n_b, groups = align(aligner, texts)
    row = links["row"].to_numpy()
    n_groups = np.bincount(row[links["closes"].to_numpy()], minlength=len(texts))
    digests = [hashlib.sha256(x).hexdigest() if x else "" for x in groups]
    pairs = links.group_by(["row", "a", "b"], use_threads=False).aggregate([([], "count_all")]).sort_by("row")
    bounds = pa.array(np.searchsorted(pairs["row"].to_numpy(), np.arange(len(texts) + 1)), pa.int32())
    lists = [pa.ListArray.from_arrays(bounds, pairs[x].combine_chunks().cast(pa.int32())) for x in ("a", "b", "count_all")]
    counts = [pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups, np.bincount(row, minlength=len(texts)))]
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "a", "b", "links"]
    return pa.RecordBatch.from_arrays([ids.cast(pa.int64()), *counts, pa.array(digests, pa.string()), *lists], names)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a batch's documents link each id pair."""
    for batch in batches:
        pairs = pa.table({x: pc.list_flatten(batch.column(x)) for x in ("a", "b")})
        counts = pairs.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")])
        yield from counts.rename_columns(["a", "b", "n_docs"]).to_batches()


def _pair(a: str = "a", b: str = "b") -> Column:
    return F.shiftleft(F.col(a).cast("long"), 32).bitwiseOR(F.col(b).cast("long"))


def _linked_counts(aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per row, n_best and count_sum over its links.

    Pairs that very many documents have would each gather these in one place.
    Their counts go to every task instead, and only rarer pairs are shuffled.
    """
    size = F.length(F.bin("n_docs"))
    larger = 0
    frequent = 1
    for bits, number in sorted(map(tuple, pairs.groupBy(size).count().collect()), reverse=True):
        larger += number
        if larger > SHARED_PAIRS:
            frequent = 2**bits
            break
    counts = pairs.select(_pair().alias("pair"), "n_docs", "is_best")
    shared = F.broadcast(counts.where(F.col("n_docs") >= frequent))
    links = aligned.select("row", F.explode(F.arrays_zip("a", "b", "links")).alias("x")).select(
        "row", _pair("x.a", "x.b").alias("pair"), F.col("x.links").cast("long").alias("links")
    )
    found = links.join(shared, "pair")
    if frequent > 1:
        rest = links.join(shared.select("pair"), "pair", "left_anti")
        found = found.unionByName(rest.join(counts.where(F.col("n_docs") < frequent), "pair"))
    return found.groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("n_docs")).alias("count_sum"),
    )


def align_documents(spark: SparkSession, documents: DataFrame, byte_level_file: str, piece_file: str) -> Alignment:
    """Align both tokenizers over whole texts; a space is put before each text, as the piece model does.

    documents: doc_id, n_a, n_b (tokens), n_groups, n_links (pairs of tokens
    that share a byte), n_best (links to the b that most documents link to
    their a), count_sum (documents with the link's pair, summed over links) and
    groups_sha256 (the groups' ids, see `align`).  Null and empty texts, and
    texts that a tokenizer's tokens don't spell out, have zeros and an empty
    groups_sha256.  Repeated rows and null doc_ids count like all others; other
    columns are not read.
    """
    with open(byte_level_file, encoding="utf-8") as byte_level, open(piece_file, "rb") as pieces:
        files = spark.sparkContext.broadcast((byte_level.read(), pieces.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            for first, _, bounds in scans(batch.column(1), ALIGNED_BYTES):
                part = batch.slice(first, len(bounds) - 1)
                yield _aligned_batch(aligner, part.column(0), [x or "" for x in part.column(1).to_pylist()])

    aligned = documents.select("doc_id", "text").mapInArrow(run, _SCHEMA)
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    pairs = aligned.select("a", "b").mapInArrow(_document_counts, "a int, b int, n_docs long")
    pairs = stored(pairs.groupBy("a", "b").agg(F.sum("n_docs").alias("n_docs")), "pairs")
    most = pairs.groupBy("a").agg(F.max("n_docs").alias("most"))  # at most one row per id of the vocabulary
    pairs = pairs.join(F.broadcast(most), "a").select("a", "b", "n_docs", (F.col("n_docs") == F.col("most")).alias("is_best"))
    sums = _linked_counts(aligned, pairs)
    documents = aligned.drop("a", "b", "links").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return Alignment(documents.select(*columns), pairs)
