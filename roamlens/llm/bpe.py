"""Byte-pair encoding and decoding of whole texts.

A word's symbols form a doubly linked list.  A priority queue holds the
mergeable neighbours by merge rank, then position; an entry whose symbols have
changed since it was queued is stale and is skipped.  Decoding joins the
vocabulary strings of the ids.

White space never lies inside a token, so texts are cut there, and each task
process remembers the ids of the pieces that it has met.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Pieces, and words, that a task process remembers before it starts anew, and the longest of them in
# characters.  They take about 200 bytes each and at most 600.
REMEMBERED = 500_000
REMEMBERED_LENGTH = 60
# Letters, digits, signs and contractions, by which a tokenizer file's rules are tried.
_TRIAL = "It's 2027: DÉJÀ-vu, we'll SEE\n\t<x> naïve  日本!"
# Printable ASCII and Latin-1 letters: lower-casing and splitting these needs no Unicode tables.
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_PLAIN_WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
# Byte-level vocabularies write the bytes that have no visible Latin-1 character as 256, 257 and so on.
_HIDDEN = [x for x in range(256) if not (33 <= x <= 126 or 161 <= x <= 172 or x >= 174)]
BYTE_CHARACTERS = {byte: 256 + n for n, byte in enumerate(_HIDDEN)}
# Unlike str.split, the tokenizer's pattern does not see these separators as white space.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WHITE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def tokenizer_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer file of `folder`, or of the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pieces_of(text: str) -> list[str]:
    """The text cut at white space."""
    if _SEPARATORS.search(text):
        return [x for x in _WHITE.split(text) if x]
    return text.split()


class WordMerger:
    """Merges the symbols of one word by rank.

    A pair of ids is looked up as left * 2^32 + right, and a queue entry is
    rank * 2^32 + position, so the queue orders plain integers.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list, suffix: str):
        self.inner = {c: x for c, x in vocabulary.items() if len(c) == 1}
        self.final = {c: vocabulary[c + suffix] for c in self.inner if c + suffix in vocabulary}
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for pair in merges:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocabulary[left] << 32 | vocabulary[right]] = len(self.merged)
            self.merged.append(vocabulary[left + right])

    def __call__(self, word: str) -> list[int]:
        """Token ids of a word given in the vocabulary's byte characters."""
        rank_of, merged = self.ranks.get, self.merged
        ids = [*map(self.inner.__getitem__, word)]
        ids[-1] = self.final[word[-1]]
        size = len(ids)
        queue = []
        left = ids[0]
        for at in range(1, size):
            right = ids[at]
            rank = rank_of(left << 32 | right)
            if rank is not None:
                queue.append(rank << 32 | at - 1)
            left = right
        if not queue:
            return ids
        heapify(queue)
        after, before = [*range(1, size + 1)], [*range(-1, size - 1)]
        while queue:
            entry = heappop(queue)
            rank, at = entry >> 32, entry & 0xFFFFFFFF
            right = after[at]
            if right >= size or ids[at] < 0 or rank_of(ids[at] << 32 | ids[right]) != rank:
                continue  # stale: a neighbour was merged meanwhile
            own = ids[at] = merged[rank]
            ids[right] = -1
            beyond = after[at] = after[right]
            if beyond < size:
                before[beyond] = at
                rank = rank_of(own << 32 | ids[beyond])
                if rank is not None:
                    heappush(queue, rank << 32 | at)
            left = before[at]
            if left >= 0:
                rank = rank_of(ids[left] << 32 | own)
                if rank is not None:
                    heappush(queue, rank << 32 | left)
        return [x for x in ids if x >= 0]


class Remembered(dict):
    """Ids of strings as little-endian unsigned 32-bit integers, worked out when first asked for."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, string: str) -> bytes:
        ids = self.encode(string)
        if len(string) <= REMEMBERED_LENGTH:
            self[string] = ids
        return ids


class BytePairCodec:
    """Encodes and decodes by a tokenizer description in the `tokenizers` JSON format.

    The merging and the decoding are done here; with `library_merges` the
    tokenizers library merges words, to the same ids in less time.  Plain words
    are split here too, for vocabularies with word ends in lower case.  A
    description with other rules is refused.
    """

    def __init__(self, description: str, library_merges: bool = False):
        from tokenizers import Tokenizer

        spec = json.loads(description)
        model = spec["model"]
        self.tokenizer = Tokenizer.from_str(description)
        merge = self.tokenizer.model.tokenize
        self.merge = (lambda word: [x.id for x in merge(word)]) if library_merges else WordMerger(model["vocab"], model["merges"], model.get("end_of_word_suffix") or "")
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        names = model["vocab"] | self.special
        self.strings = [""] * (max(names.values()) + 1)
        for name, number in names.items():
            self.strings[number] = name
        longest_first = sorted(self.special, key=len, reverse=True)
        self._cut = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")
        self._words = Remembered(lambda word: array("I", self.merge(word)).tobytes())
        self._pieces = Remembered(self._encode_piece)
        if not model.get("end_of_word_suffix") or self.encode(_TRIAL) != array("I", self.tokenizer.encode(_TRIAL, add_special_tokens=False).ids).tobytes():
            raise ValueError("only tokenizers with word ends, lower case and no white space in tokens can be used")

    def _encode_piece(self, piece: str) -> bytes:
        if _PLAIN.fullmatch(piece) and not self._cut.search(piece):
            words = _PLAIN_WORDS.findall(piece.lower())
            if not piece.isascii():
                words = [x.encode().decode("latin-1").translate(BYTE_CHARACTERS) for x in words]
            return b"".join(map(self._words.__getitem__, words))
        ids = b""
        for part in self._cut.split(piece):
            if part in self.special:
                ids += array("I", [self.special[part]]).tobytes()
            elif part:
                plain = self.tokenizer.normalizer.normalize_str(part)
                for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain):
                    ids += self._words[word]
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        for known in (self._pieces, self._words):
            if len(known) > REMEMBERED:
                known.clear()
        return b"".join(map(self._pieces.__getitem__, pieces_of(text)))

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of the ids, in order, with a space between."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(description: str, library_merges: bool = False) -> BytePairCodec:
    return BytePairCodec(description, library_merges)


def encode_and_decode(spark: SparkSession, documents: DataFrame, tokenizer_file: str, texts: bool = False) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document.

    With `texts`, the columns `ids` (array of int) and `decoded` follow.
    Null and empty texts have no tokens and decode to an empty text; repeated
    rows and null doc_ids are kept as they are; other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", ids array<int>, decoded string" if texts else ""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                for text in part.column(1):
                    ids = own.encode(text.as_py() or "")
                    decoded = own.decode(ids)
                    row = (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
                    rows.append(row + ((np.frombuffer(ids, "<i4"), decoded) if texts else ()))
                kinds = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32()), pa.string()]
                columns = [pa.array(list(x), kind) for x, kind in zip(zip(*rows), kinds)]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids", "decoded"][: len(columns) + 1]
                yield pa.RecordBatch.from_arrays([part.column(0).cast(pa.int64()), *columns], names)

    return documents.select("doc_id", "text").mapInArrow(run, schema)
