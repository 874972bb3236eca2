"""Words and hashes of many texts at once, straight from Arrow's UTF-8 buffers.

Tasks get Arrow batches; the texts of a batch lie in one byte buffer, which
NumPy scans without making a Python string per text.  White space means the
six ASCII characters space, tab, line feed, vertical tab, form feed and
carriage return; every other run of characters is a word.  Hashes are 64-bit
fingerprints: a polynomial over the bytes, mixed at the end.  Modulo 2^64 some
regular strings of 1,024 bytes and more have equal polynomials, so long spans
get a digest instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Bytes scanned at once; a longer text is scanned alone.
SCAN_BYTES = 1 << 19
# Spans of more bytes than this are digested.
LONG_SPAN = 256
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, size=256, dtype=np.uint64)


def utf8_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the n + 1 bounds of its texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    bounds = bounds[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def scans(column: pa.Array, most: int = SCAN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The column in runs of whole texts of about `most` bytes: first row, bytes, bounds."""
    data, bounds = utf8_buffer(column)
    row, rows = 0, len(bounds) - 1
    while row < rows:
        stop = int(np.searchsorted(bounds, bounds[row] + most, side="right")) - 1
        stop = min(rows, max(row + 1, stop))
        yield row, data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row]
        row = stop


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte starts and ends of all words; no word crosses a text's bound."""
    ink = ~SPACE[data]
    first, last = ink.copy(), ink.copy()
    first[1:] &= ~ink[:-1]
    last[:-1] &= ~ink[1:]
    filled = bounds[1:] > bounds[:-1]
    edge = bounds[:-1][filled]
    first[edge] = ink[edge]
    edge = bounds[1:][filled] - 1
    last[edge] = ink[edge]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


@lru_cache(maxsize=1)
def _powers_of(size: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.full(size, _BASE, np.uint64)
    back = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
    steps[0] = back[0] = 1
    return np.cumprod(steps, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers_of(max(2 * SCAN_BYTES, 1 << int(size).bit_length()))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SpanHasher:
    """Fingerprints of any byte spans of one buffer, from running sums."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self.forward, self.back = _powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * self.forward[: len(data)], dtype=np.uint64, out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = mix((self.sums[ends] - self.sums[starts]) * self.back[starts])
        for k in np.flatnonzero(ends - starts > LONG_SPAN):
            digest = blake2b(np.ascontiguousarray(self.data[starts[k] : ends[k]]), digest_size=8).digest()
            found[k] = int.from_bytes(digest, "little")
        return found


def word_windows(hashes: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of `width` words inside each text.

    `firsts` holds the n + 1 bounds of the texts in the word list.  Returns
    the index of each run's first word, and its fingerprint.
    """
    if len(hashes) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    count = len(hashes) - width + 1
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + hashes[k : k + count]
    owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    at = np.flatnonzero(owner[:count] == owner[width - 1 :])
    return at, mix(total[at])
