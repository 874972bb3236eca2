"""Packing of documents into token sequences along a space-filling curve.

Each document's tokens are hashed to points of a small space, and their mean is
the document's place.  A Hilbert curve puts these places in a line on
which neighbours are alike.  Documents follow each other along the curve, and the stream of their
tokens is cut every LENGTH tokens, so all sequences but the last are full.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamlens.llm.bpe import codec
from roamlens.llm.text_arrays import mix
from roamlens.sources.workspace import stored

LENGTH = 2048
END_ID = 1
DIMENSIONS, BITS = 4, 12
# Places are means of values between -1 and 1; most lie well inside this range.
REACH = 0.5


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of whole-number coordinates below 2^bits."""
    axes = [column.astype(np.int64) for column in cells.T]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for k, axis in enumerate(axes):
            upper = (axis >> bit) & 1 == 1
            # In an upper half the curve runs mirrored; in a lower half two axes change places.
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            if k:
                axes[k] = axis ^ swap
                axes[0] = axes[0] ^ np.where(upper, low, swap)
            else:
                axes[0] = axis ^ np.where(upper, low, 0)
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    turn = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    key = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ turn) >> bit & 1)
    return key


def token_points(size: int) -> np.ndarray:
    """A pseudo-random point between -1 and 1 in each dimension for every token id."""
    numbers = np.arange(size * DIMENSIONS, dtype=np.uint64).reshape(size, DIMENSIONS)
    return (mix(numbers + np.uint64(1)) / 2**63 - 1).astype(np.float32)


def packed_ids(ids: np.ndarray) -> np.ndarray:
    """The ids' low halves, and after them the high halves if any is not zero."""
    halves = ids.astype("<u4").view("<u2").reshape(-1, 2).T
    return halves.ravel() if halves[1].any() else halves[0]


def unpacked_ids(packed: pa.Buffer, count: int) -> np.ndarray:
    halves = np.frombuffer(packed, "<u2").astype("<u4")
    return halves if len(halves) == count else halves[:count] | halves[count:] << 16


def encoded(spark: SparkSession, documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, doc_tokens, curve key and packed ids, the end id included."""
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value, library_merges=True)
        points = token_points(len(own.strings))
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = [np.append(np.frombuffer(own.encode(x.as_py() or ""), "<u4"), END_ID) for x in part.column(1)]
                means = np.stack([points[x].mean(axis=0) for x in ids])
                cells = np.clip((means / REACH + 1) / 2 * 2**BITS, 0, 2**BITS - 1).astype(np.int64)
                columns = [
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array(hilbert_keys(cells, BITS)),
                    pa.array([packed_ids(x).tobytes() for x in ids], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", "doc_tokens", "curve", "ids"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, doc_tokens long, curve long, ids binary")


def places(rows: DataFrame) -> DataFrame:
    """Where each row's tokens begin in the stream of all tokens along the curve: row, begin.

    Rows are sorted by ranges of the curve; a running sum inside each range
    and the totals of the ranges before it give the place.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.select("row", "doc_id", "doc_tokens", "curve").repartitionByRange(parts, "curve", "doc_id", "row")
    ranged = stored(ranged.withColumn("part", F.spark_partition_id()), "curve")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("part").orderBy("curve", "doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumn("sum", F.coalesce(F.sum("doc_tokens").over(inside), F.lit(0)))
    return summed.join(offsets, "part").select("row", (F.col("sum") + F.col("offset")).alias("begin"))


def pack_documents(spark: SparkSession, documents: DataFrame, tokenizer_file: str, with_ids: bool = False) -> DataFrame:
    """The pieces of all documents in sequences of LENGTH tokens.

    Returns doc_id, start (the document's tokens before the piece), length,
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers),
    doc_tokens, sequence_id, offset (in the sequence, without gaps) and on
    request the `ids`.  Null and empty texts are a lone end id.  Repeated rows and rows
    without an id are packed like others; other columns are not read.
    """
    rows = encoded(spark, documents, tokenizer_file).withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows, "tokens")
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    schema += ", ids array<int>" if with_ids else ""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = []
            for doc, count, begin, packed in zip(*batch.columns):
                ids = unpacked_ids(packed.as_buffer(), count.as_py())
                doc, begin, at = doc.as_py(), begin.as_py(), 0
                while at < len(ids):
                    sequence, offset = divmod(begin + at, LENGTH)
                    part = ids[at : at + LENGTH - offset]
                    piece = (doc, at, len(part), zlib.crc32(part), len(ids), sequence, offset)
                    pieces.append((*piece, part.astype("i4")) if with_ids else piece)
                    at += len(part)
            kinds = [pa.int64()] * 7 + [pa.list_(pa.int32())]
            names = [x.split()[0] for x in schema.split(", ")]
            if pieces:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*pieces), kinds)], names)

    placed = rows.join(places(rows), "row").select("doc_id", "doc_tokens", "begin", "ids")
    return placed.mapInArrow(run, schema)
