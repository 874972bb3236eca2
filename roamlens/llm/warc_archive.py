"""Pages kept as WARC archives and read back as a table of payload chunks.

Writing appends one gzip member per record to archive files and returns an
index row for each.  Reading streams every payload in chunks of bounded size
as (record, chunk number) rows; each carries the digest of the payload so far,
so the last chunk's digest is the record's, and no record is held whole.

A page whose payload another page has too is written once; the others are
`revisit` records that name the first.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
# An archive file is closed when it has this many bytes.
ARCHIVE_BYTES = 1 << 30
# Packed bytes that one task reads back.
READ_BYTES = 64 << 20
# Equal payloads below this size are stored again.
REVISIT_BYTES = 100
INDEX = "page_id long, archive string, position long, stored_bytes long"
CHUNKS = (
    "page_id long, record_type string, refers_to long, chunk_number int, chunk binary, "
    "bytes_so_far long, digest_so_far string, is_last boolean"
)


def with_first_copy(pages: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """page_id, url, payload, digest, and in `refers_to` the first page with an equal payload, if it is another."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    copied = (
        rows.where(F.octet_length("payload") >= least)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    refers_to = F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to")
    return rows.join(copied, "digest", "left").select("page_id", "url", "payload", "digest", refers_to)


def urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(record_id: str) -> int | None:
    number = record_id[len("<urn:page:") : -1]
    return int(number) if number else None


def record_head(page_id: int | None, url: str, size: int, digest: str, refers_to: int | None) -> bytes:
    """WARC and HTTP header of a page; a revisit keeps the HTTP header and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {urn(page_id)}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (size if refers_to is None else 0)}",
    ]
    if refers_to is not None:
        fields.append(f"WARC-Refers-To: {urn(refers_to)}")
        fields.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return ("\r\n".join(fields) + "\r\n\r\n" + http).encode()


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write archives under `folder`, a URI that all executors reach; return their index (see INDEX).

    A task that runs again writes new files; only files that the returned
    index names belong to the archive, so store the index before using it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, position = None, "", 0
        for batch in batches:
            index = []
            for row in range(batch.num_rows):
                page_id, url, payload, digest, refers_to = (batch.column(c)[row] for c in range(5))
                body = memoryview(payload.as_buffer())
                if out is None:
                    name, position = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                address = "".join((url.as_py() or "").split())
                head = record_head(page_id.as_py(), address, len(body), digest.as_py(), refers_to.as_py())
                packer, stored = zlib.compressobj(1, zlib.DEFLATED, 31), 0
                parts = [head]
                if refers_to.as_py() is None:
                    parts += [body[at : at + CHUNK_BYTES] for at in range(0, len(body), CHUNK_BYTES)]
                for part in [*parts, b"\r\n\r\n"]:
                    stored += out.write(packer.compress(part))
                stored += out.write(packer.flush())
                index.append((page_id.as_py(), name, position, stored))
                position += stored
                if position >= archive_bytes:
                    out.close()
                    out = None
            columns = [pa.array(x, t) for x, t in zip(zip(*index), (pa.int64(), pa.string(), pa.int64(), pa.int64()))]
            if columns:
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "archive", "position", "stored_bytes"])
        if out is not None:
            out.close()

    return pages.mapInArrow(run, INDEX)


def record_stream(file, position: int, stored: int) -> Iterator[bytes]:
    """The unpacked bytes of one record, at most CHUNK_BYTES at a time."""
    file.seek(position)
    unpack = zlib.decompressobj(31)
    while stored and not unpack.eof:
        packed = file.read(min(stored, CHUNK_BYTES))
        if not packed:
            raise EOFError("the archive ends inside a record")
        stored -= len(packed)
        while packed:
            yield unpack.decompress(packed, CHUNK_BYTES)
            packed = unpack.unconsumed_tail
    yield unpack.flush()


def payload_chunks(pieces: Iterator[bytes]) -> Iterator[tuple]:
    """Rows of CHUNKS for one record, from its unpacked bytes."""
    head = b""
    while head.count(b"\r\n\r\n") < 2:
        head += next(pieces)
    warc, http, rest = head.split(b"\r\n\r\n", 2)
    fields = dict(x.split(": ", 1) for x in warc.decode().split("\r\n")[1:])
    size = int(dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:])["Content-Length"])
    page = page_of(fields["WARC-Record-ID"])
    stated = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "revisit":
        yield page, "revisit", page_of(fields["WARC-Refers-To"]), 0, None, size, stated, True
        return
    digest, seen, number = hashlib.sha256(), 0, 0
    while True:
        chunk = rest[: size - seen]
        seen += len(chunk)
        digest.update(chunk)
        if chunk or size == 0:
            if seen == size and digest.hexdigest() != stated:
                raise ValueError(f"the payload of page {page} does not match its digest")
            yield page, "response", None, number, chunk, seen, digest.hexdigest(), seen == size
            number += 1
        if seen == size:
            return
        rest = next(pieces)


def read_chunks(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The archives' payloads as rows of CHUNKS; without `with_payload`, `chunk` is null.

    Give an index that is stored; its rows are dealt out by archive and position.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
        names = [x.split()[0] for x in CHUNKS.split(", ")]
        rows, held, name, file = [], 0, None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["archive"] != name:
                    name = row["archive"]
                    file = store.open_input_file(f"{root}/{name}")
                for chunk in payload_chunks(record_stream(file, row["position"], row["stored_bytes"])):
                    held += len(chunk[4] or b"") if with_payload else 0
                    rows.append(chunk if with_payload else (*chunk[:4], None, *chunk[5:]))
                    if held >= 8 * CHUNK_BYTES or len(rows) >= 5000:
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)

    return index.select("archive", "position", "stored_bytes").mapInArrow(run, CHUNKS)


def archive_pages(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Archive all pages under `folder`, read the archives back and describe every record.

    Returns page_id, payload_bytes, payload_digest (bare SHA-256), record_type
    ('response', or 'revisit' for a payload of at least 100 bytes that a page
    with a smaller id has too) and refers_to.  A null html is an empty
    payload; a null url is an empty address; white space in an address is
    dropped.  Pages without an id, and repeated rows, get records of their own;
    other columns are not read.
    """
    write_archives(with_first_copy(pages), f"{folder}/archives").write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    stored = index.agg(F.sum("stored_bytes")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, stored // READ_BYTES)
    dealt = index.repartitionByRange(tasks, "archive", "position")
    return read_chunks(dealt, f"{folder}/archives", with_payload=False).where("is_last").select(
        "page_id",
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
