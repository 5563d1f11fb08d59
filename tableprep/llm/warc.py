"""Web archives (WARC 1.1): write pages as records, and read archives record by record.

Each record is a gzip member of its own, so a reader can start at any record and needs no
more memory than one record takes. Pages with equal payloads are stored once; the others
are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.llm.storage import open_storage
from tableprep.session import materialize

GZIP = 16 + zlib.MAX_WBITS
READ_BYTES = 1 << 16
BATCH_BYTES = 8 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One record as a gzip member."""
    lines = [f"{name}: {value}" for name, value in [*headers, ("Content-Length", str(len(block)))]]
    pack = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    head = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()
    return b"".join(map(pack.compress, (head, block, b"\r\n\r\n"))) + pack.flush()


def _members(source: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The data of each gzip member of a stream, in parts. A cut-off member raises EOFError."""
    data = source.read(READ_BYTES)
    while data:
        unpack = zlib.decompressobj(GZIP)

        def parts(unpack=unpack, data=data) -> Iterator[bytes]:
            while True:
                yield unpack.decompress(data)
                if unpack.eof:
                    return
                if not (data := source.read(READ_BYTES)):
                    raise EOFError("an archive ends inside a record")

        yield parts()
        data = unpack.unused_data or source.read(READ_BYTES)


def read_records(source: BinaryIO) -> Iterator[Record]:
    """The records of an archive in order, framed by their Content-Length.

    Raises ValueError if a record is malformed or a digest doesn't fit its data.
    """
    for parts in _members(source):
        data = bytearray()
        while (end := data.find(b"\r\n\r\n")) < 0:
            if (part := next(parts, None)) is None:
                raise ValueError("a record's headers have no end")
            data += part
        version, *lines = data[:end].decode().split("\r\n")
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        size = int(headers["content-length"])
        for part in parts:
            data += part
        block = bytes(data[end + 4 : end + 4 + size])
        if not version.startswith("WARC/") or len(block) != size or data[end + 4 + size :] != b"\r\n\r\n":
            raise ValueError(f"a record is framed wrongly: {headers.get('warc-record-id')}")
        if (digest := headers.get("warc-block-digest")) and digest != f"sha1:{payload_digest(block)}":
            raise ValueError(f"a block doesn't fit its digest: {headers.get('warc-record-id')}")
        yield Record(headers, block)


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 256 << 20,
) -> DataFrame:
    """Write a record for each row of ``pages`` below ``folder``; returns (path, n_records).

    Payloads are UTF-8; a null is empty. Of pages with equal payloads of at least
    ``min_revisit_bytes``, the one with the largest id is a ``response`` and the others
    revisit it. Rows that repeat that id are responses too. Pages with null ids are stored
    without a record id; they revisit a page with an id if one has their payload. Null urls
    are left out. Extra columns are ignored. An empty table gives no files.

    The result lists the files of tasks that succeeded. A repeated task writes new files, and
    what a failed one left is never read.
    """
    stamp = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce(payload_col, F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n"))
    known = rows.join(shared.where("n > 1").drop("n"), "digest", "left").drop("digest")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = open_storage(folder)
        task = TaskContext.get()
        out, written = None, []
        try:
            for batch in batches:
                for page, url, payload, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if out is None:
                        name = f"part-{task.partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
                        out = storage.open_output_stream(f"{base}/{name}", compression=None)
                        written.append([f"{folder}/{name}", 0])
                    out.write(_page_record(page, url, payload, first, stamp))
                    written[-1][1] += 1
                    if out.tell() >= max_file_bytes:
                        out.close()
                        out = None
        finally:
            if out is not None:
                out.close()
        yield pa.RecordBatch.from_pydict({"path": [x[0] for x in written], "n_records": [x[1] for x in written]}, pa.schema([("path", pa.string()), ("n_records", pa.int64())]))

    storage, base = open_storage(folder)
    storage.create_dir(base, recursive=True)
    return materialize(known.mapInArrow(write, "path string, n_records long"), "archives")


def _page_record(page, url: str | None, payload: bytes, first, stamp: str) -> bytes:
    revisit = first is not None and page != first
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Date", stamp),
        ("Content-Type", "application/http;msgtype=response"),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("WARC-Block-Digest", f"sha1:{payload_digest(block)}"),
    ]
    if page is not None:
        headers.append(("WARC-Record-ID", f"<{PAGE_URN}{page}>"))
    if url is not None:
        headers.append(("WARC-Target-URI", quote(url, safe=":/?#[]@!$&'()*+,;=%~")))
    if revisit:
        headers += [("WARC-Refers-To", f"<{PAGE_URN}{first}>"), ("WARC-Profile", SAME_PAYLOAD)]
    return write_record(headers, block)


RECORDS = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def read_archives(files: DataFrame) -> DataFrame:
    """A row for each record of the archives in ``files.path``, read in sequence.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also for revisits,
    whose own ``payload`` is null. A response whose payload doesn't fit its digest raises
    ValueError, as do malformed records; a truncated file raises EOFError.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORDS.split(", ")]
        rows, held = [], 0

        def table() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            for path in batch.column(0).to_pylist():
                storage, name = open_storage(path)
                with storage.open_input_stream(name, compression=None) as source:
                    for record in read_records(source):
                        rows.append(_record_row(record))
                        held += len(record.block)
                        if held >= BATCH_BYTES:
                            yield table()
                            rows, held = [], 0
        yield table()

    # Paths are few bytes but much work. A stated number of tasks keeps Spark from merging them.
    return files.select("path").repartition(max(1, files.count()), "path").mapInArrow(read, RECORDS)


def _record_row(record: Record) -> tuple:
    headers, block = record
    kind, digest = headers["warc-type"], headers["warc-payload-digest"].removeprefix("sha1:")
    http, _, payload = block.partition(b"\r\n\r\n")
    if kind == "response" and payload_digest(payload) != digest:
        raise ValueError(f"a payload doesn't fit its digest: {headers.get('warc-record-id')}")
    size = re.search(rb"(?im)^content-length: *(\d+)", http)
    return (
        headers.get("warc-record-id", "").strip("<>") or None,
        kind,
        headers.get("warc-target-uri"),
        headers.get("warc-refers-to", "").strip("<>") or None,
        len(payload) if kind == "response" else int(size[1]),
        digest,
        payload if kind == "response" else None,
    )
