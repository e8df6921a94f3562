"""Web archives: one WARC record for each page, and archives read back in chunks.

Archives are gzip files with one member for each record.  A payload that another
record already holds is stored once; the others refer to it.  Reading gives a table
of chunks, so no payload has to fit in memory: each row has the record's id, the
chunk's number and bytes, and the length and SHA-1 of the payload so far.  The last
chunk's are those of the whole payload.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from base64 import b32decode, b32encode
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.staging import saved, table
from scorebook.store.workspace import fresh_dir, make_dirs

CHUNK = 1 << 20  # bytes of a payload in one row
SHARED_BYTES = 1000  # shorter payloads are stored each time
_RECORD = "urn:page:"
_DATE = "1970-01-01T00:00:00Z"


def _head(fields: list[tuple[str, object]], first: str) -> bytes:
    lines = [first, *(f"{k}: {' '.join(str(v).split())}" for k, v in fields if v is not None)]
    return "\r\n".join([*lines, "", ""]).encode()


def write_record(out: BinaryIO, page_id: int | None, url: str | None, payload: memoryview, digest: str, refers_to: int | None, revisit: bool, date: str = _DATE) -> None:
    """Append one record; a revisit keeps the payload's length and digest, not its bytes."""
    http = _head([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))], "HTTP/1.1 200 OK")
    body = memoryview(b"") if revisit else payload
    name = lambda i: f"<{_RECORD}{'' if i is None else i}>"
    out.write(_head([
        ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", name(page_id)), ("WARC-Date", date), ("WARC-Target-URI", url or None),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None),
        ("WARC-Refers-To", name(refers_to) if revisit else None), ("WARC-Payload-Digest", f"sha1:{b32encode(bytes.fromhex(digest)).decode()}"),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(http) + len(body))], "WARC/1.1"))
    out.write(http)
    for at in range(0, len(body), CHUNK):
        out.write(body[at: at + CHUNK])
    out.write(b"\r\n\r\n")


def _fields(source: BinaryIO) -> tuple[dict[str, str], int]:
    """Header fields up to the blank line, and how many bytes they took."""
    fields, size = {}, 0
    while line := source.readline():
        size += len(line)
        if not line.strip():
            break
        key, colon, value = line.decode(errors="replace").partition(":")
        if colon:
            fields[key.lower()] = value.strip()
    return fields, size


def _page(name: str | None) -> int | None:
    """The page that a record's name stands for, or None if another program named it."""
    number = (name or "").strip("<>").removeprefix(_RECORD)
    return int(number) if number.isdecimal() else None


def _hex_digest(value: str | None) -> str | None:
    """A SHA-1 from a header, written in base 32 or 16, as lower-case hex."""
    kind, _, digest = (value or "").partition(":")
    if kind.lower() != "sha1":
        return None
    return b32decode(digest.upper()).hex() if len(digest) == 32 else digest.lower()


def read_records(source: BinaryIO) -> Iterator[dict]:
    """Chunk rows of every page in an uncompressed WARC stream, whoever wrote it.

    Pages are the records of type ``response``, ``resource`` and ``revisit``; others, such as
    ``warcinfo`` and ``request``, are passed over.
    """
    while start := source.readline():
        if not start.strip():
            continue
        record, _ = _fields(source)
        left = int(record["content-length"])
        row = {"page_id": _page(record["warc-record-id"]), "record_type": record["warc-type"], "refers_to": None}
        if row["record_type"] not in ("response", "resource", "revisit"):
            while left and (data := source.read(min(CHUNK, left))):
                left -= len(data)
            continue
        http = {}
        if left and record.get("content-type", "").startswith("application/http"):
            http, size = _fields(source)
            left -= size
        if row["record_type"] == "revisit":
            while left and (data := source.read(min(CHUNK, left))):
                left -= len(data)
            length = http.get("content-length", "")
            yield row | {"refers_to": _page(record.get("warc-refers-to")), "chunk": 0, "data": b"", "bytes": int(length) if length.isdecimal() else None,
                         "sha1": _hex_digest(record.get("warc-payload-digest")), "last": True}
            continue
        sha, read, chunk = hashlib.sha1(), 0, 0
        while True:
            data = source.read(min(CHUNK, left))
            if left and not data:
                raise ValueError(f"record {record['warc-record-id']} ends early")
            sha.update(data)
            left, read = left - len(data), read + len(data)
            yield row | {"chunk": chunk, "data": data, "bytes": read, "sha1": sha.copy().hexdigest(), "last": not left}
            chunk += 1
            if not left:
                break


def _writer(folder: str) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, files, records = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            if files is None and batch.num_rows:
                files, name = arrow_fs.FileSystem.from_uri(path)
                sink = files.open_output_stream(name, compression=None)
            rest = batch.select(["page_id", "url", "sha1", "refers_to", "revisit"]).to_pylist()
            for row, html in zip(rest, batch["html"]):
                with gzip.GzipFile(fileobj=sink, mode="wb", mtime=0) as member:
                    write_record(member, row["page_id"], row["url"], memoryview(html.as_buffer()), row["sha1"], row["refers_to"], row["revisit"])
                records += 1
        if files is not None:
            sink.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "records": records}])

    return write


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to archives in ``folder``.

    Of equal payloads of at least ``SHARED_BYTES`` bytes, the one with the largest ``page_id`` is
    stored and the others revisit it; rows that repeat that ``page_id`` are stored too.  A NULL
    ``html`` is an empty payload.  Returns the archives' ``path`` and number of ``records``; only
    these count, as a task that was repeated may leave a file behind.
    """
    make_dirs(pages.sparkSession, folder)
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html")).withColumn("sha1", F.sha1("html"))
    shared = saved(rows.where(F.octet_length("html") >= SHARED_BYTES).groupBy("sha1")
                   .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n"), "shared")
    revisit = F.col("stored").isNotNull() & ~F.col("stored").eqNullSafe(F.col("page_id"))
    rows = rows.join(shared, "sha1", "left").select(
        "page_id", "url", "html", "sha1", F.when(revisit, F.col("stored")).alias("refers_to"), revisit.alias("revisit"))
    return saved(rows.mapInArrow(_writer(folder), "path string, records long"), "archives")


def read_archives(archives: DataFrame, with_data: bool = True) -> DataFrame:
    """The chunk table of all records in ``archives`` (``path``).

    Columns: ``page_id``, ``record_type``, ``refers_to``, ``chunk``, ``data`` (NULL unless
    ``with_data``), ``bytes`` and ``sha1`` of the payload so far, and ``last``.  In archives that
    other programs wrote, ``page_id`` and ``refers_to`` are NULL.
    """
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("chunk", pa.int64()),
                        ("data", pa.binary()), ("bytes", pa.int64()), ("sha1", pa.string()), ("last", pa.bool_())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            files, name = arrow_fs.FileSystem.from_uri(path)
            with files.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as source:
                rows, held = [], 0
                for row in read_records(source):
                    held += len(row["data"])
                    rows.append(row if with_data else row | {"data": None})
                    if len(rows) == 1000 or held > 4 * CHUNK:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    paths = archives.select("path").repartition(max(1, archives.count()))
    return paths.mapInArrow(read, "page_id long, record_type string, refers_to long, chunk long, data binary, bytes long, sha1 string, last boolean")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back, and return what each record holds."""
    archives = write_archives(table(spark, root, "pages"), fresh_dir(spark, "warc"))
    return (read_archives(archives, with_data=False).where("last")
            .select("page_id", F.col("bytes").alias("payload_bytes"), F.col("sha1").alias("payload_digest"), "record_type", "refers_to"))
