"""Web pages as WARC archives, and archives as a table of chunks.

A payload travels as rows of (record, chunk number, bytes), of at most CHUNK bytes each, both when it is written and when
it is read back. Digests are carried from chunk to chunk, so no Python task ever holds a whole record.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import saved
from strata.llm.uneven import join_uneven

CHUNK = 1 << 20
#: A task begins another archive when the last one has this many bytes.
ARCHIVE_BYTES = 1 << 30
READ = 1 << 16

_RECORD = "page_id string, url string, bytes long, digest string, refers_to string, chunk int, data binary"
_FILES = "file string, records long"
_CHUNKS = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("target_uri", pa.string()),
        ("page_id", pa.string()),
        ("refers_to", pa.string()),
        ("chunk", pa.int32()),
        ("data", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("last", pa.bool_()),
    ]
)
_CHUNKS_SCHEMA = (
    "record_id string, record_type string, target_uri string, page_id string, refers_to string, chunk int, data binary, "
    "payload_bytes long, payload_digest string, last boolean"
)


def records(pages: DataFrame, smallest_revisit: int = 0, chunk_bytes: int = CHUNK) -> DataFrame:
    """One record for each row of ``pages`` (``page_id``, ``url``, ``html``), in chunks: the schema of ``write``.

    Of pages with equal payloads of at least ``smallest_revisit`` bytes, the one with the largest id carries the payload;
    the others refer to it. NULL html is an empty payload, and a NULL id is smaller than any other. A row that occurs
    several times gives as many records.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"), payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload")).withColumn("bytes", F.octet_length("payload").cast("long"))
    page = F.struct("page_id", "url")
    counted = saved(pages.groupBy("page_id", "url", "bytes", "digest").agg(F.count("*").alias("copies")))
    shared = F.col("bytes") >= smallest_revisit
    heads = (
        counted.where(shared)
        .groupBy("digest")
        .agg(F.max(page).alias("head"), F.count("*").alias("rows"), F.sum("copies").alias("n"))
        .where("n > 1")
    )
    is_head = F.col("page_id").eqNullSafe(F.col("head.page_id")) & F.col("url").eqNullSafe(F.col("head.url"))
    repeats = F.explode(F.expr("sequence(1, cast(copies as int))"))
    revisits = (
        join_uneven(counted.where(shared), saved(heads), "digest", "rows", counted.count())
        .withColumn("copies", F.col("copies") - is_head.cast("int"))
        .where("copies > 0")
        .withColumn("copy", repeats)
        .select("page_id", "url", "bytes", "digest", F.coalesce(F.col("head.page_id").cast("string"), F.lit("")).alias("refers_to"))
    )
    large = pages.where(shared).groupBy("digest", "bytes").agg(F.max(page).alias("page"), F.first("payload").alias("payload"))
    responses = large.select("page.*", "bytes", "digest", "payload").unionByName(pages.where(~shared))
    numbers = F.explode(F.expr(f"sequence(0, cast(greatest(bytes - 1, 0) div {chunk_bytes} as int))"))
    chunks = responses.select("*", numbers.alias("chunk")).withColumn(
        "data", F.substring("payload", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes))
    )
    empty = {"chunk": F.lit(0), "data": F.lit(b"")}
    found = chunks.withColumn("refers_to", F.lit(None).cast("string")).drop("payload").unionByName(revisits.withColumns(empty))
    return found.select(F.col("page_id").cast("string").alias("page_id"), "url", "bytes", "digest", "refers_to", "chunk", "data")


def _header(row: dict, date: str) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % row["bytes"]
    revisit = row["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": row["url"],
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Page-ID": row["page_id"],
        "Refers-To-Page-ID": row["refers_to"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + (0 if revisit else row["bytes"]),
    }
    lines = [f"{name}: {_one_line(str(value))}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + http


def _one_line(value: str) -> str:
    """Line breaks would end the field, so they are written as in a URL."""
    return value.replace("\r", "%0D").replace("\n", "%0A")


def write(chunks: DataFrame, folder: str) -> DataFrame:
    """Writes the records in ``chunks`` into compressed archives in ``folder``, which all executors must share.

    A record's chunks must follow one another in order, as ``records`` gives them. Returns one row per archive: ``file``
    and ``records``. A task that is repeated writes new files; only those of the finished attempt are in the result.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root)
        out, name, count, left, member = None, "", 0, 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if not row["chunk"]:
                    if out and out.tell() >= ARCHIVE_BYTES:
                        out.close()
                        yield pa.RecordBatch.from_pylist([{"file": name, "records": count}])
                        out = None
                    if not out:
                        name, count = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.gz", 0
                        out = system.open_output_stream(f"{root.rstrip('/')}/{name.rsplit('/', 1)[1]}", compression=None)
                    member, count = zlib.compressobj(4, zlib.DEFLATED, 31), count + 1
                    left = 0 if row["refers_to"] is not None else row["bytes"]
                    out.write(member.compress(_header(row, date)))
                out.write(member.compress(row["data"]))
                left -= len(row["data"])
                if not left:
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist([{"file": name, "records": count}])

    return saved(chunks.mapInArrow(run, _FILES))


class _Input:
    """Bytes of an archive, inflated as they are asked for; an archive that is not compressed is read as it is."""

    def __init__(self, stream: pa.NativeFile):
        self.stream, self.ready, self.at, self.member = stream, b"", 0, None
        self.raw = stream.read(READ)
        self.packed = self.raw[:2] == b"\x1f\x8b"

    def _more(self) -> bool:
        """Adds a bounded number of bytes to what is ready; False at the end of the archive."""
        found = b""
        while not found:
            self.raw = self.raw or self.stream.read(READ)
            if not self.raw:
                return False
            if not self.packed:
                found, self.raw = self.raw, b""
                continue
            self.member = self.member or zlib.decompressobj(31)
            found = self.member.decompress(self.raw, CHUNK)
            self.raw = self.member.unconsumed_tail or self.member.unused_data
            if self.member.eof:
                self.member = None
        self.ready, self.at = self.ready[self.at :] + found, 0
        return True

    def line(self) -> bytes:
        """The next line without its end; empty at the end of the archive."""
        while (end := self.ready.find(b"\n", self.at)) < 0:
            if not self._more():
                end = len(self.ready)
                break
        found, self.at = self.ready[self.at : end], end + 1
        return found.rstrip(b"\r")

    def ended(self) -> bool:
        return self.at >= len(self.ready) and not self._more()

    def take(self, n: int) -> Iterator[bytes]:
        """The next ``n`` bytes in pieces."""
        while n and not self.ended():
            part = self.ready[self.at : self.at + n]
            self.at += len(part)
            n -= len(part)
            yield part
        if n:
            raise ValueError(f"The archive ends {n} bytes before its last record does")


def _fields(source: _Input) -> dict[str, str]:
    """Header fields up to the empty line, names in lower case."""
    found = {}
    while line := source.line():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def _payload(source: _Input, length: int, is_http: bool, size: int) -> Iterator[bytes]:
    """The record's block in chunks of ``size`` bytes, the last one shorter; of an HTTP message only its body."""
    waiting, head = b"", b""
    for part in source.take(length):
        if is_http:
            head += part
            at = head.find(b"\r\n\r\n")
            if at < 0:
                continue
            part, is_http = head[at + 4 :], False
        waiting += part
        while len(waiting) > size:
            yield waiting[:size]
            waiting = waiting[size:]
    yield waiting


def _read(source: _Input, chunk_bytes: int = CHUNK) -> Iterator[dict]:
    while not source.ended():
        if not source.line().startswith(b"WARC/"):
            continue  # the empty lines after a record
        fields = _fields(source)
        is_http = fields.get("content-type", "").startswith("application/http")
        sha, size, waiting = hashlib.sha1(), 0, None
        row = {
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "target_uri": fields.get("warc-target-uri"),
            "page_id": fields.get("page-id"),
            "refers_to": fields.get("refers-to-page-id"),
        }
        for chunk, data in enumerate(_payload(source, int(fields["content-length"]), is_http, chunk_bytes)):
            if waiting:
                yield waiting | {"last": False}
            sha.update(data)
            size += len(data)
            digest = base64.b32encode(sha.digest()).decode()
            waiting = row | {"chunk": chunk, "data": data, "payload_bytes": size, "payload_digest": digest}
        declared = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        if row["record_type"] == "revisit":
            waiting |= {"payload_bytes": None, "payload_digest": declared or None}
        elif declared and declared != waiting["payload_digest"]:
            raise ValueError(f"The payload of {row['record_id']} does not match its digest")
        yield waiting | {"last": True}


def read(files: DataFrame, chunk_bytes: int = CHUNK) -> DataFrame:
    """The records of all archives named by the column ``file``, one row per chunk of a payload.

    ``chunk`` counts from 0; ``payload_bytes`` and ``payload_digest`` (SHA-1, base 32) cover the payload up to the end of
    the chunk, thus all of it where ``last`` is true. An empty payload is one empty chunk. Revisits have no payload: their
    digest is the declared one, their ``payload_bytes`` NULL. A payload that does not match its declared digest, or an
    archive cut short, is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("file").to_pylist():
                system, path = fs.FileSystem.from_uri(file)
                rows, size = [], 0
                with system.open_input_stream(path, compression=None) as stream:
                    for row in _read(_Input(stream), chunk_bytes):
                        rows.append(row)
                        size += len(row["data"]) + 200
                        if size >= 8 * CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, _CHUNKS)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _CHUNKS)

    return files.select("file").mapInArrow(run, _CHUNKS_SCHEMA)


def summary(chunks: DataFrame) -> DataFrame:
    """One row per record of ``read``: ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full payload,
    ``record_type`` and ``refers_to``, the page whose record holds a revisit's payload (NULL if that has no id)."""
    whole = saved(chunks.where("last").drop("data", "chunk", "last"))
    responses = whole.where("record_type = 'response'").select("payload_digest", "payload_bytes")
    sizes = responses.groupBy("payload_digest").agg(F.max("payload_bytes").alias("payload_bytes"))
    revisits = whole.where("record_type = 'revisit'").drop("payload_bytes")
    numbers = revisits.groupBy("payload_digest").agg(F.count("*").alias("n"))
    found = join_uneven(revisits, sizes.join(numbers, "payload_digest"), "payload_digest", "n", revisits.count()).drop("n")
    found = whole.where("record_type != 'revisit'").unionByName(found)
    refers_to = F.when(F.col("refers_to") != "", F.col("refers_to"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", refers_to.alias("refers_to"))
