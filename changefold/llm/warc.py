"""Writes web pages as WARC archives and reads archives back.

Every record is a gzip member of its own, so a reader can stream an archive
with incremental decompression and bounded memory.  A page is a ``response``
record: an HTTP header block and the payload.  Of equal payloads only the one
with the smallest id is stored; the others are ``revisit`` records that hold
the HTTP header (with the payload's length), the payload's digest and a
reference to the stored record.

Archives are written and read by the tasks themselves through Arrow's file
systems (local, HDFS, S3, GCS), under a URI that all executors share.  A task
attempt writes files of its own; only those of attempts that succeeded are
listed in the manifest, so retries and lost executors leave no double records.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.llm.common import fresh_folder, settled, sized_for_broadcast, table, utf8

MIN_REVISIT_BYTES = 100
MAX_ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 20
MAX_READERS = 10_000

MANIFEST_SCHEMA = "path string, records long, bytes long"
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, problem string, payload binary"
)
_ID = "urn:record:"


def _member(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One record as a gzip member."""
    lines = "".join(f"{k}: {v}\r\n" for k, v in [*headers, ("Content-Length", str(len(block)))])
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def page_record(record_id: str, uri: str, payload: bytes, size: int, digest: str, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit when ``refers_to`` names the record with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{_ID}{quote(record_id, safe='')}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(uri, safe="%/:=&?~#+!$,;'@()*[]")),
        ("Content-Type", "application/http;msgtype=response"),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
    ]
    if refers_to is None:
        return _member(headers, http + payload)
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    headers += [("WARC-Profile", profile), ("WARC-Refers-To", f"<{_ID}{quote(refers_to, safe='')}>")]
    return _member(headers, http)


def write_archives(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    date: datetime | None = None,
    max_archive_bytes: int = MAX_ARCHIVE_BYTES,
) -> DataFrame:
    """Writes one record per row and returns the manifest of archives.

    Null html counts as an empty payload and a null url as an empty one.
    Among equal payloads of at least ``MIN_REVISIT_BYTES`` the smallest id is
    stored; rows that repeat that id are stored again, and copies without any
    id are all stored.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col(key).alias("id"), F.coalesce(F.col(url), F.lit("")).alias("uri"), utf8(html).alias("payload")
    ).withColumns({"size": F.octet_length("payload"), "digest": F.sha2("payload", 256)})
    stored = (
        rows.where(F.col("size") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1 and first_id is not null")
        .select("digest", "first_id")
    )
    refers: Column = F.when(~F.col("id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    marked = rows.join(sized_for_broadcast(settled(stored, "stored-payloads")), "digest", "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"),
        "uri",
        F.when(F.col("first_id").isNull() | refers.isNull(), F.col("payload")).alias("payload"),
        F.col("size").cast("long").alias("size"),
        "digest",
        F.when(F.col("first_id").isNotNull(), refers).cast("string").alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        out, path, written, records, part, done = None, "", 0, 0, 0, []
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None or written >= max_archive_bytes:
                    if out is not None:
                        out.close()
                        done.append((path, records, written))
                    path = f"{root}/part-{task.partitionId():05d}-{task.taskAttemptId()}-{part}.warc.gz"
                    out, written, records, part = files.open_output_stream(path, compression=None), 0, 0, part + 1
                name, uri, payload, size, digest, refers_to = (column[i].as_py() for column in batch.columns)
                written += out.write(page_record(name, uri, payload or b"", size, digest, refers_to, stamp))
                records += 1
        if out is not None:
            out.close()
            done.append((path, records, written))
        paths, counts, sizes = zip(*done) if done else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array(counts, pa.int64()), pa.array(sizes, pa.int64())],
            names=["path", "records", "bytes"],
        )

    return settled(marked.mapInArrow(write, MANIFEST_SCHEMA), "warc-manifest")


def members(stream) -> Iterator[bytes]:
    """The decompressed gzip members of a stream, one at a time; a cut end raises ``EOFError``."""
    unzip, parts, rest = zlib.decompressobj(31), [], b""
    while chunk := rest or stream.read(READ_BYTES):
        parts.append(unzip.decompress(chunk))
        rest = b""
        if unzip.eof:
            yield b"".join(parts)
            unzip, parts, rest = zlib.decompressobj(31), [], unzip.unused_data
    if parts:
        raise EOFError("the archive ends inside a record")


def parse_record(raw: bytes) -> dict:
    """A record's fields; ``problem`` says what is wrong with its framing or digest, if anything."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    size = fields.get("Content-Length", "")
    size = int(size) if size.isdigit() else -1
    block = rest[: max(size, 0)]
    problem = None
    if not head.startswith(b"WARC/") or size < 0 or len(block) != size or rest[size:] != b"\r\n\r\n":
        problem = "framing"
    http, _, payload = block.partition(b"\r\n\r\n")
    kind, digest = fields.get("WARC-Type"), fields.get("WARC-Payload-Digest", "").removeprefix("sha256:")
    length = next((int(x[16:]) for x in http.split(b"\r\n") if x[:16].lower() == b"content-length: "), None)
    if kind == "response" and problem is None:
        if length != len(payload):
            problem = "payload length"
        elif hashlib.sha256(payload).hexdigest() != digest:
            problem = "payload digest"
    ids = [unquote(x[1:-1].removeprefix(_ID)) if (x := fields.get(f)) else None for f in ("WARC-Record-ID", "WARC-Refers-To")]
    return {
        "record_id": ids[0],
        "record_type": kind,
        "target_uri": fields.get("WARC-Target-URI"),
        "refers_to": ids[1],
        "payload_bytes": length,
        "payload_digest": digest,
        "problem": problem,
        "payload": payload if kind == "response" else None,
    }


def read_archives(manifest: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the listed archives, each archive streamed by one task.

    A record that fails a check keeps its row, with ``problem`` set; an archive
    that cannot be decompressed to its end gives a last row with the problem.
    ``payloads=False`` checks the payloads but does not return them.
    """
    archives = manifest.select("path")
    schema = pa.schema(
        [(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string()) for n in
         [field.split()[0] for field in RECORD_SCHEMA.split(", ")]]
    )

    def rows_of(path: str) -> Iterator[dict]:
        files, _ = FileSystem.from_uri(folder)
        with files.open_input_stream(path, compression=None) as stream:
            try:
                for raw in members(stream):
                    record = parse_record(raw)
                    yield record if payloads else record | {"payload": None}
            except (zlib.error, EOFError) as e:
                yield {"problem": f"{path}: {e}"}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                held, size = [], 0
                for row in rows_of(path):
                    held.append(row)
                    size += 200 + len(row.get("payload") or b"")
                    if size >= 16 << 20:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    # A count of its own: adaptive execution would put the short list of archives into one task.
    spread = archives.repartition(min(max(1, archives.count()), MAX_READERS), "path")
    return spread.mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to archives in the shared work folder, then listed from those archives."""
    folder = fresh_folder(spark, "warc")
    manifest = write_archives(table(spark, data_dir, "pages"), folder)
    records = read_archives(manifest, folder, payloads=False)
    return records.select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "problem",
    )
