"""WARC archives of web pages with a two-level capture index.

Every record is a gzip member of its own, so it can be read by its byte range.
The index sorts the captures by URL key, the host reversed (``org,example)/a``),
and cuts them into compressed blocks. A sparse directory holds the first key of
every block. A lookup searches the bounds of the index files, then the
directory of one file, reads and unpacks one block, and reads the record.
"""

from __future__ import annotations

import gzip
import hashlib
import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawledger.llm.shared_files import RangeReader, new_file, shared_folder
from pawledger.sources.storage import materialize

# Shorter payloads are always stored in full.
LEAST_SHARED_BYTES = 100
BLOCK_LINES = 1000
# Captures whose ranges lie within this distance are read by one task.
STRETCH_BYTES = 64 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE_SCHEMA = "key string, id long, file string, offset long, length long"
RECORD_SCHEMA = "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def url_key(url: str | None) -> str:
    """The URL with its host reversed and in lower case, without scheme,
    ``www.`` and default port; NULL and unusable URLs sort by their own text."""
    try:
        parts = urlsplit(url or "")
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        return (url or "").replace("\n", "%0A")
    if not host:
        return (url or "").replace("\n", "%0A")
    reversed_host = ",".join(reversed(host.split(".")))
    port_part = f":{port}" if port not in (None, 80, 443) else ""
    query = f"?{parts.query}" if parts.query else ""
    return f"{reversed_host}{port_part}){parts.path or '/'}{query}"


def record_bytes(id_: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record. A revisit keeps the HTTP header and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:record:{'' if id_ is None else id_}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:record:{refers_to}>",
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of ``RECORD_SCHEMA`` from one unpacked record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(text) if (text := fields.get(name, "").removeprefix("<urn:record:").rstrip(">")) else None
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    return {"id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": kind,
            "refers_to": number("WARC-Refers-To"), "payload_digest": digest, "payload": payload if kind == "response" else None,
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2])}


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_CAPTURE = pa.schema([("key", pa.string()), ("id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])


def write_archives(pages: DataFrame, url: str = "url", html: str = "html", id_col: str = "page_id") -> DataFrame:
    """Writes a record for every page, in one archive for each task, and returns
    the captures: URL key, id, file and byte range.

    Of pages with equal payloads of at least ``LEAST_SHARED_BYTES``, the one
    with the smallest id is stored in full, and the others refer to it. NULL
    payloads are empty. Pages without an id are stored in full and never
    referred to; rows that repeat an id are each stored. Other columns are not kept.
    """
    spark = pages.sparkSession
    folder, date = shared_folder(spark, "archives"), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url).alias("url"),
                        F.encode(F.coalesce(html, F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    long_ones = rows.where((F.octet_length("payload") >= LEAST_SHARED_BYTES) & F.col("id").isNotNull())
    shared = long_ones.groupBy(F.col("digest").alias("_digest")).agg(F.min("id").alias("first"), F.max("id").alias("last")).where(
        "first < last").drop("last")
    rows = rows.join(shared, F.col("digest") == F.col("_digest"), "left").select(
        "id", "url", "payload", "digest", F.when(F.col("id") > F.col("first"), F.col("first")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, uri, offset = None, "", 0
        for batch in batches:
            captures = []
            for id_, link, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    uri, system, path = new_file(folder, ".warc.gz")
                    out = system.open_output_stream(path, compression=None)
                member = gzip.compress(record_bytes(id_, link, payload, digest, refers_to, date), 6, mtime=0)
                out.write(member)
                captures.append((url_key(link), id_, uri, offset, len(member)))
                offset += len(member)
            yield _batch(captures, _CAPTURE)
        if out is not None:
            out.close()

    return materialize(rows.mapInArrow(run, CAPTURE_SCHEMA), "captures")


class CaptureIndex:
    """An index over captures. ``files`` has, for each index file in order, its
    URI, its first and last key, and where its directory begins and ends."""

    def __init__(self, spark: SparkSession, files: list[tuple[str, str, str, int, int]]):
        self.spark, self.files = spark, files

    @classmethod
    def build(cls, captures: DataFrame) -> CaptureIndex:
        """Sorts the captures by key and id over all tasks, so a key with very
        many captures spans several files. Each task writes one file of
        blocks with its directory behind them; the driver gets one row for
        each file."""
        folder = shared_folder(captures.sparkSession, "captures")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lines: list[str] = []
            directory: list[tuple[str, int, int]] = []
            out, uri, offset, last = None, "", 0, ""

            def flush() -> int:
                packed = gzip.compress("\n".join(lines).encode("utf-8", "surrogatepass"), 6, mtime=0)
                out.write(packed)
                directory.append((json.loads(lines[0])[0], offset, len(packed)))
                lines.clear()
                return len(packed)

            for batch in batches:
                if out is None and batch.num_rows:
                    uri, system, path = new_file(folder, ".index")
                    out = system.open_output_stream(path, compression=None)
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    lines.append(json.dumps(row))
                    last = row[0]
                    if len(lines) == BLOCK_LINES:
                        offset += flush()
            if out is not None:
                if lines:
                    offset += flush()
                packed = gzip.compress(json.dumps(directory).encode(), 6, mtime=0)
                out.write(packed)
                out.close()
                yield _batch([(uri, directory[0][0], last, offset, len(packed))], pa.schema(
                    [("file", pa.string()), ("first", pa.string()), ("last", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]))

        parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ordered = captures.repartitionByRange(parts, "key", "id", "file", "offset").sortWithinPartitions("key", "id", "file", "offset")
        files = materialize(ordered.mapInArrow(run, "file string, first string, last string, offset long, length long"), "index")
        # Spark and Python both order strings by code point.
        return cls(captures.sparkSession, sorted((tuple(r) for r in files.collect()), key=lambda f: (f[1], f[2])))

    def lookup(self, urls: DataFrame, url: str = "url") -> DataFrame:
        """The captures of every URL in ``urls``, each once. URLs that the
        index lacks give none; NULL finds the captures without a URL."""
        files = self.files
        firsts, lasts = [f[1] for f in files], [f[2] for f in files]

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = [url_key(u) for u in batch.column(0).to_pylist()]
                yield _batch([(f, k) for k in keys for f in range(bisect_left(lasts, k), bisect_right(firsts, k))],
                             pa.schema([("file", pa.int32()), ("key", pa.string())]))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            read, at, directory, starts, block_at, block = RangeReader(), None, [], [], None, {}
            for batch in batches:
                found = []
                for number, key in zip(*(c.to_pylist() for c in batch.columns)):
                    uri, _, _, offset, length = files[number]
                    if number != at:
                        directory = json.loads(gzip.decompress(read(uri, offset, length)))
                        starts, at, block_at = [d[0] for d in directory], number, None
                    # A key may begin in the block before the first that starts with it.
                    for nth in range(max(0, bisect_left(starts, key) - 1), bisect_right(starts, key)):
                        if nth != block_at:
                            block, block_at = {}, nth
                            for line in gzip.decompress(read(uri, *directory[nth][1:])).decode().split("\n"):
                                row = json.loads(line)
                                block.setdefault(row[0], []).append(row)
                        found += block.get(key, [])
                yield _batch(found, _CAPTURE)
            read.close()

        # An explicit number of tasks, because few bytes of keys can mean many bytes to read.
        parts = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        routed = urls.select(F.col(url).cast("string").alias("url")).distinct().mapInArrow(route, "file int, key string").distinct()
        return routed.repartition(parts, "file").sortWithinPartitions("file", "key").mapInArrow(search, CAPTURE_SCHEMA)


def read_records(captures: DataFrame) -> DataFrame:
    """The records at the given byte ranges, read in the order of the archives.
    A record that does not match its digest stops the job."""
    schema = pa.schema([("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = RangeReader()
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = zip(*(c.to_pylist() for c in batch.slice(first, 500).columns))
                yield pa.RecordBatch.from_pylist([parse_record(gzip.decompress(read(*row))) for row in rows], schema)
        read.close()

    stretch = F.floor(F.col("offset") / STRETCH_BYTES)
    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return captures.select("file", "offset", "length").repartition(parts, "file", stretch).sortWithinPartitions(
        "file", "offset").mapInArrow(run, RECORD_SCHEMA)
