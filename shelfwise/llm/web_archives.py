"""Web pages in WARC archives, written and read back as whole captures.

A capture is a transaction of several records: the request, the response and
metadata about it.  Each is a record of its own in the archive, and request
and metadata name the response's identifier as concurrent.  Reading joins
them through these identifiers into one nested row per capture.

A page whose content was already archived becomes a revisit record, without
the content; it is found again by its payload digest.  Every record is a gzip
member of its own, as archive tools expect, and archives are read and written
as streams, so their size is not bound by memory.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.batches import limit_batches
from shelfwise.llm.stages import join_group_facts, small_or_shuffled, write_stage
from shelfwise.session import scratch_dir

# An archive is closed once it holds this much, as is usual for crawls.
ARCHIVE_BYTES = 1_000_000_000
READ_BYTES = 1_000_000
# Digests of repeated pages go to all tasks up to this many rows, about 100 MB.
BROADCAST_REVISITS = 500_000
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = ("record_id string, record_type string, concurrent_to string, target_uri string, captured string, "
          "content_type string, payload_digest string, payload_bytes bigint, fields map<string,string>, payload binary")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, the usual form in archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def one_line(text: str | None) -> str:
    """A header's value; line ends in it would end the header."""
    return " ".join((text or "").split())


def record_bytes(record_type: str, record_id: str, block: bytes, headers: dict[str, str]) -> bytes:
    """One record as a gzip member."""
    lines = {"WARC-Type": record_type, "WARC-Record-ID": record_id, **headers, "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in lines.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def capture_bytes(page_id, url: str | None, payload: bytes, revisits: bool, captured: str) -> bytes:
    """The three records of one page's capture."""
    url = one_line(url)
    response, request, metadata = (f"<urn:uuid:{uuid.uuid4()}>" for _ in range(3))
    common = {"WARC-Target-URI": url, "WARC-Date": captured}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = {"WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http;msgtype=response"}
    told = {"WARC-Concurrent-To": response}
    ids = "" if page_id is None else f"page-id: {page_id}\r\n"
    return b"".join([
        record_bytes("request", request, f"GET {url} HTTP/1.1\r\n\r\n".encode(),
                     {**common, **told, "Content-Type": "application/http;msgtype=request"}),
        record_bytes("revisit", response, http, {**common, **digest, "WARC-Profile": IDENTICAL}) if revisits
        else record_bytes("response", response, http + payload, {**common, **digest}),
        record_bytes("metadata", metadata, ids.encode(), {**common, **told, "Content-Type": "application/warc-fields"})])


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, as Spark names it, and the folder's path there."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, captured: dt.datetime | None = None) -> DataFrame:
    """Write pages(page_id, url, html) to gzip WARC archives under ``folder``; returns their paths and page counts.

    Of pages with the same content of at least ``least_bytes`` bytes, the one
    with the smallest page_id is archived in full and the others revisit it;
    shorter contents are always archived in full.  A null html is empty.
    Pages without an id are archived in full, and so are rows that repeat both
    id and content of such a page.  An empty table writes no archives.
    ``captured`` is the time written to the records, now by default.

    Only the returned archives count: a task that failed and ran again may
    have left another, unfinished file in the folder.
    """
    limit_batches(pages.sparkSession)
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    content = F.sha2("html", 256)
    contents = write_stage(pages.where((F.octet_length("html") >= least_bytes) & F.col("page_id").isNotNull())
                           .select("page_id", content.alias("content")), "page-contents")
    first = contents.groupBy("content").agg(F.min("page_id").alias("first"), F.count("*").alias("members")).where("members > 1")
    revisits = (join_group_facts(contents, write_stage(first, "repeated-contents"), "content")
                .where("page_id > first").select("page_id", "content", F.lit(True).alias("revisits")).distinct())
    marked = (pages.withColumn("content", content)
              .join(small_or_shuffled(write_stage(revisits, "revisits"), BROADCAST_REVISITS), ["page_id", "content"], "left"))
    date = (captured or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        system.create_dir(root, recursive=True)
        file, name, size, count = None, None, 0, 0

        def closed() -> pa.RecordBatch:
            file.close()
            return pa.RecordBatch.from_pylist([{"path": f"{folder.rstrip('/')}/{name}", "captures": count}])

        for batch in batches:
            for page in batch.to_pylist():
                if file is None:
                    name, size, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    file = system.open_output_stream(f"{root}/{name}", compression=None)
                data = capture_bytes(page["page_id"], page["url"], page["html"].encode(), bool(page["revisits"]), date)
                file.write(data)
                size, count = size + len(data), count + 1
                if size >= ARCHIVE_BYTES:
                    yield closed()
                    file = None
        if file is not None:
            yield closed()

    return write_stage(marked.select("page_id", "url", "html", "revisits")
                       .mapInArrow(written, "path string, captures bigint"), "archives")


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def header_fields(lines: bytes) -> dict[str, str]:
    """``Name: value`` lines, by lower-case name; folded lines continue the value before."""
    fields, name = {}, None
    for line in lines.decode("utf-8", "replace").split("\r\n"):
        if line[:1] in (" ", "\t") and name:
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def read_records(file: BinaryIO) -> Iterator[Record]:
    """The records of an archive, plain or gzip, one after the other, each by its stated length."""
    data, ended = bytearray(), False
    unpacker, packed = None, None

    def more() -> None:
        nonlocal ended, unpacker, packed
        raw = file.read(READ_BYTES)
        if packed is None:
            packed = raw[:2] == b"\x1f\x8b"
        if not raw:
            if unpacker is not None and not unpacker.eof:
                raise ValueError("the archive ends within a compressed record")
            ended = True
        elif not packed:
            data.extend(raw)
        while packed and raw:
            if unpacker is None or unpacker.eof:
                unpacker = zlib.decompressobj(wbits=31)
            data.extend(unpacker.decompress(raw))
            raw = unpacker.unused_data

    start = 0
    while True:
        while (head := data.find(b"\r\n\r\n", start)) < 0 and not ended:
            more()
        if head < 0:
            if data[start:].strip():
                raise ValueError("the archive ends within a record's headers")
            return
        headers = header_fields(bytes(data[start:head]))
        block, end = head + 4, head + 4 + int(headers["content-length"])
        while len(data) < end + 4 and not ended:
            more()
        if len(data) < end:
            raise ValueError("the archive ends within a record")
        yield Record(headers, bytes(data[block:end]))
        start = end + 4
        if start >= READ_BYTES:
            del data[:start]
            start = 0


def record_row(record: Record, payloads: bool) -> dict:
    """A record as a row of ``RECORD``.  Digest and length are those of the full payload, for revisits as stated."""
    headers, block = record
    kind = headers["warc-type"]
    row = {"record_id": headers["warc-record-id"], "record_type": kind, "concurrent_to": headers.get("warc-concurrent-to"),
           "target_uri": headers.get("warc-target-uri"), "captured": headers.get("warc-date"),
           "content_type": headers.get("content-type")}
    if "warc-fields" in headers.get("content-type", ""):
        return {**row, "fields": list(header_fields(block).items())}
    if kind not in ("response", "revisit", "request"):
        return row
    head, _, payload = block.partition(b"\r\n\r\n")
    http = header_fields(head)
    row["fields"] = list(http.items())
    stated = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "response":
        digest = payload_digest(payload)
        if stated and "sha1:" in headers["warc-payload-digest"] and digest != stated:
            raise ValueError(f"payload of {row['record_id']} does not have its stated digest")
        return {**row, "payload_digest": digest, "payload_bytes": len(payload), "payload": payload if payloads else None}
    if kind == "revisit":
        return {**row, "payload_digest": stated, "payload_bytes": int(http["content-length"]) if "content-length" in http else None}
    return row


def archive_records(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives named in archives(path); contents only with ``payloads``.

    Damaged archives, and payloads that do not match their digest, fail the job.
    """
    schema = pa.schema([(name, pa.string()) for name in ("record_id", "record_type", "concurrent_to", "target_uri", "captured",
                                                         "content_type", "payload_digest")]
                       + [("payload_bytes", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, path = file_system(path)
                held, size = [], 0
                with system.open_input_stream(path, compression=None) as file:
                    for record in read_records(file):
                        held.append(record_row(record, payloads))
                        size += len(record.block) if payloads else 0
                        if len(held) >= 1000 or size >= 16_000_000:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    # One archive per task, as far as there are enough archives.
    count = archives.count()
    return archives.select("path").repartition(max(1, count), "path").mapInArrow(records, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``record_id``, ``target_uri``, ``captured`` and the structs ``request, response, metadata``.

    Request and metadata records belong to the response or revisit that they
    name as concurrent.  A record that names none, or one that is not in the
    archives, is left out, like records of other types.  Of several requests
    or metadata records of one response, that with the smallest identifier is
    taken.  An empty table gives no rows.
    """
    def concurrent(kind: str, *columns: str) -> DataFrame:
        return (records.where((F.col("record_type") == kind) & F.col("concurrent_to").isNotNull())
                .groupBy(F.col("concurrent_to").alias("record_id"))
                .agg(F.min_by(F.struct(F.col("record_id").alias("id"), *columns), "record_id").alias(kind)))

    responses = records.where(F.col("record_type").isin("response", "revisit")).select(
        "record_id", "target_uri", "captured",
        F.struct("record_type", "payload_digest", "payload_bytes", "fields", "payload").alias("response"))
    return (responses.join(concurrent("request", "fields"), "record_id", "left")
            .join(concurrent("metadata", "fields"), "record_id", "left"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """The captures with ``page_id`` from their metadata and ``refers_to``, the page with the content that a revisit repeats."""
    pages = captures.withColumn("page_id", F.element_at("metadata.fields", "page-id").cast("bigint"))
    digest, kind = F.col("response.payload_digest"), F.col("response.record_type")
    pages = pages.withColumn("payload_digest", digest)
    repeated = pages.groupBy("payload_digest").agg(
        F.min(F.when(kind == "response", F.col("page_id"))).alias("original"), F.count("*").alias("members"),
        F.max(kind).alias("latest")).where("latest = 'revisit'").drop("latest")
    found = join_group_facts(pages, write_stage(repeated, "revisited"), "payload_digest")
    return found.withColumn("refers_to", F.when(kind == "revisit", F.col("original"))).drop("original", "members")


def archived_pages(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """All pages written to archives and read back: size and digest of each one's content, and which page it repeats."""
    archives = write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder or scratch_dir(spark, "archives"))
    captures = write_stage(assemble_captures(write_stage(archive_records(archives, payloads=False), "records")), "captures")
    return resolve_revisits(captures).select(
        "page_id", "response.payload_bytes", "payload_digest", "response.record_type", "refers_to")
