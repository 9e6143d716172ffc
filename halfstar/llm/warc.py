"""Write and read WARC archives as a table of payload chunks.

Each record spans one or more rows keyed by `(record_id, chunk_no)`, and every row carries the
record's header fields. The writer streams these rows into gzip members and the reader streams them
back out. Both compute digests incrementally, so neither holds a full record in memory.

Tasks open the archives through PyArrow, which needs its own access to the storage. Hadoop mount
table paths, such as `viewfs://`, are resolved to the underlying filesystem.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import itertools
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    input_file_name,
    least,
    length,
    lit,
    md5,
    regexp_replace,
    sequence,
    sha1,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.files import Folder, scan_files
from halfstar.llm.arrays import split_batches_by_rows
from halfstar.llm.columns import sanitise_text
from halfstar.operators.joins import lookup_join
from halfstar.runtime import materialize
from halfstar.sources.task_files import TaskOutputPaths, resolve_filesystem, write_files

CHUNK_BYTES = 1 << 16
BATCH_BYTES = 1 << 22
RANGE_BYTES = 1 << 26
MAX_HEADER_LINE_BYTES = 1 << 24

MIN_REVISIT_BYTES = 1000

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

RANGE_SCHEMA = "archive STRING, start BIGINT, end BIGINT"
CHUNK_SCHEMA = (
    "record_id STRING, record_type STRING, page_id BIGINT, url STRING, date STRING, "
    "refers_to STRING, payload_digest STRING, payload_bytes BIGINT, chunk_no BIGINT, "
    "is_last BOOLEAN, data BINARY, running_digest STRING, archive STRING, error STRING"
)

CORRUPTION_ERRORS = (gzip.BadGzipFile, zlib.error, EOFError, ValueError)


def chunk_pages(
    pages: DataFrame,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each `[page_id, url, html]` row into a WARC record, split into payload chunks.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id becomes the response record, and the rest become revisit records with no payload. Rows tied
    for the largest id are all responses, and null ids rank last. Null HTML becomes an empty payload
    and a null URL becomes `about:blank`. Extra columns are ignored. Empty input produces no chunks.
    """
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(
        "page_id", sanitise_text("url").alias("url"), payload.alias("payload")
    )
    pages = pages.withColumn("payload_digest", sha1("payload"))
    by_digest = pages.groupBy("payload_digest")
    by_digest = by_digest.agg(F.max("page_id").alias("original"), count("*").alias("n"))
    pages = lookup_join(
        pages, materialize(by_digest.where("n > 1")), "payload_digest", counts="n"
    )

    is_duplicate = col("original").isNotNull() & ~col("page_id").eqNullSafe(
        col("original")
    )
    is_revisit = is_duplicate & (length("payload") >= min_revisit_bytes)
    records = pages.select(
        _record_id("page_id").alias("record_id"),
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "page_id",
        "url",
        lit(None).cast("string").alias("date"),
        when(is_revisit, _record_id("original")).alias("refers_to"),
        "payload_digest",
        when(is_revisit, 0)
        .otherwise(length("payload"))
        .cast("bigint")
        .alias("payload_bytes"),
        "payload",
    )
    last_chunk_no = greatest(ceil(col("payload_bytes") / chunk_bytes) - 1, lit(0))
    start = (col("chunk_no") * chunk_bytes + 1).cast("int")
    data = substring(
        "payload", start, least("payload_bytes", lit(chunk_bytes)).cast("int")
    )
    chunks = records.withColumn("chunk_no", explode(sequence(lit(0), last_chunk_no)))
    return chunks.withColumns(
        {"is_last": col("chunk_no") == last_chunk_no, "data": data}
    ).drop("payload")


def write_archives(
    chunks: DataFrame,
    folder: str,
    compression_level: int = 3,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Write one archive per partition to a new `folder` and return the archives' byte ranges.

    The result matches `read_stored_ranges`. Each record's chunks must be contiguous and in order,
    as produced by `chunk_pages` and `read_chunks`, and must match the declared length and digest;
    otherwise the job fails. Archives become visible only after all tasks succeed, and contain each
    record exactly once regardless of task retries. Empty input produces no archives or ranges.
    """

    def write_partition(
        batches: Iterator[pa.RecordBatch], output_paths: TaskOutputPaths
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_batches_by_rows(batches, 64)
            for row in batch.to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        boundaries = [0]
        with output_paths.create(".warc.gz") as (archive, file):
            for first_chunk in itertools.chain([first_row], rows):
                if file.tell() - boundaries[-1] >= range_bytes:
                    boundaries.append(file.tell())
                compressor = zlib.compressobj(compression_level, wbits=31)
                for data in _serialise_record(first_chunk, rows):
                    file.write(compressor.compress(data))
                file.write(compressor.flush())
            boundaries.append(file.tell())
        archives = [archive] * (len(boundaries) - 1)
        yield pa.record_batch(
            {"archive": archives, "start": boundaries[:-1], "end": boundaries[1:]}
        )

    return write_files(chunks, write_partition, RANGE_SCHEMA, folder, "ranges")


def read_stored_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Read the record-aligned `[archive, start, end]` byte ranges saved by `write_archives`."""
    return spark.read.schema(RANGE_SCHEMA).parquet(f"{folder}/ranges")


def list_archive_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return one `[archive, start, end]` range per `.warc` or `.warc.gz` file in any folder."""
    files = scan_files(spark, [Folder(spark, folder).behind_mounts().path])
    files = files.where(col("path").rlike(r"\.warc(\.gz)?$"))
    ranges = files.select(input_file_name(), lit(0).cast("bigint"), "length")
    return ranges.toDF("archive", "start", "end")


def read_chunks(ranges: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read `ranges` in parallel and return their records as a table of payload chunks.

    The payload of an HTTP record is the raw body after its headers. An empty payload produces one
    empty chunk. `running_digest` is the SHA-1 of the payload up to the end of the chunk. Corrupt
    data stops the read of its range and emits one row with only `archive` and `error` set.
    """
    schema = to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for byte_range in (
            byte_range for batch in batches for byte_range in batch.to_pylist()
        ):
            for row in _read_range(**byte_range, chunk_bytes=chunk_bytes):
                rows.append(row)
                if (
                    buffered_bytes := buffered_bytes + len(row.get("data", b"")) + 1024
                ) >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.repartition(max(ranges.count(), 1)).mapInArrow(
        read_partition, CHUNK_SCHEMA
    )


def summarise_records(chunks: DataFrame) -> DataFrame:
    """Return `[page_id, payload_bytes, payload_digest, record_type, refers_to, n_chunks, intact]`.

    There is one row per complete record. The length and digest describe the bytes actually read.
    For a revisit they come from the referenced record, whose page id is `refers_to`. `intact` is
    true if the computed digest matches the declared one.
    """
    records = materialize(
        chunks.where("is_last").drop("data", "url", "date", "archive", "error")
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    payload = struct("page_id", "payload_bytes", "running_digest").alias("payload")
    originals = records.where(~is_revisit).select("*", payload)
    referenced_ids = (
        records.where(is_revisit).select(col("refers_to").alias("record_id")).distinct()
    )
    targets = (
        originals.join(referenced_ids, "record_id")
        .groupBy("record_id")
        .agg(F.min("payload"))
    )
    targets = materialize(targets.toDF("refers_to", "payload"))
    return originals.unionByName(
        lookup_join(records.where(is_revisit), targets, "refers_to")
    ).select(
        "page_id",
        "payload.payload_bytes",
        col("payload.running_digest").alias("payload_digest"),
        "record_type",
        when(is_revisit, col("payload.page_id")).alias("refers_to"),
        (col("chunk_no") + 1).alias("n_chunks"),
        col("payload.running_digest").eqNullSafe(col("payload_digest")).alias("intact"),
    )


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's id without a join."""
    md5_hex = md5(concat_ws(":", page_id_col, "payload_digest"))
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5_hex, uuid_pattern, "urn:uuid:$1-$2-3$3-8$4-$5")


def _serialise_record(
    first_chunk: dict, remaining_chunks: Iterator[dict]
) -> Iterator[bytes]:
    """Stream one record's bytes, consuming `remaining_chunks` up to the record's last chunk."""
    yield _serialise_headers(first_chunk)
    digest, n_bytes = hashlib.sha1(), 0
    for chunk_no, chunk in enumerate(itertools.chain([first_chunk], remaining_chunks)):
        if (chunk["record_id"], chunk["chunk_no"]) != (
            first_chunk["record_id"],
            chunk_no,
        ):
            raise ValueError(
                f"chunk {chunk_no} of record {first_chunk['record_id']} is out of place"
            )
        digest.update(chunk["data"])
        n_bytes += len(chunk["data"])
        yield chunk["data"]
        if chunk["is_last"]:
            break
    expected_digest = (
        None
        if first_chunk["record_type"] == "revisit"
        else first_chunk["payload_digest"]
    )
    if n_bytes != first_chunk["payload_bytes"] or expected_digest not in (
        None,
        digest.hexdigest(),
    ):
        raise ValueError(
            f"the chunks of record {first_chunk['record_id']} are not its declared payload"
        )
    yield b"\r\n\r\n"


def _serialise_headers(record: dict) -> bytes:
    is_http = record["record_type"] in ("response", "revisit")
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
        if is_http
        else ""
    )
    digest = record["payload_digest"]
    refers_to = record["refers_to"]
    url = re.sub(
        r"[\x00-\x20\x7f<>]",
        lambda match: quote(match[0]),
        record["url"] or UNKNOWN_URL,
    )
    fields = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Date": record["date"] or UNKNOWN_DATE,
        "WARC-Target-URI": url,
        "WARC-Page-ID": record["page_id"],
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": REVISIT_PROFILE if record["record_type"] == "revisit" else None,
        "WARC-Payload-Digest": digest and _format_warc_digest(digest),
        "Content-Type": "application/http; msgtype=response" if is_http else None,
        "Content-Length": len(http_headers) + record["payload_bytes"],
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n{http_headers}".encode()


def _read_range(archive: str, start: int, end: int, chunk_bytes: int) -> Iterator[dict]:
    filesystem, path = resolve_filesystem(archive)
    with filesystem.open_input_file(path) as file:
        stream = io.BufferedReader(file.get_stream(start, end - start), 1 << 20)
        if stream.peek(2).startswith(b"\x1f\x8b"):
            stream = gzip.GzipFile(fileobj=stream)
        try:
            while line := stream.readline(MAX_HEADER_LINE_BYTES):
                if line.startswith(b"WARC/"):
                    yield from _read_record(stream, archive, chunk_bytes)
                elif line.strip():
                    raise ValueError("expected the start of a record")
        except CORRUPTION_ERRORS as exc:
            yield {"archive": archive, "error": str(exc)}


def _read_record(stream: BinaryIO, archive: str, chunk_bytes: int) -> Iterator[dict]:
    fields = {}
    while line := stream.readline(MAX_HEADER_LINE_BYTES).strip():
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip(" \t<>")
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no length")
    remaining_bytes = int(fields["content-length"])
    if fields.get("content-type", "").startswith("application/http"):
        while (
            line := stream.readline(min(remaining_bytes, MAX_HEADER_LINE_BYTES))
        ).strip():
            remaining_bytes -= len(line)
        remaining_bytes -= len(line)

    record = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": _parse_warc_digest(fields.get("warc-payload-digest", "")),
        "payload_bytes": remaining_bytes,
        "archive": archive,
    }
    digest = hashlib.sha1()
    for chunk_no in range(max(-(-remaining_bytes // chunk_bytes), 1)):
        read_size = min(remaining_bytes, chunk_bytes)
        if len(data := stream.read(read_size)) < read_size:
            raise EOFError("a record is cut off")
        digest.update(data)
        remaining_bytes -= read_size
        chunk = {"chunk_no": chunk_no, "is_last": not remaining_bytes, "data": data}
        yield record | chunk | {"running_digest": digest.hexdigest()}


def _format_warc_digest(digest: str) -> str:
    return f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"


def _parse_warc_digest(header_value: str) -> str | None:
    algorithm, _, value = header_value.lower().partition(":")
    if algorithm != "sha1":
        return None
    return base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value
