"""Stream binary files of any size by reading byte ranges through Spark's file systems.

Spark's binary file reader loads a whole file into memory. Its text reader reads splits in parallel
and preserves the raw bytes, so this module reads a file as newline-delimited byte runs, which
average about 256 bytes in compressed data. The runs are packed into small chunks, and a shuffle and
sort streams each file's chunks to a single task. The tail chunks are sent first, because formats
such as zip store their directory at the end.

Only one run, one batch of chunks and the tail are held in memory. If a run exceeds the length limit
or the reader needs a longer tail, the file is re-read as fixed-length records.
"""

from __future__ import annotations

import contextlib
import functools
import hashlib
import io
import itertools
import re
import sys
from codecs import BOM_UTF8
from collections.abc import Callable, Generator, Iterator
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, input_file_name, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.files import StoredFile, input_files
from halfstar.runtime import literal_table, materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LONGEST_RUN = 8 << 20
RECORD_BYTES = 16 << 20
TAIL_BYTES = 16 << 20

# Spark passes a task batches of up to 10,000 rows, which must fit in memory when each is a chunk.
CHUNK_BYTES = 1 << 13
ROWS_PER_BATCH = 256
FILES_PER_REREAD = 64

# Hadoop automatically decompresses files with these extensions, so their raw bytes are unavailable.
COMPRESSED_NAME = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"

# Values of `part`, in sort order: a file's byte counts, its tail, and everything before the tail.
COUNT, TAIL, HEAD = range(3)
CHUNKS = "path STRING, size BIGINT, part INT, start BIGINT, at BIGINT, data BINARY"

# Yields the records of one file, and returns an error message if the file is invalid.
FileReader = Callable[[BinaryIO], Generator[dict, None, str | None]]


class ByteRangeUnavailableError(Exception):
    """Raised when the requested bytes were not received or have already been consumed."""


class StreamedFile(io.BufferedIOBase):
    """A file with random access to its `tail` and single-pass, forward-only access to its `head`."""

    def __init__(self, size: int, head: Iterator[bytes], tail: bytes):
        self._size = size
        self._head = head
        self._tail = tail
        self._position = 0
        self._chunk = b""
        self._chunk_start = 0
        self._digest = hashlib.sha256()

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if whence == io.SEEK_SET and offset < 0:
            raise ValueError(f"negative seek value {offset}")
        self._position = max((0, self._position, self._size)[whence] + offset, 0)
        return self._position

    def read(self, size: int | None = -1) -> bytes:
        stop = (
            self._size
            if size is None or size < 0
            else min(self._position + size, self._size)
        )
        parts = []
        while self._position < stop:
            start, buffer = self._holding(self._position)
            parts.append(buffer[self._position - start : stop - start])
            self._position += len(parts[-1])
        return b"".join(parts)

    def finish(self) -> str:
        """Consume the rest of the head and return the SHA-256 of the whole file."""
        for chunk in itertools.chain(self._head, [self._tail]):
            self._digest.update(chunk)
        return self._digest.hexdigest()

    def _holding(self, position: int) -> tuple[int, bytes]:
        if position >= self._size - len(self._tail):
            return self._size - len(self._tail), self._tail
        if position < self._chunk_start:
            raise ByteRangeUnavailableError
        while position >= self._chunk_start + len(self._chunk):
            self._chunk_start += len(self._chunk)
            self._chunk = next(self._head)
            self._digest.update(self._chunk)
        return self._chunk_start, self._chunk


def stream_files(
    spark: SparkSession, folder: str, read: FileReader, schema: str
) -> DataFrame:
    """Apply `read` to each file and return its records as `[path, digest, fault]` plus `schema`.

    Each file also gets one status row with its `fault` and SHA-256 digest. The digest is null if
    the fault prevented the file from being read at all. The result is materialised.
    """
    schema, tail_bytes = (
        f"path STRING, digest STRING, fault STRING, {schema}",
        TAIL_BYTES,
    )
    read_options = {"mapreduce.input.linerecordreader.line.maxlength": LONGEST_RUN}
    runs = spark.read.options(**read_options).text(
        folder, lineSep="\n", recursiveFileLookup=True
    )

    def try_read(
        chunks: DataFrame, files: DataFrame
    ) -> tuple[DataFrame, list[StoredFile]]:
        rows = materialize(_read_chunks(chunks, read, schema))
        failed = files.join(rows.where("digest IS NOT NULL"), "path", "left_anti")
        failed = [row.path for row in failed.collect()]
        return rows.where(~col("path").isin(failed)), [
            StoredFile(spark, uri) for uri in failed
        ]

    result, pending = try_read(
        _pack_runs_into_chunks(runs, tail_bytes), input_files(runs)
    )
    rejections = {
        file.uri: reason for file in pending if (reason := _get_rejection_reason(file))
    }
    pending = [file for file in pending if file.uri not in rejections]
    while pending:
        tail_bytes, retry_queue, pending = 2 * tail_bytes, iter(pending), []
        while files := list(itertools.islice(retry_queue, FILES_PER_REREAD)):
            records = spark.sparkContext.union(
                [_fixed_records(f, tail_bytes) for f in files]
            )
            paths = literal_table(spark, [(file.uri,) for file in files], "path STRING")
            rows, failed_files = try_read(spark.createDataFrame(records, CHUNKS), paths)
            result, pending = result.union(rows), pending + failed_files
    rejected_df = literal_table(spark, rejections.items(), "path STRING, fault STRING")
    return result.unionByName(rejected_df, allowMissingColumns=True)


def _get_rejection_reason(file: StoredFile) -> str | None:
    if not file.size:
        return "empty file"
    return (
        "named as a compressed stream" if re.search(COMPRESSED_NAME, file.uri) else None
    )


def _pack_runs_into_chunks(runs: DataFrame, tail_bytes: int) -> DataFrame:
    """Pack the byte runs of all files into `CHUNKS` rows, appending a newline to each run."""
    runs = runs.where(~col("_metadata.file_name").rlike(COMPRESSED_NAME)).select(
        input_file_name().alias("path"),
        col("_metadata.file_size").alias("size"),
        col("_metadata.file_block_start").alias("start"),
        col("_metadata.file_block_length").alias("length"),
        concat(col("value").cast("binary"), lit(b"\n")).alias("data"),
    )

    def concat_runs_by_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, bytes]]:
        for batch in filter(len, batches):
            key_changes = (
                pc.not_equal(key[1:], key[:-1])
                for key in (batch["path"], batch["start"])
            )
            group_starts = np.append(0, np.flatnonzero(pc.or_(*key_changes)) + 1)
            grouped_runs = pa.LargeListArray.from_arrays(
                np.append(group_starts, len(batch)), batch["data"]
            )
            segments = pc.binary_join(grouped_runs, pa.scalar(b"", batch["data"].type))
            yield from zip(
                batch.drop_columns("data").take(group_starts).to_pylist(),
                segments.to_pylist(),
            )

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for split_metadata, group in itertools.groupby(
            concat_runs_by_split(batches), itemgetter(0)
        ):
            yield from _chunks(map(itemgetter(1), group), tail_bytes, **split_metadata)

    return _map_records(runs, pack_chunks, CHUNKS)


def _fixed_records(file: StoredFile, tail_bytes: int) -> RDD:
    """Read one file into `CHUNKS` rows using fixed-length records, which works for any content."""
    sc = file.spark.sparkContext
    uri = file.uri
    size = file.size
    n_records = size // RECORD_BYTES + 1
    length = size // n_records
    hadoop_conf = {
        "mapreduce.input.fileinputformat.inputdir": file.as_input_path(),
        "mapreduce.input.fileinputformat.split.minsize": str(length * 9 // 10),
        "mapreduce.input.fileinputformat.split.maxsize": str(length * 9 // 10),
        "fixedlengthinputformat.record.length": str(length),
    }
    records = sc.newAPIHadoopRDD(
        "org.apache.hadoop.mapreduce.lib.input.FixedLengthInputFormat",
        "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.BytesWritable",
        conf=hadoop_conf,
        batchSize=1,
    )
    # Hadoop fails on a trailing partial record. Since splits are shorter than a record, the last
    # split has nothing else to read, so prune it and read the trailing bytes on the driver.
    jvm, remainder_start = sc._jvm, n_records * length
    scala_range = getattr(jvm, "scala.collection.immutable.Range$Exclusive")
    partition_ids = scala_range(0, records.getNumPartitions() - 1, 1).toSet()
    pruned_rdd = jvm.org.apache.spark.rdd.PartitionPruningRDD.create(
        records._jrdd.rdd(), partition_ids
    )
    pruned_rdd = RDD(pruned_rdd.toJavaRDD(), sc, records._jrdd_deserializer)
    records = pruned_rdd.union(
        sc.parallelize([(remainder_start, file.read_from(remainder_start))], 1)
    )
    to_chunks = functools.partial(
        _chunks, tail_bytes=tail_bytes, path=uri, size=size, length=length
    )
    return records.flatMap(
        lambda record: to_chunks([bytes(record[1])], start=record[0])
    )


def _chunks(
    stretches: Iterator[bytes],
    tail_bytes: int,
    path: str,
    size: int,
    start: int,
    length: int,
) -> Iterator[dict]:
    """Yield `CHUNKS` rows for one range, whose data may start and end up to one run past its bounds."""
    split_metadata = {"path": path, "size": size, "start": start}
    offset = 0
    for segment in stretches:
        for chunk_start in range(0, len(segment), CHUNK_BYTES):
            data = segment[chunk_start : chunk_start + CHUNK_BYTES]
            part = (
                TAIL
                if start + min(offset + len(data), length) > size - tail_bytes
                else HEAD
            )
            yield split_metadata | {"part": part, "at": offset, "data": data}
            offset += len(data)
    yield split_metadata | {"part": COUNT, "at": offset}


def _read_chunks(chunks: DataFrame, read: FileReader, schema: str) -> DataFrame:
    """Return the records `read` yields for each file, plus a status row for each completed file."""

    def read_file(file: StreamedFile) -> Iterator[dict]:
        error = yield from read(file)
        yield {"fault": error, "digest": file.finish()}

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for offset in range(0, len(batch), ROWS_PER_BATCH)
            for row in batch.slice(offset, ROWS_PER_BATCH).to_pylist()
        )
        for (path, size), file_rows in itertools.groupby(
            rows, itemgetter("path", "size")
        ):
            with contextlib.suppress(ByteRangeUnavailableError):
                yield from (
                    record | {"path": path}
                    for record in read_file(_assemble_file(size, file_rows))
                )

    sorted_chunks = chunks.repartition("path").sortWithinPartitions(
        "path", "part", "start", "at"
    )
    return _map_records(sorted_chunks, read_files, schema)


def _assemble_file(size: int, rows: Iterator[dict]) -> StreamedFile:
    """Reassemble a file from its sorted `CHUNKS` rows.

    The text reader strips a byte order mark and does not report whether the last run ended with a
    newline. Both are inferred from the byte count; any other shortfall means that the reader
    skipped a run over the length limit.
    """
    missing_bytes = size
    tail = bytearray()
    head = iter(())
    for part, part_rows in itertools.groupby(rows, itemgetter("part")):
        if part == HEAD:
            head = map(itemgetter("data"), part_rows)
            break
        for row in part_rows:
            missing_bytes -= row["at"] if part == COUNT else 0
            tail += row["data"] or b""

    bom = BOM_UTF8 if missing_bytes > 0 else b""
    if len(bom) - missing_bytes not in (0, 1) or not tail:
        raise ByteRangeUnavailableError
    del tail[len(tail) - (len(bom) - missing_bytes) :]
    return StreamedFile(size, itertools.chain([bom], head), tail)


def _map_records(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = func(batches)
        while batch_records := list(itertools.islice(records, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_records, arrow_schema)

    return df.mapInArrow(map_batches, schema)
