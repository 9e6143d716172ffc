"""A commit protocol for files that tasks write directly, in formats Spark does not support.

Tasks can fail, be retried or run speculatively, so no attempt writes to the final location. Each
attempt writes to a hidden staging directory and lists its files in a manifest. Spark commits the
manifest with one attempt per task. Only then are the listed files moved to their final location
and the remaining staged files deleted.
"""

from __future__ import annotations

import contextlib
import re
import string
import sys
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from halfstar.files import Folder, TemporaryFolder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUFFER_BYTES = 1 << 22


class TaskOutputPaths(NamedTuple):
    """The URIs of the output directory (`folder`) and its hidden staging directory (`drafts`)."""

    folder: str
    drafts: str

    @contextlib.contextmanager
    def create(self, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
        """Open a new staged file. Yield its final URI, used if this attempt commits, and the file."""
        uri = f"{self.folder}/{uuid.uuid4().hex}{suffix}"
        fs, staging_path = resolve_filesystem(self._draft_of(uri))
        with fs.open_output_stream(staging_path, None, BUFFER_BYTES) as file:
            yield uri, file

    def publish(self, uri: str) -> None:
        """Move a staged file to its final URI, unless an earlier attempt already moved it."""
        fs, path = resolve_filesystem(uri)
        try:
            fs.move(resolve_filesystem(self._draft_of(uri))[1], path)
        except OSError:
            if fs.get_file_info(path).type != FileType.File:
                raise

    def _draft_of(self, uri: str) -> str:
        return f"{self.drafts}/{uri.rpartition('/')[2]}.draft"


FileWriter = Callable[
    [Iterator[pa.RecordBatch], TaskOutputPaths], Iterator[pa.RecordBatch]
]


def write_files(
    df: DataFrame, write_fn: FileWriter, schema: str, out_dir: str, manifest_name: str
) -> DataFrame:
    """Write each partition to files in `out_dir` with `write_fn` and return the committed manifest.

    `write_fn` yields manifest rows whose first column is the URI of a file it created.
    The job fails if the manifest already exists. A failure before the manifest is committed
    leaves no files behind.
    """
    spark = df.sparkSession
    staging_dir = TemporaryFolder(spark, out_dir, prefix="_attempts")
    try:
        # A path without a scheme refers to Spark's default file system, not an executor's disk.
        folders = Folder(spark, out_dir), staging_dir
        output_paths = TaskOutputPaths(
            *(folder.behind_mounts().uri() for folder in folders)
        )

        def publish_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for uri in batch[0].unique().to_pylist():
                    output_paths.publish(uri)
                yield batch

        staged_files = df.mapInArrow(
            lambda batches: write_fn(batches, output_paths), schema
        )
        staged_files.write.parquet(f"{out_dir}/{manifest_name}")
        manifest = spark.read.schema(schema).parquet(f"{out_dir}/{manifest_name}")
        manifest.mapInArrow(publish_files, schema).write.format("noop").mode(
            "append"
        ).save()
        return manifest
    finally:
        staging_dir.remove()


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to the PyArrow file system and path that a task can use for I/O."""
    encoded_uri = quote(uri, safe=string.punctuation)
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", encoded_uri))
