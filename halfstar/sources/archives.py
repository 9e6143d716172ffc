"""Read zip archives as numbered text lines.

Archives of any size are read in byte ranges through Spark's file systems; see `byte_ranges`. A zip
member is not splittable, so a single task decompresses it as a stream. That task only emits blocks
of complete lines; line splitting, parsing and joins are distributed across the cluster.
"""

from __future__ import annotations

import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Generator, Iterator, Sequence
from dataclasses import dataclass
from typing import BinaryIO

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    posexplode,
    regexp_extract,
    split,
    struct,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from halfstar.files import Folder
from halfstar.operators.joins import lookup_join
from halfstar.runtime import literal_table, materialize
from halfstar.sources.byte_ranges import stream_files

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RATINGS_MEMBER = "export/ratings.dat"
CATALOGUE_MEMBER = "export/movies.dat"
MEMBERS = (RATINGS_MEMBER, CATALOGUE_MEMBER)

# Spark reads Parquet in batches of 4096 rows, which must fit in memory when each row is a block.
BLOCK_CHARACTERS = 1 << 14

_DELIVERY_NUMBER = r"((?:^-)?[0-9]+)(?:\.[^.]*)?\z"
_BLOCKS = "member STRING, first_line BIGINT, text STRING"
_DAMAGE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError)
_DAMAGE += (EOFError, OSError, OverflowError, RuntimeError, ValueError)

# Spark's readers skip these names, which by convention mark a file that is still being written.
_HIDDEN_ARCHIVE = "[_.]*.[zZ][iI][pP]"


@dataclass(frozen=True)
class UnpackedArchives:
    """The manifest and decompressed text of a set of archives.

    `manifest` has one row per file: `archive_id`, `path`, `digest` and, for a rejected file, the
    `reason`. `blocks` holds all decompressed text, including text from rejected files.
    """

    manifest: DataFrame
    blocks: DataFrame

    def set_aside(self) -> DataFrame:
        """Return the rejected files with their rejection reasons."""
        return self.manifest.filter(col("reason").isNotNull()).drop("digest")

    def lines(self, member: str | None = None) -> DataFrame:
        """Return `[archive_id, member, line_no, raw_line]` for one member, or all by default."""
        blocks = self.blocks.filter(col("member") == member) if member else self.blocks
        return (
            lookup_join(blocks, self.set_aside(), ["archive_id", "path"])
            .filter(col("reason").isNull())
            .repartition("archive_id", "member", "first_line")
            .select("*", posexplode(split("text", "\n")).alias("offset", "raw_line"))
            .withColumn("line_no", col("first_line") + col("offset"))
            .select("archive_id", "member", "line_no", "raw_line")
        )

    def without_copies(self) -> UnpackedArchives:
        """Deduplicate archives by digest, keeping the first delivery and rejecting the rest."""
        return self._only_first(
            "digest", format_string("copy of archive %d", "first.archive_id")
        )

    def with_unique_ids(self) -> UnpackedArchives:
        """Deduplicate valid archives by id, keeping the first path and rejecting the rest."""
        return self._only_first(
            "archive_id", concat(lit("same number as "), "first.path")
        )

    def _only_first(self, key: str, reason: Column) -> UnpackedArchives:
        sort_key = struct("archive_id", "path")
        valid_df = self.manifest.filter("reason IS NULL")
        first_per_key = valid_df.groupBy(key).agg(F.min(sort_key).alias("first"))
        manifest = materialize(
            lookup_join(self.manifest, first_per_key, key)
            .withColumn(
                "reason", coalesce("reason", when(sort_key != col("first"), reason))
            )
            .drop("first")
        )
        return UnpackedArchives(manifest, self.blocks)


def read_archives(
    spark: SparkSession, folder: str, members: Sequence[str] = MEMBERS
) -> UnpackedArchives:
    """Extract the named members of every zip file in a folder.

    Each archive is accepted or rejected as a whole. One that is not a zip file, lacks a member or
    fails a checksum is listed in the manifest with a rejection reason and produces no lines.

    `archive_id` is the delivery number at the end of the file name, as in `export-0042.zip`. A name
    without one is hashed instead, so its id does not reflect delivery order. An archive with a
    duplicate id, or whose name starts with `_` or `.`, is also rejected with a reason.
    """
    records = stream_files(
        spark, folder, lambda file: _decompress_members(file, members), _BLOCKS
    )
    records = records.withColumnRenamed("fault", "reason")
    hidden_files = [
        (path, "hidden name") for path in Folder(spark, folder).find(_HIDDEN_ARCHIVE)
    ]
    hidden_files = literal_table(spark, hidden_files, "path STRING, reason STRING")
    manifest = records.filter("member IS NULL").unionByName(
        hidden_files, allowMissingColumns=True
    )
    return UnpackedArchives(
        _with_archive_id(manifest).select("archive_id", "path", "digest", "reason"),
        _with_archive_id(records.filter("member IS NOT NULL")).drop("digest", "reason"),
    ).with_unique_ids()


def _with_archive_id(df: DataFrame) -> DataFrame:
    file_name = url_decode(substring_index("path", "/", -1))
    delivery_number = regexp_extract(file_name, _DELIVERY_NUMBER, 1).try_cast("bigint")
    return df.withColumn("archive_id", coalesce(delivery_number, xxhash64(file_name)))


def _decompress_members(
    file: BinaryIO, members: Sequence[str]
) -> Generator[dict, None, str | None]:
    """Yield the members' text blocks, then return a rejection reason, or None if they are valid.

    Corruption may only be detected after blocks have already been yielded.
    """
    try:
        archive = zipfile.ZipFile(file)
    except _DAMAGE:
        return "not a zip file"
    with archive:
        for member in members:
            if member not in archive.namelist():
                return f"missing member {member}"
        for member in sorted(
            members, key=lambda name: archive.getinfo(name).header_offset
        ):
            try:
                for first_line, text in _iter_line_blocks(archive.open(member)):
                    yield {"member": member, "first_line": first_line, "text": text}
            except _DAMAGE:
                return f"damaged member {member}"
    return None


def _iter_line_blocks(member: BinaryIO) -> Iterator[tuple[int, str]]:
    """Yield `(first line number, text)` for each block of complete, newline-separated lines."""
    with io.TextIOWrapper(member, "utf-8", errors="replace") as stream:
        first_line = 1
        while block := stream.read(BLOCK_CHARACTERS):
            text = (block + stream.readline()).removesuffix("\n")
            yield first_line, text
            first_line += text.count("\n") + 1
