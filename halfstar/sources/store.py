"""Versioned Parquet tables with atomic replace, append and upsert.

Every write goes to a new numbered subfolder and is committed by creating a marker file in it.
A job that fails midway therefore leaves the previous version readable and is safe to retry.
Nothing is overwritten or deleted. A table supports only one writer at a time.

A table consists of a snapshot and subsequent deltas. Deltas use tiered compaction: every four
writes are merged into one folder, every four of those into one, and so on. Both read amplification
(folders opened) and write amplification (rewrites per row) are logarithmic in the number of writes.
"""

from __future__ import annotations

import abc
import itertools
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from halfstar.files import Folder, scan_files
from halfstar.operators.joins import semi_join
from halfstar.operators.ordering import top_k_per_group
from halfstar.runtime import estimated_bytes, map_concurrently

MARKER = "_COMMITTED"

# Rewrite the snapshot once it has this many delta writes and they reach this fraction of its size.
CHANGES_PER_SNAPSHOT = 16
CHANGED_SHARE = 0.5

FOLDERS_PER_MERGE = 4

_VERSION_NAME = re.compile(
    r"v(\d{8})-(snapshot|changes|tier(\d+)from(\d{8}))(?:-(.+))?"
)


class _Version(NamedTuple):
    """A version subfolder. If `tier` is above 0, it compacts the versions from `first` onward."""

    name: str
    number: int
    is_snapshot: bool
    tier: int
    first: int
    tag: str | None

    @classmethod
    def named(cls, match: re.Match) -> _Version:
        number, kind, tier, first, tag = match.groups()
        is_snapshot = kind == "snapshot"
        return cls(
            match[0],
            int(number),
            is_snapshot,
            int(tier or 0),
            int(first or number),
            tag,
        )


class _VersionedFolder:
    """A folder of versioned writes. Each write may have a `tag` that identifies its input."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(self._committed())

    def _versions(self) -> list[_Version]:
        matches = filter(None, map(_VERSION_NAME.fullmatch, self._folder.entries()))
        return list(map(_Version.named, matches))

    def _committed(self, tag: str | None = None) -> Iterator[_Version]:
        """Yield committed versions, newest first, optionally filtered by `tag`."""
        for version in reversed(self._versions()):
            if tag in (None, version.tag) and self._is_complete(version):
                yield version

    def _is_complete(self, version: _Version) -> bool:
        return self._folder.contains(f"{version.name}/{MARKER}")

    def _live(self) -> list[_Version]:
        """Return the latest snapshot and later deltas not superseded by a merge, oldest first."""
        live = []
        for version in reversed(self._versions()):
            if (not live or version.number < live[-1].first) and self._is_complete(
                version
            ):
                live.append(version)
                if version.is_snapshot:
                    return live[::-1]
        raise FileNotFoundError(f"nothing has been stored in {self.path}")

    def _paths(self, versions: Sequence[_Version]) -> list[str]:
        return [f"{self.path}/{version.name}" for version in versions]

    def _live_paths(self) -> list[str]:
        return self._paths(self._live())

    def _commit(
        self, kind: str, tag: str | None, write_fn: Callable[[str], object]
    ) -> str:
        number = 1 + max((version.number for version in self._versions()), default=0)
        name = f"v{number:08d}-{kind}" + (f"-{tag}" if tag else "")
        write_fn(f"{self.path}/{name}")
        self._folder.touch(f"{name}/{MARKER}")
        return f"{self.path}/{name}"


class _ChangelogTable(_VersionedFolder, abc.ABC):
    """Base class for a table stored as a snapshot and subsequent deltas."""

    @abc.abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last committed write."""

    @abc.abstractmethod
    def _merged(self, delta_paths: Sequence[str]) -> DataFrame:
        """Merge consecutive deltas into a single equivalent delta."""

    def compact(self) -> None:
        """Compact large deltas into a new snapshot, or merge small deltas with each other.

        Runs after every append and upsert. In total, snapshot rewrites cost a small multiple of
        the final table size.
        """
        snapshot, *deltas = self._live()
        if (
            sum(FOLDERS_PER_MERGE**delta.tier for delta in deltas)
            >= CHANGES_PER_SNAPSHOT
        ):
            scans = (
                scan_files(self.spark, self._paths(group))
                for group in (deltas, [snapshot])
            )
            delta_bytes, snapshot_bytes = map(estimated_bytes, scans)
            if delta_bytes >= CHANGED_SHARE * snapshot_bytes:
                self._store(self.read(), "snapshot")
                return

        # A merge can fill the next tier and cascade. Combine all cascading merges into one write.
        to_merge = []
        for tier in itertools.count():
            candidates = list(
                itertools.takewhile(lambda delta: delta.tier <= tier, deltas[::-1])
            )
            if len(candidates) - len(to_merge) + bool(to_merge) < FOLDERS_PER_MERGE:
                break
            to_merge = candidates[::-1]
        if to_merge:
            self._store(
                self._merged(self._paths(to_merge)),
                f"tier{tier}from{to_merge[0].first:08d}",
            )

    def _store(self, df: DataFrame, kind: str, tag: str | None = None) -> DataFrame:
        """Write `df` as a new version, at most once per `tag`, and return a scan of it."""
        if tag and (existing := next(self._committed(tag), None)):
            return self.spark.read.parquet(f"{self.path}/{existing.name}")
        path = self._commit(
            kind if self.exists() else "snapshot", tag, df.write.parquet
        )
        return self.spark.read.schema(df.schema).parquet(path)


class Table(_ChangelogTable):
    """A table that supports full replacement and appends.

    If `sorted_by` is set, each file is sorted by that column so that filters on it can skip data.
    """

    def __init__(self, spark: SparkSession, path: str, sorted_by: str | None = None):
        super().__init__(spark, path)
        self.sorted_by = sorted_by

    def read(self) -> DataFrame:
        """Read the latest snapshot and all subsequent appends."""
        return self._merged(self._live_paths())

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df` and return a scan of the written rows."""
        return self._store(df, "snapshot")

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append `df`, at most once per `tag`, and return a scan of the appended rows."""
        written_df = self._store(df, "changes", tag)
        self.compact()
        return written_df

    def _merged(self, delta_paths: Sequence[str]) -> DataFrame:
        return self.spark.read.parquet(*delta_paths)

    def _store(self, df: DataFrame, kind: str, tag: str | None = None) -> DataFrame:
        df = df.sortWithinPartitions(self.sorted_by) if self.sorted_by else df
        return super()._store(df, kind, tag)


class KeyedTable(_ChangelogTable):
    """A merge-on-read table with one row per non-null key. Upserts write only the changed rows."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(spark, path)
        self.key = list(key)

    def read(self, key_filter: DataFrame | None = None) -> DataFrame:
        """Read the latest row per key, optionally semi-joined to the key columns in `key_filter`.

        The filter is applied before rows are deduplicated across versions.
        """

        def apply_key_filter(df: DataFrame) -> DataFrame:
            if key_filter is None:
                return df
            return semi_join(
                df,
                key_filter.select(
                    [name for name in self.key if name in key_filter.columns]
                ),
            )

        snapshot_path, *delta_paths = self._live_paths()
        snapshot = apply_key_filter(self.spark.read.parquet(snapshot_path))
        if not delta_paths:
            return snapshot
        deltas = self.spark.read.schema(snapshot.schema).parquet(*delta_paths)
        deltas = apply_key_filter(_with_version(deltas))
        unchanged = snapshot.join(deltas.select(*self.key), self.key, "left_anti")
        deltas = self._latest(deltas) if len(delta_paths) > 1 else deltas
        return deltas.select(*snapshot.columns).unionByName(unchanged)

    def upsert(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Upsert `df`, which must have one row per key, and return a scan of the written rows.

        If `df` is derived from this table, pass a `tag` to make the write idempotent.
        """
        written_df = self._store(df, "changes", tag)
        self.compact()
        return written_df

    def _merged(self, delta_paths: Sequence[str]) -> DataFrame:
        return self._latest(_with_version(self.spark.read.parquet(*delta_paths)))

    def _latest(self, deltas: DataFrame) -> DataFrame:
        latest = top_k_per_group(deltas, self.key, [desc("_version")], 1, "_recency")
        return latest.drop("_version", "_recency")


def _with_version(deltas: DataFrame) -> DataFrame:
    return deltas.withColumn("_version", col("_metadata.file_path"))


class TableSet(_VersionedFolder):
    """A set of named tables, such as the components of a model, that is committed atomically."""

    def read(self, name: str) -> DataFrame:
        """Read one table from the latest committed version."""
        return self.read_all([name])[name]

    def path_of(self, name: str) -> str:
        """Return the Parquet path of one table in the latest committed version."""
        return f"{self._live_paths()[0]}/{name}"

    def read_all(self, names: Sequence[str] | None = None) -> dict[str, DataFrame]:
        """Read the named tables (all by default) from the same committed version."""
        path = self._live_paths()[0]
        names = names or [
            name for name in Folder(self.spark, path).entries() if name != MARKER
        ]
        tables = map_concurrently(
            self.spark, lambda name: self.spark.read.parquet(f"{path}/{name}"), names
        )
        return dict(zip(names, tables))

    def replace(
        self, tables: Mapping[str, DataFrame], tag: str | None = None
    ) -> TableSet:
        """Write a new version. Readers see the previous one until every table is written."""

        def write_tables(path: str) -> None:
            map_concurrently(
                self.spark,
                lambda name: tables[name].write.parquet(f"{path}/{name}"),
                tables,
            )

        self._commit("snapshot", tag, write_tables)
        return self

    def tag(self) -> str | None:
        """Return the tag of the latest committed version."""
        return next((version.tag for version in self._committed()), None)

    def ensure(
        self, tag: str, build_fn: Callable[[], Mapping[str, DataFrame]]
    ) -> TableSet:
        """Build and write the tables unless the latest version has `tag`, so jobs can resume."""
        return self if self.tag() == tag else self.replace(build_fn(), tag)


def add_prefix(prefix: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Prefix each table name to namespace the tables within a larger set."""
    return {f"{prefix}_{name}": table for name, table in tables.items()}


def extract_by_prefix(
    prefix: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Select the tables with `prefix` and strip it from their names, reversing `add_prefix`."""
    name_prefix = f"{prefix}_"
    return {
        name[len(name_prefix) :]: table
        for name, table in tables.items()
        if name.startswith(name_prefix)
    }
