"""File and directory utilities for any Hadoop-compatible file system (local, HDFS, S3, ...)."""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Sequence

from py4j.java_collections import JavaArray
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, lit, xxhash64


def scan_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return one row per non-empty file under `paths`. `content` is read only if it is used."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )


def input_files(df: DataFrame) -> DataFrame:
    """Return the `path` of every input file of `df`, including empty files."""
    spark = df.sparkSession
    paths = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(df._jdf.inputFiles())
        .toList()
    )
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    ).toDF("path")


def _to_python_strings(spark: SparkSession, array: JavaArray) -> list[str]:
    """Fetch a JVM array of paths in one Py4J call; iterating would take two calls per element."""
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(array).mkString("\n")
    return joined.split("\n") if joined else []


def compute_fingerprint(
    spark: SparkSession, paths: Sequence[str], settings: str = ""
) -> str:
    """Hash `settings` and file metadata to detect config changes and added/removed/edited files."""
    row_hash = xxhash64("path", "length", "modificationTime", lit(settings))
    n_files, digest = (
        scan_files(spark, paths).agg(count("*"), F.hex(bit_xor(row_hash))).first()
    )
    return f"{n_files}-{digest or 0}"


class StoredFile:
    """A file identified by the percent-encoded `uri` from a Spark file listing."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark, self.uri = spark, uri
        java_uri = getattr(spark._jvm, "java.net.URI")(uri)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(java_uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.size: int = self._fs.getFileStatus(self._path).getLen()

    def as_input_path(self) -> str:
        """Escape the path for a Hadoop job, which parses input paths as comma-separated globs."""
        pattern = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._path.toString())
        return re.sub(r"[\\,]", r"\\\g<0>", pattern)

    def read_from(self, offset: int) -> bytes:
        """Read the bytes from `offset` to the end of the file. Intended for small reads only."""
        if offset >= self.size:
            return b""
        stream = self._fs.open(self._path)
        try:
            stream.seek(offset)
            return bytes(stream.readAllBytes())
        finally:
            stream.close()


class Folder:
    """A directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._resolve().getFileSystem(spark._jsc.hadoopConfiguration())

    def _resolve(self, name: str = ""):
        return self._new_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, usable outside Spark on any machine."""
        return self._fs.makeQualified(self._resolve()).toUri().toASCIIString()

    def behind_mounts(self) -> Folder:
        """Resolve this directory through the Hadoop mount table. The directory must exist."""
        return Folder(self.spark, self._fs.resolvePath(self._resolve()).toString())

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._fs.isDirectory(self._resolve())

    def contains(self, name: str) -> bool:
        """Return whether the relative path `name` exists in the directory."""
        return self._fs.exists(self._resolve(name))

    def entries(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self.exists():
            return []
        file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
        paths = _to_python_strings(
            self.spark, file_util.stat2Paths(self._fs.listStatus(self._resolve()))
        )
        return sorted(path.rpartition("/")[2] for path in paths)

    def find(self, pattern: str) -> list[str]:
        """Recursively find the paths whose basename matches a glob pattern."""
        file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
        paths = []
        for parent_glob in itertools.accumulate(itertools.repeat("*/"), initial=""):
            if not self._fs.globStatus(self._resolve(f"{parent_glob}*")):
                return paths
            matches = self._fs.globStatus(self._resolve(parent_glob + pattern))
            paths += _to_python_strings(self.spark, file_util.stat2Paths(matches))

    def touch(self, name: str) -> None:
        """Create an empty file at the relative path `name`; fail if it already exists."""
        self._fs.create(self._resolve(name), False).close()


class TemporaryFolder(Folder):
    """A new, uniquely named subdirectory of `parent` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "halfstar"):
        super().__init__(
            spark, f"{str(parent).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        )
        self._fs.mkdirs(self._resolve())
        self._fs.deleteOnExit(self._resolve())

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._fs.delete(self._resolve(), True)
        self._fs.cancelDeleteOnExit(self._resolve())
