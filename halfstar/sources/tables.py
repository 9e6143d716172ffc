"""Schemas and readers for the input tables, stored in a data directory as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.files import Folder
from halfstar.sources.store import TableSet

RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts")
USER_MOVIE_KEY = ("user_id", "movie_id")

SCHEMAS = {
    "ratings": "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT",
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "rating_archives": "archive_id BIGINT, file_name STRING, zip_bytes BINARY",
    "rating_lines": "line_id BIGINT, file_name STRING, raw_line STRING",
    "movie_lines": "line_id BIGINT, file_name STRING, raw_line STRING",
    "rating_feed": (
        "event_id BIGINT, user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT, "
        "received_at TIMESTAMP"
    ),
    "score_requests": "request_id BIGINT, user_id BIGINT, movie_id BIGINT, requested_at TIMESTAMP",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the default path of an input table."""
    return f"{data_dir}/{name}.parquet"


def loaded_tables(spark: SparkSession, data_dir: str) -> TableSet:
    """Return the table set where load jobs write `ratings` and `movies` for use as job inputs."""
    return TableSet(spark, f"{data_dir}/tables")


def locate_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve a table's path, falling back to `loaded_tables` if the default path is missing."""
    if Folder(spark, data_dir).contains(f"{name}.parquet"):
        return table_path(data_dir, name)
    table_set = loaded_tables(spark, data_dir)
    return table_set.path_of(name) if table_set.exists() else table_path(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a single Parquet file or a directory of Parquet files."""
    return spark.read.schema(SCHEMAS[name]).parquet(locate_table(spark, data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream that also picks up newly added files."""
    path = table_path(data_dir, name)
    if not Folder(spark, path).exists():
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)
