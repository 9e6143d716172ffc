"""Read and parse headerless, unquoted, `::`-delimited rating and catalogue files.

Parsing is permissive: an invalid numeric field becomes null and the row is kept. A rating line is
rejected only if it has the wrong number of fields. The parsers accept any batch or streaming
DataFrame with a `raw_line` column and pass its other columns through.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    get,
    lit,
    monotonically_increasing_id,
    size,
    struct,
)
from pyspark.sql.types import StructType

from halfstar.functions.text import (
    parse_decimal,
    parse_integer,
    replace_delimiter,
    split_fields,
    split_fixed,
)
from halfstar.sources.tables import RATING_COLUMNS, SCHEMAS

DELIMITER = "::"

_PARSERS = {
    "bigint": parse_integer,
    "double": parse_decimal,
    "string": lambda field: field,
}


class ParsedLines(NamedTuple):
    """Typed rows, and rejected lines with a `reason`. Each input line is in exactly one of them."""

    accepted: DataFrame
    rejected: DataFrame


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read UTF-8 text files as `[file_name, raw_line]`. Large files are split across tasks."""
    return _select_line_columns(spark.read.text(folder))


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the files that land in `folder`, with the same schema as `read_lines`."""
    return _select_line_columns(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(folder)
    )


def apply_schema(fields: Column, schema: str) -> list[Column]:
    """Map a string array to typed columns by position; unparsable numbers become null."""
    return [
        _PARSERS[column.dataType.simpleString()](get(fields, position)).alias(
            column.name
        )
        for position, column in enumerate(StructType.fromDDL(schema))
    ]


def parse_rating_lines(lines: DataFrame, delimiter: str = DELIMITER) -> ParsedLines:
    """Parse `user_id::movie_id::rating::ts` lines. Value ranges are not validated."""
    passthrough_cols = lines.drop("raw_line").columns
    # Splitting on a single character avoids a regex. A newline is safe because no line contains one.
    fields = split_fields(replace_delimiter("raw_line", delimiter, "\n"), "\n")
    split_df = lines.withColumn("_fields", fields)
    n_fields = size("_fields")
    is_valid = n_fields == len(RATING_COLUMNS)
    reason = format_string(f"expected {len(RATING_COLUMNS)} fields, found %d", n_fields)
    return ParsedLines(
        split_df.filter(is_valid).select(
            *passthrough_cols, *apply_schema(col("_fields"), SCHEMAS["ratings"])
        ),
        split_df.filter(~is_valid).select(*lines.columns, reason.alias("reason")),
    )


def parse_catalogue_lines(lines: DataFrame, delimiter: str = DELIMITER) -> DataFrame:
    """Add `movie_id`, `title` and `genres` columns. The title and genres are kept verbatim."""
    split_df = lines.withColumn("_fields", split_fixed("raw_line", delimiter, 3))
    return split_df.select(
        *lines.columns, *apply_schema(col("_fields"), SCHEMAS["movies"])
    )


def identify_catalogue_lines(
    lines: DataFrame, delimiter: str = DELIMITER
) -> ParsedLines:
    """Parse catalogue lines and reject those without a valid `movie_id`."""
    parsed_df = parse_catalogue_lines(lines, delimiter)
    has_id = col("movie_id").isNotNull()
    return ParsedLines(
        parsed_df.filter(has_id).drop("raw_line"),
        parsed_df.filter(~has_id).select(
            *lines.columns, lit("no valid movie id").alias("reason")
        ),
    )


def read_ratings(
    spark: SparkSession, folder: str, delimiter: str = DELIMITER
) -> ParsedLines:
    """Read a folder of rating files into `[user_id, movie_id, rating, ts]` and rejected lines."""
    accepted, rejected = parse_rating_lines(read_lines(spark, folder), delimiter)
    return ParsedLines(accepted.drop("file_name"), rejected)


def read_catalogue(
    spark: SparkSession, folder: str, delimiter: str = DELIMITER
) -> DataFrame:
    """Read a folder of catalogue files into `[movie_id, title, genres]`, one row per line."""
    return parse_catalogue_lines(read_lines(spark, folder), delimiter).drop(
        "file_name", "raw_line"
    )


def _select_line_columns(text_df: DataFrame) -> DataFrame:
    return text_df.select("_metadata.file_name", col("value").alias("raw_line"))


def read_ordered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines as `[position, raw_line]`, where `position` sorts by file path, then line order."""
    lines = spark.read.text(folder, recursiveFileLookup=True)
    order_in_block = monotonically_increasing_id().alias("line")
    position = struct(
        "_metadata.file_path", "_metadata.file_block_start", order_in_block
    )
    return lines.select(position.alias("position"), col("value").alias("raw_line"))
