"""Column expressions that several corpus operators share."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    crc32,
    explode,
    floor,
    from_json,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    md5,
    sequence,
    size,
    struct,
    transform,
    unhex,
    when,
)


def sanitise_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def text_digest() -> Column:
    """Return the 16-byte MD5 digest of `text`, treating null as an empty string."""
    return unhex(md5(coalesce("text", lit(""))))


def row_key(digest: Column, id_column: str = "doc_id") -> Column:
    """Build a document key from the text digest and id, since ids may be null or duplicated."""
    return concat(
        digest, coalesce(col(id_column).cast("string"), lit("")).cast("binary")
    )


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the columns of `df` in a `row` struct to avoid name collisions, and add `columns`."""
    aliased = (value.alias(name) for name, value in columns.items())
    return df.select(struct("*").alias("row"), *aliased)


def unpack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct and add `columns`, replacing any fields of the same name."""
    fields = {
        name.lower() if name.lower() in columns else name: col("row")[name]
        for name in df.schema["row"].dataType.names
    }
    return df.select(*(value.alias(name) for name, value in (fields | columns).items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it in a lambda."""
    return transform(F.array(value), body)[0]


def with_materialised_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator so that downstream filters and lambdas don't recompute it."""
    return df.withColumn(name, explode(F.array(value)))


def nested_literal(value: object, data_type: str) -> Column:
    """Convert a small nested value, such as a list of dicts, to a literal of the given type."""
    return from_json(lit(json.dumps(value)), data_type)


def build_literal_lookup(
    entries: Mapping[str, object], value_type: str
) -> Callable[[Column], Column]:
    """Build a lookup function over a small literal hash table. Missing keys return null.

    Bucketing the keys by hash avoids the linear scan of a plain Spark map lookup.
    """
    buckets = [{} for _ in range(len(entries) + 1)]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    hash_table = nested_literal(buckets, f"ARRAY<MAP<STRING, {value_type}>>")
    return lambda key: hash_table[(crc32(key) % len(buckets)).cast("int")][key]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array under `combine` in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        last_step = floor(log2(greatest(size(array), lit(1))))
        return aggregate(sequence(lit(0), last_step), array, scan_step)

    return let(values, scan)
