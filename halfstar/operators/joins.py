"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from halfstar.runtime import (
    estimated_bytes,
    fits_broadcast,
    literal_table,
    materialize,
    materialize_all,
    shuffle_partitions,
)

KEY_BUCKETS = 1 << 15
ROWS_PER_SHARD = 1 << 18

# Table-to-keys size ratio above which pre-filtering the table with a semi-join is worthwhile.
WORTH_CUTTING_DOWN = 100


class LookupSpec(NamedTuple):
    """A lookup table, its join key, and optionally its column of left-side row counts per key.

    When `counts` is set, hot keys are detected from that column instead of scanning the left side.
    """

    table: DataFrame
    on: str | Sequence[str]
    counts: str | None = None


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    counts: str | None = None,
) -> DataFrame:
    """Left join `df` to `lookup_df`, which has one row, or a few rows, per key.

    Each row appears once per match, or with nulls if unmatched. Key comparison is null-safe.
    The strategy depends on size estimates, so `lookup_df` should be stored or materialised:

    - a lookup table within the broadcast threshold is broadcast;
    - for a small `df`, the table is pre-filtered to its keys, so it is scanned but not shuffled;
    - otherwise both sides are shuffled, and hot keys are salted across several tasks.
    """
    return lookup_join_all(df, [LookupSpec(lookup_df, on, counts)])


def lookup_join_all(df: DataFrame, lookups: Iterable[LookupSpec]) -> DataFrame:
    """Apply several lookup joins in order. All join key columns must already be in `df`."""
    joined = df
    for spec in lookups:
        joined = _apply_lookup(joined, spec, source=df)
    return joined


def sharded_join(left: DataFrame, right: DataFrame, on: str, length: str) -> DataFrame:
    """Inner join to a table with many rows per key, counted by the `length` column of `left`.

    The distinct `left` rows of each key are hashed into shards that each produce a bounded number
    of output rows, and the key's `right` rows are replicated to every shard.
    """
    n_shards = least(ceil(F.sum(length) / ROWS_PER_SHARD), count("*")).alias("_shards")
    size_aggs = [count("*").alias("_rows"), F.max(length).alias("_length")]
    shard_counts = materialize(left.groupBy(on).agg(n_shards, *size_aggs))

    def assign_shards(df: DataFrame, counts: str, shard: Column) -> DataFrame:
        matched = lookup_join(df, shard_counts, on, counts).filter(
            "_shards IS NOT NULL"
        )
        return matched.select(*df.columns, shard.alias("_shard"))

    sharded = assign_shards(
        left, "_rows", pmod(xxhash64(*left.columns), col("_shards"))
    )
    replicated = assign_shards(
        right, "_length", explode(sequence(lit(0), col("_shards") - 1))
    )
    # Fix the partition count because Spark sizes partitions by a join's input, not its output.
    sharded = sharded.repartition(shuffle_partitions(left.sparkSession), on, "_shard")
    return sharded.join(replicated.hint("merge"), [on, "_shard"]).drop("_shard")


def filter_known_keys(
    candidates: DataFrame, known: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep candidates whose value in every key column, checked separately, occurs in `known`."""
    flag_cols = {key: f"_known_{key}" for key in keys}
    key_dfs = materialize_all(
        *(
            _distinct_keys(known, candidates.select(key), flag_col)
            for key, flag_col in flag_cols.items()
        )
    )
    flagged = lookup_join_all(candidates, map(LookupSpec, key_dfs, keys))
    return flagged.dropna(subset=list(flag_cols.values())).drop(*flag_cols.values())


def semi_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the `left` rows with a match in `right` on all shared columns, keeping duplicates."""
    return _mark_present(left, right).filter("_present IS NOT NULL").drop("_present")


def anti_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the `left` rows with no match in `right` on all shared columns, keeping duplicates."""
    return _mark_present(left, right).filter("_present IS NULL").drop("_present")


def key_bucket(*key: Column | str) -> Column:
    """Hash a key into a fixed number of buckets. A hot key makes its bucket hot."""
    return pmod(xxhash64(*key), lit(KEY_BUCKETS))


def _mark_present(left: DataFrame, right: DataFrame) -> DataFrame:
    shared_cols = [column for column in left.columns if column in right.columns]
    return lookup_join(
        left, _distinct_keys(right, left.select(shared_cols), "_present"), shared_cols
    )


def _distinct_keys(df: DataFrame, wanted: DataFrame, flag_col: str) -> DataFrame:
    """Return flagged distinct keys of `df`, filtered before the shuffle if `wanted` is small."""
    keys = df.select(wanted.columns)
    if fits_broadcast(wanted) and estimated_bytes(wanted) < estimated_bytes(keys):
        keys = _broadcast_semi_join(keys, wanted)
    return keys.distinct().withColumn(flag_col, lit(True))


def _apply_lookup(df: DataFrame, spec: LookupSpec, source: DataFrame) -> DataFrame:
    """Apply one lookup. `source` is `df` before earlier lookups, where keys are cheaper to read."""
    lookup_df = spec.table
    key = [spec.on] if isinstance(spec.on, str) else list(spec.on)
    if fits_broadcast(lookup_df):
        return _null_safe_join(df, broadcast(lookup_df), key, "left")

    keys = source.select(key)
    if fits_broadcast(keys):
        if estimated_bytes(lookup_df) > WORTH_CUTTING_DOWN * estimated_bytes(keys):
            lookup_df = _broadcast_semi_join(lookup_df, keys)
        return _null_safe_join(df, lookup_df, key, "left")

    lookup_df = lookup_df.withColumns(
        {name: col(name).cast(dtype) for name, dtype in keys.dtypes}
    )
    hot = (
        _find_hot_buckets(lookup_df, key, spec.counts)
        if spec.counts
        else _find_hot_buckets(keys, key, "1")
    )
    if hot is None:
        return _null_safe_join(df, lookup_df, key, "left")
    # Salting by input partition also spreads duplicate rows, and is deterministic across retries.
    df = _add_salt(df, key, hot, pmod(spark_partition_id(), col("_tasks")))
    lookup_df = _add_salt(
        lookup_df, key, hot, explode(sequence(lit(0), col("_tasks") - 1))
    )
    return _null_safe_join(df, lookup_df, [*key, "_salt"], "left").drop("_salt")


def _null_safe_join(
    left: DataFrame, right: DataFrame, key: list[str], how: str
) -> DataFrame:
    aliases = {name: f"_right_{name}" for name in key}
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def _broadcast_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return _null_safe_join(
        df, broadcast(keys_df.distinct()), keys_df.columns, "left_semi"
    )


def _find_hot_buckets(
    counted: DataFrame, key: list[str], count_expr: str
) -> DataFrame | None:
    """Return buckets too large for one task and the tasks each needs (up to `KEY_BUCKETS` rows)."""
    spark = counted.sparkSession
    totals = counted.groupBy(key_bucket(*key)).agg(F.sum(expr(count_expr)))
    buckets, sizes = totals.toArrow().to_pydict().values()
    target_tasks = min(2 * shuffle_partitions(spark), KEY_BUCKETS // 4)
    rows_per_task = max(1.0, sum(sizes) / target_tasks)
    hot = [
        (b, math.ceil(n / rows_per_task))
        for b, n in zip(buckets, sizes)
        if n > rows_per_task
    ]
    return literal_table(spark, hot, "_bucket BIGINT, _tasks INT") if hot else None


def _add_salt(df: DataFrame, key: list[str], hot: DataFrame, salt: Column) -> DataFrame:
    bucketed = df.withColumn("_bucket", key_bucket(*key))
    with_tasks = bucketed.join(broadcast(hot), "_bucket", "left").fillna({"_tasks": 1})
    return with_tasks.withColumn("_salt", salt).drop("_bucket", "_tasks")
