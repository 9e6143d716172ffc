"""Deduplication and change detection for upserting a batch into a keyed table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from halfstar.operators.joins import lookup_join
from halfstar.runtime import materialize
from halfstar.sources.tables import USER_MOVIE_KEY


def get_latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key by `order_by`, using a skew- and streaming-safe aggregate."""
    latest = df.groupBy(*key).agg(F.max(struct(*order_by, *value_cols)).alias("latest"))
    return latest.select(*key, "latest.*")


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie, breaking ties by highest rating."""
    return get_latest_per_key(ratings, USER_MOVIE_KEY, ["ts", "rating"]).select(
        *USER_MOVIE_KEY, "rating", "ts"
    )


def get_latest_catalogue(entries: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the latest title and genres per movie, given catalogue entries with non-null ids."""
    return get_latest_per_key(
        entries, ["movie_id"], order_by, ["title", "genres"]
    ).drop(*order_by)


def find_changes(
    target: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    value_cols: Sequence[str],
    should_update: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return the incoming rows that change `target`, with `action` set to `inserted` or `updated`.

    Both sides must have one row per key. `should_update(new, old)` compares `value_cols` structs.
    """
    existing = target.select(*key, struct(*value_cols).alias("_old"))
    action = when(col("_old").isNull(), "inserted").when(
        should_update(struct(*value_cols), col("_old")), "updated"
    )
    compared = lookup_join(materialize(incoming), existing, key).withColumn(
        "action", action
    )
    return compared.filter(col("action").isNotNull()).select(*target.columns, "action")


def add_merge_actions(
    merged: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add each merged row's `action` from `changes`, defaulting to `kept` for unchanged rows."""
    return merged.join(changes.select(*key, "action"), list(key), "left").fillna(
        {"action": "kept"}
    )
