"""Aggregations over a stream of valid ratings. All are independent of row order and batching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, sqrt, struct, unix_micros

from halfstar.functions.numbers import (
    bin_center,
    snap_to_zero,
    retractable_mean,
    regularised_effect,
    squared_error,
)
from halfstar.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    epoch_to_date,
    utc_date,
)
from halfstar.operators.effects import DEFAULT_PENALTY, TARGET_RMSE, overall_mean
from halfstar.operators.serving import is_cold
from halfstar.sources.tables import RATING_COLUMNS


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Deduplicate events to their earliest delivery, adding a delivery count and conflict flag."""
    payload = struct(*RATING_COLUMNS)
    events = feed.groupBy("event_id").agg(
        F.min(struct("received_at", "ts", "user_id", "movie_id", "rating")).alias(
            "first"
        ),
        count("*").alias("n_deliveries"),
        (F.min(payload) != F.max(payload)).alias("conflicting"),
    )
    first_delivery_cols = [f"first.{name}" for name in (*RATING_COLUMNS, "received_at")]
    return events.select(
        "event_id", *first_delivery_cols, "n_deliveries", "conflicting"
    )


def daily_histogram(
    feed: DataFrame, late_after_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Count total and late deliveries per rating date and half-star bin."""
    dated = feed.withColumn("day", epoch_to_date(col("ts"))).filter(
        col("day").isNotNull()
    )
    deadline = (col("ts") + late_after_seconds) * MICROS_PER_SECOND
    return dated.groupBy("day", bin_center(col("rating")).alias("center")).agg(
        count("*").alias("n"),
        count_if(unix_micros("received_at") > deadline).alias("n_late"),
    )


def effects_from_totals(totals: DataFrame, lam: float = DEFAULT_PENALTY) -> DataFrame:
    """Compute `[movie_id, n, mu, effect]` from stored per-movie `compute_group_totals` output."""
    mu = lit(overall_mean(totals)[0]).cast("double")
    effect = snap_to_zero(regularised_effect(col("total"), col("n"), mu, lam))
    return totals.select("movie_id", "n", mu.alias("mu"), effect.alias("effect"))


def movie_means_from_changelog(changelog: DataFrame) -> DataFrame:
    """Aggregate inserts and retractions into each movie's user count, mean and latest timestamp."""
    return changelog.groupBy("movie_id").agg(
        F.sum("weight").alias("n_users"),
        retractable_mean(col("rating"), col("weight")).alias("mean_rating"),
        F.max("ts").alias("last_ts"),
    )


def daily_error_sums(scored: DataFrame) -> DataFrame:
    """Compute partial aggregates for `daily_errors` per arrival date, additive across batches."""
    prediction = col("fallback_prediction")
    return scored.groupBy(utc_date(col("received_at")).alias("day")).agg(
        count("*").alias("n"),
        count_if(is_cold()).alias("n_cold"),
        F.sum("rating").alias("ratings"),
        F.sum(prediction).alias("predictions"),
        F.sum(squared_error(col("rating"), prediction)).alias("errors"),
    )


def daily_errors(
    partial_sums: DataFrame, target_rmse: float = TARGET_RMSE
) -> DataFrame:
    """Compute daily row and cold-start counts, means, RMSE and whether it beats `target_rmse`."""
    n = F.sum("n")
    rmse = sqrt(F.sum("errors") / n)
    return partial_sums.groupBy("day").agg(
        n.alias("n"),
        F.sum("n_cold").alias("n_cold"),
        (F.sum("ratings") / n).alias("mean_rating"),
        (F.sum("predictions") / n).alias("mean_prediction"),
        rmse.alias("rmse"),
        (rmse < target_rmse).alias("meets_target"),
    )
