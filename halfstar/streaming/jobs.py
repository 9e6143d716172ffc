"""Streaming job entry points.

Each job processes the available input and returns its output table. A rerun with the same `out_dir`
reads only new input. Set `every` to a trigger interval to keep the job running; see `run_stream`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halfstar.operators.effects import compute_group_totals
from halfstar.operators.facts import enrich_ratings, is_usable
from halfstar.operators.joins import semi_join
from halfstar.operators.rows import split_by_condition
from halfstar.operators.serving import is_cold, score_pairs
from halfstar.plans.inputs import catalogue
from halfstar.plans.serving import load_or_fit_model
from halfstar.runtime import run_concurrently, materialize, resolve_output_dir
from halfstar.sources.delimited import parse_rating_lines, stream_lines
from halfstar.sources.store import KeyedTable, Table
from halfstar.sources.tables import USER_MOVIE_KEY, RATING_COLUMNS, stream_table
from halfstar.streaming import aggregates
from halfstar.streaming.outcomes import (
    match_outcomes,
    with_week,
    filter_to_matchable_weeks,
)
from halfstar.streaming.revisions import N_SHARDS, build_rating_changelog
from halfstar.streaming.runner import STATEFUL_PROCESSOR_SETTINGS, run_stream


def stream_ingest_rating_files(
    spark: SparkSession,
    text_dir: str,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest new rating files as enriched facts, quarantining rejected and incomplete records."""
    out_dir = resolve_output_dir(spark, out_dir)
    movies = catalogue(spark, data_dir)
    facts = Table(spark, f"{out_dir}/live_facts")
    rejected_lines = Table(spark, f"{out_dir}/live_rejected_lines")
    incomplete_rows = Table(spark, f"{out_dir}/live_incomplete_rows")

    def write_batch(lines: DataFrame, tag: str) -> None:
        accepted, rejected = parse_rating_lines(lines)
        incomplete, valid = split_by_condition(accepted, is_usable())
        run_concurrently(
            spark,
            lambda: facts.append(
                enrich_ratings(valid.select(*RATING_COLUMNS), movies), tag
            ),
            lambda: rejected_lines.append(rejected, tag),
            lambda: incomplete_rows.append(incomplete, tag),
        )

    return run_stream(stream_lines(spark, text_dir), write_batch, facts, every)


def stream_first_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate the at-least-once rating feed to one row per event."""
    events = KeyedTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/first_deliveries", ["event_id"]
    )
    updates = aggregates.first_deliveries(_stream_valid_ratings(spark, data_dir))
    return run_stream(
        updates, lambda batch_df, _: events.upsert(batch_df), events, every
    )


def stream_daily_histogram(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a half-star histogram per rating date, including late-arrival counts."""
    bins = KeyedTable(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/daily_histogram",
        ["day", "center"],
    )
    updates = aggregates.daily_histogram(_stream_valid_ratings(spark, data_dir))
    return run_stream(updates, lambda batch_df, _: bins.upsert(batch_df), bins, every)


def stream_movie_effects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the global mean and each movie's regularised effect as ratings arrive.

    Any new rating changes the mean and therefore every effect. Each batch upserts only the counts
    and totals of the affected movies, and `effects_from_totals` derives the effects at read time.
    """
    totals = KeyedTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/live_movie_totals", ["movie_id"]
    )
    ratings = stream_table(spark, data_dir, "ratings").filter(is_usable())
    updates = compute_group_totals(ratings, ["movie_id"])
    current_totals = run_stream(
        updates, lambda batch_df, _: totals.upsert(batch_df), totals, every
    )
    return aggregates.effects_from_totals(current_totals)


def stream_current_movie_means(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    n_shards: int = N_SHARDS,
) -> DataFrame:
    """Maintain each movie's mean rating, counting only the latest rating from each user.

    Current ratings are held in state, hashed by user and movie into `n_shards` shards so that
    popular movies do not cause skew. Their sums are held in per-movie state, so a batch does not
    need to read any stored table; see `build_rating_changelog`.
    """
    means = KeyedTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/current_movie_means", ["movie_id"]
    )
    updates = aggregates.movie_means_from_changelog(
        build_rating_changelog(_stream_valid_ratings(spark, data_dir), n_shards)
    )
    return run_stream(
        updates,
        lambda batch_df, _: means.upsert(batch_df),
        means,
        every,
        STATEFUL_PROCESSOR_SETTINGS,
    )


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score incoming prediction requests with the stored model."""
    out_dir = resolve_output_dir(spark, out_dir)
    movies = catalogue(spark, data_dir)
    model = load_or_fit_model(spark, data_dir, out_dir)
    predictions = Table(spark, f"{out_dir}/live_predictions")

    def write_batch(requests: DataFrame, tag: str) -> None:
        scored = score_pairs(model, requests, movies).select(
            *requests.columns,
            col("fallback_prediction").alias("prediction"),
            is_cold().alias("cold"),
        )
        predictions.append(scored, tag)

    return run_stream(
        stream_table(spark, data_dir, "score_requests"), write_batch, predictions, every
    )


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor the stored model's daily RMSE on live ratings against the target."""
    out_dir = resolve_output_dir(spark, out_dir)
    movies = catalogue(spark, data_dir)
    model = load_or_fit_model(spark, data_dir, out_dir)
    error_sums = Table(spark, f"{out_dir}/live_error_sums")
    daily_metrics = KeyedTable(spark, f"{out_dir}/live_errors", ["day"])

    def write_batch(ratings: DataFrame, tag: str) -> None:
        new_sums = error_sums.append(
            aggregates.daily_error_sums(score_pairs(model, ratings, movies)), tag
        )
        daily_metrics.upsert(
            aggregates.daily_errors(
                semi_join(error_sums.read(), new_sums.select("day"))
            )
        )

    return run_stream(
        _stream_valid_ratings(spark, data_dir), write_batch, daily_metrics, every
    )


def stream_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match each prediction request to the user's first rating of the movie within the next week.

    Events can arrive out of order, and a late rating may be a better match. Both requests and
    ratings are therefore stored, and each batch recomputes the matches for the affected user-movie
    pairs in the affected weeks.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    history = Table(spark, f"{out_dir}/live_requests_and_ratings", sorted_by="week")
    outcomes = KeyedTable(spark, f"{out_dir}/live_request_outcomes", ["request_id"])
    if history.exists() and "week" not in history.read().columns:
        history.replace(with_week(history.read()))

    def write_batch(events: DataFrame, tag: str) -> None:
        new_events = history.append(with_week(events), tag)
        affected = materialize(
            semi_join(
                filter_to_matchable_weeks(history.read(), new_events),
                new_events.select(*USER_MOVIE_KEY),
            )
        )
        ratings, requests = split_by_condition(affected, col("request_id").isNotNull())
        outcomes.upsert(match_outcomes(requests, ratings))

    requests = stream_table(spark, data_dir, "score_requests").dropna(
        subset=list(USER_MOVIE_KEY)
    )
    ratings = _stream_valid_ratings(spark, data_dir).select(*RATING_COLUMNS)
    event_stream = requests.unionByName(ratings, allowMissingColumns=True)
    return run_stream(event_stream, write_batch, outcomes, every)


def _stream_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "rating_feed").filter(is_usable())
