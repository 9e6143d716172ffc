"""Test that micro-batch cost scales with batch size rather than with stored history."""

import datetime
import functools

from pyspark.sql.functions import col, lit

from halfstar.sources.store import KeyedTable, Table
from halfstar.sources.tables import stream_table
from halfstar.streaming import jobs
from halfstar.streaming.outcomes import (
    SECONDS_PER_WEEK,
    with_week,
    filter_to_matchable_weeks,
)
from tests.support import add_rows, assert_same_rows, write_tables


def count_scanned_rows(df):
    """Return the number of rows the Parquet reader decodes for `df`, which is a filtered scan."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return (
        execution.executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_batch_scans_only_two_weeks_of_history(spark, tmp_path):
    history = Table(spark, tmp_path, sorted_by="week")
    rows_per_week = 20_000
    scanned_counts = []
    for week in range(40):
        ratings_df = spark.range(rows_per_week, numPartitions=1).select(
            (col("id") + week * SECONDS_PER_WEEK).alias("ts"),
            lit(None).cast("bigint").alias("request_id"),
            lit(None).cast("timestamp").alias("requested_at"),
        )
        appended_df = history.append(with_week(ratings_df))
        scanned_counts.append(
            count_scanned_rows(filter_to_matchable_weeks(history.read(), appended_df))
        )

    assert len(list(tmp_path.glob("*-snapshot"))) > 1
    assert scanned_counts == [rows_per_week] + [2 * rows_per_week] * 39


def test_requests_match_ratings_across_week_boundary_in_any_arrival_order(
    spark, tmp_path
):
    week_start = 2800 * SECONDS_PER_WEEK
    requested_at = datetime.datetime.fromtimestamp(week_start - 1, datetime.UTC)
    requests = [(user, user, 10, requested_at) for user in (1, 2)]
    feed = [
        (user, user, 10, 4.0, week_start + SECONDS_PER_WEEK - 1, requested_at)
        for user in (2, 1)
    ]
    data_dir = write_tables(tmp_path / "in")
    for request, rating in zip(requests, feed):
        add_rows(data_dir, "score_requests", [request])
        add_rows(data_dir, "rating_feed", [rating])
        outcomes_df = jobs.stream_request_outcomes(spark, data_dir, tmp_path / "out")

    assert_same_rows(outcomes_df.select("request_id", "rating"), [(1, 4.0), (2, 4.0)])


def test_replacing_extreme_rating_leaves_no_rounding_error(spark, tmp_path):
    arrived_at = datetime.datetime(2024, 1, 1)
    feed = [
        (user, user, 10, 3.0 if user else 1e300, 1, arrived_at) for user in range(1000)
    ]
    feed += [
        (0, 2**63 - 1 - user, 2**63 - 1, -1e308, 2**62 + 1, arrived_at)
        for user in (0, 1)
    ]
    data_dir = write_tables(tmp_path / "in", rating_feed=feed)
    jobs.stream_current_movie_means(spark, data_dir, tmp_path / "out")

    add_rows(data_dir, "rating_feed", [(1000, 0, 10, 4.0, 2, arrived_at)])
    means_df = jobs.stream_current_movie_means(spark, data_dir, tmp_path / "out")

    assert_same_rows(
        means_df, [(10, 1000, 3.001, 2), (2**63 - 1, 2, -1e308, 2**62 + 1)]
    )


def test_ratings_are_packed_before_stateful_shuffle(spark, tmp_path, task_metrics):
    arrived_at = datetime.datetime(2024, 1, 1)
    feed = [
        (i, i % 20_000, i % 2, 1.0 + i // 20_000, i, arrived_at) for i in range(30_000)
    ]
    data_dir = write_tables(tmp_path / "in", rating_feed=feed)
    with task_metrics() as tasks:
        means_df = jobs.stream_current_movie_means(spark, data_dir, tmp_path / "out")

    assert_same_rows(means_df, [(0, 10_000, 1.5, 29_998), (1, 10_000, 1.5, 29_999)])
    assert sum(task.rows_shuffled for task in tasks) < 5000


def test_large_state_shard_is_updated_after_restart(spark, tmp_path):
    arrived_at = datetime.datetime(2024, 1, 1)
    feed = [(user, user, 10, 1.0, 5, arrived_at) for user in range(50_000)]
    data_dir = write_tables(tmp_path / "in", rating_feed=feed)
    jobs.stream_current_movie_means(spark, data_dir, tmp_path / "out", n_shards=1)

    updates = [
        (0, user, 10, 3.0, 4 + user % 2 * 2, arrived_at) for user in range(50_000)
    ]
    add_rows(data_dir, "rating_feed", updates + feed)
    means_df = jobs.stream_current_movie_means(
        spark, data_dir, tmp_path / "out", n_shards=1
    )

    assert_same_rows(means_df, [(10, 50_000, 2.0, 6)])


def test_each_batch_reads_only_its_own_rows(spark, tmp_path, monkeypatch, task_metrics):
    arrived_at = datetime.datetime(2024, 1, 1)
    original_store = KeyedTable._store
    rows_read = []
    for batch in range(40):
        inserts = [(0, 100 * batch + i, batch, 2.0, 0, arrived_at) for i in range(30)]
        updates = [(0, i, 0, batch / 8, batch + 1, arrived_at) for i in range(10)]
        add_rows(tmp_path / "in", "rating_feed", inserts + updates)

    def store_and_record(table, df, kind, tag=None):
        with task_metrics() as tasks:
            result = original_store(table, df, kind, tag)
        if kind == "changes":
            rows_read.append(sum(task.rows_read for task in tasks))
        return result

    monkeypatch.setattr(KeyedTable, "_store", store_and_record)
    monkeypatch.setattr(
        jobs, "stream_table", functools.partial(stream_table, files_per_batch=1)
    )
    means_df = jobs.stream_current_movie_means(
        spark, str(tmp_path / "in"), tmp_path / "out"
    )

    assert rows_read == [40] * 40
    first_movie_row = (0, 30, (20 * 2.0 + 10 * 39 / 8) / 30, 40)
    assert_same_rows(
        means_df, [first_movie_row, *((movie, 30, 2.0, 0) for movie in range(1, 40))]
    )
