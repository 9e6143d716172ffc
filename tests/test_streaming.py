"""Test that streaming results are unaffected by input order, batching and crash recovery."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from halfstar.operators.facts import enrich_ratings, is_usable
from halfstar.plans.inputs import catalogue
from halfstar.sources.delimited import read_ratings
from halfstar.sources.store import KeyedTable, Table
from halfstar.streaming import jobs, jobs_sql, runner
from halfstar.streaming.aggregates import effects_from_totals
from tests.odd_tables import make_edge_case_tables
from tests.support import add_rows, assert_matches_sql, assert_same_rows, write_tables

STREAMED_TABLES = {
    "stream_first_deliveries": ["rating_feed"],
    "stream_daily_histogram": ["rating_feed"],
    "stream_movie_effects": ["ratings"],
    "stream_current_movie_means": ["rating_feed"],
    "stream_score_requests": ["score_requests"],
    "stream_error_monitor": ["rating_feed"],
    "stream_request_outcomes": ["score_requests", "rating_feed"],
}


@pytest.fixture
def in_three_deliveries(monkeypatch):
    """Run a job after each of three input batches. The second run crashes after its writes."""

    def run_stream_with_crash(stream, write_batch, *args):
        def write_then_crash(batch_df, tag):
            write_batch(batch_df, tag)
            raise RuntimeError("crashed")

        return runner.run_stream(stream, write_then_crash, *args)

    def run(add_batch, job):
        add_batch(0)
        job()
        add_batch(1)
        with monkeypatch.context() as patch:
            patch.setattr(jobs, "run_stream", run_stream_with_crash)
            with pytest.raises(StreamingQueryException, match="crashed"):
                job()
        add_batch(2)
        return job()

    return run


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_matches_sql_after_shuffled_batches_and_crash(
    spark, tmp_path, in_three_deliveries, name
):
    tables = make_edge_case_tables()
    rng = random.Random(3)
    streamed_tables = {table: tables.pop(table) for table in STREAMED_TABLES[name]}
    for rows in streamed_tables.values():
        rng.shuffle(rows)
    data_dir = write_tables(tmp_path / "in", **tables)

    def add_batch(batch_index):
        for table, rows in streamed_tables.items():
            add_rows(data_dir, table, rows[batch_index::3])

    job = getattr(jobs, name)
    result_df = in_three_deliveries(
        add_batch, lambda: job(spark, data_dir, tmp_path / "out")
    )

    assert_matches_sql(result_df, data_dir, getattr(jobs_sql, name.upper()))


def test_landing_files_are_ingested_exactly_once(
    spark, odd_dir, tmp_path, in_three_deliveries
):
    lines = [line for _, _, line in make_edge_case_tables()["rating_lines"]]
    landing_dir = tmp_path / "landing"
    out_dir = tmp_path / "out"
    landing_dir.mkdir()

    def add_batch(batch_index):
        text = "".join(f"{line}\n" for line in lines[batch_index::3])
        (landing_dir / f"{batch_index}.dat").write_text(text, encoding="utf-8")

    def job():
        return jobs.stream_ingest_rating_files(
            spark, str(landing_dir), odd_dir, out_dir
        )

    assert job().isEmpty()
    facts_df = in_three_deliveries(add_batch, job)

    batch_ratings_df = read_ratings(spark, str(landing_dir)).accepted.filter(
        is_usable()
    )
    assert_same_rows(
        facts_df, enrich_ratings(batch_ratings_df, catalogue(spark, odd_dir))
    )
    table_names = ["live_facts", "live_rejected_lines", "live_incomplete_rows"]
    assert sum(
        Table(spark, out_dir / name).read().count() for name in table_names
    ) == len(lines)


def test_running_stream_updates_output_table(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", ratings=[(1, 10, 5.0, 1)])
    totals = KeyedTable(spark, tmp_path / "out/live_movie_totals", ["movie_id"])

    def wait_for_movies(expected_count):
        deadline = time.monotonic() + 120
        while not (totals.exists() and totals.read().count() == expected_count):
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        pool.submit(
            jobs.stream_movie_effects, spark, data_dir, tmp_path / "out", "1 second"
        )
        try:
            wait_for_movies(1)
            add_rows(data_dir, "ratings", [(1, 20, 2.0, 2)])
            wait_for_movies(2)
        finally:
            for query in spark.streams.active:
                query.stop()

    assert_same_rows(
        effects_from_totals(totals.read()), [(10, 1, 3.5, 0.25), (20, 1, 3.5, -0.25)]
    )
    assert spark.read.parquet(f"{totals.path}/v*").count() == 2
