"""Test that jobs that modify stored tables are idempotent."""

import pytest
from halfstar.plans import maintenance, serving
from halfstar.sources.store import TableSet
from tests.support import assert_same_rows, to_sorted_rows, read_table_rows


def test_feed_append_is_idempotent(spark, odd_dir, tmp_path):
    first_run = to_sorted_rows(
        maintenance.append_new_feed_rows(spark, odd_dir, tmp_path)
    )
    assert_same_rows(
        maintenance.append_new_feed_rows(spark, odd_dir, tmp_path), first_run
    )


@pytest.mark.parametrize(
    "job", [maintenance.merge_current_ratings, maintenance.upsert_catalogue]
)
def test_merge_is_idempotent(spark, odd_dir, tmp_path, job):
    first_run = to_sorted_rows(job(spark, odd_dir, tmp_path))
    assert {row[-1] for row in first_run} == {"inserted", "updated", "kept"}
    assert_same_rows(
        job(spark, odd_dir, tmp_path), [(*row[:-1], "kept") for row in first_run]
    )


def test_model_refresh_is_idempotent(spark, odd_dir, tmp_path):
    first_run = to_sorted_rows(serving.refresh_model(spark, odd_dir, tmp_path))
    expected = [
        (term, level, n, 0, effect, effect)
        for term, level, n, _, effect, _ in first_run
    ]
    assert_same_rows(serving.refresh_model(spark, odd_dir, tmp_path), expected)


def test_union_of_clean_and_quarantined_rows_matches_input(spark, odd_dir, tmp_path):
    maintenance.validate_ratings(spark, odd_dir, tmp_path)
    tables = TableSet(spark, tmp_path / "validated_ratings").read_all()
    combined_df = tables["clean"].unionByName(tables["faulty"].drop("rules"))
    assert_same_rows(combined_df, read_table_rows(odd_dir, "ratings"))
