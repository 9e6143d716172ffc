"""Tests for stratified sampling and the dataset splits built on it."""

import collections
import math
import random

import pytest
from pyspark.sql.functions import col, expr, sin

from halfstar.operators.joins import filter_known_keys, anti_join
from halfstar.operators.quality import audit_split
from halfstar.operators.quantiles import subtract_histograms
from halfstar.operators.rows import union_by_name, split_by_condition
from halfstar.operators.sampling import (
    HashOrder,
    build_label_histogram,
    compute_quartile_strata,
    stratified_sample,
)
from halfstar.operators.splitting import Splits, split_with_coverage
from halfstar.plans import splits, splits_sql
from halfstar.plans.inputs import get_study_splits, usable_ratings
from halfstar.runtime import literal_table, map_concurrently
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    to_sorted_rows,
    write_tables,
)


@pytest.mark.parametrize(
    ("labels", "inner_breaks", "sizes"),
    [
        ([3.0] * 5, [], [5]),
        ([1.0, 5.0], [2.0, 3.0, 4.0], [1, 0, 0, 1]),
        ([1.0, 1.0, 1.0, 2.0, 3.0], [2.0], [4, 1]),
        ([], [], [0]),
    ],
)
def test_strata_boundaries_are_distinct_quartiles(spark, labels, inner_breaks, sizes):
    strata = compute_quartile_strata(literal_table(spark, zip(labels), "rating DOUBLE"))
    assert (strata.inner_breaks, strata.sizes) == (inner_breaks, sizes)


@pytest.mark.parametrize("label", ["id % 10 / 2", "1000 + sin(id)"])
@pytest.mark.parametrize(
    "gone", ["false", "id % 7 = 0 OR rating < 1 OR rating > 1000.5", "true"]
)
def test_strata_from_subtracted_histogram_match_recomputed_strata(spark, label, gone):
    df = spark.range(300).withColumn("rating", expr(label))
    remaining_df, removed_df = split_by_condition(df, expr(gone))
    histogram = subtract_histograms(
        build_label_histogram(df), build_label_histogram(removed_df)
    )
    assert compute_quartile_strata(
        remaining_df, counted=histogram
    ) == compute_quartile_strata(remaining_df)


def test_precomputed_histogram_avoids_rescanning_half_star_ratings(spark):
    df = spark.range(300).selectExpr("id % 10 / 2 AS rating")
    unreadable_df = df.selectExpr("double(raise_error('scanned')) AS rating")
    assert compute_quartile_strata(
        unreadable_df, counted=build_label_histogram(df)
    ) == compute_quartile_strata(df)


def test_sample_with_custom_label_and_key_is_exact_regardless_of_partitioning(spark):
    df = spark.range(400).withColumn("score", sin("id"))

    def sample(input_df, seed):
        return to_sorted_rows(
            stratified_sample(input_df, HashOrder(seed, row_key=["id"]), "score", 0.07)
        )

    sampled_rows = sample(df, seed=1)
    stratum_counts = collections.Counter(
        stratum for _, _, stratum, is_picked in sampled_rows if is_picked
    )
    assert stratum_counts == {0: 7, 1: 7, 2: 7, 3: 7}
    assert (
        sample(df.repartition(7).sortWithinPartitions("score"), seed=1) == sampled_rows
    )
    assert sample(df, seed=2) != sampled_rows


@pytest.mark.parametrize("fraction", [0, 1, math.nan])
def test_fraction_must_be_strictly_between_zero_and_one(spark, fraction):
    with pytest.raises(ValueError, match="fraction"):
        stratified_sample(spark.range(1), fraction=fraction)


def test_split_with_coverage_moves_cold_start_rows_back_to_train(spark, odd_dir):
    ratings_df = usable_ratings(spark, odd_dir)
    split_dfs = split_by_condition(stratified_sample(ratings_df), col("picked"))
    remaining_df, sampled_df = (df.select(*ratings_df.columns) for df in split_dfs)
    held_out_df = filter_known_keys(sampled_df, remaining_df, ["movie_id", "user_id"])

    split = split_with_coverage(ratings_df)

    assert not split.returned.isEmpty()
    assert_same_rows(split.held_out, held_out_df)
    assert_same_rows(
        split.kept, union_by_name(remaining_df, anti_join(sampled_df, held_out_df))
    )


def test_split_matches_sql_when_sample_cutoff_falls_within_duplicates(spark, tmp_path):
    rng = random.Random(5)
    distinct_rows = [
        (rng.randrange(9), rng.randrange(9), rng.randint(1, 10) / 2, i)
        for i in range(30)
    ]
    cases = {
        "all_copies": [(1, 2, 3.0, 4)] * 95,
        "every_row_repeated": distinct_rows * 23,
        "one_key_many_ratings": [(1, 2, i / 100, 4) for i in range(300)],
        "one_row": [(1, 2, 3.0, 4)],
    }

    def check_case(name):
        data_dir = write_tables(tmp_path / name, ratings=cases[name])
        result_df = splits.split_train_test_holdout(spark, data_dir)
        assert_matches_sql(result_df, data_dir, splits_sql.SPLIT_TRAIN_TEST_HOLDOUT)

    map_concurrently(spark, check_case, cases)


def test_audit_detects_uncovered_and_leaked_rows(spark):
    def make_df(*pairs):
        rows = [(*pair, 3.0) for pair in pairs]
        return literal_table(spark, rows, "user_id INT, movie_id INT, rating DOUBLE")

    invalid_splits = Splits(
        make_df((1, 10), (2, 20)),
        make_df((1, 10), (1, 20), (3, 10), (3, 30)),
        make_df(),
    )
    audit_df = audit_split(invalid_splits).select(
        "split", "n", "n_uncovered", "n_leaked"
    )
    assert_same_rows(audit_df, [("train", 2, 0, 0), ("test", 4, 2, 1)])


def test_stored_splits_are_reused_until_ratings_change(spark, tmp_path):
    ratings = [(i % 7, i % 5, i % 10 / 2, i) for i in range(100)]
    data_dir = write_tables(tmp_path, ratings=ratings[:60])

    def get_stored_flag_and_count():
        study_splits = get_study_splits(spark, data_dir)
        is_stored = all("/splits/" in file for file in study_splits.train.inputFiles())
        return is_stored, union_by_name(*study_splits).count()

    splits.split_train_test_holdout(spark, data_dir, out_dir=data_dir)
    assert get_stored_flag_and_count() == (True, 60)
    add_rows(data_dir, "ratings", ratings[60:])
    assert get_stored_flag_and_count() == (False, 100)
    splits.split_train_test_holdout(spark, data_dir, out_dir=data_dir)
    assert get_stored_flag_and_count() == (True, 100)
