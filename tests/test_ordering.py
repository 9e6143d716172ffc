"""Test running totals, row repetition and exact quantiles against Python reference results."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from halfstar.operators import rows as row_operators
from halfstar.operators.ordering import (
    add_row_numbers,
    add_running_totals,
    top_k_per_group,
)
from halfstar.operators.quantiles import QUARTILES, compute_exact_quantiles
from halfstar.runtime import literal_table
from tests.support import assert_same_rows, physical_plan


def test_running_totals_carry_across_partitions(spark, setting):
    setting("spark.sql.shuffle.partitions", "9")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    groups = {None: range(300), "few": range(3), "hot": range(700), "one": range(1)}
    values_by_group = {
        group: [rng.randint(-9, 9) for _ in steps] for group, steps in groups.items()
    }
    expected = [
        (group, step, value, total)
        for group, values in values_by_group.items()
        for step, (value, total) in enumerate(zip(values, itertools.accumulate(values)))
    ]
    shuffled_rows = rng.sample([row[:3] for row in expected], len(expected))
    df = literal_table(spark, shuffled_rows, "name STRING, step INT, value INT")

    assert_same_rows(
        add_running_totals(df, ["name"], ["step"], {"sum": col("value")}), expected
    )


def test_row_numbering_avoids_single_partition(spark):
    numbered_df = add_row_numbers(spark.range(500), [], [desc("id")], "position")
    assert "SinglePartition" not in physical_plan(numbered_df)
    assert_same_rows(numbered_df, [(i, 500 - i) for i in range(500)])


def test_top_k_prunes_before_shuffle(spark):
    top_k_df = top_k_per_group(
        spark.range(100).withColumn("odd", col("id") % 2), ["odd"], [desc("id")], 2
    )
    assert "Partial" in physical_plan(top_k_df)
    assert_same_rows(top_k_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])


def test_repeated_rows_are_numbered_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(row_operators, "COPIES_PER_RUN", 4)
    counts = {"none": 0, "one": 1, "run": 4, "runs": 11}
    df = literal_table(spark, counts.items(), "name STRING, n BIGINT")
    expected = [
        (name, copy_index) for name, n in counts.items() for copy_index in range(n)
    ]
    assert_same_rows(row_operators.repeat_rows(df, "n", "copy"), expected)


def compute_quantiles(spark, groups):
    rows = [
        (group, float(value)) for group, values in enumerate(groups) for value in values
    ]
    return compute_exact_quantiles(
        literal_table(spark, rows, "group INT, value DOUBLE")
    )


def test_quartiles_interpolate(spark):
    result = compute_quantiles(spark, [[4, 2, 1, 3]])[0]
    assert [result.quantile(p) for p in QUARTILES] == [1, 1.75, 2.5, 3.25, 4]


def test_quantiles_are_exact_for_clustered_values_with_outliers(spark):
    rng = np.random.default_rng(3)
    groups = [
        np.r_[rng.integers(1_200_000_000, 1_700_000_000, 4000), 0, 1.7e12],
        1 + np.arange(999) * np.finfo(float).eps,
        np.r_[np.full(500, 4.0), rng.normal(4, 1e-9, 1000)],
    ]
    results = compute_quantiles(spark, groups)
    for group, values in enumerate(groups):
        sorted_values = np.sort(values)
        assert all(
            interval.low == sorted_values[rank]
            for rank, interval in results[group].at.items()
        )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.floats(-1e150, 1e150), min_size=1), min_size=5, max_size=9))
def test_quantiles_match_numpy(spark, groups):
    results = compute_quantiles(spark, groups)
    for group, values in enumerate(groups):
        quartiles = [results[group].quantile(p) for p in QUARTILES]
        assert quartiles == pytest.approx(np.quantile(values, QUARTILES), rel=1e-9)
