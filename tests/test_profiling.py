"""Test profiling against hand-computed results and approximate jobs against their error bounds."""

import math

import pytest

from halfstar.operators import profiling
from halfstar.plans.exploration import approx_distinct_raters
from halfstar.plans.inputs_sql import FACTS
from halfstar.plans.profiles import approx_column_summary
from halfstar.runtime import literal_table
from halfstar.sources.tables import RATING_COLUMNS
from tests.support import assert_same_rows, to_sorted_rows, run_sql, read_table_rows


@pytest.mark.parametrize(
    ("values", "verdict"),
    [([math.nan], True), ([None], True), ([math.inf], False), ([], False)],
)
def test_nulls_and_nans_count_as_missing(spark, values, verdict):
    df = literal_table(spark, zip(values), "x DOUBLE")
    assert profiling.missing_values(df).first().any_missing is verdict


def test_histogram_includes_empty_bins(spark):
    df = literal_table(spark, zip([0.5, 0.75, 0.76, 2.0]), "x DOUBLE")
    expected = [
        (center, n, 1.0025) for center, n in {0.5: 2, 1.0: 1, 1.5: 0, 2.0: 1}.items()
    ]
    assert_same_rows(profiling.histogram(df, "x"), expected)


@pytest.mark.parametrize("folder", ["larger_dir", "odd_dir"])
def test_approx_quartiles_are_input_values_within_rank_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    summary = {
        row.column_name: row for row in approx_column_summary(spark, data_dir).collect()
    }

    for name, column in zip(RATING_COLUMNS, zip(*read_table_rows(data_dir, "ratings"))):
        values = [float(x) for x in column if x is not None and math.isfinite(x)]
        row, n = summary[name], len(values)
        assert (row.n, row.n_missing) == (n, len(column) - n)
        assert (row.min_value, row.max_value) == (min(values), max(values))
        assert row.mean == pytest.approx(math.fsum(values) / n)
        for quartile, p in profiling.INNER_QUARTILES.items():
            assert row[quartile] in values
            assert sum(x < row[quartile] for x in values) <= (p + 0.001) * n
            assert sum(x <= row[quartile] for x in values) >= (p - 0.001) * n


def test_approx_summary_handles_empty_input(spark, empty_dir):
    expected = [(name, 0, 0, *[None] * 6) for name in RATING_COLUMNS]
    assert_same_rows(approx_column_summary(spark, empty_dir), expected)


@pytest.mark.parametrize("folder", ["larger_dir", "odd_dir", "empty_dir"])
def test_approx_distinct_raters_is_close_to_exact_count(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    query = f"""
        WITH {FACTS}
        SELECT scope, label, count(*), count(DISTINCT user_id) FROM (
            SELECT 'all' AS scope, 'all' AS label, user_id FROM facts
            UNION ALL SELECT 'year', coalesce(movie_year, 'none'), user_id FROM facts
            UNION ALL SELECT 'genre', genre, user_id FROM facts JOIN movie_genres USING (movie_id)
        ) GROUP BY scope, label"""
    exact = to_sorted_rows(run_sql(data_dir, query))

    estimated = to_sorted_rows(approx_distinct_raters(spark, data_dir))

    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], 0.03, 1
    )
