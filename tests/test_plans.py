"""Check the core jobs' physical plans for problems that results on small data would not reveal."""

import pytest
from pyspark.sql import DataFrameWriter

from halfstar.operators.effects import fit_effects
from halfstar.operators.splitting import split_with_coverage
from halfstar.operators.tuning import sweep_penalty
from halfstar.plans.inputs import ratings_with_year
from halfstar.plans.maintenance import audit_release_years
from halfstar.runtime import materialize
from tests.support import physical_plan, write_tables


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")
    plan = physical_plan(ratings_with_year(spark, sample_dir))
    assert "IsNotNull(user_id)" in plan and "genres" not in plan
    assert "struct<movie_id:bigint>" in physical_plan(
        audit_release_years(spark, sample_dir)
    )


def test_split_and_fit_avoid_sorts_and_python_udfs(spark, tmp_path, written_plans):
    data_dir = write_tables(
        tmp_path, ratings=[(i % 7, i % 5, i % 9 / 2, i) for i in range(200)]
    )
    fit_effects(split_with_coverage(ratings_with_year(spark, data_dir)).kept)

    assert written_plans
    for operator in (
        "Window",
        "Sort",
        "Python",
        "Arrow",
        "NestedLoop",
        "SinglePartition",
    ):
        assert not any(operator in plan for plan in written_plans)


def test_sweep_writes_one_table_per_key_regardless_of_grid_size(
    spark, odd_dir, written_plans
):
    ratings_df = ratings_with_year(spark, odd_dir)
    assert len(sweep_penalty(ratings_df, ratings_df).trials.scores) == 41
    assert len(written_plans) == 3


def test_sweep_year_stage_joins_only_user_effects(spark, odd_dir, written_plans):
    ratings_df = materialize(ratings_with_year(spark, odd_dir))
    sweep_penalty(ratings_df, ratings_df, [0, 5])
    assert written_plans[-1].count("Join ") == 1
