"""Test that every job with a reference SQL query returns the same schema and rows as that query."""

import importlib
import importlib.util
import inspect

import pytest

from halfstar.cli import find_jobs
from halfstar.runtime import map_concurrently
from tests.support import assert_matches_sql


def get_reference_sql(job):
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), job.__name__.upper(), None)
    return None


JOBS = {
    name: job
    for name, job in find_jobs().items()
    if get_reference_sql(job)
    and list(inspect.signature(job).parameters)[1] == "data_dir"
}


@pytest.fixture(scope="module")
def comparisons(
    spark, with_stored_splits, in_background, sample_dir, odd_dir, empty_dir
):
    data_dirs = with_stored_splits(sample_dir, odd_dir, empty_dir)

    def compare_job(name):
        def check_dataset(data_dir):
            assert_matches_sql(
                JOBS[name](spark, data_dir), data_dir, get_reference_sql(JOBS[name])
            )

        map_concurrently(spark, check_dataset, data_dirs)

    return in_background(compare_job)


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_sample_edge_case_and_empty_tables(comparisons, name):
    comparisons[name].result()
