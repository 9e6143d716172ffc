"""Test that splits add little storage overhead and select exactly the lowest-hash rows."""

import pytest
from pyspark.sql.functions import lit

from halfstar.operators.sampling import (
    HashOrder,
    materialize_sampling_hashes,
    stratified_sample,
)
from tests.support import assert_same_rows
from tests.test_scoring import rating_log


def test_sampling_hash_adds_under_five_bytes_per_row(spark, task_metrics):
    ratings_df, bytes_written = rating_log(spark), []
    for hash_orders in ([], [HashOrder()]):
        with task_metrics() as tasks:
            materialize_sampling_hashes(ratings_df, *hash_orders)
        bytes_written.append(sum(task.bytes_written for task in tasks))
    assert bytes_written[1] - bytes_written[0] < 5 * ratings_df.count()


@pytest.mark.parametrize(("fraction", "size"), [(0.1, 300), (0.7, 2100)])
def test_sample_selects_lowest_hashes_when_truncated_hashes_tie(spark, fraction, size):
    df = spark.range(3000).withColumn("rating", lit(3.0))
    hash_order = HashOrder(row_key=["id"])
    sampled_df = stratified_sample(
        materialize_sampling_hashes(df, hash_order), hash_order, fraction=fraction
    )
    expected_df = df.orderBy(hash_order.digest()).limit(size)
    assert_same_rows(sampled_df.filter("picked").select(*df.columns), expected_df)


def test_ratings_with_two_sampling_hashes_take_under_thirteen_bytes_per_row(
    spark, task_metrics
):
    ratings_df = rating_log(spark)
    with task_metrics() as tasks:
        hashed_df = materialize_sampling_hashes(ratings_df, HashOrder(1), HashOrder(2))
    assert sum(task.bytes_written for task in tasks) < 13 * ratings_df.count()
    assert_same_rows(hashed_df.select(*ratings_df.columns), ratings_df)
