"""Test that lookup joins return the same rows under every join strategy and handle key skew."""

import math

import pytest
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from halfstar.operators.joins import (
    filter_known_keys,
    lookup_join,
    semi_join,
    anti_join,
)
from halfstar.runtime import literal_table
from tests.support import assert_same_rows, physical_plan


@pytest.mark.parametrize(
    ("threshold", "marker"),
    [("10m", "BroadcastHashJoin"), ("1k", "LeftSemi"), ("-1", "_salt")],
)
def test_every_join_strategy_preserves_rows_and_matches_null_keys(
    spark, setting, threshold, marker
):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    df = literal_table(spark, zip([1, 1, 1, 2, None, -5]), "key INT")
    lookup_df = spark.range(20_000).select(
        nullif("id", lit(0)).alias("key"), col("id") + 10
    )

    joined = lookup_join(df, lookup_df, "key")

    assert marker in physical_plan(joined)
    assert_same_rows(joined, [(1, 11)] * 3 + [(2, 12), (None, 10), (-5, None)])


def test_salting_spreads_duplicate_hot_key_rows_across_partitions(
    spark, setting, no_broadcast
):
    setting("spark.sql.shuffle.partitions", "32")
    setting("spark.sql.adaptive.enabled", "false")
    skewed_key = when(col("id") % 3 == 0, 7).otherwise(col("id"))
    df = spark.range(30_000, numPartitions=32).select(skewed_key.alias("id"))

    joined = lookup_join(df, spark.range(30_000).withColumn("value", -col("id")), "id")

    partition_counts = joined.groupBy(spark_partition_id()).agg(
        count_if(expr("value = -id"))
    )
    sizes = [size for _, size in partition_counts.collect()]
    assert sum(sizes) == 30_000
    assert max(sizes) < 30_000 / 8


def test_semi_and_anti_joins_keep_duplicates_and_match_nulls_and_nans(spark):
    left = literal_table(spark, zip([1.0, 1.0, 2.0, 2.0, None, math.nan]), "x DOUBLE")
    right = literal_table(spark, zip([2.0, 2.0, None, math.nan]), "x DOUBLE")
    assert_same_rows(anti_join(left, right), zip([1.0, 1.0]))
    assert_same_rows(semi_join(left, right), zip([2.0, 2.0, None, math.nan]))


def test_filter_known_keys_checks_each_key_independently(spark):
    schema = "user_id INT, movie_id INT"
    known = literal_table(spark, [(1, 10), (1, 10), (2, 20)], schema)
    candidates = literal_table(spark, [(1, 20), (3, 10), (2, 30), (None, 10)], schema)
    assert_same_rows(
        filter_known_keys(candidates, known, ["user_id", "movie_id"]), [(1, 20)]
    )
