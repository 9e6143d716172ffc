"""Test that hot keys, such as very active users, do not cause task skew."""

import collections
import statistics

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, when

from halfstar.operators import joins, variants
from halfstar.operators.tuning import DEFAULT_GRID
from halfstar.runtime import materialize


def shuffle_read_bytes_per_task(df):
    """Execute `df` and return the bytes each task reads from the final shuffle."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().finalPhysicalPlan()
    return list(plan.collectLeaves().head().mapStats().get().bytesByPartitionId())


def test_hot_user_does_not_skew_user_stage(spark, setting, monkeypatch):
    setting("spark.sql.shuffle.partitions", "32")
    row_id, task_bytes = col("id"), []
    train_df = spark.range(200_000, numPartitions=4).select(
        when(row_id % 5 < 2, -1).otherwise(row_id % 3001).alias("user_id"),
        (row_id % 101).alias("movie_id"),
        (pmod(F.hash(row_id), lit(10)) / 2).alias("rating"),
    )

    def record_and_materialize(df):
        if "user_id" in df.columns:
            task_bytes.extend(shuffle_read_bytes_per_task(df))
        return materialize(df)

    monkeypatch.setattr(variants, "materialize", record_and_materialize)
    model_variants = [variants.Variant((lam, lam)) for lam in DEFAULT_GRID]
    variants.fit_variants(train_df, model_variants, ["movie_id", "user_id"])
    assert len(task_bytes) == 32 and max(task_bytes) < 3 * statistics.median(task_bytes)


def test_sharded_join_spreads_hot_key_across_partitions(spark, setting, monkeypatch):
    setting("spark.sql.shuffle.partitions", "8")
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 5000)
    key = when(col("id") < 1000, 0).otherwise(col("id")).alias("key")
    left_df = spark.range(1100).select(
        key, "id", when(key == 0, 1000).otherwise(1).alias("length")
    )
    right_df = spark.range(1200).select(key, col("id").alias("entry"))

    joined_df = joins.sharded_join(left_df, right_df, "key", "length")

    partition_sizes = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == joined_df.distinct().count() == 1000 * 1000 + 100
    assert len(partition_sizes) == 8 and max(partition_sizes) < 2 * statistics.median(
        partition_sizes
    )
