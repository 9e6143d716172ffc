"""Operators that split, union and repeat rows."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

COPIES_PER_RUN = 1 << 16


def split_by_condition(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Return the rows where `condition` is false or null, and the rows where it is true."""
    return df.filter(~condition | condition.isNull()), df.filter(condition)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return functools.reduce(DataFrame.unionByName, dfs)


def repeat_rows(df: DataFrame, count_col: str, index: str) -> DataFrame:
    """Repeat each row `count_col` times, numbering the copies from 0 in the `index` column.

    This inverts `groupBy(*columns).count()`, so it can number duplicate rows without sending them
    all to one task: large counts are split into chunks, which are shuffled before being exploded.
    """
    last_index = col(count_col) - 1
    chunk_starts = sequence(lit(0).cast("bigint"), last_index, lit(COPIES_PER_RUN))
    chunk_indices = sequence(
        "_start", least(last_index, col("_start") + (COPIES_PER_RUN - 1))
    )
    return (
        df.filter(last_index >= 0)
        .withColumn("_start", explode(chunk_starts))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, "_start"
        )
        .withColumn(index, explode(chunk_indices))
        .drop("_start", count_col)
    )
