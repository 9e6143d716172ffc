"""Ranks and running totals for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
)

from halfstar.runtime import materialize

SortOrder = Sequence[Column | str]


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top `k` rows of each group with their 1-based rank.

    Spark applies the limit in each input task before the shuffle, so a skewed group shuffles at
    most `k` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(col(rank) <= k)


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum per group, including the current row, for each named expression.

    A plain window would process a whole group in one task. Instead, rows are range-partitioned,
    each partition is summed independently, and a group that spans partitions is offset by its total
    from earlier ones. An empty `group_by` means a single group. `order_by` must have no ties.
    """
    # Wrapping the group key in a struct lets null or empty keys match in the join.
    helper_cols = {
        "_slice": spark_partition_id(),
        "_group": struct(lit(True), *group_by),
    }
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumns(helper_cols)
    )

    offset_window = Window.partitionBy("_group").orderBy("_slice")
    offset_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            "_group",
            "_slice",
            *(F.sum(n).over(offset_window).alias(f"_carry_{n}") for n in totals),
        )
        .dropna(how="all", subset=[f"_carry_{name}" for name in totals])
    )

    running_window = Window.partitionBy("_slice", *group_by).orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = [
        (F.sum(value).over(running_window) + coalesce(f"_carry_{name}", lit(0))).alias(
            name
        )
        for name, value in totals.items()
    ]
    # Only a partition's first group can start earlier, so each has at most one offset to broadcast.
    return partitioned.join(broadcast(offsets), ["_group", "_slice"], "left").select(
        *df.columns, *running_totals
    )


def add_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size."""
    return add_running_totals(df, group_by, order_by, {output_col: lit(1)})
