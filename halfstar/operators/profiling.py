"""Column profiles, counts and histograms.

The profiling operators take a table as one or more column subsets (parts). A part that contains
`WEIGHT_COLUMN` is pre-aggregated: each row represents that many rows of the table. This lets titles
and genres be profiled once per movie instead of being joined to every rating.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    inline,
    isnan,
    lit,
    percentile_approx,
    posexplode,
    rint,
    struct,
    when,
)
from pyspark.sql.types import FractionalType, NumericType, StructField

from halfstar.functions.numbers import RATING_STEP, bin_center, is_finite
from halfstar.operators.effects import compute_group_totals
from halfstar.operators.facts import attach_catalogue, prepare_catalogue
from halfstar.operators.joins import lookup_join
from halfstar.operators.quantiles import compute_exact_quantiles
from halfstar.operators.rows import union_by_name
from halfstar.runtime import literal_table, materialize

WEIGHT_COLUMN = "_weight"
INNER_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
SUMMARY_COLUMNS = (
    "n",
    "n_missing",
    "min_value",
    "q1",
    "median",
    "mean",
    "q3",
    "max_value",
)

# Maximum rank error of an approximate quartile, as a fraction of the row count.
QUANTILE_RELATIVE_ERROR = 0.0001


def build_profile_parts(ratings: DataFrame, movies: DataFrame) -> list[DataFrame]:
    """Return the parts to profile: the ratings, and titles and genres weighted by rating count."""
    per_movie = materialize(
        ratings.groupBy("movie_id").agg(count("*").alias(WEIGHT_COLUMN))
    )
    return [
        ratings,
        attach_catalogue(per_movie, movies, "title", "genres").drop("movie_id"),
    ]


def describe_structure(*parts: DataFrame) -> DataFrame:
    """Return each column's `position`, `data_type`, `n_rows` and exact non-null `n_distinct`."""
    column_names = [field.name for part in parts for field in _fields(part)]

    def build_aggregates(field: StructField, weight: Column) -> list[Column]:
        return [
            lit(column_names.index(field.name) + 1).alias("position"),
            lit(field.dataType.simpleString()).alias("data_type"),
            _count(weight).alias("n_rows"),
            count_distinct(field.name).alias("n_distinct"),
        ]

    return _aggregate_per_column(parts, build_aggregates)


def missing_values(*parts: DataFrame) -> DataFrame:
    """Return each column's `n_rows` and `n_missing` (null or NaN), and table-wide `any_missing`."""

    def build_aggregates(field: StructField, weight: Column) -> list[Column]:
        missing_weight = when(_is_missing(field), weight)
        return [
            _count(weight).alias("n_rows"),
            _count(missing_weight).alias("n_missing"),
        ]

    counts = materialize(_aggregate_per_column(parts, build_aggregates))
    return counts.withColumn("any_missing", counts.agg(F.max("n_missing") > 0).scalar())


def summarize_columns(*parts: DataFrame) -> DataFrame:
    """Return each column's row count `n`, `n_missing` and, if numeric, exact six-number summary.

    The summary covers finite values only. Weighted parts may contain only text columns.
    """

    def build_aggregates(field: StructField, weight: Column) -> list[Column]:
        missing_weight = when(_is_missing(field), weight)
        return [
            _count(weight).alias("n"),
            _count(missing_weight).alias("n_missing"),
            *_summary_aggregates(field),
        ]

    quartiles = [
        (part.columns[position], *map(stats.quantile, INNER_QUARTILES.values()))
        for part in parts
        if WEIGHT_COLUMN not in part.columns
        for position, stats in compute_exact_quantiles(
            _unpivot_numeric_columns(part)
        ).items()
    ]
    return _with_quartiles(_aggregate_per_column(parts, build_aggregates), quartiles)


def compute_approx_summary(df: DataFrame) -> DataFrame:
    """Return a six-number summary per numeric column, with `n` finite and `n_missing` other values.

    Each quartile is an actual column value of approximately the right rank, so one scan is enough.
    """

    def build_aggregates(field: StructField, _: Column) -> list[Column]:
        value = _finite_value(field)
        n = count(value)
        percentiles = percentile_approx(
            value, list(INNER_QUARTILES.values()), round(1 / QUANTILE_RELATIVE_ERROR)
        )
        quartiles = [
            get(percentiles, i).alias(name) for i, name in enumerate(INNER_QUARTILES)
        ]
        return [
            n.alias("n"),
            (count("*") - n).alias("n_missing"),
            *_summary_aggregates(field),
            *quartiles,
        ]

    return _aggregate_per_column([df], build_aggregates).select(
        "column_name", *SUMMARY_COLUMNS
    )


def preview(df: DataFrame, order_by: Sequence[str], n: int = 6) -> DataFrame:
    """Return the first `n` rows. `order_by` is required because DataFrames are unordered."""
    return df.orderBy(*order_by).limit(n)


def count_by_category(df: DataFrame, key: str) -> DataFrame:
    """Return `[key, n]`, the row count per value of `key`. Null is a separate category."""
    return df.groupBy(key).agg(count("*").alias("n"))


def year_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return `[movie_year, n]`, pre-aggregating by movie to avoid joining individual ratings."""
    per_movie = count_by_category(ratings, "movie_id")
    with_years = per_movie.join(prepare_catalogue(movies), "movie_id", "left")
    return with_years.groupBy("movie_year").agg(F.sum("n").alias("n"))


def with_group_size(
    df: DataFrame, key: str, counts: DataFrame | None = None
) -> DataFrame:
    """Add `n`, the size of each row's group, without shuffling a whole group to one partition.

    Pass the `count_by_category` result for `key` as `counts` if there is a cheaper source than `df`.
    """
    counts = count_by_category(df, key) if counts is None else counts
    return lookup_join(df, materialize(counts), key, counts="n")


def histogram(df: DataFrame, column: str, width: float = RATING_STEP) -> DataFrame:
    """Return `[center, n, overall_mean]` for every bin from the lowest to highest non-empty one."""
    bin_index = rint(bin_center(col(column), width) / width).cast("bigint")
    finite_df = df.filter(is_finite(col(column)))
    bin_totals = materialize(
        compute_group_totals(finite_df.withColumn("id", bin_index), ["id"], column)
    )
    min_bin, max_bin, mean = bin_totals.agg(
        F.min("id"), F.max("id"), F.sum("total") / F.sum("n")
    ).first()
    bins = (
        df.sparkSession.range(0)
        if mean is None
        else df.sparkSession.range(min_bin, max_bin + 1)
    )
    return bins.join(bin_totals, "id", "left").select(
        (col("id") * width).alias("center"),
        coalesce("n", lit(0)).alias("n"),
        lit(mean).cast("double").alias("overall_mean"),
    )


def _fields(part: DataFrame) -> list[StructField]:
    return [field for field in part.schema if field.name != WEIGHT_COLUMN]


def _aggregate_per_column(
    parts: Sequence[DataFrame],
    build_aggregates: Callable[[StructField, Column], list[Column]],
) -> DataFrame:
    """Aggregate each part once and unpivot the result to one row of metrics per column."""

    def profile_part(part: DataFrame) -> DataFrame:
        weight = col(WEIGHT_COLUMN) if WEIGHT_COLUMN in part.columns else lit(1)
        column_stats = [
            struct(
                lit(field.name).alias("column_name"), *build_aggregates(field, weight)
            )
            for field in _fields(part)
        ]
        return part.agg(array(*column_stats).alias("rows")).select(inline("rows"))

    return union_by_name(*map(profile_part, parts))


def _count(weight: Column) -> Column:
    return coalesce(F.sum(weight), lit(0))


def _is_missing(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, FractionalType):
        return value.isNull() | isnan(value)
    return value.isNull()


def _finite_value(field: StructField) -> Column:
    if not isinstance(field.dataType, NumericType):
        return lit(None).cast("double")
    value = col(field.name).cast("double")
    return when(is_finite(value), value)


def _summary_aggregates(field: StructField) -> list[Column]:
    value = _finite_value(field)
    return [
        F.min(value).alias("min_value"),
        avg(value).alias("mean"),
        F.max(value).alias("max_value"),
    ]


def _with_quartiles(summary: DataFrame, quartiles: list[tuple]) -> DataFrame:
    schema = "column_name STRING, " + ", ".join(
        f"{name} DOUBLE" for name in INNER_QUARTILES
    )
    quartiles_df = literal_table(summary.sparkSession, quartiles, schema)
    return summary.join(quartiles_df, "column_name", "left").select(
        "column_name", *SUMMARY_COLUMNS
    )


def _unpivot_numeric_columns(df: DataFrame) -> DataFrame:
    """Unpivot finite numeric values to `[group, value]`, where `group` is the column index."""
    exploded = posexplode(array(*map(_finite_value, df.schema)))
    return df.select(exploded.alias("group", "value")).dropna()
