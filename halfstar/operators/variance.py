"""Variance components of the random-effects model `rating = mu + movie + user + year + noise`.

Uses the method of moments, which needs no iteration. Each component contributes to the variance of
a group's mean rating in proportion to the group's concentration: the sum of its squared shares of
that component's levels. The sums of squares between movie, user and year means, and within movies,
give four linear equations in the four variances. An effect's optimal penalty is the noise variance
divided by the effect's variance.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from halfstar.operators.effects import EFFECT_KEYS
from halfstar.runtime import (
    repartition_by_input_size,
    literal_table,
    map_concurrently,
    materialize,
)

COMPONENTS = ("movie", "user", "year", "noise")

# A group of n rows has weight n / (n + this), so tiny groups count less and no hot key dominates.
WEIGHT_SHRINKAGE_ROWS = 5.0


def compute_variance_components(df: DataFrame) -> DataFrame:
    """Return `[component, n_levels, variance, share, penalty]` for movie, user, year and noise.

    Negative estimates are clipped to 0. The penalty is null for the noise, and for any effect
    with zero variance, which is best left out of the model.
    """
    movie_sums_df, user_sums_df = _compute_group_sums(df)
    n = col("n")
    pair_concentration = col("same_pair") / (n * n)
    one = lit(1.0)
    movie_means_df = _add_group_means(
        movie_sums_df, movie=one, user=pair_concentration, year=one
    )
    user_means_df = _add_group_means(
        user_sums_df,
        movie=pair_concentration,
        user=one,
        year=col("same_year") / (n * n),
    )

    spark = df.sparkSession
    year_counts_df = movie_sums_df.groupBy("movie_year").agg(F.sum(n).alias("n"))
    movie_concentration, user_concentration, year_concentration = map_concurrently(
        spark, _compute_concentration, [movie_sums_df, user_sums_df, year_counts_df]
    )
    equations = [
        _between_group_sum_of_squares(movie_means_df, user=user_concentration),
        _between_group_sum_of_squares(
            user_means_df, movie=movie_concentration, year=year_concentration
        ),
        _between_group_sum_of_squares(_compute_year_means(movie_means_df)),
        _within_movie_sum_of_squares(movie_sums_df),
    ]
    moments = map_concurrently(spark, lambda equation: equation.first(), equations)
    system = np.nan_to_num(np.array([moment[1:] for moment in moments], dtype=float))
    solution = np.linalg.lstsq(system[:, 1:], system[:, 0], rcond=1e-12)[0]
    variances = [max(float(value), 0.0) for value in solution]

    total_variance = sum(variances)
    noise_variance = variances[-1]
    result = [
        (
            component,
            int(moment.n_levels or 0),
            variance,
            variance / total_variance if total_variance else None,
            noise_variance / variance if variance and component != "noise" else None,
        )
        for component, moment, variance in zip(COMPONENTS, moments, variances)
    ]
    schema = "component STRING, n_levels BIGINT, variance DOUBLE, share DOUBLE, penalty DOUBLE"
    return literal_table(spark, result, schema)


def _compute_group_sums(df: DataFrame) -> list[DataFrame]:
    """Aggregate rating sums and squared cell counts per movie and per user."""
    sum_squared_counts = F.sum(F.pow("n", 2))
    # The cell and user-year aggregations share one shuffle; the year also splits a hot user's rows.
    cells_df = repartition_by_input_size(
        df.select(*EFFECT_KEYS, "rating"), "user_id", "movie_year"
    )
    cells_df = cells_df.groupBy(*EFFECT_KEYS).agg(
        count("*").cast("double").alias("n"),
        F.sum("rating").alias("total"),
        F.sum(F.pow("rating", 2)).alias("squares"),
        F.pow(count("*"), 2).alias("same_pair"),
    )
    sum_aggs = [
        F.sum(name).alias(name) for name in ("n", "total", "squares", "same_pair")
    ]
    user_years_df = cells_df.groupBy("user_id", "movie_year").agg(*sum_aggs)
    side_dfs = [
        cells_df.groupBy("movie_id", "movie_year").agg(*sum_aggs),
        user_years_df.groupBy("user_id").agg(
            *sum_aggs, sum_squared_counts.alias("same_year")
        ),
    ]
    movie_sums_df, user_sums_df = (
        side_df.withColumn("side", lit(i)) for i, side_df in enumerate(side_dfs)
    )
    combined_df = materialize(
        movie_sums_df.unionByName(user_sums_df, allowMissingColumns=True)
    )
    return [
        combined_df.filter(col("side") == i).select(side_df.columns)
        for i, side_df in enumerate(side_dfs)
    ]


def _compute_concentration(groups: DataFrame) -> float:
    """Return the probability that two random rows of the full table belong to the same group."""
    return groups.agg(F.sum(F.pow("n", 2)) / F.pow(F.sum("n"), 2)).first()[0] or 0.0


def _add_group_means(groups: DataFrame, **concentrations: Column) -> DataFrame:
    """Add each group's `weight`, its `mean`, and its concentration for each component."""
    n = col("n")
    base_cols = {
        "weight": n / (n + WEIGHT_SHRINKAGE_ROWS),
        "mean": col("total") / n,
        "noise": 1 / n,
    }
    return groups.withColumns({**base_cols, **concentrations})


def _compute_year_means(movie_means_df: DataFrame) -> DataFrame:
    """Compute each year's weighted mean of movie means, treating movies' raters as disjoint."""
    weight = col("weight")
    concentration_aggs = [
        (F.sum(weight * weight * col(name)) / F.pow(F.sum(weight), 2)).alias(name)
        for name in ("movie", "user", "noise")
    ]
    return movie_means_df.groupBy("movie_year").agg(
        (F.sum(weight) / (F.sum(weight) + WEIGHT_SHRINKAGE_ROWS)).alias("weight"),
        (F.sum(weight * col("mean")) / F.sum(weight)).alias("mean"),
        lit(1.0).alias("year"),
        *concentration_aggs,
    )


def _between_group_sum_of_squares(
    groups: DataFrame, **shared_concentrations: float
) -> DataFrame:
    """Compute the weighted between-group sum of squares and each variance's coefficient in it.

    Variance that only shifts the overall mean is subtracted, as it adds no between-group spread.
    For a component whose levels are shared across groups, such as a movie that every user rates,
    that part is given by its entry in `shared_concentrations`.
    """
    weight, mean = col("weight"), col("mean")

    def variance_coefficient(name: str) -> Column:
        disjoint_term = F.sum(weight * weight * col(name)) / F.sum(weight)
        overall_mean_term = (
            F.sum(weight) * shared_concentrations[name]
            if name in shared_concentrations
            else disjoint_term
        )
        return F.sum(weight * col(name)) - overall_mean_term

    observed = F.sum(weight * mean * mean) - F.pow(F.sum(weight * mean), 2) / F.sum(
        weight
    )
    return groups.agg(
        count("*").alias("n_levels"), observed, *map(variance_coefficient, COMPONENTS)
    )


def _within_movie_sum_of_squares(movie_sums_df: DataFrame) -> DataFrame:
    """Compute the within-movie sum of squares, to which only users and noise contribute."""
    n = col("n")
    observed = F.sum(col("squares") - F.pow("total", 2) / n)
    coefficients = {"user": F.sum(n - col("same_pair") / n), "noise": F.sum(n - 1)}
    terms = [coefficients.get(name, lit(0.0)).alias(name) for name in COMPONENTS]
    return movie_sums_df.agg(F.sum(n).alias("n_levels"), observed, *terms)
