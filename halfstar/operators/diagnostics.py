"""Model diagnostics: error analysis, calibration and uncertainty estimates."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    percentile,
    pmod,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    xxhash64,
)

from halfstar.functions.numbers import (
    bin_center,
    clamp,
    round_for_ranking,
    snap_to_zero,
    power_of_two_floor,
    rmse,
    squared_error,
)
from halfstar.operators.breakdowns import SIDES
from halfstar.operators.effects import (
    DEFAULT_PENALTY,
    TERM_BY_KEY,
    EffectsModel,
    effect_col,
    support_col,
)
from halfstar.operators.variants import Variant, fit_variants
from halfstar.runtime import materialize, shuffle_partitions
from halfstar.sources.tables import RATING_COLUMNS

ROWS_PER_BOOTSTRAP_BLOCK = 4096

# Critical value of the normal distribution for a two-sided 95% confidence interval.
Z_SCORE_95 = 1.96


def compute_rmse_by_support(
    train: DataFrame, test: DataFrame, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Compute test RMSE with and without regularisation, by user and movie training row count."""
    models = fit_variants(train, [Variant((0.0, 0.0, 0.0)), Variant((lam, lam, lam))])
    buckets = [
        power_of_two_floor(models.support(key)).alias(side)
        for side, key in SIDES.items()
    ]
    predictions = models.prediction(0).alias("plain"), models.prediction(1).alias(
        "shrunk"
    )
    return (
        models.attach(test)
        .select("rating", *predictions, *buckets)
        .unpivot(["rating", "plain", "shrunk"], list(SIDES), "side", "bucket")
        .groupBy("side", "bucket")
        .agg(
            count("*").alias("n"),
            rmse(col("rating"), col("plain")).alias("plain_rmse"),
            rmse(col("rating"), col("shrunk")).alias("shrunk_rmse"),
        )
    )


def calibration(scored: DataFrame) -> DataFrame:
    """Compute mean prediction, mean rating, and raw and clamped RMSE per half-star prediction bin."""
    rating = col("rating")
    prediction = col("prediction")
    return scored.groupBy(bin_center(prediction).alias("center")).agg(
        count("*").alias("n"),
        avg(prediction).alias("mean_prediction"),
        avg(rating).alias("mean_rating"),
        rmse(rating, prediction).alias("rmse"),
        rmse(rating, clamp(prediction)).alias("clamped_rmse"),
    )


def get_worst_predictions(model: EffectsModel, test: DataFrame, k: int) -> DataFrame:
    """Return the `k` rows with the largest absolute error, with prediction, effects and supports."""
    scored = model.attach(test).withColumn("prediction", model.prediction())
    abs_error = round_for_ranking(F.abs(col("rating") - col("prediction")))
    worst = scored.orderBy(abs_error.desc(), *RATING_COLUMNS).limit(k)
    effects = [
        snap_to_zero(effect_col(key)).alias(f"{term}_effect")
        for key, term in TERM_BY_KEY.items()
    ]
    supports = [support_col(key).alias(f"{side}_n") for side, key in SIDES.items()]
    return materialize(worst.select(*RATING_COLUMNS, "prediction", *effects, *supports))


def compute_paired_gains(scored: DataFrame, methods: Sequence[str]) -> DataFrame:
    """Run a paired test of whether each prediction column improves on the previous one.

    Returns `[step, method, n, gain, standard_error, significant]`, where `gain` is the reduction in
    mean squared error. Both models are scored on the same rows, so their difference has far less
    variance than either score, and a gain can be significant even if their confidence intervals
    overlap.
    """
    errors = [squared_error(col("rating"), col(method)) for method in methods]
    comparisons = [
        struct(lit(step), lit(method), previous_error - error)
        for step, (method, previous_error, error) in enumerate(
            zip(methods[1:], errors, errors[1:]), start=2
        )
    ]
    return (
        scored.select(inline(array(*comparisons)).alias("step", "method", "fall"))
        .groupBy("step", "method")
        .agg(
            count("*").alias("n"),
            snap_to_zero(avg("fall")).alias("gain"),
            (stddev_samp("fall") / sqrt(count("*"))).alias("standard_error"),
        )
        .withColumn("significant", col("gain") > col("standard_error") * Z_SCORE_95)
    )


def bootstrap_rmse(
    scored: DataFrame,
    n_resamples: int = 500,
    confidence: float = 0.95,
    seed: int = 1,
    row_key: Sequence[str] = RATING_COLUMNS,
) -> DataFrame:
    """Return the RMSE and its bootstrap confidence interval as `[n, rmse, low, high]`.

    Uses the Poisson bootstrap: each row gets a Poisson(1) weight per resample, so tasks can sample
    independently. Rows are hashed into small blocks, each with its own seeded RNG, which makes the
    interval independent of the partitioning. Each block returns two partial sums per resample.
    Empty input produces an empty result.
    """
    key_cols = list(row_key)
    error = squared_error(col("rating"), col("prediction"))
    errors = materialize(
        scored.groupBy(*key_cols).agg(count("*").alias("n"), avg(error).alias("e"))
    )
    n_distinct, n_rows, total_error = errors.selectExpr(
        "count(*)", "sum(n)", "sum(n * e)"
    ).first()

    def resample_block(block_key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(key_cols)
        rng = np.random.default_rng([seed, int(block_key[0])])
        weights = rng.poisson(pdf["n"].to_numpy(), (n_resamples, len(pdf)))
        totals = (weights * pdf["e"].to_numpy()).sum(axis=1)
        return pd.DataFrame(
            {"id": range(n_resamples), "n": weights.sum(axis=1), "total": totals}
        )

    n_blocks = n_distinct // ROWS_PER_BOOTSTRAP_BLOCK + 1
    resamples = (
        errors.withColumn("block", pmod(xxhash64(*key_cols), lit(n_blocks)))
        .repartition(min(n_blocks, shuffle_partitions(scored.sparkSession)), "block")
        .groupBy("block")
        .applyInPandas(resample_block, "id INT, n BIGINT, total DOUBLE")
        .groupBy("id")
        .agg(sqrt(try_divide(F.sum("total"), F.sum("n"))).alias("score"))
    )
    tail_probability = (1 - confidence) / 2
    interval = resamples.agg(
        lit(n_rows).cast("bigint").alias("n"),
        sqrt(lit(total_error) / lit(n_rows)).alias("rmse"),
        percentile("score", tail_probability).alias("low"),
        percentile("score", 1 - tail_probability).alias("high"),
    )
    # Round off floating-point noise, which varies with the order in which tasks finish.
    rounded = {name: F.round(name, 11) for name in ("rmse", "low", "high")}
    return interval.where(col("n") > 0).withColumns(rounded)
