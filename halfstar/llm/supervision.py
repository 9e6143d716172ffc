"""Shared classifier utilities: sampling labelled examples and calibrating scores."""

from __future__ import annotations

import itertools
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    atan,
    avg,
    broadcast,
    col,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from halfstar.runtime import materialize

MAX_EXAMPLES = 1_000_000

# Scores are binned by their arctangent at this width, which gives at most 3,143 bins.
SCORE_BIN_WIDTH = 0.001


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return `[text, label]` for the documents labelled in the `label_col` column of `labels`.

    At most `max_examples` ids are sampled, by hash. This limit allows the labels to be broadcast,
    so no text is shuffled. Null ids and labels are ignored. Any non-zero label counts as 1, and an
    id with conflicting labels gets 1.
    """
    doc_labels = labels.select(
        "doc_id", (col(label_col) != 0).cast("int").alias("label")
    ).dropna()
    doc_labels = materialize(
        doc_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    if (n_labels := doc_labels.count()) > max_examples:
        sample_key = pmod(xxhash64("doc_id"), lit(n_labels))
        doc_labels = (
            doc_labels.filter(sample_key < 2 * max_examples)
            .orderBy(sample_key, "doc_id")
            .limit(max_examples)
        )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(doc_labels), "doc_id")
        .drop("doc_id")
    )


class Calibration(NamedTuple):
    """A monotonic score-to-probability curve: `base` plus linear `(start, end, increase)` ramps."""

    base: float
    ramps: list[tuple[float, float, float]]

    def probability(self, score: Column) -> Column:
        """Return the calibrated probability for `score`."""

        def add_ramp(acc: Column, ramp: Column) -> Column:
            fraction = (score - ramp[0]) / (ramp[1] - ramp[0])
            return acc + ramp[2] * least(greatest(fraction, lit(0.0)), lit(1.0))

        ramps = lit([list(ramp) for ramp in self.ramps]).cast("array<array<double>>")
        return least(aggregate(ramps, lit(self.base), add_ramp), lit(1.0))


def fit_isotonic(scored: DataFrame) -> Calibration:
    """Fit an isotonic regression of `label` on `score`. An empty input gives a constant 0.5.

    Spark aggregates the rows into narrow bins, which are then merged with the pool adjacent
    violators algorithm (PAVA).
    """
    bins = (
        scored.groupBy(F.round(atan("score") / SCORE_BIN_WIDTH))
        .agg(avg("score"), F.sum("label"), F.count("*"))
        .collect()
    )
    blocks: list[tuple[float, float, int, int]] = []
    for _, score, positives, count in sorted(bins):
        min_score = score
        while blocks and blocks[-1][2] * count >= positives * blocks[-1][3]:
            min_score, _, prev_positives, prev_count = blocks.pop()
            positives, count = positives + prev_positives, count + prev_count
        blocks.append((min_score, score, positives, count))

    levels = [
        (min_score, max_score, positives / count)
        for min_score, max_score, positives, count in blocks
    ]
    ramps = [
        (prev[1], curr[0], curr[2] - prev[2])
        for prev, curr in itertools.pairwise(levels)
    ]
    return Calibration(levels[0][2] if levels else 0.5, ramps)
