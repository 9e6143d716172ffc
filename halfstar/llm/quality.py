"""A quality classifier: calibrated kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training needs
only fixed-size normal equations, which are accumulated per partition. Isotonic regression on the
examples' leave-one-out scores then maps a score to the probability that a text is high quality.
"""

from __future__ import annotations

import collections
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, stddev_pop, when

from halfstar.llm.arrays import (
    split_batches_by_rows,
    to_list_array,
    count_hashes,
    text_udf,
)
from halfstar.llm.columns import let, sanitise_text
from halfstar.llm.supervision import Calibration, fit_isotonic
from halfstar.llm.words import (
    map_characters,
    split_words,
    iter_text_chunks,
    compute_text_offsets,
)
from halfstar.runtime import materialize

THRESHOLD = 0.3
PENALTY = 0.03

# Measured in standard deviations of each statistic; roughly the distance between two random texts.
KERNEL_BANDWIDTH = 6.0

CHARACTER_CLASSES = (
    "capital",
    "letter",
    "digit",
    "line_feed",
    "space",
    "stop",
    "pause",
    "symbol",
)
STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "short_words",
    "long_words",
    "repeated_words",
    "commonest_word",
    "doubled_words",
    "repeated_trigrams",
    *CHARACTER_CLASSES,
)

# Smoothing terms added to the ratio denominators, so that very short texts are not outliers.
EXTRA_WORDS, EXTRA_CHARACTERS = 5, 30
MIN_STDDEV = 0.02


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute `STATISTIC_NAMES` over each full text. None depends on a language's vocabulary."""
    words, n_texts = split_words(texts), len(texts)
    n_words = words.per_text()
    lengths = words.ends - words.starts

    text_idx, _, counts = count_hashes(words.text, words.hashes)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, text_idx, counts - 1)
    repeats_previous = (words.hashes[1:] == words.hashes[:-1]) & (
        words.text[1:] == words.text[:-1]
    )
    trigram_starts, trigrams = words.grams(range(3))
    trigram_text_idx, _, trigram_counts = count_hashes(
        words.text[trigram_starts], trigrams
    )
    word_counts = [
        words.per_text(lengths <= 3),
        words.per_text(lengths >= 12),
        np.bincount(text_idx, counts - 1, n_texts),
        max_repeats,
        np.bincount(words.text[1:], repeats_previous, n_texts),
        np.bincount(trigram_text_idx, trigram_counts - 1, n_texts),
    ]
    char_counts = _count_character_classes(texts)
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(words.per_text(lengths) / np.maximum(n_words, 1)),
            np.sqrt(np.column_stack(word_counts) / (n_words[:, None] + EXTRA_WORDS)),
            np.sqrt(
                char_counts
                / (char_counts.sum(axis=1, keepdims=True) + EXTRA_CHARACTERS)
            ),
        ]
    )


class FourierFeatures(NamedTuple):
    """A feature map whose inner products approximate a Gaussian kernel, plus 1 for an intercept."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        """Sample random features for a kernel with the given per-dimension bandwidths."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(bandwidths), n_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def of(self, points: np.ndarray) -> np.ndarray:
        """Return the feature matrix, with one row per point."""
        cosines = np.cos(points @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosines, np.ones(len(points))])


class QualityModel(NamedTuple):
    """A fitted classifier that scores each row independently, using only its text."""

    features: FourierFeatures
    weights: np.ndarray
    calibration: Calibration

    def probability(self) -> Column:
        """Return the probability that `text` is high quality; 0 if it is null, empty or blank."""
        features, weights = self.features, self.weights

        def compute_ridge_score(texts: pa.Array) -> pa.Array:
            # Round off floating-point noise, which depends on a row's position in its batch.
            return pa.array(
                np.round(features.of(document_statistics(texts)) @ weights, 9)
            )

        score = let(
            text_udf(compute_ridge_score, "double")(sanitise_text()),
            self.calibration.probability,
        )
        return when(col("text").rlike(r"\S"), score).otherwise(0.0)

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add `score` and `predicted` to `docs`, replacing existing columns with those names.

        `threshold` is inclusive. An empty input returns no rows.
        """
        scored = docs.withColumn("score", self.probability())
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def keep(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score at least `threshold`, unchanged and without a shuffle."""
        return docs.filter(self.probability() >= threshold)


def train_quality_model(
    examples: DataFrame, n_features: int = 512, penalty: float = PENALTY, seed: int = 1
) -> QualityModel:
    """Train on all `[text, label]` rows, where label 1 is high quality and 0 is low quality.

    Duplicate rows count once per occurrence; rows with a null label or blank text are ignored.
    With no examples the model predicts 0.5, and with a single class it predicts that class.
    """

    def compute_statistics(texts: pa.Array) -> pa.Array:
        return to_list_array(
            document_statistics(texts).ravel(),
            np.full(len(texts), len(STATISTIC_NAMES)),
        )

    valid_examples = examples.filter(
        col("label").isNotNull() & col("text").rlike(r"\S")
    )
    statistics = text_udf(compute_statistics, "array<double>")(sanitise_text()).alias(
        "statistics"
    )
    train_df = materialize(valid_examples.select(statistics, col("label").cast("int")))

    stddevs = [stddev_pop(col("statistics")[i]) for i in range(len(STATISTIC_NAMES))]
    stddevs = train_df.agg(
        *(greatest(stddev, lit(MIN_STDDEV)) for stddev in stddevs)
    ).first()
    features = FourierFeatures.draw(
        KERNEL_BANDWIDTH * np.array(stddevs), n_features, seed
    )

    equations = _compute_normal_equations(train_df, features)
    # OpenBLAS can deadlock in `inv` after the process has forked, which it does to start Spark.
    inverse = np.linalg.pinv(
        equations[:, :-1] + penalty * np.eye(len(equations)), hermitian=True
    )
    weights = inverse @ equations[:, -1]

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for design, label in _iter_design_matrices(batches, features):
            leverage = ((design @ inverse) * design).sum(axis=1)
            score = (design @ weights - leverage * label) / (1 - leverage)
            yield pa.record_batch({"score": score, "label": label})

    calibration = fit_isotonic(
        train_df.mapInArrow(score_leave_one_out, "score DOUBLE, label INT")
    )
    return QualityModel(features, weights, calibration)


def _compute_normal_equations(
    train_df: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Compute `Z'[Z y]` by summing within each partition, then merging the sums by equation."""
    size = len(features.phases) + 1
    schema = "equation BIGINT, terms ARRAY<DOUBLE>"

    def to_batch(equation_ids: np.ndarray, terms: np.ndarray) -> pa.RecordBatch:
        terms = to_list_array(terms.ravel(), np.full(len(equation_ids), size + 1))
        return pa.record_batch({"equation": equation_ids, "terms": terms})

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for design, label in _iter_design_matrices(batches, features):
            total += design.T @ np.column_stack([design, label])
        if total.any():
            yield to_batch(np.arange(size), total)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = collections.defaultdict(float)
        for batch in batches:
            batch_terms = batch["terms"].flatten().to_numpy().reshape(-1, size + 1)
            for equation_id, terms in zip(batch["equation"].to_pylist(), batch_terms):
                totals[equation_id] += terms
        if totals:
            yield to_batch(np.array(list(totals)), np.array(list(totals.values())))

    partial_sums = train_df.mapInArrow(sum_partition, schema).repartition("equation")
    equations = np.zeros((size, size + 1))
    for equation_id, terms in partial_sums.mapInArrow(
        merge_partial_sums, schema
    ).collect():
        equations[equation_id] = terms
    return equations


def _iter_design_matrices(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures, max_rows: int = 2048
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in split_batches_by_rows(batches, max_rows):
        statistics = (
            batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTIC_NAMES))
        )
        yield features.of(statistics), batch["label"].to_numpy()


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    text_offsets = compute_text_offsets(texts)
    n_classes = len(CHARACTER_CLASSES)
    counts = np.zeros(len(texts) * n_classes, np.int64)
    for chunk_offset, code_points in iter_text_chunks(texts):
        lengths = np.diff(np.clip(text_offsets - chunk_offset, 0, len(code_points)))
        row_offsets = np.repeat(np.arange(len(texts)) * n_classes, lengths)
        counts += np.bincount(
            row_offsets + map_characters(code_points, _classify_character, np.uint8),
            None,
            len(counts),
        )
    return counts.reshape(-1, n_classes)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    class_matches = (
        category == "Lu",
        category[0] in "LM",
        category[0] == "N",
        character == "\n",
        character.isspace(),
        character in ".。",
        character in ",;:，、",
        True,
    )
    return class_matches.index(True)
