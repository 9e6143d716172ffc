"""Test both classifiers end to end against single-machine reference implementations."""

import collections
import itertools
import math
import re

import numpy as np
import pytest

from halfstar.llm.quality import train_quality_model
from halfstar.llm.toxicity import train_toxicity_model
from halfstar.runtime import literal_table
from tests.llm.corpus import documents, make_prose, words_of
from tests.llm.test_classifiers import (
    EXAMPLES_SCHEMA,
    INSULTS,
    brute_force_best_segments,
    make_low_quality_text,
)

CHARACTER_KINDS = ["[A-ZÉ]", "[a-zé]", "[0-9]", "\n", " ", "[.]", "[,;:]", "[|!]"]


def reference_isotonic_calibration(scores, labels, new_scores):
    """Calibrate `new_scores` by isotonic regression (max-min formula) on finely binned scores."""
    bin_ids = np.unique(np.round(np.arctan(scores) * 1000), return_inverse=True)[1]
    counts = np.bincount(bin_ids)
    positives = np.bincount(bin_ids, labels)
    means = [
        np.cumsum(positives[start:]) / np.cumsum(counts[start:])
        for start in range(len(counts))
    ]
    fitted = [
        max(means[start][i - start :].min() for start in range(i + 1))
        for i in range(len(counts))
    ]
    return np.interp(new_scores, np.bincount(bin_ids, scores) / counts, fitted)


def score_texts(model, spark, texts):
    return model.score(documents(spark, enumerate(texts))).orderBy("doc_id").collect()


def statistics(text):
    tokens = words_of(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    word_counts = [
        sum(len(word) <= 3 for word in tokens),
        sum(len(word) >= 12 for word in tokens),
        len(tokens) - len(set(tokens)),
        max(collections.Counter(tokens).values()) - 1,
        sum(a == b for a, b in itertools.pairwise(tokens)),
        len(trigrams) - len(set(trigrams)),
    ]
    char_counts = [len(re.findall(pattern, text + "\n")) for pattern in CHARACTER_KINDS]
    log_lengths = np.log1p([len(tokens), len("".join(tokens)) / len(tokens)])
    ratios = *np.divide(word_counts, len(tokens) + 5), *np.divide(
        char_counts, len(text) + 31
    )
    return [*log_lengths, *np.sqrt(ratios)]


def test_quality_scores_match_leave_one_out_reference(spark):
    texts = [
        make_prose(i, 20 + i) if i % 3 else make_low_quality_text(i // 3)
        for i in range(90)
    ]
    label_probs = [0.3 + i / 90 if i % 3 else 0.15 for i in range(60)]
    train_texts = texts[:60]
    labels = np.random.default_rng(1).binomial(1, label_probs)
    examples_df = literal_table(
        spark, zip(train_texts, labels.tolist()), EXAMPLES_SCHEMA
    ).repartition(3)
    model = train_quality_model(examples_df, n_features=64, penalty=0.5, seed=4)

    features = np.array([statistics(text) for text in texts])
    rng = np.random.default_rng(4)
    scaled = features / (6 * np.maximum(features[:60].std(axis=0), 0.02))
    angles = scaled @ rng.standard_normal((16, 64)) + rng.uniform(0, 2 * np.pi, 64)
    kernel = 1 + np.cos(angles) @ np.cos(angles).T * 2 / 64

    def predict_ridge(train_idx, test_idx):
        gram = kernel[np.ix_(train_idx, train_idx)] + 0.5 * np.eye(len(train_idx))
        return (
            kernel[np.ix_(test_idx, train_idx)]
            @ np.linalg.lstsq(gram, labels[train_idx])[0]
        )

    loo_scores = [predict_ridge(np.delete(np.arange(60), i), [i])[0] for i in range(60)]
    expected = reference_isotonic_calibration(
        loo_scores, labels, predict_ridge(np.arange(60), np.arange(90))
    )
    actual = [row.score for row in score_texts(model, spark, texts)]
    assert len(set(expected)) > 3 and actual == pytest.approx(expected, abs=1e-5)


def test_toxicity_scores_match_leave_one_out_reference(spark):
    def make_text(i):
        insults = INSULTS[: i % 4] if i % 3 == 0 or i % 20 == 1 else []
        return f" {make_prose(-i, 3)} ".join(
            [make_prose(i, 5 + i % 20), *insults, make_prose(i + 500, 5)]
        )

    texts = [make_text(i) for i in range(330)]
    labels = [int(i % 3 == 0) for i in range(300)]
    model = train_toxicity_model(
        literal_table(spark, zip(texts, labels), EXAMPLES_SCHEMA).repartition(3)
    )

    doc_freq = collections.Counter(
        (w, y) for t, y in zip(texts, labels) for w in set(words_of(t))
    )
    totals = np.array(
        [
            1 + sum(n for (_, y), n in doc_freq.items() if y == class_id)
            for class_id in (0, 1)
        ]
    )

    def score_segments(text, label=None):
        word_scores = []
        for word in words_of(text):
            clean, toxic = [
                doc_freq[word, y] - (y == label) for y in (0, 1)
            ] + 2 * totals / sum(totals)
            log_odds = math.log(toxic / totals[1]) - math.log(clean / totals[0])
            word_scores.append(
                round(
                    1000 * max(log_odds - math.sqrt(1 / toxic + 1 / clean) - 1, -0.05)
                )
            )
        return [
            sum(word_scores[a : b + 1]) / 1000
            for a, b in brute_force_best_segments(word_scores, 0, len(word_scores))
        ]

    clean_texts = [text for text, label in zip(texts, labels) if not label]
    null_scores = [
        1.0,
        *(score for text in clean_texts for score in score_segments(text, 0)),
    ]
    rate = len(null_scores) / (1 + sum(len(words_of(text)) for text in clean_texts))

    def compute_p_values(text, label=None):
        tail_probs = np.exp(
            -np.array(score_segments(text, label)) / np.mean(null_scores)
        )
        return -np.expm1(-rate * len(words_of(text)) * tail_probs)

    def compute_raw_score(text, label=None):
        p = compute_p_values(text, label)
        return math.log1p(-min(np.log(p[p < 0.05]).sum(), np.log(p.min(initial=1))))

    expected = reference_isotonic_calibration(
        list(map(compute_raw_score, texts, labels)),
        labels,
        list(map(compute_raw_score, texts)),
    )
    scored_rows = score_texts(model, spark, texts)
    assert len(set(expected)) > 2 and [
        row.score for row in scored_rows
    ] == pytest.approx(expected)
    expected_p_values = [
        p for text in texts for p in compute_p_values(text) if p < 0.05
    ]
    actual_p_values = [
        passage.p_value for row in scored_rows for passage in row.passages
    ]
    assert len(actual_p_values) > 20 and actual_p_values == pytest.approx(
        expected_p_values
    )
