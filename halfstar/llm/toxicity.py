"""Detect toxic passages as maximal-scoring segments and estimate a text's toxicity probability.

1. Each word is scored by its log-odds of occurring in toxic rather than clean texts, under a
   Dirichlet prior (Monroe, Colaresi and Quinn, 2008). Words without clear evidence get a small
   penalty.
2. A linear scan finds all maximal-scoring segments (Ruzzo and Tompa, 1999).
3. In `n` clean words, about `K n exp(-λ s)` segments reach a score `s`, so the maximum follows
   an extreme-value distribution (Karlin and Altschul, 1990). `K` and `λ` are fitted on the
   clean examples and give each segment a p-value adjusted for text length.
4. The surprisals of the significant segments are summed, and the sum is calibrated on the labels.

Steps 3 and 4 use leave-one-out counts, so each example is scored as if it were unseen.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    collect_set,
    exp,
    explode,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from halfstar.llm.arrays import (
    to_list_array,
    runs,
    split_batches_by_bytes,
    to_struct_array,
    count_hashes,
    text_udf,
)
from halfstar.llm.columns import let, packed, text_digest, unpack_row, sanitise_text
from halfstar.llm.supervision import Calibration, fit_isotonic
from halfstar.llm.words import split_words
from halfstar.operators.joins import lookup_join
from halfstar.runtime import materialize

THRESHOLD = 0.3
SIGNIFICANCE = 0.05

# Pseudocount added to every word, split between the classes in proportion to their word totals.
PRIOR_COUNT = 2.0
# In nats: the log-odds a word must exceed to score positively, and the penalty for other words.
MARGIN, GAP_COST = 1.0, 0.05
# Scores are summed as integer thousandths of a nat to avoid floating-point rounding error.
FIXED_POINT_SCALE = 1000

# Larger lexicons are joined to the texts instead of broadcast. The results are identical.
MAX_BROADCAST_WORDS = 1_000_000

UNLABELLED = -1
SEGMENTS_SCHEMA = (
    "n_words BIGINT, segments ARRAY<STRUCT<start: BIGINT, end: BIGINT, score: DOUBLE>>"
)


def find_maximal_segments(
    sums_before: Sequence[int], sums_after: Sequence[int]
) -> list[tuple[int, int]]:
    """Return all maximal-scoring segments as `(first, last)` pairs, in linear time.

    The inputs are the cumulative sums before and after each positive score. The returned indices
    refer to those positive scores.
    """
    stack: list[tuple[int, int, int]] = []
    for last in range(len(sums_before)):
        first, prev_idx = last, len(stack) - 1
        while prev_idx >= 0:
            prev_first, prev_last, back_pointer = stack[prev_idx]
            if sums_before[prev_first] < sums_before[first]:
                if sums_after[prev_last] >= sums_after[last]:
                    break
                first = prev_first
                del stack[prev_idx:]
            prev_idx = back_pointer
        stack.append((first, last, prev_idx))
    return [(first, last) for first, last, _ in stack]


class Lexicon(NamedTuple):
    """Word hashes, their document frequencies per class, and the toxic share of all counts."""

    words: pd.Index
    toxic: np.ndarray
    clean: np.ndarray
    toxic_share: float

    def gains(self, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        """Return fixed-point word scores: the log-odds minus one standard error and the margin."""
        toxic = toxic + PRIOR_COUNT * self.toxic_share
        clean = clean + PRIOR_COUNT * (1 - self.toxic_share)
        log_odds = np.log(toxic / clean * (1 - self.toxic_share) / self.toxic_share)
        gain = np.maximum(log_odds - np.sqrt(1 / toxic + 1 / clean) - MARGIN, -GAP_COST)
        return np.rint(gain * FIXED_POINT_SCALE).astype(np.int64)

    def scan(self, texts: pa.Array, labels: pa.Array) -> pa.Array:
        """Return a `SEGMENTS_SCHEMA` struct per text. Labelled texts use leave-one-out counts."""
        words = split_words(texts)
        lexicon_idx = self.words.get_indexer(words.hashes.view(np.int64))
        known_idx = np.flatnonzero(lexicon_idx >= 0)
        lexicon_idx = lexicon_idx[known_idx]
        label = labels.to_numpy()[words.text[known_idx]]
        gains = np.full(len(words.hashes), -round(GAP_COST * FIXED_POINT_SCALE))
        toxic = self.toxic[lexicon_idx] - (label == 1)
        clean = self.clean[lexicon_idx] - (label == 0)
        gains[known_idx] = self.gains(toxic, clean)

        positive_idx = np.flatnonzero(gains > 0)
        sums_after = np.cumsum(gains)[positive_idx]
        sums_before = sums_after - gains[positive_idx]
        bounds = [
            (start + first, start + last)
            for start, stop in runs(words.text[positive_idx])
            for first, last in find_maximal_segments(
                sums_before[start:stop].tolist(), sums_after[start:stop].tolist()
            )
        ]
        first, last = np.array(bounds, np.intp).reshape(-1, 2).T
        segments = to_struct_array(
            start=words.starts[positive_idx[first]],
            end=words.ends[positive_idx[last]],
            score=(sums_after[last] - sums_before[first]) / FIXED_POINT_SCALE,
        )
        segment_counts = np.bincount(words.text[positive_idx[first]], None, len(texts))
        return to_struct_array(
            n_words=words.per_text(), segments=to_list_array(segments, segment_counts)
        )

    def scanned(self, docs: DataFrame, label: Column) -> DataFrame:
        """Return `[row, scan]`: each row of `docs` with its `SEGMENTS_SCHEMA` struct."""
        return packed(
            docs, scan=text_udf(self.scan, SEGMENTS_SCHEMA)(sanitise_text(), label)
        )


class StoredLexicon(NamedTuple):
    """A lexicon too large to broadcast, stored as a `[word, toxic, clean]` table."""

    counts: DataFrame
    toxic_share: float

    def scanned(self, docs: DataFrame, label: Column) -> DataFrame:
        """Return `[row, scan]` by joining each row of `docs` to its words' lexicon entries."""
        toxic_share = self.toxic_share

        def hash_distinct_words(texts: pa.Array) -> pa.Array:
            words = split_words(texts)
            text_idx, hashes, _ = count_hashes(words.text, words.hashes)
            return to_list_array(
                hashes.view(np.int64), np.bincount(text_idx, None, len(texts))
            )

        def scan_batch(
            texts: pa.Array, labels: pa.Array, entries: pa.Array
        ) -> pa.Array:
            words, toxic, clean = (
                field.to_numpy() for field in entries.flatten().flatten()
            )
            words, first_idx = np.unique(words, return_index=True)
            lexicon = Lexicon(
                pd.Index(words), toxic[first_idx], clean[first_idx], toxic_share
            )
            return lexicon.scan(texts, labels)

        word = explode(text_udf(hash_distinct_words, "ARRAY<BIGINT>")(sanitise_text()))
        tokens = materialize(
            docs.select(text_digest().alias("digest"), word.alias("word"))
        )
        matched_tokens = lookup_join(tokens, self.counts, "word").dropna()
        entries = collect_set(struct("word", "toxic", "clean")).alias("entries")
        rows = packed(docs, digest=text_digest(), label=label)
        rows = lookup_join(
            rows, materialize(matched_tokens.groupBy("digest").agg(entries)), "digest"
        )
        scans = text_udf(scan_batch, SEGMENTS_SCHEMA)(
            sanitise_text("row.text"), "label", "entries"
        )
        return rows.select("row", scans.alias("scan"))


class NullDistribution(NamedTuple):
    """Null model of clean text: `rate` segments per word, with Exponential(`decay`) scores."""

    rate: float
    decay: float

    def surprise(self, score: Column, n_words: Column) -> Column:
        """Return the surprisal (negative log p-value) of `score` in a clean text of `n_words`."""
        log_expected = log(self.rate * n_words) - self.decay * score
        p_value = -expm1(-exp(log_expected))
        return when(log_expected < -30, -log_expected).otherwise(-log(p_value))

    def evidence(self, scan: Column) -> Column:
        """Return log1p of the sum of significant surprisals, or of the maximum if there is none."""

        def aggregate_surprisals(surprisals: Column) -> Column:
            significant = F.filter(
                surprisals, lambda surprisal: surprisal > -np.log(SIGNIFICANCE)
            )
            total = aggregate(significant, lit(0.0), operator.add)
            return log1p(greatest(total, array_max(surprisals)))

        segment_surprisals = transform(
            scan["segments"], lambda s: self.surprise(s["score"], scan["n_words"])
        )
        return let(segment_surprisals, aggregate_surprisals)

    def passages(self, scan: Column) -> Column:
        """Return the significant segments, each with its `p_value`."""

        def add_p_value(segment: Column) -> Column:
            surprisal = self.surprise(segment["score"], scan["n_words"])
            return segment.withField("p_value", exp(-surprisal))

        segments = transform(scan["segments"], add_p_value)
        return F.filter(segments, lambda segment: segment["p_value"] < SIGNIFICANCE)


class ToxicityModel(NamedTuple):
    """A fitted toxicity detector that scores each row independently, using only its text."""

    lexicon: Lexicon | StoredLexicon
    law: NullDistribution
    calibration: Calibration

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add `passages`, `score` and `predicted` to `docs`, overwriting any such columns.

        `passages` lists `(start, end, score, p_value)` with end-exclusive code point offsets.
        `score` is the probability that the text is toxic, and `predicted` is whether it reaches
        `threshold`. Null or empty texts get no passages and the lowest score. Ties between
        segments are broken in favour of the shortest. Empty input returns no rows.
        """
        score = let(self.law.evidence(col("scan")), self.calibration.probability)
        return unpack_row(
            self.lexicon.scanned(docs, lit(UNLABELLED)).withColumn("score", score),
            passages=self.law.passages(col("scan")),
            score=col("score"),
            predicted=(col("score") >= threshold).cast("int"),
        )


def train_toxicity_model(
    examples: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
) -> ToxicityModel:
    """Fit a model on `[text, label]` rows, where the label is 1 for toxic and 0 for clean.

    Rows are not deduplicated, and those with a null label or text are dropped. With no examples
    every text scores 0.5; with a single class, every text scores that class's label.
    A lexicon larger than `max_broadcast_words` is kept in scratch storage and is only valid for
    the lifetime of that storage.
    """
    valid_examples = examples.dropna(subset=["text", "label"])
    examples = valid_examples.select(
        sanitise_text().alias("text"), col("label").cast("int")
    )
    lexicon = _count_words(examples, max_broadcast_words)
    scans = materialize(
        lexicon.scanned(examples, col("label")).select("scan", "row.label")
    )

    scores = col("scan.segments.score")
    text_stats = (
        col("scan.n_words"),
        size(scores),
        aggregate(scores, lit(0.0), operator.add),
    )
    clean_totals = scans.where("label = 0").agg(*map(F.sum, text_stats)).first()
    # Smooth with a one-nat pseudo-segment so the fit is defined when clean texts have no segments.
    n_words, n_segments, total_score = ((value or 0) + 1 for value in clean_totals)
    null_distribution = NullDistribution(n_segments / n_words, n_segments / total_score)

    evidence = scans.select(
        null_distribution.evidence(col("scan")).alias("score"), "label"
    )
    return ToxicityModel(lexicon, null_distribution, fit_isotonic(evidence))


def _count_words(
    examples: DataFrame, max_broadcast_words: int
) -> Lexicon | StoredLexicon:
    """Build the lexicon from document frequencies, so repetition in one text cannot skew it."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words = split_words(batch["text"])
            text_idx, hashes, _ = count_hashes(words.text, words.hashes)
            codes, unique_hashes = pd.factorize(hashes.view(np.int64))
            is_toxic = batch["label"].to_numpy()[text_idx] == 1
            counts = [
                np.bincount(codes[mask], None, len(unique_hashes))
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch([unique_hashes, *counts], ["word", "toxic", "clean"])

    sum_exprs = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    partial_counts = examples.mapInArrow(
        count_partition, "word BIGINT, toxic BIGINT, clean BIGINT"
    )
    counts = materialize(partial_counts.groupBy("word").agg(*sum_exprs))
    n_toxic, n_clean = ((total or 0) + 1 for total in counts.agg(*sum_exprs).first())

    toxic_share = n_toxic / (n_toxic + n_clean)
    informative_words = materialize(counts.where(_has_evidence(toxic_share)))
    if informative_words.count() > max_broadcast_words:
        return StoredLexicon(informative_words, toxic_share)
    words, toxic, clean = (
        column.to_numpy() for column in informative_words.toArrow().columns
    )
    return Lexicon(pd.Index(words), toxic, clean, toxic_share)


def _has_evidence(toxic_share: float) -> Column:
    """Check if `Lexicon.gains` scores a word above `-GAP_COST` with one clean example left out."""
    toxic = col("toxic") + PRIOR_COUNT * toxic_share
    clean = greatest(col("clean") - 1, lit(0)) + PRIOR_COUNT * (1 - toxic_share)
    log_odds = log(toxic / clean * (1 - toxic_share) / toxic_share)
    gain = log_odds - sqrt(1 / toxic + 1 / clean) - MARGIN
    return gain > -GAP_COST
