"""TF-IDF vectors of word shingles, and consistent weighted sampling of those vectors.

A shingle's weight is `count in the text * (1 + ln((1 + N) / (1 + df)))`, where `df` is its document
frequency among all `N` distinct texts. Frequencies are exact at any corpus size.

Near duplicates raise the frequency of the shingles they share, while their edits stay unique and
gain weight as the corpus grows. That would split large clusters, so the IDF can be capped: all
shingles that occur in less than a `common_share` fraction of the texts then get the same IDF.

Texts are hash-partitioned into equal-sized blocks, which spreads any cluster of near duplicates
evenly. Each block counts its shingles locally, `frequencies` aggregates the counts, and the block
then weights its texts using the global totals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from halfstar.llm import frequencies
from halfstar.llm.arrays import (
    flatten_lists,
    to_list_array,
    sizes_to_offsets,
    ranges,
    mix64,
    list_lengths,
    split_batches_by_bytes,
    count_hashes,
)
from halfstar.llm.words import split_words

# Block sizes in bytes of text. A small corpus uses smaller blocks to keep all cores busy.
SMALLEST_BLOCK, BLOCK_BYTES = 1 << 16, 1 << 22
SHINGLES_PER_CHUNK = 512

VECTOR_COLUMNS = ["shingles", "counts", "idf"]
VECTOR_SCHEMA = (
    "digest BINARY, shingles ARRAY<LONG>, counts ARRAY<INT>, idf ARRAY<DOUBLE>"
)


def count_shingles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return `(text index, shingle, count)` by text. A text under `size` words is one shingle."""
    words = split_words(texts)
    shingle_starts, shingles = words.grams(range(size))
    text_idx = words.text[shingle_starts]

    n_words = words.per_text()
    short_idx = np.flatnonzero((n_words > 0) & (n_words < size))
    word_hashes = words.hashes[
        ranges(sizes_to_offsets(n_words)[short_idx], n_words[short_idx])
    ]
    positional_hashes = mix64(
        word_hashes + ranges(0, n_words[short_idx]).astype(np.uint64)
    )
    short_shingles = np.add.reduceat(
        positional_hashes, sizes_to_offsets(n_words[short_idx])[:-1]
    )
    insert_idx = np.searchsorted(text_idx, short_idx)
    shingles = mix64(np.insert(shingles, insert_idx, short_shingles))
    return count_hashes(
        np.insert(text_idx, insert_idx, short_idx), shingles.view(np.int64)
    )


def compute_idf(
    doc_freq: np.ndarray | int, n_texts: int, common_share: float = 0.0
) -> np.ndarray:
    """Return the smoothed IDF of a shingle that occurs in `doc_freq` of `n_texts` texts."""
    return 1 + np.log(
        (1 + n_texts) / np.maximum(1 + doc_freq, common_share * (1 + n_texts))
    )


def compute_tfidf_vectors(
    texts: DataFrame,
    size: int,
    n_texts: int,
    n_bytes: int,
    threshold: float = 0.0,
    common_share: float = 0.0,
) -> DataFrame:
    """Return `VECTOR_SCHEMA` rows for `n_texts` distinct `[digest, text]` rows of about `n_bytes`.

    Shingles unique to a text are merged into one with their total weight, which preserves all
    similarities. The fraction of a text's weight in shared shingles is an upper bound on its
    similarity to any other text. Texts whose bound is below `threshold`, or that have no words,
    are dropped.
    """
    blocks_for_parallelism = (
        frequencies.NODES_PER_TASK * texts.sparkSession.sparkContext.defaultParallelism
    )
    n_blocks = max(
        n_bytes // BLOCK_BYTES,
        min(n_bytes // SMALLEST_BLOCK, blocks_for_parallelism),
        1,
    )
    network = frequencies.ButterflyNetwork.spanning(n_blocks)

    def count_block_shingles(block: pa.Table) -> pa.Table:
        batch_shingles = [
            count_shingles(batch["text"], size)[1]
            for batch in split_batches_by_bytes(block.to_batches())
        ]
        shingles, doc_freq = np.unique(
            np.concatenate(batch_shingles), return_counts=True
        )
        return network.send(block["node"][0].as_py(), shingles, doc_freq)

    def vectorise_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        shared_freqs = frequencies.summed(responses)
        batches = split_batches_by_bytes(block.to_batches())
        return pa.concat_tables(
            _vectorise_texts(
                batch, size, shared_freqs, n_texts, threshold, common_share
            )
            for batch in batches
        )

    node = pmod(xxhash64("digest"), lit(network.n_nodes)).cast("int")
    blocks = network.at_nodes(texts.withColumn("node", node))
    responses = network.answers(
        blocks.applyInArrow(count_block_shingles, frequencies.MESSAGE_SCHEMA)
    )
    return blocks.cogroup(network.at_nodes(responses)).applyInArrow(
        vectorise_block, VECTOR_SCHEMA
    )


def iter_vectors(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Iterate over each row's `(shingles, counts, idf)` in a batch that has `VECTOR_COLUMNS`."""
    end_offsets = sizes_to_offsets(list_lengths(batch["shingles"]))[1:]
    return zip(
        *(
            np.split(flatten_lists(batch[name]), end_offsets)[:-1]
            for name in VECTOR_COLUMNS
        )
    )


def _vectorise_texts(
    texts: pa.RecordBatch,
    size: int,
    shared_freqs: tuple,
    n_texts: int,
    threshold: float,
    common_share: float,
) -> pa.Table:
    """Build a batch's `VECTOR_SCHEMA` rows, given shared shingles and their document frequency."""
    digests, (text_idx, shingles, counts) = texts["digest"], count_shingles(
        texts["text"], size
    )
    n_shingles, counts = np.bincount(text_idx, counts, len(texts)), counts.astype(
        np.int32
    )
    doc_freq = frequencies.lookup_totals(shingles, *shared_freqs)
    text_idx, shingles, counts = (
        text_idx[doc_freq > 1],
        shingles[doc_freq > 1],
        counts[doc_freq > 1],
    )
    idf = compute_idf(doc_freq[doc_freq > 1], n_texts, common_share)
    shared_weight = np.bincount(text_idx, counts * idf, len(n_shingles))
    unique_weight = (
        n_shingles - np.bincount(text_idx, counts, len(n_shingles))
    ) * compute_idf(1, n_texts, common_share)
    is_candidate = (n_shingles > 0) & (
        shared_weight >= (threshold - 1e-9) * (shared_weight + unique_weight)
    )

    merged_idx = np.flatnonzero(unique_weight)
    synthetic_shingles = np.frombuffer(
        b"".join(digest[:8] for digest in digests.to_pylist()), np.int64
    )
    text_idx, shingles = np.append(text_idx, merged_idx), np.append(
        shingles, synthetic_shingles[merged_idx]
    )
    counts, idf = np.append(counts, np.ones(len(merged_idx), np.int32)), np.append(
        idf, unique_weight[merged_idx]
    )
    output_idx = np.flatnonzero(is_candidate[text_idx])
    output_idx = output_idx[np.lexsort((shingles[output_idx], text_idx[output_idx]))]
    lengths = np.bincount(text_idx, None, len(n_shingles))[is_candidate]
    list_arrays = [
        to_list_array(values[output_idx], lengths) for values in (shingles, counts, idf)
    ]
    return pa.table(
        [digests.filter(pa.array(is_candidate)), *list_arrays],
        ["digest", *VECTOR_COLUMNS],
    )


class WeightedSampler:
    """Improved consistent weighted sampling (Ioffe, 2010).

    For each sample, the collision probability of two weighted sets equals their weighted Jaccard
    similarity.
    """

    def __init__(self, n_samples: int, seed: int):
        rng = np.random.default_rng(seed)
        self.multipliers = (
            rng.integers(1 << 32, size=(5, n_samples, 1), dtype=np.uint32) | 1
        )
        self.rows = np.arange(n_samples)

    def sample(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sample a non-empty set. Each sample is a hash of a shingle and its quantised weight."""
        split_points = range(SHINGLES_PER_CHUNK, len(shingles), SHINGLES_PER_CHUNK)
        draws = map(
            self._draw,
            np.split(shingles, split_points),
            np.split(weights, split_points),
        )
        ranks, samples = map(np.array, zip(*draws))
        return samples[ranks.argmin(axis=0), self.rows]

    def _draw(
        self, shingles: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample one chunk.

        `step`, `rank`, `phase` and `level` correspond to the paper's `r`, `c`, `β` and `t`.
        """
        seeds = (shingles >> 32).astype(np.uint32) | 1
        unit_scale = np.float32((1 - 2.0**-23) * 2.0**-32)

        def draw_uniform(stream: int, scale: np.float32 | None = None) -> np.ndarray:
            values = (self.multipliers[stream] * seeds).astype(np.float32)
            return values if scale is None else np.multiply(values, scale, out=values)

        def draw_gamma(stream: int) -> np.ndarray:
            values = draw_uniform(stream, unit_scale * unit_scale)
            values *= draw_uniform(stream + 1)
            return np.negative(np.log(values, out=values), out=values)

        step = draw_gamma(0)
        rank = draw_gamma(2)
        phase = draw_uniform(4, unit_scale)
        level = np.log(weights, dtype=np.float32) / step
        np.floor(np.add(level, phase, out=level), out=level)
        phase -= level
        phase -= 1
        phase *= step
        np.add(np.log(rank, out=rank), phase, out=rank)
        min_idx = rank.argmin(axis=1)
        return rank[self.rows, min_idx], shingles[min_idx] + level[
            self.rows, min_idx
        ].astype(np.int64)
