"""Rank all documents against many query items by BM25, indexing the queries instead of the corpus.

There are far fewer items than documents, so the inverted index is built on the items and broadcast.
Each document's term counts are streamed through it, and each task keeps one top-k heap per item.
Only the heaps are shuffled and merged. Items are processed in blocks of bounded size.

A term is a run of ASCII letters, ASCII digits and non-ASCII characters; only A to Z are lowercased.
Scores are integers, so they do not depend on summation order.
"""

from __future__ import annotations

import functools
import heapq
import math
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    regexp_extract_all,
    size,
    spark_partition_id,
    struct,
    translate,
)

from halfstar.llm.arrays import (
    flatten_lists,
    to_list_array,
    sizes_to_offsets,
    ranges,
    runs,
    list_lengths,
    split_batches_by_bytes,
)
from halfstar.llm.columns import sanitise_text
from halfstar.operators.ordering import add_running_totals, top_k_per_group
from halfstar.runtime import (
    materialize_with_scratch_cleanup,
    literal_table,
    materialize,
)

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# An item's load on a block is its distinct term count plus ITEM_LOAD, the overhead of its heap.
ITEM_LOAD, BLOCK_LOAD = 32, 1 << 19
BATCH_BYTES = 1 << 22
PRODUCTS_PER_STEP = 1 << 19
HEAPS_PER_MERGE = 1024

FOUND = "item BIGINT, doc_id BIGINT, score BIGINT"

# UTF-8 byte translation table: lowercases A to Z and maps non-term bytes to a space.
_FOLDED = bytes(
    b if b > 0x7F or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()


class Bm25(NamedTuple):
    """Fixed-point BM25 scoring, with `k1` in tenths and `b` in hundredths."""

    k1: int = 12
    b: int = 25

    def weights(self, doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
        """Return the IDF of each term, in thousandths."""
        ratios = ((2 * n_docs + 2) / (2 * n + 1) for n in doc_freqs.tolist())
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def length_factors(
        self, lengths: np.ndarray, n_docs: int, n_terms: int
    ) -> np.ndarray:
        """Return the length normalisation `1 - b + b * length / mean length`, in hundredths."""
        scaled_lengths = [
            self.b * length * n_docs // n_terms for length in lengths.tolist()
        ]
        return 100 - self.b + np.array(scaled_lengths, np.int64)

    def saturated(self, tf: np.ndarray, length_factors: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency `tf / (tf + k1 * length factor)`, in millionths."""
        return 1_000_000_000 * tf // (1000 * tf + self.k1 * length_factors)


class InvertedIndex(NamedTuple):
    """Posting lists for `terms`: `offsets` delimits each term's `items` and counts (`repeats`)."""

    terms: pa.Array
    offsets: np.ndarray
    items: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> InvertedIndex:
        """Build the index from `[terms, repeats]` rows, identifying each item by its row index."""
        encoded = pc.list_flatten(block["terms"]).combine_chunks().dictionary_encode()
        term_ids = encoded.indices.to_numpy()
        order = np.argsort(term_ids, kind="stable")
        items = np.repeat(np.arange(len(block)), list_lengths(block["terms"]))
        offsets = sizes_to_offsets(np.bincount(term_ids))
        return cls(
            encoded.dictionary,
            offsets,
            items[order],
            flatten_lists(block["repeats"])[order],
        )

    def count_terms(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return each text's `length` in terms, the indexed `terms` it contains and their `tf`."""
        normalised = [
            text.translate(_FOLDED) for text in texts.cast(pa.binary()).to_pylist()
        ]
        tokens = pc.ascii_split_whitespace(pa.array(normalised, pa.string()))
        token_rows = pc.list_parent_indices(tokens).to_numpy()
        is_term = pc.binary_length(tokens.values).to_numpy() > 0
        term_ids = pc.index_in(tokens.values, self.terms).fill_null(-1).to_numpy()
        keys, tf = np.unique(
            (token_rows * len(self.terms) + term_ids)[term_ids >= 0], return_counts=True
        )
        term_rows, term_ids = np.divmod(keys, len(self.terms))
        sizes = np.bincount(term_rows, minlength=len(texts))
        return {
            "length": pa.array(np.bincount(token_rows[is_term], minlength=len(texts))),
            "terms": to_list_array(term_ids.astype(np.int32), sizes),
            "tf": to_list_array(tf.astype(np.int32), sizes),
        }


class TopKHeaps:
    """One min-heap per item, holding the `k` highest-scoring documents seen so far."""

    def __init__(self, n_items: int, k: int):
        self.k = k
        self.heaps = [[] for _ in range(n_items)]
        self.floors = np.zeros(n_items, np.int64)
        self.floor_ids = np.zeros(n_items, np.int64)

    def offer(self, doc_ids: pa.Array, scores: np.ndarray) -> None:
        """Update the heaps from a score matrix with a row per document and a column per item."""
        has_id = doc_ids.is_valid().to_numpy(False)
        ids = doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        doc, item = np.nonzero(scores >= np.maximum(self.floors, 1))
        score = scores[doc, item]
        is_candidate = (score > self.floors[item]) | (ids[doc] <= self.floor_ids[item])
        candidates = (
            column[is_candidate].tolist()
            for column in (item, score, has_id[doc], ~ids[doc])
        )
        for item_idx, *entry in zip(*candidates):
            heap = self.heaps[item_idx]
            (heapq.heappush if len(heap) < self.k else heapq.heappushpop)(heap, entry)
            if len(heap) == self.k:
                self.floors[item_idx], self.floor_ids[item_idx] = (
                    heap[0][0],
                    ~heap[0][2],
                )

    def entries(self) -> Iterator[tuple[int, int | None, int]]:
        """Yield `(item, doc_id, score)` for every heap entry."""
        for item_idx, heap in enumerate(self.heaps):
            for score, has_id, inverted_id in heap:
                yield item_idx, ~inverted_id if has_id else None, score


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 20,
    scoring: Bm25 = Bm25(),
    block_load: int = BLOCK_LOAD,
) -> DataFrame:
    """Return each item's top `k` documents scoring above 0, as `[item_id, rank, doc_id, score]`.

    Ranks start at 1, and ties are broken by ascending `doc_id`, nulls last. Rows of `docs` are not
    deduplicated, while rows of `items` with the same id, including null, are merged into one item
    with all their terms. A null or empty text has no terms: such an item has no results, and such a
    document is excluded from the corpus statistics. If either input is empty, so is the result.
    Extra columns are ignored, and `block_load` only affects the broadcast size.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("bigint"), sanitise_text().alias("text"))
    items = materialize(_assign_item_blocks(items, block_load))

    hits = literal_table(spark, [], FOUND)
    for (block_id,) in items.select("block").distinct().collect():
        block = (
            items.filter(col("block") == block_id)
            .select("item", "terms", "repeats")
            .toArrow()
        )
        search = functools.partial(_search_block, texts, block, k, scoring)
        hits = hits.union(materialize_with_scratch_cleanup(spark, search))

    ranked = _best(hits, ["item"], k).join(items.select("item", "item_id"), "item")
    return ranked.select("item_id", "rank", "doc_id", "score")


def _assign_item_blocks(items: DataFrame, block_load: int) -> DataFrame:
    """Return `[item_id, item, block, terms, repeats]`, exceeding `block_load` by at most one item."""
    lowercased = translate(
        sanitise_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    terms = items.select(
        "item_id", explode(regexp_extract_all(lowercased, lit(TERM), 0))
    )
    postings = terms.groupBy("item_id", "col").count().groupBy("item_id")
    postings = postings.agg(collect_list(struct("col", "count")).alias("postings"))
    totals = {"item": lit(1), "load": size("postings") + ITEM_LOAD}
    return add_running_totals(postings, [], ["item_id"], totals).select(
        "item_id",
        "item",
        floor(col("load") / block_load).alias("block"),
        col("postings.col").alias("terms"),
        col("postings.count").alias("repeats"),
    )


def _search_block(
    texts: DataFrame, block: pa.Table, k: int, scoring: Bm25
) -> DataFrame:
    """Return `FOUND` rows for a block of items, scanning the texts once for statistics and scores."""
    broadcast = texts.sparkSession.sparkContext.broadcast
    item_numbers = block["item"].to_numpy()
    index_bc = broadcast(tuple(InvertedIndex.of(block)))

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = InvertedIndex(*index_bc.value)
        for batch in split_batches_by_bytes(batches, BATCH_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"]} | index.count_terms(batch["text"])
            )

    term_counts = texts.mapInArrow(
        count_terms, "doc_id LONG, length LONG, terms ARRAY<INT>, tf ARRAY<INT>"
    )
    term_counts = materialize(term_counts.filter("length > 0"))
    n_docs, n_terms = term_counts.agg(count("*"), F.sum("length")).first()
    seen_terms, doc_counts = (
        term_counts.select(explode("terms")).groupBy("col").count().toArrow().columns
    )
    doc_freqs = np.zeros(len(InvertedIndex(*index_bc.value).terms), np.int64)
    doc_freqs[seen_terms.to_numpy()] = doc_counts.to_numpy()
    weights_bc = broadcast(scoring.weights(doc_freqs, n_docs))

    def score_batch(index: InvertedIndex, docs: pa.RecordBatch) -> np.ndarray:
        doc = pc.list_parent_indices(docs["terms"]).to_numpy()
        term = flatten_lists(docs["terms"])
        factors = scoring.length_factors(docs["length"].to_numpy(), n_docs, n_terms)
        saturated_tf = scoring.saturated(
            flatten_lists(docs["tf"]).astype(np.int64), factors[doc]
        )
        n_postings = index.offsets[term + 1] - index.offsets[term]
        posting_idx = ranges(index.offsets[term], n_postings)
        term_scores = np.repeat(weights_bc.value[term] * saturated_tf, n_postings)
        flat_idx = (
            np.repeat(doc * len(item_numbers), n_postings) + index.items[posting_idx]
        )
        scores = np.zeros(len(docs) * len(item_numbers), np.int64)
        np.add.at(scores, flat_idx, term_scores * index.repeats[posting_idx])
        return scores.reshape(len(docs), -1)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = InvertedIndex(*index_bc.value)
        heaps = TopKHeaps(len(item_numbers), k)
        for docs in _split_scoring_batches(
            batches, np.diff(index.offsets), len(item_numbers)
        ):
            heaps.offer(docs["doc_id"], score_batch(index, docs))
        if entries := list(heaps.entries()):
            item, doc_id, scores = (
                pa.array(column, pa.int64()) for column in zip(*entries)
            )
            yield pa.record_batch(
                {"item": item_numbers[item], "doc_id": doc_id, "score": scores}
            )

    # Merge the heaps in two stages, so that no task receives an item's heaps from every partition.
    local_top_k = term_counts.mapInArrow(search_partition, FOUND)
    local_top_k = local_top_k.withColumn(
        "merge", floor(spark_partition_id() / HEAPS_PER_MERGE)
    )
    return _best(local_top_k, ["item", "merge"], k).select("item", "doc_id", "score")


def _split_scoring_batches(
    batches: Iterator[pa.RecordBatch], n_postings: np.ndarray, n_items: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to bound the memory used by their per-posting products and score matrices."""
    for batch in batches:
        product_offsets = sizes_to_offsets(n_postings[flatten_lists(batch["terms"])])
        doc_offsets = product_offsets[
            sizes_to_offsets(list_lengths(batch["terms"]))[:-1]
        ]
        for start, stop in runs(
            (doc_offsets + n_items * np.arange(len(batch))) // PRODUCTS_PER_STEP
        ):
            yield batch.slice(start, stop - start)


def _best(hits: DataFrame, group_by: list[str], k: int) -> DataFrame:
    return top_k_per_group(hits, group_by, [desc("score"), asc_nulls_last("doc_id")], k)
