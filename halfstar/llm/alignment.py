"""Align the tokens produced by two tokenizers, A and B, and count id co-occurrences in a corpus.

Two tokens are linked if their byte spans overlap, and token boundaries shared by both sides split
a text into groups. The link counts map one vocabulary onto the other, which is needed to transfer
embeddings or token labels between models.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    conv,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    substring,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from halfstar.llm.arrays import (
    texts_to_buffers,
    buffers_to_texts,
    flatten_lists,
    to_list_array,
    sizes_to_offsets,
    list_lengths,
    split_batches_by_bytes,
    segment_sums,
    count_hashes,
)
from halfstar.llm.columns import let, sanitise_text
from halfstar.llm.diagonals import (
    A_ENDS,
    B_ENDS,
    BOTH_END,
    find_alignment_path,
    group_end_masks,
    linked_token_positions,
)
from halfstar.operators.joins import lookup_join
from halfstar.runtime import materialize

# Large batches speed up tokenization because words repeat. In later steps they only cost memory.
BYTES_PER_ENCODING = 1 << 21
BYTES_PER_ALIGNMENT = 1 << 19
LINKS_PER_BATCH = 1 << 17
BATCHES_PER_AGGREGATION = 32
MAX_BROADCAST_PAIRS = 1 << 21

PAIR_COLUMNS = ["a_id", "b_id"]
ALIGNED_COLUMNS = ["doc_id", "a_ids", "b_ids", "path"]
SIZE_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
SCORE_COLUMNS = ["n_best", "count_sum"]

# Separator after an id: within one side of a group, at the end of side A, at the end of side B.
SEPARATORS = ",|;"


class Tokenizer(Protocol):
    """Shared interface of `BytePairModel` and `PieceModel`. `surfaces` maps ids to token bytes."""

    surfaces: pa.Array

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Prefix each text with a space and return its token ids."""


def align_documents(
    docs: DataFrame, tokenizer_a: Tokenizer, tokenizer_b: Tokenizer
) -> DataFrame:
    """Return `[doc_id, a_ids, b_ids, path]` for every row of `docs`, including duplicates.

    `path` has one character per link, in order: `a` or `b` for the side whose token ends first, or
    `=` where both end, which closes a group. A text has no tokens if it is null or empty, or if
    either side's tokens do not decode to the space-prefixed text. Extra columns are ignored.
    Ids are packed into as few bytes as the vocabulary needs; use `token_ids` to unpack them.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, BYTES_PER_ENCODING):
            batch = batch.append_column("a_ids", tokenizer_a.encode(batch["text"]))
            batch = batch.append_column("b_ids", tokenizer_b.encode(batch["text"]))
            for chunk in split_batches_by_bytes([batch], BYTES_PER_ALIGNMENT):
                yield pa.record_batch(
                    [chunk["doc_id"], *_align_batch(chunk, tokenizer_a, tokenizer_b)],
                    ALIGNED_COLUMNS,
                )
            pa.default_memory_pool().release_unused()

    schema = _schema_with_doc_id(docs, "a_ids BINARY, b_ids BINARY, path STRING")
    return docs.select("doc_id", sanitise_text().alias("text")).mapInArrow(
        align, schema
    )


def token_ids(side: str) -> Column:
    """Unpack the token ids of side `a` or `b` of an aligned row into an array."""
    packed_ids = col(f"{side}_ids")
    n_tokens = regexp_count("path", lit(f"[{side}=]"))

    def unpack(width: Column) -> Column:
        def decode_id(_: Column, index: Column) -> Column:
            return conv(
                F.hex(substring(packed_ids, index * width + 1, width)), 16, 10
            ).cast("int")

        return transform(array_repeat(lit(0), n_tokens), decode_id)

    return let(try_divide(length(packed_ids), n_tokens).cast("int"), unpack)


def count_links(aligned: DataFrame) -> DataFrame:
    """Count the links for each pair of ids and return `[a_id, b_id, n, is_best]`.

    `is_best` marks the most frequent pair for each `b_id`. Tied pairs are all marked as best.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_counts = (
            np.unique(_extract_links(batch), return_counts=True)
            for batch in _split_batches_by_links(batches)
        )
        while chunk := list(itertools.islice(batch_counts, BATCHES_PER_AGGREGATION)):
            links, counts = map(np.concatenate, zip(*chunk))
            codes, links = pd.factorize(links)
            yield pa.record_batch(
                _decode_links(links) | {"n": np.bincount(codes, counts).astype(int)}
            )

    pair_counts = aligned.select(ALIGNED_COLUMNS[1:]).mapInArrow(
        count_partition, "a_id INT, b_id INT, n BIGINT"
    )
    pair_counts = pair_counts.groupBy(PAIR_COLUMNS).agg(F.sum("n").alias("n"))
    return pair_counts.withColumn(
        "is_best", col("n") == F.max("n").over(Window.partitionBy("b_id"))
    )


def summarise_alignments(
    aligned: DataFrame,
    counts: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Return `[doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups]` per aligned row.

    `n_best` is the number of the row's links marked as best in `counts`, and `count_sum` is the
    sum of `n` over all its links; pairs missing from `counts` contribute zero. `groups` formats the
    ids as `a1,a2|b1;a3|b2,b3`. A row without tokens gets zeros and an empty string, and empty input
    returns no rows. `counts` is broadcast if it has at most `max_broadcast_pairs` rows and joined
    otherwise; the result is the same.
    """
    counts = materialize(counts)
    aligned = aligned.select(ALIGNED_COLUMNS)
    if counts.count() <= max_broadcast_pairs:
        summary = _summarise_rows(aligned, _build_broadcast_scorer(counts))
    else:
        unique_key = struct("doc_id", monotonically_increasing_id())
        aligned = materialize(aligned.withColumn("doc_id", unique_key))
        summary = _summarise_rows(aligned, None).join(
            _score_with_join(aligned, counts), "doc_id", "left"
        )
        summary = summary.fillna(0, SCORE_COLUMNS).withColumn(
            "doc_id", col("doc_id.doc_id")
        )
    return summary.select("doc_id", *SIZE_COLUMNS, *SCORE_COLUMNS, "groups")


def _align_batch(
    encoded: pa.RecordBatch, tokenizer_a: Tokenizer, tokenizer_b: Tokenizer
) -> tuple[pa.Array, ...]:
    """Return the packed ids of both sides and the alignment paths.

    Every text ends on a group boundary, so the whole batch is aligned as a single sequence.
    """
    texts = encoded["text"]
    prefixed = pc.utf8_replace_slice(texts, 0, 0, " ").cast(pa.large_binary())
    is_valid, sides = pc.binary_length(texts).to_numpy() > 0, []
    for tokenizer, ids in (
        (tokenizer_a, encoded["a_ids"]),
        (tokenizer_b, encoded["b_ids"]),
    ):
        data, offsets = texts_to_buffers(tokenizer.surfaces.take(ids.flatten()))
        decoded = buffers_to_texts(data, offsets[sizes_to_offsets(list_lengths(ids))])
        is_valid &= pc.equal(decoded, prefixed).to_numpy(False)
        sides.append((ids, np.diff(offsets).astype(np.int32)))

    def filter_valid(
        ids: pa.ListArray, lengths: np.ndarray
    ) -> tuple[pa.ListArray, np.ndarray]:
        token_mask = np.repeat(is_valid, list_lengths(ids))
        return to_list_array(
            flatten_lists(ids)[token_mask], list_lengths(ids) * is_valid
        ), np.cumsum(lengths[token_mask])

    (a_ids, a_ends), (b_ids, b_ends) = itertools.starmap(filter_valid, sides)
    path = find_alignment_path(a_ends, b_ends)
    a_path_offsets = np.append(0, np.flatnonzero(path != B_ENDS) + 1)
    paths = buffers_to_texts(path, a_path_offsets[a_ids.offsets]).cast(pa.string())
    return (
        _pack_ids(a_ids, len(tokenizer_a.surfaces)),
        _pack_ids(b_ids, len(tokenizer_b.surfaces)),
        paths,
    )


def _pack_ids(ids: pa.ListArray, vocab_size: int) -> pa.Array:
    width = 2 if vocab_size <= 1 << 16 else 4
    data = flatten_lists(ids).astype(f">u{width}").view(np.uint8)
    return buffers_to_texts(data, width * sizes_to_offsets(list_lengths(ids))).cast(
        pa.binary()
    )


def _unpack_alignments(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the A ids, B ids and paths of aligned rows as three flat arrays."""
    path = texts_to_buffers(batch["path"])[0]

    def unpack_ids(column: str, other_side_code: int) -> np.ndarray:
        data = texts_to_buffers(batch[column])[0]
        n_tokens = np.count_nonzero(path != other_side_code)
        return data.view(f">u{len(data) // n_tokens if n_tokens else 1}").astype(
            np.int32
        )

    return unpack_ids("a_ids", B_ENDS), unpack_ids("b_ids", A_ENDS), path


def _split_batches_by_links(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return split_batches_by_bytes(batches, LINKS_PER_BATCH, "path")


def _extract_links(batch: pa.RecordBatch) -> np.ndarray:
    """Return the links of aligned rows, with each pair of ids encoded as one int64."""
    a_ids, b_ids, path = _unpack_alignments(batch)
    a_positions, b_positions = linked_token_positions(path)
    return _encode_links(a_ids[a_positions], b_ids[b_positions])


def _encode_links(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return np.stack([a_ids, b_ids], axis=1).view(np.int64).ravel()


def _decode_links(links: np.ndarray) -> dict[str, np.ndarray]:
    return dict(zip(PAIR_COLUMNS, links.view(np.int32).reshape(-1, 2).T))


def _build_broadcast_scorer(counts: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast `counts` and return a function that looks up the `SCORE_COLUMNS` of each link."""
    a_ids, b_ids, *scores = (
        counts.select(*PAIR_COLUMNS, "is_best", "n").toArrow().columns
    )
    link_index = pd.Index(_encode_links(a_ids.to_numpy(), b_ids.to_numpy()))
    # Unknown links get index -1, which selects the appended zeros.
    scores = np.array([np.append(score.to_numpy(), 0) for score in scores])
    lookup = counts.sparkSession.sparkContext.broadcast((link_index, scores))
    return lambda links: lookup.value[1].take(
        lookup.value[0].get_indexer(links), axis=1
    )


def _score_with_join(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Return `[doc_id, *SCORE_COLUMNS]` for rows that have links. `doc_id` must be unique."""

    def explode_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches_by_links(batches):
            row_indices = np.repeat(
                np.arange(len(batch)), pc.binary_length(batch["path"])
            )
            row_indices, links, repeats = count_hashes(
                row_indices, _extract_links(batch)
            )
            doc_ids = batch["doc_id"].take(row_indices)
            yield pa.record_batch(
                {"doc_id": doc_ids, **_decode_links(links), "repeats": repeats}
            )

    links = aligned.mapInArrow(
        explode_links,
        _schema_with_doc_id(aligned, "a_id INT, b_id INT, repeats BIGINT"),
    )
    by_doc = lookup_join(links, counts, PAIR_COLUMNS, counts="n").groupBy("doc_id")
    return by_doc.agg(
        F.sum(when(col("is_best"), col("repeats"))).alias("n_best"),
        F.sum(col("n") * col("repeats")).alias("count_sum"),
    )


def _summarise_rows(
    aligned: DataFrame, scorer: Callable[[np.ndarray], np.ndarray] | None
) -> DataFrame:
    """Return `[doc_id, groups, *SIZE_COLUMNS]`, plus `SCORE_COLUMNS` if `scorer` is given."""
    metric_columns = SIZE_COLUMNS + SCORE_COLUMNS if scorer else SIZE_COLUMNS

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        formatter = _GroupFormatter()
        for batch in _split_batches_by_links(batches):
            path, offsets = texts_to_buffers(batch["path"])
            end_masks = path != B_ENDS, path != A_ENDS, path == BOTH_END
            metrics = [
                *(segment_sums(mask, offsets) for mask in end_masks),
                np.diff(offsets),
            ]
            groups = formatter.spell(
                *_unpack_alignments(batch), n_tokens=metrics[0] + metrics[1]
            )
            if scorer:
                metrics += [
                    segment_sums(scores, offsets)
                    for scores in scorer(_extract_links(batch))
                ]
            columns = [batch["doc_id"], groups, *metrics]
            yield pa.record_batch(columns, ["doc_id", "groups", *metric_columns])

    fields_ddl = ", ".join(f"{name} BIGINT" for name in metric_columns)
    return aligned.mapInArrow(
        summarise, _schema_with_doc_id(aligned, f"groups STRING, {fields_ddl}")
    )


class _GroupFormatter:
    """Formats groups using a lookup table of id and separator strings that grows on demand."""

    def __init__(self):
        self.table = pa.array([], pa.string())

    def spell(
        self,
        a_ids: np.ndarray,
        b_ids: np.ndarray,
        path: np.ndarray,
        n_tokens: np.ndarray,
    ) -> pa.Array:
        a_end_mask, b_end_mask = group_end_masks(path)
        sizes = [
            np.diff(np.flatnonzero(mask), prepend=-1)
            for mask in (a_end_mask, b_end_mask)
        ]
        is_a = np.repeat(
            np.tile([True, False], len(sizes[0])), np.stack(sizes, axis=1).ravel()
        )
        indices = np.empty(len(is_a), np.int32)
        indices[is_a] = len(SEPARATORS) * a_ids + a_end_mask
        indices[~is_a] = len(SEPARATORS) * b_ids + 2 * b_end_mask
        if (max_index := indices.max(initial=0)) >= len(self.table):
            ids = range(2 * max_index // len(SEPARATORS) + 1)
            self.table = pa.array(
                [f"{token_id}{sep}" for token_id in ids for sep in SEPARATORS]
            )

        data, offsets = texts_to_buffers(self.table.take(indices))
        row_offsets = offsets[sizes_to_offsets(n_tokens)]
        return pc.ascii_rtrim(
            buffers_to_texts(data, row_offsets).cast(pa.string()), SEPARATORS
        )


def _schema_with_doc_id(df: DataFrame, fields_ddl: str) -> StructType:
    return StructType(
        [df.select("doc_id").schema[0], *StructType.fromDDL(fields_ddl)]
    ).toNullable()
