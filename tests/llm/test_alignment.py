"""Test token alignment against the tokenizer libraries and a byte-level brute-force reference."""

import collections
import functools
import hashlib
import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from halfstar.llm import diagonals
from halfstar.llm.alignment import (
    align_documents,
    count_links,
    summarise_alignments,
    token_ids,
)
from halfstar.llm.byte_pairs import BytePairModel
from halfstar.llm.pieces import compile_model
from halfstar.llm.queries import BYTE_PAIR_FILE, PIECE_MODEL_FILE, get_tokenizer_path
from halfstar.runtime import materialize
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

EDGE_CASE_TEXTS = [
    "It's 1234567 o'clock,  isn't it?\n\n  Yes \xa0 　 no  ",
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "Ünïcödé à la carte, 語語語 🙂🙂 \U000e0041",
    "a space mark ▁ reads back as a space",
    " " * 70 + "ab" * 300,
]


@functools.cache
def models():
    bpe_path = get_tokenizer_path(BYTE_PAIR_FILE)
    sp_path = get_tokenizer_path(PIECE_MODEL_FILE)
    return BytePairModel(bpe_path), compile_model(sp_path)


@functools.cache
def libraries():
    bpe = Tokenizer.from_file(get_tokenizer_path(BYTE_PAIR_FILE))
    bpe.encode_special_tokens = True
    return bpe, SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL_FILE))


def tokens_by_byte(text):
    """Return both tokenizers' `(position, id)` for each byte of the space-prefixed text."""
    (bpe, sp), prefixed = libraries(), f" {text}"
    if not text:
        return []
    bpe_encoding = bpe.encode(prefixed, add_special_tokens=False)
    sp_ids = sp.encode(text)
    pieces = [sp.id_to_piece(i).replace("▁", " ") for i in sp_ids]
    pieces = [
        bytes.fromhex(p[3:5]) if sp.is_byte(i) else p.encode()
        for i, p in zip(sp_ids, pieces)
    ]
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    assert "".join(bpe_encoding.tokens) == byte_level.pre_tokenize_str(prefixed)[0][0]
    if b"".join(pieces) != prefixed.encode():
        return []
    sides = zip(enumerate(bpe_encoding.ids), bpe_encoding.tokens), zip(
        enumerate(sp_ids), pieces
    )
    return list(
        zip(
            *(
                [token for token, token_bytes in side for _ in token_bytes]
                for side in sides
            ),
            strict=True,
        )
    )


def brute_force_alignment(rows):
    links = [list(dict.fromkeys(tokens_by_byte(text))) for _, text in rows]
    counts = collections.Counter(
        (a[1], b[1]) for doc_links in links for a, b in doc_links
    )
    max_counts = {b_id: n for (_, b_id), n in reversed(counts.most_common())}
    for (doc_id, _), doc_links in zip(rows, links):
        groups = []
        for a, b in doc_links:
            if not groups or (a not in groups[-1][0] and b not in groups[-1][1]):
                groups.append(({}, {}))
            groups[-1][0][a], groups[-1][1][b] = str(a[1]), str(b[1])
        yield (
            doc_id,
            *(len({link[side] for link in doc_links}) for side in (0, 1)),
            len(groups),
            len(doc_links),
            sum(counts[a[1], b[1]] == max_counts[b[1]] for a, b in doc_links),
            sum(counts[a[1], b[1]] for a, b in doc_links),
            ";".join(
                "|".join(",".join(side.values()) for side in group) for group in groups
            ),
        )


def with_digests(summaries):
    return [
        (*row, text and hashlib.sha256(text.encode()).hexdigest())
        for *row, text in summaries
    ]


@given(
    st.lists(st.tuples(st.sampled_from("ab=="), st.integers(1, 40))), st.integers(1, 70)
)
def test_alignment_path_merges_token_end_offsets_in_order(runs, tokens_per_lane):
    path = "".join(step * n for step, n in runs) + "="
    a, b = (
        np.array([3 * i + 1 for i, step in enumerate(path) if step != other])
        for other in "ba"
    )
    assert (
        diagonals.find_alignment_path(a, b, tokens_per_lane).tobytes().decode() == path
    )


def test_long_common_run_needs_logarithmic_number_of_probes():
    class SpyArray(np.ndarray):
        def take(self, indices, **kwargs):
            probes.append(indices.size)
            return np.asarray(self).take(indices, **kwargs)

    probes = []
    ends = np.arange(1, 100_001)
    zero = np.zeros(1, int)
    shifted = np.delete(np.append(0, ends), 60_001)
    lengths = diagonals.common_run_lengths(
        ends.view(SpyArray), shifted, zero, zero + 1, zero + len(ends)
    )
    assert (
        lengths.tolist() == [60_000] and len(probes) <= 16 and sum(probes) < 2 * 60_000
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(" \n\t\x1c\x85\xa0 　'stà1.語") | st.text(), min_size=1))
def test_encoding_distinct_words_matches_full_text_encoding(texts):
    expected = [
        libraries()[0].encode(f" {text}", add_special_tokens=False).ids
        for text in texts
    ]
    assert models()[0].encode(pa.array(texts)).to_pylist() == expected


def test_rejects_tokenizer_with_normalizer(tmp_path):
    definition = json.loads(models()[0].definition) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "lower.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="not a plain"):
        BytePairModel(tmp_path / "lower.json")


def test_summaries_match_brute_force_with_broadcast_or_joined_counts(
    spark, no_broadcast
):
    rows = [
        *edge_case_rows(),
        *enumerate(EDGE_CASE_TEXTS),
        *((i, make_prose(i % 7)) for i in range(10, 40)),
    ]
    aligned_df = materialize(
        align_documents(with_conflicting_columns(documents(spark, rows)), *models())
    )
    expected = with_digests(brute_force_alignment(rows))
    assert [row[1:] for row in expected if row[0] in (3, 9001, 9002)] == [
        (0,) * 6 + ("",)
    ] * 3
    for broadcast_limit in (1 << 20, 10):
        summary_df = summarise_alignments(
            aligned_df, count_links(aligned_df), broadcast_limit
        )
        assert_same_rows(with_digests(summary_df.collect()), expected)


def test_token_ids_unpacks_to_arrays(spark):
    aligned_df = align_documents(
        documents(spark, [(1, EDGE_CASE_TEXTS[2]), (2, None)]), *models()
    )
    bpe, sp = libraries()
    expected = [
        (bpe.encode(f" {EDGE_CASE_TEXTS[2]}").ids, sp.encode(EDGE_CASE_TEXTS[2])),
        ([], []),
    ]
    assert_same_rows(aligned_df.select(token_ids("a"), token_ids("b")), expected)


def test_links_missing_from_reference_corpus_count_as_zero(spark):
    reference_df, new_df = (
        align_documents(documents(spark, [(1, t)]), *models()) for t in ("a a", "a b")
    )
    for broadcast_limit in (10, 0):
        summary_df = summarise_alignments(
            new_df, count_links(reference_df), broadcast_limit
        )
        assert_same_rows(
            summary_df.select("n_links", "n_best", "count_sum"), [(2, 1, 2)]
        )
    assert summarise_alignments(new_df.limit(0), count_links(new_df.limit(0))).isEmpty()
