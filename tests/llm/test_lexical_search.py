"""Tests for BM25 reverse search against brute-force scoring of every document-item pair."""

import collections
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from halfstar.llm import lexical_search
from halfstar.llm.lexical_search import Bm25, TopKHeaps, InvertedIndex, rank_documents
from halfstar.runtime import literal_table
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def make_items_df(spark, rows):
    return literal_table(spark, rows, "item_id BIGINT, text STRING")


def extract_terms(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force_bm25(docs, items, k, k1=12, b=25):
    counts = [
        (doc_id, collections.Counter(extract_terms(text))) for doc_id, text in docs
    ]
    counts = [(doc_id, tf, tf.total()) for doc_id, tf in counts if tf]
    n_docs = len(counts)
    n_terms = sum(length for _, _, length in counts)
    doc_freq = collections.Counter(term for _, tf, _ in counts for term in tf)

    def score(terms, tf, length):
        length_norm = 100 - b + b * length * n_docs // n_terms
        weights = (
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[t] + 1)))
            for t in terms
        )
        return sum(
            w * (10**9 * tf[t] // (1000 * tf[t] + k1 * length_norm))
            for w, t in zip(weights, terms)
        )

    for item_id in {item_id for item_id, _ in items}:
        terms = [
            term
            for row_id, text in items
            if row_id == item_id
            for term in extract_terms(text)
        ]
        scores = [(doc_id, score(terms, tf, length)) for doc_id, tf, length in counts]
        scores.sort(key=lambda entry: (-entry[1], entry[0] is None, entry[0] or 0))
        yield from (
            (item_id, rank, *entry)
            for rank, entry in enumerate(scores[:k], 1)
            if entry[1]
        )


@given(
    st.lists(
        st.text("aAbZ09_ -\x00\x7f\x85\xa0Éé語🙂", max_size=12), min_size=1, max_size=6
    )
)
def test_term_counts_match_regex_tokenisation(texts):
    vocabulary = sorted(
        {term for text in texts for term in extract_terms(text)[::2]} | {"absent"}
    )
    index = InvertedIndex.of(
        pa.table({"terms": [vocabulary], "repeats": [[1] * len(vocabulary)]})
    )
    for text, row in zip(
        texts, pa.table(index.count_terms(pa.array(texts))).to_pylist()
    ):
        expected = collections.Counter(
            term for term in extract_terms(text) if term in vocabulary
        )
        assert {
            vocabulary[term]: tf for term, tf in zip(row["terms"], row["tf"])
        } == expected
        assert row["length"] == len(extract_terms(text))


def test_top_k_heap_stays_bounded_with_tied_scores():
    heaps = TopKHeaps(n_items=2, k=3)
    for ids in ([None, 2**63 - 1], range(1000, 0, -1), [-(2**63)]):
        heaps.offer(pa.array(ids, pa.int64()), np.tile([7, 0], (len(ids), 1)))
    assert sorted(heaps.entries()) == [(0, -(2**63), 7), (0, 1, 7), (0, 2, 7)]


@pytest.mark.parametrize(
    "block_load, scoring", [(1 << 19, Bm25()), (400, Bm25(k1=20, b=75))]
)
def test_ranking_matches_brute_force_across_block_sizes(
    spark, monkeypatch, block_load, scoring
):
    monkeypatch.setattr(lexical_search, "PRODUCTS_PER_STEP", block_load)
    monkeypatch.setattr(lexical_search, "HEAPS_PER_MERGE", 2)
    rng = random.Random(1)
    ids = rng.sample(range(-500, 500), 300)
    docs = [
        (i, make_prose(max(n, 100), 40 if n <= 100 else 10 + n))
        for n, i in enumerate(ids)
    ]
    items = [(i, f"{make_prose(90 + i, 20)} ka KA ka unseen") for i in range(20)]
    docs_df = documents(spark, docs).repartition(5)
    result = rank_documents(
        docs_df, make_items_df(spark, items), 7, scoring, block_load
    )
    assert_same_rows(result, brute_force_bm25(docs, items, 7, *scoring))


def test_handles_edge_case_rows(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "?"),
        (4, "nowhere"),
        (5, "日本語"),
        (None, make_prose(9006, 20)),
    ]
    items += [(6, make_prose(9007, 10))] * 2
    docs_df = with_conflicting_columns(documents(spark, edge_case_rows()))
    items_df = make_items_df(spark, items).withColumns(
        dict.fromkeys(["item", "col", "doc_id"], lit("x"))
    )
    result = rank_documents(docs_df, items_df)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(result, brute_force_bm25(edge_case_rows(), items, 20))
    assert rank_documents(docs_df.limit(0), items_df).isEmpty()
    assert rank_documents(docs_df, items_df.limit(0)).isEmpty()
