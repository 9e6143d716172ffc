"""Test word splitting, prefix sums, example sampling, calibration and connected components."""

import itertools
import operator
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from halfstar.llm.arrays import split_batches_by_bytes
from halfstar.llm.columns import prefix_scan
from halfstar.llm.components import LINK_SCHEMA, connected_components
from halfstar.llm.supervision import fit_isotonic, sample_labelled_examples
from halfstar.llm.words import split_words
from halfstar.runtime import literal_table
from tests.llm.corpus import documents, make_prose, words_of
from tests.support import assert_same_rows


@given(st.lists(st.none() | st.text("abÉé1 .,\n_", max_size=30), max_size=6))
def test_split_words_matches_regex_and_hashes_consistently(texts):
    result = split_words(pa.array(texts, pa.string()))
    tokens = [
        texts[i][start:end].lower()
        for i, start, end in zip(result.text, result.starts, result.ends)
    ]
    assert tokens == [word for text in texts for word in words_of(text)]
    assert (
        len(set(zip(tokens, result.hashes)))
        == len(set(tokens))
        == len(set(result.hashes))
    )


def test_split_words_handles_long_texts_and_ideographs():
    result = split_words(pa.array([make_prose(1, 50_000), "日本語abc"]))
    assert result.per_text().tolist() == [50_000, 4]
    assert len(set(result.hashes[:50_000])) == len(set(words_of(make_prose(1, 50_000))))


def test_splitting_batches_preserves_all_rows():
    texts = ["x" * 5000, None, "", "y" * 10, "z" * 3000]
    batches = list(split_batches_by_bytes([pa.record_batch({"text": texts})], 1000))
    assert (
        len(batches) > 1
        and [text for batch in batches for text in batch["text"].to_pylist()] == texts
    )


def test_prefix_scan_computes_running_totals(spark):
    arrays = [list(range(n)) for n in (0, 1, 2, 3, 8, 9, 100)]
    df = literal_table(spark, zip(arrays), "values ARRAY<INT>")
    totals_df = df.select(prefix_scan(col("values"), operator.add))
    assert_same_rows(
        totals_df, [(list(itertools.accumulate(array)),) for array in arrays]
    )


def test_sampling_respects_max_examples_and_ignores_null_labels(spark):
    docs_df = documents(spark, [(i, str(i)) for i in range(100)] + [(None, "no id")])
    label_rows = [(i, i % 2) for i in range(60)] + [
        (0, 1),
        (70, None),
        (None, 1),
        (500, 1),
    ]
    labels_df = literal_table(spark, label_rows, "doc_id BIGINT, good INT")
    expected = [("0", 1)] + [(str(i), i % 2) for i in range(1, 60)]
    assert_same_rows(sample_labelled_examples(docs_df, labels_df, "good"), expected)
    assert (
        9
        <= sample_labelled_examples(docs_df, labels_df, "good", max_examples=10).count()
        <= 10
    )


def test_isotonic_regression_pools_adjacent_violators(spark):
    rows = [(0.0, 0), (1.0, 1), (2.0, 0), (2.0, 0), (3.0, 1), (4.0, 1)]
    curve = fit_isotonic(literal_table(spark, rows, "score DOUBLE, label INT"))
    probs_df = spark.range(1).select(
        *(curve.probability(lit(x)) for x in (-5, 0.5, 1, 2, 2.5, 9))
    )
    assert list(probs_df.first()) == pytest.approx([0, 1 / 6, 1 / 3, 1 / 3, 2 / 3, 1])


def test_connected_components_of_chain_and_star_across_groups(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(200, 300)),
        (500, 500),
    ]
    components_df = connected_components(
        literal_table(spark, edges, LINK_SCHEMA), links_per_group=50
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 200) for n in [*range(201, 300), 999]
    ]
    assert_same_rows(components_df, expected)
