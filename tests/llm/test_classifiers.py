"""Test the quality classifier and the toxicity detector."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit, when

from halfstar.llm.quality import (
    PENALTY,
    FourierFeatures,
    document_statistics,
    train_quality_model,
)
from halfstar.llm.toxicity import find_maximal_segments, train_toxicity_model
from halfstar.runtime import literal_table
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    make_prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, physical_plan

EXAMPLES_SCHEMA = "text STRING, label INT"

# These insults and the low-quality text below are synthetic test data.
INSULTS = ["grobnik", "snarfle", "dweebot"]


def make_low_quality_text(seed):
    tokens = words(seed, 40 + seed % 100)
    variants = (
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(tokens[:1] * len(tokens)),
    )
    return variants[seed % 3]


def make_toxic_text(seed):
    return f"{make_prose(seed, 40)} {INSULTS[seed % 3]} ka {INSULTS[seed % 2]} {make_prose(-seed, 40)}"


QUALITY_ROWS = [(make_prose(i, 30 + 3 * i), 1) for i in range(120)] + [
    (make_low_quality_text(i), 0) for i in range(45)
]


@pytest.fixture(scope="module")
def quality(spark):
    ignored_rows = [(None, 1), ("", 1), (make_low_quality_text(1), None)]
    examples_df = literal_table(spark, QUALITY_ROWS + ignored_rows, EXAMPLES_SCHEMA)
    return train_quality_model(examples_df.repartition(3))


@pytest.fixture(scope="module")
def toxicity(spark):
    rows = [(make_prose(i), 0) for i in range(100, 400)] + [
        (make_toxic_text(i), 1) for i in range(1, 40)
    ]
    return train_toxicity_model(
        literal_table(spark, [*rows, (None, 1), ("x", None)], EXAMPLES_SCHEMA)
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=1).of(points)[:, :-1]
    sq_distances = (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(np.exp(-sq_distances / 2), abs=0.03)


def test_aggregated_normal_equations_give_ridge_solution(quality):
    texts, labels = zip(*QUALITY_ROWS)
    design = quality.features.of(document_statistics(pa.array(texts)))
    gradient = (
        design.T @ (design @ quality.weights - labels) + PENALTY * quality.weights
    )
    assert gradient == pytest.approx(0, abs=1e-9)


def test_quality_model_classifies_unseen_texts_including_low_quality_suffix(
    spark, quality
):
    good_rows = [(1, make_prose(seed, seed - 950)) for seed in range(1000, 1030)]
    bad_rows = [(0, make_low_quality_text(seed)) for seed in range(1000, 1030)] + [
        (0, f"{make_prose(1, 20)} {make_low_quality_text(99)}")
    ]
    scored_df = quality.score(documents(spark, good_rows + bad_rows))
    assert scored_df.filter("doc_id != predicted").isEmpty()
    assert physical_plan(scored_df).count("ArrowEvalPython") == 1


def test_quality_model_handles_edge_case_rows(spark, quality):
    docs_df = with_conflicting_columns(documents(spark, edge_case_rows()))
    scored_rows = quality.score(docs_df).drop("text").collect()
    assert len(scored_rows) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.score for row in scored_rows if row.doc_id in (9001, 9002, 9003)} == {0}
    filtered_df = quality.keep(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes and "Exchange" not in physical_plan(
        filtered_df
    )
    assert_same_rows(
        filtered_df.select("doc_id"),
        [(row.doc_id,) for row in scored_rows if row.predicted],
    )
    assert [row.predicted for row in scored_rows if row.doc_id in (None, -9007)] == [
        1,
        1,
        1,
    ]


@pytest.mark.parametrize("train", [train_quality_model, train_toxicity_model])
def test_handles_empty_or_single_class_training_set_and_empty_input(spark, train):
    docs_df = documents(spark, [(1, make_prose(1))])
    for rows, expected_score in (
        ([], 0.5),
        ([(make_prose(2), 1), (make_prose(3), 1)], 1.0),
    ):
        model = train(literal_table(spark, rows, EXAMPLES_SCHEMA))
        assert model.score(docs_df).first().score == expected_score
    assert model.score(documents(spark, [])).isEmpty()


def brute_force_best_segments(scores, start, stop):
    """Pick the highest-scoring segment (shortest on ties), then recurse on both sides."""
    spans = itertools.combinations(range(start, stop + 1), 2)
    candidates = [
        (-sum(scores[a:b]), b - a, a, b) for a, b in spans if sum(scores[a:b]) > 0
    ]
    if not candidates:
        return []
    *_, a, b = min(candidates)
    return [
        *brute_force_best_segments(scores, start, a),
        (a, b - 1),
        *brute_force_best_segments(scores, b, stop),
    ]


@given(st.lists(st.integers(-5, 4), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = list(itertools.accumulate(scores, initial=0))
    positive_idx = [i for i, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        [prefix_sums[i] for i in positive_idx],
        [prefix_sums[i + 1] for i in positive_idx],
    )
    assert [
        (positive_idx[a], positive_idx[b]) for a, b in segments
    ] == brute_force_best_segments(scores, 0, len(scores))


def test_toxicity_model_classifies_unseen_texts(spark, toxicity):
    rows = [(0, make_prose(seed)) for seed in range(500, 560)] + [
        (1, make_toxic_text(s)) for s in range(600, 630)
    ]
    scored_df = toxicity.score(documents(spark, rows))
    assert scored_df.filter("doc_id != predicted").isEmpty()
    assert physical_plan(scored_df).count("ArrowEvalPython") == 1


def test_locates_every_toxic_passage_in_long_text(spark, toxicity):
    first = "Grobnik, snarfle lo dweebot grobnik snarfle"
    last = "dweebot " * 5 + "SNARFLE"
    text = f"🙂 {make_prose(1, 500)} {first} {make_prose(2, 20_000)} {last}!"
    row = toxicity.score(documents(spark, [(1, text)])).first()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        first,
        last,
    ]
    assert row.predicted == 1 and all(
        passage.p_value < 0.05 for passage in row.passages
    )


def test_detects_rare_toxic_word_among_millions_of_training_words(spark):
    filler = " ".join(map(str, range(1000)))
    text = concat(lit(filler), when(col("id") < 3, " grobnik").otherwise(""))
    label = (col("id") < 3100).cast("int")
    examples_df = spark.range(0, 16_000, 1, 8).select(
        text.alias("text"), label.alias("label")
    )
    docs_df = documents(spark, [(1, "1 grobnik grobnik 2")])
    passages = train_toxicity_model(examples_df).score(docs_df).first().passages
    assert [(passage.start, passage.end) for passage in passages] == [(2, 17)]


def test_joined_lexicon_scores_match_broadcast_lexicon(spark, toxicity, no_broadcast):
    rows = [(make_prose(i), 0) for i in range(100, 400)] + [
        (make_toxic_text(i), 1) for i in range(1, 40)
    ]
    join_model = train_toxicity_model(
        literal_table(spark, rows, EXAMPLES_SCHEMA), max_broadcast_words=0
    )
    assert join_model.lexicon.counts.count() == len(toxicity.lexicon.words)
    assert join_model.law == pytest.approx(toxicity.law)
    columns = "doc_id", "score", "passages.start", "passages.end", "digest"
    for doc_rows in (
        [
            *edge_case_rows(),
            (1, make_toxic_text(600)),
            (1, make_toxic_text(600)),
            (2, make_toxic_text(601)),
        ],
        [(1, None)],
    ):
        docs_df = with_conflicting_columns(documents(spark, doc_rows))
        expected = toxicity.score(docs_df).select(*columns).collect()
        assert_same_rows(join_model.score(docs_df).select(*columns), expected)


def test_toxicity_model_handles_edge_case_rows(spark, toxicity):
    scored_df = toxicity.score(
        with_conflicting_columns(documents(spark, edge_case_rows()))
    )
    expected = [(doc_id, [], 0, "extra") for doc_id, _ in edge_case_rows()]
    assert_same_rows(
        scored_df.select("doc_id", "passages", "predicted", "scan"), expected
    )
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == len(expected)
