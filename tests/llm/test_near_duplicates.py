"""Tests for weighted MinHash deduplication against a brute-force all-pairs comparison."""

import collections
import hashlib
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from halfstar.llm import near_duplicates
from halfstar.llm.columns import text_digest
from halfstar.llm.near_duplicates import (
    TextDedupSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from halfstar.llm.shingles import WeightedSampler, iter_vectors, compute_tfidf_vectors
from halfstar.runtime import materialize
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    make_prose,
    with_conflicting_columns,
    words,
    words_of,
)
from tests.support import assert_same_rows


def make_edited_text(seed, n_edits, rng, n_words=150):
    tokens = words(seed, n_words)
    for position in rng.sample(range(n_words), n_edits):
        tokens[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def tf_idf(texts):
    tokens = [words_of(text) for text in texts]
    shingles = (
        [tuple(t[i : i + 5]) for i in range(max(len(t) - 4, bool(t)))] for t in tokens
    )
    counts = list(map(collections.Counter, shingles))
    distinct_counts = dict(zip(texts, counts)).values()
    doc_freq = collections.Counter(shingle for tf in distinct_counts for shingle in tf)
    idf = {
        s: 1 + math.log((1 + len(distinct_counts)) / (1 + n))
        for s, n in doc_freq.items()
    }
    return [{shingle: n * idf[shingle] for shingle, n in tf.items()} for tf in counts]


def similarity(a, b):
    intersection = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return intersection / (sum(a.values()) + sum(b.values()) - intersection)


def brute_force_classes(texts):
    vectors, class_ids = tf_idf(texts), list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if similarity(vectors[a], vectors[b]) >= 0.8:
            low, high = sorted((class_ids[a], class_ids[b]))
            class_ids = [
                low if class_id == high else class_id for class_id in class_ids
            ]
    return [
        (i, class_id, class_ids.count(class_id), i != class_id)
        for i, class_id in enumerate(class_ids)
    ]


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(1)
    shingles = rng.integers(-(2**63), 2**63, 1500)
    a = rng.uniform(1, 10, 1500)
    b = a * rng.uniform(0.5, 2, 1500)
    a[:100], b[-100:] = 0, 0
    sampler = WeightedSampler(4000, seed=1)
    collisions = sampler.sample(shingles[100:], a[100:]) == sampler.sample(
        shingles[:-100], b[:-100]
    )
    assert collisions.mean() == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), 0.04
    )


def test_tfidf_weights_are_exact(spark):
    shared = [
        make_prose(-1, 30),
        make_prose(-2, 30),
        make_prose(-3, 30),
        make_prose(-3, 30),
    ]
    texts = [
        f"{make_prose(i, 2000)} {shared[i % 4]} {shared[i % 3]}" for i in range(10, 250)
    ]
    texts.insert(0, make_prose(10, 1000))
    texts_df = documents(spark, enumerate(texts)).select(
        text_digest().alias("digest"), "text"
    )
    tfidf_table = compute_tfidf_vectors(
        texts_df.repartition(3), 5, len(texts), sum(map(len, texts))
    ).toArrow()
    vectors = dict(
        zip(tfidf_table["digest"].to_pylist(), iter_vectors(tfidf_table), strict=True)
    )
    actual = [vectors[hashlib.md5(text.encode()).digest()] for text in texts[:6]]
    expected = tf_idf(texts)
    doc_freq = collections.Counter(shingle for vector in expected for shingle in vector)
    expected = expected[:6]
    for (_, counts, idf), vector in zip(actual, expected):
        shared_weights = [
            weight for shingle, weight in vector.items() if doc_freq[shingle] > 1
        ]
        unique_weight = sum(
            weight for shingle, weight in vector.items() if doc_freq[shingle] == 1
        )
        assert sorted(counts * idf) == pytest.approx(
            sorted(filter(None, [*shared_weights, unique_weight]))
        )
    similarities = [[similarity(a, b) for b in expected] for a in expected]
    assert near_duplicates.weighted_jaccard(actual) == pytest.approx(
        np.triu(similarities, 1)
    )


@pytest.mark.parametrize("slice_load, threshold", [(1 << 17, "24m"), (2000, "-1")])
def test_clusters_match_brute_force_across_slice_sizes(
    spark, setting, slice_load, threshold
):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    rng = random.Random(1)
    texts = [make_edited_text(1, rng.randrange(5), rng) for _ in range(90)]
    texts += [f"{text} tail" for text in texts[:30]]
    texts += [
        make_edited_text(seed, n, rng)
        for seed in range(2, 30)
        for n in (0, rng.randrange(8))
    ]
    docs = documents(spark, enumerate(texts))
    result = cluster_near_duplicates(docs, TextDedupSettings(slice_load=slice_load))
    assert_same_rows(result, brute_force_classes(texts))


def test_rare_shingles_keep_exact_weights_in_large_corpus(spark):
    # Documents 1 and 2 share 81 of 101 shingles. Their similarity is below 0.8 only because the
    # shared shingles have a lower IDF.
    pairs = [(i, f"{make_prose(1, 85)} {make_prose(10 + i, 10)}") for i in (1, 2)]
    pairs += [(i, f"{make_prose(2, 95)} {make_prose(10 + i, 10)}") for i in (3, 4)]
    unrelated = [(i, make_prose(i, 25_000)) for i in range(100, 190)]
    result = cluster_near_duplicates(documents(spark, pairs + unrelated))
    assert_same_rows(result.filter("is_duplicate"), [(4, 3, 2, True)])


def test_exact_duplicates_do_not_downweight_their_shingles(spark):
    texts = [make_prose(1, 100)] * 50 + [f"{make_prose(1, 100)} {make_prose(2, 10)}"]
    result = cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert_same_rows(result.select("class_id", "class_size").distinct(), [(0, 51)])


def test_near_duplicates_do_not_downweight_their_shingles(spark):
    # Each pair of near-duplicates shares 96 of its 116 distinct shingles.
    duplicates = [
        (i, f"{make_prose(0, 100)} {make_prose(i, 10)}") for i in range(1, 61)
    ]
    unrelated = [(i, make_prose(i, 8)) for i in range(100, 6100)]
    result = cluster_near_duplicates(documents(spark, duplicates + unrelated))
    assert_same_rows(
        result.filter("class_size > 1"), [(i, 1, 60, i > 1) for i, _ in duplicates]
    )


def test_shared_boilerplate_is_not_flagged_as_duplicate(spark):
    texts = [f"{make_prose(0, 200)} {make_prose(i, 20)}" for i in range(1, 40)]
    result = cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert result.filter("is_duplicate").isEmpty()


def test_verification_cost_is_linear_in_cluster_size(spark, monkeypatch):
    tile_sizes = []
    original_verify = near_duplicates._verify

    def verify_spy(tiles, *args):
        tile_sizes.extend(
            row["count"] for row in tiles.groupBy("tile").count().collect()
        )
        return original_verify(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    docs = documents(
        spark, [(i, f"{make_prose(0, 300)} {i % 1500}") for i in range(3000)]
    )
    result = cluster_near_duplicates(docs, TextDedupSettings(slice_load=40_000))
    assert_same_rows(result.select("class_id", "class_size").distinct(), [(0, 3000)])
    assert max(tile_sizes) < 100 and sum(tile_sizes) < 6 * 1500


def test_skewed_cluster_verification_is_balanced_across_tasks(spark, monkeypatch):
    n_tasks = 32
    rows_per_task = collections.Counter()
    original_verify = near_duplicates._verify

    def verify_spy(tiles, *args):
        rows_per_task.update(
            dict(tiles.groupBy(pmod(F.hash("tile"), n_tasks)).count().collect())
        )
        return original_verify(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    monkeypatch.setattr(near_duplicates, "shuffle_partitions", lambda _: n_tasks)
    docs = documents(spark, [(i, f"{make_prose(0, 200)} {i}") for i in range(1500)])
    result = cluster_near_duplicates(docs)
    assert_same_rows(result.select("class_id", "class_size").distinct(), [(0, 1500)])
    assert (
        len(rows_per_task) > 0.7 * n_tasks
        and max(rows_per_task.values()) < 4 * rows_per_task.total() / n_tasks
    )


def test_shuffles_texts_once_and_under_eight_bytes_per_shingle(spark, task_metrics):
    texts = [make_prose(i, 5000) for i in range(100)]
    docs = materialize(documents(spark, enumerate(texts + texts[:3])))
    with task_metrics() as baseline_tasks:
        docs.repartition(2, "doc_id").collect()
    with task_metrics() as dedup_tasks:
        assert cluster_near_duplicates(docs).filter("is_duplicate").count() == 3
    text_bytes, total_bytes = (
        sum(task.bytes_shuffled for task in tasks)
        for tasks in (baseline_tasks, dedup_tasks)
    )
    assert text_bytes < total_bytes < 1.1 * text_bytes + 8 * 500_000


def test_handles_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (1, "Two words"),
        (2, "two, WORDS!"),
        (2, make_prose(2)),
        (3, "words two"),
    ]
    rows.append((9009, rows[4][1] + " end"))
    docs = with_conflicting_columns(documents(spark, rows))
    expected = [(9001, 9001, 2, False), (9002, 9001, 2, True), (None, None, 1, False)]
    expected += [
        (9005, 9005, 2, False),
        (9009, 9005, 2, True),
        (1, 1, 2, False),
        (2, 1, 2, True),
    ]
    expected += [(i, i, 1, False) for i in (9003, 9004, 9008, 2, 3)]
    expected += [(-9007, -9007, 2, False)] * 2
    assert_same_rows(cluster_near_duplicates(docs), expected)

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    representatives = {
        (doc_id, "extra") for doc_id, _, _, is_duplicate in expected if not is_duplicate
    }
    assert_same_rows(deduplicated.select("doc_id", "key"), representatives)
