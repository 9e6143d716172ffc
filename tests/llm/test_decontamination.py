"""Test spaced-seed decontamination against a brute-force comparison of every alignment."""

import random

import numpy as np
import pytest

from halfstar.llm import decontamination
from halfstar.llm.decontamination import (
    SeedFamily,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from halfstar.runtime import literal_table
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    make_prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows


def benchmark(spark, rows):
    return literal_table(spark, rows, "item_id BIGINT, text STRING")


def overlaps(text, item):
    for shift in range(-len(item), len(text)):
        matches = [
            0 <= i + shift < len(text) and text[i + shift] == w
            for i, w in enumerate(item)
        ]
        if any(
            sum(matches[start : start + 13]) >= min(11, len(item))
            for start in range(len(item))
        ):
            return True
    return False


def test_only_lossless_masks_are_accepted(spark):
    assert SeedFamily().is_lossless()
    with pytest.raises(ValueError, match="miss"):
        find_overlaps(
            documents(spark, []), benchmark(spark, []), SeedFamily(masks=("111111",))
        )


@pytest.mark.parametrize("threshold", ["24m", "-1"])
def test_overlaps_match_brute_force(spark, setting, threshold):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    rng = random.Random(1)
    items = [words(-n, n) for n in (6, 9, 12, 13, 25, 40)]
    texts = []
    for seed in range(100, 400):
        item = rng.choice(items)
        excerpt = item[rng.choice([0, 0, 2, 9]) :][: rng.choice([10, 14, 99])]
        passage = [word if rng.random() > 0.13 else "other" for word in excerpt]
        texts.append(
            words(seed, rng.randrange(3) * 9) + passage + words(-seed, rng.randrange(9))
        )
    docs_df = documents(spark, [(i, " ".join(text)) for i, text in enumerate(texts)])
    overlaps_df = find_overlaps(
        docs_df, benchmark(spark, [(i, " ".join(w)) for i, w in enumerate(items)])
    )
    expected = [
        (i, j)
        for i, t in enumerate(texts)
        for j, w in enumerate(items)
        if overlaps(t, w)
    ]
    assert 50 < len(expected) < 250
    assert_same_rows(overlaps_df.select("doc_id", "item_id"), expected)


def test_locates_passage_ignoring_case_and_punctuation(spark):
    item = words(-1, 30)
    passage = ", ".join([*item[:14], "changed", *item[15:]]).upper()
    text = f"🙂 {make_prose(5, 40_000)} {passage}."
    items_df = benchmark(spark, [(7, " ".join(item)), (8, " ".join(item))])
    start = text.index(passage)
    expected = [(1, item_id, start, start + len(passage), 30, 13) for item_id in (7, 8)]
    assert_same_rows(find_overlaps(documents(spark, [(1, text)]), items_df), expected)


def test_counts_all_items_sharing_a_passage(spark, no_broadcast):
    shared = words(1, 60)
    items = [(i, " ".join(words(10 + i, 5 * i) + shared)) for i in (1, 2, 3)]
    items = benchmark(
        spark, [*items, items[0], (None, items[0][1]), (4, make_prose(4))]
    )
    docs_df = documents(spark, [(1, " ".join(shared[20:40])), (2, make_prose(2))])
    assert_same_rows(
        flag_contaminated(docs_df, items), [(1, True, 4, 20, 0), (2, False, 0, 0, 0)]
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate rows passed to each context comparison."""
    counts = []
    original_candidates = decontamination._candidates

    def spy_candidates(*args):
        candidates_df = original_candidates(*args)
        counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(decontamination, "_candidates", spy_candidates)
    return counts


def as_rows(texts):
    return [(row_id, " ".join(text)) for row_id, text in enumerate(texts)]


def test_secondary_join_keys_preserve_all_overlaps(spark, monkeypatch):
    rng = random.Random(2)
    items = [words(-n, n) for n in (7, 11, 12, 13, 30)]
    texts = []
    for seed in range(100, 400):
        passage = [
            word if rng.random() > 0.15 else "other" for word in rng.choice(items)
        ]
        texts.append(
            words(seed, rng.randrange(3)) + passage + words(-seed, rng.randrange(3))
        )
    input_dfs = documents(spark, as_rows(texts)), benchmark(spark, as_rows(items))
    seed_only_overlaps = find_overlaps(*input_dfs).collect()
    monkeypatch.setattr(decontamination, "MOST_CONTEXTS", 0)
    assert len(seed_only_overlaps) > 100
    assert_same_rows(find_overlaps(*input_dfs), seed_only_overlaps)


@pytest.mark.parametrize("stem_words", [6, 8])
def test_shared_prefix_keeps_candidate_count_linear(spark, compared, stem_words):
    prefix = "which of the following is the most likely".split()[:stem_words]
    items = [prefix + words(i, 12) for i in range(2000)]
    texts = [words(-i - 5000, 9) + prefix + words(i + 9000, 12) for i in range(1000)]
    for i in range(0, 1000, 50):
        texts[i][9:] = [*prefix, "one", "two", *items[i][stem_words + 2 :]]

    # All other words are random, so only windows aligned on the prefix can reach 11 matches.
    matches = (
        np.array([text[9:22] for text in texts])[:, None] == np.array(items)[:, :13]
    )
    expected = np.argwhere(matches.sum(axis=2) >= 11).tolist()
    assert len(expected) >= 20 and all(
        overlaps(texts[i], items[j]) for i, j in expected
    )
    overlaps_df = find_overlaps(
        documents(spark, as_rows(texts)), benchmark(spark, as_rows(items))
    )
    assert_same_rows(overlaps_df.select("doc_id", "item_id"), expected)
    assert compared[0] < 10_000


def test_leaked_passage_shared_by_all_items_produces_few_candidates(spark, compared):
    items = [words(1, 14) + words(10 + i, 8) for i in range(500)]
    texts = [words(1, 14) + words(-1000 - i, 8) for i in range(200)] + [words(2, 30)]
    clean_df = drop_contaminated(
        documents(spark, as_rows(texts)), benchmark(spark, as_rows(items))
    )
    assert [row.doc_id for row in clean_df.collect()] == [200] and compared[
        0
    ] < 50 * 200


def test_short_items_require_full_match_and_are_counted_separately(spark):
    items_df = benchmark(
        spark, [(1, "Why?"), (2, "what is two plus two"), (3, "is it two plus")]
    )
    docs_df = documents(
        spark,
        [(1, f"{make_prose(1)} What is two plus two, and why?"), (2, "what is two")],
    )
    overlaps_df = find_overlaps(docs_df, items_df).select(
        "doc_id", "item_id", "n_words"
    )
    assert_same_rows(overlaps_df, [(1, 1, 1), (1, 2, 5)])
    assert_same_rows(
        flag_contaminated(docs_df, items_df), [(1, False, 0, 0, 2), (2, False, 0, 0, 0)]
    )
    assert [
        row.doc_id
        for row in drop_contaminated(docs_df, items_df, min_words=5).collect()
    ] == [2]


def test_handles_edge_case_rows(spark):
    items = [(None, make_prose(-1, 20)), (1, None), (2, ""), (3, "ka lo")]
    items = benchmark(spark, items + items)
    contaminated_rows = [
        (1, make_prose(-1, 20)),
        (1, make_prose(-1, 20)),
        (None, make_prose(-1, 20)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, edge_case_rows() + contaminated_rows)
    )

    clean_df = drop_contaminated(docs_df, items)
    assert clean_df.dtypes == docs_df.dtypes
    assert_same_rows(clean_df.select("doc_id", "text"), edge_case_rows())
    flagged_df = flag_contaminated(docs_df, items)
    assert flagged_df.count() == docs_df.count()
    expected = [(1, True, 1, 20, 0), (None, True, 1, 20, 0)] * 2
    assert_same_rows(flagged_df.filter("contaminated"), expected)
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == docs_df.count()
