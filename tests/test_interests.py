"""Test that truncated candidate lists give the same recommendations as the full lists."""

import random

from halfstar.learning import interests
from halfstar.runtime import literal_table
from tests.support import assert_same_rows


def test_candidate_pruning_preserves_recommendations_and_reduces_shuffle(
    spark, monkeypatch, task_metrics
):
    rng = random.Random(1)
    movies = [
        (i, "t", "|".join(rng.sample("abcdefgh", i % 4)) or None) for i in range(80)
    ]
    movies = [*movies, (80, "t", "rare")]
    catalogue = literal_table(
        spark, movies, "movie_id BIGINT, title STRING, genres STRING"
    )
    rated_pairs = [
        (user, rng.randrange(85))
        for user in range(1, 1000)
        for _ in range(1 + user % 8)
    ]
    rated_pairs += [(0, movie) for movie in range(77)]
    rows = [(*pair, rng.choice([2.0, 5.0])) for pair in rated_pairs]
    train = literal_table(spark, rows, "user_id BIGINT, movie_id BIGINT, rating DOUBLE")

    def recommend_with_metrics():
        with task_metrics() as tasks:
            recommendations = interests.recommend_by_interest(
                train, catalogue
            ).collect()
        return recommendations, sum(task.rows_shuffled for task in tasks)

    monkeypatch.setattr(interests, "HEAD_MARGIN", 8)
    pruned_result, pruned_shuffle_rows = recommend_with_metrics()
    monkeypatch.setattr(interests, "MOST_HEAD_MOVIES", 0)
    full_result, full_shuffle_rows = recommend_with_metrics()
    assert_same_rows(pruned_result, full_result)
    assert (
        len(pruned_result) == 999 * 10 + 4
        and pruned_shuffle_rows < full_shuffle_rows / 4
    )
