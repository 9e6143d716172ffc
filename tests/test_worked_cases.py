"""Test job results and stored tables against hand-computed values on small splits.

Two users rate one movie each, two stars above and below the mean of 3. With the penalty `lam`, a
prediction then lies `2 * (1 - (lam / (1 + lam)) ** 2)` from the mean. The test ratings lie 1.5 from
the mean, so the optimal penalty is 1.
"""

import hashlib
import itertools
import statistics

import pytest
from pyspark.sql.functions import col, lit
from halfstar.plans import experiments, ingest, maintenance, models, profiles
from halfstar.plans.splits import split_train_test_holdout
from halfstar.runtime import literal_table, map_concurrently
from halfstar.sources.store import Table, TableSet
from halfstar.sources.tables import SCHEMAS
from tests.support import assert_same_rows, write_tables

MOVIES = [(10, "Up (1999)", "A"), (20, "Down (1999)", "B")]


def make_symmetric_ratings(deviation, ts):
    return [(1, 10, 3.0 + deviation, ts), (2, 20, 3.0 - deviation, ts)]


SPLITS = {
    "train": make_symmetric_ratings(2, 1),
    "test": make_symmetric_ratings(1.5, 2),
    "holdout": make_symmetric_ratings(2, 3),
}


def write_tables_with_splits(spark, base_dir, splits, movies):
    ratings = [row for rows in splits.values() for row in rows]
    data_dir = write_tables(base_dir, ratings=ratings, movies=movies)
    split_train_test_holdout(spark, data_dir, data_dir)
    split_dfs = {
        name: literal_table(spark, rows, SCHEMAS["ratings"]).withColumn(
            "movie_year", lit("1999")
        )
        for name, rows in splits.items()
    }
    stored_splits = TableSet(spark, f"{data_dir}/splits")
    stored_splits.replace(split_dfs, stored_splits.tag())
    return data_dir


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory):
    return write_tables_with_splits(
        spark, tmp_path_factory.mktemp("worked"), SPLITS, MOVIES
    )


def expected_shrinkage_factor(lam_movie, lam_user):
    """Return the fraction of one rating's deviation explained by its movie and user effects."""
    return 1 - lam_movie / (1 + lam_movie) * lam_user / (1 + lam_user)


def expected_backfit_result(n_iterations):
    """Return the sum of both effects. Each converges to 2/7; the error falls 36x per iteration."""
    return (4 + 10 / 36**n_iterations) / 7


# Dev ratings deviate from the mean by 1.75; with a penalty of 1, the residual is 8/9.
CASES = {
    experiments.model_gain_significance: (
        "step gain lam",
        [(2, 2.0, 0.0), (3, 0.0, 0.0), (4, 0.0, 0.0), (5, 0.25, 1.0)],
    ),
    models.compare_models_on_holdout: (
        "step lam rmse",
        [
            (1, None, 2.0),
            (2, 0.0, 0.25),
            (3, 0.0, 0.25),
            (4, 0.0, 0.25),
            (5, 1.0, 4 / 9),
        ],
    ),
    experiments.largest_prediction_errors: (
        "user_id prediction movie_effect",
        [(1, 3 + 11 / 18, 1 / 3), (2, 3 - 11 / 18, -1 / 3)],
    ),
    experiments.tune_separate_penalties: (
        "lam_movie lam_user rmse is_best",
        [
            (*lams, abs(1.5 - 2 * expected_shrinkage_factor(*lams)), lams == (0, 0))
            for lams in itertools.product([0.0, 2.5, 5.0, 7.5, 10.0], repeat=2)
        ],
    ),
    experiments.compare_extra_effects: (
        "extra n_groups rmse ratio",
        [
            ("genres", 2, 71 / 108, 71 / 96),
            ("month", 1, 8 / 9, 1.0),
            ("age", 1, 8 / 9, 1.0),
        ],
    ),
    experiments.error_by_support: (
        "side bucket n plain_rmse shrunk_rmse",
        [("user", 1, 2, 0.5, 8 / 9), ("movie", 1, 2, 0.5, 8 / 9)],
    ),
    experiments.prediction_calibration: (
        "center n mean_prediction mean_rating rmse clamped_rmse",
        [
            (3.5, 1, 3 + 11 / 18, 4.5, 8 / 9, 8 / 9),
            (2.5, 1, 3 - 11 / 18, 1.5, 8 / 9, 8 / 9),
        ],
    ),
    experiments.backfit_rounds: (
        "round train_rmse test_rmse",
        [
            (n, 2 - expected_backfit_result(n), 1.5 - expected_backfit_result(n))
            for n in range(1, 11)
        ],
    ),
    profiles.attach_year_group_size: ("movie_year n", [("1999", 6)] * 6),
    profiles.ratings_per_release_year: ("movie_year n", [("1999", 4)]),
    profiles.preview_splits: ("split ts", [("dev", 1), ("dev", 2), ("holdout", 3)] * 2),
    profiles.describe_splits: (
        "split n_rows n_distinct",
        [
            ("dev", 4, 4),
            *[("dev", 4, 2)] * 5,
            *[("holdout", 2, 2)] * 5,
            ("holdout", 2, 1),
        ],
    ),
}


def test_jobs_match_hand_computed_results(spark, worked_dir):
    def check_job(job):
        columns, expected = CASES[job]
        assert_same_rows(job(spark, worked_dir).select(columns.split()), expected)

    map_concurrently(spark, check_job, CASES)


def test_every_seed_samples_one_row_from_each_of_four_strata(spark, worked_dir):
    stability_df = experiments.split_seed_stability(spark, worked_dir)
    sample_sizes_df = stability_df.select("seed", col("n_holdout") + col("n_returned"))
    assert_same_rows(sample_sizes_df, [(seed, 4) for seed in range(1, 6)])


def plain_rmse(train, test, lam):
    """Compute the additive model's RMSE in pure Python, assuming a single release year."""
    mu = statistics.mean(row[2] for row in train)
    effects = {}

    def get_group_keys(row):
        return ("movie", row[1]), ("user", row[0]), "year"

    def compute_residual(row):
        return row[2] - mu - sum(effects.get(key, 0) for key in get_group_keys(row))

    for factor_keys in zip(*map(get_group_keys, train)):
        for key in set(factor_keys):
            residuals = [
                compute_residual(row) for row in train if key in get_group_keys(row)
            ]
            effects[key] = sum(residuals) / (len(residuals) + lam)
    return statistics.mean(compute_residual(row) ** 2 for row in test) ** 0.5


def test_cross_validation_matches_separate_fit_per_fold(spark, worked_dir):
    dev, folds = SPLITS["train"] + SPLITS["test"], {}
    for row in dev:
        digest = hashlib.md5(f"1:fold:{row[0]}|{row[1]}|{row[3]}".encode()).hexdigest()
        folds.setdefault(int(digest[:8], 16) % 5, []).append(row)

    def compute_expected_row(lam):
        scores = [
            plain_rmse(set(dev) - set(fold), fold, lam) for fold in folds.values()
        ]
        return lam, statistics.mean(scores), statistics.stdev(scores)

    curve_df = experiments.cross_validate_lambda(spark, worked_dir).drop("is_best")
    assert_same_rows(curve_df, [compute_expected_row(step / 4) for step in range(41)])


def test_rejected_rows_are_stored(spark, tmp_path):
    lines = [(1, "m.dat", "10::Up (2000)::A"), (2, "m.dat", "no id::x::y")]
    ratings = [*SPLITS["train"], (3, None, 1.0, 1)]
    data_dir = write_tables(
        tmp_path / "in", ratings=ratings, movies=MOVIES, movie_lines=lines
    )
    ingest.build_rating_facts(spark, data_dir, tmp_path)
    maintenance.upsert_catalogue(spark, data_dir, tmp_path)

    assert_same_rows(
        TableSet(spark, tmp_path / "rating_facts").read("unusable"), ratings[2:]
    )
    rejected_df = Table(spark, tmp_path / "rejected_catalogue_lines").read()
    assert_same_rows(rejected_df.select("raw_line"), [("no id::x::y",)])
