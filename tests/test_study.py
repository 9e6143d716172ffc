"""Test that the study gives the same results from archives and tables, and resumes on failure."""

import pytest

from halfstar.plans import models_sql, profiles_sql, serving, study, study_sql
from halfstar.plans.inputs import get_study_splits, usable_ratings
from halfstar.plans.inputs_sql import FACTS, covered_split_sql
from halfstar.plans.recommendations_sql import RECOMMEND_UNSEEN_MOVIES
from halfstar.sources.store import TableSet
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_sorted_rows,
    run_sql,
    read_table_rows,
    write_tables,
    make_zip_archive,
)

SCORES_SQL = f"""
WITH {models_sql.COMPARED}, {models_sql.HOLDOUT_TUNED}
SELECT step, method, lam, (SELECT count(*) FROM train) AS n_fit,
    (SELECT count(*) FROM test) AS n_scored, rmse
FROM comparison
UNION ALL
SELECT 6, 'final', max(lam), (SELECT count(*) FROM dev), (SELECT count(*) FROM holdout), max(rmse)
FROM holdout_tuned"""


def export(data_dir, archive_dir, n_volumes=3):
    """Export the `ratings` and `movies` tables, split across `n_volumes` zip archives."""

    def serialize_table(table, volume):
        rows = read_table_rows(data_dir, table)[volume::n_volumes]
        return "\n".join("::".join(map(str, row)) for row in rows).encode()

    archive_dir.mkdir()
    for volume in range(n_volumes):
        content = make_zip_archive(
            serialize_table("ratings", volume), serialize_table("movies", volume)
        )
        (archive_dir / f"export-{volume}.zip").write_bytes(content)
    return str(archive_dir)


def test_resumed_study_skips_completed_stages(spark, odd_dir, tmp_path, monkeypatch):
    archive_dir = export(odd_dir, tmp_path / "in")
    out_dir = tmp_path / "out"

    def raise_error(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(study, "fit_final_model", raise_error)
        study.run_rating_study(spark, archive_dir, out_dir)
    scores_df = study.run_rating_study(spark, archive_dir, out_dir)

    assert_matches_sql(scores_df, odd_dir, SCORES_SQL)
    version_counts = {
        stage.name: len(list(stage.iterdir())) for stage in out_dir.iterdir()
    }
    stages = ["export", "splits", "checks", "model_comparison", "final_score", "result"]
    assert version_counts == dict.fromkeys(stages, 1)
    assert TableSet(spark, out_dir / "final_score").read("outer_curve").count() == 41
    assert TableSet(spark, out_dir / "checks").read("missing_values").count() == 12


def test_changed_options_rerun_only_dependent_stages(spark, odd_dir, tmp_path):
    archive_dir = export(odd_dir, tmp_path / "in")
    out_dir = tmp_path / "out"
    for seed, grid in ((1, (3, 3, 1)), (2, (3, 3, 1)), (2, (1, 20, 0.5))):
        scores_df = study.run_rating_study(
            spark, archive_dir, out_dir, seed=seed, fraction=0.2, grid=grid
        )

    splits_sql = f"""{FACTS}, {covered_split_sql("facts", "dev", "holdout", "outer", 2, 5)},
        {covered_split_sql("dev", "train", "test", "inner", 2, 5)}"""
    query = SCORES_SQL.replace(models_sql.SPLITS, splits_sql)
    wider_grid_query = query.replace("variant / 4", "(variant / 2 + 1)").replace(
        "(41)", "(39)"
    )
    assert_matches_sql(scores_df, odd_dir, wider_grid_query)
    version_counts = {
        stage.name: len(list(stage.iterdir())) for stage in out_dir.iterdir()
    }
    model_version_counts = dict.fromkeys(
        ["model_comparison", "final_score", "result"], 3
    )
    assert (
        version_counts == {"export": 1, "splits": 2, "checks": 2} | model_version_counts
    )


def test_study_without_archives_has_no_scores(spark, empty_dir, tmp_path):
    assert_matches_sql(
        study.run_rating_study(spark, str(tmp_path)), empty_dir, SCORES_SQL
    )


def test_report_from_archives_writes_full_report_and_input_tables(
    spark, odd_dir, tmp_path
):
    out_dir = str(tmp_path / "out")
    metrics_df = study.report_from_archives(
        spark, export(odd_dir, tmp_path / "in"), out_dir
    )

    stored_tables = TableSet(spark, f"{out_dir}/tables").read_all(["ratings", "movies"])
    rows_by_table = {name: df.collect() for name, df in stored_tables.items()}
    loaded_dir = write_tables(tmp_path / "loaded", **rows_by_table)
    assert_same_rows(usable_ratings(spark, out_dir), usable_ratings(spark, odd_dir))
    expected = to_sorted_rows(run_sql(loaded_dir, study_sql.PUBLISH_STUDY_REPORT))
    summary_columns = "n_missing min_value q1 median mean q3 max_value"
    for section, query, metric_columns in (
        ("structure", profiles_sql.DESCRIBE_SPLITS, "n_rows n_distinct"),
        ("summary", profiles_sql.SUMMARIZE_SPLITS, summary_columns),
    ):
        for row in run_sql(loaded_dir, query).to_pylist():
            for name in metric_columns.split():
                value = None if row[name] is None else float(row[name])
                expected.append(
                    (section, f"{row['split']}/{row['column_name']}/{name}", value)
                )
    assert_same_rows(metrics_df, expected)
    report = TableSet(spark, f"{out_dir}/report")
    assert (
        report.read("first_rows").count() == report.read("missing_values").count() == 12
    )


def test_study_and_downstream_jobs_use_configured_options(spark, odd_dir, tmp_path):
    tables = {name: read_table_rows(odd_dir, name) for name in ("ratings", "movies")}
    data_dir = write_tables(tmp_path, **tables)
    scores_df = study.recheck_study(spark, data_dir, out_dir=data_dir)

    splits_sql = f"""{FACTS}, {covered_split_sql("facts", "dev", "holdout", "outer", 2, 5)},
        {covered_split_sql("dev", "train", "test", "inner", 2, 5)}"""
    split_sizes_sql = "(SELECT count(*) FROM train), (SELECT count(*) FROM test)"
    final_evaluation_sql = models_sql.FINAL_EVALUATION.replace(
        models_sql.SPLITS, splits_sql
    )
    query = f"""
        WITH {splits_sql}, {models_sql.comparison("train", "test")}, {models_sql.HOLDOUT_TUNED}
        SELECT 'lambda_sweep', (2 * lam - 1)::INT, lam, {split_sizes_sql}, rmse FROM tuned_curve
        UNION ALL SELECT 'compare_models', step, lam, {split_sizes_sql}, rmse FROM comparison
        UNION ALL SELECT 'final_evaluation', 1, lam, n_dev, n_holdout, rmse FROM ({final_evaluation_sql})
        UNION ALL SELECT 'final_evaluation_holdout_tuned', 1, lam, (SELECT count(*) FROM dev),
            n_holdout, rmse FROM holdout_tuned"""
    wider_grid_query = query.replace("variant / 4", "(variant / 2 + 1)").replace(
        "(41)", "(39)"
    )
    assert_same_rows(scores_df, run_sql(data_dir, wider_grid_query))

    assert_same_rows(TableSet(spark, f"{data_dir}/splits").read("options"), [(2, 0.2)])
    assert (
        TableSet(spark, f"{data_dir}/configured_study").read("outer_curve").count()
        == 39
    )
    expected_holdout = run_sql(
        data_dir, f"WITH {splits_sql} SELECT user_id, movie_id FROM holdout"
    )
    assert_same_rows(
        get_study_splits(spark, data_dir).holdout.select("user_id", "movie_id"),
        expected_holdout,
    )


def test_default_options_match_standalone_jobs(spark, odd_dir):
    scores_df = study.run_configured_study(spark, odd_dir)
    final_stages = "final_evaluation", "final_evaluation_holdout_tuned"
    for stage in ("lambda_sweep", "compare_models", *final_stages):
        expected = run_sql(odd_dir, getattr(models_sql, stage.upper())).select(
            ["lam", "rmse"]
        )
        assert_same_rows(
            scores_df.filter(f"stage = '{stage}'").select("lam", "rmse"), expected
        )


def test_site_update_merges_all_sources_and_is_idempotent(spark, tmp_path):
    ratings = [
        (1, 10, 2.0, 5),
        (1, 10, 2.0, 5),
        (2, 11, 4.0, 5),
        (2, None, 4.0, 5),
        (3, 99, 1.0, 5),
    ]
    feed = [(7, 1, 10, 5.0, 4, None), (8, 2, 11, 4.5, 5, None)]
    movies = [(10, "Old (1990)", "A"), (11, "Kept (1991)", "B")]
    data_dir = write_tables(
        tmp_path / "in", ratings=ratings, movies=movies, rating_feed=feed
    )
    files = {
        "ratings/a.dat": "4::12::3.5::9\n1::10::3::6\nbroken\n",
        "movies/a.dat": "10::First (1992)::A\n12::New (1991)::C\nno id::x::y\n",
        "movies/b.dat": "10::Wrong (1993)::A\n10::Last (1994)::A\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)

    expected_ratings = [
        (1, 10, 3.0, 6),
        (2, 11, 4.5, 5),
        (3, 99, 1.0, 5),
        (4, 12, 3.5, 9),
    ]
    expected_movies = [(10, "Last (1994)", "A"), movies[1], (12, "New (1991)", "C")]
    merged_dir = write_tables(
        tmp_path / "merged", ratings=expected_ratings, movies=expected_movies
    )
    query = f"""SELECT user_id, rank, movie_id, title, prediction
        FROM ({RECOMMEND_UNSEEN_MOVIES}) JOIN movies USING (movie_id)"""
    job_dirs = (
        str(tmp_path / "ratings"),
        str(tmp_path / "movies"),
        data_dir,
        tmp_path / "out",
    )
    for _ in range(2):
        assert_matches_sql(serving.run_site_update(spark, *job_dirs), merged_dir, query)
    stored_tables = TableSet(spark, tmp_path / "out/tables").read_all()
    assert_same_rows(stored_tables["ratings"], expected_ratings)
    assert_same_rows(stored_tables["movies"], expected_movies)
    assert [
        stored_tables[f"rejected_{kind}_lines"].count()
        for kind in ("rating", "catalogue")
    ] == [1, 1]
