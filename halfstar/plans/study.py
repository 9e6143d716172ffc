"""End-to-end study pipelines: from archives to model scores, and from tables to a report."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit

from halfstar.functions.text import release_year
from halfstar.operators import profiling
from halfstar.operators.effects import fit_effects
from halfstar.operators.facts import attach_catalogue, is_usable
from halfstar.operators.rows import union_by_name, split_by_condition
from halfstar.operators.sampling import SAMPLE_FRACTION, DEFAULT_SEED
from halfstar.operators.splitting import Splits, union_labelled_splits, nested_split
from halfstar.operators.tuning import (
    DEFAULT_GRID_RANGE,
    compare_steps,
    build_comparison_table,
    fit_final_model,
    build_lambda_grid,
    sweep_penalty,
)
from halfstar.plans.ingest import load_export
from halfstar.plans.inputs import catalogue, store_splits, get_study_splits
from halfstar.plans.profiles import SplitProfile, first_rows
from halfstar.runtime import run_concurrently, literal_table, resolve_output_dir
from halfstar.sources.archives import MEMBERS
from halfstar.sources.store import TableSet
from halfstar.sources.tables import RATING_COLUMNS, loaded_tables

Tables = dict[str, DataFrame]


def run_rating_study(
    spark: SparkSession,
    archive_dir: str,
    out_dir: str | None = None,
    members: Sequence[str] = MEMBERS,
    seed: int = DEFAULT_SEED,
    fraction: float = SAMPLE_FRACTION,
    grid: Sequence[float] = DEFAULT_GRID_RANGE,
) -> DataFrame:
    """Run the study on a folder of zip archives; return the five model scores and the final score.

    Each stage writes its tables under a fingerprint of the input archives and the options it
    depends on, so an interrupted run resumes after its last completed stage. Changing `grid` reruns
    only the fits, changing `seed` or `fraction` also reruns the split, and changed input reruns
    all stages.
    """
    out_dir, penalties = resolve_output_dir(spark, out_dir), build_lambda_grid(*grid)
    export = load_export(spark, archive_dir, out_dir, members)
    split_tag = f"{export.tag()}-{seed}-{fraction}"
    fit_tag = f"{split_tag}-{penalties[0]}-{penalties[-1]}-{len(penalties)}"

    def run_stage(name: str, tag: str, build: Callable[[], Tables]) -> TableSet:
        return TableSet(spark, f"{out_dir}/{name}").ensure(tag, build)

    split_tables = run_stage(
        "splits", split_tag, lambda: _split_export(export, seed, fraction)
    )
    splits = Splits(**split_tables.read_all())
    _, test_results, holdout_results = run_concurrently(
        spark,
        lambda: run_stage(
            "checks",
            split_tag,
            lambda: _check_split_missing_values(splits, export.read("catalogue")),
        ),
        lambda: run_stage(
            "model_comparison", fit_tag, lambda: _compare_on_test(splits, penalties)
        ),
        lambda: run_stage(
            "final_score", fit_tag, lambda: _score_on_holdout(splits, penalties)
        ),
    )
    result = run_stage(
        "result",
        fit_tag,
        lambda: _build_score_table(test_results, holdout_results, splits),
    )
    return result.read("scores").orderBy("step")


def publish_study_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grid: Sequence[float] = DEFAULT_GRID_RANGE,
) -> DataFrame:
    """Write all report tables from a single split and return their key metrics.

    The tables atomically replace those of any previous report.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    penalties = build_lambda_grid(*grid)
    splits = get_study_splits(spark, data_dir)
    movies = catalogue(spark, data_dir)
    return _collect_key_metrics(_write_report(splits, movies, penalties, out_dir))


def report_from_archives(
    spark: SparkSession,
    archive_dir: str,
    out_dir: str | None = None,
    members: Sequence[str] = MEMBERS,
    seed: int = DEFAULT_SEED,
    fraction: float = SAMPLE_FRACTION,
    grid: Sequence[float] = DEFAULT_GRID_RANGE,
) -> DataFrame:
    """Build all report tables from a folder of zip archives and return their metrics.

    The loaded ratings and catalogue are also written, so `out_dir` can be the input folder of
    other jobs. Invalid archives, malformed lines and incomplete rows are quarantined.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    penalties = build_lambda_grid(*grid)
    export = load_export(spark, archive_dir, out_dir, members)
    incomplete_df, valid_df = split_by_condition(export.read("ratings"), is_usable())
    tables = {
        "ratings": valid_df.select(*RATING_COLUMNS),
        "movies": export.read("catalogue"),
    }
    stored_tables = loaded_tables(spark, out_dir).replace(
        tables | {"incomplete_rows": incomplete_df}
    )
    ratings, movies = stored_tables.read_all(list(tables)).values()

    splits = nested_split(
        attach_catalogue(ratings, movies, "movie_year"), seed, fraction=fraction
    )
    report = _write_report(splits, movies, penalties, out_dir)
    return union_by_name(
        _collect_key_metrics(report),
        _unpivot_column_metrics(
            "structure", report.read("structure"), ("n_rows", "n_distinct")
        ),
        _unpivot_column_metrics(
            "summary", report.read("column_summary"), profiling.SUMMARY_COLUMNS[1:]
        ),
    )


def run_configured_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    fraction: float = SAMPLE_FRACTION,
    grid: Sequence[float] = DEFAULT_GRID_RANGE,
) -> DataFrame:
    """Split, tune, compare and score with a custom seed, holdout fraction and penalty grid.

    `grid` is `(start, stop, step)`. All stages read the splits written by this run, and no output
    of a previous run is reused. Returns `[stage, step, lam, n_fit, n_scored, rmse]`.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    penalties = build_lambda_grid(*grid)
    splits = store_splits(spark, data_dir, out_dir, seed, fraction)
    test_tuned, holdout_tuned, unregularized, n_train, n_test = run_concurrently(
        spark,
        lambda: fit_final_model(splits, "test", penalties),
        lambda: fit_final_model(splits, "holdout", penalties),
        lambda: None if 0 in penalties else fit_effects(splits.train, lam=0.0),
        splits.train.count,
        splits.test.count,
    )
    test_scores = {
        "lambda_sweep": zip(penalties, test_tuned.sweep.trials.scores),
        "compare_models": [
            (score.lam, score.rmse)
            for score in compare_steps(
                test_tuned.sweep, splits.test, plain=unregularized
            )
        ],
    }
    rows = [
        (stage, step, lam, n_train, n_test, rmse)
        for stage, scores in test_scores.items()
        for step, (lam, rmse) in enumerate(scores, start=1)
    ]
    for stage, final in (
        ("final_evaluation", test_tuned),
        ("final_evaluation_holdout_tuned", holdout_tuned),
    ):
        if final.n_holdout:
            rows.append(
                (stage, 1, final.model.lam, final.model.n, final.n_holdout, final.rmse)
            )

    schema = (
        "stage STRING, step INT, lam DOUBLE, n_fit BIGINT, n_scored BIGINT, rmse DOUBLE"
    )
    tables = {
        "inner_curve": test_tuned.sweep.curve(),
        "outer_curve": holdout_tuned.sweep.curve(),
        "scores": literal_table(spark, rows, schema),
    }
    return TableSet(spark, f"{out_dir}/configured_study").replace(tables).read("scores")


def recheck_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a robustness check with a different seed, a 20% holdout and penalties from 1 to 20."""
    return run_configured_study(
        spark, data_dir, out_dir, seed=2, fraction=0.2, grid=(1, 20, 0.5)
    )


def _write_report(
    splits: Splits, movies: DataFrame, penalties: Sequence[float], out_dir: str
) -> TableSet:
    spark = movies.sparkSession
    table_groups = run_concurrently(
        spark,
        lambda: _score_on_holdout(splits, penalties),
        lambda: _compare_on_test(splits, penalties),
        lambda: _describe_data(splits, movies),
    )
    tables = {name: table for group in table_groups for name, table in group.items()}
    year_step = tables["comparison"].filter(col("method") == "movie_user_year")
    tables["improvement"] = year_step.select(lit("year").alias("effect"), "ratio")
    return TableSet(spark, f"{out_dir}/report").replace(tables)


def _unpivot_column_metrics(
    section: str, profile: DataFrame, metric_cols: Sequence[str]
) -> DataFrame:
    numeric_df = profile.withColumns(
        {name: col(name).cast("double") for name in metric_cols}
    )
    unpivoted_df = numeric_df.unpivot(
        ["split", "column_name"], list(metric_cols), "measure", "value"
    )
    label = concat_ws("/", "split", "column_name", "measure")
    return unpivoted_df.select(
        lit(section).alias("section"), label.alias("label"), "value"
    )


def _split_export(export: TableSet, seed: int, fraction: float) -> Tables:
    movie_year = release_year("title").alias("movie_year")
    ratings = (
        export.read("ratings").filter(is_usable()).select(*RATING_COLUMNS, movie_year)
    )
    return nested_split(ratings, seed, fraction=fraction)._asdict()


def _check_split_missing_values(splits: Splits, movies: DataFrame) -> Tables:
    profile = SplitProfile(splits.dev, splits.holdout, movies)
    return {"missing_values": profile.by(profiling.missing_values)}


def _describe_data(splits: Splits, movies: DataFrame) -> Tables:
    profile = SplitProfile(splits.dev, splits.holdout, movies)
    row_counts = {
        name: df.agg(count("*").alias("n")) for name, df in splits._asdict().items()
    }
    return {
        "split_rows": union_labelled_splits(**row_counts),
        "structure": profile.by(profiling.describe_structure),
        "first_rows": first_rows(splits.dev, splits.holdout, movies),
        "column_summary": profile.by(profiling.summarize_columns),
        "missing_values": profile.by(profiling.missing_values),
        "year_counts": profiling.count_by_category(splits.dev, "movie_year"),
        "histogram": profiling.histogram(splits.dev, "rating"),
    }


def _compare_on_test(splits: Splits, penalties: Sequence[float]) -> Tables:
    sweep = sweep_penalty(splits.train, splits.test, penalties)
    unregularized = None if 0 in penalties else fit_effects(splits.train, lam=0.0)
    comparison = build_comparison_table(
        sweep.spark, compare_steps(sweep, splits.test, plain=unregularized)
    )
    return {"inner_curve": sweep.curve(), "comparison": comparison}


def _score_on_holdout(splits: Splits, penalties: Sequence[float]) -> Tables:
    final = fit_final_model(splits, "holdout", penalties)
    sweep = final.sweep
    score = literal_table(
        sweep.spark, [(sweep.best_lam, final.rmse)], "lam DOUBLE, rmse DOUBLE"
    )
    return {"outer_curve": sweep.curve(), "final": score}


def _build_score_table(
    test_results: TableSet, holdout_results: TableSet, splits: Splits
) -> Tables:
    comparison = test_results.read("comparison")
    final = holdout_results.read("final")
    n_steps, n_train, n_test, n_holdout = run_concurrently(
        test_results.spark, comparison.count, *(df.count for df in splits)
    )

    def with_row_counts(scores: DataFrame, n_fit: int, n_scored: int) -> DataFrame:
        count_cols = {
            "n_fit": lit(n_fit).cast("bigint"),
            "n_scored": lit(n_scored).cast("bigint"),
        }
        return scores.withColumns(count_cols).select(
            "step", "method", "lam", *count_cols, "rmse"
        )

    last_step = final.withColumns({"step": lit(n_steps + 1), "method": lit("final")})
    scores = union_by_name(
        with_row_counts(comparison, n_train, n_test),
        with_row_counts(last_step, n_train + n_test, n_holdout),
    )
    return {"scores": scores}


def _collect_key_metrics(report: TableSet) -> DataFrame:
    """Return the stored report's key metrics as `[section, label, value]`."""

    def format_decimal(col_name: str, scale: int) -> Column:
        return col(col_name).cast(f"decimal(38, {scale})").cast("string")

    metric_specs = {
        "split_rows": (col("split"), "n"),
        "year_counts": (coalesce("movie_year", lit("none")), "n"),
        "histogram": (format_decimal("center", 1), "n"),
        "inner_curve": (format_decimal("lam", 2), "rmse"),
        "comparison": (col("method"), "rmse"),
        "improvement": (col("effect"), "ratio"),
        "outer_curve": (format_decimal("lam", 2), "rmse"),
        "final": (col("measure"), "amount"),
    }
    tables = report.read_all(list(metric_specs))
    tables["final"] = tables["final"].unpivot([], ["lam", "rmse"], "measure", "amount")
    return union_by_name(
        *(
            tables[section]
            .select(lit(section), label, col(value_col).cast("double"))
            .toDF("section", "label", "value")
            for section, (label, value_col) in metric_specs.items()
        )
    )
