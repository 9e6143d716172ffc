"""Jobs that publish the model, refresh it and serve predictions.

All jobs share the model in `<out_dir>/model`. If it does not exist, it is fitted and saved first.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from halfstar.functions.numbers import SIGNIFICANT_DECIMALS, snap_to_zero
from halfstar.operators.effects import DEFAULT_PENALTY, TERM_BY_KEY, EffectsModel
from halfstar.operators.facts import attach_catalogue, is_usable
from halfstar.operators.joins import semi_join, anti_join
from halfstar.operators.merging import get_latest_catalogue, current_ratings
from halfstar.operators.recommending import recommend_top_unrated
from halfstar.operators.rows import union_by_name, split_by_condition
from halfstar.operators.serving import (
    fit_on_log,
    fold_in,
    load_model,
    model_changes,
    model_rows,
    model_tables,
    save_model,
    score_pairs,
    try_model,
)
from halfstar.plans.inputs import catalogue, read_usable_feed, usable_ratings
from halfstar.runtime import (
    literal_table,
    map_concurrently,
    materialize,
    resolve_output_dir,
)
from halfstar.sources.delimited import (
    identify_catalogue_lines,
    read_ordered_lines,
    read_ratings,
)
from halfstar.sources.store import Table, TableSet, add_prefix
from halfstar.sources.tables import RATING_COLUMNS, loaded_tables, read_table


def publish_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit the regularised model on all ratings, save it and return the saved parameters."""
    log = usable_ratings(spark, data_dir)
    movies = catalogue(spark, data_dir)
    return model_rows(
        _save_and_reload_model(
            spark, fit_on_log(log, movies, lam), resolve_output_dir(spark, out_dir)
        )
    )


def run_site_update(
    spark: SparkSession,
    rating_dir: str,
    catalogue_dir: str,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Merge incoming files and the rating feed, refit the model and write new recommendations.

    Keeps the last catalogue line per movie, with files ordered by path, and the latest rating per
    user and movie. Each run builds on the tables that the previous run wrote to `out_dir`. The job
    is idempotent, so an interrupted run can safely be retried.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    site_tables = loaded_tables(spark, out_dir)
    ratings, movies = (
        (
            site_tables.read(name)
            if site_tables.exists()
            else read_table(spark, data_dir, name)
        )
        for name in ("ratings", "movies")
    )
    parsed_ratings = read_ratings(spark, rating_dir)
    sources = (
        ratings,
        read_table(spark, data_dir, "rating_feed"),
        parsed_ratings.accepted,
    )
    all_ratings = union_by_name(*(df.select(*RATING_COLUMNS) for df in sources))
    incomplete, usable = split_by_condition(all_ratings, is_usable())
    parsed_catalogue = identify_catalogue_lines(
        materialize(read_ordered_lines(spark, catalogue_dir))
    )
    movie_updates = materialize(
        get_latest_catalogue(parsed_catalogue.accepted, ["position"])
    )
    site_tables.replace(
        {
            "ratings": current_ratings(usable),
            "movies": union_by_name(
                movies.join(movie_updates, "movie_id", "left_anti"), movie_updates
            ),
            "incomplete_rows": incomplete,
            "rejected_rating_lines": parsed_ratings.rejected,
            "rejected_catalogue_lines": parsed_catalogue.rejected,
        }
    )

    ratings, movies = site_tables.read_all(["ratings", "movies"]).values()
    model = _save_and_reload_model(spark, fit_on_log(ratings, movies), out_dir)
    recommendations = recommend_top_unrated(model, ratings, movies, k)
    # Most users get the same few movies, so the filtered title lookup is small enough to broadcast.
    recommended_movies = materialize(
        semi_join(movies, materialize(recommendations.select("movie_id").distinct()))
    )
    recommendations = attach_catalogue(recommendations, recommended_movies, "title")
    recommendations = recommendations.select(
        "user_id", "rank", "movie_id", "title", "prediction"
    )
    return Table(spark, f"{out_dir}/recommendations").replace(recommendations)


def load_or_fit_model(spark: SparkSession, data_dir: str, out_dir: str) -> EffectsModel:
    """Load the model from `out_dir`, fitting and saving it first if it does not exist."""
    if TableSet(spark, _model_path(out_dir)).exists():
        return load_model(spark, _model_path(out_dir))
    log = usable_ratings(spark, data_dir)
    movies = catalogue(spark, data_dir)
    return _save_and_reload_model(spark, fit_on_log(log, movies), out_dir)


def refresh_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit the saved model on the log plus new feed ratings, and return the parameter changes.

    New ratings change the global mean and therefore every effect, so an exact refresh requires a
    full refit. `fold_in_newcomers` is a cheaper, incremental alternative between refreshes.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    old_model = load_or_fit_model(spark, data_dir, out_dir)
    log = usable_ratings(spark, data_dir)
    new_ratings = materialize(anti_join(_read_deduplicated_feed(spark, data_dir), log))
    new_model = fit_on_log(
        log.unionByName(new_ratings), catalogue(spark, data_dir), old_model.lam
    )
    return model_changes(old_model, _save_and_reload_model(spark, new_model, out_dir))


def promote_better_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: str = "2024-03-01",
) -> DataFrame:
    """Promote a retrained model only if it has a lower RMSE than the current one on unseen ratings.

    The candidate is trained on the log plus new feed ratings first received before `cut_off`, an
    ISO 8601 timestamp that defaults to UTC. Both models are evaluated on the remaining new ratings.
    The models and their comparison are written to `model_trial` before any promotion.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    cut_off_time = datetime.fromisoformat(cut_off)
    log = usable_ratings(spark, data_dir)
    movies = catalogue(spark, data_dir)
    grouped_feed = read_usable_feed(spark, data_dir).groupBy(*RATING_COLUMNS)
    new_ratings = materialize(
        anti_join(grouped_feed.agg(F.min("received_at").alias("received_at")), log)
    )
    is_before_cut_off = col("received_at") < cut_off_time.replace(
        tzinfo=cut_off_time.tzinfo or UTC
    )
    eval_df, new_train_df = (
        df.select(*RATING_COLUMNS)
        for df in split_by_condition(new_ratings, is_before_cut_off)
    )

    current = load_or_fit_model(spark, data_dir, out_dir)
    candidate = fit_on_log(log.unionByName(new_train_df), movies, current.lam)
    old_metrics, new_metrics = map_concurrently(
        spark, lambda m: try_model(m, eval_df, movies), [current, candidate]
    )
    should_promote = (
        None not in (old_metrics.rmse, new_metrics.rmse)
        and old_metrics.rmse - new_metrics.rmse > 10.0**-SIGNIFICANT_DECIMALS
    )
    comparison = literal_table(
        spark,
        [
            ("current", current.n, *old_metrics, not should_promote),
            ("candidate", candidate.n, *new_metrics, should_promote),
        ],
        "model STRING, n_fit BIGINT, n_scored BIGINT, n_cold BIGINT, rmse DOUBLE, live BOOLEAN",
    )
    table_set = TableSet(spark, f"{out_dir}/model_trial").replace(
        add_prefix("current", model_tables(spark, current))
        | add_prefix("candidate", model_tables(spark, candidate))
        | {"comparison": comparison}
    )
    if should_promote:
        save_model(spark, candidate, _model_path(out_dir))
    return table_set.read("comparison")


def fold_in_newcomers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add effects for new movies and users to the saved model without refitting existing ones."""
    out_dir = resolve_output_dir(spark, out_dir)
    feed = materialize(_read_deduplicated_feed(spark, data_dir))
    model, new_effects = fold_in(load_or_fit_model(spark, data_dir, out_dir), feed)
    save_model(spark, model, _model_path(out_dir))
    effect_col = snap_to_zero(col("effect")).alias("effect")
    return union_by_name(
        *(
            df.select(
                lit(TERM_BY_KEY[key]).alias("term"),
                col(key).alias("id"),
                "n",
                effect_col,
            )
            for key, df in new_effects.items()
        )
    )


def score_request_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a predicted rating for every request, flagging cold-start users and movies."""
    out_dir = resolve_output_dir(spark, out_dir)
    model = load_or_fit_model(spark, data_dir, out_dir)
    requests = read_table(spark, data_dir, "score_requests")
    scored = score_pairs(model, requests, catalogue(spark, data_dir))
    predictions = scored.drop("user_id", "movie_id", "requested_at")
    return Table(spark, f"{out_dir}/predictions").replace(predictions)


def _model_path(out_dir: str) -> str:
    return f"{out_dir}/model"


def _save_and_reload_model(
    spark: SparkSession, model: EffectsModel, out_dir: str
) -> EffectsModel:
    save_model(spark, model, _model_path(out_dir))
    return load_model(spark, _model_path(out_dir))


def _read_deduplicated_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_usable_feed(spark, data_dir).select(*RATING_COLUMNS).distinct()
