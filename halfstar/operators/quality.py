"""Data quality checks for the rating log, years parsed from titles, and dataset splits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    isnan,
    length,
    lit,
    split,
    try_element_at,
    when,
    zeroifnull,
)

from halfstar.functions.numbers import is_on_scale
from halfstar.functions.text import extract_year_candidates
from halfstar.functions.times import MAX_EPOCH_SECONDS
from halfstar.operators.effects import compute_group_totals
from halfstar.operators.joins import filter_known_keys, lookup_join
from halfstar.operators.rows import split_by_condition, repeat_rows
from halfstar.operators.splitting import Splits, union_labelled_splits
from halfstar.runtime import materialize, materialize_all
from halfstar.sources.tables import USER_MOVIE_KEY, RATING_COLUMNS

VALIDATION_RULES = ("missing", "off_scale", "bad_time", "unlisted", "copy")


@dataclass(frozen=True)
class ValidationResult:
    """Valid rows (`clean`) and invalid rows (`faulty`) with the `rules` they violate."""

    clean: DataFrame
    faulty: DataFrame

    def counts(self) -> DataFrame:
        """Return `[rule, n_rows]` for every rule, violated or not, and for `faulty` and `clean`."""
        labels_df = self.faulty.select(
            array_append("rules", "faulty").alias("rules")
        ).union(self.clean.select(lit(["clean"])))
        names = [*VALIDATION_RULES, "faulty", "clean"]
        totals = labels_df.agg(
            *(count_if(array_contains("rules", n)).alias(n) for n in names)
        )
        return totals.unpivot([], names, "rule", "n_rows")


def validate(ratings: DataFrame, movies: DataFrame) -> ValidationResult:
    """Split ratings into valid and invalid rows. Duplicates after the first violate `copy`."""
    rated_movie_ids = ratings.select("movie_id").dropna().distinct()
    row_counts, unmatched_ids = materialize_all(
        ratings.groupBy(*RATING_COLUMNS).agg(count("*").alias("_copies")),
        rated_movie_ids.join(movies, "movie_id", "left_anti").withColumn(
            "_unlisted", lit(True)
        ),
    )
    has_duplicates = col("_copies") > 1
    numbered = (
        row_counts.filter(~has_duplicates)
        .select(*RATING_COLUMNS, lit(0).alias("_copy"))
        .unionByName(repeat_rows(row_counts.filter(has_duplicates), "_copies", "_copy"))
    )
    validated = lookup_join(numbered, unmatched_ids, "movie_id").select(
        *RATING_COLUMNS, _violated_rules()
    )
    is_valid = col("rules") == ""
    return ValidationResult(
        validated.filter(is_valid).drop("rules"),
        validated.filter(~is_valid).withColumn("rules", split("rules", ",")),
    )


def _violated_rules() -> Column:
    rating, ts = col("rating"), col("ts")
    any_null = greatest(*(col(name).isNull() for name in RATING_COLUMNS))
    violations = {
        "missing": any_null | isnan(rating),
        "off_scale": ~isnan(rating) & ~is_on_scale(rating),
        "bad_time": ~ts.between(1, MAX_EPOCH_SECONDS),
        "unlisted": col("_unlisted"),
        "copy": col("_copy") > 0,
    }
    return concat_ws(
        ",", *(when(violations[rule], rule) for rule in VALIDATION_RULES)
    ).alias("rules")


def audit_years(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each movie's year candidates, their parse status, and its rating count."""
    candidates = col("candidates")
    n_candidates = coalesce(array_size(candidates), lit(0))
    first_candidate = get(candidates, 0)
    status = (
        when(n_candidates == 0, "missing")
        .when(n_candidates > 1, "ambiguous")
        .when(length(first_candidate) != 4, "odd")
        .otherwise("ok")
    )
    audited = movies.withColumn("candidates", extract_year_candidates("title")).select(
        "movie_id",
        first_candidate.alias("movie_year"),
        try_element_at(candidates, lit(-1)).alias("last_candidate"),
        n_candidates.alias("n_candidates"),
        status.alias("status"),
    )
    counts = ratings.groupBy("movie_id").agg(count("*").alias("n_ratings"))
    return audited.join(counts, "movie_id", "left").fillna({"n_ratings": 0})


def audit_split(splits: Splits) -> DataFrame:
    """Return size, share, cardinality, mean, cold-start and leakage metrics per non-empty split."""
    pair_totals = materialize(
        compute_group_totals(
            union_labelled_splits(**splits._asdict()), ["split", *USER_MOVIE_KEY]
        )
    )
    held_out, train = split_by_condition(pair_totals, col("split") == "train")
    n = F.sum("n")
    split_stats = pair_totals.groupBy("split").agg(
        n.alias("n"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
        (F.sum("total") / n).alias("mean_rating"),
    )
    covered = filter_known_keys(held_out, train, USER_MOVIE_KEY).unionByName(train)
    leaked = held_out.join(train, list(USER_MOVIE_KEY), "left_semi")
    return (
        split_stats.join(
            covered.groupBy("split").agg(n.alias("covered")), "split", "left"
        )
        .join(leaked.groupBy("split").agg(n.alias("leaked")), "split", "left")
        .select(
            "split",
            "n",
            (col("n") / pair_totals.agg(n).scalar()).alias("share"),
            "n_users",
            "n_movies",
            "mean_rating",
            (col("n") - zeroifnull("covered")).alias("n_uncovered"),
            zeroifnull("leaked").alias("n_leaked"),
        )
    )
