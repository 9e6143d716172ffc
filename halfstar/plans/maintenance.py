"""Jobs that validate and update the stored rating log and catalogue."""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.operators.cores import compute_k_core, build_indexed_matrix
from halfstar.operators.joins import filter_known_keys, anti_join
from halfstar.operators.merging import (
    get_latest_catalogue,
    current_ratings,
    find_changes,
    add_merge_actions,
)
from halfstar.operators.quality import ValidationResult, audit_years, validate
from halfstar.plans.inputs import catalogue, read_usable_feed, usable_ratings
from halfstar.runtime import materialize, resolve_output_dir
from halfstar.sources.delimited import identify_catalogue_lines
from halfstar.sources.store import KeyedTable, Table, TableSet
from halfstar.sources.tables import USER_MOVIE_KEY, RATING_COLUMNS, read_table


def validate_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid ratings, quarantine invalid ones and return the row count per validation rule."""
    result = validate(
        read_table(spark, data_dir, "ratings"), catalogue(spark, data_dir)
    )
    table_set = TableSet(
        spark, f"{resolve_output_dir(spark, out_dir)}/validated_ratings"
    )
    table_set.replace({"clean": result.clean, "faulty": result.faulty})
    return ValidationResult(**table_set.read_all()).counts()


def audit_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag titles with a missing, ambiguous or malformed release year, with their rating counts."""
    return audit_years(
        catalogue(spark, data_dir), read_table(spark, data_dir, "ratings")
    )


def covered_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows whose user and movie both exist in the rating log."""
    feed = read_table(spark, data_dir, "rating_feed")
    log = read_table(spark, data_dir, "ratings")
    return filter_known_keys(feed, log, ["movie_id", "user_id"])


def append_new_feed_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append feed rows that are not yet in the stored rating log, and return the updated log.

    The first run initialises the log from the `ratings` table. Reruns are idempotent.
    """
    log_table = Table(spark, f"{resolve_output_dir(spark, out_dir)}/rating_log")
    if not log_table.exists():
        log_table.replace(
            read_table(spark, data_dir, "ratings").withColumn("origin", lit("log"))
        )
    feed = read_table(spark, data_dir, "rating_feed").select(*RATING_COLUMNS)
    log_table.append(
        anti_join(feed, log_table.read()).withColumn("origin", lit("feed"))
    )
    return log_table.read()


def merge_current_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert feed ratings into the table that holds the latest rating per user and movie.

    Conflicts are resolved by event time, regardless of arrival order. The first run initialises
    the table from the rating log.
    """
    table = KeyedTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/current_ratings", USER_MOVIE_KEY
    )
    if not table.exists():
        table.upsert(current_ratings(usable_ratings(spark, data_dir)))
    incoming = current_ratings(read_usable_feed(spark, data_dir))
    changes = materialize(
        find_changes(
            table.read(), incoming, USER_MOVIE_KEY, ["ts", "rating"], operator.gt
        )
    )
    table.upsert(changes.drop("action"))
    return add_merge_actions(table.read(), changes, USER_MOVIE_KEY)


def build_core_rating_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Write the k-core of the current ratings as an indexed matrix.

    Every user and movie in the result has at least `k` ratings.
    """
    matrix = build_indexed_matrix(
        compute_k_core(current_ratings(usable_ratings(spark, data_dir)), k)
    )
    table_set = TableSet(spark, f"{resolve_output_dir(spark, out_dir)}/core_matrix")
    return table_set.replace(matrix._asdict()).read("entries")


def upsert_catalogue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming catalogue lines into the stored catalogue, keeping the last line per movie.

    Lines without a valid id are quarantined. The first run initialises the catalogue from the
    `movies` table.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    table = KeyedTable(spark, f"{out_dir}/catalogue", ["movie_id"])
    if not table.exists():
        table.upsert(catalogue(spark, data_dir))
    accepted, rejected = identify_catalogue_lines(
        read_table(spark, data_dir, "movie_lines")
    )
    Table(spark, f"{out_dir}/rejected_catalogue_lines").replace(rejected)
    incoming = get_latest_catalogue(accepted, ["line_id"])
    changes = materialize(
        find_changes(
            table.read(), incoming, table.key, ["title", "genres"], operator.ne
        )
    )
    table.upsert(changes.drop("action"))
    return add_merge_actions(table.read(), changes, table.key)
