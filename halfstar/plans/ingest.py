"""Jobs that ingest raw archives and text files into typed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halfstar.files import compute_fingerprint
from halfstar.functions.text import replace_delimiter
from halfstar.operators.facts import attach_catalogue, enrich_ratings, is_usable
from halfstar.operators.merging import get_latest_catalogue
from halfstar.operators.ordering import top_k_per_group
from halfstar.operators.rows import split_by_condition
from halfstar.plans.inputs import catalogue
from halfstar.runtime import materialize, resolve_output_dir, repartition_if_small
from halfstar.sources.archives import MEMBERS, read_archives
from halfstar.sources.delimited import (
    DELIMITER,
    identify_catalogue_lines,
    parse_rating_lines,
    read_catalogue,
    read_ratings,
)
from halfstar.sources.store import Table, TableSet
from halfstar.sources.tables import RATING_COLUMNS, read_table


def read_archive_lines(
    spark: SparkSession,
    archive_dir: str,
    out_dir: str | None = None,
    members: Sequence[str] = MEMBERS,
) -> DataFrame:
    """Extract numbered lines from a directory of zip archives and record why any were rejected."""
    archives = read_archives(spark, archive_dir, members)
    Table(spark, f"{resolve_output_dir(spark, out_dir)}/unusable_archives").replace(
        archives.set_aside()
    )
    return archives.lines()


def load_export(
    spark: SparkSession,
    archive_dir: str,
    out_dir: str,
    members: Sequence[str] = MEMBERS,
) -> TableSet:
    """Load the archives into `ratings`, `catalogue`, `set_aside_archives` and `rejected_lines`.

    `members` names the ratings file and the catalogue file inside the archives. All archives form
    one export, so a rating can join to a movie from another archive. Duplicate archives are loaded
    once. The load is skipped if the directory is unchanged since the last completed load.
    """
    ratings_member, catalogue_member = members

    def build_tables() -> dict[str, DataFrame]:
        archives = read_archives(spark, archive_dir, members).without_copies()
        ratings = parse_rating_lines(archives.lines(ratings_member))
        movie_lines = identify_catalogue_lines(archives.lines(catalogue_member))
        movies = materialize(
            get_latest_catalogue(movie_lines.accepted, ["archive_id", "line_no"])
        )
        return {
            "ratings": attach_catalogue(
                ratings.accepted.drop("member"), movies, "title", "genres"
            ),
            "catalogue": movies,
            "set_aside_archives": archives.set_aside(),
            "rejected_lines": ratings.rejected.unionByName(movie_lines.rejected),
        }

    fingerprint = compute_fingerprint(spark, [archive_dir], " ".join(members))
    return TableSet(spark, f"{out_dir}/export").ensure(fingerprint, build_tables)


def ingest_archives(
    spark: SparkSession,
    archive_dir: str,
    out_dir: str | None = None,
    members: Sequence[str] = MEMBERS,
) -> DataFrame:
    """Load a zipped export into a ratings table enriched with titles and genres."""
    return load_export(
        spark, archive_dir, resolve_output_dir(spark, out_dir), members
    ).read("ratings")


def load_rating_files(
    spark: SparkSession, text_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load delimited rating files into a typed table and quarantine malformed lines."""
    accepted, rejected = read_ratings(spark, text_dir)
    tables = TableSet(spark, f"{resolve_output_dir(spark, out_dir)}/rating_files")
    return tables.replace({"ratings": accepted, "rejected_lines": rejected}).read(
        "ratings"
    )


def load_catalogue_files(
    spark: SparkSession, text_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load delimited catalogue files into a typed table with one row per line."""
    table = Table(spark, f"{resolve_output_dir(spark, out_dir)}/catalogue_files")
    return table.replace(read_catalogue(spark, text_dir))


def preview_rating_files(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """Return the first `n` parsed rows of each rating file for manual inspection."""
    parsed_df = parse_rating_lines(read_table(spark, data_dir, "rating_lines")).accepted
    preview_df = top_k_per_group(
        parsed_df, ["file_name"], ["line_id"], n, rank="position"
    )
    return preview_df.select("file_name", "position", "line_id", *RATING_COLUMNS)


def tab_separate_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw rating lines to TSV for tools that require a single-character delimiter."""
    lines = read_table(spark, data_dir, "rating_lines")
    tsv_line = replace_delimiter(col("raw_line"), DELIMITER, "\t")
    return lines.select("line_id", "file_name", tsv_line.alias("line"))


def build_rating_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the rating fact table and quarantine invalid ratings.

    Valid ratings are enriched with title, genres, rating time and release year.
    """
    invalid_df, valid_df = split_by_condition(
        read_table(spark, data_dir, "ratings"), is_usable()
    )
    facts_df = enrich_ratings(
        repartition_if_small(valid_df), catalogue(spark, data_dir)
    )
    tables = TableSet(spark, f"{resolve_output_dir(spark, out_dir)}/rating_facts")
    return tables.replace({"facts": facts_df, "unusable": invalid_df}).read("facts")
