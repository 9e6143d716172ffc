"""Detect the licences of every file in a source tree, using only built-in Spark functions.

Passages anywhere in a file are compared with licence templates by the cosine similarity of their
sparse TF-IDF vectors, and the file's SPDX tags are parsed. A file that declares no licence inherits
the licences of the nearest ancestor directory that contains a licence file.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    lit,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from halfstar.llm import licence_tags as tags
from halfstar.llm.columns import with_materialised_column, text_digest
from halfstar.llm.licence_matching import TemplateIndex, select_best_matches
from halfstar.llm.licence_texts import (
    PROPRIETARY,
    UNRECOGNISED,
    VERSION_SUFFIX_PATTERN,
    licence_templates,
)
from halfstar.operators.joins import lookup_join
from halfstar.runtime import materialize

MIN_SIMILARITY = 0.8

LICENCE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)(-[\w.-]+|\.(txt|md|rst|lesser|lib))?$"
)

FILE_COLUMNS = ["doc_id", "repo", "path"]
FOLDER = ["repo", "folder"]


def scan_licences(
    files: DataFrame,
    templates: Iterable[tuple] | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return `[doc_id, repo, path, licence, licences, origin, similarity, stated_in]` per file.

    `licence` is an SPDX expression combining all of the file's licence statements, and `licences`
    lists its operands. A statement is `NOASSERTION` if its licence has no template, its version is
    unspecified, or it adds a restriction. Any other statement takes precedence over "All rights
    reserved". `origin` is `header`, `licence_file`, `inherited` or `none`, `similarity` is the
    lowest score among the statements, and `stated_in` is the path of the declaring file. All
    licence files in a directory apply, and the first path is reported. A licence file that matches
    nothing is `NOASSERTION` and still overrides those in ancestor directories.

    A null or empty text declares no licence, a null path inherits none, and a null `repo` is
    treated as a regular repository. Duplicate rows are preserved, empty input returns no rows, and
    extra columns are ignored. `templates` are `(licence, text)` pairs that replace the built-in
    ones; if two match a passage equally well, the first is used.
    """
    templates = licence_templates() if templates is None else templates
    index = TemplateIndex(files.sparkSession, templates, min_similarity)
    text = col("text")
    candidate_text = when(text.rlike(tags.TAG_PATTERN) | index.may_match(text), text)
    files = with_materialised_column(
        files.select(*FILE_COLUMNS, "text"), "text", candidate_text
    )
    files = materialize(
        files.withColumn("digest", when(text.isNotNull(), text_digest()))
    )
    texts = materialize(
        files.select("digest", "text").dropna().dropDuplicates(["digest"])
    )

    is_licence_file = coalesce(col("path").rlike(LICENCE_FILE_PATTERN), lit(False))
    statements = coalesce("statements", when(is_licence_file, lit([UNRECOGNISED])))
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    folder = F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0)))
    files = lookup_join(
        files.drop("text"),
        materialize(_detect_licence_statements(texts, index)),
        "digest",
    )
    files = materialize(files.withColumns({"statements": statements, "folder": folder}))
    files = lookup_join(
        files, _resolve_inherited_licences(files, files.filter(is_licence_file)), FOLDER
    )

    has_statements = col("statements").isNotNull()
    origin = (
        when(is_licence_file, "licence_file")
        .when(has_statements, "header")
        .when(col("nearest").isNotNull(), "inherited")
        .otherwise("none")
    )
    licence = tags.join_with_and(coalesce("statements", "nearest.statements"))
    return files.withColumn("licence", licence).select(
        *FILE_COLUMNS,
        "licence",
        tags.extract_licences(coalesce("licence", lit(""))).alias("licences"),
        origin.alias("origin"),
        when(has_statements, col("similarity"))
        .otherwise(col("nearest.lowest"))
        .alias("similarity"),
        when(has_statements, col("path"))
        .otherwise(col("nearest.path"))
        .alias("stated_in"),
    )


def _detect_licence_statements(texts: DataFrame, index: TemplateIndex) -> DataFrame:
    """Return `[digest, statements, similarity]` for the texts that declare a licence."""
    is_unambiguous = ~col("is_vague") & ~col("conflicts")
    finding_columns = {
        "statement": when(is_unambiguous, col("licence")).otherwise(UNRECOGNISED),
        "is_vague": col("is_vague") & ~col("conflicts"),
    }
    untagged = texts.withColumn("text", regexp_replace("text", tags.TAG_PATTERN, "\n"))
    matches = select_best_matches(index.match(untagged))
    grouped = matches.withColumns(finding_columns).groupBy(
        "digest", *finding_columns, "family", "is_name", "cites"
    )
    grouped = grouped.agg(F.max("similarity").alias("similarity"))
    findings = grouped.groupBy("digest").agg(
        collect_list(struct("*")).alias("findings")
    )

    expressions = tags.extract_spdx_expressions(col("text"), index.licences())
    tagged = (
        with_materialised_column(texts, "tags", expressions)
        .filter(size("tags") > 0)
        .drop("text")
    )
    detected = findings.join(tagged, "digest", "full")
    detected = detected.withColumns(
        {name: coalesce(name, array()) for name in ("findings", "tags")}
    )
    detected = with_materialised_column(
        detected, "findings", _drop_redundant_findings(col("findings"), col("tags"))
    )

    non_proprietary = F.filter(
        "findings", lambda finding: finding["statement"] != PROPRIETARY
    )
    applicable = when(
        size(non_proprietary) + size("tags") > 0, non_proprietary
    ).otherwise(col("findings"))
    return detected.select(
        "digest",
        array_union("tags", applicable["statement"]).alias("statements"),
        coalesce(array_min(applicable["similarity"]), lit(1.0)).alias("similarity"),
    )


def _drop_redundant_findings(findings: Column, expressions: Column) -> Column:
    """Drop findings that duplicate an SPDX tag or only refer to a licence the text already covers."""
    tagged_licences = transform(
        tags.extract_licences(array_join(expressions, " ")), tags.without_suffix
    )
    declared_families = transform(
        concat(tagged_licences, findings["statement"]),
        lambda licence: regexp_replace(licence, VERSION_SUFFIX_PATTERN, ""),
    )

    def is_redundant(finding: Column) -> Column:
        return (
            array_contains(tagged_licences, finding["statement"])
            | finding["is_vague"] & array_contains(declared_families, finding["family"])
            | finding["is_name"]
            & array_contains(flatten(findings["cites"]), finding["family"])
        )

    return F.filter(findings, lambda finding: ~is_redundant(finding))


def _resolve_inherited_licences(
    files: DataFrame, licence_files: DataFrame
) -> DataFrame:
    """Return `[repo, folder, nearest]` by joining each distinct folder on its ancestor paths."""
    statements = licence_files.withColumn("statement", explode("statements"))
    folder_licences = statements.groupBy("repo", col("folder").alias("ancestor")).agg(
        collect_set("statement").alias("statements"),
        F.min("similarity").alias("lowest"),
        F.min("path").alias("path"),
    )
    folders = materialize(files.select(FOLDER).filter("folder IS NOT NULL").distinct())
    ancestors = folders.withColumn("depth", explode(sequence(lit(0), size("folder"))))
    ancestors = ancestors.withColumn("ancestor", F.slice("folder", 1, col("depth")))
    ancestor_licences = lookup_join(
        ancestors, materialize(folder_licences), ["repo", "ancestor"]
    )
    nearest = F.max(struct("depth", "statements", "lowest", "path")).alias("nearest")
    return materialize(
        ancestor_licences.filter("statements IS NOT NULL").groupBy(FOLDER).agg(nearest)
    )
