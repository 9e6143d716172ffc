"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of corpus tables, and
processes the full output of the previous stage. All but the last preserve the schema of `docs`,
including any extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.llm.decontamination import drop_contaminated
from halfstar.llm.near_duplicates import drop_near_duplicates
from halfstar.llm.queries import (
    PIECE_MODEL_FILE,
    fit_quality_model,
    build_piece_table,
    read_corpus,
    get_tokenizer_path,
)
from halfstar.llm.secrets import redact_secrets
from halfstar.runtime import new_scratch_dir, scratch_scope


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with the quality classifier. Null and blank texts are dropped even without labels."""
    return fit_quality_model(spark, docs, sf_dir).keep(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated rows and exact or near duplicates, keeping the smallest id per group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder, keeping all rows and leaving other text unchanged."""
    return redact_secrets(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row to `[doc_id, ids, n_pieces, round_trip]`. Null or empty text has no ids."""
    return build_piece_table(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to shared scratch storage."""
    # Fail fast if the tokenizer model needed by the last stage is missing.
    get_tokenizer_path(PIECE_MODEL_FILE)
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = new_scratch_dir(spark, name)
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(stage_dir)
        docs = spark.read.schema(result.schema).parquet(stage_dir)
    return docs
