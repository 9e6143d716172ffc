"""Predefined jobs over a directory of corpus tables, each stored as `<name>.parquet`.

| Table | Columns |
| --- | --- |
| `documents` | `doc_id`, `text`, and any others |
| `labels` | `doc_id`, `quality`, `toxic` (0 or 1, for some documents) |
| `benchmark` | `item_id`, `text` |
| `pages` | `page_id`, `url`, `html` |
| `embeddings` | `vec_id`, `embedding`, `label` |
| `captures` | `page_id`, `url`, `fetched_at` |
| `list_changes` | `list_name`, `entry`, `dated`, `action` |
| `source_files` | `doc_id`, `repo`, `path`, `text` |
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
    when,
)

from halfstar.llm import warc
from halfstar.llm.alignment import align_documents, count_links, summarise_alignments
from halfstar.llm.byte_pairs import BytePairModel
from halfstar.llm.decontamination import flag_contaminated
from halfstar.llm.embedding_duplicates import find_duplicate_vectors
from halfstar.llm.lexical_search import rank_documents
from halfstar.llm.licences import scan_licences
from halfstar.llm.near_duplicates import cluster_near_duplicates
from halfstar.llm.neighbours import find_nearest_neighbours
from halfstar.llm.pieces import compile_model, encode_documents
from halfstar.llm.quality import QualityModel, train_quality_model
from halfstar.llm.secrets import BASE_RULES, REPORT_RULES, find_secrets
from halfstar.llm.supervision import sample_labelled_examples
from halfstar.llm.toxicity import train_toxicity_model
from halfstar.llm.url_lists import flag_blocked_captures
from halfstar.runtime import materialize, resolve_output_dir, repartition_if_small
from halfstar.sources.tables import table_path

# `(n_folds, fold)`: the fold that is excluded from each classifier's training, for evaluation.
QUALITY_HOLDOUT = (5, 0)
TOXICITY_HOLDOUT = (4, 2)

QUERY_STRIDE = 20
PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_PAIR_FILE = "byte_bpe_50k.json"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning small inputs so that all cores are used."""
    return repartition_if_small(spark.read.parquet(table_path(data_dir, name)))


def held_out(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` assigns it to `fold`, out of `n_folds` equal folds."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality classifier on the labelled rows of `docs` that are not held out."""
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out(*QUALITY_HOLDOUT))
    return train_quality_model(sample_labelled_examples(docs, labels, "quality"))


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a tokenizer file in `$TOKENIZER_DIR`, raising if it does not exist."""
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), filename)
    if not os.path.isfile(path):
        raise FileNotFoundError(f"set TOKENIZER_DIR to a folder that holds {filename}")
    return path


def build_piece_table(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Return `[doc_id, ids, n_pieces, round_trip]`. Defaults to the model in `$TOKENIZER_DIR`."""
    model_file = model_file or get_tokenizer_path(PIECE_MODEL_FILE)
    encoded = encode_documents(docs.select("doc_id", "text"), compile_model(model_file))
    return encoded.select("doc_id", "ids", size("ids").alias("n_pieces"), "round_trip")


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each capture against the blocklists and allowlists as of its fetch time."""
    captures = read_corpus(spark, data_dir, "captures").select(
        "page_id", "url", "fetched_at"
    )
    return flag_blocked_captures(captures, read_corpus(spark, data_dir, "list_changes"))


def scan_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's declared licences, falling back to its inherited licences."""
    return scan_licences(read_corpus(spark, data_dir, "source_files"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using an 80% training split."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    scored = fit_quality_model(spark, docs, data_dir).score(docs)
    is_held_out = held_out(*QUALITY_HOLDOUT)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, and count the contributing passages."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = held_out(*TOXICITY_HOLDOUT)
    labels = read_corpus(spark, data_dir, "labels").filter(~is_held_out)
    scored = train_toxicity_model(
        sample_labelled_examples(docs, labels, "toxic")
    ).score(docs)
    n_passages = size("passages").alias("n_passages")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", n_passages
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC, deduplicating large payloads, and summarise the records read back."""
    chunks = warc.chunk_pages(read_corpus(spark, data_dir, "pages"))
    ranges = warc.write_archives(chunks, resolve_output_dir(spark, out_dir))
    return warc.summarise_records(warc.read_chunks(ranges))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector id."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return find_nearest_neighbours(vectors, queries, k=20).neighbours


def tokenise_documents(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document with a SentencePiece model, and check that it round-trips."""
    return build_piece_table(read_corpus(spark, data_dir, "documents"), model_file)


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, either verbatim or slightly edited."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def report_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, with counts and a digest for `BASE_RULES`."""

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return find_secrets(docs, REPORT_RULES).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each document with its exact and near duplicates."""
    return cluster_near_duplicates(read_corpus(spark, data_dir, "documents"))


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label vectors with cosine similarity >= 0.98; keep one per connected component."""
    return find_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings"), "label"
    ).vectors


def align_tokenizers(
    spark: SparkSession,
    data_dir: str,
    byte_pair_file: str | None = None,
    piece_model_file: str | None = None,
) -> DataFrame:
    """Align each document's byte-level BPE and SentencePiece tokens, and summarise the result."""
    bpe_model = BytePairModel(byte_pair_file or get_tokenizer_path(BYTE_PAIR_FILE))
    piece_model = compile_model(
        piece_model_file or get_tokenizer_path(PIECE_MODEL_FILE)
    )
    aligned = materialize(
        align_documents(
            read_corpus(spark, data_dir, "documents"), bpe_model, piece_model
        )
    )
    digest = when(col("n_links") > 0, sha2("groups", 256)).otherwise("")
    summary = summarise_alignments(aligned, count_links(aligned))
    return summary.withColumn("groups_sha256", digest).drop("groups")


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, ranked by BM25."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return rank_documents(docs, benchmark, k=20)
