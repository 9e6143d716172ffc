"""Tests for the built-in jobs and the corpus pipeline on sample, edge-case and empty tables."""

import hashlib
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from duckdb import connect

import corpus_pipeline
from halfstar.llm import queries, queries_sql
from halfstar.llm.secrets import BASE_RULES, REDACTION_MARKER
from halfstar.runtime import map_concurrently, materialize
from tests.llm import test_alignment, test_embedding_duplicates
from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns
from tests.llm.test_neighbours import check_and_compute_recall
from tests.llm.test_pieces import public_model
from tests.llm.test_secrets import spans
from tests.llm.test_url_lists import day, timestamp_at_day
from tests.support import assert_same_rows

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def copy_tables(source, target, **overrides):
    for table in TABLES:
        content = pq.read_table(f"{source}/{table}.parquet")
        content = (
            pa.Table.from_pylist(overrides[table], content.schema)
            if table in overrides
            else content
        )
        pq.write_table(content, target / f"{table}.parquet")
    return str(target)


def run_reference_sql(data_dir, statement):
    with connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).fetchall()


@pytest.mark.parametrize(
    "job, label, folds, fold, accuracy, f1",
    [
        (queries.score_quality, "quality", 5, 0, 0.97, 0.97),
        (queries.score_toxicity, "toxic", 4, 2, 0.9, 0.75),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, larger_dir, tmp_path, job, label, folds, fold, accuracy, f1
):
    def is_held_out(row):
        return zlib.crc32(str(row["doc_id"]).encode()) % folds == fold

    labels = read_rows(larger_dir, "labels")
    flipped = [row | {label: row[label] ^ is_held_out(row)} for row in labels]
    data_dirs = larger_dir, copy_tables(larger_dir, tmp_path, labels=flipped)
    scored, rescored = map_concurrently(
        spark, lambda data_dir: job(spark, data_dir).collect(), data_dirs
    )
    assert_same_rows(scored, rescored, tolerance=1e-6)

    assert len(scored) == len(read_rows(larger_dir, "documents"))
    assert all(
        r.held_out == is_held_out(r) and r.predicted == (r.score >= 0.3) for r in scored
    )
    predicted = {row.doc_id: row.predicted for row in scored}
    correct = [
        predicted[row["doc_id"]] == row[label] for row in labels if is_held_out(row)
    ]
    assert np.mean(correct) > accuracy
    true_positives = sum(
        predicted[row["doc_id"]] & row[label] for row in labels if is_held_out(row)
    )
    assert 2 * true_positives / (2 * true_positives + correct.count(False)) > f1


def test_filter_urls_matches_reference_sql(spark, larger_dir, tmp_path):
    rng = random.Random(1)
    pages = read_rows(larger_dir, "pages")
    captures = [
        page | {"fetched_at": timestamp_at_day(rng.uniform(0, 30))} for page in pages
    ]
    changes = [
        {
            "list_name": rng.choice(["ads", "spam"]),
            "entry": "/".join(page["url"].split("/")[2 : rng.choice([3, 4, 9])]),
            "dated": day(rng.randrange(30)),
            "action": rng.choice(["block", "allow", "remove"]),
        }
        for page in pages
    ]
    for name, rows in (("captures", captures), ("list_changes", changes)):
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    expected = run_reference_sql(tmp_path, queries_sql.FILTER_URLS)
    assert {row[3] for row in expected} == {True, False}
    assert_same_rows(queries.filter_urls(spark, str(tmp_path)), expected)


def test_scan_source_files_assigns_licences(spark, tmp_path):
    texts = [
        "Released under the MIT License.",
        "x",
        "# SPDX-License-Identifier: GPL-3.0-only",
    ]
    files = {
        "doc_id": [1, 2, 3],
        "repo": ["r"] * 3,
        "path": ["LICENSE", "a/b", "c"],
        "text": texts,
    }
    pq.write_table(pa.table(files), tmp_path / "source_files.parquet")
    result = queries.scan_source_files(spark, str(tmp_path)).select("doc_id", "licence")
    assert_same_rows(result, [(1, "MIT"), (2, "MIT"), (3, "GPL-3.0-only")])


def test_archive_pages_matches_reference_sql(spark, larger_dir, tmp_path):
    pages = read_rows(larger_dir, "pages")
    pages += [page | {"page_id": -1 - page["page_id"]} for page in pages[:40]]
    data_dir = copy_tables(larger_dir, tmp_path, pages=pages)
    expected = run_reference_sql(data_dir, queries_sql.ARCHIVE_PAGES)
    assert_same_rows(queries.archive_pages(spark, data_dir), expected)


def test_group_similar_embeddings_matches_reference_sql(spark, larger_dir, tmp_path):
    vectors = read_rows(larger_dir, "embeddings")
    for vec_id, vector, topic in test_embedding_duplicates.make_vectors_with_duplicates(
        20, width=64
    ):
        vectors.append(
            {"vec_id": -1 - vec_id, "embedding": vector, "label": int(topic == "x")}
        )
    data_dir = copy_tables(larger_dir, tmp_path, embeddings=vectors)
    expected = run_reference_sql(data_dir, queries_sql.GROUP_SIMILAR_EMBEDDINGS)
    assert_same_rows(queries.group_similar_embeddings(spark, data_dir), expected)


def test_search_documents_matches_reference_sql(spark, larger_dir):
    expected = run_reference_sql(larger_dir, queries_sql.SEARCH_DOCUMENTS)
    assert_same_rows(queries.search_documents(spark, larger_dir), expected)


def test_align_tokenizers_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = test_alignment.with_digests(test_alignment.brute_force_alignment(rows))
    assert_same_rows(queries.align_tokenizers(spark, sample_dir), expected)


def test_search_embeddings_recall(spark, larger_dir):
    matrix = np.array([row["embedding"] for row in read_rows(larger_dir, "embeddings")])
    assert (
        check_and_compute_recall(
            queries.search_embeddings(spark, larger_dir), matrix, 20
        )
        >= 0.9
    )


def test_report_secrets_matches_python_regex(spark, larger_dir):
    def format_spans(matches):
        return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in matches)

    expected = []
    for row in read_rows(larger_dir, "documents"):
        matches = spans(row["text"], whole_kinds=["assign"])
        counts = [sum(span[3] == rule.kind for span in matches) for rule in BASE_RULES]
        digest = hashlib.sha256(
            format_spans(span for span in matches if span[1] < 3).encode()
        ).hexdigest()
        expected.append((row["doc_id"], *counts, digest, format_spans(matches)))
    assert_same_rows(queries.report_secrets(spark, larger_dir), expected)


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    # These are fake credentials for testing.
    texts = [
        "🙂 Token = '" + "ab" * 16,
        "api_key=short secret:abcdefgh",
        "ſecret=abcdefgh",
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    findings = [
        (1, 1, "assign:2:43,hex:11:43"),
        (1, 0, "assign:14:29"),
        (0, 0, ""),
        (0, 0, ""),
    ]
    expected = [
        (
            doc_id,
            n_assign,
            0,
            n_hex,
            hashlib.sha256(formatted_spans.encode()).hexdigest(),
            formatted_spans,
        )
        for doc_id, (n_assign, n_hex, formatted_spans) in enumerate(findings)
    ]
    assert_same_rows(queries.report_secrets(spark, str(tmp_path)), expected)


def test_tokenise_documents_matches_sentencepiece(spark, larger_dir):
    processor = public_model()[1]
    ids_by_doc = {
        row["doc_id"]: processor.encode(row["text"])
        for row in read_rows(larger_dir, "documents")
    }
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in ids_by_doc.items()]
    assert_same_rows(queries.tokenise_documents(spark, larger_dir), expected)


def test_jobs_handle_empty_tables(spark, sample_dir, tmp_path):
    data_dir = copy_tables(sample_dir, tmp_path, **dict.fromkeys(TABLES, []))
    jobs = [
        corpus_pipeline.run,
        queries.group_near_duplicates,
        queries.score_quality,
        queries.score_toxicity,
        queries.archive_pages,
        queries.search_embeddings,
        queries.tokenise_documents,
        queries.flag_benchmark_leaks,
        queries.report_secrets,
        queries.group_similar_embeddings,
        queries.align_tokenizers,
        queries.search_documents,
    ]
    assert map_concurrently(spark, lambda job: job(spark, data_dir).count(), jobs) == [
        0
    ] * len(jobs)


def test_pipeline_filters_deduplicates_decontaminates_and_redacts(
    spark, sample_dir, larger_dir, tmp_path
):
    docs, labels = read_rows(sample_dir, "documents"), read_rows(larger_dir, "labels")
    benchmark_texts = [row["text"] for row in read_rows(sample_dir, "benchmark")]
    high_quality_ids = {row["doc_id"] for row in labels if row["quality"]} - {
        row["doc_id"] for row in docs
    }
    lines = [
        r["text"]
        for r in read_rows(larger_dir, "documents")
        if r["doc_id"] in high_quality_ids
    ]
    lines = [
        line
        for line in "\n".join(lines).split("\n")
        if len(line) > 900 and not spans(line)
    ]
    clean, duplicated, contaminated, with_secret = (
        " ".join(line.split()[::-1]) for line in lines[:4]
    )
    # The low-quality text and the password are synthetic test data.
    injected = {
        5000: clean,
        5001: "!! ".join(clean.split()[::2]).upper(),
        5002: duplicated,
        5003: duplicated,
        5004: f"{duplicated} And.",
        5005: f"{contaminated} {benchmark_texts[3]}",
        5006: f"{with_secret} password=made-up-word",
    }
    docs += [{"doc_id": doc_id, "text": text} for doc_id, text in injected.items()]
    result = corpus_pipeline.run(
        spark, copy_tables(sample_dir, tmp_path, documents=docs)
    )
    texts = {row.doc_id: public_model()[1].decode(row.ids) for row in result.collect()}
    expected = {
        5000: clean,
        5002: duplicated,
        5006: f"{with_secret} password={REDACTION_MARKER}",
    }
    assert {
        doc_id: text for doc_id, text in texts.items() if doc_id in injected
    } == expected
    assert len(set(texts.values())) == len(texts) > 0.6 * len(docs)


def test_pipeline_stages_handle_edge_case_rows(spark, sample_dir):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))

    def run_stage(stage):
        return materialize(stage[1](spark, docs, sample_dir))

    *filtered, encoded = map_concurrently(spark, run_stage, corpus_pipeline.STAGES)
    assert all(result.dtypes == docs.dtypes for result in filtered)
    rows = edge_case_rows()
    for result, expected in zip(
        filtered, [rows[3:], {*rows[4:], *rows[2:4], rows[0]}, rows, rows]
    ):
        assert_same_rows(result.select("doc_id", "text"), expected)
    expected_ids = [
        (doc_id, public_model()[1].encode(text or "")) for doc_id, text in rows
    ]
    assert_same_rows(encoded.select("doc_id", "ids"), expected_ids)


def test_pipeline_fails_fast_without_tokenizer(spark, tmp_path, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match="TOKENIZER_DIR"):
        corpus_pipeline.run(spark, str(tmp_path))
