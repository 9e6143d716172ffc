"""Test writing WARC archives, validating their format, and reading them back in chunks."""

import gzip
import hashlib
import os
import re

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import col, isnotnull, lit, md5, repeat, substring_index

from halfstar.llm import warc
from halfstar.runtime import literal_table
from tests.llm.corpus import make_prose, with_conflicting_columns
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"

LARGE, SMALL = "é" * 500, "é" * 499 + "x"
# A synthetic payload and URL that mimic WARC headers, to test for header injection.
NESTED = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
FORGED_URL = "http://a/\r\nWARC-Type: x"


def sha1(html):
    return hashlib.sha1((html or "").encode()).hexdigest()


def test_round_trip_with_revisits_and_edge_case_rows(spark, tmp_path, no_broadcast):
    responses = [(900, "u", LARGE)] * 2 + [
        (2, "u", SMALL),
        (3, None, SMALL),
        (4, "u", None),
    ]
    responses += [
        (5, "", ""),
        (6, FORGED_URL, NESTED),
        (None, "u", make_prose(1, 200_000)),
    ]
    revisits = [(page_id, "v", LARGE) for page_id in (None, -1, *range(100, 300))]
    pages = with_conflicting_columns(
        literal_table(spark, responses + revisits, PAGES_SCHEMA)
    )
    ranges = warc.write_archives(
        warc.chunk_pages(pages), str(tmp_path), range_bytes=20_000
    )
    assert ranges.count() > ranges.select("archive").distinct().count()

    expected = [
        (
            page_id,
            len((html or "").encode()),
            sha1(html),
            record_type,
            original_id,
            True,
        )
        for rows, record_type, original_id in (
            (responses, "response", None),
            (revisits, "revisit", 900),
        )
        for page_id, _, html in rows
    ]
    assert_same_rows(
        warc.summarise_records(warc.read_chunks(ranges)).drop("n_chunks"), expected
    )


def test_records_are_well_formed_and_chunks_have_running_digests(spark, tmp_path):
    payload = make_prose(1, 300).encode()
    pages = literal_table(spark, [(1, FORGED_URL, payload.decode())], PAGES_SCHEMA)
    ranges = warc.write_archives(
        warc.chunk_pages(pages, chunk_bytes=7), str(tmp_path / "a")
    )

    (file,) = (tmp_path / "a").glob("*.warc.gz")
    header, _, block = gzip.decompress(file.read_bytes()).partition(b"\r\n\r\n")
    assert (
        header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        and b"\nWARC-Type: x" not in header
    )
    assert len(block) == int(re.search(rb"Content-Length: (\d+)", header)[1]) + 4
    assert block.startswith(b"HTTP/1.1 200") and block.endswith(
        b"\r\n\r\n" + payload + b"\r\n\r\n"
    )

    copied_ranges = warc.write_archives(
        warc.read_chunks(ranges, 100), str(tmp_path / "b")
    )
    chunks = warc.read_chunks(copied_ranges, 500).select(
        "chunk_no", "data", "running_digest"
    )
    offsets = enumerate(range(0, len(payload), 500))
    digests = [
        (i, payload[pos : pos + 500], hashlib.sha1(payload[: pos + 500]))
        for i, pos in offsets
    ]
    assert_same_rows(
        chunks, [(i, data, digest.hexdigest()) for i, data, digest in digests]
    )


def test_relative_path_with_special_characters_resolves_consistently(spark, tmp_path):
    output_dir = os.path.relpath(tmp_path / "crawl #1, été")
    chunks = warc.chunk_pages(literal_table(spark, [(1, "u", "abc")], PAGES_SCHEMA))
    for ranges in (
        warc.write_archives(chunks, output_dir),
        warc.list_archive_ranges(spark, output_dir),
    ):
        assert_same_rows(
            warc.read_chunks(ranges).select("page_id", "data"), [(1, b"abc")]
        )


def test_task_retry_writes_each_record_exactly_once(spark, tmp_path, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    output_dir = tmp_path / "out"
    failure_marker = tmp_path / "failed"

    def fail_first_attempt_mid_write(batches):
        task = TaskContext.get()
        for batch_index, batch in enumerate(batches):
            if (task.partitionId(), task.attemptNumber(), batch_index) == (0, 0, 29):
                failure_marker.write_text(str(len(list(output_dir.glob("_*/*")))))
                raise RuntimeError("lost on purpose")
            yield batch

    html = repeat(md5(col("id").cast("string")), 200)
    pages = spark.range(3000, numPartitions=1).select("id", lit("u"), html)
    chunks = warc.chunk_pages(pages.toDF("page_id", "url", "html"))
    warc.write_archives(
        chunks.mapInArrow(fail_first_attempt_mid_write, chunks.schema), output_dir
    )

    assert failure_marker.read_text() == "1"
    assert sorted(path.suffix for path in output_dir.iterdir()) == ["", ".gz"]
    records = warc.read_chunks(warc.list_archive_ranges(spark, str(output_dir)))
    assert_same_rows(records.select("page_id"), zip(range(3000)))


def test_round_trip_through_mount_table(spark, mounted):
    chunks = warc.chunk_pages(literal_table(spark, [(1, "u", "abc")], PAGES_SCHEMA))
    output_dir = f"{mounted}/crawl"
    for ranges in (
        warc.write_archives(chunks, output_dir),
        warc.list_archive_ranges(spark, output_dir),
    ):
        assert_same_rows(
            warc.read_chunks(ranges).select("page_id", "data"), [(1, b"abc")]
        )
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(chunks, output_dir)
    assert warc.list_archive_ranges(spark, output_dir).count() == 1


def test_rejects_missing_or_corrupt_chunks(spark, tmp_path):
    chunks = warc.chunk_pages(
        literal_table(spark, [(1, "u", "abcdef")], PAGES_SCHEMA), chunk_bytes=2
    )
    corrupt_chunks = chunks.withColumn("data", lit(b"xx"))
    cases = {"place": chunks.filter("chunk_no != 1"), "declared": corrupt_chunks}
    for error_pattern, invalid_chunks in cases.items():
        with pytest.raises(PythonException, match=error_pattern):
            warc.write_archives(invalid_chunks, str(tmp_path / error_pattern))
    assert not list(tmp_path.rglob("*.warc*"))


def test_reads_external_archives_and_reports_corrupt_ones(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    # The last three files are intentionally corrupt.
    files = {
        "plain.warc": record * 2,
        "packed.warc.gz": gzip.compress(record) * 2,
        "cut.warc": record + record[:-6],
        "noise.warc": b"no archive",
        "cut.warc.gz": gzip.compress(record)[:20],
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    chunks = warc.read_chunks(warc.list_archive_ranges(spark, str(tmp_path)))
    actual = chunks.select(
        substring_index("archive", "/", -1), "data", isnotnull("error")
    )
    valid_record_files = ["plain.warc", "packed.warc.gz"] * 2 + ["cut.warc"]
    error_rows = [(name, None, True) for name in list(files)[2:]]
    assert_same_rows(
        actual, [(name, b"abc", False) for name in valid_record_files] + error_rows
    )
