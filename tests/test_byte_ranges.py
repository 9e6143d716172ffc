"""Test that the byte-range reader returns arbitrary file contents unchanged."""

import hashlib
import random
from urllib.parse import unquote

import pytest

from halfstar.sources import byte_ranges
from halfstar.sources.byte_ranges import (
    ByteRangeUnavailableError,
    StreamedFile,
    stream_files,
)

UTF8_BOM = b"\xef\xbb\xbf"


@pytest.fixture
def small_limits(monkeypatch, setting):
    setting("spark.sql.files.maxPartitionBytes", "30000")
    limits = {
        "LONGEST_RUN": 40_000,
        "RECORD_BYTES": 40_000,
        "TAIL_BYTES": 5000,
        "CHUNK_BYTES": 700,
    }
    for name, value in limits.items():
        monkeypatch.setattr(byte_ranges, name, value)


@pytest.fixture
def reread(monkeypatch):
    """Record the names of files that fall back to fixed-length record reads."""
    file_names = []
    fixed_records = byte_ranges._fixed_records

    def fixed_records_spy(file, *args):
        file_names.append(get_file_name(file.uri))
        return fixed_records(file, *args)

    monkeypatch.setattr(byte_ranges, "_fixed_records", fixed_records_spy)
    return file_names


def get_file_name(path):
    return unquote(path.rpartition("/")[2])


def test_preserves_arbitrary_bytes(spark, tmp_path, mounted, small_limits, reread):
    noise = random.Random(1).randbytes(100_003)
    payloads = [
        noise,
        noise + b"\n",
        UTF8_BOM + noise,
        UTF8_BOM + b"a\n",
        b"\n",
        b"x",
        b"\r\n\r" * 30_000,
    ]
    payloads += [
        b"\n" * 70_000,
        bytes(35_000) + noise,
        b"a\n" + UTF8_BOM,
        UTF8_BOM + b"\n",
    ]
    fallback_files = {
        "only mark": UTF8_BOM,
        "[odd], né{1}%": bytes(90_001),
        "late": noise + bytes(50_000),
    }
    fallback_files["tail in one run"] = noise + bytes(35_000)
    files = {str(i): content for i, content in enumerate(payloads)} | fallback_files
    for name, content in (files | {"empty": b"", "packed.gz": b"not really"}).items():
        (tmp_path / name).write_bytes(content)

    def read_content(file):
        yield {"content": file.read()}

    rows = stream_files(spark, mounted, read_content, "content BINARY").collect()

    def values_by_file(column):
        return sorted(
            (get_file_name(row.path), row[column]) for row in rows if row[column]
        )

    assert values_by_file("content") == sorted(files.items())
    assert values_by_file("digest") == sorted(
        (n, hashlib.sha256(c).hexdigest()) for n, c in files.items()
    )
    expected_errors = [
        ("empty", "empty file"),
        ("packed.gz", "named as a compressed stream"),
    ]
    assert values_by_file("fault") == expected_errors
    assert sorted(reread) == sorted(fallback_files)


def test_backward_seek_beyond_tail_retries_with_larger_tail(
    spark, tmp_path, small_limits, reread
):
    (tmp_path / "file").write_bytes(content := random.Random(1).randbytes(35_000))

    def read_backwards(file):
        for offset in (34_000, 20_000, 0):
            file.seek(offset)
            yield {"at": offset, "content": file.read(9)}

    df = stream_files(spark, str(tmp_path), read_backwards, "at BIGINT, content BINARY")
    actual = sorted(df.filter("at IS NOT NULL").select("at", "content").collect())
    assert (
        actual
        == [(offset, content[offset : offset + 9]) for offset in (0, 20_000, 34_000)]
        and len(reread) == 2
    )


def test_streamed_file_buffers_only_current_chunk_and_tail():
    chunks = iter([b"abc", b"def", b"ghi"])
    file = StreamedFile(11, chunks, b"jk")
    assert (file.seek(-1, 2), file.read(), file.seek(2), file.read(2)) == (
        10,
        b"k",
        2,
        b"cd",
    )
    assert chunks.__length_hint__() == 1
    with pytest.raises(ByteRangeUnavailableError):
        file.seek(0)
        file.read(1)
    assert file.finish() == hashlib.sha256(b"abcdefghijk").hexdigest()
