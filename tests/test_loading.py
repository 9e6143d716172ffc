"""Tests for ingesting text files and zip archives. All inputs, even corrupt ones, are synthetic."""

import random
import re
import zipfile

import pytest

from halfstar.plans import ingest
from halfstar.plans.ingest_sql import PARSED_CATALOGUE, PARSED_RATINGS
from halfstar.sources import archives, byte_ranges
from halfstar.sources.archives import CATALOGUE_MEMBER, RATINGS_MEMBER, read_archives
from halfstar.sources.store import Table, TableSet
from tests.odd_tables import RATING_LINES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    write_line_files,
    make_zip_archive,
)


def test_rating_files_are_split_into_rows_and_rejected_lines(spark, odd_dir, tmp_path):
    input_dir = write_line_files(odd_dir, "rating_lines", tmp_path / "in")
    loaded_df = ingest.load_rating_files(spark, input_dir, tmp_path / "out")

    expected_sql = f"WITH {PARSED_RATINGS} SELECT user_id, movie_id, rating, ts FROM parsed_ratings"
    assert_matches_sql(loaded_df, odd_dir, expected_sql)
    rejected = (
        TableSet(spark, tmp_path / "out/rating_files").read("rejected_lines").collect()
    )
    assert loaded_df.count() + len(rejected) == 2 * len(RATING_LINES)
    assert ("r0.dat", "3::4", "expected 4 fields, found 2") in rejected


def test_catalogue_files_load_one_row_per_line(spark, odd_dir, tmp_path):
    loaded_df = ingest.load_catalogue_files(
        spark, write_line_files(odd_dir, "movie_lines", tmp_path)
    )

    expected_sql = (
        f"WITH {PARSED_CATALOGUE} SELECT movie_id, title, genres FROM parsed_catalogue"
    )
    assert_matches_sql(loaded_df, odd_dir, expected_sql)
    expected = {
        (1, '"Q" t (1999)', "A"),
        (2, "x", "y::z"),
        (3, "short", ""),
        (None, "", ""),
    }
    assert expected <= set(map(tuple, loaded_df.collect()))


def test_lines_end_at_lf_crlf_or_cr_only(spark, tmp_path):
    ratings = b"a\r\n\r\nb\rc\n\n d\xff\x0b\xe2\x80\xa8e"
    extra_members = {"export/old/ratings.dat": b"ignored"}
    (tmp_path / "export-007.zip").write_bytes(
        make_zip_archive(ratings, b"\xef\xbb\xbfm\n", extra_members)
    )
    (tmp_path / "-8.zip").write_bytes(make_zip_archive(b"", b"\n"))

    lines = ["a", "", "b", "c", "", " d�\x0b e"]
    expected = [
        (7, RATINGS_MEMBER, line_no, line)
        for line_no, line in enumerate(lines, start=1)
    ]
    expected += [(7, CATALOGUE_MEMBER, 1, "﻿m"), (-8, CATALOGUE_MEMBER, 1, "")]
    assert_same_rows(ingest.read_archive_lines(spark, str(tmp_path)), expected)


def test_large_archive_is_streamed_and_split_into_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(byte_ranges, "CHUNK_BYTES", 10)
    monkeypatch.setattr(byte_ranges, "TAIL_BYTES", 200)
    monkeypatch.setattr(archives, "BLOCK_CHARACTERS", 7)
    text = "".join("é" * (i % 13) + ("\n", "\r\n", "\r")[i % 3] for i in range(400))
    (tmp_path / "volume 1.zip").write_bytes(make_zip_archive(text.encode(), b""))
    (tmp_path / "notes.txt").write_bytes(b"too short a zip")

    extracted = read_archives(spark, str(tmp_path))

    assert extracted.set_aside().select("reason").collect() == [("not a zip file",)]
    assert extracted.blocks.count() > 100
    expected = enumerate(re.split("\r\n|\r|\n", text)[:-1], start=1)
    assert_same_rows(extracted.lines().select("line_no", "raw_line"), expected)


@pytest.mark.parametrize("in_memory", [1 << 20, 150])
def test_invalid_archives_are_rejected_with_reason(
    spark, tmp_path, monkeypatch, in_memory
):
    monkeypatch.setattr(byte_ranges, "CHUNK_BYTES", 10)
    monkeypatch.setattr(byte_ranges, "TAIL_BYTES", in_memory)
    valid_zip = make_zip_archive(
        b"1::2::3::4", b"2::Title::Drama", method=zipfile.ZIP_STORED
    )
    files = [
        b"",
        b"no zip",
        valid_zip[:-30],
        make_zip_archive(b"1", None),
        valid_zip.replace(b"Title", b"Titel"),
    ]
    files.append(
        make_zip_archive(b"1::2::3::4", b"", method=zipfile.ZIP_BZIP2).replace(
            b"1AY&SY", b"broken"
        )
    )
    (tmp_path / "in").mkdir()
    for archive_id, content in enumerate(files):
        (tmp_path / f"in/{archive_id}.zip").write_bytes(content)

    assert ingest.read_archive_lines(
        spark, str(tmp_path / "in"), tmp_path / "out"
    ).isEmpty()

    rejected_df = Table(spark, tmp_path / "out/unusable_archives").read()
    reasons = [
        "empty file",
        *["not a zip file"] * 2,
        f"missing member {CATALOGUE_MEMBER}",
    ]
    reasons += [
        f"damaged member {member}" for member in (CATALOGUE_MEMBER, RATINGS_MEMBER)
    ]
    assert_same_rows(rejected_df.select("archive_id", "reason"), enumerate(reasons))


def test_archives_are_merged_into_one_export_idempotently(spark, tmp_path):
    input_dir = tmp_path / "in"
    out_dir = tmp_path / "out"
    input_dir.mkdir()
    first_zip = make_zip_archive(
        b"1::10::4::5\n1::10::4::5\nbroken\n2::NA::3::6", b"10::Old::A\nx::No id::B"
    )
    (input_dir / "1.zip").write_bytes(first_zip)
    (input_dir / "2.zip").write_bytes(
        make_zip_archive(b"3::11::2::7", b"10::Newer::B\n10::Newest::C")
    )
    (input_dir / "3.zip").write_bytes(first_zip)
    expected = [
        (1, 1, 1, 10, 4.0, 5, "Newest", "C"),
        (1, 2, 1, 10, 4.0, 5, "Newest", "C"),
        (1, 4, 2, None, 3.0, 6, None, None),
        (2, 1, 3, 11, 2.0, 7, None, None),
    ]

    for _ in range(2):
        assert_same_rows(
            ingest.ingest_archives(spark, str(input_dir), out_dir), expected
        )

    assert len(list((out_dir / "export").iterdir())) == 1
    tables = TableSet(spark, out_dir / "export").read_all()
    assert_same_rows(tables["catalogue"], [(10, "Newest", "C")])
    assert_same_rows(
        tables["set_aside_archives"].drop("path"), [(3, "copy of archive 1")]
    )
    assert_same_rows(
        tables["rejected_lines"].select("raw_line"), [("broken",), ("x::No id::B",)]
    )

    (input_dir / "4.zip").write_bytes(make_zip_archive(b"4::10::1::8", b""))
    expected.append((4, 1, 4, 10, 1.0, 8, "Newest", "C"))
    assert_same_rows(ingest.ingest_archives(spark, str(input_dir), out_dir), expected)


def test_storage_error_is_not_treated_as_corrupt_archive(spark, tmp_path):
    (tmp_path / "1.zip").write_bytes(make_zip_archive(b"1::2::3::4", b""))
    # Hadoop verifies local files against their .crc sidecar, so a bad checksum fails the read.
    (tmp_path / ".1.zip.crc").write_bytes(b"crc\0" + (512).to_bytes(4) + bytes(4))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_archives(spark, str(tmp_path))


def test_small_and_large_archives_load_from_hadoop_only_filesystem(
    spark, tmp_path, mounted
):
    rng = random.Random(1)
    lines = [f"{rng.getrandbits(60)}::2::3::{ts}" for ts in range(50_000)]
    padding = [
        b"",
        rng.randbytes(byte_ranges.TAIL_BYTES * 2),
        bytes(byte_ranges.LONGEST_RUN * 5),
    ]
    for archive_id, content in enumerate(padding):
        with zipfile.ZipFile(tmp_path / f"export-{archive_id}.zip", "w") as archive:
            archive.writestr(CATALOGUE_MEMBER, "2::Title::Drama")
            archive.writestr(RATINGS_MEMBER, "\n".join(lines), zipfile.ZIP_DEFLATED)
            archive.writestr("padding", content)

    archive_rows = [(RATINGS_MEMBER, *line) for line in enumerate(lines, start=1)]
    archive_rows.append((CATALOGUE_MEMBER, 1, "2::Title::Drama"))
    columns = ingest.read_archive_lines(spark, mounted).toArrow().to_pydict().values()
    assert sorted(zip(*columns)) == sorted(
        (archive_id, *row) for archive_id in range(3) for row in archive_rows
    )


def test_duplicate_archive_ids_and_hidden_files_are_reported(spark, tmp_path):
    for name in ("feb/export-1.zip", "jan/export-1.zip", "jan/_export-2.zip"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(make_zip_archive(name.encode(), b""))

    extracted = read_archives(spark, str(tmp_path))

    assert_same_rows(extracted.lines(), [(1, RATINGS_MEMBER, 1, "feb/export-1.zip")])
    reasons = dict(extracted.set_aside().select("archive_id", "reason").collect())
    assert re.fullmatch("same number as .*feb/export-1.zip", reasons.pop(1))
    assert reasons == {2: "hidden name"}
