"""Test that writes to stored tables are atomic and that tagged writes are idempotent."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, md5, raise_error

from halfstar.runtime import literal_table
from halfstar.sources import store
from halfstar.sources.store import KeyedTable, Table, TableSet
from tests.support import assert_same_rows


@pytest.fixture
def rows(spark):
    return lambda *pairs: literal_table(spark, pairs, "id BIGINT, text STRING")


@pytest.fixture
def failing(spark):
    return spark.range(1).withColumn("text", raise_error(lit("stopped")).cast("string"))


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows, failing):
    table = Table(spark, tmp_path)
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows((1, "old")))

    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="stopped"):
            write(failing)
        assert_same_rows(table.read(), [(1, "old")])

    table.replace(rows((2, "new")))
    assert_same_rows(table.read(), [(2, "new")])


def test_tagged_append_is_idempotent_after_compaction(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(store, "CHANGES_PER_SNAPSHOT", 1)
    table = Table(spark, tmp_path)
    for tag in ("batch1", "batch10", "batch1"):
        table.append(rows((1, tag)), tag)
        table.compact()
    assert_same_rows(table.read(), [(1, "batch1"), (1, "batch10")])


def test_upserts_keep_latest_row_across_snapshots(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(store, "CHANGES_PER_SNAPSHOT", 3)
    table = KeyedTable(spark, tmp_path, ["id"])
    expected = {}
    for step, ids in enumerate([(1, 2, 9), (2, 3), (3,), (1, 4), (4,)]):
        changes = dict.fromkeys(ids, f"step{step}")
        table.upsert(rows(*changes.items()))
        expected |= changes
        assert_same_rows(table.read(), expected.items())


def test_table_set_replace_is_atomic(spark, tmp_path, rows, failing):
    tables = TableSet(spark, tmp_path).replace({"a": rows((1, "old")), "b": rows()})
    with pytest.raises(Exception, match="stopped"):
        tables.replace({"a": rows((1, "new")), "b": failing})

    assert_same_rows(tables.read("a"), [(1, "old")])
    assert tables.read("b").columns == ["id", "text"]


def test_table_set_is_built_once_per_tag(spark, tmp_path, rows):
    tables = TableSet(spark, tmp_path)
    tables.ensure("first", lambda: {"a": rows((1, "built"))})
    tables.ensure("first", pytest.fail)
    assert_same_rows(tables.ensure("second", lambda: {"a": rows()}).read("a"), [])


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(store, "CHANGES_PER_SNAPSHOT", 1)
    table = KeyedTable(spark, tmp_path, ["id"])
    large_df = spark.range(5000).withColumn("text", md5(col("id").cast("string")))
    for changes_df, n_snapshots in (
        (large_df, 1),
        (rows((1, "a")), 1),
        (rows((2, "b")), 1),
        (large_df, 2),
    ):
        table.upsert(changes_df)
        assert len(list(tmp_path.glob("*-snapshot"))) == n_snapshots


def test_tagged_upsert_is_idempotent_and_read_filters_by_key(spark, tmp_path, rows):
    table = KeyedTable(spark, tmp_path, ["id"])
    table.upsert(rows((1, "a"), (2, "b"), (3, "c")))
    table.upsert(rows((2, "d"), (3, "e")))
    table.upsert(rows((2, "f")), "once")

    assert_same_rows(table.upsert(rows((2, "g")), "once"), [(2, "f")])
    assert_same_rows(
        table.read(rows((1, "x"), (2, "x"), (2, "y"), (4, "x"))), [(1, "a"), (2, "f")]
    )


def active_version_folders(table):
    return {file.rpartition("/")[0] for file in table.read().inputFiles()}


def test_active_versions_and_write_amplification_grow_logarithmically(
    spark, tmp_path, rows
):
    table = Table(spark, tmp_path)
    table.replace(
        spark.range(-50_000, 0).withColumn("text", md5(col("id").cast("string")))
    )
    for n_writes in range(1, 36):
        table.append(rows((n_writes, "new")), f"batch{n_writes}")
        assert len(active_version_folders(table)) == 1 + sum(
            map(int, np.base_repr(n_writes, 4))
        )

    table.append(rows((1, "again")), "batch1")
    assert_same_rows(table.read().filter("id > 0"), [(i, "new") for i in range(1, 36)])
    assert spark.read.parquet(f"{tmp_path}/*-tier*").count() < 2 * 35
    assert len(list(tmp_path.glob("*-snapshot"))) == 1


def test_latest_rows_survive_failed_compactions(
    spark, tmp_path, rows, failing, monkeypatch
):
    monkeypatch.setattr(store, "FOLDERS_PER_MERGE", 2)
    table = KeyedTable(spark, tmp_path, ["id"])
    expected = {}
    for step in range(10):
        changes = dict.fromkeys([step % 3, step % 5, step], f"step{step}")
        expected |= changes
        if step in (4, 5):
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="stopped"
            ):
                patch.setattr(KeyedTable, "_merged", lambda *_: failing)
                table.upsert(rows(*changes.items()))
        else:
            table.upsert(rows(*changes.items()))
        assert_same_rows(table.read(), expected.items())
    assert len(active_version_folders(table)) <= 4
