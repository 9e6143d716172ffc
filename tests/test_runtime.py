"""Tests for scratch storage in the session's checkpoint directory and broadcast size checks."""

import itertools
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from halfstar.runtime import (
    fits_broadcast,
    iterate_with_scratch_cleanup,
    materialize,
    materialize_all,
    new_scratch_dir,
    scratch_scope,
)


def is_stored(table):
    return any(Path(urlparse(file).path).exists() for file in table.inputFiles())


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(checkpoint_dir.removeprefix("file:") in file for file in df.inputFiles())
    assert df.count() == 3


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = materialize_all(spark.range(3), spark.range(4))

    assert is_stored(outer_df) and not any(map(is_stored, scoped_dfs))


def test_scratch_cleanup_keeps_only_latest_iteration(spark):
    def double_ids(table):
        return materialize(table.selectExpr("id * 2 AS id"))

    initial_df = materialize(spark.range(1, 2))
    *earlier_dfs, last_df = itertools.islice(
        iterate_with_scratch_cleanup(spark, double_ids, initial_df), 3
    )
    assert is_stored(initial_df) and not any(map(is_stored, earlier_dfs))
    assert last_df.first().id == 8


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(cluster_session, "stage")


def test_fits_broadcast_respects_session_threshold(spark, setting):
    df = materialize(spark.range(1000))
    assert fits_broadcast(df)
    setting("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert not fits_broadcast(df)
