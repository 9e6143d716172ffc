"""Shared fixtures for the Spark session and input data directories."""

import contextlib
import functools
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from halfstar.operators import blocks
from halfstar.plans.splits import split_train_test_holdout
from halfstar.runtime import map_concurrently
from halfstar.session import build_session
from halfstar.sources.tables import SCHEMAS
from tests import event_log
from tests.odd_tables import make_edge_case_tables
from tests.support import read_table_rows, write_tables

TEST_SETTINGS = {
    # A half-hour UTC offset exposes any result that depends on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
    # Fail on a missing join key instead of running an implicit cross join.
    "spark.sql.crossJoin.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "2",
    "spark.default.parallelism": "2",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch"))}
    # Retry failed tasks once, to mimic a cluster.
    master_conf = {"spark.master": f"local[{os.cpu_count()},2]"}
    event_log_conf = event_log.event_log_settings(tmp_path_factory.mktemp("events"))
    session = build_session(
        settings=TEST_SETTINGS | checkpoint_conf | master_conf | event_log_conf
    )
    session.sparkContext.setLogLevel("ERROR")
    # Every scan and write serialises the Hadoop configuration, half of which is YARN settings.
    hadoop_conf = session._jsc.hadoopConfiguration()
    for suffix in list(hadoop_conf.getPropsWithPrefix("yarn.")):
        hadoop_conf.unset(f"yarn.{suffix}")
    return session


@pytest.fixture(scope="session")
def with_stored_splits(spark, tmp_path_factory):
    """Copy input directories and precompute their splits so that jobs do not recompute them."""
    root = tmp_path_factory.mktemp("split")

    @functools.cache
    def copy_and_split(data_dir):
        copy_dir = root / Path(data_dir).name
        write_tables(
            copy_dir, **{table: read_table_rows(data_dir, table) for table in SCHEMAS}
        )
        split_train_test_holdout(spark, str(copy_dir), out_dir=str(copy_dir))
        return str(copy_dir)

    return lambda *data_dirs: map_concurrently(spark, copy_and_split, data_dirs)


@pytest.fixture(scope="module")
def in_background(request):
    """Submit `fn(name)` to a thread pool for each `name` parameter of the module's selected tests.

    Jobs on tiny tables are dominated by query planning and leave most cores idle.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    test_params = [test.callspec.params for test in tests if hasattr(test, "callspec")]
    names = dict.fromkeys(params["name"] for params in test_params if "name" in params)
    pool = ThreadPoolExecutor(3)
    yield lambda fn: {name: pool.submit(fn, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def setting(spark):
    """Override Spark session settings for the duration of one test."""
    with contextlib.ExitStack() as stack:

        def set_conf(name, value):
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)

        yield set_conf


@pytest.fixture
def no_broadcast(setting):
    """Disable automatic broadcast joins so that every lookup takes the large-table code path."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def small_blocks(monkeypatch):
    """Shrink blocks so that a few hundred ratings span several and a heavy user overflows one."""
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 150)
    monkeypatch.setattr(blocks, "SMALLEST_BLOCK", 10)


@pytest.fixture
def task_metrics(spark):
    """Provide a context manager yielding a list that is filled on exit with the tasks that ran."""
    return functools.partial(event_log.tasks_run, spark)


@pytest.fixture
def mounted(spark, tmp_path):
    """Mount `tmp_path` at a ViewFs URI that only Hadoop file systems can open."""
    mount_table = f"mount{uuid.uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./data"
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(link_key, tmp_path.as_uri())
    yield f"viewfs://{mount_table}/data"
    hadoop_conf.unset(link_key)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
