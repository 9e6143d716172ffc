"""Runtime utilities shared by all jobs: scratch storage, size estimates and concurrency."""

from __future__ import annotations

import contextlib
import functools
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.files import TemporaryFolder

MAX_CONCURRENT_ACTIONS = 5

# In bytes: Spark's minimum file split size, and the smallest input that is worth a shuffle.
MIN_FILE_SPLIT_BYTES = 4 << 20
REPARTITION_THRESHOLD = 1 << 18

# In bytes of compressed input. The second is Spark's estimate for a source without statistics.
BYTES_PER_GROUPING_TASK = 4 << 20
UNKNOWN_SIZE_BYTES = 2**63 - 1

COMPACT_PARQUET = {
    "parquet.writer.version": "v2",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}

State = TypeVar("State")

_application_scratch: dict[tuple[str, str], TemporaryFolder] = {}
_scratch_override: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch", default=None
)


def new_scratch_dir(spark: SparkSession, name: str) -> str:
    """Name a new folder under `spark.checkpoint.dir`, or else a local session's warehouse.

    It is removed when the application ends, or at the end of the enclosing `scratch_scope`.
    """
    return f"{_current_scratch(spark).path}/{name}-{uuid.uuid4().hex}"


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data written inside the block on exit. Useful in long-lived sessions."""
    folder = TemporaryFolder(spark, _scratch_root_dir(spark))
    try:
        with _scratch_scope(folder):
            yield
    finally:
        folder.remove()


def iterate_with_scratch_cleanup(
    spark: SparkSession, step: Callable[[State], State], state: State
) -> Iterator[State]:
    """Apply `step` repeatedly and yield each state, retaining only the latest step's scratch data.

    `step` must materialise everything it returns. A state is valid until the next is requested.
    """
    previous_folder = None
    while True:
        folder = TemporaryFolder(spark, _current_scratch(spark).path)
        with _scratch_scope(folder):
            state = step(state)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
        yield state


@contextlib.contextmanager
def _scratch_scope(folder: TemporaryFolder) -> Iterator[None]:
    token = _scratch_override.set(folder)
    try:
        yield
    finally:
        _scratch_override.reset(token)


def _scratch_root_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return spark.conf.get("spark.sql.warehouse.dir")


def _current_scratch(spark: SparkSession) -> TemporaryFolder:
    if scoped_folder := _scratch_override.get():
        return scoped_folder
    root_dir = _scratch_root_dir(spark)
    cache_key = (spark.sparkContext.applicationId, root_dir)
    if cache_key not in _application_scratch:
        _application_scratch[cache_key] = TemporaryFolder(spark, root_dir)
    return _application_scratch[cache_key]


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if set, otherwise a scratch directory for a trial run."""
    return str(out_dir) if out_dir else new_scratch_dir(spark, "output")


def materialize(df: DataFrame, compact: bool = False) -> DataFrame:
    """Write `df` to shared storage as Parquet and return a DataFrame that reads it back.

    This truncates the lineage and survives executor loss. Unlike an RDD checkpoint, the Parquet
    copy supports column pruning and has accurate size statistics, which `fits_broadcast` relies on.
    Use `compact` for rating tables: it bit-packs integers and assumes low-cardinality doubles.
    """
    path = new_scratch_dir(df.sparkSession, "stage")
    # Ids, timestamps and effects have high cardinality, so dictionary encoding is not worthwhile.
    dictionary_types = ("string", "double") if compact else ("string",)
    options = {
        f"parquet.enable.dictionary#{name}": True
        for name, dtype in df.dtypes
        if dtype in dictionary_types
    }
    options |= COMPACT_PARQUET if compact else {}
    df.write.option("parquet.enable.dictionary", False).options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_scratch_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of `build`, then delete its intermediate scratch tables."""
    parent_folder = _current_scratch(spark)
    with scratch_scope(spark):
        result = build()
        with _scratch_scope(parent_folder):
            return materialize(result)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate: file sizes for a scan, pessimistic after a join."""
    return _estimate_plan_bytes(df._jdf.queryExecution().optimizedPlan())


def _estimate_plan_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `df` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input too small to split across all cores, before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        REPARTITION_THRESHOLD
        <= _estimate_scan_bytes(df)
        < parallelism * MIN_FILE_SPLIT_BYTES // 2
    ):
        return df.repartition(parallelism, *df.columns)
    return df


def repartition_by_input_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the input size.

    Use before a high-cardinality aggregation. Spark would otherwise build a hash table of nearly
    every row a task reads, however large the task is.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    scan_bytes = _estimate_scan_bytes(df)
    if scan_bytes >= UNKNOWN_SIZE_BYTES:
        return df.repartition(*keys)
    return df.repartition(
        max(parallelism, scan_bytes // BYTES_PER_GROUPING_TASK), *keys
    )


def _estimate_scan_bytes(df: DataFrame) -> int:
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(_estimate_plan_bytes(scans.apply(i)) for i in range(scans.size()))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave cores idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Any], Any], items: Iterable
) -> list:
    """Apply a Spark action concurrently to each item of a small collection."""
    return run_concurrently(spark, *(functools.partial(action, item) for item in items))


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialise independent DataFrames concurrently."""
    return map_concurrently(dfs[0].sparkSession, materialize, dfs) if dfs else []


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of parameters or scores that can be read without a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
