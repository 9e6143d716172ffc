"""Build a Spark session with the settings that the jobs are tuned for.

Results do not depend on these settings; the jobs also run in any caller-provided session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Iterative fits reuse generated code only if the cache holds more than one iteration of it.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording Python call sites adds several JVM calls to every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied unless overridden by the cluster configuration, `spark-submit` or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ui.explainMode": "simple",
    # Broadcast effect tables of a million keys, and use a hash join for small partitions to avoid
    # a sort.
    "spark.sql.autoBroadcastJoinThreshold": "24m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming queries keep per-key state, which must spill to disk rather than fill the heap.
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, on `local_cores` threads or on the master set by `spark-submit`."""
    builder = SparkSession.builder.appName("halfstar").config(map=STARTUP_SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]")
    spark = builder.config(map=dict(settings or {})).getOrCreate()

    sc = spark.sparkContext
    defaults = dict(DEFAULT_SETTINGS)
    if sc.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    for key in (
        defaults.keys() - dict(sc.getConf().getAll()).keys() - set(settings or ())
    ):
        spark.conf.set(key, defaults[key])
    return spark
