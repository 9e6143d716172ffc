"""Write a stream to stored tables with exactly-once semantics.

Spark replays a micro-batch if the query stopped before committing it. Appends carry the batch's tag
and are skipped on replay. Upserts are simply rerun: they are idempotent, and a stateful batch must
be recomputed anyway or its state would be lost.
"""

from __future__ import annotations

import contextlib
import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from halfstar.runtime import literal_table, scratch_scope
from halfstar.session import ROCKSDB_PROVIDER
from halfstar.sources.store import KeyedTable, Table

BatchWriter = Callable[[DataFrame, str], object]

# Required to aggregate the output of a stateful processor. Spark rejects this chain by default
# because a watermark could drop the first operator's output, but these streams have no watermark.
STATEFUL_PROCESSOR_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}

_query_start_lock = threading.Lock()


def run_stream(
    stream: DataFrame,
    write_fn: BatchWriter,
    output_table: Table | KeyedTable,
    every: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Call `write_fn` with each micro-batch and its tag, then return the rows of `output_table`.

    By default the query processes the available input and stops, which suits scheduled runs. If
    `every` is a trigger interval, such as `"1 minute"`, it runs until stopped. In both modes it
    resumes from a checkpoint stored under the output table's path.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            write_fn(batch_df, f"batch{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_table.path}/_progress")
        .trigger(**trigger)
    )
    query = _start(stream.sparkSession, writer, settings or {})
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not output_table.exists():
        write_fn(literal_table(stream.sparkSession, [], stream.schema.toDDL()), "empty")
    return output_table.read()


def _start(
    spark: SparkSession, writer: DataStreamWriter, settings: Mapping
) -> StreamingQuery:
    """Start a query with temporary `settings`. The query copies the session config on start."""
    with _query_start_lock, contextlib.ExitStack() as stack:
        for name, value in settings.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        return writer.start()
