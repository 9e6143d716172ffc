"""Collect per-task I/O metrics from the Spark event log."""

from __future__ import annotations

import contextlib
import json
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    stage: int
    rows_read: int
    rows_fetched: int
    rows_shuffled: int
    bytes_shuffled: int
    bytes_written: int


def event_log_settings(log_dir: Path) -> dict[str, str]:
    """Return configs for one uncompressed event log, excluding the bulky query plan events."""
    plan_events = (
        "SQLExecutionStart",
        "SQLAdaptiveExecutionUpdate",
        "DriverAccumUpdates",
    )
    excluded = [
        f"org.apache.spark.sql.execution.ui.SparkListener{name}" for name in plan_events
    ]
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": ",".join(excluded),
    }


@contextlib.contextmanager
def tasks_run(spark: SparkSession) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with the tasks that ran inside the `with` block."""
    (path,), tasks = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*"), []
    listener_bus = spark._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    with path.open("rb") as log:
        log.seek(path.stat().st_size)
        yield tasks
        listener_bus.waitUntilEmpty()
        task_ends = (
            line for line in log if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
        )
        tasks += [
            _parse_task(json.loads(line)) for line in task_ends if line.endswith(b"\n")
        ]


def _parse_task(event: dict) -> Task:
    def get_metric(category: str, name: str) -> int:
        return event.get("Task Metrics", {}).get(f"{category} Metrics", {}).get(name, 0)

    return Task(
        stage=event["Stage ID"],
        rows_read=get_metric("Input", "Records Read"),
        rows_fetched=get_metric("Shuffle Read", "Total Records Read"),
        rows_shuffled=get_metric("Shuffle Write", "Shuffle Records Written"),
        bytes_shuffled=get_metric("Shuffle Write", "Shuffle Bytes Written"),
        bytes_written=get_metric("Output", "Bytes Written"),
    )
