"""Collect shuffle and peak memory metrics for a code block from a dedicated Spark event log."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    task_memory: int = 0


@contextmanager
def traffic_of(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield execution metrics that are populated when the block exits."""
    metrics = ExecutionMetrics()
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    with tempfile.TemporaryDirectory() as log_dir:
        listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            context.applicationAttemptId(),
            spark._jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
            context.hadoopConfiguration(),
        )
        context.listenerBus().waitUntilEmpty(60_000)
        listener.start()
        context.addSparkListener(listener)
        try:
            yield metrics
            context.listenerBus().waitUntilEmpty(60_000)
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "events").read_bytes().splitlines():
            if task_metrics := json.loads(line).get("Task Metrics"):
                metrics.shuffled_rows += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics.shuffled_bytes += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                metrics.task_memory = max(
                    metrics.task_memory, task_metrics["Peak Execution Memory"]
                )
