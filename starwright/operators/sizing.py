"""Low-cost helpers for DataFrame size estimation, partitioning and salting.

PySpark has no public API for inspecting query plans, so those JVM calls are confined to this module.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Plan nodes in which every output row derives from a single input row.
_NARROW_PLAN_NODES = ("Project", "Filter", "Generate", "SubqueryAlias")

# Approximate in-memory size of a number or short string in a Spark row.
_BYTES_PER_VALUE = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def deterministic_salt(df: DataFrame) -> Column:
    """Return a salt that spreads even identical rows and is stable across task retries.

    Duplicates compress so well that one input split may hold a third of a table, so rows read from
    Parquet use their row index in the file. Other rows, such as join or aggregation output, use
    their partition id. A random salt could drop or duplicate rows on a retry.
    """
    root = node = df._jdf.queryExecution().analyzed()
    while node.nodeName() in _NARROW_PLAN_NODES:
        node = node.child()
    if node.nodeName() == "LogicalRelation" and root.metadataOutput().nonEmpty():
        metadata = df.metadataColumn("_metadata")
        if "row_index" in df.select(metadata).schema[0].dataType.names:
            return metadata["row_index"]
    return F.spark_partition_id()


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate how many advisory-size partitions ``df`` fills in memory. Triggers a count."""
    spark = df.sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            advisory_size
        )
    )
    return math.ceil(df.count() * len(df.columns) * _BYTES_PER_VALUE / advisory_bytes)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
