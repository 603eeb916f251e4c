"""Large materialized source DataFrames for tests. All names and results are synthetic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.schemas import SOURCE_SCHEMA
from starwright.sources.scratch import materialize
from tests.support.rows import result

SKEW_ROW_COUNT = 40_000

# Lower the threshold so the planner treats the generated data as too large to broadcast.
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "8k"}


def generate_bulk_rows(size: int = SKEW_ROW_COUNT, **expressions: str) -> DataFrame:
    """Generate one default row per athlete, overridden by SQL ``expressions`` on row number ``n``."""
    overrides = {"id": "n", "name": "md5(string(n))"} | expressions
    columns = [
        (
            F.expr(overrides[c.name])
            if c.name in overrides
            else F.lit(result()[c.name])
        ).cast(c.dataType)
        for c in SOURCE_SCHEMA
    ]
    range_df = SparkSession.active().range(size, numPartitions=1).toDF("n")
    return materialize(range_df.select(columns).toDF(*SOURCE_SCHEMA.names))
