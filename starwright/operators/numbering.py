"""Consecutive, deterministic row numbers without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.sources.scratch import materialize

# monotonically_increasing_id stores the row offset in these low bits and the partition id above.
_ROW_OFFSET_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a bigint ``output_col`` numbering rows consecutively from 1 in ascending ``order_by``.

    Rows are sorted into range partitions and materialized, which fixes the sampled range bounds.
    Each row number is then its position in its partition plus the sizes of all earlier partitions,
    so only one count per partition is collected. ``order_by`` must uniquely identify a row.
    """
    sorted_df = materialize(
        df.sort(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    row_offset = F.col(output_col).bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    if len(sorted_df.inputFiles()) == 1:
        return sorted_df.withColumn(output_col, row_offset + 1)

    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    preceding_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    partition_starts = ", ".join(
        f"{start}L" for start in accumulate(preceding_sizes, initial=1)
    )
    return sorted_df.withColumn(
        output_col,
        F.get(F.expr(f"array({partition_starts})"), partition_id) + row_offset,
    )
