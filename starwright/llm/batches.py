"""Helpers for vectorized processing of full texts in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 * 2**20


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    output_ddl: str,
    *,
    keep: Sequence[str] = ("doc_id",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to ``text`` and return the ``keep`` columns plus those in ``output_ddl``.

    Does not shuffle. Null text is passed as an empty string, and all other columns are dropped.
    """
    input_df = select_utf8_texts(docs, keep)
    schema = StructType(
        [*input_df.schema.fields[:-1], *StructType.fromDDL(output_ddl).fields]
    )
    output_types = to_arrow_schema(schema).types[len(keep) :]
    names = schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_batch_by_bytes(batch, slice_bytes):
                *passthrough_cols, texts = batch_slice.columns
                output_cols = map(_to_arrow_array, func(texts), output_types)
                yield pa.record_batch([*passthrough_cols, *output_cols], names=names)

    return input_df.mapInArrow(process_batches, schema)


def select_utf8_texts(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, followed by ``text`` as non-null, valid UTF-8."""
    return docs.select(
        *keep, F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")
    )


def slice_batch_by_bytes(
    batch: pa.RecordBatch, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with roughly ``max_bytes`` in the last column, without splitting any text."""
    sizes = pc.binary_length(batch.columns[-1]).to_numpy().astype(np.int64)
    starts = find_run_starts((np.cumsum(sizes) - sizes) // max_bytes)
    for start, end in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, end - start)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the group ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def get_list_offsets(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the list offsets into ``flatten_lists(lists)``, treating null lists as empty."""
    return sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def _to_arrow_array(values: pa.Array | np.ndarray, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
