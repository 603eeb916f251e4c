"""Sums keyed by 64-bit hash, aggregated by Spark and stored as memory-mapped sorted arrays.

A hash's leading bits select its shard, the next 16 its bucket, and the next 32 are its remainder.
Only the sorted remainders are stored, along with a directory of bucket offsets. Most keys share the
same few sums, so the rows of sums are dictionary-encoded. With two million keys per shard, the
false positive rate of a lookup is about one in a hundred million.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles

from starwright.llm.batches import (
    to_list_array,
    flatten_lists,
    get_list_offsets,
    find_run_starts,
)
from starwright.llm.files import to_local_path, whole_file

BLOCK_SCHEMA = "shard long, buckets array<short>, remainders array<int>, codes array<int>, sums array<double>"

_REMAINDER_BITS = 32
_BUCKET_BITS = 16
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    mixed = (left ^ (left >> 31)) * _ODD_MULTIPLIER + right
    return (mixed ^ (mixed >> 29)) * _ODD_MULTIPLIER


class HashArrays(NamedTuple):
    """A table with ``width`` sums per key, stored as ``2 ** shard_bits`` files in a shared folder."""

    folder: str
    name: str
    width: int
    shard_bits: int
    filled: frozenset[int] = frozenset()

    def blocks(
        self, hashes: np.ndarray, columns: Sequence[np.ndarray]
    ) -> pa.RecordBatch:
        """Compute partial sums of ``columns`` by hash, as one ``BLOCK_SCHEMA`` row per shard."""
        keys, sums = _sum_by_key(hashes, columns)
        shards, buckets, remainders = self._split(keys)
        shard_starts = find_run_starts(shards)
        offsets = np.append(shard_starts, len(keys))
        codes, unique_rows = _factorize_rows(sums, apart=shards.view(np.uint64))
        return pa.record_batch(
            {
                "shard": shards[shard_starts],
                "buckets": to_list_array(buckets.astype(np.int16), offsets),
                "remainders": to_list_array(remainders.view(np.int32), offsets),
                "codes": to_list_array(
                    codes - np.repeat(codes[shard_starts], np.diff(offsets)), offsets
                ),
                "sums": to_list_array(
                    unique_rows.ravel(),
                    np.append(codes[shard_starts], len(unique_rows)) * self.width,
                ),
            }
        )

    def merge(self, blocks: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
        """Merge the partial sums of one shard."""
        buckets = flatten_lists(blocks["buckets"]).view(np.uint16).astype(np.uint64)
        keys = buckets << _REMAINDER_BITS | flatten_lists(blocks["remainders"]).view(
            np.uint32
        )
        row_offsets = get_list_offsets(blocks["sums"])[:-1] // self.width
        codes = flatten_lists(blocks["codes"]) + np.repeat(
            row_offsets, np.diff(get_list_offsets(blocks["codes"]))
        )
        columns = flatten_lists(blocks["sums"]).reshape(-1, self.width).T
        return _sum_by_key(keys, (column[codes] for column in columns))

    def write(self, shard: int, keys: np.ndarray, sums: Sequence[np.ndarray]) -> None:
        """Write a shard's ``merge`` output as a single-row Arrow file."""
        codes, unique_rows = _factorize_rows(sums, apart=np.zeros(1, np.uint64))
        buckets = np.arange(2**self._bucket_bits + 1, dtype=np.uint64)
        arrays = {
            "directory": np.searchsorted(keys, buckets << _REMAINDER_BITS).astype(
                np.int32
            ),
            "remainders": keys.astype(np.uint32),
            "codes": codes.astype(np.min_scalar_type(codes.max())),
            "sums": unique_rows.T.ravel(),
        }
        table = pa.table(
            {
                name: to_list_array(array, [0, len(array)])
                for name, array in arrays.items()
            }
        )
        with whole_file(self.folder, self._file(shard)) as stream:
            with pa.ipc.new_file(stream, table.schema) as writer:
                writer.write_table(table)

    def lookup(
        self, hashes: np.ndarray, mmap_cache: dict[str, list[np.ndarray]]
    ) -> np.ndarray:
        """Return the sums as a ``(width, len(hashes))`` array, with zeros for missing hashes.

        ``mmap_cache`` keeps shard files memory-mapped between calls.
        """
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        shards, buckets, remainders = self._split(unique_hashes)
        result = np.zeros((self.width, len(unique_hashes)))
        shard_starts = find_run_starts(shards)
        for shard, start, end in zip(
            shards[shard_starts].tolist(),
            shard_starts,
            [*shard_starts[1:], len(shards)],
        ):
            if shard in self.filled:
                directory, stored_remainders, codes, sums = self._arrays(
                    shard, mmap_cache
                )
                positions, found = _binary_search(
                    directory,
                    stored_remainders,
                    buckets[start:end],
                    remainders[start:end],
                )
                result[:, start:end] = (
                    sums.reshape(self.width, -1).take(codes[positions], axis=1) * found
                )
        return result.take(inverse, axis=1)

    @property
    def _bucket_bits(self) -> int:
        return min(_BUCKET_BITS, 64 - _REMAINDER_BITS - self.shard_bits)

    def _split(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = hashes >> (64 - self.shard_bits - self._bucket_bits - _REMAINDER_BITS)
        prefixes = (keys >> _REMAINDER_BITS).view(np.int64)
        buckets = prefixes & (2**self._bucket_bits - 1)
        return prefixes >> self._bucket_bits, buckets, keys.astype(np.uint32)

    def _file(self, shard: int) -> str:
        return f"{self.name}-{shard:06d}.arrow"

    def _arrays(
        self, shard: int, mmap_cache: dict[str, list[np.ndarray]]
    ) -> list[np.ndarray]:
        filename = self._file(shard)
        if filename not in mmap_cache:
            folder = to_local_path(self.folder) or SparkFiles.get(
                self.folder.rpartition("/")[2]
            )
            batch = pa.ipc.open_file(pa.memory_map(f"{folder}/{filename}")).get_batch(0)
            mmap_cache[filename] = [
                column.values.to_numpy() for column in batch.columns
            ]
        return mmap_cache[filename]


def _sum_by_key(
    keys: np.ndarray, columns: Iterable[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct keys and each column's sum per key."""
    order = np.argsort(keys)
    keys = keys[order]
    run_starts = find_run_starts(keys)
    return keys[run_starts], [
        np.add.reduceat(column[order], run_starts) for column in columns
    ]


def _factorize_rows(
    columns: Sequence[np.ndarray], apart: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's dictionary code and the distinct rows in order of first appearance."""
    row_hashes = apart
    for column in columns:
        row_hashes = combine_hashes(row_hashes, column.view(np.uint64))
    codes = pa.array(row_hashes).dictionary_encode().indices.to_numpy()
    row_by_code = np.empty(codes.max() + 1, np.int64)
    row_by_code[codes] = np.arange(len(codes))
    return codes, np.column_stack([column[row_by_code] for column in columns])


def _binary_search(
    directory: np.ndarray,
    stored_remainders: np.ndarray,
    buckets: np.ndarray,
    targets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorized binary search, returning an in-bounds index and a found flag per target."""
    positions = directory[buckets].astype(np.int64)
    remaining = directory[buckets + 1] - positions
    for _ in range(int(remaining.max() - 1).bit_length()):
        half = remaining >> 1
        positions += half * (
            stored_remainders.take(positions + half, mode="clip") <= targets
        )
        remaining -= half
    positions = np.minimum(positions, len(stored_remainders) - 1)
    return positions, (remaining > 0) & (stored_remainders[positions] == targets)
