"""A blocked Bloom filter stored as a DataFrame, built and probed with column expressions.

Each key maps to one block of eight 64-bit words and sets one bit per word. Each block is one row,
so building takes a single aggregation and probing takes a single lookup.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.lookup import lookup
from starwright.sources.scratch import materialize

_WORD_COLUMNS = [f"_bloom_word_{i}" for i in range(8)]
_BLOCK_COLUMN = "_bloom_block"
_BLOCK_BYTES = 8 * len(_WORD_COLUMNS)


class BloomFilter(NamedTuple):
    blocks: DataFrame
    n_blocks: int

    def probe(
        self,
        df: DataFrame,
        key: str,
        output_col: str,
        max_broadcast_bytes: int = 32 * 2**20,
    ) -> DataFrame:
        """Add a boolean ``output_col`` indicating whether the filter might contain ``key``.

        False positives are possible, false negatives are not, and null keys always yield false.
        Filters up to ``max_broadcast_bytes`` are broadcast; larger ones are joined on block index.
        """
        keyed_df = df.withColumn(_BLOCK_COLUMN, _block_index(key, self.n_blocks))
        if self.n_blocks * _BLOCK_BYTES <= max_broadcast_bytes:
            joined_df = keyed_df.join(F.broadcast(self.blocks), _BLOCK_COLUMN, "left")
        else:
            joined_df = lookup(keyed_df, self.blocks, [_BLOCK_COLUMN])
        bit_checks = (
            F.col(word).bitwiseAND(mask) != 0
            for word, mask in zip(_WORD_COLUMNS, _bit_masks(key))
        )
        might_contain = reduce(and_, bit_checks, F.col(key).isNotNull()).eqNullSafe(
            True
        )
        return joined_df.withColumn(output_col, might_contain).drop(
            _BLOCK_COLUMN, *_WORD_COLUMNS
        )


def build_bloom_filter(
    df: DataFrame, key: str, *, bits_per_key: int = 16
) -> BloomFilter:
    """Build a filter on column ``key``. 16 bits per key gives about a 0.1% false positive rate."""
    n_blocks = df.count() * bits_per_key // (8 * _BLOCK_BYTES) + 1
    word_aggs = (
        F.bit_or(mask).alias(word) for word, mask in zip(_WORD_COLUMNS, _bit_masks(key))
    )
    blocks = df.groupBy(_block_index(key, n_blocks).alias(_BLOCK_COLUMN)).agg(
        *word_aggs
    )
    return BloomFilter(materialize(blocks), n_blocks)


def _block_index(key: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks))


def _bit_masks(key: str) -> list[Column]:
    """Return a single-bit mask per word, each derived from six bits of a secondary hash."""
    secondary_hash = f"xxhash64(`{key}`, 1)"
    positions = (
        f"CAST(shiftright({secondary_hash}, {6 * i}) & 63 AS INT)"
        for i in range(len(_WORD_COLUMNS))
    )
    return [F.expr(f"shiftleft(1L, {position})") for position in positions]
