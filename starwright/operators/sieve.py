"""Scan-time filters that separate out the rows a join cannot match.

A key set that is too large to broadcast still fits in a Bloom filter. The filter is built with an
aggregation and applied with a broadcast join, so rejected rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.sizing import fits_broadcast
from starwright.sources.scratch import materialize

BITS_PER_KEY = 12

# Filters are capped at 32 MB. Further keys add false positives, but never false negatives.
MAX_BITS = 2**28

_WORDS_PER_BLOCK = 16
# The low hash bits select four bits in a word, the next select the word, and the rest the block.
_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))" for n in range(4)
)
_WORD_INDEX_EXPR = f"int(pmod(shiftright(_hash, 24), {_WORDS_PER_BLOCK}))"


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``keys`` may occur in ``keys_df`` and definite non-matches.

    Matching is null-safe. The first result may hold false positives, so an exact match must follow.
    """
    if fits_broadcast(keys_df):
        broadcast_df = F.broadcast(
            keys_df.select(F.struct(*keys).alias("_wanted")).distinct()
        )
        condition = F.struct(*keys) == F.col("_wanted")
        return df.join(broadcast_df, condition, "left_semi"), df.join(
            broadcast_df, condition, "left_anti"
        )

    # Cast to common types, because equal numbers of different widths hash differently.
    common_schema = df.select(*keys).union(keys_df.select(*keys)).schema
    key_hash = F.xxhash64(
        *(F.col(key.name).cast(key.dataType) for key in common_schema)
    )
    num_blocks = (
        min(keys_df.count() * BITS_PER_KEY, MAX_BITS) // (64 * _WORDS_PER_BLOCK) + 1
    )

    def with_bit_positions(input_df: DataFrame) -> DataFrame:
        block = F.pmod(F.shiftright("_hash", 32), F.lit(num_blocks))
        positions = {
            "_block": block,
            "_word": F.expr(_WORD_INDEX_EXPR),
            "_mask": F.expr(_MASK_EXPR),
        }
        return input_df.withColumn("_hash", key_hash).withColumns(positions)

    return _split_by_bits(df, keys_df, with_bit_positions)


def split_by_bitmap(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split like ``split_by_bloom_filter``, using one bit per value of a dense integer ``key``.

    There are no false positives as long as all keys are strictly between 0 and ``MAX_BITS``.
    """
    if fits_broadcast(keys_df):
        return split_by_bloom_filter(df, keys_df, [key])
    bit_index = f"pmod(coalesce(bigint(`{key}`), 0L), {MAX_BITS})"
    positions = {
        "_block": F.expr(f"{bit_index} DIV {64 * _WORDS_PER_BLOCK}"),
        "_word": F.expr(f"int({bit_index} DIV 64 % {_WORDS_PER_BLOCK})"),
        "_mask": F.expr(f"shiftleft(1L, int({bit_index} % 64))"),
    }
    return _split_by_bits(df, keys_df, lambda input_df: input_df.withColumns(positions))


def _split_by_bits(
    df: DataFrame,
    keys_df: DataFrame,
    with_bit_positions: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Build a bitset from ``keys_df`` and split ``df`` into possible matches and non-matches.

    ``with_bit_positions`` adds each row's ``_block``, ``_word`` within that block and ``_mask``.
    """
    words = (
        F.expr(f"bit_or(IF(_word = {n}, _mask, 0L))") for n in range(_WORDS_PER_BLOCK)
    )
    bitset_df = materialize(
        with_bit_positions(keys_df)
        .groupBy("_block")
        .agg(F.array(*words).alias("_words"))
    )
    probed_df = with_bit_positions(df).join(F.broadcast(bitset_df), "_block", "left")
    may_match = F.expr("(~_words[_word] & _mask) <=> 0L")
    return probed_df.filter(may_match).select(*df.columns), probed_df.filter(
        ~may_match
    ).select(*df.columns)
