"""Mix corpus sources to target weights in shuffled shards, using column expressions.

Each source's documents are concatenated in hash order and repeated until its target is reached,
and that stream is split into blocks of words. A hypergeometric tree determines how many blocks of
each source a shard gets, a permutation selects which ones, and a hash orders them within the shard.

Planning shuffles only ids and sizes. Sources are assumed to be few enough to weight individually,
so a single task ranks them, while each source's documents are distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starwright.llm.hypergeometric import allocate_quotas
from starwright.llm.tables import row_key
from starwright.llm.words import extract_words
from starwright.operators.sizing import get_shuffle_partitions
from starwright.sources.scratch import materialize

# A prime larger than any quota, so multiplying by it permutes the integers modulo the quota.
_PRIME = 11400714785074694791
_SEGMENTS_PER_PARTITION = 8


class MixPlan(NamedTuple):
    """The sampling and shard assignment plan for a data mix.

    ``documents`` has one row per input row: its ``key``, ``size``, ``start`` offset in its source's
    stream, and that source's ``source_no``, ``source_size`` and ``target``. ``pieces`` has one row
    per document span within a block: ``shard``, ``position`` (the sort key within the shard),
    ``key``, ``source_no``, ``start``, ``epoch``, ``first_word`` and ``n_words``.
    """

    documents: DataFrame
    pieces: DataFrame

    def words_taken(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` per input row."""
        join_keys = ["key", "source_no", "start"]
        word_counts = self.pieces.groupBy(*join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        sampled_words = F.coalesce("taken", F.lit(0)).alias("taken")
        joined = self.documents.join(word_counts, join_keys, "left")
        return joined.select(
            "key.doc_id", "size", "source_size", "target", sampled_words
        )

    def arrange(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs``, with all columns, once per occurrence in the mix.

        The output is partitioned by shard and sorted by position within each shard. Texts are never
        truncated, so the last document in a source's stream is included in full.
        """
        keyed_docs = docs.select(_key(), F.struct("*").alias("row")).repartition("key")
        first_pieces = self.pieces.filter("first_word = 0").select(
            "key", "shard", "position"
        )
        joined = (
            keyed_docs.dropDuplicates(["key"]).join(first_pieces, "key").drop("key")
        )
        return (
            joined.repartition("shard")
            .sortWithinPartitions("shard", "position")
            .select("row.*")
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count, each source supplying its rounded target.

    ``weights`` is a mapping by source name (unlisted sources get 0) or a sequence cycled over the
    sources in code point order. Each target is capped at ``max_epochs`` times the source's size,
    and the excess is redistributed to the other sources by weight. Null counts as a source and
    sorts last. Null and empty texts have size 0 and are never sampled. Duplicate rows count
    separately. The result does not depend on partitioning.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or share < 0
        or min(max_epochs, block_words, shard_blocks) < 1
    ):
        raise ValueError(
            "weights and share must not be negative, and sizes must be positive"
        )

    documents, sources = _assign_stream_offsets(docs, weights, share, max_epochs, seed)
    quotas = sources.withColumn(
        "quota", _int_div(F.col("words") + block_words - 1, block_words)
    )
    num_blocks = quotas.agg(F.sum("quota")).first()[0] or 0
    allocations = allocate_quotas(
        quotas, -(-num_blocks // shard_blocks), shard_blocks, seed
    )
    draws = F.explode(F.sequence("first", F.col("first") + F.col("count") - 1))
    permuted_block = F.expr(
        f"CAST(CAST(draw AS DECIMAL(17, 0)) * {_PRIME} % quota AS BIGINT)"
    )
    block_to_shard = (
        allocations.repartition("shard")
        .withColumn("draw", draws)
        .select("source_no", permuted_block.alias("block"), "shard")
    )

    block_sort_key = F.xxhash64(F.lit(seed), "source_no", "block").alias("block")
    # Force a sort-merge join: all blocks derive from the tree's single root row, so Spark would
    # estimate one row and broadcast them.
    pieces = _split_into_blocks(documents, block_words).join(
        block_to_shard.hint("merge"), ["source_no", "block"]
    )
    return MixPlan(
        documents.drop("words"),
        pieces.select(
            "shard",
            F.struct(block_sort_key, "offset").alias("position"),
            *("key", "source_no", "start", "epoch", "first_word", "n_words"),
        ),
    )


def _key() -> Column:
    return row_key("text", "source").alias("key")


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _assign_stream_offsets(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    share: float,
    max_epochs: int,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with their ``start`` offset and source statistics, and the source table.

    The running sum is computed per hash range segment, so no task processes an entire source.
    """
    segment_bits = (
        _SEGMENTS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    ).bit_length()
    doc_sizes = materialize(
        docs.select(
            _key(),
            F.struct(F.col("source").alias("name")).alias("source"),
            F.size(extract_words("text")).cast("long").alias("size"),
        )
        .withColumn("order", F.xxhash64(F.lit(seed), "key"))
        .withColumn("segment", F.shiftright("order", 64 - segment_bits))
    )
    segment_sizes = doc_sizes.groupBy("source", "segment").agg(
        F.sum("size").alias("size")
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        _compute_source_targets(source_sizes, weights, share, max_epochs)
    )

    def count_preceding_words(window: WindowSpec) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("size").over(running_window) - F.col("size")

    segment_offset = count_preceding_words(
        Window.partitionBy("source").orderBy("segment")
    ).alias("before")
    segment_starts = segment_sizes.select("source", "segment", segment_offset).join(
        sources, "source"
    )
    offset_in_segment = count_preceding_words(
        Window.partitionBy("source", "segment").orderBy("order", "key")
    )
    documents = (
        doc_sizes.withColumn("within", offset_in_segment)
        .join(segment_starts, ["source", "segment"])
        .withColumn("start", F.col("before") + F.col("within"))
        .select("key", "size", "start", "source_no", "source_size", "target", "words")
    )
    return materialize(documents), sources


def _compute_source_targets(
    source_sizes: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    share: float,
    max_epochs: int,
) -> DataFrame:
    """Compute each source's ``source_no``, ``target`` and ``words`` (the rounded target).

    Uses water-filling: the sources that saturate first are capped, and the rest share one level of
    words per unit of weight. Capping too few or too many gives a lower level, so the correct level
    is the maximum.
    """
    global_window = Window.partitionBy(F.lit(0))
    source_no = (
        F.row_number().over(global_window.orderBy(F.asc_nulls_last("source.name"))) - 1
    )
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source.name").eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    else:
        weight = F.get(
            F.lit([float(w) for w in weights]), F.col("source_no") % len(weights)
        )

    cap = F.when(F.col("weight") > 0, F.col("source_size") * max_epochs).otherwise(0)
    saturation_window = global_window.orderBy(F.try_divide(cap, "weight"), "source_no")
    capped_words = F.sum(cap).over(saturation_window) - cap
    uncapped_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(saturation_window)
        + F.col("weight")
    )
    budget = share * F.sum("source_size").over(global_window)
    target = F.least(
        cap,
        F.coalesce(F.max("level").over(global_window) * F.col("weight"), F.lit(0.0)),
    )
    return (
        source_sizes.withColumn("source_no", source_no)
        .withColumn("weight", weight)
        .withColumn("level", F.try_divide(budget - capped_words, uncapped_weight))
        .select("source", "source_no", "source_size", target.alias("target"))
        .withColumn("words", F.round("target").cast("long"))
    )


def _split_into_blocks(documents: DataFrame, block_words: int) -> DataFrame:
    """Split each document into one span per ``block`` that it overlaps in its source's stream."""
    start = F.col("start")
    target_words = F.col("words")
    source_size = F.col("source_size")
    begin = F.col("begin")
    end = F.col("end")
    block = F.col("block")
    blocks = F.sequence(_int_div(begin, block_words), _int_div(end - 1, block_words))
    span_start = F.greatest(begin, block * block_words)
    return (
        documents.filter((F.col("size") > 0) & (start < target_words))
        .withColumn(
            "epoch",
            F.explode(
                F.sequence(F.lit(0), _int_div(target_words - start - 1, source_size))
            ),
        )
        .withColumn("begin", start + F.col("epoch") * source_size)
        .withColumn("end", F.least(begin + F.col("size"), target_words))
        .withColumn("block", F.explode(blocks))
        .withColumn("offset", span_start - block * block_words)
        .withColumn("first_word", span_start - begin)
        .withColumn("n_words", F.least(end, (block + 1) * block_words) - span_start)
    )
