"""An unpruned, interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Tokens are a text's ASCII-lowercased words followed by an end token; start tokens pad the initial
context. Null text is treated as empty, and duplicate rows are each counted and scored.

Orders are counted from highest to lowest, with one pass and one shuffle each. An n-gram seen ``c``
times adds ``1 / c`` per occurrence to its suffix and its context, for a total of 1. This turns
Kneser-Ney continuation counts into plain sums, which are pre-aggregated before the shuffle and
partitioned by the hash of the full n-gram, so no word or context can become a hot key.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starwright.llm.batches import (
    SLICE_BYTES,
    map_texts,
    offsets_to_group_ids,
    slice_batch_by_bytes,
    select_utf8_texts,
)
from starwright.llm.files import to_local_path
from starwright.llm.hash_arrays import BLOCK_SCHEMA, HashArrays, combine_hashes
from starwright.llm.words import split_words
from starwright.sources.scratch import get_checkpoint_dir
from starwright.sources.storage import Folder

# Hashes of the start and end tokens. Both tokens contain a space, so no word can match them.
_START = xxh3_64_intdigest(b" start")
_END = xxh3_64_intdigest(b" end")

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Level(NamedTuple):
    """The n-gram statistics of one order.

    The highest-order table stores raw counts. The others store the raw count, the adjusted count
    (distinct preceding words) and, for the n-gram as a context, the sums of its continuations'
    adjusted counts and discounts. ``spectrum`` holds the counts of counts: the number of n-grams
    with an adjusted count of 0, 1, 2, 3, 4, and 5 or more.
    """

    table: HashArrays
    spectrum: np.ndarray
    occurrences: int
    adjusted: int

    def discount(self, counts: np.ndarray) -> np.ndarray:
        """Return the discount for each count, estimated separately for 1, 2, and 3 or more.

        Falls back to ``k / 2`` if the estimate for count ``k`` is not strictly between 0 and ``k``.
        """
        _, n1, n2, *_ = self.spectrum
        k = np.arange(4)
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = n1 / (n1 + 2 * n2) * self.spectrum[k + 1] / self.spectrum[k]
        estimates = k - (k + 1) * ratio
        discounts = np.where((estimates > 0) & (estimates < k), estimates, k / 2)
        return discounts[np.minimum(counts, 3).astype(np.int64)]


class LanguageModel(NamedTuple):
    """A trained model with one level per n-gram order, unigrams first."""

    levels: tuple[Level, ...]

    @property
    def folder(self) -> str:
        return self.levels[0].table.folder

    @property
    def train_tokens(self) -> int:
        return self.levels[0].occurrences

    @property
    def vocabulary_size(self) -> int:
        return int(self.levels[0].spectrum[1:].sum())


def train_language_model(
    docs: DataFrame,
    *,
    order: int = 3,
    folder: str | None = None,
    shard_bytes: int = 12 * 2**20,
) -> LanguageModel:
    """Count all n-grams in ``text`` and write them to a new subfolder of the shared ``folder``.

    Without a folder, the model is temporary and lasts until the application ends. Each order gets
    a shard per ``shard_bytes`` of text, which bounds task memory. Workers memory-map a mounted
    folder directly; for any other filesystem, Spark copies the model to each worker.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    if folder:
        model_dir = Folder(spark, f"{folder}/ngrams-{uuid.uuid4().hex}").path
    else:
        model_dir = Folder(spark, get_checkpoint_dir(spark)).temporary_subfolder(
            "ngrams"
        )
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard_bits = (total_bytes // shard_bytes).bit_length()

    levels: list[Level] = []
    with _eager_shuffle_cleanup(spark):
        for n in range(order, 0, -1):
            table = HashArrays(model_dir, f"{n}-grams", 4 if levels else 1, shard_bits)
            levels.insert(
                0,
                _count_ngrams(
                    select_utf8_texts(docs), n, table, levels[0] if levels else None
                ),
            )
    model = LanguageModel(tuple(levels))
    distribute_model(spark, model)
    return model


def distribute_model(spark: SparkSession, model: LanguageModel) -> None:
    """Copy the model files to the workers, unless they can be memory-mapped in place."""
    if not to_local_path(model.folder) and model.levels[0].table.filled:
        spark.sparkContext.addFile(model.folder, recursive=True)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, both scores and ``perplexity`` for each row.

    ``score`` is the log10 probability of the text, and ``unigram_score`` is the same under an
    add-one smoothed unigram baseline. All out-of-vocabulary words share one unknown token, so both
    scores are always finite. A model trained on no text has only that token and scores 0.
    """
    mmap_cache: dict[str, list[np.ndarray]] = {}

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        ngrams, doc_starts = _hash_ngrams(texts, len(model.levels))
        probabilities, counts = _compute_token_probabilities(model, ngrams, mmap_cache)
        baseline = (counts + 1) / (model.train_tokens + model.vocabulary_size + 1)
        token_metrics = [
            np.ones(len(counts)),
            counts > 0,
            np.log10(baseline),
            np.log10(probabilities),
        ]
        for values in token_metrics:
            values[doc_starts] = 0
        return [
            np.add.reduceat(values, doc_starts, dtype=np.float64)
            for values in token_metrics
        ]

    schema = "n_tokens long, n_known long, unigram_score double, score double"
    scored = map_texts(docs, score_batch, schema)
    return scored.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def _hash_ngrams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return per-order hashes of the n-gram ending at each position, and the start token positions."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary, indices = words.encoded()
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes))

    doc_starts = words.bounds[:-1] + 2 * np.arange(len(texts))
    tokens = np.full(len(indices) + 2 * len(texts), _END, np.uint64)
    tokens[doc_starts] = _START
    tokens[np.arange(len(indices)) + 2 * offsets_to_group_ids(words.bounds) + 1] = (
        hashes[indices]
    )

    ngrams = [tokens]
    while len(ngrams) < order:
        context = np.roll(ngrams[-1], 1)
        context[doc_starts] = ngrams[-1][doc_starts]
        ngrams.append(combine_hashes(context, tokens))
    return ngrams, doc_starts


def _count_ngrams(
    texts: DataFrame, n: int, table: HashArrays, higher_level: Level | None
) -> Level:
    """Populate the table of order ``n``, using the completed level of order ``n + 1`` if any."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        mmap_cache: dict[str, list[np.ndarray]] = {}
        for batch in batches:
            for chunk in slice_batch_by_bytes(batch, SLICE_BYTES):
                ngrams, doc_starts = _hash_ngrams(chunk["text"], n + bool(higher_level))
                is_token = np.ones(len(ngrams[0]))
                is_token[doc_starts] = 0
                columns = [is_token]
                if higher_level:
                    higher_sums = higher_level.table.lookup(ngrams[n], mmap_cache)
                    weight = is_token / np.maximum(higher_sums[0], 1)
                    adjusted_counts = _get_adjusted_counts(higher_sums)
                    context_columns = [
                        weight * adjusted_counts,
                        weight * higher_level.discount(adjusted_counts),
                    ]
                    columns += [
                        weight,
                        *(np.roll(values, -1) for values in context_columns),
                    ]
                yield table.blocks(ngrams[n - 1], columns)

    def write_shard(blocks: pa.Table) -> pa.Table:
        shard = blocks["shard"][0].as_py()
        keys, sums = table.merge(blocks)
        counts = [np.rint(column, out=column) for column in sums[:3]]
        discounts = [
            column.astype(np.float32).astype(np.float64) for column in sums[3:]
        ]
        table.write(shard, keys, counts + discounts)
        adjusted_counts = _get_adjusted_counts(counts).astype(np.int64)
        spectrum = np.bincount(np.minimum(adjusted_counts, 5), minlength=6)
        totals = [int(counts[0].sum()), int(adjusted_counts.sum()), *spectrum.tolist()]
        return pa.table({"shard": [shard], "totals": [totals]})

    shard_stats = (
        texts.mapInArrow(compute_partial_sums, BLOCK_SCHEMA)
        .groupBy("shard")
        .applyInArrow(write_shard, "shard long, totals array<long>")
        .collect()
    )
    totals = sum((np.array(row.totals) for row in shard_stats), np.zeros(8, np.int64))
    populated_table = table._replace(filled=frozenset(row.shard for row in shard_stats))
    return Level(populated_table, totals[2:], int(totals[0]), int(totals[1]))


def _get_adjusted_counts(sums: np.ndarray | list[np.ndarray]) -> np.ndarray:
    return sums[min(1, len(sums) - 1)]


def _compute_token_probabilities(
    model: LanguageModel,
    ngrams: list[np.ndarray],
    mmap_cache: dict[str, list[np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's probability given its context, and its count in the training data."""
    unigrams = model.levels[0]
    probabilities = np.full(len(ngrams[0]), 1 / (model.vocabulary_size + 1))
    context_total = np.float64(unigrams.adjusted)
    discount_mass = unigrams.discount(np.arange(6)) @ unigrams.spectrum
    for level, hashes in zip(model.levels, ngrams):
        sums = level.table.lookup(hashes, mmap_cache)
        adjusted_counts = _get_adjusted_counts(sums)
        smoothed_counts = (
            adjusted_counts
            - level.discount(adjusted_counts)
            + discount_mass * probabilities
        )
        np.divide(
            smoothed_counts, context_total, out=probabilities, where=context_total > 0
        )
        if level is unigrams:
            counts = sums[0]
        if level is not model.levels[-1]:
            context_total, discount_mass = np.roll(sums[2:], 1, axis=1)
    return probabilities, counts


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when each query ends instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
