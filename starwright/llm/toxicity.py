"""Toxic span tagging and document scoring with a linear-chain conditional random field (CRF).

``fit_tagger`` trains on texts annotated with toxic spans. If only document-level labels are
available, use ``mark_toxic_tokens`` to derive the spans first. Tokens are runs of letters and
digits. Span offsets are measured in code points, and the end is exclusive.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from starwright.functions.aggregates import total
from starwright.llm.batches import (
    to_list_array,
    get_list_offsets,
    map_texts,
    offsets_to_group_ids,
    slice_batch_by_bytes,
    select_utf8_texts,
)
from starwright.llm.crf import TaggedSequences, Field, fit_crf
from starwright.llm.tables import binary_labels, hash_sample, join_texts
from starwright.llm.words import Words, split_words
from starwright.sources.scratch import materialize

SPANS_SCHEMA = "spans array<struct<start: long, end: long>>"

_TOKEN_PATTERN = r"[\p{L}\p{N}\p{M}]+"
_NON_ASCII_SEPARATOR_PATTERN = r"[^\p{L}\p{N}\p{M}\x00-\x7F]"
_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_STEM_LENGTHS = range(3, 9)
_MIN_RISK_RATIO = 20


class Tagger(NamedTuple):
    """A fitted CRF (``field``) and the vocabulary of each feature template (``values``)."""

    values: list[pa.Array]
    field: Field


def mark_toxic_tokens(
    docs: DataFrame, labels: DataFrame, *, max_per_class: int = 3000
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``spans`` for up to ``max_per_class`` documents per class.

    A token is marked if ``labels.toxic`` is true for its document and its word or one of its stems
    is a cue, meaning far more frequent in toxic documents than chance can explain. Near duplicates
    count as one document; otherwise every rare word in a heavily duplicated toxic text would be
    mistaken for a cue.
    """
    doc_labels = binary_labels(labels, "toxic")
    toxic_sample, clean_sample = (
        hash_sample(doc_labels.filter(F.col("label") == label), "doc_id", max_per_class)
        for label in (True, False)
    )
    sample = materialize(join_texts(toxic_sample.union(clean_sample), docs))
    sample = sample.join(
        F.broadcast(materialize(_deduplicate_by_minhash(sample))), "doc_id"
    )
    cues = _find_toxic_cues(sample)
    cue_words, cue_stems = (
        pa.array([row.cue for row in cues if row.is_stem == is_stem], pa.large_string())
        for is_stem in (False, True)
    )

    def mark_cues(texts: pa.Array) -> list[pa.Array]:
        tokens = _tokenize(texts)
        is_cue = pc.is_in(tokens.distinct, cue_words)
        for token_stems in tokens.stems():
            is_cue = pc.or_(is_cue, pc.is_in(token_stems, cue_stems))
        return [tokens.spans(is_cue.to_numpy(zero_copy_only=False)[tokens.indices])]

    with_body = sample.withColumn("body", F.col("text"))
    marked = map_texts(
        with_body, mark_cues, SPANS_SCHEMA, keep=["doc_id", "label", "body"]
    )
    spans = F.filter("spans", lambda _: F.col("label"))
    return marked.select("doc_id", F.col("body").alias("text"), spans.alias("spans"))


def fit_tagger(examples: DataFrame, *, max_examples: int = 6000) -> Tagger:
    """Fit a tagger on at most ``max_examples`` rows of ``doc_id``, ``text`` and toxic ``spans``.

    A token is toxic if a span overlaps it. Its features are its word, stems, suffix and both
    neighbouring words, restricted to values seen on at least two toxic tokens. A tagger trained
    without any spans never tags anything.
    """
    sample = hash_sample(
        select_utf8_texts(examples, ["doc_id", "spans"]), "doc_id", max_examples
    )
    chunks = [
        chunk
        for batch in sample.toArrow().combine_chunks().to_batches()
        for chunk in slice_batch_by_bytes(batch, 2**17)
    ]
    toxic_values = [_extract_toxic_feature_values(chunk) for chunk in chunks] or [
        _tokenize(pa.array([""])).columns()
    ]
    vocabs = [
        _find_repeated_values(pa.concat_arrays(template))
        for template in zip(*toxic_values)
    ]

    batches = []
    for chunk in chunks:
        tokens = _tokenize(chunk["text"])
        if len(tokens.indices):
            tags = tokens.overlapping(chunk["spans"])
            batches.append(TaggedSequences(tokens.features(vocabs), tokens.first, tags))
    return Tagger(vocabs, fit_crf(batches, 1 + sum(map(len, vocabs))))


def tag_toxicity(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return ``doc_id``, a toxicity ``score`` from 0 to 1, and toxic ``spans`` for every row.

    Spans cover the tokens whose marginal probability exceeds 0.5. The score is the greater of the
    maximum token marginal and the noisy-OR of the squared marginals, so several suspect tokens
    raise the score but the many small marginals of a very long text do not. Null texts and texts
    without words score 0. The score depends only on the text, so duplicate rows score the same
    and other columns are ignored. Empty input returns no rows.
    """

    def tag_batch(texts: pa.Array) -> list[pa.Array | np.ndarray]:
        tokens = _tokenize(texts)
        marginals = tagger.field.marginals(tokens.features(tagger.values), tokens.first)
        text_indices = offsets_to_group_ids(tokens.words.bounds)
        log_complements = np.log1p(-np.minimum(marginals**2, 1 - 1e-15))
        scores = 1 - np.exp(np.bincount(text_indices, log_complements, len(texts)))
        np.maximum.at(scores, text_indices, marginals)
        return [scores, tokens.spans(marginals > 0.5)]

    return map_texts(
        docs, tag_batch, f"score double, {SPANS_SCHEMA}", slice_bytes=2**20
    )


def _token_column() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_TOKEN_PATTERN), 0).alias(
        "tokens"
    )


def _deduplicate_by_minhash(sample: DataFrame) -> DataFrame:
    """Return the ids that are lowest for their label in all four of their bigram MinHash bands."""
    tokens = sample.select("doc_id", "label", _token_column())
    next_tokens = F.slice("tokens", 2, F.size("tokens"))
    hashes = F.zip_with(
        "tokens", next_tokens, lambda word, next_word: F.xxhash64(word, next_word)
    )
    bigrams = tokens.withColumn("pairs", hashes)

    def minhash(seed: int) -> Column:
        return F.array_min(
            F.transform("pairs", lambda bigram: F.xxhash64(bigram, F.lit(seed)))
        )

    bands = F.array(
        *(F.xxhash64(minhash(seed), minhash(seed + 1)) for seed in (0, 2, 4, 6))
    )
    is_first = F.col("doc_id") == F.min("doc_id").over(
        Window.partitionBy("label", "band")
    )
    return (
        bigrams.select("doc_id", "label", F.explode(bands).alias("band"))
        .withColumn("first", is_first)
        .groupBy("doc_id")
        .agg(F.every("first").alias("original"))
        .filter("original")
        .select("doc_id")
    )


def _find_toxic_cues(sample: DataFrame) -> list[Row]:
    """Find words and stems whose toxicity likelihood ratio exceeds the number of candidates tested.

    Each distinct word counts once per document. A cue must occur in at least two toxic documents.
    """
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    toxic_doc_id = F.when(F.col("label"), F.col("doc_id"))
    stem_lengths = F.filter(F.lit([0, *_STEM_LENGTHS]), lambda n: n < F.length("word"))
    is_stem = F.col("letters") > 0
    counts = materialize(
        sample.select("doc_id", "label", _token_column())
        .withColumn("word", F.explode(F.array_distinct("tokens")))
        .groupBy("word")
        .agg(
            F.count_if("label"),
            F.count_if(~F.col("label")),
            F.min(toxic_doc_id),
            F.max(toxic_doc_id),
        )
        .toDF("word", "toxic", "clean", "first", "last")
        .withColumn("letters", F.explode(stem_lengths))
        .withColumn(
            "cue", F.when(is_stem, F.left("word", "letters")).otherwise(F.col("word"))
        )
        .groupBy("cue", is_stem)
        .agg(F.sum(toxic_count), F.sum(clean_count), F.min("first") < F.max("last"))
        .toDF("cue", "is_stem", "toxic", "clean", "is_shared")
    )
    totals = (total(name, ~F.col("is_stem")) for name in ("toxic", "clean"))
    num_candidates, toxic_total, clean_total = counts.agg(F.count("*"), *totals).first()
    if not toxic_total or not clean_total:
        return []

    pooled_rate = (toxic_count + clean_count) / (toxic_total + clean_total)
    log_likelihood_ratio = sum(
        F.coalesce(count * F.log(count / class_total / pooled_rate), F.lit(0.0))
        for count, class_total in (
            (toxic_count, toxic_total),
            (clean_count, clean_total),
        )
    )
    is_high_risk = (
        toxic_count / toxic_total >= _MIN_RISK_RATIO * clean_count / clean_total
    )
    return counts.filter(
        F.col("is_shared")
        & is_high_risk
        & (log_likelihood_ratio > F.log(F.lit(num_candidates)))
    ).collect()


class _Tokens(NamedTuple):
    words: Words
    distinct: pa.Array
    indices: np.ndarray
    first: np.ndarray

    def stems(self) -> list[pa.Array]:
        """Return each distinct word's prefix per stem length, or null unless the word is longer."""
        lengths = pc.utf8_length(self.distinct)
        return [
            pc.if_else(
                pc.greater(lengths, n),
                pc.utf8_slice_codeunits(self.distinct, 0, n),
                None,
            )
            for n in _STEM_LENGTHS
        ]

    def templates(self) -> list[tuple[pa.Array, np.ndarray]]:
        """Return each feature template's values and every token's index into them."""
        bias, suffix = (
            pc.utf8_slice_codeunits(self.distinct, *bounds)
            for bounds in [(0, 0), (-3,)]
        )
        padded_words = pa.concat_arrays(
            [self.distinct, pa.array([""], self.distinct.type)]
        )
        prev_indices = np.where(
            self.first, len(self.distinct), np.roll(self.indices, 1)
        )
        next_indices = np.roll(
            np.where(self.first, len(self.distinct), self.indices), -1
        )
        token_templates = [
            (values, self.indices)
            for values in (bias, self.distinct, suffix, *self.stems())
        ]
        return [
            *token_templates,
            (padded_words, prev_indices),
            (padded_words, next_indices),
        ]

    def columns(self, selection: np.ndarray | slice = slice(None)) -> list[pa.Array]:
        """Return each template's values for the tokens in ``selection``."""
        return [values.take(indices[selection]) for values, indices in self.templates()]

    def features(self, vocabs: list[pa.Array]) -> np.ndarray:
        """Return feature ids ``[template, token]``, numbered from 1 across all ``vocabs``.

        Out-of-vocabulary values get id 0.
        """
        offsets = np.cumsum([1, *map(len, vocabs)])
        rows = []
        for (values, indices), vocab, offset in zip(self.templates(), vocabs, offsets):
            feature_ids = (
                pc.add(pc.index_in(values, vocab), offset).fill_null(0).to_numpy()
            )
            rows.append(feature_ids.astype(np.min_scalar_type(offsets[-1]))[indices])
        return np.stack(rows)

    def spans(self, is_tagged: np.ndarray) -> pa.Array:
        """Merge consecutive tagged tokens into spans and return their offsets for each text."""
        continues_span = is_tagged & np.roll(is_tagged, 1) & ~self.first
        start_tokens = np.flatnonzero(is_tagged & ~continues_span)
        end_tokens = np.flatnonzero(is_tagged & ~np.roll(continues_span, -1))
        bounds = np.searchsorted(start_tokens, self.words.bounds)
        text_starts = self.words.text_starts[offsets_to_group_ids(bounds)]
        positions = self._code_points(
            text_starts, self.words.starts[start_tokens], self.words.ends[end_tokens]
        )
        offsets = pa.StructArray.from_arrays(
            list(positions[1:] - positions[0]), ["start", "end"]
        )
        return to_list_array(offsets, bounds)

    def overlapping(self, spans: pa.Array) -> np.ndarray:
        """Return a boolean mask of the tokens that overlap their text's ``spans``."""
        (text_starts,) = self._code_points(self.words.text_starts)
        starts, ends = self._code_points(self.words.starts, self.words.ends)
        is_tagged = np.zeros(len(starts), bool)
        for text_idx, span in zip(
            offsets_to_group_ids(get_list_offsets(spans)), spans.flatten().to_pylist()
        ):
            start = text_starts[text_idx] + span["start"]
            end = text_starts[text_idx] + span["end"]
            end = min(end, text_starts[text_idx + 1])
            is_tagged[
                np.searchsorted(ends, start, "right") : np.searchsorted(starts, end)
            ] = True
        return is_tagged

    def _code_points(self, *byte_offsets: np.ndarray) -> np.ndarray:
        continuation_offsets = np.flatnonzero(self.words.data & 0xC0 == 0x80)
        offsets = np.stack(byte_offsets)
        return offsets - np.searchsorted(continuation_offsets, offsets)


def _tokenize(texts: pa.Array) -> _Tokens:
    words = split_words(
        pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR_PATTERN, " "),
        _ASCII_SEPARATORS,
    )
    distinct, indices = words.encoded()
    is_first = np.zeros(len(indices) + 1, bool)
    is_first[words.bounds] = True
    return _Tokens(words, pc.utf8_lower(distinct), indices, is_first[:-1])


def _extract_toxic_feature_values(batch: pa.RecordBatch) -> list[pa.Array]:
    tokens = _tokenize(batch["text"])
    return tokens.columns(tokens.overlapping(batch["spans"]))


def _find_repeated_values(values: pa.Array) -> pa.Array:
    distinct, counts = values.value_counts().flatten()
    return distinct.filter(pc.greater(counts, 1))
