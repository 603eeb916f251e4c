"""Quality filtering by two fixed rules and a learned decision list, all as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.decision_lists import Rule, first_matching_rule, learn_rules
from starwright.llm.tables import binary_labels, hash_sample, join_texts
from starwright.llm.text_statistics import text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Features for the learned rules, each a (numerator, denominator) pair of text statistics.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 10_000
) -> list[Rule]:
    """Learn rejection rules for ``labels.quality == 0`` from at most ``max_examples`` documents.

    Null labels are excluded, as are documents that fail the base rules, since they are not
    representative of the rest. Returns no rules unless both classes are present.
    """
    sample = join_texts(
        hash_sample(binary_labels(labels, "quality"), "doc_id", max_examples), docs
    )
    stats_df = sample.select("doc_id", "label", text_statistics("text")).filter(
        ~_fails_base_rules()
    )
    rows = stats_df.select(
        F.xxhash64("doc_id"), "label", *_feature_columns().values()
    ).collect()
    _, quality_labels, *features = (
        np.array(sorted(rows), np.float64).reshape(-1, 2 + len(RATIOS)).T
    )
    return learn_rules(dict(zip(RATIOS, features)), quality_labels == 0)


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule], *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, ``text_statistics``, ``base_failed``, ``kept`` and ``rule``.

    ``base_failed`` flags texts that are too short (including null and empty) or mostly repetition.
    ``rule`` describes the first matching learned rule. ``kept`` is true if neither rejects the text.
    Duplicate rows are evaluated independently, other columns are ignored, and empty input returns
    no rows.
    """
    base_failed = _fails_base_rules()
    rule = first_matching_rule(rules, _feature_columns())
    result_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & rule.isNull(),
        "rule": rule,
    }
    return docs.select(*keep, text_statistics("text")).withColumns(result_columns)


def filter_by_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns and duplicates."""
    packed_df = docs.select(F.struct("*").alias("row"), "text")
    return (
        evaluate_quality(packed_df, rules, keep=["row"]).filter("kept").select("row.*")
    )


def _fails_base_rules() -> Column:
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (F.col("n_words") < MIN_WORDS) | is_repetitive


def _feature_columns() -> dict[str, Column]:
    return {
        name: F.col(numerator) / F.greatest(denominator, F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
