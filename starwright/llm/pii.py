"""Detect and redact personally identifiable information (PII).

Strict patterns with checksums find definite matches. Looser patterns also generate many overlapping
candidates, which boosted trees score by format and context. Candidates whose calibrated probability
exceeds their kind's threshold are added in descending probability, without overlapping each other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    map_texts,
    select_utf8_texts,
)
from starwright.llm.boosting import (
    BoostedTrees,
    fit_platt_scaling,
    fit_trees,
    sigmoid,
    find_threshold_for_precision,
)
from starwright.llm.pii_spans import (
    PII_KINDS,
    SPANS_TYPE,
    PREFILTER_PATTERN,
    Span,
    iter_candidate_spans,
    find_strict_spans,
    extract_context_words,
    extract_format_features,
)
from starwright.llm.tables import hash_sample

_CANDIDATE_BATCH_SIZE = 8192
_MIN_CUE_COUNT = 10
_CUE_PRIOR = 5


class Detector(NamedTuple):
    """Fitted PII detector. ``cues`` maps (kind, preceding word) to a log-odds weight."""

    cues: dict[tuple[int, str], float]
    trees: BoostedTrees
    scale: float
    shift: float
    thresholds: np.ndarray


def fit_detector(
    examples: DataFrame, *, max_examples: int = 5000, precision: float = 0.97
) -> Detector:
    """Fit a detector on at most ``max_examples`` rows of ``doc_id``, ``text`` and ``spans``.

    Span kinds must be in ``PII_KINDS``. A quarter of the texts is held out to calibrate
    probabilities and set each kind's threshold for the target ``precision``. A detector fitted
    without examples returns only strict matches.
    """
    sample = hash_sample(
        select_utf8_texts(examples, ["doc_id", "spans"]), "doc_id", max_examples
    )
    splits: tuple[list, list] = [], []
    for row_idx, (_, spans, text) in enumerate(sample.collect()):
        true_spans = {
            Span(start, PII_KINDS.index(kind), end) for kind, start, end in spans or []
        }
        splits[row_idx % 4 == 3].extend(
            ((text, s), s in true_spans) for s in iter_candidate_spans(text)
        )
    (train, train_labels), (holdout, holdout_labels) = (
        (
            [candidate for candidate, _ in split],
            np.array([label for _, label in split], bool),
        )
        for split in splits
    )

    cues = _fit_cue_weights(train, train_labels)
    trees = fit_trees(_build_feature_matrix(train, cues), train_labels)
    margins = trees.margins(_build_feature_matrix(holdout, cues))
    scale, shift = fit_platt_scaling(margins, holdout_labels)
    probs = sigmoid(scale * margins + shift)
    kinds = np.array([s.kind for _, s in holdout])
    kind_masks = (kinds == kind for kind in range(len(PII_KINDS)))
    thresholds = [
        find_threshold_for_precision(probs[mask], holdout_labels[mask], precision)
        for mask in kind_masks
    ]
    return Detector(cues, trees, scale, shift, np.array(thresholds))


def detect_pii(docs: DataFrame, detector: Detector) -> DataFrame:
    """Return each row's ``doc_id``, strict matches (``certain``) and all matches (``spans``).

    Span offsets are in code points with an exclusive end, and spans are sorted by start and kind.
    Null and empty texts have no spans, and duplicate rows are processed independently. Other
    columns are ignored, and empty input returns no rows.
    """

    def detect_batch(texts: pa.Array) -> list[pa.Array]:
        strict_spans, predicted_spans = _detect_spans(texts, detector)
        all_spans = [
            sorted(strict + predicted)
            for strict, predicted in zip(strict_spans, predicted_spans)
        ]
        return [_spans_to_arrow(strict_spans), _spans_to_arrow(all_spans)]

    return map_texts(docs, detect_batch, f"certain {SPANS_TYPE}, spans {SPANS_TYPE}")


def redact_documents(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace each PII span in ``text`` with a tag like ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans merge under the first span's tag. Null texts and those without PII are unchanged.
    """

    def redact_batch(texts: pa.Array) -> list[pa.Array]:
        all_spans = [
            sorted(strict + predicted)
            for strict, predicted in zip(*_detect_spans(texts, detector))
        ]
        redacted = [
            _redact_text(text.as_py(), spans) if spans else None
            for text, spans in zip(texts, all_spans)
        ]
        return [pc.coalesce(pa.array(redacted, texts.type), texts)]

    packed_row = F.struct("*").withField("text", F.col("text").isNotNull())
    redacted_df = map_texts(
        docs.select(packed_row.alias("row"), "text"),
        redact_batch,
        "text string",
        keep=["row"],
    )
    row = F.col("row").withField("text", F.when(F.col("row.text"), F.col("text")))
    return redacted_df.select(row.alias("row")).select("row.*")


def _fit_cue_weights(
    candidates: Sequence[tuple[str, Span]], labels: np.ndarray
) -> dict[tuple[int, str], float]:
    counts: Counter[tuple[int, str, bool]] = Counter()
    for (text, span), label in zip(candidates, labels.tolist()):
        counts.update(
            (span.kind, word, label)
            for word in {"", *extract_context_words(text, span)}
        )

    def log_odds(kind: int, word: str) -> float:
        prior_odds = (counts[kind, "", True] + 1) / (counts[kind, "", False] + 1)
        positives = counts[kind, word, True] / prior_odds
        negatives = counts[kind, word, False]
        return float(np.log((positives + _CUE_PRIOR) / (negatives + _CUE_PRIOR)))

    return {
        (kind, word): round(log_odds(kind, word), 1)
        for (kind, word, _), count in counts.items()
        if word and count >= _MIN_CUE_COUNT
    }


def _build_feature_matrix(
    candidates: Sequence[tuple[str, Span]], cues: dict[tuple[int, str], float]
) -> np.ndarray:
    def extract_features(text: str, span: Span) -> list[float]:
        weights = [
            0.0,
            *(
                cues.get((span.kind, word), 0.0)
                for word in extract_context_words(text, span)
            ),
        ]
        return [*extract_format_features(text, span), max(weights), min(weights)]

    rows = [extract_features(text, span) for text, span in candidates]
    return np.array(rows, np.float32) if rows else np.empty((0, 1), np.float32)


def _detect_spans(
    texts: pa.Array, detector: Detector
) -> tuple[list[list[Span]], list[list[Span]]]:
    """Return the strict spans and the additional model-predicted spans for each text."""
    matched_indices = pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    )
    matched_texts = dict(
        zip(matched_indices.to_pylist(), texts.take(matched_indices).to_pylist())
    )
    accepted: dict[int, list[tuple[float, Span]]] = {}
    for text_idx, prob, span in _iter_accepted_candidates(matched_texts, detector):
        accepted.setdefault(text_idx, []).append((-prob, span))

    strict_spans = [
        find_strict_spans(matched_texts[i]) if i in matched_texts else []
        for i in range(len(texts))
    ]
    predicted_spans: list[list[Span]] = [[] for _ in strict_spans]
    for text_idx, scored_spans in accepted.items():
        ranked_spans = (span for _, span in sorted(scored_spans))
        predicted_spans[text_idx] = _select_non_overlapping(
            ranked_spans, strict_spans[text_idx], len(matched_texts[text_idx])
        )
    return strict_spans, predicted_spans


def _iter_accepted_candidates(
    texts: dict[int, str], detector: Detector
) -> Iterator[tuple[int, float, Span]]:
    candidates = (
        (text_idx, span)
        for text_idx, text in texts.items()
        for span in iter_candidate_spans(text)
    )
    while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
        features = _build_feature_matrix(
            [(texts[text_idx], span) for text_idx, span in batch], detector.cues
        )
        probs = sigmoid(
            detector.scale * detector.trees.margins(features) + detector.shift
        )
        for (text_idx, span), prob in zip(batch, probs.tolist()):
            if prob > detector.thresholds[span.kind]:
                yield text_idx, prob, span


def _select_non_overlapping(
    candidates: Iterable[Span], strict_spans: list[Span], text_length: int
) -> list[Span]:
    """Greedily select non-overlapping candidates that are not fully covered by strict spans."""
    strict_mask = bytearray(text_length)
    selected_mask = bytearray(text_length)
    for start, _, end in strict_spans:
        strict_mask[start:end] = b"\1" * (end - start)
    selected = []
    for span in candidates:
        if (
            0 in strict_mask[span.start : span.end]
            and 1 not in selected_mask[span.start : span.end]
        ):
            selected_mask[span.start : span.end] = b"\1" * (span.end - span.start)
            selected.append(span)
    return selected


def _spans_to_arrow(spans_by_text: list[list[Span]]) -> pa.Array:
    starts, kinds, ends = (
        np.array([s for spans in spans_by_text for s in spans], np.int64)
        .reshape(-1, 3)
        .T
    )
    columns = [pa.array(PII_KINDS).take(kinds), pa.array(starts), pa.array(ends)]
    values = pa.StructArray.from_arrays(columns, ["kind", "start", "end"])
    return to_list_array(
        values, sizes_to_offsets([len(spans) for spans in spans_by_text])
    )


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for start, kind, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{PII_KINDS[kind].upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
