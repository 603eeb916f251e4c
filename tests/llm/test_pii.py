"""All addresses, numbers and dates in these tests are synthetic; none are real PII."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starwright.llm.boosting import fit_platt_scaling, fit_trees, sigmoid
from starwright.llm.pii import detect_pii, fit_detector, redact_documents
from starwright.llm.pii_examples import EXAMPLE_SCHEMA, generate_synthetic_examples
from starwright.llm.pii_spans import (
    PII_KINDS,
    PREFILTER_PATTERN,
    iter_candidate_spans,
    find_strict_spans,
    extract_format_features,
)
from starwright.llm.queries import personal_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    read_input_rows,
    generate_text,
)
from tests.support.rows import assert_rows, make_df


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def is_card(text: str) -> bool:
    luhn_digits = [
        d if i % 2 == 0 else 2 * d - 9 * (d > 4)
        for i, d in enumerate(extract_digits(text)[::-1])
    ]
    return 12 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_DETECTORS = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    (r"[0-9]([\x20-]?[0-9])+", is_card),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 9 <= len(extract_digits(text)) <= 15),
]


def find_reference_spans(text: str) -> list[tuple[int, int, int]]:
    return sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(REFERENCE_DETECTORS)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


FRAGMENTS = [
    *"a_é٣@.+-() :/\n0",
    "255",
    "256",
    "1.2",
    "0000",
    "@b.c",
    "DE89",
    "4242",
    " at ",
    "ſ",
]


@settings(max_examples=3000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_strict_spans_match_reference_patterns(text):
    assert find_strict_spans(text) == find_reference_spans(text)
    assert re.search(PREFILTER_PATTERN, text) or not find_strict_spans(text)
    assert (
        len(
            {
                len(extract_format_features(text, span))
                for span in iter_candidate_spans(text)
            }
        )
        <= 1
    )


def test_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 20, (30_000, 3)).astype(float)
    true_probs = np.where((features[:, 0] > 12) != (features[:, 1] > 5), 0.8, 0.1)
    labels = rng.random(len(features)) < true_probs
    trees = fit_trees(features[:20_000], labels[:20_000], count=10, depth=3)
    margins = trees.margins(features[20_000:])
    scale, shift = fit_platt_scaling(margins, labels[20_000:])
    assert np.abs(sigmoid(scale * margins + shift) - true_probs[20_000:]).mean() < 0.02


def test_precision_and_recall_on_held_out_examples(spark, detector):
    examples = generate_synthetic_examples(spark, 1500, seed=1)
    true_spans = {
        (row.doc_id, *span) for row in examples.collect() for span in row.spans
    }
    rows = detect_pii(examples, detector).collect()
    strict_spans = {(row.doc_id, *span) for row in rows for span in row.certain}
    detected_spans = {(row.doc_id, *span) for row in rows for span in row.spans}
    assert strict_spans < detected_spans and len(strict_spans & true_spans) < 0.6 * len(
        true_spans
    )
    assert len(detected_spans & true_spans) > 0.93 * len(true_spans)
    assert len((detected_spans - strict_spans) & true_spans) > 0.95 * len(
        detected_spans - strict_spans
    )


def test_redaction_uses_format_and_context(detector):
    cases = {
        "😀 write to kim.9@mail.example.org now": "😀 write to [EMAIL] now",
        "or kim [at] example [dot] org today": "or [EMAIL] today",
        "so +1 (269) 555-0196 4111111111111111 and": "so [PHONE] [CARD] and",
        "please call 555-0142 after six": "please call [PHONE] after six",
        "she was born on 14/03/1985 there": "she was born on [BIRTH_DATE] there",
        "pay DE89 3704 0044 0532 0130 00 soon": "pay [IBAN] soon",
        "from 192.0.2.17 and 2001:db8::1 too": "from [IP] and [IP] too",
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "your order 555-0142 has left",
        "it was published on 14/03/1985 there",
        "Apache License, Version 2.0. In 1999-2004, pages 12-15, about 1,250,000 of them.",
        "look at example.com at 10:30:00",
    ]
    docs = documents([*cases, *clean_texts])
    redacted_df = redact_documents(docs, detector)
    assert redacted_df.schema.simpleString() == docs.schema.simpleString()
    assert_rows(redacted_df, "doc_id text", enumerate([*cases.values(), *clean_texts]))


def test_redaction_uses_german_french_and_spanish_context(detector):
    cases = {
        "sie ist geboren am 23.04.1971 in Ulm": "sie ist geboren am [BIRTH_DATE] in Ulm",
        "elle est née le 14/03/1985 ici": "elle est née le [BIRTH_DATE] ici",
        "ella nació el 17/06/1990 allí": "ella nació el [BIRTH_DATE] allí",
        "mein Telefon 555-0142 ist neu": "mein Telefon [PHONE] ist neu",
        "su teléfono 555-0142 es nuevo": "su teléfono [PHONE] es nuevo",
        "son passeport 731904265 expire": "son passeport [NATIONAL_ID] expire",
    }
    clean_texts = [
        "das Fest war am 23.04.1971 in Ulm",
        "il est paru le 14/03/1985 ici",
        "se firmó el 17/06/1990 allí",
        "die Rechnung 555-0142 ist neu",
        "la facture 731904265 expire",
    ]
    redacted_df = redact_documents(documents([*cases, *clean_texts]), detector)
    assert_rows(redacted_df, "doc_id text", enumerate([*cases.values(), *clean_texts]))


def test_detects_pii_after_very_long_texts_and_character_runs(detector):
    character_runs = [
        "a" * 10**6,
        "7" * 10**6,
        "+1" + " " * 10**6,
        "1.2.3." + "9" * 10**4,
    ]
    prefixes = [generate_text(0, 200_000), *character_runs]
    rows = index_by_id(
        detect_pii(documents(f"{prefix} ; a@b.co" for prefix in prefixes), detector)
    )
    for doc_id, prefix in enumerate(prefixes):
        assert rows[doc_id].spans == [("email", len(prefix) + 3, len(prefix) + 9)]


def test_empty_tables(detector):
    assert redact_documents(documents([]), detector).isEmpty()
    untrained_detector = fit_detector(make_df(EXAMPLE_SCHEMA, []))
    docs = documents(["call 555-0142 or a@b.co"])
    assert_rows(
        redact_documents(docs, untrained_detector), "text", ["call 555-0142 or [EMAIL]"]
    )


def test_personal_data_query_finds_reference_spans_and_none_in_clean_documents(
    spark, data_dirs
):
    rows = index_by_id(personal_data(spark, data_dirs["sf0.01"]))
    for document in read_input_rows(data_dirs["sf0.01"], "documents"):
        row, spans = rows[document["doc_id"]], find_reference_spans(document["text"])
        formatted_spans = [
            f"{PII_KINDS[kind]}:{start}:{end}" for start, kind, end in spans
        ]
        assert list(row[1:5]) == [
            sum(kind == k for _, kind, _ in spans) for k in range(4)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
        assert spans or not row.spans or re.search(r"\b[0-9]{16}\b", document["text"])
