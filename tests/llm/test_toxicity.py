"""The insults in these tests are synthetic examples for the tagger to detect."""

from itertools import product

import numpy as np
import pytest

from starwright.llm.crf import Field
from starwright.llm.queries import toxicity_scores
from starwright.llm.toxicity import (
    SPANS_SCHEMA,
    fit_tagger,
    mark_toxic_tokens,
    tag_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    assign_fold,
    read_input_rows,
    generate_text,
)
from tests.support.rows import make_df

EXAMPLES_SCHEMA = f"doc_id long, text string, {SPANS_SCHEMA}"
LABELS_SCHEMA = "doc_id long, toxic int"


def example(doc_id: int, phrase: str, is_toxic: bool) -> tuple:
    prefix = generate_text(doc_id, 20) + " "
    spans = [{"start": len(prefix), "end": len(prefix + phrase)}] if is_toxic else []
    return doc_id, f"{prefix}{phrase} {generate_text(-doc_id, 20)}", spans


@pytest.fixture(scope="module")
def tagger():
    phrases = [
        ("nitwit", True),
        ("dirty rat", True),
        ("dirty floor", False),
        ("lab rat", False),
    ]
    examples = [example(n, *phrases[n % 4]) for n in range(200)]
    return fit_tagger(
        make_df(EXAMPLES_SCHEMA, [*examples, (200, None, None), (None, "", [])])
    )


def test_crf_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    crf = Field(rng.normal(0, 2, 6), rng.normal(0, 2, (3, 2)))
    sequences = [rng.integers(0, 6, (2, length)) for length in (1, 7, 2, 5)]
    expected = []
    for features in sequences:
        tag_sequences = np.array(list(product((0, 1), repeat=features.shape[1])))
        prev_tags = np.column_stack(
            [np.full(len(tag_sequences), 2), tag_sequences[:, :-1]]
        )
        scores = tag_sequences @ crf.weights[features].sum(0) + crf.moves[
            prev_tags, tag_sequences
        ].sum(1)
        expected.extend(np.exp(scores) @ tag_sequences / np.exp(scores).sum())
    is_start = np.concatenate(
        [np.arange(features.shape[1]) == 0 for features in sequences]
    )
    assert crf.marginals(np.hstack(sequences), is_start) == pytest.approx(
        expected, abs=1e-12
    )


def test_spans_use_code_point_offsets_and_depend_on_context(tagger):
    texts = [
        "😀 é, “NITWIT”! you dirty rat",
        "a dirty floor and a lab rat",
        "nitwit",
        "nitwit",
    ]
    rows = index_by_id(tag_toxicity(documents(texts), tagger))
    tagged_phrases = [
        [text[start:end] for start, end in rows[n].spans]
        for n, text in enumerate(texts)
    ]
    assert tagged_phrases == [["NITWIT", "dirty rat"], [], ["nitwit"], ["nitwit"]]
    assert [rows[n].score > 0.7 for n in range(4)] == [True, False, True, True]


def test_very_long_text_is_toxic_only_if_it_contains_an_insult(tagger):
    clean_text = generate_text(1, 400_000)
    rows = index_by_id(
        tag_toxicity(documents([clean_text, f"{clean_text} nitwit"]), tagger)
    )
    assert rows[0].score < 0.2 and rows[1].score > 0.9
    assert rows[1].spans == [(len(clean_text) + 1, len(clean_text) + 7)]


def test_edge_case_texts_are_non_toxic_and_blank_texts_score_zero(tagger):
    rows = index_by_id(tag_toxicity(documents(EDGE_CASE_TEXTS), tagger))
    assert [rows[n].score for n in range(3)] == [0, 0, 0]
    assert len(rows) == len(EDGE_CASE_TEXTS) and all(
        0 <= row.score < 0.2 for row in rows.values()
    )
    assert tag_toxicity(documents([]), tagger).isEmpty()


def test_benign_tokens_in_toxic_near_duplicates_are_not_marked():
    base_text = f"{generate_text(0, 80)} teapot nitwit"
    toxic_texts = [f"{base_text} {n}" for n in range(60)] + [
        f"{generate_text(n, 40)} nitwit" for n in range(1, 30)
    ]
    texts = toxic_texts + [generate_text(n, 40) for n in range(100, 300)]
    labels = [(n, int(n < len(toxic_texts))) for n in range(len(texts))] + [
        (0, 0),
        (5, None),
        (None, 1),
    ]
    marked_rows = mark_toxic_tokens(
        documents(texts), make_df(LABELS_SCHEMA, labels)
    ).collect()
    assert {row.text[start:end] for row in marked_rows for start, end in row.spans} == {
        "nitwit"
    }


def test_tagger_trained_without_labels_flags_nothing():
    docs = documents(["nitwit", None])
    untrained_tagger = fit_tagger(mark_toxic_tokens(docs, make_df(LABELS_SCHEMA, [])))
    assert [
        (round(row.score, 6), row.spans)
        for row in tag_toxicity(docs, untrained_tagger).collect()
    ] == [(0, [])] * 2


def test_per_class_recall_on_held_out_documents(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    rows = index_by_id(toxicity_scores(spark, data_dir))
    assert len(rows) == len(read_input_rows(data_dir, "documents"))
    assert all(
        row.held_out == (assign_fold(doc_id, 3) == 1) for doc_id, row in rows.items()
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows.values())
    held_out_labels = [
        label
        for label in read_input_rows(data_dir, "labels")
        if rows[label["doc_id"]].held_out
    ]
    # Corrupted copies of toxic texts keep the toxic label but may have lost every toxic word.
    held_out_labels = [
        label for label in held_out_labels if label["quality"] or not label["toxic"]
    ]
    for true_class in (0, 1):
        predictions = [
            rows[label["doc_id"]].predicted
            for label in held_out_labels
            if label["toxic"] == true_class
        ]
        assert predictions.count(true_class) >= 0.95 * len(predictions) > 0
