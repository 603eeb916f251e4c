"""Test that reloaded models give the same results as the originals. The phone number is fake."""

import json

import pytest

from starwright.llm.decision_lists import Condition, Rule
from starwright.llm.language_model import score_texts, train_language_model
from starwright.llm.model_files import load_model, save_model
from starwright.llm.neighbours import build_index, nearest_neighbours
from starwright.llm.pii import detect_pii, fit_detector
from starwright.llm.pii_examples import generate_synthetic_examples
from starwright.llm.toxicity import SPANS_SCHEMA, fit_tagger, tag_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, documents, generate_text
from tests.support.rows import make_df


@pytest.fixture
def reloaded(spark, tmp_path):
    def save_and_load(model):
        save_model(spark, model, str(tmp_path / "model"))
        return load_model(spark, str(tmp_path / "model"))

    return save_and_load


@pytest.mark.parametrize(
    "rules", [[], [Rule((Condition("digit_share", True, 1 / 3),))]]
)
def test_quality_rules_round_trip(rules, reloaded):
    assert reloaded(rules) == rules


@pytest.mark.parametrize("count", [0, 40])
def test_toxicity_tagger_round_trip(count, reloaded):
    examples = [
        (doc_id, f"grök {generate_text(doc_id, 20)}", [(0, 4)])
        for doc_id in range(count)
    ]
    tagger = fit_tagger(make_df(f"doc_id long, text string, {SPANS_SCHEMA}", examples))
    docs = documents(["grök be da", *EDGE_CASE_TEXTS])
    expected = index_by_id(tag_toxicity(docs, tagger))
    assert bool(expected[0].spans) == bool(count)
    assert index_by_id(tag_toxicity(docs, reloaded(tagger))) == expected


def test_pii_detector_round_trip(spark, reloaded):
    detector = fit_detector(generate_synthetic_examples(spark))
    docs = documents(["please call 555-0142 after six", *EDGE_CASE_TEXTS])
    expected = index_by_id(detect_pii(docs, detector))
    assert expected[0].spans and not expected[0].certain
    assert index_by_id(detect_pii(docs, reloaded(detector))) == expected


def test_language_model_round_trip(tmp_path, reloaded):
    docs = documents([generate_text(0, 300), *EDGE_CASE_TEXTS])
    with pytest.raises(ValueError, match="so that it lasts"):
        reloaded(train_language_model(docs, order=1))
    model = train_language_model(docs, order=2, folder=str(tmp_path / "model"))
    assert index_by_id(score_texts(docs, reloaded(model))) == index_by_id(
        score_texts(docs, model)
    )


def test_saved_vector_index_stores_its_own_copy_of_rows(tmp_path, reloaded):
    rows = [(vec_id, [vec_id % 7 - 3.5, vec_id % 5 - 2.0]) for vec_id in range(35)]
    vectors_df = make_df("vec_id long, embedding array<double>", rows)
    index = build_index(vectors_df)
    loaded_index = reloaded(index)
    assert all(str(tmp_path) in file for file in loaded_index.rows.inputFiles())
    expected_df, actual_df = (
        nearest_neighbours(idx, vectors_df, 3, probes=2)
        for idx in (index, loaded_index)
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect()) != []


def test_rejects_overwrites_unsupported_models_and_missing_or_invalid_files(
    spark, tmp_path, reloaded
):
    reloaded([])
    with pytest.raises(FileExistsError):
        reloaded([])
    with pytest.raises(TypeError):
        save_model(spark, [print], str(tmp_path))
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
    for content in (
        {"format": 2, "model": ["list"]},
        {"format": 1, "model": ["print", 1]},
    ):
        (tmp_path / "model.json").write_text(json.dumps(content))
        with pytest.raises(ValueError):
            load_model(spark, str(tmp_path))
