"""The low-quality documents in these tests are generated by corrupting synthetic text."""

import re
from collections import Counter

import numpy as np

from starwright.llm.decision_lists import Condition, Rule, learn_rules
from starwright.llm.quality import (
    evaluate_quality,
    filter_by_quality,
    learn_quality_rules,
)
from starwright.llm.queries import quality_verdicts
from starwright.llm.tables import in_fold, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    assign_fold,
    read_input_rows,
    generate_text,
    words,
)
from tests.support.rows import assert_rows, make_df

COUNT_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed"
)
UPPERCASE_RULE = Rule((Condition("capital_share", True, 0.5),))
SYMBOL_RULE = Rule(
    (Condition("symbols_per_word", True, 0.2), Condition("digit_share", False, 0.1))
)


def counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def test_counts_for_edge_case_borderline_and_very_long_texts():
    unique_words = [f"w{n}" for n in range(100)]
    half_repeated = " ".join(unique_words[:75] + unique_words[:25])
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(unique_words[:49]),
        " ".join(unique_words[:50]),
        half_repeated,
    ]
    texts += [
        f"{half_repeated} w25",
        "a b c A b c #*$%&|<>",
        generate_text(0, 300_000),
        "x " * 100_000,
    ]
    expected = [(n, *counts(text)) for n, text in enumerate(texts)]
    assert_rows(evaluate_quality(documents(texts), []), COUNT_COLUMNS, expected)


def test_sequential_covering_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)

    def generate_examples(count: int) -> tuple[dict, np.ndarray]:
        columns = {name: rng.random(count) for name in "abcd"}
        return columns, (columns["a"] > 0.7) & (columns["b"] <= 0.4) | (
            columns["c"] > 0.9
        )

    train_features, train_labels = generate_examples(4000)
    rules = learn_rules(train_features, train_labels ^ (rng.random(4000) < 0.02))
    test_features, test_labels = generate_examples(4000)
    assert (
        np.any([rule.holds(test_features) for rule in rules], axis=0) == test_labels
    ).mean() > 0.99
    assert sum(len(rule.conditions) for rule in rules) <= 6


def test_learns_no_rules_from_single_class_or_constant_features():
    features = {"a": np.arange(9.0)}
    assert (
        learn_rules(features, np.zeros(9, bool))
        == learn_rules(features, np.ones(9, bool))
        == []
    )
    assert learn_rules({"a": np.ones(9)}, np.arange(9) < 4) == []
    labels = make_df("doc_id long, quality int", [(0, None), (None, 0), (77, 0)])
    assert learn_quality_rules(documents(["text"]), labels) == []


def test_reports_first_matching_rule_and_drops_matching_rows():
    clean_text = generate_text(0, 200)
    symbol_text = clean_text.replace(" ", " | ")
    docs = documents(
        [
            clean_text,
            clean_text,
            clean_text.upper(),
            symbol_text,
            symbol_text.upper(),
            "short",
            None,
        ]
    )
    uppercase_reason = "capital_share > 0.5"
    symbol_reason = "symbols_per_word > 0.2 and digit_share <= 0.1"
    expected_reasons = [
        None,
        None,
        uppercase_reason,
        symbol_reason,
        uppercase_reason,
        None,
        None,
    ]
    assert_rows(
        evaluate_quality(docs, [UPPERCASE_RULE, SYMBOL_RULE]),
        "doc_id rule",
        enumerate(expected_reasons),
    )
    filtered_df = filter_by_quality(docs, [UPPERCASE_RULE, SYMBOL_RULE])
    assert filtered_df.columns == docs.columns
    assert_rows(
        filtered_df,
        "doc_id text kept",
        [(0, clean_text, "kept"), (1, clean_text, "kept")],
    )
    assert filter_by_quality(documents([]), [UPPERCASE_RULE]).isEmpty()


def test_filter_tokenizes_once_without_shuffles_or_python_udfs(
    spark, data_dirs, capsys
):
    filter_by_quality(
        read_table(spark, data_dirs["sf0.01"], "documents"), [SYMBOL_RULE]
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Generate") == 1 and not re.search("Exchange|Python|Arrow", plan)


def test_learned_rules_generalize_to_held_out_fold(spark, data_dirs):
    docs, labels = (
        read_table(spark, data_dirs["sf0.01"], t) for t in ("documents", "labels")
    )
    rows = index_by_id(
        evaluate_quality(docs, learn_quality_rules(docs, labels.filter(~in_fold(0, 3))))
    )
    is_correct = [
        rows[label["doc_id"]].kept == label["quality"]
        for label in read_input_rows(data_dirs["sf0.01"], "labels")
        if assign_fold(label["doc_id"], 3) == 0
        and not rows[label["doc_id"]].base_failed
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_quality_verdicts_query_matches_reference_counts(spark, data_dirs):
    input_rows = read_input_rows(data_dirs["sf0.01"], "documents")
    result_df = quality_verdicts(spark, data_dirs["sf0.01"])
    assert_rows(
        result_df,
        COUNT_COLUMNS,
        [(row["doc_id"], *counts(row["text"])) for row in input_rows],
    )
    assert result_df.filter("base_failed AND kept").isEmpty()
