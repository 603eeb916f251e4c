"""Test each pipeline stage on the input dataset and on synthetic edge cases."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from starwright.llm.tables import read_table
from starwright.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_input_rows,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.llm.test_bpe import load_reference_tokenizer
from tests.llm.test_mixing import compute_expected_targets
from tests.llm.test_pii import find_reference_spans
from tests.llm.test_quality import counts
from tests.llm.test_simhash import fingerprint, brute_force_clusters
from tests.support.rows import assert_rows, make_df

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def results(spark, data_dirs):
    """Return the sorted input rows, followed by the sorted output of each stage."""
    docs = read_table(spark, data_dirs["sf0.01"], "documents")
    stage_dfs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dirs["sf0.01"])))
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    return [sorted(df.collect()) for df in stage_dfs]


def test_quality_stage_drops_only_low_quality_documents(results, data_dirs):
    retained_ids = {row.doc_id for row in results[1]}
    texts = {row.doc_id: row.text for row in results[0]}
    labels = read_input_rows(data_dirs["sf0.01"], "labels")
    expected_ids = {
        label["doc_id"]
        for label in labels
        if label["quality"] and not counts(texts[label["doc_id"]])[-1]
    }
    assert retained_ids & {label["doc_id"] for label in labels} == expected_ids
    assert set(results[1]) < set(results[0])


def test_deduplication_keeps_first_document_per_cluster(results):
    cluster_ids = brute_force_clusters([fingerprint(row.text) for row in results[1]], 2)
    assert (
        results[2]
        == [results[1][root] for root in sorted(set(cluster_ids))]
        != results[1]
    )


def test_redaction_removes_pii_and_leaves_other_rows_unchanged(results):
    assert results[2] != results[3]
    for before, after in zip(results[2], results[3], strict=True):
        assert not find_reference_spans(after.text) and after.n_chars == len(after.text)
        assert after == before or re.search("[0-9@]", before.text)


def test_sources_meet_their_targets_within_one_document(results):
    input_words = Counter()
    mixed_words = Counter()
    max_doc_words = Counter()
    for row in results[3]:
        input_words[row.source] += len(words(row.text))
        max_doc_words |= {row.source: len(words(row.text))}
    for row in results[4]:
        mixed_words[row.source] += len(words(row.text))
    assert set(results[4]) <= set(results[3]) and max(Counter(results[4]).values()) == 3
    for source, target in compute_expected_targets(input_words).items():
        assert -0.5 <= mixed_words[source] - target < max_doc_words[source]


def test_bpe_stage_encodes_every_mixed_row(results):
    tokenizer = load_reference_tokenizer(corpus_pipeline.TOKENIZER_FILE)
    encodings = tokenizer.encode_batch(
        [row.text for row in results[4]], add_special_tokens=False
    )
    assert [row.ids for row in results[5]] == [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_clashing_columns_and_empty_input(
    spark, data_dirs, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    valid_row = (50, generate_text(0, 30_000), "en", "a", None)
    rows = [(n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs = with_clashing_columns(
        make_df(COLUMNS, [*rows, valid_row, valid_row, (None,) * 5])
    )
    output = stage(spark, docs, data_dirs["sf0.001"]).toArrow()
    assert output.column_names == docs.columns or (
        name == "bpe" and len(output) == docs.count()
    )
    assert stage(spark, docs.limit(0), data_dirs["sf0.001"]).isEmpty()


def test_pipeline_filters_deduplicates_redacts_and_tokenizes(spark, tmp_path):
    text = f"{generate_text(0, 200)} kim@example.org"
    rows = [(1, text), (2, text), (3, "too short"), (4, None)]
    make_df(COLUMNS, rows).write.parquet(str(tmp_path / "documents.parquet"))
    make_df("doc_id long, quality int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    tokenizer = load_reference_tokenizer(corpus_pipeline.TOKENIZER_FILE)
    token_ids = tokenizer.encode(
        f"{generate_text(0, 200)} [EMAIL]", add_special_tokens=False
    ).ids
    assert_rows(
        corpus_pipeline.run(spark, str(tmp_path)),
        "doc_id n_tokens",
        [(1, len(token_ids))],
    )


def test_failed_job_resumes_from_last_checkpoint(
    spark, data_dirs, tmp_path, monkeypatch, capsys
):
    data_dir = data_dirs["sf0.001"]
    checkpoint_dir = str(tmp_path)
    stages = corpus_pipeline.STAGES
    expected = sorted(corpus_pipeline.run(spark, data_dir).collect())

    def fail_during_write(spark, docs, sf_dir):
        return docs.filter("assert_true(doc_id % 2 = 0, 'lost while writing') IS NULL")

    failing_stages = [(name, fail_during_write) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:2], *failing_stages[2:]])
    with pytest.raises(Exception, match="lost while writing"):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, checkpoint_dir)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*failing_stages[:2], *stages[2:]])
    corpus_pipeline.main([data_dir, checkpoint_dir])
    name, row_count, output_path = capsys.readouterr().out.splitlines()[-1].split("\t")
    assert (name, int(row_count)) == ("bpe", len(expected))
    assert sorted(spark.read.parquet(output_path).collect()) == expected != []
    with pytest.raises(ValueError, match="holds the results for"):
        corpus_pipeline.run_with_checkpoints(spark, data_dirs["sf0.01"], checkpoint_dir)
