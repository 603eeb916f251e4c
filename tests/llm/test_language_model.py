from collections import Counter, defaultdict
from math import log10

import pytest
from pyspark.sql import functions as F

from starwright.llm.language_model import score_texts, train_language_model
from starwright.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    assign_fold,
    read_input_rows,
    lowercase_words,
    generate_text,
)

START, END = object(), object()


class ReferenceKneserNey:
    """Reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order: int) -> None:
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounts = {n: self.estimate(counts) for n, counts in self.counts.items()}
        self.totals = Counter()
        self.reserved = defaultdict(float)
        for n, counts in self.counts.items():
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.reserved[ngram[:-1]] += self.discounts[n][min(count, 3)]

    @staticmethod
    def estimate(counts: Counter) -> list[float]:
        n, discounts = Counter(counts.values()), [0.0]
        for k in (1, 2, 3):
            d = (
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                if n[1] and n[k]
                else 0
            )
            discounts.append(d if 0 < d < k else k / 2)
        return discounts

    def ngrams(self, text):
        tokens = [START] * (self.order - 1) + lowercase_words(text) + [END]
        return zip(*(tokens[i:] for i in range(self.order)))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        count = self.counts[len(ngram)][ngram]
        if not self.totals[context]:
            return lower_order_prob
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.reserved[context] * lower_order_prob
        ) / self.totals[context]

    def score(self, text) -> float:
        return sum(log10(self.probability(ngram)) for ngram in self.ngrams(text))


TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(n % 50, 20 + n, 300) for n in range(80)),
    "la " * 5000,
]
UNSEEN_TEXTS = ["never seen before", "A B C one", generate_text(99, 500, 600)]


def test_reference_probabilities_sum_to_one_for_any_context():
    model = ReferenceKneserNey(TRAINING_TEXTS, 3)
    vocabulary = [word for (word,) in model.counts[1]] + ["unknown"]
    for context in [
        (START, START),
        (START, "a"),
        ("la", "la"),
        ("x", "da"),
        ("x", "y"),
    ]:
        assert sum(
            model.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "shard_bytes"), [(1, 2**20), (3, 1000), (4, 2**20)])
def test_scores_match_reference_model(order, shard_bytes):
    train_df = documents(TRAINING_TEXTS).repartition(3)
    model = train_language_model(train_df, order=order, shard_bytes=shard_bytes)
    texts = TRAINING_TEXTS + UNSEEN_TEXTS
    reference = ReferenceKneserNey(TRAINING_TEXTS, order)
    rows = index_by_id(score_texts(documents(texts), model))
    for doc_id, text in enumerate(texts):
        row = rows[doc_id]
        assert row.n_tokens == len(lowercase_words(text)) + 1
        assert row.score == pytest.approx(reference.score(text), rel=1e-6)
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_text_spanning_multiple_slices_is_fully_counted_and_scored(tmp_path):
    texts = [generate_text(0, 900_000, 200), "tail"]
    model = train_language_model(documents(texts), order=2, folder=str(tmp_path))
    assert model.train_tokens == 900_003 and len(list(tmp_path.glob("*/*.arrow"))) == 2
    score = index_by_id(score_texts(documents(texts), model))[0].score
    assert score == pytest.approx(
        ReferenceKneserNey(texts, 2).score(texts[0]), rel=1e-6
    )


def test_model_trained_on_empty_corpus_scores_zero():
    model = train_language_model(documents([]))
    rows = score_texts(documents(["a b", None]), model).sort("doc_id").collect()
    assert rows == [(0, 3, 0, 0.0, 0.0, 1.0), (1, 1, 0, 0.0, 0.0, 1.0)]
    assert score_texts(documents([]), model).isEmpty()


def test_unigram_baseline_is_correct_and_model_beats_it_on_held_out_documents(
    spark, data_dirs
):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_input_rows(data_dirs["sf0.01"], "documents")
    }
    tokens = {doc_id: [*lowercase_words(text), END] for doc_id, text in texts.items()}
    train_counts = Counter(
        t
        for doc_id, doc_tokens in tokens.items()
        if assign_fold(doc_id, 7) != 2
        for t in doc_tokens
    )
    total = train_counts.total()
    scored_df = language_model_scores(spark, data_dirs["sf0.01"])
    rows = index_by_id(scored_df)
    for doc_id, doc_tokens in tokens.items():
        in_vocab_count = sum(token in train_counts for token in doc_tokens)
        assert rows[doc_id][1:5] == (
            assign_fold(doc_id, 7) == 2,
            len(doc_tokens),
            in_vocab_count,
            total,
        )
        baseline_score = sum(
            log10((train_counts[token] + 1) / (total + len(train_counts) + 1))
            for token in doc_tokens
        )
        assert rows[doc_id].base_score == pytest.approx(baseline_score, rel=1e-12)
    model_score, baseline_score = (
        scored_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert baseline_score < model_score < 0
