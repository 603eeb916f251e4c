from collections import Counter, defaultdict
from itertools import cycle
from math import comb

import pytest
from pyspark.sql import functions as F

from starwright.llm.hypergeometric import allocate_quotas, sample_hypergeometric
from starwright.llm.mixing import mix_sources
from starwright.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    read_input_rows,
    generate_text,
    count_document_shuffles,
    with_clashing_columns,
    words,
)
from tests.support.rows import bag, make_df

COLUMNS = "doc_id long, text string, source string"
SOURCES = ["hot"] * 6 + ["Zed", "a", "é", "\uff5e", "😀", "", None]
ROWS = [
    *((n, generate_text(n, 5 + n % 90), SOURCES[n % len(SOURCES)]) for n in range(300)),
    *((300 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)),
    (400, None, "wordless"),
    (401, generate_text(0, 20_000), "hot"),
]


def compute_expected_targets(sizes: Counter, weights=(5, 2, 1)) -> dict:
    """Allocate word targets by weight, redistributing any excess over 3x a source's size."""
    source_weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle(weights))
    )
    capped: dict = {}
    while True:
        uncapped = [name for name in sizes if name not in capped]
        scale = (sizes.total() - sum(capped.values())) / sum(
            source_weights[name] for name in uncapped
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if scale * source_weights[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: scale * source_weights[name] for name in uncapped}
        capped |= newly_capped


def assert_meets_targets(result: dict, rows: list[tuple]) -> None:
    sizes, sampled_words = Counter(), Counter()
    for doc_id, text, source in rows:
        sizes[source] += len(words(text))
        sampled_words[source] += result[doc_id].taken
    targets = compute_expected_targets(sizes)
    assert len(result) == len(rows)
    for doc_id, text, source in rows:
        row = result[doc_id]
        epochs = targets[source] / max(sizes[source], 1)
        assert (row.size, row.source_size) == (len(words(text)), sizes[source])
        assert row.target == pytest.approx(targets[source])
        assert int(epochs) * row.size <= row.taken <= min(int(epochs) + 1, 3) * row.size
    assert all(abs(sampled_words[source] - targets[source]) <= 0.5 for source in sizes)


@pytest.fixture(scope="module")
def mix():
    docs = with_clashing_columns(make_df(COLUMNS, ROWS))
    return mix_sources(docs, (5, 2, 1), block_words=50, shard_blocks=8)


def test_samples_follow_hypergeometric_distribution(spark):
    sample_col = sample_hypergeometric(
        *(F.lit(n).cast("long") for n in (30, 12, 21)), F.col("id")
    )
    counts = bag(spark.range(40_000).select(sample_col))
    assert set(counts) <= set(range(3, 13))
    for k in range(3, 13):
        expected = 40_000 * comb(12, k) * comb(18, 21 - k) / comb(30, 21)
        assert abs(counts[k] - expected) <= 4 * expected**0.5 + 1


def test_large_population_samples_have_expected_mean_and_stddev(spark):
    sample_col = sample_hypergeometric(
        *(F.lit(n) for n in (10**10, 10**6, 5 * 10**9)), F.col("id")
    )
    mean, stddev = (
        spark.range(200)
        .select(sample_col.alias("k"))
        .agg(F.avg("k"), F.std("k"))
        .first()
    )
    assert mean == pytest.approx(500_000, abs=150) and stddev == pytest.approx(
        500, rel=0.2
    )


def test_allocation_fills_every_shard_and_meets_quotas_exactly():
    quotas = {0: 1000, 1: 333, 2: 1, 3: 0, 4: 77}
    allocations = allocate_quotas(
        make_df("source_no int, quota long", quotas.items()), 71, 20, 0
    ).collect()
    indices_by_source = defaultdict(list)
    shard_sizes = Counter()
    for row in allocations:
        indices_by_source[row.source_no] += range(
            row["first"], row["first"] + row["count"]
        )
        shard_sizes[row.shard] += row["count"]
    assert all(
        sorted(indices_by_source[source]) == list(range(quota))
        for source, quota in quotas.items()
    )
    assert shard_sizes == dict.fromkeys(range(70), 20) | {70: 11}


def test_every_source_meets_its_capped_target(mix):
    assert_meets_targets(index_by_id(mix.words_taken()), ROWS)


def test_pieces_are_disjoint_and_shards_are_mixed(mix):
    pieces = mix.pieces.collect()
    word_positions = [
        (p.key, p.epoch, p.first_word + n) for p in pieces for n in range(p.n_words)
    ]
    assert len(word_positions) == len(set(word_positions))
    shards = defaultdict(list)
    for piece in pieces:
        shards[piece.shard] += [piece.source_no] * piece.n_words
    assert max(map(len, shards.values())) == 8 * 50
    assert sum(len(set(sources)) > 2 for sources in shards.values()) > 0.8 * len(shards)


def test_mix_does_not_depend_on_partitioning(mix, spark_settings):
    expected = bag(mix.pieces)
    spark_settings({"spark.sql.shuffle.partitions": "3"})
    docs = make_df(COLUMNS, ROWS[::-1]).repartition(5)
    assert (
        bag(mix_sources(docs, (5, 2, 1), block_words=50, shard_blocks=8).pieces)
        == expected
    )


def test_arrange_replicates_whole_rows(mix):
    docs = with_clashing_columns(make_df(COLUMNS, ROWS))
    arranged_df = mix.arrange(docs)
    assert arranged_df.columns == docs.columns
    word_counts = index_by_id(mix.words_taken())
    copies = {
        row: -(-word_counts[row[0]].taken // max(word_counts[row[0]].size, 1))
        for row in ROWS
    }
    assert bag(arranged_df, "doc_id", "text", "source") == +Counter(copies)


def test_arrange_shuffles_texts_once_for_join_and_once_for_sharding(
    mix, spark_settings
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert count_document_shuffles(mix.arrange(make_df(COLUMNS, ROWS))) == 2


def test_mix_with_named_weights_counts_duplicate_rows_and_null_ids():
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c d", "x"),
        (1, "e f g h i j", "unnamed"),
    ]
    docs = make_df(COLUMNS, rows)
    two_epoch_mix = mix_sources(docs, {"x": 1})
    assert bag(two_epoch_mix.words_taken(), "doc_id", "taken") == {
        (1, 4): 2,
        (None, 4): 1,
        (1, 0): 1,
    }
    assert bag(two_epoch_mix.arrange(docs)) == {rows[0]: 4, rows[2]: 2}


def test_empty_input_returns_empty_mix():
    docs = make_df(COLUMNS, [])
    empty_mix = mix_sources(docs, (5, 2, 1))
    assert empty_mix.words_taken().isEmpty() and empty_mix.arrange(docs).isEmpty()


def test_source_mix_query_meets_targets(spark, data_dirs):
    input_rows = read_input_rows(data_dirs["sf0.01"], "documents")
    rows = [(row["doc_id"], row["text"], row["source"]) for row in input_rows]
    assert_meets_targets(index_by_id(source_mix(spark, data_dirs["sf0.01"])), rows)
