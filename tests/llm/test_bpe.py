import hashlib
import json
import os
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from starwright.llm import bpe
from starwright.llm.batches import sizes_to_offsets
from starwright.llm.bpe import decode_ids, encode_texts, load_vocabulary
from starwright.llm.merge_trees import merge_pieces, build_merge_table
from starwright.llm.queries import TOKENIZER_FILE, bpe_round_trip
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    read_input_rows,
    generate_text,
)
from tests.support.rows import assert_rows, make_df

TOKENIZER_FILES = [TOKENIZER_FILE, "byte_bpe_50k.json"]


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def naive_bpe_merge(piece: list[int], rules: list[tuple[int, int, int]]) -> list[int]:
    ranks = {rule[:2]: rank for rank, rule in enumerate(rules)}
    while pairs := [
        (ranks[pair], pos) for pos, pair in enumerate(pairwise(piece)) if pair in ranks
    ]:
        rank, pos = min(pairs)
        piece = [*piece[:pos], rules[rank][2], *piece[pos + 2 :]]
    return piece


def generate_fuzz_texts() -> list[str]:
    """Generate random texts from tokenizer edge-case fragments and from arbitrary code points."""
    rng = random.Random(0)
    special_fragments = [
        *" \n\t'aésSΣİ1.\u0301\u00a0\u2003\x85\x1c\u0600",
        "  ",
        "'ll",
        "<|endoftext|>",
    ]
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 7),
        *range(0xE000, 0x20000, 5),
    ]
    unicode_chars = [*map(chr, code_points), *" " * 8000]
    return [
        "".join(rng.choices(alphabet, k=50))
        for alphabet in (special_fragments, unicode_chars)
        for _ in range(1000)
    ]


def test_merge_pieces_merges_leftmost_lowest_rank_pair_first():
    rng = random.Random(0)
    pairs = rng.sample([(left, right) for left in range(6) for right in range(6)], 14)
    rules = [(*pair, rng.randrange(6)) for pair in pairs]
    sizes = [*range(40), *range(40), 255, 256, 257, 512, 700]
    pieces = [rng.choices(range(4), k=size) for size in sizes] + [
        [n] * 9 for n in range(6)
    ]
    symbols = np.array([symbol for piece in pieces for symbol in piece])
    merged, offsets = merge_pieces(
        symbols, sizes_to_offsets([*map(len, pieces)]), build_merge_table(rules)
    )
    actual = [merged[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [naive_bpe_merge(piece, rules) for piece in pieces]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_reference_tokenizer(name):
    long_word = generate_text(0, 20_000).replace(" ", "")
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(),
        long_word,
        "!" * 50_000,
        generate_text(1, 200_000),
    ]
    rows = index_by_id(
        encode_texts(documents(texts), load_vocabulary(name), round_trip=True)
    )
    reference = load_reference_tokenizer(name)
    for doc_id, text in enumerate(texts):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert rows[doc_id].ids == ids, ascii(text)
        assert rows[doc_id].decoded == reference.decode(ids, skip_special_tokens=False)


def test_ids_match_reference_when_word_cache_overflows(monkeypatch):
    monkeypatch.setattr(bpe, "_CACHE_BYTES", 10_000)
    texts = [generate_text(seed, 170_000, 50_000) for seed in range(3)]
    rows = index_by_id(
        encode_texts(documents(texts).coalesce(1), load_vocabulary(TOKENIZER_FILE))
    )
    expected = load_reference_tokenizer(TOKENIZER_FILE).encode_batch(
        texts, add_special_tokens=False
    )
    assert [rows[doc_id].ids for doc_id in range(3)] == [
        encoding.ids for encoding in expected
    ]


def test_byte_level_round_trip_is_lossless():
    vocabulary = load_vocabulary(TOKENIZER_FILES[1])
    encoded_df = encode_texts(documents(EDGE_CASE_TEXTS), vocabulary)
    decoded_df = encoded_df.withColumn("text", decode_ids("ids", vocabulary))
    assert_rows(
        decoded_df, "doc_id text", enumerate(text or "" for text in EDGE_CASE_TEXTS)
    )


def test_null_ids_unknown_ids_and_empty_input_produce_no_output():
    vocabulary = load_vocabulary(TOKENIZER_FILE)
    ids_df = make_df("ids array<int>", [(None,), ([],), ([0, None, -5, 10**6, 49407],)])
    decoded_df = ids_df.select(decode_ids("ids", vocabulary).alias("text"))
    assert_rows(decoded_df, "text", ["", "", "! <|endoftext|>"])
    assert encode_texts(documents([]), vocabulary).isEmpty()


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILES[1]).read_text(
            encoding="utf-8"
        )
    )
    unsupported_specs = {
        "not a plain": spec | {"model": spec["model"] | {"dropout": 0.1}},
        "across spaces": spec
        | {"pre_tokenizer": spec["pre_tokenizer"] | {"use_regex": False}},
    }
    for message, content in unsupported_specs.items():
        (tmp_path / "changed.json").write_text(json.dumps(content))
        with pytest.raises(ValueError, match=message):
            load_vocabulary("changed.json", str(tmp_path))


def test_sample_document_digests_match_reference_tokenizer(spark, data_dirs):
    reference = load_reference_tokenizer(TOKENIZER_FILE)
    expected = []
    for row in read_input_rows(data_dirs["sf0.01"], "documents"):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((row["doc_id"], len(ids), *digests))
    columns = "doc_id n_tokens ids_sha256 decoded_sha256"
    assert_rows(bpe_round_trip(spark, data_dirs["sf0.01"]), columns, expected)
