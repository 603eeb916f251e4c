"""Byte-pair encoding (BPE) and decoding using a ``tokenizers`` JSON file.

Text is split into pieces by the file's own normalizer and pre-tokenizer, so Unicode handling
matches training exactly. Pieces are merged by ``merge_trees``. Each task keeps a size-bounded cache
of token IDs for the words it has encoded.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starwright.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    get_list_offsets,
    map_texts,
)
from starwright.llm.merge_trees import MergeTable, merge_pieces, build_merge_table
from starwright.llm.words import dictionary_encode_strings, utf8_bytes

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
_CACHE_BYTES = 24 * 2**20
_PROBE_WORDS = ("It's", " a", "  B.", " 12", " \n-é", " -", " ")


class Vocabulary(NamedTuple):
    """A parsed tokenizer file. ``symbols`` maps code points to in-word and end-of-word IDs."""

    tokens: pa.Array
    symbols: np.ndarray
    merges: MergeTable
    added: dict[str, int]
    normalizer: object | None
    pre_tokenizer: object
    decoder: object | None

    def splitter(self) -> Callable[[str], list[tuple[str, tuple[int, int]]]]:
        """Return a function that splits text without added tokens into (piece, offsets) pairs."""
        pre_tokenize = self.pre_tokenizer.pre_tokenize_str
        if self.normalizer is None:
            return pre_tokenize
        normalize = self.normalizer.normalize_str
        return lambda text: pre_tokenize(normalize(text))


def load_vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """Load the tokenizer file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``.

    Truncation, padding and post-processor settings are ignored. Raises ``ValueError`` if the file
    uses unsupported options or produces pieces that span space-separated words.
    """
    content = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )
    spec = json.loads(content)
    tokenizer = Tokenizer.from_str(content)
    model = spec["model"]
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    unsupported = [model.get(option) for option in _UNSUPPORTED_OPTIONS]
    unsupported += [
        token[key]
        for token in spec["added_tokens"]
        for key in _UNSUPPORTED_TOKEN_OPTIONS
    ]
    if (
        model["type"] != "BPE"
        or any(unsupported)
        or " " in "".join(added_tokens)
        or not spec["pre_tokenizer"]
    ):
        raise ValueError(f"{name} is not a plain byte-pair tokenizer")

    token_to_id = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    alphabet = {
        token.removesuffix(suffix)
        for token in token_to_id
        if len(token.removesuffix(suffix)) == 1
    }
    symbols = np.full((2, max(map(ord, alphabet)) + 2), -1, np.int32)
    for char in alphabet:
        symbols[:, ord(char)] = token_to_id.get(char, -1), token_to_id.get(
            char + suffix, -1
        )
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = build_merge_table(
        (token_to_id[left], token_to_id[right], token_to_id[left + right])
        for left, right in pairs
    )
    id_to_token = {
        token_id: token for token, token_id in (token_to_id | added_tokens).items()
    }
    tokens = pa.array(
        [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)],
        pa.string(),
    )

    vocabulary = Vocabulary(
        tokens,
        symbols,
        merges,
        added_tokens,
        tokenizer.normalizer,
        tokenizer.pre_tokenizer,
        tokenizer.decoder,
    )
    pre_tokenize = vocabulary.splitter()
    per_word_pieces = [
        piece for word in _PROBE_WORDS for piece, _ in pre_tokenize(word)
    ]
    if per_word_pieces != [piece for piece, _ in pre_tokenize("".join(_PROBE_WORDS))]:
        raise ValueError(f"the pieces of {name} run across spaces")
    return vocabulary


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    keep: Sequence[str] = ("doc_id",),
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row's full text and return the ``keep`` columns plus the token ``ids``.

    Null or empty text produces no IDs. Special tokens are never inserted, but are recognised if
    present in the text. With ``round_trip``, the same task also decodes the IDs into ``decoded``.
    """
    cache = _WordCache(vocabulary)

    def encode(texts: pa.Array) -> list[pa.Array]:
        words, indices, text_offsets = _split_before_spaces(texts)
        ids_by_word = cache.ids_of(words).take(indices)
        ids = to_list_array(
            ids_by_word.flatten(), ids_by_word.offsets.to_numpy()[text_offsets]
        )
        return [ids, _decode(ids, vocabulary)] if round_trip else [ids]

    output_ddl = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return map_texts(docs, encode, output_ddl, keep=keep, slice_bytes=2**20)


def decode_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token IDs to text, keeping special tokens and skipping null or unknown IDs.

    If the tokenizer has no decoder, tokens are joined with spaces.
    """

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode(id_lists, vocabulary)

    return decode(ids)


class _WordCache:
    """Cache of token IDs per word. Evicts the newer half when full, as common words come early."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs for each of the distinct ``words``, encoding any cache misses."""
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]

        input_idx = pc.index_in(self._words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            input_idx.is_valid()
        )
        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays(
            [self._ids, _encode_words(misses.to_pylist(), self._vocabulary)]
        )
        return self._ids.take(cache_idx)


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into words and return the distinct words, word indices and per-text offsets.

    Words keep their leading whitespace. Splits occur where a space follows a character that cannot
    be whitespace: a visible ASCII character, or a two-byte character at or above U+00C0.
    """
    data, text_starts = utf8_bytes(texts)
    space_idx = np.flatnonzero(data[2:] == ord(" ")) + 2
    prev_byte = data[space_idx - 1]
    lead_byte = data[space_idx - 2]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_idx] = (prev_byte > 0x20) & (prev_byte < 0x7F) | (
        lead_byte >= 0xC3
    ) & (lead_byte <= 0xDF)
    is_boundary[text_starts] = True
    word_offsets = np.flatnonzero(is_boundary)
    return *dictionary_encode_strings(data, word_offsets), np.searchsorted(
        word_offsets, text_starts
    )


def _encode_words(words: list[str], vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each word as token IDs. Added tokens are separate pieces, indexed before the rest."""
    pre_tokenize = vocabulary.splitter()
    added_tokens = list(vocabulary.added)
    longest_first = sorted(map(re.escape, added_tokens), key=len, reverse=True)
    split_on_added_tokens = re.compile(f"({'|'.join(longest_first) or '(?!)'})").split

    piece_to_index: dict[str, int] = {}
    piece_indices, word_offsets = [], [0]
    for word in words:
        for i, part in enumerate(split_on_added_tokens(word)):
            if i % 2:
                piece_indices.append(added_tokens.index(part) - len(added_tokens))
            else:
                piece_indices += [
                    piece_to_index.setdefault(piece, len(piece_to_index))
                    for piece, _ in pre_tokenize(part)
                ]
        word_offsets.append(len(piece_indices))

    added_ids = pa.array(
        [[token_id] for token_id in vocabulary.added.values()], pa.list_(pa.int32())
    )
    encoded_pieces = pa.concat_arrays(
        [added_ids, _encode_pieces(list(piece_to_index), vocabulary)]
    )
    ids_by_piece = encoded_pieces.take(
        np.array(piece_indices, np.int64) + len(added_tokens)
    )
    return to_list_array(
        ids_by_piece.flatten(), ids_by_piece.offsets.to_numpy()[word_offsets]
    )


def _encode_pieces(pieces: list[str], vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each piece as token IDs, skipping out-of-vocabulary characters."""
    code_points = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
    offsets = sizes_to_offsets(np.fromiter(map(len, pieces), np.int64, len(pieces)))
    is_boundary = np.zeros(len(code_points) + 1, np.int8)
    is_boundary[offsets] = 1
    clipped_code_points = np.minimum(code_points, vocabulary.symbols.shape[1] - 1)
    symbols = vocabulary.symbols[is_boundary[1:], clipped_code_points]
    in_vocab = symbols >= 0
    return to_list_array(
        *merge_pieces(
            symbols[in_vocab], sizes_to_offsets(in_vocab)[offsets], vocabulary.merges
        )
    )


def _decode(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy()
    unknown_id = len(vocabulary.tokens) - 1
    tokens = vocabulary.tokens.take(
        np.where(flat_ids < 0, unknown_id, np.minimum(flat_ids, unknown_id))
    )
    offsets = get_list_offsets(ids)
    if tokens.null_count:
        in_vocab = tokens.is_valid().to_numpy(zero_copy_only=False)
        tokens = tokens.drop_null()
        offsets = sizes_to_offsets(in_vocab)[offsets]
    token_lists = to_list_array(tokens, offsets)
    if vocabulary.decoder is None:
        return pc.binary_join(token_lists, " ")
    return pa.array(
        [vocabulary.decoder.decode(row.as_py()) for row in token_lists], pa.string()
    )
