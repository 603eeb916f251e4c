"""Words, the runs of anything but ASCII white space: as columns, and as arrays within a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.llm.batches import sizes_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\v\f\r"


def extract_words(text: Column | str) -> Column:
    """The words of a text; none for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


class Words(NamedTuple):
    """The words of several texts. Those of text ``i`` are ``bounds[i]`` to ``bounds[i + 1]``.

    ``data`` holds the texts' bytes, each followed by a space. ``inside`` marks the bytes of words,
    and ``text_starts``, ``starts`` and ``ends`` are places in ``data``.
    """

    data: np.ndarray
    inside: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct words, and for every word its index among them."""
        return dictionary_encode_strings(
            self.data[self.inside], sizes_to_offsets(self.ends - self.starts)
        )


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts without nulls at ASCII ``separators``, among which must be the space."""
    data, text_starts = utf8_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    in_word = bytes(byte not in separators for byte in range(256))
    inside = np.frombuffer(data.tobytes().translate(in_word), bool)
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[0::2], edges[1::2]
    return Words(
        data, inside, text_starts, starts, ends, np.searchsorted(starts, text_starts)
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and the bounds of each text in them."""
    wide = texts.cast(pa.large_string())
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def dictionary_encode_strings(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """The distinct strings between ``bounds`` of ``data``, and every string's index among them."""
    strings = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    encoded = strings.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()
