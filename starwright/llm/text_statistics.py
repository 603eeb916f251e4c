"""Document-level text quality metrics, computed as column expressions without a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.llm.columns import let
from starwright.llm.words import WORD_PATTERN, extract_words

WINDOW_WORDS = 3

# Maps each output column to the regex character class it counts.
CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
    "n_stops": r"[.!?]",
}

_POSITION_MASK = 2**31 - 1


def text_statistics(text: Column | str) -> Column:
    """Return a generator column that emits one row of long counts per text.

    The counts are ``n_words``, the ``CHARACTER_CLASSES``, ``word_chars`` (code points in words),
    ``n_lines`` (lines containing a word), ``n_dup_lines`` (those that duplicate an earlier line)
    and ``n_repeat_words`` (words in any trigram that occurs more than once). Null is treated as
    empty and gives all zeros. Using a generator ensures the expression is evaluated once, even if
    a downstream filter references several counts.
    """
    text = F.coalesce(text, F.lit(""))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            **{
                name: F.regexp_count(text, F.lit(pattern))
                for name, pattern in CHARACTER_CLASSES.items()
            },
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = F.struct(extract_words(text).alias("words"), lines.alias("lines"))
    return F.inline(
        F.transform(F.array(tokenized), lambda x: build_counts(x["words"], x["lines"]))
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting truncated hashes narrows the search to a few candidates, which are then sorted by
    their text to rule out hash collisions.
    """

    def get_ngram(position: Column) -> list[Column]:
        return [F.get(words, position + offset) for offset in range(WINDOW_WORDS)]

    def pack_hash_and_position(_: Column, position: Column) -> Column:
        return (
            F.xxhash64(*get_ngram(position))
            .bitwiseAND(~_POSITION_MASK)
            .bitwiseOR(position)
        )

    def unpack_ngram(entry: Column) -> Column:
        position = entry.bitwiseAND(_POSITION_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(position)).alias("window"),
            position.alias("place"),
        )

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0))
    )
    candidates = _find_duplicate_entries(
        F.transform(start_words, pack_hash_and_position), lambda e: F.shiftright(e, 31)
    )
    duplicates = _find_duplicate_entries(
        F.transform(candidates, unpack_ngram), lambda e: e["window"]
    )
    covered_positions = F.transform(
        duplicates, lambda e: F.sequence(e["place"], e["place"] + WINDOW_WORDS - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries with a duplicated ``key``. Sorting the entries must order them by key."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return key(entry).isin(
                key(F.get(sorted_entries, i - 1)), key(F.get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), filter_duplicates)
