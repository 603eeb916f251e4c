"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import io
import random
import re
import zlib
from collections.abc import Iterable
from contextlib import redirect_stdout

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.rows import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "a b c",
    "a a a a a a",
    "É é İstanbul ΟΔΟΣ Straße ǅ e\u0301",
    "no\u00a0break and\u2028line\u0085next \u3000wide",
    "nul\x00byte \x1c\x1f \x7f",
    "😀 漢字かな 👩\u200d👩\u200d👧 ١٢٣",
    "same line\nsame line\r\nsame line\n\n \nsame line",
    "</s> <s> <|endoftext|> <|ENDOFTEXT|>x<|startoftext|>it's",
]

# Column names that collide with those the operators use internally.
CLASHING_COLUMNS = (
    *(
        "row",
        "key",
        "score",
        "spans",
        "size",
        "start",
        "shard",
        "position",
        "order",
        "label",
    ),
    *(
        "fingerprint",
        "n_words",
        "kept",
        "rule",
        "ids",
        "list",
        "segment",
        "host",
        "payload",
        "a.b",
    ),
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate ``num_words`` synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)

    def make_word(word_id: int) -> str:
        return "".join(
            "bdfgklmnrs"[int(d)] + "aeiou"[i % 5] for i, d in enumerate(str(word_id))
        )

    return " ".join(
        make_word(int(vocab_size ** rng.random())) for _ in range(num_words)
    )


def documents(texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with 0-based IDs and the extra ``CLASHING_COLUMNS``."""
    return with_clashing_columns(
        make_df("doc_id long, text string", list(enumerate(texts)))
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def read_input_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def count_document_shuffles(df: DataFrame) -> int:
    """Count the shuffles in the physical plan that carry full documents."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return len(
        re.findall(r"\) Exchange\nInput.*\b(?:row|text|first)#\d+\b", plan.getvalue())
    )


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
