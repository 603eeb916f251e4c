"""Synthetic labelled texts for training a PII detector when no annotated data is available.

Each value is randomly generated from a template, where ``#`` is a digit, ``%`` a digit from 2 to 9,
``&`` a hexadecimal digit and ``~`` a few letters. Half of the values are hard negatives that only
resemble PII. Where only context can disambiguate a value, the preceding words are provided in
English, German, French and Spanish.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starwright.llm.pii_spans import SPANS_TYPE, iban_remainder, luhn_sum

EXAMPLE_SCHEMA = f"doc_id long, text string, spans {SPANS_TYPE}"

_DATE_TEMPLATES = [
    "19##-0%-1#",
    "200#-11-2#",
    "1#/0%/19##",
    "%/2#/19##",
    "2#.0%.19##",
    "%.%.200#",
]

# Each entry is (PII kind or None for a hard negative, context prefixes, value templates).
VALUE_TEMPLATES: list[tuple[str | None, list[str], list[str]]] = [
    (
        "email",
        ["", "", "email", "write to", "contact:"],
        ["~@~.com", "~.##@~#.~.org", "~_~@~.co.uk", "~ [at] ~ [dot] net", "~(at)~.de"]
        + ["~.~[at]~[dot]com", "~ at ~ dot com", "~## AT ~ DOT org", "~ @ ~.com"],
    ),
    (
        "ip",
        ["", "", "from", "is at", "ip"],
        [
            "1##.%#.#.1##",
            "%#.1##.1##.%#",
            "2&&&:&&&:&&&&::&&",
            "fe80::&&&&:&&&:&&&&:&&&&",
        ]
        + ["2001:&&&&:&&&&:&&&&:&:&&&&:&&&:&&&&", "2001:&&&::&"],
    ),
    (
        "card",
        ["", "", "", "card", "paid with"],
        [
            "4###############",
            "5### #### #### ####",
            "4###-####-####-####",
            "37## ###### #####",
        ]
        + [
            "4### #### #### ####",
            "5###############",
            "34#############",
            "6011############",
        ],
    ),
    (
        "phone",
        ["", "", "", "call", "tel."],
        [
            "+1 (%##) %##-####",
            "+1-%##-%##-####",
            "+44 %# #### ####",
            "+33 % ## ## ## ##",
        ]
        + ["+49 %## #######", "+1 %## %## ####", "+%##########", "+1 (%##) %##-####"],
    ),
    (
        "phone",
        ["", "", "call", "phone:"],
        [
            "(%##) %##-####",
            "%##-%##-####",
            "%##.%##.####",
            "0% ## ## ## ##",
            "0%# #### ####",
        ],
    ),
    (
        "phone",
        [
            "call",
            "call me on",
            "phone",
            "phone number",
            "tel:",
            "telephone",
            "mobile",
            "fax",
        ]
        + ["Telefon", "Rufnummer", "téléphone", "appelez le", "teléfono", "móvil"],
        ["%##-####", "%#########", "0%#########", "%## %## ####", "0%###/######"],
    ),
    (
        "iban",
        ["", "iban", "account"],
        [
            "DE00 #### #### #### #### ##",
            "FR00#######################",
            "ES00####################",
        ]
        + ["GB00 BANK #### #### #### ##", "NL00BANK##########"],
    ),
    ("national_id", ["", "ssn", "social security number"], ["###-##-####"]),
    (
        "national_id",
        ["ssn", "social security", "passport", "Reisepass", "passeport", "pasaporte"],
        ["#########", "### ## ####"],
    ),
    (
        "birth_date",
        [
            "born",
            "was born on",
            "date of birth:",
            "dob",
            "birthday",
            "geboren am",
            "Geburtsdatum:",
        ]
        + [
            "né le",
            "née le",
            "date de naissance :",
            "nació el",
            "fecha de nacimiento:",
        ],
        _DATE_TEMPLATES,
    ),
    (
        None,
        [
            "",
            "",
            "on",
            "updated",
            "published on",
            "date:",
            "was due on",
            "am",
            "erschienen am",
        ]
        + [
            "le",
            "publié le",
            "date de parution :",
            "el",
            "publicado el",
            "fecha de envío:",
        ],
        _DATE_TEMPLATES,
    ),
    (
        None,
        ["", "", "order", "order number", "invoice", "serial", "id", "total"]
        + ["Rechnung", "facture", "voir le", "factura"],
        [
            "#########",
            "1#########",
            "%#########",
            "1############",
            "#######",
            "4###############",
        ]
        + [
            "#### #### #### ####",
            "%##-####",
            "0%#########",
            "############",
            "###-#######-#######",
        ],
    ),
    (
        None,
        ["", "", "in", "pages", "version", "isbn", "score"],
        [
            "19##-20##",
            "19## 19## 20## 20##",
            "978-#-###-#####-#",
            "#.##.####",
            "10.0.1####.###",
        ]
        + [
            "% ### ###",
            "%#.###.###",
            "#.#########",
            "%# %# %# %# %# %#",
            "%## %## %##",
            "####",
        ]
        + [
            "%#.######",
            "##:##:##",
            "20##-0%-1# ##:##",
            "#.#.###.9##.#",
            "###/####",
            "#.#",
        ],
    ),
    (
        None,
        ["", "", "see", "token ="],
        [
            "~ at ~.com",
            "~ at ~.~",
            "~::~",
            "a::b",
            "&&:&&:&&:&&:&&:&&",
            "~ @ #.##",
            "~ at #.##",
        ]
        + ["&&a########f&&&&&&&&&&&&&&&&&&&&", "&&&&c##########", "AB##############"]
        + ["~/#########"],
    ),
]


def generate_synthetic_examples(
    spark: SparkSession, count: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows with ``EXAMPLE_SCHEMA``, deterministically for a given ``seed``."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        for batch in batches:
            examples = [
                _generate_example(random.Random(f"{seed} {n}"))
                for n in batch["id"].to_pylist()
            ]
            texts = pa.array([text for text, _ in examples], pa.string())
            spans = pa.array([spans for _, spans in examples], pa.list_(span_type))
            yield pa.record_batch(
                {"doc_id": batch["id"], "text": texts, "spans": spans}
            )

    return spark.range(count, numPartitions=count // 1000 + 1).mapInArrow(
        generate_batches, EXAMPLE_SCHEMA
    )


def _generate_example(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    """Generate a labelled text with one to three values, separated by filler or just a space."""
    text = _fill_template(rng.choice(["", "~ ", "~ ~ the ", "~. ~ is "]), rng)
    spans = []
    for _ in range(rng.randint(1, 3)):
        kind, prefixes, templates = rng.choice(VALUE_TEMPLATES)
        text += f"{rng.choice(prefixes)} ".lstrip()
        value = _with_checksum(kind, _fill_template(rng.choice(templates), rng))
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        separators = [
            " ",
            " ~ ",
            " ~ of ~ ",
            ", ~ ~ ~ ",
            ". ~ on ",
            ".\n",
            "\n~ ",
            " or ",
            "; ",
        ]
        text += value + _fill_template(rng.choice(separators), rng)
    return (
        text.rstrip() if rng.random() < 0.5 else text + _fill_template("~.", rng)
    ), spans


def _fill_template(template: str, rng: random.Random) -> str:
    alphabets = {"#": string.digits, "%": "23456789", "&": "0123456789abcdef"}

    def fill_placeholder(placeholder: re.Match[str]) -> str:
        if placeholder[0] == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        return rng.choice(alphabets[placeholder[0]])

    return re.sub("[#%&~]", fill_placeholder, template)


def _with_checksum(kind: str | None, value: str) -> str:
    if kind == "card":
        return f"{value[:-1]}{-luhn_sum(re.sub('[ -]', '', value)[:-1] + '0') % 10}"
    if kind == "iban":
        return (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02d}{value[4:]}"
        )
    return value
