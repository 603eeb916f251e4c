"""Strict PII pattern matching, candidate span generation and candidate feature extraction.

Every pattern runs in time linear in the text length, even on long runs of letters or digits.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

STRICT_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (*STRICT_KINDS, "iban", "national_id", "birth_date")
SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"

# Any text with a strict or candidate span matches this pattern, so other texts can be skipped.
PREFILTER_PATTERN = r"[0-9@]|[\[(](?i:at)[\])]| (?i:dot) |:[a-fA-F]{0,4}:"

_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IPV4_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_OBFUSCATED_DOMAIN_PATTERN = re.compile(
    r"(?: ?@ ?| ?[\[(]at[\])] ?| at )[a-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?| dot )[a-z0-9-]+)+",
    re.IGNORECASE | re.ASCII,
)
_IPV6_PATTERN = re.compile(
    r"(?<![\w:])[0-9a-fA-F]{0,4}(?::[0-9a-fA-F]{0,4}){2,7}(?![\w:])"
)
_IBAN_PATTERN = re.compile(
    r"[A-Z](?<!\w\w)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
)
_NUMBER_RUN_PATTERN = re.compile(
    r"[+(0-9](?:(?<=[0-9])|[0-9])[0-9]*(?:\)?[ ./-]?\(?[0-9]+)*"
)
_DIGIT_GROUP_PATTERN = re.compile(r"[+(]?([0-9]+)")
_WORD_PATTERN = re.compile(r"\w+(?=\W)")

# Allowed total digit count for each kind, across at most _MAX_DIGIT_GROUPS groups.
_DIGIT_COUNTS = {
    "card": range(12, 20),
    "phone": range(7, 16),
    "national_id": range(9, 10),
    "birth_date": range(6, 9),
    "ip": range(4, 13),
}
_MAX_DIGIT_GROUPS = 6
_PUNCTUATION = " .-/(:+@["
_CONTEXT_CHARACTERS = 40


class Span(NamedTuple):
    """Code point range ``[start, end)``. Spans sort by start, then in ``PII_KINDS`` order."""

    start: int
    kind: int
    end: int


def find_strict_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each kind's strict pattern that pass validation."""
    spans = [
        _make_span("email", *bounds)
        for bounds in _find_email_addresses(text, _DOMAIN_PATTERN)
    ]
    for kind, pattern in (
        ("ip", _IPV4_PATTERN),
        ("card", _CARD_PATTERN),
        ("phone", _PHONE_PATTERN),
    ):
        spans += [
            _make_span(kind, *m.span())
            for m in pattern.finditer(text)
            if is_valid(kind, m[0])
        ]
    return sorted(spans)


def iter_candidate_spans(text: str) -> Iterator[Span]:
    """Yield overlapping candidates, including all digit-group windows with an allowed digit count."""
    yield from (
        _make_span("email", *bounds)
        for bounds in _find_email_addresses(text, _OBFUSCATED_DOMAIN_PATTERN)
    )
    yield from (
        _make_span("iban", *match.span()) for match in _IBAN_PATTERN.finditer(text)
    )
    if text.count(":") > 1:
        yield from (
            _make_span("ip", *match.span()) for match in _IPV6_PATTERN.finditer(text)
        )
    for run in _NUMBER_RUN_PATTERN.finditer(text):
        groups = list(_DIGIT_GROUP_PATTERN.finditer(text, *run.span()))
        for i, first_group in enumerate(groups):
            digit_count = 0
            for last_group in groups[i : i + _MAX_DIGIT_GROUPS]:
                digit_count += len(last_group[1])
                kinds = (
                    kind
                    for kind, counts in _DIGIT_COUNTS.items()
                    if digit_count in counts
                )
                yield from (
                    _make_span(kind, first_group.start(), last_group.end())
                    for kind in kinds
                )


def is_valid(kind: str, value: str) -> bool:
    """Return whether ``value`` passes the range or checksum validation for ``kind``."""
    digits = re.sub("[^0-9]", "", value)
    if kind == "email":
        return value[-2:].isalpha()
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "iban":
        return iban_remainder(value.replace(" ", "")) == 1
    if kind == "ip":
        return _is_ip_address(value)
    if kind == "birth_date":
        parts = sorted(map(int, re.findall("[0-9]+", value)))
        return (
            len(parts) == 3
            and 0 < parts[0] <= 12
            and parts[1] <= 31
            and 1900 <= parts[2] < 2100
        )
    return True


def luhn_sum(digits: str) -> int:
    values = [int(digit) for digit in reversed(digits)]
    return sum(values[0::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])


def iban_remainder(iban: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def extract_format_features(text: str, span: Span) -> list[int]:
    """Return numeric features for a span's format and the two characters on either side."""
    value = text[span.start : span.end]
    group_lengths = [len(group) for group in re.findall("[0-9]+", value)]
    context_positions = [span.start - 2, span.start - 1, span.end, span.end + 1]
    return [
        *(span.kind == kind for kind in range(len(PII_KINDS))),
        is_valid(PII_KINDS[span.kind], value),
        len(value),
        sum(group_lengths),
        len(group_lengths),
        *[*group_lengths, 0, 0, 0][:3],
        [0, *group_lengths][-1],
        max(group_lengths, default=0),
        "+(0123456789".find(value[0]),
        value.lower().count("dot"),
        *map(value.count, _PUNCTUATION),
        *(
            _character_class(text[pos] if 0 <= pos < len(text) else "\n")
            for pos in context_positions
        ),
    ]


def extract_context_words(text: str, span: Span) -> list[str]:
    """Return up to three lowercased whole words before a span, stopping at the previous digit."""
    left_context = text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start]
    return _WORD_PATTERN.findall(re.split(r"[0-9]\w*", left_context)[-1].lower())[-3:]


def _make_span(kind: str, start: int, end: int) -> Span:
    return Span(start, PII_KINDS.index(kind), end)


def _find_email_addresses(
    text: str, domain_pattern: re.Pattern[str]
) -> Iterator[tuple[int, int]]:
    """Match each domain, then scan backwards for the local part to avoid testing every word."""
    last_end = 0
    for domain in domain_pattern.finditer(text):
        start = domain.start()
        while start > last_end and text[start - 1] in _LOCAL_PART_CHARS:
            start -= 1
        if start < domain.start():
            last_end = domain.end()
            yield start, last_end


def _is_ip_address(value: str) -> bool:
    if ":" not in value:
        parts = [part.lstrip("0").zfill(3) for part in value.split(".")]
        return len(parts) == 4 and all(
            len(p) == 3 and p.isdigit() and p <= "255" for p in parts
        )
    try:
        return not ipaddress.IPv6Address(value).is_unspecified
    except ValueError:
        return False


def _character_class(character: str) -> int:
    checks = (
        character.isspace(),
        character in ",;:!?)\"'",
        character == ".",
        character in "-/+(",
    )
    return [*checks, character.isalpha(), character.isdigit(), True].index(True)
