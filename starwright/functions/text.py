"""Locale-independent case conversion that only affects ASCII letters."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column | str) -> Column:
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(_is_ascii(text), F.lower(text)).otherwise(translated)


def ascii_upper(text: Column | str) -> Column:
    translated = F.translate(text, ascii_lowercase, ascii_uppercase)
    return F.when(_is_ascii(text), F.upper(text)).otherwise(translated)


def _is_ascii(text: Column | str) -> Column:
    """Check for ASCII text, where ``lower``/``upper`` match ``translate`` but are much faster."""
    return F.octet_length(text) == F.length(text)
