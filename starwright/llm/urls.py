"""Filter pages by URL using a small set of host and path rules, then a blocklist of any size.

A Bloom filter of the canonicalized blocklist rules out most pages during the scan. Only candidate
matches are checked against the blocklist in an exact hash join, which eliminates false positives.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.bloom import build_bloom_filter
from starwright.operators.lookup import lookup
from starwright.sources.scratch import materialize

_HOST_PATTERN = r"://([^/?#]*)"
_PATH_PATTERN = r"://[^/?#]*([^?#]*)"
_QUERY_PATTERN = r"://[^?#]*\??([^#]*)"

# Parts that do not identify a site: user info, "www.", a trailing dot and the default ports.
_HOST_STRIP_PATTERN = r"^([^@]*@)?(www\.)?|\.?(:80|:443)?\z"
# Tracking parameters identify the traffic source, not the page.
_TRACKING_PARAM_PATTERN = r"^((utm_[a-z]+|gclid|fbclid|msclkid)(=|\z)|\z)"


class UrlRule(NamedTuple):
    """An allow or block rule for the ``path`` prefix on ``host`` and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    blocklist: DataFrame,
    *,
    max_broadcast_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` for every row.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches,
    a page is blocked when it is ``listed``, meaning its URL equals a ``url`` in ``blocklist`` after
    canonicalization. A null URL, or one without ``://``, has an empty host and path, is never
    listed, and is allowed. Duplicate pages each produce a row. Duplicate blocklist entries and
    other columns are ignored. Either table may be empty.
    """
    blocked_urls = materialize(
        blocklist.select(canonicalize_url("url").alias("url")).dropna().distinct()
    )
    parsed = pages.select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        canonicalize_url("url").alias("url"),
    )
    probed = build_bloom_filter(blocked_urls, "url").probe(
        parsed, "url", "possible", max_broadcast_bytes
    )
    blocklist_lookup = blocked_urls.withColumn("listed", F.lit(True)).hint(
        "shuffle_hash"
    )
    checked_candidates = lookup(
        materialize(probed.filter("possible")), blocklist_lookup, ["url"]
    )
    checked_pages = probed.filter("NOT possible").unionByName(
        checked_candidates, allowMissingColumns=True
    )

    is_listed = F.col("listed").isNotNull()
    rule = _longest_matching_rule(rules)
    verdict = F.coalesce(rule["verdict"], F.when(is_listed, "block").otherwise("allow"))
    return checked_pages.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        is_listed.alias("listed"),
    )


def extract_host(url_col: str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return F.translate(
        _extract_url_part(url_col, _HOST_PATTERN),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url_col: str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url_col, _PATH_PATTERN)


def canonicalize_url(url_col: str) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    The scheme, fragment, trailing slashes and tracking parameters are removed, and the remaining
    query parameters are sorted.
    """
    host = F.nullif(
        F.regexp_replace(extract_host(url_col), _HOST_STRIP_PATTERN, ""), F.lit("")
    )
    parameters = F.filter(
        F.split(_extract_url_part(url_col, _QUERY_PATTERN), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.concat(
        host, F.concat_ws("?", F.rtrim(extract_path(url_col), F.lit("/")), query)
    )


def _extract_url_part(url_col: str, pattern: str) -> Column:
    return F.regexp_extract(F.coalesce(url_col, F.lit("")), pattern, 1)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def build_rule_struct(name: str, verdict: str) -> Column:
        return F.struct(F.lit(name).alias("name"), F.lit(verdict).alias("verdict"))

    matched_rule = F.when(F.lit(False), build_rule_struct("", ""))
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        if verdict not in ("allow", "block") or not host:
            raise ValueError(
                f"a rule needs a host and says allow or block: {verdict} {host}{path}"
            )
        host_matches = F.concat(F.lit("."), "host").endswith(f".{host.lower()}")
        is_match = host_matches & F.col("path").startswith(path)
        matched_rule = matched_rule.when(
            is_match, build_rule_struct(host + path, verdict)
        )
    return matched_rule
