"""All URLs in these tests are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from starwright.llm.bloom import build_bloom_filter
from starwright.llm.urls import UrlRule, canonicalize_url, filter_urls
from tests.llm.corpus import with_clashing_columns
from tests.support.rows import assert_rows, bag, make_df

RULES = [
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
]


def pages(urls):
    return with_clashing_columns(make_df("page_id long, url string", enumerate(urls)))


def make_numbered_urls(spark, *range_args):
    url = F.format_string("https://site%d.test/page/%d", F.col("id") % 7, "id")
    return spark.range(*range_args).select(
        F.col("id").alias("page_id"), url.alias("url")
    )


def test_url_variants_share_one_canonical_url():
    cases = {
        "HTTP://Me@WWW.Shop.Test.:80/A//?b=2&utm_source=x&a=1&#top": "shop.test/A?a=1&b=2",
        "https://shop.test/A?a=1&b=2": "shop.test/A?a=1&b=2",
        "https://shop.test:8080?gclid=1#a?b": "shop.test:8080",
        "https:///path": None,
        "shop.test/A": None,
        None: None,
    }
    canonical_df = pages(cases).select(
        "url", canonicalize_url("url").alias("canonical")
    )
    assert_rows(canonical_df, "url canonical", cases.items())


def test_applies_longest_matching_rule_and_falls_back_to_blocklist():
    cases = {
        "http://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "x://É.example.com/de/\n://": (
            "É.example.com",
            "/de/\n://",
            "example.com/de/",
            "block",
        ),
        "https://www.spam.test/offer/#now": ("www.spam.test", "/offer/", None, "block"),
        "https://spam.test/offer2": ("spam.test", "/offer2", None, "allow"),
        f"https://long.test/{'a/' * 200_000}": (
            "long.test",
            "/" + "a/" * 200_000,
            None,
            "allow",
        ),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist = ["http://spam.test/offer"] * 2 + [
        "http://a.example.net/en/x?q",
        "",
        None,
    ]
    result_df = filter_urls(pages(cases).union(pages(cases)), RULES, pages(blocklist))
    expected = [
        (page_id, *outcome) for page_id, outcome in enumerate(cases.values())
    ] * 2
    assert_rows(result_df, "page_id host path rule verdict", expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = build_bloom_filter(make_numbered_urls(spark, 20_000), "url")
    probed_df = bloom.probe(make_numbered_urls(spark, 120_000), "url", "possible")
    counts = bag(probed_df.select(F.col("page_id") < 20_000, "possible"))
    assert counts[True, True] == 20_000 and 0 < counts[False, True] < 300


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
def test_false_positives_are_never_blocked(
    spark, spark_settings, capsys, max_broadcast_bytes
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    blocklist_df = make_numbered_urls(spark, 0, 100_000, 5)
    hot_key_df = spark.range(50_000).selectExpr(
        "0L AS page_id", "'https://site0.test/page/0' AS url"
    )
    pages_df = make_numbered_urls(spark, 100_000).union(hot_key_df)
    result_df = filter_urls(
        pages_df, [], blocklist_df, max_broadcast_bytes=max_broadcast_bytes
    )
    verdict_counts = bag(result_df.select(F.col("page_id") % 5 == 0, "verdict"))
    assert verdict_counts == {(True, "block"): 70_000, (False, "allow"): 80_000}
    result_df.explain()
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", capsys.readouterr().out)


def test_empty_tables():
    assert filter_urls(pages([]), RULES, pages(["http://a.test/"])).isEmpty()
    assert_rows(
        filter_urls(pages(["http://a.test/"]), [], pages([])), "verdict", ["allow"]
    )
