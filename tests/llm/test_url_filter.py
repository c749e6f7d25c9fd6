"""Tests that the Bloom filter cascade is exact and the longest matching URL rule applies."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.llm.corpus import get_executed_plan, with_conflicting_columns
from tests.support import values
from towerlake.llm.bloom_cascade import build_cascade
from towerlake.llm.queries import URL_RULES
from towerlake.llm.url_filter import apply_url_rules, build_rule_table

# All URLs are synthetic.
EXPECTED_VERDICTS = {
    "https://a.example.com/fr/1": ("a.example.com", "/fr/1", "com/", "allow"),
    "HTTP://A.Example.COM/en/?q=/": (
        "a.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "x://m.www.example.com/en/#a": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://example.com?to=http://a.net/es/": ("example.com", "", None, "allow"),
    "http://net/es/\nx": ("net", "/es/\nx", "net/es/", "block"),
    "http://É.example.net:80/fr/": ("É.example.net:80", "/fr/", None, "allow"),
    "http://my-casino7.example.org/": ("my-casino7.example.org", "/", None, "block"),
    "http://casino.example.com/": ("casino.example.com", "/", "com/", "allow"),
    "http://roads.example.org/casino": ("roads.example.org", "/casino", None, "allow"),
    f"http://{'a.' * 20_000}net/fr/": (
        "a." * 20_000 + "net",
        "/fr/",
        "net/fr/",
        "block",
    ),
    **dict.fromkeys([None, "", "example.com/en/", "://"], ("", "", None, "allow")),
}


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_later_cascade_levels_eliminate_false_positives(spark):
    universe_df = spark.range(200_000).selectExpr("string(id) AS key")
    members_df = spark.range(0, 210_000, 30).selectExpr("string(id)")
    cascade = build_cascade(members_df.union(members_df), universe_df)
    assert len(cascade.levels) > 2
    matched_df = (
        universe_df.union(members_df).filter(cascade.contains(F.col("key"))).distinct()
    )
    assert values(matched_df, "int(key)") == list(range(0, 210_000, 30))


def test_verdicts_with_duplicate_rows_and_conflicting_columns(spark):
    pages_df = with_conflicting_columns(make_urls_df(spark, [*EXPECTED_VERDICTS] * 2))
    result_df = apply_url_rules(pages_df, build_rule_table(spark, URL_RULES))
    actual = [
        (row.url, (row.host, row.path, row.rule, row.verdict))
        for row in result_df.collect()
    ]
    assert actual == [*EXPECTED_VERDICTS.items()] * 2
    assert not [
        node
        for node in ("Join", "Exchange", "Python", "Arrow")
        if node in get_executed_plan(result_df)
    ]


def test_block_rule_wins_ties_and_invalid_rules_are_ignored(spark):
    rules = [
        ("allow", "a.org", "/x"),
        ("block", "A.org", "/x"),
        ("block", "b.org", None),
    ]
    rules += [("block", None, "/"), ("maybe", "c.org", "/")]
    pages_df = make_urls_df(spark, ["http://a.org/xy", "http://b.org", "http://c.org/"])
    assert values(
        apply_url_rules(pages_df, build_rule_table(spark, rules)), "host", "verdict"
    ) == [
        ("a.org", "block"),
        ("b.org", "block"),
        ("c.org", "allow"),
    ]


def test_handles_empty_rules_and_empty_input(spark):
    result_df = apply_url_rules(
        make_urls_df(spark, ["http://casino.example.org/"]),
        build_rule_table(spark, []),
        [],
    )
    assert values(result_df, "rule", "verdict") == [(None, "allow")]
    assert (
        apply_url_rules(
            make_urls_df(spark, []), build_rule_table(spark, URL_RULES)
        ).collect()
        == []
    )
