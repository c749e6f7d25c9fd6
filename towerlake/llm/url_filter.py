"""Allow or block URLs by rules and host keywords, using only built-in Spark expressions.

Each URL is expanded into the few lookup keys it could match. The keys of the whole corpus form the
universe of a Bloom filter cascade, which then classifies every URL exactly in a single projection.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from towerlake.llm.bloom_cascade import build_cascade
from towerlake.llm.tables import let, with_struct_fields

ALLOW, BLOCK = "allow", "block"

# Words that mark a host as gambling, adult, pharmacy, spam or advertising.
BLOCKED_WORDS = """
    bets betting casino poker slots adult escort porn xxx pills viagra spam ads adserver
""".split()

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_WORD_TAG = "word "


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rule table for ``apply_url_rules`` from a few (verdict, host, path) tuples."""
    rule_array = F.from_json(F.lit(json.dumps(list(rules))), "array<array<string>>")
    return spark.tvf.explode(rule_array).selectExpr(
        "col[0] AS verdict", "col[1] AS host", "col[2] AS path"
    )


def _ascii_lower(host: Column | str) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _parse_url() -> Column:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, n)
        for n in (1, 2)
    )
    return F.struct(_ascii_lower(host).alias("host"), path.alias("path"))


def _rule_keys(parsed_url: Column, rule_shapes: Sequence[Row]) -> Column:
    """Build one lookup key per rule shape (verdict, host label count, path prefix length)."""
    keys = [
        F.concat(
            F.lit(f"{shape.verdict} "),
            F.substring_index(parsed_url["host"], ".", -shape.labels),
            F.substring(parsed_url["path"], 1, shape.length),
        )
        for shape in rule_shapes
    ]
    return F.array(*keys).cast("array<string>")


def _word_keys(parsed_url: Column) -> Column:
    words = F.split(parsed_url["host"], "[^a-z]+")
    return F.transform(words, lambda word: F.concat(F.lit(_WORD_TAG), word))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, blocked_words: Iterable[str] = BLOCKED_WORDS
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_word`` for each row's ``url``.

    A rule (``verdict``, ``host``, ``path``) matches URLs on its host or any subdomain whose path
    starts with the rule's path. The longest match wins, and ties go to the blocking rule. If no
    rule matches, a URL is allowed unless its host contains a blocked word. A null URL, or one
    without ``://``, has an empty host and path. Rules without a host or a known verdict are
    ignored. Duplicate rows get the same verdict, and existing output columns are replaced.
    """
    rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        "verdict",
        _ascii_lower("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    n_labels = F.size(F.split("host", r"\.")).alias("labels")
    path_length = F.length("path").alias("length")
    rule_shapes = rules.select("verdict", n_labels, path_length).distinct().collect()
    word_keys = F.lit([_WORD_TAG + word for word in blocked_words]).cast(
        "array<string>"
    )
    member_keys = rules.select(F.concat("verdict", F.lit(" "), "host", "path")).union(
        pages.sparkSession.tvf.explode(word_keys)
    )
    url_keys = let(
        _parse_url(),
        lambda url: F.concat(_rule_keys(url, rule_shapes), _word_keys(url)),
    )
    cascade = build_cascade(member_keys, pages.select(F.explode(url_keys)))

    def classify_url(parsed_url: Column) -> Column:
        def build_result(rule_key: Column, word_key: Column) -> Column:
            fallback_verdict = F.when(word_key.isNull(), ALLOW).otherwise(BLOCK)
            return F.struct(
                parsed_url["host"].alias("host"),
                parsed_url["path"].alias("path"),
                F.substr(rule_key, F.lit(len(ALLOW) + 2)).alias("rule"),
                F.coalesce(F.substring_index(rule_key, " ", 1), fallback_verdict).alias(
                    "verdict"
                ),
                F.substr(word_key, F.lit(len(_WORD_TAG) + 1)).alias("blocked_word"),
            )

        matches = F.filter(_rule_keys(parsed_url, rule_shapes), cascade.contains)
        by_length = F.transform(
            matches, lambda key: F.struct(F.length(key), key.alias("key"))
        )
        word_key = F.array_min(F.filter(_word_keys(parsed_url), cascade.contains))
        best_matches = F.array(F.array_max(by_length)["key"], word_key)
        return let(best_matches, lambda keys: build_result(keys[0], keys[1]))

    return with_struct_fields(pages, let(_parse_url(), classify_url))
