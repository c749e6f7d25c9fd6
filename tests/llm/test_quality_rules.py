"""Tests for quality counts against a brute-force reference, and for threshold boundaries."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_executed_plan,
    random_words,
    with_conflicting_columns,
    words,
)
from tests.support import values
from towerlake.llm.quality_rules import COUNT_COLUMNS, Threshold, apply_quality_rules


def reference_base_counts(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, gram in enumerate(trigrams)
        if counts[gram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_sentence(length: int, start: int = 0) -> str:
    return " ".join(
        f"word{n}" if n % 4 else "the" for n in range(start, start + length)
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "A",
        "b",
        "é",
        "#",
        "<>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        " ".join(random_words(rng, 150_000, vocabulary=100)),
    ]
    expected = [
        (index, *reference_base_counts(text)) for index, text in enumerate(texts)
    ]
    assert (
        values(
            apply_quality_rules(make_documents(spark, texts)),
            "doc_id",
            *COUNT_COLUMNS[:5],
        )
        == expected
    )


def test_reports_violated_rules_by_name(spark):
    cases = {
        make_sentence(50): "",
        make_sentence(49): "too_short",
        f"{make_sentence(25)} {make_sentence(25)} {make_sentence(50, 101)}": "",
        f"{make_sentence(26)} {make_sentence(26)} {make_sentence(48, 101)}": "repeated_phrases",
        make_sentence(50) + "#" * 5: "",
        make_sentence(50) + "#" * 6: "symbols",
        make_sentence(50) + "x" * 500: "word_length",
        make_sentence(50).replace("the", "thy"): "few_stop_words",
        make_sentence(60) + "\nMenu\nHome\nMenu\nHome": "repeated_lines",
        "\n".join(f"- {make_sentence(10, n * 10)}" for n in range(6)): "bullet_lines",
        "\n".join(
            f"{make_sentence(10, n * 10)}..." for n in range(6)
        ): "ellipsis_lines",
        None: "too_short",
    }
    rows = apply_quality_rules(make_documents(spark, cases)).collect()
    assert {row.text: ",".join(row.broken_rules) for row in rows} == cases
    for row in rows:
        assert row.kept == (not row.broken_rules)
        assert row.base_failed == (cases[row.text] in ("too_short", "repeated_phrases"))


def test_custom_thresholds_are_applied_and_validated(spark):
    result_df = apply_quality_rules(
        make_documents(spark, ["a", "a\nb"]), [Threshold("lines", "n_lines", most=1)]
    )
    assert values(result_df, "doc_id", "kept", "base_failed") == [
        (0, True, False),
        (1, False, False),
    ]
    with pytest.raises(ValueError, match="counts out of"):
        Threshold("typo", "n_wrods")


def test_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_executed_plan(
        apply_quality_rules(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert not [
        node for node in ("Python", "Arrow", "Exchange", "Generate") if node in plan
    ]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = make_documents(spark, [make_sentence(60)] * 2, doc_id=[None, None])
    result_df = apply_quality_rules(with_conflicting_columns(docs))
    assert (
        values(result_df, "n_words", "kept", "`odd.name`") == [(60, True, "extra")] * 2
    )
    assert apply_quality_rules(make_documents(spark, [])).collect() == []
