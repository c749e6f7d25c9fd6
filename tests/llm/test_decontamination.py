"""Test suffix arrays and benchmark contamination detection against brute-force references."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    random_words,
    with_conflicting_columns,
    words,
)
from tests.support import values
from towerlake.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from towerlake.llm.suffix_array import sort_suffixes


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def split(text: str | None) -> list[str]:
    return words(ascii_lower(text), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_force_contamination(
    text: str | None, items: list[tuple], window: int
) -> tuple:
    doc_words = split(text)
    hit_positions = set()
    item_ids = set()
    longest_match = 0
    for item_id, item_words in (
        (item_id, split(item_text)) for item_id, item_text in items
    ):
        for start in range(len(doc_words)):
            for offset in range(len(item_words)):
                pairs = [
                    *zip(
                        doc_words[start : start + len(item_words)], item_words[offset:]
                    ),
                    (0, 1),
                ]
                length = next(
                    n
                    for n, (doc_word, item_word) in enumerate(pairs)
                    if doc_word != item_word
                )
                if length >= min(window, len(item_words)):
                    hit_positions.update(range(start, start + length))
                    item_ids.add(item_id)
                    longest_match = max(longest_match, length)
    return (
        len(doc_words),
        hit_positions,
        sorted(map(str, item_ids - {None})),
        longest_match,
    )


@given(st.lists(st.sampled_from([0, 0, 0, 1, 2**20]), max_size=80))
def test_suffixes_are_sorted(symbols):
    symbols.append(5)
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert sort_suffixes(np.array(symbols), len(symbols)).tolist() == expected


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 300, "block_bytes": 200}], ids=str
)
def test_contamination_matches_brute_force(spark, sizes):
    rng = random.Random(10)
    items = [
        (n % 11, " ".join(random_words(rng, rng.randrange(3, 14), 3)))
        for n in range(14)
    ]
    items += [
        (20, None),
        (21, "?!"),
        (22, "X"),
        (None, "7 8"),
        (23, "É\u00a0é"),
        items[0],
    ]
    texts = [
        ", ".join(random_words(rng, rng.randrange(40), 4)).upper() for _ in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, *(text for _, text in items), "w0 " * 300]
    docs = make_documents(spark, texts)
    config = OverlapConfig(window=5, percent=30, **sizes)
    rows = find_contamination(docs, make_benchmark(spark, items), config).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n_words, hit_positions, item_ids, longest_match = brute_force_contamination(
            texts[row.doc_id], items, window=5
        )
        assert {
            n for start, end in row.passages for n in range(start, end)
        } == hit_positions
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert row.longest_match == longest_match
        assert row.contaminated == (
            bool(hit_positions) and 100 * len(hit_positions) >= 30 * n_words
        )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    rng = random.Random(11)
    item = [f"q{n}" for n in range(20)]
    rows = [
        (0, random_words(rng, 247) + item[:13]),
        (1, random_words(rng, 248) + item[:13]),
        (2, item[:12]),
        (3, item[12:]),
        (4, random_words(rng, 150_000) + item * 400),
        (None, item),
        (None, item),
        (None, ["clean"]),
        (None, ["clean"]),
    ]
    docs = make_documents(
        spark,
        [" ".join(doc_words) for _, doc_words in rows],
        doc_id=[doc_id for doc_id, _ in rows],
    )
    docs = with_conflicting_columns(docs).coalesce(1)
    clean_df = drop_contaminated(
        docs, with_conflicting_columns(make_benchmark(spark, [(1, " ".join(item))]))
    )
    assert (clean_df.columns, values(clean_df, "doc_id")) == (
        docs.columns,
        [None, None, 1, 2, 3],
    )


def test_very_long_and_repetitive_items_are_matched_in_full(spark):
    random_text = " ".join(random_words(random.Random(12), 100_000))
    benchmark_df = make_benchmark(
        spark, [(1, random_text), (2, "so " * 100_000 + "what")]
    )
    result_df = find_contamination(
        make_documents(spark, [f"a {random_text} z", "so " * 150_000]), benchmark_df
    )
    assert values(result_df, "n_hit", "longest_match") == [
        (100_000, 100_000),
        (150_000, 100_000),
    ]


def test_handles_empty_inputs(spark):
    result_df = find_contamination(
        make_documents(spark, ["a b"]), make_benchmark(spark, [])
    )
    assert values(result_df, "n_words", "n_hit", "contaminated") == [(2, 0, False)]
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
