"""Test best-fit packing against a brute-force bin search and verify that texts round-trip."""

from __future__ import annotations

import random
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, values
from towerlake.llm.packing import (
    PackingConfig,
    best_fit,
    pack_documents,
    packed_sequences,
)

BITMASKS = st.sampled_from([0, 1, 2, 4, 1 << 70])


@given(st.lists(st.tuples(st.integers(1, 10), BITMASKS, BITMASKS), max_size=40))
def test_assigns_each_chunk_to_fullest_compatible_bin(chunks):
    bins, expected = [], []
    for chunk in chunks:
        length, source_mask, cluster_mask = chunk
        bin_loads = [sum(item[0] for item in bin_chunks) for bin_chunks in bins] + [0]
        candidate_bins = [
            bin_index
            for bin_index, bin_chunks in enumerate(bins)
            if bin_loads[bin_index] + length <= 10
            and not any(s & source_mask or c & cluster_mask for _, s, c in bin_chunks)
        ]
        best_bin = max(candidate_bins, key=bin_loads.__getitem__, default=len(bins))
        bins += [[]] * (best_bin == len(bins))
        expected.append((best_bin, len(bins[best_bin]), bin_loads[best_bin]))
        bins[best_bin].append(chunk)
    assert (
        best_fit(*([chunk[n] for chunk in chunks] for n in range(3)), capacity=10)
        == expected
    )


def test_texts_round_trip_and_sequences_have_no_conflicts(spark):
    rng = random.Random(2)
    texts = [" ".join(random_words(rng, rng.randrange(1, 90))) for _ in range(300)]
    texts += [texts[0]] * 100 + EDGE_CASE_TEXTS + [" ".join(random_words(rng, 20_000))]
    sources = [rng.choice(["hot"] * 4 + [None, *"abcdefg"]) for _ in texts]
    docs = make_documents(spark, texts, source=sources)
    config = PackingConfig(64, group_pieces=200)
    plan_df = pack_documents(docs, config)
    sequences_by_id = {
        row.sequence_id: row for row in packed_sequences(docs, plan_df).collect()
    }
    words_by_doc = defaultdict(list)
    chunks_by_sequence = defaultdict(list)
    for chunk in plan_df.filter("length > 0").orderBy("start").collect():
        words_by_doc[chunk.doc_id] += words(
            sequences_by_id[chunk.sequence_id].texts[chunk.position]
        )
        chunks_by_sequence[chunk.sequence_id].append(chunk)
    assert [words_by_doc[index] for index in range(len(texts))] == [
        words(text) for text in texts
    ]
    for sequence_id, chunks in chunks_by_sequence.items():
        chunks.sort(key=lambda chunk: chunk.position)
        non_null_sources = [chunk.source for chunk in chunks if chunk.source]
        assert len(set(non_null_sources)) == len(non_null_sources)
        assert len({texts[chunk.doc_id] for chunk in chunks}) == len(chunks)
        end_offsets = [chunk.offset + chunk.length for chunk in chunks]
        assert [chunk.offset for chunk in chunks] == [0, *end_offsets[:-1]]
        assert sequences_by_id[sequence_id].n_tokens == end_offsets[-1] <= 64
    assert_same_rows(
        plan_df, pack_documents(with_conflicting_columns(docs).repartition(5), config)
    )


def test_supports_custom_token_count_and_cluster_columns(spark):
    docs = make_documents(
        spark, "abcd", n_chars=[6, 4, 4, None], lang=["x", "x", None, None]
    )
    plan_df = pack_documents(
        docs, PackingConfig(10), tokens=F.col("n_chars"), cluster=F.col("lang")
    )
    assert values(plan_df, "doc_id", "sequence_id") == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, None),
    ]


def test_handles_duplicate_rows_blank_texts_and_empty_input(spark):
    plan_df = pack_documents(
        make_documents(spark, ["a b", "a b", None, " "], doc_id=[None] * 4)
    )
    assert values(plan_df, "sequence_id", "length") == [
        (None, 0),
        (None, 0),
        (0, 2),
        (1, 2),
    ]
    assert values(pack_documents(make_documents(spark, [None])), "sequence_id") == [
        None
    ]
    assert pack_documents(make_documents(spark, [])).collect() == []


def test_distributes_duplicate_rows_evenly_across_groups(spark):
    docs = spark.range(1_003).selectExpr(
        "7L AS doc_id", "'a b c' AS text", "'web' AS source"
    )
    plan_df = pack_documents(docs, PackingConfig(capacity=8, group_pieces=101))
    assert len(set(values(plan_df, "sequence_id"))) == 1_003
    group_counts_df = (
        plan_df.selectExpr("sequence_id % 10 AS group").groupBy("group").count()
    )
    assert values(group_counts_df, "count") == [100] * 7 + [101] * 3
