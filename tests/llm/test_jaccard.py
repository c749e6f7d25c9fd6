"""Test the blocked Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    apply_random_edits,
    random_words,
    with_conflicting_columns,
    words,
)
from tests.support import measured, values
from towerlake.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    similarity_classes,
)
from towerlake.llm.sparse_product import compute_overlaps


def brute_force_components(
    texts: list[str | None], width: int, percent: int
) -> list[tuple]:
    tokenized = [words(ascii_lower(text)) for text in texts]
    shingle_sets = [
        {tuple(w[n : n + width]) for n in range(max(len(w) - width + 1, bool(w)))}
        for w in tokenized
    ]
    component_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= percent * len(left | right):
            link_counts[a] += 1
            link_counts[b] += 1
            low, high = sorted((component_ids[a], component_ids[b]))
            if low != high:
                component_ids = [
                    low if label == high else label for label in component_ids
                ]
    return list(
        zip(range(len(texts)), map(len, shingle_sets), component_ids, link_counts)
    )


def make_mixed_corpus() -> list[str | None]:
    rng = random.Random(4)
    prefix, template, mutated = (
        random_words(rng, 60),
        random_words(rng, 100),
        random_words(rng, 70),
    )
    word_lists = [
        random_words(rng, rng.randrange(1, 25), vocabulary=2) for _ in range(120)
    ]
    word_lists += [prefix + random_words(rng, n_extra) for n_extra in range(40)]
    word_lists += [
        apply_random_edits(rng, template, rng.randrange(4)) for _ in range(150)
    ]
    word_lists += [[*prefix[:30], f"tag{n}"] for n in range(5)]
    word_lists += [[*template[:20], f"tag{n}", f"end{n}"] for n in range(5)]
    word_lists += [template[:length] for length in range(1, 60)]
    word_lists += [mutated := apply_random_edits(rng, mutated, 1) for _ in range(30)]
    word_lists += [random_words(rng, 80) for _ in range(20)]
    long_doc = random_words(rng, 30_000)
    texts = (
        [" ".join(doc_words) for doc_words in word_lists]
        + EDGE_CASE_TEXTS * 2
        + ["X\tY", "É", "é"]
    )
    rng.shuffle(texts)
    return [*texts, " ".join(long_doc), " ".join(apply_random_edits(rng, long_doc, 50))]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 90),
        SimilarityConfig(3, 90, 2_000, 20),
        SimilarityConfig(5, 80, 2_000, 20),
    ],
    ids=str,
)
def test_components_and_link_counts_match_brute_force(spark, similarity):
    texts = make_mixed_corpus()
    result_df = similarity_classes(make_documents(spark, texts), similarity)
    assert values(result_df, *result_df.columns) == brute_force_components(
        texts, similarity.width, similarity.percent
    )


def test_shuffle_scales_linearly_with_near_duplicate_cluster_size(
    spark, tmp_path_factory
):
    rng, shuffle_sizes = random.Random(12), []
    original = random_words(rng, 120)
    for size in (300, 1_200):
        edits = rng.sample(
            [(pos, word) for pos in range(120) for word in range(15)], size
        )
        texts = [
            " ".join([*original[:pos], f"x{word}", *original[pos + 1 :]])
            for pos, word in edits
        ]
        docs = make_documents(spark, texts + [f"{text} end" for text in texts])
        with measured(spark, tmp_path_factory.mktemp("group")) as metrics:
            result_df = similarity_classes(docs, SimilarityConfig(3, 85, block_rows=20))
        assert set(values(result_df, "component_id", "n_links")) == {(0, 2 * size - 1)}
        shuffle_sizes.append(metrics["shuffled"])
    assert shuffle_sizes[1] < 5 * shuffle_sizes[0]


@pytest.mark.parametrize("columns", [200, 20_000], ids=["dense", "sparse"])
def test_overlap_counts_match_set_intersections(columns):
    rng = random.Random(columns)
    left_block, right_block = (
        [rng.sample(range(columns), 150) for _ in range(n)] for n in (90, 110)
    )
    expected = [
        [len(set(left) & set(right)) for right in right_block] for left in left_block
    ]
    assert (
        compute_overlaps(pa.array(left_block), pa.array(right_block)).tolist()
        == expected
    )


def test_keeps_one_row_per_component_with_null_and_duplicate_ids(spark):
    rng = random.Random(5)
    a, b, c = (" ".join(random_words(rng, 100)) for _ in range(3))
    rows = [
        (7, a),
        (7, a),
        (9, a + " more"),
        (None, a),
        (7, b),
        (None, c),
        (None, c),
        (1, None),
    ]
    ids, texts = zip(*rows, (2, None))
    docs = with_conflicting_columns(make_documents(spark, texts, doc_id=ids))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(None, c), (1, None), (2, None), *sorted([(7, a), (7, b)])]
    assert values(deduplicated_df, "doc_id", "text") == expected


def test_handles_empty_input(spark):
    assert similarity_classes(make_documents(spark, [])).collect() == []
