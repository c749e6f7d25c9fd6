"""Tests for each stage of the corpus pipeline, using synthetic documents."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from tests.llm.corpus import make_documents, with_conflicting_columns
from tests.support import values
from towerlake.runtime import materialise


def story(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aehinorst", k=5)) for _ in range(120))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_df = spark.createDataFrame(
        [(1, story(99))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    make_documents(spark, []).write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


def test_each_stage_affects_only_targeted_documents(spark, data_dir):
    rows = [
        (1, story(1)),
        (1, story(1)),
        (2, story(1).upper()),
        (3, story(1) + " and so on"),
        (4, f"{story(4)} {story(99)[:120]}"),
        (5, story(5) + " ann@example.org"),
        (6, None),
        (7, ""),
        (8, "12 34"),
        (9, " ".join(map(story, range(100, 300)))),
        (None, story(10)),
    ]
    ids, texts = zip(*rows)
    docs = with_conflicting_columns(
        make_documents(spark, texts, doc_id=ids, lang=["en"] * 10 + [None])
    )
    expected = [
        [None, 1, 1, 2, 3, 4, 5, 9],
        [None, 1, 4, 5, 9],
        [None, 1, 5, 9],
        [None, 1, 5, 9],
    ]
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), expected_ids in zip(filters, expected, strict=True):
        input_df = docs
        docs = materialise(stage(spark, docs, data_dir), name)
        assert (docs.dtypes, values(docs, "doc_id")) == (input_df.dtypes, expected_ids)
    masked_text = story(5) + " [EMAIL]"
    assert values(docs.filter("doc_id = 5"), "text", "n_chars") == [
        (masked_text, len(masked_text))
    ]
    packed_lengths = (
        pack(spark, docs, data_dir).groupBy("doc_id").sum("length").collect()
    )
    assert dict(packed_lengths) == {None: 120, 1: 120, 5: 121, 9: 24_000}


def test_empty_corpus_returns_empty_packing_plan(spark, data_dir):
    plan_df = corpus_pipeline.run(spark, data_dir)
    assert "sequence_id" in plan_df.columns and plan_df.collect() == []


def test_failed_job_resumes_and_writes_cleaned_sequences(spark, tmp_path):
    texts = [story(1), story(1), f"{story(2)} ann@example.org", story(99), None]
    make_documents(spark, texts, lang=["en"] * 5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    output_dir = tmp_path / "output"
    with pytest.raises(AnalysisException, match="benchmark"):
        corpus_pipeline.write_sequences(spark, str(tmp_path), str(output_dir))
    assert {stage_dir.name for stage_dir in output_dir.iterdir()} == {
        "language_id",
        "ngram_jaccard_join",
    }
    checkpoint_paths = set(output_dir.rglob("*"))

    benchmark_df = spark.createDataFrame(
        [(1, story(99))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    [sequence] = corpus_pipeline.write_sequences(
        spark, str(tmp_path), str(output_dir)
    ).collect()
    assert (sequence.doc_ids, sequence.texts) == (
        [2, 0],
        [f"{story(2)} [EMAIL]", story(1)],
    )
    assert checkpoint_paths < set(output_dir.rglob("*"))
