"""Tests for positive-unlabelled (PU) learning of toxicity, using synthetic insults."""

from __future__ import annotations

import random

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns
from towerlake.llm.toxicity import TrainingConfig, train_toxicity_model, score_toxicity

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo".split()
INSULTS = ["zorkface", "zorkbrain", "zorkling", "blatherskite", "quonk"]


def make_comment(rng: random.Random, is_toxic: bool) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(40)]
    return " ".join(words + rng.sample(INSULTS, 2 * is_toxic))


@pytest.fixture(scope="module")
def model(spark):
    """Train on a corpus that is 20% toxic, with only a quarter of the toxic texts labelled."""
    rng = random.Random(8)
    unlabelled_df = with_conflicting_columns(
        make_documents(
            spark,
            [make_comment(rng, n % 5 == 0) for n in range(2_001)] + EDGE_CASE_TEXTS,
        )
    )
    positive_df = unlabelled_df.filter("doc_id % 20 = 0")
    return train_toxicity_model(
        positive_df.union(positive_df),
        unlabelled_df,
        0.2,
        TrainingConfig(most_examples=1_500),
    )


def score_texts(spark, model, texts) -> list[float]:
    docs = with_conflicting_columns(make_documents(spark, texts))
    return [row.score for row in score_toxicity(docs, model).collect()]


def test_separates_unlabelled_toxic_texts_from_clean_texts(spark, model):
    rng = random.Random(9)
    toxic_texts, clean_texts = (
        [make_comment(rng, is_toxic) for _ in range(300)] for is_toxic in (True, False)
    )
    assert min(score_texts(spark, model, toxic_texts)) > 0.5
    assert max(score_texts(spark, model, clean_texts)) < 0.3


def test_unseen_variants_and_insults_at_end_of_long_text_raise_score(spark, model):
    texts = ["You ZORKHEAD!", "bade " * 300_000 + "quonk blatherskite"]
    assert min(score_texts(spark, model, texts * 2)) > 0.3


def test_out_of_vocabulary_texts_get_same_low_score(spark, model):
    (score,) = set(score_texts(spark, model, EDGE_CASE_TEXTS))
    assert 0 < score < 0.1
    assert score_texts(spark, model, []) == []


def test_scores_fall_back_to_prior_without_positive_examples(spark):
    empty_df = make_documents(spark, [])
    for unlabelled_df in (empty_df, make_documents(spark, ["a", None])):
        prior_only_model = train_toxicity_model(empty_df, unlabelled_df, prior=0.1)
        assert score_texts(spark, prior_only_model, ["quonk", None]) == pytest.approx(
            [0.1, 0.1]
        )
