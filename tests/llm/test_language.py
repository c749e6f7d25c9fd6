"""Test language identification against a pure-Python reference scorer."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import make_documents, with_conflicting_columns
from tests.support import values
from towerlake.llm.language import (
    identify_languages,
    filter_known_languages,
    train_language_model,
)

TRAINING_TEXTS = {
    "en": "the weather is nothing without thinking and walking through the night",
    "de": "die zeitung ist nicht schön und die rechnung schlägt über die ordnung",
}


@pytest.fixture(scope="module")
def model(spark):
    texts = [*TRAINING_TEXTS.values(), "привет", None]
    langs = [*TRAINING_TEXTS, None, "en"]
    return train_language_model(
        with_conflicting_columns(make_documents(spark, texts, lang=langs))
    )


def features(word: str, width: int) -> list[str]:
    if width < 2:
        return list(word) if width else [word]
    return [f" {word} "[n : n + width] for n in range(len(word) + 3 - width)]


def reference_prediction(text: str) -> tuple[str, float]:
    counts = defaultdict(Counter)
    for lang, training_text in TRAINING_TEXTS.items():
        for width in range(5):
            counts[lang, width].update(
                f for word in training_text.split() for f in features(word, width)
            )
    log_scores = dict.fromkeys(sorted(TRAINING_TEXTS), 0.0)
    n_known_words = 0
    for word in text.split():
        for width in (0, 4, 3, 2, 1):
            known_features = [
                f
                for f in features(word, width)
                if any(counts[label, width][f] for label in TRAINING_TEXTS)
            ]
            for lang in log_scores:
                probs = [
                    counts[lang, width][f] / counts[lang, width].total()
                    for f in known_features
                ]
                log_scores[lang] += sum(
                    math.log(prob or 5e-7) / len(known_features) for prob in probs
                )
            if known_features:
                n_known_words += 1
                break
    best_lang = max(log_scores, key=log_scores.get)
    n_words = len(text.split())
    normalizer = sum(
        math.exp((score - log_scores[best_lang]) / math.sqrt(n_words))
        for score in log_scores.values()
    )
    return best_lang, n_known_words / n_words / normalizer


def test_scores_match_reference_implementation(spark, model):
    rng = random.Random(3)
    syllables = ["the", "die", "ung", "ing", "sch", "ö", "q", "x", "w", "nicht"]
    texts = [
        " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 3)))
            for _ in range(index % 5 + 1)
        )
        for index in range(200)
    ]
    for row in identify_languages(make_documents(spark, texts), model).collect():
        lang, score = reference_prediction(row.text)
        assert (row.lang_pred, row.score) == (lang, pytest.approx(score, abs=1e-5))


def test_handles_unseen_words_edge_cases_and_conflicting_columns(spark, model):
    cases = {
        "Singing, THRILLING!": "en",
        "«WOHNUNG»—SCHÖNUNG": "de",
        "the " * 10 + "zeitung " * 300_000: "de",
        "ing" * 200_000: "en",
        **dict.fromkeys([None, "", "12 + 3", "😀", "\u0301"], "und"),
    }
    docs = make_documents(spark, [*cases, *cases], doc_id=[None] * 18, lang=["fr"] * 18)
    predictions = identify_languages(with_conflicting_columns(docs), model).collect()
    assert [row.lang_pred for row in predictions] == [*cases.values()] * 2
    assert all(
        row.score == 0 if row.lang_pred == "und" else row.score > 0.9
        for row in predictions
    )


def test_filters_out_unknown_languages(spark, model):
    docs = make_documents(spark, ["the night", "привет мир", None, "42", "die ordnung"])
    filtered_df = filter_known_languages(docs, model)
    assert (filtered_df.columns, values(filtered_df, "doc_id")) == (
        docs.columns,
        [0, 4],
    )


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    empty_model = train_language_model(make_documents(spark, []))
    docs = make_documents(spark, ["word", "42"])
    assert (
        values(identify_languages(docs, empty_model), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert values(filter_known_languages(docs, empty_model), "text") == ["word"]
    assert identify_languages(make_documents(spark, []), empty_model).collect() == []
