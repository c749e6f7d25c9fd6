"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

In-vocabulary words are scored by their log frequency in each language. Out-of-vocabulary words get
the mean score of their known n-grams, using the largest n that has a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerlake.llm.tables import with_struct_fields
from towerlake.llm.words import (
    letter_words,
    map_text_batches,
    apply_text_udf,
    string_hashes,
    window_hashes,
)
from towerlake.runtime import materialise

UNDETERMINED = "und"

# Feature types are keyed by width: 0 for whole words, n for character n-grams.
_WHOLE_WORD = 0
_GRAM_WIDTHS = (4, 3, 2, 1)

# Scoring uses about 40x the memory of the input text, so keep batches small.
_SCORING_BATCH_BYTES = 1 << 20


def _hash_ngrams(words: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return character n-gram hashes and their word indices. Spaces mark word boundaries."""
    padding = " " if width > 1 else ""
    padded = "".join(
        f"{padding}{word}{padding}" for word in words.to_numpy(zero_copy_only=False)
    )
    hashes = window_hashes(np.frombuffer(padded.encode("utf-32-le"), np.uint32), width)
    word_ids = np.repeat(
        np.arange(len(words)), pc.utf8_length(words).to_numpy() + 2 * len(padding)
    )
    within_word = word_ids[: len(hashes)] == word_ids[width - 1 :]
    return hashes[within_word].view(np.int64), word_ids[: len(hashes)][within_word]


def _extract_features(words: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    if width == _WHOLE_WORD:
        return string_hashes(words).view(np.int64), np.arange(len(words))
    return _hash_ngrams(words, width)


def _sum_by_group(
    group_ids: np.ndarray, matrix: np.ndarray, columns: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the selected columns by group ID. The matrix has one row per language."""
    return np.array(
        [np.bincount(group_ids, row[columns], num_groups) for row in matrix]
    )


@dataclass(frozen=True)
class LanguageModel:
    """Known features and their log frequencies (one row per language), keyed by feature width."""

    languages: list[str]
    features: dict[int, pd.Index]
    log_shares: dict[int, np.ndarray]

    def _score_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return scores for distinct words and a mask of the words with no known features."""
        scores = np.zeros((len(self.languages), len(words)))
        unknown = np.ones(len(words), dtype=bool)
        for width in (_WHOLE_WORD, *_GRAM_WIDTHS):
            unscored = np.flatnonzero(unknown)
            features, word_ids = _extract_features(words.take(unscored), width)
            feature_ids = self.features[width].get_indexer(features)
            word_ids = word_ids[feature_ids >= 0]
            feature_ids = feature_ids[feature_ids >= 0]
            match_counts = np.bincount(word_ids, minlength=len(unscored))
            sums = _sum_by_group(
                word_ids, self.log_shares[width], feature_ids, len(unscored)
            )
            scores[:, unscored] = sums / np.maximum(match_counts, 1)
            unknown[unscored] = match_counts == 0
        return scores, unknown

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, dtype=object)
        confidence = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letters.any():
            words = letter_words(texts.filter(has_letters))
            scores, unknown = self._score_words(words.vocabulary)
            totals = _sum_by_group(words.owners, scores, words.ids, len(words.counts))
            # Words in a text are highly correlated, so use sqrt(n) as the effective sample size.
            odds = np.exp((totals - totals.max(axis=0)) / np.sqrt(words.counts))
            known_ratio = np.bincount(words.owners, ~unknown[words.ids]) / words.counts
            labels[has_letters] = np.array(self.languages, dtype=object)[
                totals.argmax(axis=0)
            ]
            confidence[has_letters] = known_ratio / odds.sum(axis=0)
        return pa.StructArray.from_arrays([labels, confidence], ["lang_pred", "score"])


def _count_words(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for language in batch["lang"].unique():
        words = letter_words(batch["text"].filter(pc.equal(batch["lang"], language)))
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(words.vocabulary)),
                "text": words.vocabulary.cast(pa.string()),
                "count": np.bincount(words.ids),
            }
        )


def _count_features(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Convert word counts to feature counts, extracting each word's n-grams only once."""
    for width in (_WHOLE_WORD, *_GRAM_WIDTHS):
        features, word_ids = _extract_features(batch["text"], width)
        table = pa.table(batch.drop_columns("text").take(word_ids))
        table = table.append_column("feature", [features])
        sums = table.group_by(["lang", "feature"], use_threads=False).aggregate(
            [("count", "sum")]
        )
        yield from sums.append_column("width", pa.repeat(width, len(sums))).to_batches()


def train_language_model(
    docs: DataFrame, min_frequency: float = 2e-6, max_features: int = 500_000
) -> LanguageModel:
    """Train a model on the word and n-gram counts of every ``text`` with a non-null ``lang``.

    Features need a relative frequency of at least ``min_frequency`` within their language and width.
    Only the top ``max_features`` are kept, to bound the model size. Rarer words back off to n-grams.
    """
    labelled = docs.where(F.col("lang").isNotNull()).select("lang", "text")
    word_counts = map_text_batches(
        labelled, _count_words, "lang string, text string, count bigint"
    )
    partial_counts = map_text_batches(
        word_counts.groupBy("lang", "text").agg(F.sum("count").alias("count")),
        _count_features,
        "lang string, feature bigint, count_sum bigint, width bigint",
    )
    counts = materialise(
        partial_counts.groupBy("lang", "width", "feature").agg(
            F.sum("count_sum").alias("count")
        ),
        "language-features",
    )
    totals = counts.groupBy("lang", "width").agg(F.sum("count").alias("total"))
    top_features = (
        counts.join(
            materialise(totals.coalesce(1), "language-totals"), ["lang", "width"]
        )
        .select(
            "lang", "width", "feature", (F.col("count") / F.col("total")).alias("share")
        )
        .where(F.col("share") >= min_frequency)
        .orderBy(F.desc("share"), "lang", "width", "feature")
        .limit(max_features)
        .toArrow()
        .to_pandas()
    )
    top_features["row"], languages = pd.factorize(top_features["lang"], sort=True)
    features, log_freqs = {}, {}
    for width in (_WHOLE_WORD, *_GRAM_WIDTHS):
        width_features = top_features[top_features["width"] == width]
        columns, features[width] = pd.factorize(width_features["feature"])
        freqs = np.full(
            (len(languages), len(features[width])), min_frequency / 4, np.float32
        )
        freqs[width_features["row"], columns] = width_features["share"]
        log_freqs[width] = np.log(freqs)
    return LanguageModel(languages.tolist(), features, log_freqs)


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    return apply_text_udf(
        docs, model.predict, "lang_pred string, score double", size=_SCORING_BATCH_BYTES
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based only on each row's full text.

    The result is ``und`` with score 0 if the text is null or has no letters, or the model is empty.
    Ties resolve to the first language alphabetically, as does text in an unknown script, which
    scores 0. Existing columns with these names are overwritten.
    """
    return with_struct_fields(docs, _prediction_column(docs, model))


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Drop documents that match none of the model's languages, leaving the schema unchanged.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(_prediction_column(docs, model)["score"] >= min_score)
