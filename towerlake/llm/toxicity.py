"""A toxicity classifier trained with non-negative positive-unlabelled learning (Kiryo et al., 2017).

Moderators confirm toxic texts but rarely clean ones. Unlabelled text is a mixture of both, so the
risk on clean text is estimated as the risk on the mixture minus its toxic contribution. The
estimate is kept non-negative, because the model would otherwise overfit its examples.

Each word or stem has two binary features. The presence feature stops a long text from diluting an
insult. The emphasis feature captures repeated use of words that are harmless when they occur once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerlake.llm.words import (
    to_list_array,
    letter_words,
    map_text_batches,
    apply_text_udf,
    sanitize_text,
)
from towerlake.runtime import materialise

_STEM_LENGTHS = (4, 5, 6, 7)

# A word or stem is emphasised if it repeats and makes up at least this fraction of a text's words.
_EMPHASIS_FRACTION = 0.005


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for sampling, feature selection and optimisation.

    Confirmed and unlabelled texts are each downsampled by hash to about ``most_examples``.

    A feature is a candidate if its lift in confirmed texts is at least ``least_lift`` and its
    log-likelihood ratio at least ``least_evidence``. The top ``most_features`` are fitted. Their L1
    ``penalty`` doubles at a ratio of ``doubtful_evidence`` and grows quickly below it.
    """

    most_examples: int = 30_000
    most_features: int = 2_000
    least_lift: float = 2.0
    least_evidence: float = 4.0
    doubtful_evidence: float = 10.0
    penalty: float = 0.05
    steps: int = 600
    step_size: float = 0.1


def _iter_feature_occurrences(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield (feature names, text indices, feature indices) for each feature type."""
    words = letter_words(texts)
    whole_words = pc.binary_join_element_wise(
        words.vocabulary.cast(pa.string()), " ", ""
    )
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    for stem_length in (None, *_STEM_LENGTHS):
        stems = pc.utf8_slice_codeunits(whole_words, 0, stem_length).dictionary_encode()
        pairs = words.owners * len(whole_words) + stems.indices.to_numpy()[words.ids]
        pairs, counts = np.unique(
            pairs[word_lengths >= (stem_length or 0)], return_counts=True
        )
        text_ids, feature_ids = np.divmod(pairs, max(len(whole_words), 1))
        yield stems.dictionary, text_ids, feature_ids
        is_emphasised = (counts > 1) & (
            counts >= words.counts[text_ids] * _EMPHASIS_FRACTION
        )
        emphasis_names = pc.binary_join_element_wise(stems.dictionary, "+", "")
        yield emphasis_names, text_ids[is_emphasised], feature_ids[is_emphasised]


def _encode_features(
    texts: pa.Array, features: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-zero (text, feature) indices of the binary feature matrix, row by row."""
    entries, n_features = [], max(len(features), 1)
    for names, text_ids, feature_ids in _iter_feature_occurrences(texts):
        columns = (
            pc.index_in(names, pa.array(features, pa.string()))
            .fill_null(-1)
            .to_numpy()[feature_ids]
        )
        entries.append((text_ids * n_features + columns)[columns >= 0])
    return np.divmod(np.sort(np.concatenate(entries)), n_features)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model. In feature names, a space ends a whole word and ``+`` marks emphasis."""

    features: list[str]
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        rows, columns = _encode_features(texts, self.features)
        return pa.array(
            _sigmoid(self.bias + np.bincount(rows, self.weights[columns], len(texts)))
        )


def _count_features(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    is_confirmed = batch["confirmed"].to_numpy(zero_copy_only=False)
    for names, text_ids, feature_ids in _iter_feature_occurrences(batch["text"]):
        n_texts = np.bincount(feature_ids, minlength=len(names))
        n_toxic = np.bincount(feature_ids[is_confirmed[text_ids]], minlength=len(names))
        yield pa.record_batch(
            {"feature": names, "texts": n_texts, "toxic": n_toxic}
        ).filter(n_texts > 0)


def _prune_redundant_features(llr_scores: dict[str, float]) -> dict[str, float]:
    """Drop a feature if one of its stems scores at least as high, as stems cover unseen forms."""

    def is_redundant(feature: str) -> bool:
        word, marker, _ = feature.partition("+")
        stems = (
            word[:length] + marker for length in _STEM_LENGTHS if length < len(word)
        )
        return any(llr_scores.get(stem, 0) >= llr_scores[feature] for stem in stems)

    return {
        feature: llr for feature, llr in llr_scores.items() if not is_redundant(feature)
    }


def _select_candidate_features(
    examples: DataFrame, config: TrainingConfig
) -> dict[str, float]:
    """Map features overrepresented in confirmed texts to their log-likelihood ratio (LLR)."""
    counts = (
        map_text_batches(
            examples, _count_features, "feature string, texts bigint, toxic bigint"
        )
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    )
    base_rate = examples.agg(F.avg(F.col("confirmed").cast("int"))).first()[0]
    if base_rate in (None, 0, 1):
        return {}

    def compute_llr_term(observed: Column, rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (F.col("texts") * rate))
        ).otherwise(0)

    n_toxic = F.col("toxic")
    n_other = F.col("texts") - F.col("toxic")
    llr = compute_llr_term(n_toxic, base_rate) + compute_llr_term(
        n_other, 1 - base_rate
    )
    has_min_lift = n_toxic >= F.col("texts") * min(
        base_rate * config.least_lift, (1 + base_rate) / 2
    )
    candidates = counts.filter(
        (n_toxic > 1) & has_min_lift & (llr >= config.least_evidence)
    )
    top_features = candidates.orderBy(llr.desc(), "feature").limit(config.most_features)
    return _prune_redundant_features(
        dict(sorted(top_features.select("feature", llr).collect()))
    )


def _minimise_risk(
    patterns: pa.Table, penalties: np.ndarray, prior: float, config: TrainingConfig
) -> np.ndarray:
    """Minimise the corrected risk with projected Adam; return non-negative weights, then the bias.

    The loss is the squared error of the score. It must be bounded: otherwise a few confirmed texts
    could offset any loss on clean ones.
    """
    feature_lists = patterns["columns"].combine_chunks()
    rows = feature_lists.value_parent_indices().to_numpy()
    columns = feature_lists.flatten().to_numpy()
    n_confirmed, n_unlabelled = (
        patterns[name].to_numpy() for name in ("confirmed", "unlabelled")
    )
    toxic_mass = prior * n_confirmed / n_confirmed.sum()
    clean_mass = n_unlabelled / n_unlabelled.sum() - toxic_mass
    l1_gradient = np.append(penalties * prior / n_confirmed.sum(), 0)
    params = np.append(np.zeros(len(penalties)), np.log(prior / (1 - prior)))
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(1, config.steps + 1):
        scores = _sigmoid(
            params[-1] + np.bincount(rows, params[columns], len(feature_lists))
        )
        errors = toxic_mass * (scores - 1) + clean_mass * scores
        if clean_mass @ scores**2 < 0:
            errors = -clean_mass * scores
        logit_grad = 2 * errors * scores * (1 - scores)
        gradient = np.append(
            np.bincount(columns, logit_grad[rows], len(penalties)), logit_grad.sum()
        )
        gradient += l1_gradient
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += (gradient**2 - second_moment) / min(step, 100)
        learning_rate = config.step_size * (1 - (step - 1) / config.steps)
        params -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-12)
        params[:-1] = np.maximum(params[:-1], 0)
    return params


def _sample_texts(docs: DataFrame, sample_size: int) -> DataFrame:
    uniform_hash = F.pmod(F.xxhash64("text"), F.lit(2**40)) / 2**40
    return docs.select(sanitize_text("text").alias("text")).filter(
        uniform_hash * docs.count() < sample_size
    )


def train_toxicity_model(
    confirmed: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the ``text`` of confirmed toxic documents and unlabelled documents.

    ``prior`` is the toxic fraction of the unlabelled set, which may include the confirmed
    documents. Texts are deduplicated, and nulls are treated as empty. If there are no confirmed
    texts, or no others, the model predicts the prior for every text.
    """
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    positives, mixture = (
        _sample_texts(docs, config.most_examples) for docs in (confirmed, unlabelled)
    )
    examples = materialise(
        positives.withColumn("confirmed", F.lit(True))
        .union(mixture.withColumn("confirmed", F.lit(False)))
        .groupBy("text")
        .agg(
            F.max("confirmed").alias("confirmed"),
            F.max(~F.col("confirmed")).alias("unlabelled"),
        ),
        "toxicity-examples",
    )
    llr_scores = _select_candidate_features(examples, config)
    features = list(llr_scores)
    if not features:
        return ToxicityModel([], np.zeros(0), float(np.log(prior / (1 - prior))))

    def encode(texts: pa.Array) -> pa.Array:
        rows, columns = _encode_features(texts, features)
        return to_list_array(
            np.bincount(rows, minlength=len(texts)), columns.astype(np.int32)
        )

    patterns = (
        examples.withColumn("columns", apply_text_udf(examples, encode, "array<int>"))
        .groupBy("columns")
        .agg(*(F.count_if(name).alias(name) for name in ("confirmed", "unlabelled")))
        .withColumn("order", F.xxhash64("columns"))
    )
    uncertainty = (config.doubtful_evidence / np.array(list(llr_scores.values()))) ** 2
    penalties = config.penalty * (1 + uncertainty)
    params = _minimise_risk(
        patterns.toArrow().sort_by("order"), penalties, prior, config
    )
    return ToxicityModel(features, params[:-1], float(params[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, computed independently from each row's full text.

    Null text is treated as empty. An existing ``score`` column is replaced.
    """
    return docs.withColumn("score", apply_text_udf(docs, model.score, "double"))
