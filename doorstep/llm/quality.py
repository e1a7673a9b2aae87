"""Text quality classifier trained with positive-unlabelled (PU) learning.

Trusted texts are the positives. Training minimises the non-negative risk of Kiryo et al. (2017).
The class prior it requires is estimated with the best-bin rule of Garg et al. (2021).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.llm.frames import CHUNK_BYTES, limit_arrow_batch_size, sanitise_text
from doorstep.llm.kernels import arrays, text_statistics
from doorstep.llm.logistic import fit_logistic, sigmoid
from doorstep.sources.scratch import materialise

MIN_SCORE = 0.3

_NUM_FEATURES = len(text_statistics.FEATURE_NAMES)
_PRIOR_BINS = 1_000
_TRAINING_STEPS = 1_500
_LEARNING_RATE = 2.0
_MOMENTUM = 0.9
_RIDGE = 1e-5


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over the text statistics, with the estimated positive class prior."""

    weights: list[float]
    bias: float
    prior: float


def _text_features() -> Column:
    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        text_chunks = (
            texts[chunk] for chunk in arrays.chunk_slices(texts, CHUNK_BYTES)
        )
        return pa.concat_arrays(
            [text_statistics.compute_text_features(chunk) for chunk in text_chunks]
        )

    return extract_features(sanitise_text())


def _predict_probability(features: Column, weights: list[float], bias: float) -> Column:
    """Return the logistic score of ``features``, or zero if they are null."""
    terms = F.zip_with(
        features, F.lit(weights), lambda feature, weight: feature * weight
    )
    margin = F.aggregate(terms, F.lit(bias), lambda acc, term: acc + term)
    return F.coalesce(1 / (1 + F.exp(-margin)), F.lit(0.0))


def _sample_features(features_df: DataFrame, n_rows: int, limit: int) -> np.ndarray:
    """Sample up to ``limit`` of ``n_rows`` feature vectors by hash and append a bias column."""
    sample_key = F.xxhash64("doc_id", "figures") / 2.0**64 + 0.5
    candidates = features_df.filter(sample_key * n_rows <= 2 * limit + 100)
    sample = candidates.orderBy(sample_key).limit(limit).select("figures").collect()
    return np.array([[*row.figures, 1.0] for row in sample]).reshape(
        -1, _NUM_FEATURES + 1
    )


def best_bin_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the positive class prior from two histograms of a score that ranks positives high.

    Above a threshold that only positives reach, the unlabelled fraction equals the prior times the
    trusted fraction. The threshold with the lowest upper confidence bound on that ratio is used.
    """
    tail_fractions = [
        np.cumsum(counts[::-1]) / counts.sum() for counts in (trusted, unlabelled)
    ]
    trusted_tail, unlabelled_tail = (
        tail[tail_fractions[0] > 0] for tail in tail_fractions
    )
    confidence_margin = trusted.sum() ** -0.5 + unlabelled.sum() ** -0.5
    best_bin = np.argmin((unlabelled_tail + confidence_margin) / trusted_tail)
    return min(float(unlabelled_tail[best_bin] / trusted_tail[best_bin]), 1.0)


def _estimate_prior(
    features_df: DataFrame, positives: np.ndarray, unlabelled: np.ndarray
) -> float:
    """Fit a positive-vs-unlabelled classifier, score all rows and apply :func:`best_bin_prior`."""
    is_positive = np.repeat([1.0, 0.0], [len(positives), len(unlabelled)])
    sample_weights = np.where(is_positive, len(unlabelled) / len(positives), 1.0)
    coefficients = fit_logistic(
        np.vstack([positives, unlabelled]), is_positive, sample_weights, 1.0
    ).tolist()
    score_bin = F.floor(
        _predict_probability(F.col("figures"), coefficients[:-1], coefficients[-1])
        * _PRIOR_BINS
    )
    bins = (
        features_df.groupBy(score_bin)
        .agg(F.count_if("is_trusted"), F.count("*"))
        .collect()
    )
    return best_bin_prior(*np.array(sorted(bins), float).T[1:])


def minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Fit linear weights (bias last) that minimise the non-negative PU risk under sigmoid loss.

    The negative-class risk is the unlabelled risk minus the positives' contribution. A true risk
    cannot be negative, so this estimate contributes to the gradient only while it is above zero.
    """
    feature_means = np.append(unlabelled.mean(axis=0)[:-1], 0.0)
    positives = positives - feature_means
    unlabelled = unlabelled - feature_means

    def mean_score_and_gradient(
        features: np.ndarray, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        scores = sigmoid(features @ weights)
        return scores.mean(), (scores * (1 - scores)) @ features / len(features)

    # Initialise along the difference of the means, which points towards the positive class.
    mean_difference = np.append(positives.mean(axis=0)[:-1], 0.0)
    weights = 10 * mean_difference / max(np.linalg.norm(mean_difference), 1e-9)
    velocity = np.zeros_like(weights)
    for step in range(_TRAINING_STEPS):
        positive_score, positive_grad = mean_score_and_gradient(positives, weights)
        unlabelled_score, unlabelled_grad = mean_score_and_gradient(unlabelled, weights)
        negative_grad = (unlabelled_score > prior * positive_score) * (
            unlabelled_grad - prior * positive_grad
        )
        velocity = (
            _MOMENTUM * velocity
            + prior * positive_grad
            - negative_grad
            - _RIDGE * weights
        )
        weights = weights + _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * velocity
    return np.append(weights[:-1], weights[-1] - weights @ feature_means)


def fit_model(
    docs: DataFrame, trusted: DataFrame, max_sample_rows: int = 20_000
) -> QualityModel:
    """Train on all ``docs`` as unlabelled and those with a ``doc_id`` in ``trusted`` as positives.

    The weights are fitted on at most ``max_sample_rows`` rows from each set; the prior is estimated
    over all rows. Texts without words are ignored, as are null and duplicate trusted ids. If there
    are no trusted texts, the model predicts a constant 0.5.
    """
    limit_arrow_batch_size(docs.sparkSession)
    trusted_ids = trusted.select("doc_id", F.lit(True).alias("is_trusted")).distinct()
    joined_df = docs.select("doc_id", _text_features().alias("figures")).join(
        trusted_ids, "doc_id", "left"
    )
    features_df = materialise(joined_df).filter("figures IS NOT NULL")
    n_trusted, n_rows = features_df.agg(F.count_if("is_trusted"), F.count("*")).first()
    positives = _sample_features(
        features_df.filter("is_trusted"), n_trusted, max_sample_rows
    )
    unlabelled = _sample_features(features_df, n_rows, max_sample_rows)
    if not len(positives) or not len(unlabelled):
        return QualityModel([0.0] * _NUM_FEATURES, 0.0, 0.5)
    prior = _estimate_prior(features_df, positives, unlabelled)
    *weights, bias = minimise_risk(positives, unlabelled, prior).tolist()
    return QualityModel(weights, bias, prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, based only on its full text.

    Null texts and texts without words score 0. Null ids and duplicate rows are preserved, other
    columns are dropped, and empty input returns no rows. No shuffle is required.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        "doc_id",
        _predict_probability(_text_features(), model.weights, model.bias).alias(
            "score"
        ),
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose :func:`score_quality` is at least ``min_score``, preserving all columns."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(
        _predict_probability(_text_features(), model.weights, model.bias) >= min_score
    )
