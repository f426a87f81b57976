"""A Bradley-Terry text quality classifier trained on pairwise preferences.

A text's raw score (merit) is a linear function of character, word and repetition features. One
text is preferred to another with probability ``sigmoid(raw score difference)``, and the weights
minimize the logistic loss over pairs of positive and negative examples. Raw scores only rank
texts, so the decision threshold is set at a quantile of the raw scores of the whole corpus.
"""

import logging
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.llm.batches import limit_arrow_batch_size, score_text
from macrotide.llm.features import Words, byte_counts, decision_score, mix_bits, sigmoid
from macrotide.llm.labelled import KeyedArrays, Sample, build_labelled_examples

_log = logging.getLogger(__name__)

# The fraction of a text's bytes in each of these classes is a feature.
_BYTE_CLASSES = [
    string.ascii_uppercase.encode(),
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.digits.encode(),
    bytes(set(string.punctuation.encode()) - set(b".,")),
    bytes(set(range(32)) - set(b"\n")),
    *(char.encode() for char in string.punctuation + " \n"),
]

_PAIRS_PER_EXAMPLE = 8
_MAX_NEWTON_STEPS = 100
_RIDGE = 1e-5

# Raw scores are clipped and binned to bound the size of their histogram.
_RAW_SCORE_BIN_WIDTH = 1 / 64
_RAW_SCORE_LIMIT = 256.0
_QUANTILE_LEVELS = np.linspace(0, 1, 1001)

# Thresholds lie midway between two raw score bins, so they never split a half-width bin.
_GAIN_BIN_WIDTH = _RAW_SCORE_BIN_WIDTH / 2


@dataclass(frozen=True)
class QualityModel:
    """A linear model over ``text_features``. All weights are zero if it could not be trained.

    Also stores a histogram of the training examples: each bin's lower raw score bound and the
    gain from keeping that bin, defined as its positive count minus its negative count.
    """

    weights: np.ndarray
    example_merits: np.ndarray
    example_gains: np.ndarray

    def merits(self, texts: pa.Array) -> np.ndarray:
        """Return the clipped raw score of each text. Texts must be non-null."""
        return np.clip(
            text_features(texts) @ self.weights, -_RAW_SCORE_LIMIT, _RAW_SCORE_LIMIT
        )


def fit_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model from ``labels``, which has ``doc_id`` and ``label`` (1 for high quality) columns.

    Each labelled text appears in several pairs, and each Newton step aggregates over all pairs.
    """
    examples = build_labelled_examples(documents, labels, text_features)

    def compute_derivatives(weights: np.ndarray) -> np.ndarray:
        return examples.total(
            lambda block: _gradient_and_hessian(
                block.inputs, *_sample_preference_pairs(block.labels), weights
            )
        )

    weights = np.zeros(text_features(pa.array([""])).shape[1])
    if examples.has_both_labels():
        weights = _solve_newton(compute_derivatives, len(weights))
    bins, gains = examples.by_key(partial(_gain_histogram, weights), [F.sum])
    return QualityModel(weights, bins * _GAIN_BIN_WIDTH, gains[:, 0].round())


def compute_raw_score_threshold(
    documents: DataFrame, model: QualityModel, reject_share: float | None = None
) -> float:
    """Return the ``reject_share`` quantile of the documents' raw scores, without splitting ties.

    By default, search quantiles in steps of 0.001 for the one that best separates the labelled
    examples. Among equally good thresholds, choose the one in the widest gap between raw scores.
    """
    limit_arrow_batch_size(documents.sparkSession)
    score_bin = F.floor(
        score_text(F.col("text"), model.merits) / _RAW_SCORE_BIN_WIDTH
    ).alias("bin")
    histogram = sorted(documents.select(score_bin).groupBy("bin").count().collect())
    if not histogram:
        return 0.0
    bins, counts = np.array(histogram).T
    bin_centers = (bins + 0.5) * _RAW_SCORE_BIN_WIDTH
    bin_centers = np.r_[bin_centers[0] - 2, bin_centers, bin_centers[-1] + 2]
    thresholds = (bin_centers[:-1] + bin_centers[1:]) / 2
    gaps = np.diff(bin_centers)
    cdf = np.r_[0, np.cumsum(counts)] / counts.sum()

    levels = _QUANTILE_LEVELS if reject_share is None else [reject_share]
    candidate_indices = sorted({np.abs(cdf - level).argmin() for level in levels})
    gains = {
        i: model.example_gains[model.example_merits >= thresholds[i]].sum()
        for i in candidate_indices
    }
    return float(thresholds[max(candidate_indices, key=lambda i: (gains[i], gaps[i]))])


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    cutoff: float = 0.7,
    reject_share: float | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if score >= ``cutoff``).

    The score increases with the raw score and equals ``cutoff`` at the raw score threshold. Null
    and empty texts are scored as having no words, and duplicate rows get the same score. If the
    training data lacked either class, every score is 1.
    """
    score = _score(documents, model, cutoff, reject_share)
    scores = documents.select("doc_id", score.alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, reject_share: float | None = None
) -> DataFrame:
    """Keep the rows that ``score_quality`` classifies as high quality, preserving all columns."""
    return documents.filter(_score(documents, model, 0.5, reject_share) >= 0.5)


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute language-independent ratio features in [0, 1] per text. Texts must be non-null."""
    counts = byte_counts(texts)
    words = Words.of(texts)
    n_bytes = np.maximum(counts.sum(axis=1), 1)
    n_words = np.maximum(words.per_text, 1)
    text_indices = words.owners()

    def word_fraction(matched_text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(matched_text_indices, minlength=len(texts)) / n_words

    def find_duplicate_ngrams(n: int) -> np.ndarray:
        """Return the text index of each word n-gram that repeats an earlier one in the same text."""
        starts = np.flatnonzero(
            text_indices[: max(len(text_indices) - n + 1, 0)] == text_indices[n - 1 :]
        )
        ngram_hashes = words.hashes[starts]
        for offset in range(1, n):
            ngram_hashes = mix_bits(ngram_hashes) + words.hashes[starts + offset]
        keys = np.sort(
            text_indices[starts] << 36
            | (ngram_hashes >> np.uint64(28)).astype(np.int64)
        )
        return keys[1:][keys[1:] == keys[:-1]] >> 36

    is_consecutive_repeat = (words.hashes[1:] == words.hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    ratios = np.column_stack(
        [
            *(
                counts[:, list(byte_class)].sum(axis=1) / n_bytes
                for byte_class in _BYTE_CLASSES
            ),
            *(word_fraction(find_duplicate_ngrams(n)) for n in (1, 2, 5)),
            word_fraction(text_indices[1:][is_consecutive_repeat]),
            word_fraction(text_indices[words.lengths <= 3]),
            word_fraction(text_indices[words.lengths >= 20]),
            1 / n_words,
        ]
    )
    return np.hstack([ratios, np.sqrt(ratios)])


def fit_bradley_terry(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, ridge: float = _RIDGE
) -> np.ndarray:
    """Fit L2-regularized Bradley-Terry weights from paired ``winners`` and ``losers`` row indices."""
    return _solve_newton(
        partial(_gradient_and_hessian, features, winners, losers),
        features.shape[1],
        ridge,
    )


def _gradient_and_hessian(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the pair count, log-likelihood gradient and negative Hessian as one flat vector."""
    differences = features[winners] - features[losers]
    misrank_probs = sigmoid(-differences @ weights)
    hessian = (differences.T * (misrank_probs * (1 - misrank_probs))) @ differences
    return np.r_[len(winners), misrank_probs @ differences, hessian.ravel()]


def _solve_newton(
    compute_derivatives: Callable[[np.ndarray], np.ndarray],
    n_features: int,
    ridge: float = _RIDGE,
) -> np.ndarray:
    weights = np.zeros(n_features)
    for _ in range(_MAX_NEWTON_STEPS):
        n_pairs, gradient, hessian = np.split(
            compute_derivatives(weights), [1, 1 + n_features]
        )
        penalty = ridge * n_pairs
        hessian = hessian.reshape(n_features, n_features) + penalty * np.eye(n_features)
        step = np.linalg.solve(hessian, gradient - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            return weights
    _log.warning("the ranking has not converged after %d steps", _MAX_NEWTON_STEPS)
    return weights


def _gain_histogram(weights: np.ndarray, block: Sample) -> KeyedArrays:
    raw_scores = np.clip(block.inputs @ weights, -_RAW_SCORE_LIMIT, _RAW_SCORE_LIMIT)
    bins, bin_indices = np.unique(
        np.floor(raw_scores / _GAIN_BIN_WIDTH), return_inverse=True
    )
    return (
        bins,
        np.bincount(bin_indices, np.where(block.labels, block.weights, -block.weights))[
            :, None
        ],
    )


def _sample_preference_pairs(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sample (positive, negative) index pairs, using the examples within each class evenly."""
    rng = np.random.default_rng(0)
    class_indices = np.flatnonzero(labels), np.flatnonzero(~labels)
    n_pairs = _PAIRS_PER_EXAMPLE * max(map(len, class_indices))
    positives, negatives = (
        rng.permutation(np.resize(indices, n_pairs)) for indices in class_indices
    )
    return positives, negatives


def _score(
    documents: DataFrame, model: QualityModel, cutoff: float, reject_share: float | None
) -> Column:
    if not model.weights.any():
        return F.lit(1.0)
    threshold = compute_raw_score_threshold(documents, model, reject_share)
    return score_text(
        F.col("text"),
        lambda texts: decision_score(model.merits(texts) - threshold, cutoff),
    )
