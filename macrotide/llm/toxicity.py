"""Toxicity scoring with a convolutional classifier and per-language thresholds.

The network is trained on all labelled texts, then applied to each full text without a shuffle.
Scores depend only on the text, so the language is also inferred from it: training examples are
clustered by letter frequency, and each text is assigned to the nearest cluster.
"""

import zlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.llm.batches import apply_in_batches, score_text
from macrotide.llm.convolution import ConvolutionalNetwork, hash_words_to_buckets
from macrotide.llm.features import IS_WORD_BYTE, byte_counts, decision_score
from macrotide.llm.labelled import (
    Examples,
    KeyedArrays,
    Sample,
    build_labelled_examples,
    of_leading_row,
)

# Every Nth example is held out for threshold calibration.
_CALIBRATION_INTERVAL = 4
_THRESHOLDS = np.linspace(-8, 8, 321)

# Histogram bin edges for counting and averaging logits. The loss is linear outside this range.
_LOGIT_EDGES = np.linspace(-24, 24, 3073)


def score_toxicity(
    documents: DataFrame, labels: DataFrame, cutoff: float = 0.7, languages: int = 8
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if score >= cutoff).

    ``labels`` has a ``doc_id`` and a ``label``, 1 for toxic. Training uses every labelled text and
    calibrates up to ``languages`` thresholds, each mapped to ``cutoff``. Null and empty texts are
    scored as texts without words, and duplicate rows get the same score. If either class has no
    examples, every score is 0.
    """
    examples = build_labelled_examples(documents, labels)
    score = F.lit(0.0)
    if examples.has_both_labels():
        model = ToxicityModel.fit(examples, languages)
        score = score_text(
            F.col("text"), lambda texts: decision_score(model.margins(texts), cutoff)
        )
    scores = documents.select("doc_id", score.alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier network with a letter-frequency profile and logit threshold per language."""

    network: ConvolutionalNetwork
    profiles: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, examples: Examples | Sample, languages: int = 8) -> "ToxicityModel":
        """Calibrate thresholds on a holdout set, then retrain the network on all examples."""
        profiles = _fit_spherical_kmeans(
            examples.described(_letter_frequency_features), languages
        )
        holdout_mask = partial(_calibration_mask, examples.counts[0])
        calibration_network = ConvolutionalNetwork.fit(examples, holdout_mask)
        shape = len(profiles), 2, len(_LOGIT_EDGES) + 1

        def build_histogram(block: Sample) -> KeyedArrays:
            is_holdout = holdout_mask(block)
            texts = block.inputs.filter(is_holdout)
            weights = block.weights[is_holdout]
            logits = apply_in_batches(
                lambda batch: calibration_network.logits(hash_words_to_buckets(batch)),
                texts,
            )
            language_ids = (
                apply_in_batches(_letter_frequency_features, texts) @ profiles.T
            ).argmax(axis=1)
            bin_coords = (
                language_ids,
                block.labels[is_holdout],
                _LOGIT_EDGES.searchsorted(logits),
            )
            bins, inverse = np.unique(
                np.ravel_multi_index(bin_coords, shape), return_inverse=True
            )
            return (
                bins,
                np.c_[
                    np.bincount(inverse, weights),
                    np.bincount(inverse, weights * logits),
                ],
            )

        bins, sums = examples.by_key(build_histogram, [F.sum, F.sum])
        (language_ids, labels, _), (weights, logit_sums) = (
            np.unravel_index(bins, shape),
            sums.T,
        )
        thresholds = calibrate_thresholds(
            logit_sums / weights, labels == 1, weights, language_ids, len(profiles)
        )
        return cls(ConvolutionalNetwork.fit(examples), profiles, thresholds)

    def languages(self, texts: pa.Array) -> np.ndarray:
        """Return the language cluster index of each non-null text."""
        return (_letter_frequency_features(texts) @ self.profiles.T).argmax(axis=1)

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each non-null text's logit minus the threshold for its language."""
        return (
            self.network.logits(hash_words_to_buckets(texts))
            - self.thresholds[self.languages(texts)]
        )


def calibrate_thresholds(
    logits: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    language_ids: np.ndarray,
    count: int,
) -> np.ndarray:
    """Return the logit with a toxicity probability of 0.5 for each of ``count`` languages.

    ``weights`` gives the number of texts each logit represents. Languages with few examples are
    regularized towards the global threshold.
    """
    signs = np.where(labels, 1.0, -1.0)
    sample_losses = (
        weights * np.logaddexp(0, signs * (threshold - logits))
        for threshold in _THRESHOLDS
    )
    losses = np.array(
        [np.bincount(language_ids, loss, count) for loss in sample_losses]
    )

    def select_threshold(loss_curve: np.ndarray, prior: float) -> float:
        return _THRESHOLDS[(loss_curve + (_THRESHOLDS - prior) ** 2).argmin()]

    global_threshold = select_threshold(losses.sum(axis=1), 0.0)
    return np.array(
        [select_threshold(loss_curve, global_threshold) for loss_curve in losses.T]
    )


def _calibration_mask(negatives: int, block: Sample) -> np.ndarray:
    """Flag the texts held out for calibration. A text gets the same flag in every block."""
    positions = np.where(
        block.labels, negatives + block.labels.cumsum(), (~block.labels).cumsum()
    )
    return (positions - 1) % _CALIBRATION_INTERVAL == 1


def _letter_frequency_features(texts: pa.Array) -> np.ndarray:
    counts = byte_counts(texts)[:, IS_WORD_BYTE]
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _fit_spherical_kmeans(points: Examples | Sample, count: int) -> np.ndarray:
    """Fit up to ``count`` centroids with spherical k-means, iterating until convergence."""
    num_features = IS_WORD_BYTE.sum()
    centres = np.zeros((0, num_features))
    for draw in [0.0, *np.random.default_rng(0).random(count - 1)]:
        _, sampled = points.by_key(
            partial(_sample_centroid_candidate, centres, draw),
            [of_leading_row] * (1 + num_features),
        )
        centres = np.vstack([centres, sampled[:, 1:]])
    best_similarity = -np.inf
    while True:
        cluster_stats = points.total(partial(_cluster_sums, centres)).reshape(
            len(centres), -1
        )
        sizes = cluster_stats[:, 0]
        sums = cluster_stats[:, 1:]
        mean_similarity = (sums * centres).sum() / sizes.sum()
        if mean_similarity <= best_similarity + 1e-6:
            return centres
        best_similarity = mean_similarity
        sums = sums[sizes > 0]
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)


def _sample_centroid_candidate(
    centres: np.ndarray, draw: float, block: Sample
) -> KeyedArrays:
    """Return a priority and a point sampled in proportion to its distance to the nearest centroid.

    A block has the highest priority with probability proportional to its total distance (the
    Gumbel-max trick), so the result is equivalent to sampling from all points at once.
    """
    distances = np.maximum(1 - (block.inputs @ centres.T).max(axis=1, initial=0), 1e-12)
    cumulative = np.cumsum(block.weights * distances)
    point = block.inputs[cumulative.searchsorted(draw * cumulative[-1])]
    gumbel_noise = np.random.default_rng(
        [zlib.crc32(point.tobytes()), len(centres)]
    ).gumbel()
    return np.zeros(1, int), np.r_[np.log(cumulative[-1]) + gumbel_noise, point][None]


def _cluster_sums(centres: np.ndarray, block: Sample) -> np.ndarray:
    """Return the weighted count and sum of the points nearest to each centroid, flattened."""
    nearest = (block.inputs @ centres.T).argmax(axis=1)
    member_weights = (nearest == np.arange(len(centres))[:, None]) * block.weights
    return np.c_[member_weights.sum(axis=1), member_weights @ block.inputs].ravel()
