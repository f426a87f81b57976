"""A convolutional text classifier in NumPy, based on Kim, "Convolutional neural networks for
sentence classification" (2014).

Each word vector is the sum of the hashed embeddings of the word and its stems. Filters of several
widths are convolved over the full text, pooling keeps each filter's top k activations, and a linear
layer maps them to a logit. Keeping the top k rather than only the maximum distinguishes a text with
several indicative words from a long text that contains one by chance (the k-max pooling of
Kalchbrenner et al., "A convolutional neural network for modelling sentences", 2014).

One embedding channel is initialized from each bucket's association with the positive label, so a
few dozen examples are enough to train the network (Li et al., "Initializing convolutional filters
with semantic features for text classification", 2017).

On Spark, each block of examples trains a replica of the network, and parameters are averaged after
each epoch (McDonald et al., "Distributed training strategies for the structured perceptron", 2010).
"""

import copy
import itertools
import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from macrotide.llm.batches import SCORING_BATCH_BYTES, slice_texts
from macrotide.llm.features import Words, sigmoid
from macrotide.llm.labelled import Examples, KeyedArrays, Sample

_BUCKETS = 2**20
_PREFIX_BYTES = (4, 5, 6)
_EMBEDDING_DIM = 8
_KERNEL_SIZES = (1, 2, 3)
_FILTERS = 8
_POOL_TOP_K = 4

_EPOCHS = 3
_BATCH_SIZE = 32
_MIN_STEPS = 300
_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 3e-4


def hash_words_to_buckets(texts: pa.Array) -> list[np.ndarray]:
    """Hash each non-null text to one row of embedding buckets per word. Bucket 0 is padding."""
    words = Words.of(texts)
    hashes = np.column_stack(
        [words.hashes, *(words.stems(size) for size in _PREFIX_BYTES)]
    )
    buckets = np.maximum((hashes & np.uint64(_BUCKETS - 1)).astype(np.int32), 1)
    return np.split(buckets, np.cumsum(words.per_text))[:-1]


class ConvolutionalNetwork:
    """A text CNN trained on ``hash_words_to_buckets`` output and boolean labels.

    If given precomputed bucket counts (``uses``) instead, the network is only initialized. Call
    ``train`` with the examples that the counts came from.
    """

    def __init__(
        self,
        texts: Sequence[np.ndarray] = (),
        labels: np.ndarray | None = None,
        seed: int = 0,
        uses: KeyedArrays | None = None,
    ):
        rng = np.random.default_rng(seed)
        self._seed, self._random = seed, rng
        self.embeddings = _init_embeddings(rng)
        buckets, counts = uses or _count_bucket_occurrences(
            texts, labels, np.ones(len(texts))
        )
        self.embeddings[buckets, 0] = _positive_association_scores(counts) / (
            1 + len(_PREFIX_BYTES)
        )
        self.embeddings[0] = 0
        self.filters = [
            0.1 * rng.standard_normal((_FILTERS, width, _EMBEDDING_DIM), np.float32)
            for width in _KERNEL_SIZES
        ]
        for kernels in self.filters:
            kernels[:, :, 0] += 1
        filter_biases = np.linspace(0, -0.7, _FILTERS, dtype=np.float32)
        self.offsets = np.tile(filter_biases, len(_KERNEL_SIZES) * _POOL_TOP_K)
        self.output = np.full(len(self.offsets), 0.5 / _POOL_TOP_K, np.float32)
        self.bias = np.float32([-3])
        if len(texts):
            self.train(texts, labels)

    def __getstate__(self) -> dict:
        """Shrink the pickle by omitting embeddings that can be regenerated from the seed."""
        initial_embeddings = _init_embeddings(np.random.default_rng(self._seed))
        return vars(self) | {
            "embeddings": _changed_rows(self.embeddings, initial_embeddings)
        }

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state)
        buckets, rows = self.embeddings
        self.embeddings = _init_embeddings(np.random.default_rng(self._seed))
        self.embeddings[buckets] = rows

    @classmethod
    def fit(
        cls,
        examples: Examples | Sample,
        holdout_fn: Callable[[Sample], np.ndarray] | None = None,
    ) -> "ConvolutionalNetwork":
        """Train on the examples, excluding any that ``holdout_fn`` flags in each block."""

        def featurize(block: Sample) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
            train_mask = (
                ~holdout_fn(block) if holdout_fn else np.ones(len(block.labels), bool)
            )
            raw_texts = block.inputs.filter(train_mask)
            batches = slice_texts(raw_texts, SCORING_BATCH_BYTES)
            texts = [
                text
                for batch in batches
                for text in hash_words_to_buckets(raw_texts[batch])
            ]
            return texts, block.labels[train_mask], block.weights[train_mask]

        def train_block(round_idx: int, block: Sample) -> KeyedArrays:
            texts, labels, _ = featurize(block)
            replica = copy.deepcopy(network)
            replica.train(texts, labels, round_idx, n_rounds)
            return replica._changes_from(network)

        bucket_counts = examples.by_key(
            lambda block: _count_bucket_occurrences(*featurize(block)),
            [F.sum, F.sum, F.max],
        )
        network = cls(uses=bucket_counts)
        # A single block needs no parameter averaging, so all epochs run in one round.
        n_rounds = _EPOCHS if examples.n_blocks > 1 else 1
        for round_idx in range(n_rounds):
            network._adopt(
                *examples.by_key(
                    partial(train_block, round_idx), [F.avg] * _EMBEDDING_DIM
                )
            )
        return network

    def logits(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return each text's logit, which is independent of the other texts in the batch."""
        hidden, *_ = self._forward(texts)
        return hidden.astype(np.float64) @ self.output + self.bias

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute the gradients of the mean logistic loss.

        Returns the ``dense_weights`` gradients, then sparse embedding gradients as buckets and rows.
        """
        hidden, buckets, vectors, windows = self._forward(texts)
        logit_grads = (sigmoid(hidden @ self.output + self.bias) - labels) / len(labels)

        # Gradients flow only through the windows selected by max pooling.
        pooled_grads = logit_grads[:, None] * self.output * (hidden > 0)
        grads_by_width = [
            grad.reshape(-1, _FILTERS, 1, 1)
            for grad in np.hsplit(pooled_grads, len(_KERNEL_SIZES))
        ]
        filter_grads = [
            (grad * vectors[idx]).sum(axis=0)
            for grad, idx in zip(grads_by_width, windows)
        ]
        embedding_grads = [
            (grad * kernels).reshape(-1, _EMBEDDING_DIM)
            for grad, kernels in zip(grads_by_width, self.filters)
        ]
        dense_grads = [
            *filter_grads,
            pooled_grads.sum(axis=0),
            logit_grads @ hidden,
            logit_grads.sum(keepdims=True),
        ]
        return (
            dense_grads,
            buckets[np.concatenate([idx.ravel() for idx in windows])],
            np.vstack(embedding_grads),
        )

    def dense_weights(self) -> list[np.ndarray]:
        """Return all weights except the embeddings."""
        return [*self.filters, self.offsets, self.output, self.bias]

    def _forward(
        self, texts: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return hidden activations, padded buckets, word vectors and pooled windows per width."""
        padding = np.zeros((max(_KERNEL_SIZES), 1 + len(_PREFIX_BYTES)), np.int32)
        buckets = np.concatenate(
            [padding, *(part for text in texts for part in (text, padding))]
        )
        lengths = np.array([len(text) + len(padding) for text in texts])
        vectors = sum(self.embeddings.take(column, axis=0) for column in buckets.T)

        pooled, windows = [], []
        for kernels, width in zip(self.filters, _KERNEL_SIZES):
            window = np.arange(len(padding) - width, len(padding))
            shifted = (vectors[start : start + lengths.sum()].T for start in window)
            activations = sum(kernels[:, i] @ words for i, words in enumerate(shifted))
            top_values, top_indices = max_pool(activations, lengths, _POOL_TOP_K)
            pooled.append(top_values.reshape(len(texts), -1))
            windows.append(top_indices.reshape(-1, _FILTERS, 1) + window)
        return (
            np.maximum(np.hstack(pooled) + self.offsets, 0),
            buckets,
            vectors,
            windows,
        )

    def train(
        self,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        round_idx: int = 0,
        n_rounds: int = 1,
    ) -> None:
        """Train the dense weights with Adam and the embeddings with sparse SGD updates.

        Runs round ``round_idx`` of ``n_rounds`` equal rounds, visiting every text at least once.
        """
        weights = self.dense_weights()
        first_moments, second_moments = (
            [np.zeros_like(w) for w in weights] for _ in range(2)
        )
        steps = math.ceil(
            max(_MIN_STEPS, _EPOCHS * len(texts) / _BATCH_SIZE) / n_rounds
        )
        permutations = (self._random.permutation(len(texts)) for _ in itertools.count())
        indices = itertools.chain.from_iterable(
            itertools.islice(permutations, round_idx, None, n_rounds)
        )
        for step in range(1, steps + 1):
            batch = list(itertools.islice(indices, min(_BATCH_SIZE, len(texts))))
            dense_grads, buckets, embedding_grads = self.gradients(
                [texts[i] for i in batch], labels[batch]
            )
            lr_scale = 1 - (round_idx * steps + step) / (n_rounds * steps + 1)
            updates = np.float32(
                lr_scale * _EMBEDDING_LEARNING_RATE * embedding_grads
            ).repeat(buckets.shape[1], axis=0)
            for channel, update in zip(self.embeddings.T, updates.T):
                np.subtract.at(channel, buckets.ravel(), update)
            for weight, grad, m, v in zip(
                weights, dense_grads, first_moments, second_moments
            ):
                grad = grad + _WEIGHT_DECAY * weight
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                denom = np.sqrt(v / (1 - 0.99**step)) + 1e-8
                weight -= lr_scale * _LEARNING_RATE * m / (1 - 0.9**step) / denom

    def _changes_from(self, base_model: "ConvolutionalNetwork") -> KeyedArrays:
        """Return the embeddings that differ from ``base_model``, then all dense weights as rows.

        Each embedding is averaged only over blocks that updated it, so rare words are not diluted.
        """
        buckets, rows = _changed_rows(self.embeddings, base_model.embeddings)
        dense = np.concatenate([weights.ravel() for weights in self.dense_weights()])
        dense = np.pad(dense, (0, -len(dense) % _EMBEDDING_DIM)).reshape(
            -1, _EMBEDDING_DIM
        )
        return np.r_[buckets, _BUCKETS + np.arange(len(dense))], np.vstack(
            [rows, dense]
        )

    def _adopt(self, keys: np.ndarray, rows: np.ndarray) -> None:
        """Load weights in the format returned by ``_changes_from``."""
        is_bucket = keys < _BUCKETS
        self.embeddings[keys[is_bucket]] = rows[is_bucket]
        ends = np.cumsum([weights.size for weights in self.dense_weights()])
        for weights, values in zip(
            self.dense_weights(), np.split(rows[~is_bucket].ravel(), ends)
        ):
            weights[...] = values.reshape(weights.shape)


def max_pool(
    activations: np.ndarray, lengths: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` activations and their column indices, both shaped (text, rank, filter).

    ``activations`` has one row per filter and ``lengths[i]`` consecutive columns (at least one) for
    text ``i``. It is modified in place. Ranks beyond a text's length are filled with ``-inf``.
    """
    starts = np.cumsum(lengths) - lengths
    row_offsets = np.arange(len(activations)) * activations.shape[1]
    top_values, top_indices = [], []
    for _ in range(k):
        max_values = np.maximum.reduceat(activations, starts, axis=1)
        max_indices = np.flatnonzero(activations == max_values.repeat(lengths, axis=1))
        argmax = max_indices[
            np.searchsorted(max_indices, starts[:, None] + row_offsets)
        ]
        activations.put(argmax, -np.inf)
        top_values.append(max_values.T)
        top_indices.append(argmax - row_offsets)
    return np.stack(top_values, axis=1), np.stack(top_indices, axis=1)


def _init_embeddings(rng: np.random.Generator) -> np.ndarray:
    embeddings = rng.standard_normal((_BUCKETS, _EMBEDDING_DIM), np.float32)
    embeddings *= 0.01
    embeddings[:, 0] = 0
    return embeddings


def _changed_rows(after: np.ndarray, before: np.ndarray) -> KeyedArrays:
    changed = np.flatnonzero((after != before).any(axis=1))
    return changed, after[changed]


def _count_bucket_occurrences(
    texts: Sequence[np.ndarray], labels: np.ndarray, weights: np.ndarray
) -> KeyedArrays:
    """Return each bucket's weighted total and positive counts, and its max in one positive text.

    Each distinct word counts once per text. The padding bucket comes first and holds text counts.
    """
    stats = np.zeros((3, _BUCKETS))
    total, positive, max_positive = stats
    total[0], positive[0] = weights.sum(), weights @ labels
    for text, label, weight in zip(texts, labels, weights):
        distinct_words = text[np.unique(text[:, 0], return_index=True)[1]]
        text_buckets, counts = np.unique(distinct_words, return_counts=True)
        total[text_buckets] += weight * counts
        if label:
            positive[text_buckets] += weight * counts
            max_positive[text_buckets] = np.maximum(max_positive[text_buckets], counts)
    buckets = np.flatnonzero(total)
    return buckets, stats.T[buckets]


def _positive_association_scores(counts: np.ndarray) -> np.ndarray:
    """Score each bucket from 0 to 1 by its above-chance association with the positive label."""
    total, positive, max_positive = counts.T.astype(np.float32)
    prior = (positive[0] + 1) / (total[0] + 2)
    # Exclude the positive text with the highest count, so no label leaks into its own features.
    total = total - max_positive
    positive = positive - max_positive
    return (
        np.maximum((positive - prior * (total + 1)) / ((1 - prior) * (total + 2)), 0)
        ** 2
    )
