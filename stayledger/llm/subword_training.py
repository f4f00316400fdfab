"""Jointly train the subword embeddings and the softmax layer in numpy.

Subwords far outnumber examples, so the model would overfit without regularization. Rather than
pruning subwords, training penalizes each embedding's norm in proportion to the gradient expected
from noise alone. The penalty fades once an embedding has grown in spite of it.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stayledger.llm.arrays import find, row_sums
from stayledger.llm.subwords import (
    BUCKET_BITS,
    SparseRows,
    SubwordBags,
    SubwordModel,
    positive_class_probability,
)

# Final regularization strength, and the subword margin at which the penalty is halved.
_REGULARIZATION_STRENGTH = 0.7
_PENALTY_FADE_POINT = 0.4
# Pseudo-count of texts added to each subword's penalty, to regularize the rarest subwords.
_PRIOR_TEXT_COUNT = 3
# Minimum fraction of an embedding left after a shrinkage step, so that none becomes zero.
_MIN_REMAINING_FRACTION = 0.01
# Average weight at which a subword's learning rate is halved, since common subwords affect all texts.
_COMMON_WEIGHT = 0.01

# Logit margin by which class 1 examples are trained to clear the boundary, to tolerate misspellings.
HEADROOM = 2.0

_SIGNS = np.array([-1, 1], np.float32)


class TrainingExamples:
    """Chunks of ``text`` and ``label``, encoded as bags of subwords over all observed ``buckets``.

    Each word's subwords are stored once for all texts, which takes a tenth of the space of storing
    every bag. The mean of a very short or repetitive text is sensitive to a single word, so such
    texts get a lower sample weight (``influence``).
    """

    def __init__(self, chunks: Iterable[pa.RecordBatch]):
        self._texts, self._spellings, labels = [], [], []
        vocab = np.zeros(0, np.uint64)
        word_ids = np.zeros(0, np.int32)
        bucket_counts = np.zeros(1 << BUCKET_BITS, np.int32)
        for chunk in chunks:
            bags = SubwordBags(chunk["text"])
            new_indices = np.flatnonzero(find(vocab, bags.distinct) < 0)
            new_indices = new_indices[np.argsort(bags.distinct[new_indices])]
            insert_positions = np.searchsorted(vocab, bags.distinct[new_indices])
            word_ids = np.insert(
                word_ids, insert_positions, len(vocab) + np.arange(len(new_indices))
            )
            vocab = np.insert(vocab, insert_positions, bags.distinct[new_indices])
            self._texts.append(
                bags.word_weights().renumbered(word_ids[find(vocab, bags.distinct)])
            )
            self._spellings.append(bags.spellings.take(new_indices))
            np.add.at(bucket_counts, self._spellings[-1].columns, np.int32(1))
            labels += chunk["label"].to_pylist()
        self.labels = np.array(labels, np.int8)
        self._n_words = len(vocab)
        # Sort buckets by frequency so that most lookups hit the CPU cache.
        buckets = np.flatnonzero(bucket_counts).astype(np.int32)
        ranks = np.empty_like(bucket_counts)
        self.buckets = buckets[np.argsort(-bucket_counts[buckets], kind="stable")]
        ranks[self.buckets] = np.arange(len(buckets))
        for rows in self._spellings:
            rows.columns[:] = ranks[rows.columns]
        norms = np.sqrt(
            _concatenate_parts(
                row_sums(rows.values**2, rows.bounds) for rows in self._texts
            )
        )
        median_norm = np.median(norms[norms > 0]) if norms.any() else 1
        self.influence = 1 / np.maximum(norms, median_norm)

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the scaled mean of ``bucket_values`` for each text."""
        word_values = _concatenate_parts(
            rows.times(bucket_values) for rows in self._spellings
        )
        return _concatenate_parts(rows.times(word_values) for rows in self._texts)

    def blame(self, text_values: np.ndarray) -> np.ndarray:
        """Backpropagate ``text_values`` to buckets, using each bucket's weight in each text's mean."""
        return self._by_bucket(self._texts, text_values)

    def chance_blame(self) -> np.ndarray:
        """Estimate each bucket's gradient magnitude under unit errors with random signs."""
        squared_weights = (rows._replace(values=rows.values**2) for rows in self._texts)
        variance_per_text = len(self.labels) / max(
            sum(len(rows.columns) for rows in self._texts), 1
        )
        return np.sqrt(
            self._by_bucket(squared_weights, self.influence**2)
            + _PRIOR_TEXT_COUNT * variance_per_text
        )

    def _by_bucket(
        self, texts: Iterable[SparseRows], text_values: np.ndarray
    ) -> np.ndarray:
        return _vector_matrix_product(
            self._spellings,
            _vector_matrix_product(texts, text_values, self._n_words),
            len(self.buckets),
        )


class Gradient(NamedTuple):
    """Loss gradient with respect to the model parameters.

    The gradient of bucket ``i``'s embedding is ``blame[i]`` times the difference between the
    softmax layer's rows.
    """

    blame: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def compute_gradient(model: SubwordModel, examples: TrainingExamples) -> Gradient:
    """Compute the gradient of the cross-entropy loss, weighting each example by its influence."""
    logits = examples.means(model.margins()) + _SIGNS @ model.bias
    logits -= np.float32(HEADROOM) * examples.labels
    errors = (positive_class_probability(logits) - examples.labels) * examples.influence
    bucket_gradients = examples.blame(errors)
    return Gradient(
        bucket_gradients,
        np.outer(_SIGNS, bucket_gradients @ model.embeddings),
        _SIGNS * errors.sum(),
    )


def train(examples: TrainingExamples, dimensions: int, epochs: int) -> SubwordModel:
    """Train a model with full-batch proximal Adam.

    The penalty starts high enough that no embedding can grow and is annealed over most of the
    epochs. This lets the most predictive subwords fit the labels before spurious correlations can.
    """
    initial_weights = np.random.default_rng(0).normal(
        scale=dimensions**-0.5, size=(2, dimensions)
    )
    log_prior = np.log(np.bincount(examples.labels, minlength=2) + [1.0, 0.5])
    weights = initial_weights.astype(np.float32)
    bias = log_prior.astype(np.float32)
    embeddings_t = np.zeros((dimensions, len(examples.buckets)), np.float32)
    model = SubwordModel(examples.buckets, embeddings_t.T, weights, bias)
    relative_frequency = (
        examples.blame(examples.influence / examples.influence.sum()) / _COMMON_WEIGHT
    )
    noise_scale = examples.chance_blame()
    optimizers = (
        _AdamOptimizer(0.5 / (1 + relative_frequency)),
        _AdamOptimizer(0.04),
        _AdamOptimizer(0.035),
    )
    initial_penalty = float(
        np.abs(compute_gradient(model, examples).blame / noise_scale).max(
            initial=_REGULARIZATION_STRENGTH
        )
    )
    for epoch in range(epochs):
        penalty = _REGULARIZATION_STRENGTH * (
            initial_penalty / _REGULARIZATION_STRENGTH
        ) ** max(1 - 1.6 * epoch / epochs, 0)
        margins = model.margins()
        direction = _SIGNS @ weights
        updates = [
            optimizer(gradient)
            for optimizer, gradient in zip(
                optimizers, compute_gradient(model, examples)
            )
        ]
        shrinkage = (
            optimizers[0].pace
            * penalty
            * noise_scale
            / (1 + np.square(np.square(margins / _PENALTY_FADE_POINT)))
        )
        remaining_fraction = np.maximum(
            1 - shrinkage / (np.abs(margins - updates[0]) + 1e-12),
            _MIN_REMAINING_FRACTION,
        )
        for values, coefficient in zip(
            embeddings_t, direction / (direction @ direction)
        ):
            values -= coefficient * updates[0]
            values *= remaining_fraction
        weights -= updates[1]
        bias -= updates[2]
    return model


@dataclass
class _AdamOptimizer:
    """Computes updates from gradients (Kingma and Ba, "Adam: A Method for Stochastic Optimization")."""

    rate: np.ndarray | float
    pace: np.ndarray | float = 0
    _mean = _square = _steps = 0

    def __call__(self, gradient: np.ndarray) -> np.ndarray:
        self._steps += 1
        self._mean = 0.6 * self._mean + 0.4 * gradient
        self._square = 0.9 * self._square + 0.1 * gradient**2
        self.pace = self.rate / (np.sqrt(self._square / (1 - 0.9**self._steps)) + 1e-10)
        return self._mean / (1 - 0.6**self._steps) * self.pace


def _vector_matrix_product(
    blocks: Iterable[SparseRows], vector: np.ndarray, n_columns: int
) -> np.ndarray:
    """Multiply ``vector`` by the sparse matrix formed by stacking the row ``blocks``."""
    sums = np.zeros(n_columns, np.float32)
    row_offset = 0
    for rows in blocks:
        counts = np.diff(rows.bounds)
        np.add.at(
            sums,
            rows.columns,
            rows.weighted(vector[row_offset:][: len(counts)].repeat(counts)),
        )
        row_offset += len(counts)
    return sums


def _concatenate_parts(parts: Iterable[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.float32), *parts])
