"""A text classifier based on averaged embeddings of character n-grams.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification", with the
subwords of Bojanowski et al., "Enriching Word Vectors with Subword Information". Each word is a bag
of n-grams, so an unseen misspelling still shares most of its vectors with the correct spelling.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stayledger.llm.arrays import (
    counts_to_offsets,
    factorize,
    ranges,
    row_sums,
    run_offsets,
)
from stayledger.llm.words import TokenizedTexts, not_punctuation

NGRAM_LENGTHS = range(3, 9)
BUCKET_BITS = 22

# Few of a text's subwords are predictive of its class, so means are scaled to per 100 subwords.
_MEAN_SCALE = 100


class SparseRows(NamedTuple):
    """A CSR matrix: indices in ``columns``, row offsets in ``bounds``, ``values`` 1 by default."""

    columns: np.ndarray
    bounds: np.ndarray
    values: np.ndarray | None = None

    def times(self, vector: np.ndarray) -> np.ndarray:
        return row_sums(self.weighted(vector.take(self.columns)), self.bounds)

    def weighted(self, entry_values: np.ndarray) -> np.ndarray:
        return entry_values if self.values is None else entry_values * self.values

    def renumbered(self, column_mapping: np.ndarray) -> "SparseRows":
        return self._replace(columns=column_mapping.take(self.columns))

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index. Only valid for a matrix without explicit ``values``."""
        counts = np.diff(self.bounds)[rows]
        return SparseRows(
            self.columns[ranges(self.bounds[rows], counts)], counts_to_offsets(counts)
        )


class SubwordBags:
    """Bags of subwords for a batch of texts, stored as text-to-word and word-to-subword mappings.

    Words are lowercased runs of letters and digits, padded with a space on each side. Subwords are
    extracted once per ``distinct`` word and hashed into buckets.
    """

    def __init__(self, texts: pa.Array):
        self._words = TokenizedTexts(texts, lower=True, inside=not_punctuation)
        self.distinct, self._codes = factorize(self._words.hashes)
        representatives = np.zeros(len(self.distinct), np.int64)
        representatives[self._codes] = np.arange(len(self._words))
        self.spellings = SparseRows(*_hash_subwords(self._words, representatives))
        self.sizes = row_sums(
            np.diff(self.spellings.bounds)[self._codes], self._words.bounds
        )

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean bucket value over each text's subwords, or 0 if it has none."""
        word_sums = self.spellings.times(bucket_values).astype(np.float64)
        return row_sums(word_sums[self._codes], self._words.bounds) / np.maximum(
            self.sizes, 1
        )

    def word_weights(self) -> SparseRows:
        """Return a text-by-word matrix of the weight each word's subwords have in the mean."""
        pairs = np.sort(self._words.rows << 32 | self._codes)
        pair_offsets = run_offsets(pairs)
        rows, word_codes = np.divmod(pairs[pair_offsets[:-1]], 1 << 32)
        row_offsets = np.searchsorted(rows, np.arange(len(self.sizes) + 1))
        weights = _MEAN_SCALE * np.diff(pair_offsets) / self.sizes[rows]
        return SparseRows(word_codes, row_offsets, weights.astype(np.float32))


@dataclass(frozen=True)
class SubwordModel:
    """``embeddings`` of the ``buckets`` seen in training, and a two-class softmax layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def margins(self) -> np.ndarray:
        """Return each embedding's logit margin. Averaging is linear, so this suffices to score."""
        return self.embeddings @ (self.weights[1] - self.weights[0])

    def scorer(self) -> "Scorer":
        margins = np.zeros(1 << BUCKET_BITS, np.float32)
        margins[self.buckets] = self.margins()
        return Scorer(margins, float(self.bias[1] - self.bias[0]))


class Scorer(NamedTuple):
    """An inference-only model with one margin per bucket, so its size is fixed."""

    margins: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text."""
        return positive_class_probability(
            _MEAN_SCALE * SubwordBags(texts).average(self.margins) + self.bias
        )


def positive_class_probability(margins: np.ndarray) -> np.ndarray:
    """Compute the two-class softmax probability (sigmoid) from the logit difference."""
    return np.exp(-np.logaddexp(0, -margins))


def _hash_subwords(
    words: TokenizedTexts, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the selected words' n-grams and each word's offsets into them."""
    lengths = words.ends[word_indices] - words.starts[word_indices] + 1
    word_bytes = words.data[ranges(words.starts[word_indices], lengths)]
    word_bytes[np.cumsum(lengths) - 1] = ord(" ")
    text = f" {word_bytes.tobytes().decode(errors='replace').lower()}{' ' * NGRAM_LENGTHS.stop}"
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    size = len(code_points) - NGRAM_LENGTHS.stop - 1
    hashes = np.empty((size, len(NGRAM_LENGTHS)), np.uint32)
    valid_mask = np.empty(hashes.shape, bool)
    rolling_hash = np.zeros(size, np.uint32)
    within_word = np.ones(size, bool)
    for length in range(1, NGRAM_LENGTHS.stop):
        last_chars = code_points[length - 1 :][:size]
        rolling_hash = ((rolling_hash >> 15) ^ rolling_hash ^ last_chars) * np.uint32(
            0x9E3779B1
        )
        if length in NGRAM_LENGTHS:
            column = NGRAM_LENGTHS.index(length)
            hashes[:, column], valid_mask[:, column] = rolling_hash, within_word
        if length > 1:
            within_word &= last_chars != ord(" ")
    padded_lengths = np.diff(np.flatnonzero(code_points[: size + 1] == ord(" "))) + 1
    counts = sum(np.maximum(padded_lengths - length + 1, 0) for length in NGRAM_LENGTHS)
    return (hashes[valid_mask] >> (32 - BUCKET_BITS)).view(np.int32), counts_to_offsets(
        counts
    )
