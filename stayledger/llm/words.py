"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa

from stayledger.llm.arrays import (
    counts_to_offsets,
    sliding_uint64_view,
    from_binary_array,
    mix,
    row_indices,
    ranges,
)

# An odd multiplier for the rolling hash, and its inverse modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def not_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, tab, LF, VT, FF or CR)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def not_punctuation(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of ASCII alphanumerics and non-ASCII outside U+0080-00BF, U+2000-203F."""
    lowercased = data | 0x20
    mask = (
        (lowercased >= 0x61) & (lowercased <= 0x7A)
        | (data >= 0x30) & (data <= 0x39)
        | (data > 0x7F)
    )
    mask[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = False
    e2_positions = np.flatnonzero(data == 0xE2)
    mask[e2_positions[data[e2_positions + 1] == 0x80, None] + np.arange(3)] = False
    return mask


class TokenizedTexts:
    """The words of a text column, indexed from 0 across all rows. A null text has no words.

    ``data`` holds the UTF-8 texts, each followed by a line feed. ``starts`` and ``ends`` are the
    byte offsets of the words and ``text_starts`` those of the texts. ``bounds`` gives each text's
    range of word indices.
    """

    def __init__(
        self,
        texts: pa.Array,
        lower: bool = False,
        inside: Callable[[np.ndarray], np.ndarray] = not_blank,
    ):
        data, text_offsets = from_binary_array(texts)
        self.text_starts = text_offsets + np.arange(len(text_offsets))
        # Pad with trailing spaces so that any span can be read eight bytes at a time.
        parts = [*np.split(data, text_offsets[1:-1]), b" " * 8]
        self.data = np.frombuffer(b"\n".join(parts), np.uint8)
        if lower:
            is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
            self.data = self.data | (is_upper.view(np.uint8) << 5)
        word_boundaries = np.flatnonzero(np.diff(inside(self.data), prepend=False))
        self.starts = word_boundaries[::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each word's text."""
        return row_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.hash_bytes(self.starts, self.ends)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the line boundaries as byte offsets (including line feeds) and word offsets."""
        byte_offsets = np.append(0, np.flatnonzero(self.data == ord("\n")) + 1)
        return byte_offsets, np.searchsorted(self.starts, byte_offsets)

    def gram_starts(self, ngram_size: int) -> np.ndarray:
        """Return the first word index of every n-gram. N-grams never cross text boundaries."""
        return ranges(self.bounds[:-1], np.maximum(self.counts - ngram_size + 1, 0))

    def hash_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte span of ``data``. Spans must be non-empty."""
        lengths = ends - starts
        chunk_counts = (lengths + 7) >> 3
        chunk_starts = np.repeat(starts, chunk_counts) + (ranges(0, chunk_counts) << 3)
        remaining_bytes = (np.repeat(ends, chunk_counts) - chunk_starts).view(np.uint64)
        chunks = sliding_uint64_view(self.data)[chunk_starts] << (
            (8 - np.minimum(remaining_bytes, 8)) << 3
        )
        chunk_hashes = mix(chunks ^ mix(remaining_bytes))
        return mix(np.add.reduceat(chunk_hashes, counts_to_offsets(chunk_counts)[:-1]))

    def hash_runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a signed 64-bit hash of each word range ``[start, end)``, in O(1) per range."""
        prefix_sums, inverse_powers = self._rolling
        return mix(
            (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        ).view(np.int64)

    def characters_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Count the code points in ``data`` before each byte offset."""
        return byte_offsets - np.searchsorted(self._continuation_bytes, byte_offsets)

    def offsets(self, rows: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within their texts."""
        return self.characters_before(byte_offsets) - self.characters_before(
            self.text_starts[rows]
        )

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(self.data & 0xC0 == 0x80)

    @cached_property
    def _rolling(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.full(len(self), x, np.uint64).cumprod()
            for x in (_HASH_BASE, _HASH_BASE_INVERSE)
        )
        return np.append(np.uint64(0), np.cumsum(self.hashes * powers)), inverse_powers


def sliding_window_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window. Ties go to the first occurrence."""
    indices = np.arange(len(values))
    minima = values
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        indices = np.where(
            minima[step:] < minima[:-step], indices[step:], indices[:-step]
        )
        minima = np.minimum(minima[step:], minima[:-step])
        current_size += step
    return indices
