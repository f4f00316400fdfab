"""Elias-Fano sequences, and a trie of word ids built on them that is queried in place.

The layout follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets".
Each structure is stored in a single byte array, which may be a memory-mapped file, and all queries
are vectorized.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from stayledger.llm.arrays import (
    counts_to_offsets,
    sliding_uint64_view,
    run_offsets,
    iter_slices,
)


def pack_buffers(buffers: Sequence[bytes]) -> bytes:
    """Concatenate buffers after a header that stores their count and sizes."""
    return b"".join(
        [np.array([len(buffers), *map(len, buffers)], "<i8").tobytes(), *buffers]
    )


def unpack_buffers(image: np.ndarray) -> list[np.ndarray]:
    """Return zero-copy views of the buffers packed by :func:`pack_buffers`."""
    header_size = 8 * (1 + int(image[:8].view("<i8")[0]))
    return [
        image[header_size:][span]
        for span in iter_slices(counts_to_offsets(image[8:header_size].view("<i8")))
    ]


class EliasFano:
    """A non-decreasing sequence stored in about ``2 + log2(largest / length)`` bits per value.

    The low bits of the values are bit-packed. The high bits are unary-coded: value ``i`` sets bit
    ``high + i``. Queries arrive in large batches, so the select index (the position of the n-th
    one or zero) is built on first use rather than stored.
    """

    def __init__(self, image: np.ndarray):
        header, lows, self._highs = unpack_buffers(image)
        self._length, self._width, self._largest = header.view("<i8").tolist()
        self._lows = sliding_uint64_view(lows)

    def __len__(self) -> int:
        return self._length

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        max_value = int(values.max(initial=0))
        low_width = min((max_value // max(len(values), 1) // 2).bit_length(), 56)
        value_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
        lows = np.unpackbits(value_bytes, axis=1, count=low_width, bitorder="little")
        highs = np.zeros((max_value >> low_width) + len(values) + 1, bool)
        highs[(values >> low_width) + np.arange(len(values))] = True
        lows, highs = (
            np.packbits(bits, bitorder="little").tobytes() for bits in (lows, highs)
        )
        header = np.array([len(values), low_width, max_value], "<i8").tobytes()
        return pack_buffers([header, lows + bytes(8), highs])

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones.take(indices) - indices) << self._width | self._low(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and a mask of exact matches."""
        out_of_range = targets > self._largest
        targets = np.minimum(targets, self._largest)
        high = targets >> self._width
        low = targets & ((1 << self._width) - 1)
        # Values that share these high bits lie between two consecutive zeros.
        first = self._zeros.take(high) - high + 1
        end = self._zeros.take(high + 1) - high
        active = np.flatnonzero(first < end)
        start = first[active]
        count = (end - first)[active]
        target_low = low[active]
        while len(active):
            half = count >> 1
            start += (self._low(start + half) < target_low) * (count - half)
            first[active] = start
            pending = np.flatnonzero(half)
            active = active[pending]
            start = start[pending]
            count = half[pending]
            target_low = target_low[pending]
        is_match = (first < end) & (self._low(first) == low)
        return np.where(out_of_range, self._length, first), is_match & ~out_of_range

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return self._lows[bit_offsets >> 3].view(np.int64) >> (bit_offsets & 7) & (
            (1 << self._width) - 1
        )

    @cached_property
    def _ones(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self._highs, bitorder="little").view(bool))

    @cached_property
    def _zeros(self) -> np.ndarray:
        """Positions of the zero bits, preceded by a -1 sentinel that marks the start."""
        return np.append(
            -1, np.flatnonzero(np.unpackbits(~self._highs, bitorder="little"))
        )


class Trie:
    """A trie over distinct rows of word ids, with one level per column.

    Each level has two sequences. ``pointers`` holds the offset of each parent's first child.
    ``labels`` holds the child ids, with each sibling group offset to exceed the previous group.
    The whole level is therefore increasing, and a child is found with one successor search
    relative to its group's base offset.
    """

    def __init__(self, image: np.ndarray):
        sequences = [EliasFano(buffer) for buffer in unpack_buffers(image)]
        self._levels = list(zip(sequences[::2], sequences[1::2]))

    @staticmethod
    def encode(rows: np.ndarray) -> bytes:
        """Serialize a trie from sorted rows. Nodes within a level are numbered in row order."""
        sequences, parent_starts = [], np.array([0, len(rows)])
        for depth in range(rows.shape[1]):
            starts = run_offsets(*rows.T[: depth + 1])
            ids = rows[starts[:-1], depth]
            pointers = np.searchsorted(starts, parent_starts)
            base_offsets = counts_to_offsets(np.append(0, ids + 1)[pointers[1:]])[:-1]
            sequences += [pointers, ids + np.repeat(base_offsets, np.diff(pointers))]
            parent_starts = starts
        return pack_buffers([EliasFano.encode(values) for values in sequences])

    def find(self, rows: np.ndarray) -> list[np.ndarray]:
        """Return each row's prefix node at every level, or -1 if absent. Fastest on sorted rows."""
        path = [np.zeros(len(rows), np.int64)]
        for (pointers, labels), ids in zip(self._levels, rows.T):
            runs = run_offsets(path[-1], ids)
            nodes = np.full(len(runs) - 1, -1)
            valid_runs = np.flatnonzero(path[-1][runs[:-1]] >= 0)
            if len(labels):
                nodes[valid_runs] = _find_children(
                    pointers, labels, path[-1][runs[valid_runs]], ids[runs[valid_runs]]
                )
            path.append(np.repeat(nodes, np.diff(runs)))
        return path[1:]


def _find_children(
    pointers: EliasFano, labels: EliasFano, parents: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    runs = run_offsets(parents)
    parents = parents[runs[:-1]]
    counts = np.diff(runs)
    first = pointers[parents]
    end = pointers[parents + 1]
    base_offsets = np.where(first > 0, labels[np.maximum(first - 1, 0)] + 1, 0)
    indices, is_match = labels.successor(np.repeat(base_offsets, counts) + ids)
    return np.where(is_match & (indices < np.repeat(end, counts)), indices, -1)
