"""Plan sequence packing (bin packing) from a histogram of item lengths.

Plan size and planning time depend on the capacity, not on the number of items: once a combination
of lengths is found, it is repeated as many times as the remaining items allow.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout of (length, item count) ``runs`` and the number of ``sequences`` that use it."""

    runs: tuple[tuple[int, int], ...]
    sequences: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that use exactly ``counts[length]`` items of each length.

    In descending order of length, each item is matched with up to three others that exactly fill
    the remaining capacity. Leftover items are packed with best-fit decreasing. Exact fills can
    consume short items that would otherwise have fit into unused space, so the plain best-fit
    decreasing plan is returned instead if it needs fewer sequences.
    """
    if any(not 1 <= length <= capacity for length in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    available = SumIndex(counts, capacity)
    exact_fits = Counter()
    leftovers = {}
    for length in sorted(counts, reverse=True):
        while remaining := available.count(length):
            available.change(length, -1)
            complement = available.complement(capacity - length)
            available.change(length, 1)
            if complement is None:
                leftovers[length] = remaining
                available.change(length, -remaining)
                continue
            runs = Counter([length, *complement])
            num_sequences = min(
                available.count(item_length) // n for item_length, n in runs.items()
            )
            for item_length, n in runs.items():
                available.change(item_length, -n * num_sequences)
            exact_fits[tuple(sorted(runs.items(), reverse=True))] += num_sequences
    plan = [
        PackingPattern(*pattern) for pattern in exact_fits.items()
    ] + best_fit_decreasing(leftovers, capacity)
    return min(
        plan,
        best_fit_decreasing(counts, capacity),
        key=lambda patterns: sum(p.sequences for p in patterns),
    )


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack items, longest first, into the fullest sequence with room, batching identical ones."""
    groups = [(capacity, (), sum(counts.values()))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, runs, num_sequences = groups.pop(bisect_left(groups, (length,)))
            per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    (*runs, (length, per_sequence)),
                    num_filled,
                ),
            )
            if num_filled < num_sequences:
                insort(groups, (free_space, runs, num_sequences - num_filled))
            remaining -= per_sequence * num_filled
    return [
        PackingPattern(runs, num_sequences) for _, runs, num_sequences in groups if runs
    ]


class SumIndex:
    """Tracks the available items and the sums reachable with two or three of their lengths.

    The pair and triple tables are indexed by sum and store the number of ways to reach it. They are
    updated whenever a length is exhausted or becomes available again.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self._counts, self._pairs, self._triples = np.zeros((3, capacity + 1), np.int64)
        for length, count in counts.items():
            self.change(length, count)

    def count(self, length: int) -> int:
        return int(self._counts[length])

    def change(self, length: int, delta: int) -> None:
        singles = (self._counts > 0).astype(np.int64)
        pairs = self._pairs.copy()
        self._counts[length] += delta
        if sign := int(self._counts[length] > 0) - singles[length]:
            # The tables are the square and the cube of a polynomial that gains or loses a term.
            one = np.ones(1, np.int64)
            for table, terms in (
                (self._pairs, [2 * sign * singles, one]),
                (self._triples, [3 * sign * pairs, 3 * singles, sign * one]),
            ):
                for power, term in enumerate(terms, start=1):
                    shifted = table[power * length :][: len(term)]
                    shifted += term[: len(shifted)]

    def complement(self, gap: int) -> list[int] | None:
        """Return the fewest available item lengths (at most three) that sum to ``gap``, or None."""
        if gap == 0:
            return []
        if self._counts[gap]:
            return [gap]
        if self._pairs[gap] and (pair := _find_most_balanced_pair(self._counts, gap)):
            return pair
        if self._triples[gap]:
            candidates = np.flatnonzero(
                (self._counts[: gap + 1] > 0) & (self._pairs[gap::-1] > 0)
            )
            for first in sorted(
                candidates.tolist(), key=lambda length: abs(3 * length - gap)
            ):
                remaining_counts = self._counts.copy()
                remaining_counts[first] -= 1
                if pair := _find_most_balanced_pair(remaining_counts, gap - first):
                    return [first, *pair]
        return None


def _find_most_balanced_pair(counts: np.ndarray, total: int) -> list[int] | None:
    """Return the most balanced pair summing to ``total``, to conserve easily packed short items."""
    shorter_lengths = np.arange(1, total // 2 + 1)
    candidates = shorter_lengths[
        (counts[shorter_lengths] > (2 * shorter_lengths == total))
        & (counts[total - shorter_lengths] > 0)
    ]
    return (
        [int(candidates[-1]), total - int(candidates[-1])] if len(candidates) else None
    )
