"""Indexable skip lists over the units of many texts, with vectorized construction and search.

Follows Pugh, "A Skip List Cookbook": each link stores its width, so the offset of the n-th unit is
found by summing widths while descending from the top level.
"""

from typing import NamedTuple

import numpy as np

from stayledger.llm.arrays import counts_to_offsets, mix

# On average, one in this many nodes is promoted to the next level.
_LEVEL_FANOUT = 4


class SkipListLevel(NamedTuple):
    """Per-node link widths in ``units`` and code ``points``, and indices into the level ``below``."""

    units: np.ndarray
    points: np.ndarray
    below: np.ndarray


class SkipLists:
    """One skip list per text, built from unit ``widths`` in code points and per-text ``counts``.

    Each list ends in a zero-width sentinel that searches cannot pass, so an empty text also has a
    list. The head node appears in every level.
    """

    def __init__(self, widths: np.ndarray, counts: np.ndarray):
        points = np.insert(widths.astype(np.int64), counts_to_offsets(counts)[1:], 0)
        self.lanes = [
            SkipListLevel(
                np.ones(len(points), np.int64), points, np.arange(len(points))
            )
        ]
        self._heads = counts_to_offsets(counts + 1)[:-1]
        while _LEVEL_FANOUT ** len(self.lanes) < counts.max(initial=0):
            level = self.lanes[-1]
            hashes = mix(
                np.arange(len(level.units), dtype=np.uint64) + (len(self.lanes) << 48)
            )
            is_promoted = hashes % _LEVEL_FANOUT == 0
            is_promoted[self._heads] = True
            below = np.flatnonzero(is_promoted)
            units, points = (
                np.add.reduceat(width, below) for width in (level.units, level.points)
            )
            self.lanes.append(SkipListLevel(units, points, below))
            self._heads = np.searchsorted(below, self._heads)

    def points_before(self, ranks: np.ndarray) -> np.ndarray:
        """Return the number of code points in the first ``ranks[i]`` units of each text ``i``.

        A rank may range from zero to the text's unit count, inclusive.
        """
        nodes = self._heads.copy()
        remaining = ranks.astype(np.int64)
        points = np.zeros(len(ranks), int)
        for level in reversed(self.lanes):
            active = np.arange(len(nodes))
            while len(
                active := active[level.units[nodes[active]] <= remaining[active]]
            ):
                remaining[active] -= level.units[nodes[active]]
                points[active] += level.points[nodes[active]]
                nodes[active] += 1
            nodes = level.below[nodes]
        return points
