"""Word shingle sets, their bottom-k sketches, and block-wise Jaccard similarity comparisons."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, array_union, sort_array
from xxhash import xxh3_128_digest

from stayledger.llm.arrays import (
    to_list_array,
    batch_slices,
    counts_to_offsets,
    factorize,
    row_indices,
    ranges,
    row_sums,
    iter_slices,
)
from stayledger.llm.words import TokenizedTexts

# Maximum number of incidence matrix cells held in memory at once.
MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes, each sorted ascending so its bottom-k sketch is a prefix."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        words: TokenizedTexts,
        span_starts: np.ndarray,
        span_ends: np.ndarray,
        width: int,
    ) -> "ShingleSets":
        """Build one shingle set per word span.

        A span shorter than ``width`` yields a single shingle, or none if it is empty.
        """
        counts = np.maximum(
            span_ends - span_starts - width + 1, span_ends > span_starts
        )
        starts = ranges(span_starts, counts)
        bounds = counts_to_offsets(counts)
        hashes = words.hash_runs(
            starts, np.minimum(starts + width, np.repeat(span_ends, counts))
        )
        for span in iter_slices(bounds):
            hashes[span].sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = hashes[1:] != hashes[:-1]
        is_first[bounds[:-1][counts > 0]] = True
        return cls(hashes[is_first], counts_to_offsets(row_sums(is_first, bounds)))

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def digests(self) -> list[bytes]:
        return [xxh3_128_digest(self.hashes[span]) for span in iter_slices(self.bounds)]

    def sketches(self, size: int) -> "ShingleSets":
        lengths = np.minimum(self.sizes, size)
        return ShingleSets(
            self.hashes[ranges(self.bounds[:-1], lengths)], counts_to_offsets(lengths)
        )

    def to_arrow(self) -> pa.ListArray:
        return to_list_array(self.hashes, self.bounds)

    def intersections(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the matrix of intersection sizes between the ``left`` and ``right`` sets.

        Entries that pair a set with itself are not meaningful.
        """
        _, codes = factorize(self.hashes)
        is_shared_code = np.bincount(codes) > 1
        is_shared = is_shared_code[codes]
        rows = row_indices(self.sizes)[is_shared]
        columns = np.cumsum(is_shared_code)[codes[is_shared]] - 1
        counts = np.zeros((len(left), len(right)), np.int64)
        for chunk in batch_slices(
            int(is_shared_code.sum()), MAX_MATRIX_CELLS // len(self.sizes)
        ):
            in_chunk = (columns >= chunk.start) & (columns < chunk.stop)
            incidence = np.zeros(
                (len(self.sizes), chunk.stop - chunk.start), np.float32
            )
            incidence[rows[in_chunk], columns[in_chunk] - chunk.start] = 1
            counts += (incidence[left] @ incidence[right].T).astype(np.int64)
        return counts


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity, checked exactly on sets or with a margin on their sketches.

    The ``sketch_size`` smallest hashes in the union of two sets are a random sample of that union
    and can be derived from the two sketches. The margin is chosen so that the false negative rate
    is about ``miss`` for a pair at the threshold, and lower for more similar pairs.
    """

    threshold: float
    sketch_size: int = 64
    miss: float = 1e-8

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @cached_property
    def least_matches(self) -> int:
        """Minimum number of hashes in a full union sketch that must belong to both sets."""
        k, p = self.sketch_size, self.threshold
        cdf = accumulate(comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k + 1))
        return max(1, sum(probability <= self.miss for probability in cdf))

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def reached(self, intersection_size, union_size):
        """Check the exact similarity against the threshold. Accepts columns or arrays of counts."""
        return (
            intersection_size * self._ratio.denominator
            >= union_size * self._ratio.numerator
        )

    def plausible(self, match_count, sample_size):
        """Check whether a sketch estimate is high enough. Accepts columns or arrays of counts."""
        return match_count * self.sketch_size >= sample_size * self.least_matches

    def links(self, left: Column, right: Column) -> Column:
        """Return whether two sorted hash arrays pass the sketch check and then the exact check."""
        sketches = [F.slice(hashes, 1, self.sketch_size) for hashes in (left, right)]
        sample = F.slice(sort_array(array_union(*sketches)), 1, self.sketch_size)
        match_count = F.size(array_intersect(sample, array_intersect(*sketches)))
        intersection_size = F.size(array_intersect(left, right)).cast("long")
        meets_threshold = self.reached(
            intersection_size, F.size(left) + F.size(right) - intersection_size
        )
        return self.plausible(match_count, F.size(sample)) & meets_threshold

    def screen(
        self,
        sketches: ShingleSets,
        set_sizes: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the ``left`` x ``right`` pairs that may meet the threshold.

        Two sketches contain every hash in the sets' union up to the smaller of their maximums.
        """
        max_hashes = sketches.hashes[sketches.bounds[1:] - 1]
        cutoffs = np.where(
            set_sizes > sketches.sizes, max_hashes, np.iinfo(np.int64).max
        )
        sketch_arrays = np.split(sketches.hashes, sketches.bounds[1:-1])

        def count_up_to(indices: np.ndarray, limits: np.ndarray) -> np.ndarray:
            return np.array(
                [sketch_arrays[i].searchsorted(limits, "right") for i in indices]
            )

        match_counts = sketches.intersections(left, right)
        sample_sizes = (
            count_up_to(left, cutoffs[right])
            + count_up_to(right, cutoffs[left]).T
            - match_counts
        )
        left_sizes = set_sizes[left, None]
        right_sizes = set_sizes[right]
        return (
            self.plausible(match_counts, sample_sizes)
            & self.reached(left_sizes, right_sizes)
            & self.reached(right_sizes, left_sizes)
        )

    def verify(
        self, sets: ShingleSets, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the ``left`` x ``right`` pairs whose full sets meet the threshold.

        Entries that pair a set with itself are not meaningful.
        """
        intersection_sizes = sets.intersections(left, right)
        return self.reached(
            intersection_sizes,
            sets.sizes[left, None] + sets.sizes[right] - intersection_sizes,
        )
