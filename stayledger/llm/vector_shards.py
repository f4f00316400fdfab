"""A vector shard with a graph index, and approximate similarity search with recall validation."""

import numpy as np

from stayledger.llm.arrays import batch_slices
from stayledger.llm.small_world import BATCH_SIZE, SmallWorldGraph

INITIAL_BEAM_WIDTH = 16

# The graph uses float32, so searches are widened by this much to avoid losing matches to rounding.
_ROUNDING_TOLERANCE = 1e-5


class Shard:
    """Randomly ordered vectors, each with an id, a duplicate count and a ball (graph cluster).

    A ball's angular radius is at most half the threshold angle, so all its members match pairwise.
    """

    def __init__(
        self,
        ids: np.ndarray,
        duplicate_counts: np.ndarray,
        vectors: np.ndarray,
        threshold: float,
    ):
        self.ids, self.copies = ids, duplicate_counts
        self.vectors = _l2_normalize(
            vectors.astype(np.float64) / np.abs(vectors).max(1, keepdims=True)
        )
        self.graph = SmallWorldGraph(self.vectors, np.cos(np.arccos(threshold) / 2))
        self.balls = np.searchsorted(self.graph.nodes, self.graph.ball)
        centre_similarity = np.einsum(
            "ij,ij->i", self.vectors, self.vectors[self.graph.ball]
        )
        self.radii = np.zeros(len(self.graph.nodes))
        np.maximum.at(
            self.radii, self.balls, np.arccos(np.clip(centre_similarity, -1, 1))
        )

    @property
    def centres(self) -> np.ndarray:
        return self.vectors[self.graph.nodes]

    def search(
        self, query_shard: "Shard", threshold: float, recall: float
    ) -> tuple[np.ndarray, int, float]:
        """Find the balls in this shard that may contain a match for each ball of ``query_shard``.

        Returns a candidate bitmap per query ball, the selected beam width and its measured recall.
        """
        max_angles = np.minimum(
            np.arccos(threshold) + query_shard.radii + self.radii.max(), np.pi
        )
        queries = query_shard.centres
        min_similarities = np.cos(max_angles) - _ROUNDING_TOLERANCE
        beam_width = INITIAL_BEAM_WIDTH
        while (
            measured_recall := self._audit(
                queries, min_similarities, threshold, beam_width
            )
        ) < recall:
            if beam_width >= len(self.radii):
                break
            beam_width *= 2
        bitmaps = []
        for batch in batch_slices(len(queries), BATCH_SIZE):
            rows, nodes = self.graph.within(
                queries[batch], min_similarities[batch], beam_width
            )
            is_candidate = np.zeros((batch.stop - batch.start, len(self.radii)), bool)
            is_candidate[rows, self.balls[nodes]] = True
            bitmaps.append(np.packbits(is_candidate, axis=1))
        return np.concatenate(bitmaps), beam_width, measured_recall

    def _audit(
        self,
        queries: np.ndarray,
        min_similarities: np.ndarray,
        threshold: float,
        beam_width: int,
    ) -> float:
        """Measure recall against brute force on sampled queries and on probes; return the lower.

        Most real queries have no match, so they say little about recall. A probe is a node of this
        shard rotated to just within the threshold, which is the hardest match to find.
        """
        rng = np.random.default_rng(beam_width)
        sample = rng.permutation(len(queries))[:BATCH_SIZE]
        targets = self.vectors[rng.choice(self.graph.nodes, BATCH_SIZE)]
        orthogonal = rng.normal(size=targets.shape)
        orthogonal = _l2_normalize(
            orthogonal - targets * np.einsum("ij,ij->i", orthogonal, targets)[:, None]
        )
        angle = 0.999 * np.arccos(threshold)
        probes = _l2_normalize(np.cos(angle) * targets + np.sin(angle) * orthogonal)
        trials = (queries[sample], min_similarities[sample]), (
            probes,
            np.full(BATCH_SIZE, min_similarities.max()),
        )
        recalls = []
        for trial_queries, trial_min_similarities in trials:
            is_match = trial_queries @ self.centres.T >= threshold
            rows, nodes = self.graph.within(
                trial_queries, trial_min_similarities, beam_width
            )
            recalls.append(
                is_match[rows, self.balls[nodes]].sum() / is_match.sum()
                if is_match.any()
                else 1.0
            )
        return min(recalls)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
