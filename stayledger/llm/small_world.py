"""A hierarchical navigable small-world (HNSW) graph over the unit vectors of one shard.

Follows Malkov and Yashunin, "Efficient and Robust Approximate Nearest Neighbor Search Using
Hierarchical Navigable Small World Graphs", with two changes. First, inserts and queries are batched
so that each step is a single numpy operation. Second, a near-duplicate of a node is assigned to
that node's cluster (its *ball*) instead of being added to the graph. Otherwise, a large group of
near-duplicates would fill each other's neighbor lists and disconnect from the rest of the graph.
"""

import numpy as np

from stayledger.llm.arrays import batch_slices, ranges, run_offsets, iter_slices

# Number of vectors per insert or query batch.
BATCH_SIZE = 256


class SmallWorldGraph:
    """An HNSW index. ``ball[i]`` is the node representing vector ``i``; a node represents itself."""

    def __init__(
        self, vectors: np.ndarray, ball_cosine: float, degree: int = 16, beam: int = 32
    ):
        n_vectors = len(vectors)
        self._vectors = vectors.astype(np.float32)
        self._degree = degree
        self.ball = np.arange(n_vectors)
        # The vectors arrive in random order, so prefixes of the input can serve as the upper layers.
        layer_sizes = [n_vectors]
        while layer_sizes[-1] > degree:
            layer_sizes.append(-(-layer_sizes[-1] // degree))
        self._links = [
            np.full((size, 2 * degree), -1, np.int32) for size in layer_sizes
        ]
        link_cosines = [
            np.full(links.shape, -np.inf, np.float32) for links in self._links
        ]
        batch_bounds = np.union1d(
            layer_sizes, [1, *range(BATCH_SIZE, n_vectors, BATCH_SIZE)]
        )
        for batch in iter_slices(batch_bounds):
            level = sum(batch.start < size for size in layer_sizes) - 1
            self._insert(
                np.arange(batch.start, batch.stop),
                level,
                beam,
                ball_cosine,
                link_cosines,
            )
        # Link all nodes in a ring so that every node is reachable with a wide enough beam.
        self.nodes = np.flatnonzero(self.ball == np.arange(n_vectors))
        ring = np.full(n_vectors, -1, np.int32)
        ring[self.nodes] = np.roll(self.nodes, 1)
        ring[(self._links[0] == ring[:, None]).any(1)] = -1
        self._links[0] = np.column_stack([self._links[0], ring])

    def within(
        self, queries: np.ndarray, min_cosines: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, node) index pairs whose cosine similarity meets the query's minimum.

        Beam search finds the initial matches, and breadth-first search from those finds the rest.
        """
        queries = queries.astype(np.float32)
        nodes, cosines = self._descend(queries, 0, beam)[0]
        rows, columns = np.nonzero(cosines >= min_cosines[:, None])
        pairs = [(rows, nodes[rows, columns])]
        visited = self._nothing_seen(len(queries))
        visited[pairs[0]] = True
        while len(pairs[-1][0]):
            rows, nodes = pairs[-1]
            is_neighbor = np.zeros_like(visited)
            is_neighbor[rows[:, None], self._links[0][nodes]] = True
            rows, nodes = np.nonzero(is_neighbor > visited)
            visited[rows, nodes] = True
            is_match = self._cosines(queries, rows, nodes) >= min_cosines[rows]
            pairs.append((rows[is_match], nodes[is_match]))
        rows, nodes = map(np.concatenate, zip(*pairs))
        return rows, nodes

    def _descend(self, queries: np.ndarray, level: int, beam: int) -> list[tuple]:
        """Return the nearest nodes and their cosines for each layer, bottom layer first.

        Layers up to and including ``level`` return ``beam`` nodes per query; higher ones return one.
        """
        layer_results = [(np.zeros((len(queries), 1), np.int32), None)]
        for layer in reversed(range(len(self._links))):
            width = beam if layer <= level else 1
            layer_results.append(
                self._search(queries, layer_results[-1][0], self._links[layer], width)
            )
        return layer_results[:0:-1]

    def _search(
        self, queries: np.ndarray, candidates: np.ndarray, links: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search on one layer, starting from ``candidates``.

        Expands each query's best unexpanded node until its top ``beam`` nodes have all been
        expanded. A node index of -1 marks an empty slot.
        """
        visited = self._nothing_seen(len(queries), len(links))
        active = np.arange(len(queries))
        nodes = np.full((len(queries), beam), -1, np.int32)
        cosines, pending_cosines = np.full((2, *nodes.shape), -np.inf, np.float32)
        while len(active):
            rows, columns = np.nonzero(~visited[active[:, None], candidates])
            visited[active[rows], candidates[rows, columns]] = True
            new_cosines = np.full(candidates.shape, -np.inf, np.float32)
            new_cosines[rows, columns] = self._cosines(
                queries, active[rows], candidates[rows, columns]
            )
            merged = np.hstack([cosines[active], new_cosines])
            top_k = np.argpartition(-merged, beam - 1, axis=1)[:, :beam]
            top_k += merged.shape[1] * np.arange(len(active))[:, None]
            cosines[active] = merged.take(top_k)
            nodes[active] = np.hstack([nodes[active], candidates]).take(top_k)
            pending_cosines[active] = np.hstack(
                [pending_cosines[active], new_cosines]
            ).take(top_k)

            next_slot = pending_cosines[active].argmax(1)
            has_pending = pending_cosines[active, next_slot] > -np.inf
            active = active[has_pending]
            next_slot = next_slot[has_pending]
            pending_cosines[active, next_slot] = -np.inf
            candidates = links[nodes[active, next_slot]]
        return np.where(cosines > -np.inf, nodes, -1), cosines

    def _insert(
        self,
        new_ids: np.ndarray,
        level: int,
        beam: int,
        ball_cosine: float,
        link_cosines: list,
    ) -> None:
        vectors = self._vectors[new_ids]
        layer_results = self._descend(vectors, level, beam)
        batch_cosines = vectors @ vectors.T
        np.fill_diagonal(batch_cosines, -np.inf)

        nodes, cosines = layer_results[0]
        is_node = cosines.max(1) < ball_cosine
        self.ball[new_ids[~is_node]] = nodes[~is_node, cosines[~is_node].argmax(1)]
        for i in np.flatnonzero((batch_cosines >= ball_cosine).any(1)):
            if is_node[i]:
                is_duplicate = (
                    is_node & (batch_cosines[i] >= ball_cosine) & (new_ids > new_ids[i])
                )
                self.ball[new_ids[is_duplicate]], is_node[is_duplicate] = (
                    new_ids[i],
                    False,
                )

        new_ids = new_ids[is_node]
        batch_cosines = batch_cosines[is_node][:, is_node]
        for layer, (nodes, cosines) in enumerate(layer_results[: level + 1]):
            nodes = np.hstack(
                [nodes[is_node], np.broadcast_to(new_ids, batch_cosines.shape)]
            )
            rows, neighbors, cosines = self._diverse(
                nodes, np.hstack([cosines[is_node], batch_cosines]), beam
            )
            bidirectional_links = (
                np.r_[new_ids[rows], neighbors],
                np.r_[neighbors, new_ids[rows]],
                np.tile(cosines, 2),
            )
            _add_nearest_neighbors(
                self._links[layer], link_cosines[layer], *bidirectional_links
            )

    def _diverse(
        self, nodes: np.ndarray, cosines: np.ndarray, beam: int
    ) -> tuple[np.ndarray, ...]:
        """Select neighbors, nearest first, that are closer to the new node than to each other."""
        order = np.argsort(-cosines, axis=1)[:, :beam]
        nodes, cosines = (
            np.take_along_axis(array, order, 1) for array in (nodes, cosines)
        )
        candidates = self._vectors[nodes]
        pairwise_cosines = candidates @ candidates.transpose(0, 2, 1)
        is_selected = cosines > -np.inf
        for i in range(beam - 1):
            is_dominated = pairwise_cosines[:, i, i + 1 :] > cosines[:, i + 1 :]
            is_selected[:, i + 1 :] &= ~(is_selected[:, i, None] & is_dominated)
        rows, columns = np.nonzero(
            is_selected & (is_selected.cumsum(1) <= self._degree)
        )
        return rows, nodes[rows, columns], cosines[rows, columns]

    def _cosines(
        self, queries: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        cosines = np.empty(len(rows), np.float32)
        for batch in batch_slices(len(rows), 1024):
            pairs = queries.take(rows[batch], axis=0), self._vectors.take(
                nodes[batch], axis=0
            )
            cosines[batch] = np.einsum("ij,ij->i", *pairs)
        return cosines

    def _nothing_seen(self, n_queries: int, n_nodes: int | None = None) -> np.ndarray:
        """Create a query-by-node visited mask, with a sentinel column so -1 counts as visited."""
        visited = np.zeros((n_queries, (n_nodes or len(self._vectors)) + 1), bool)
        visited[:, -1] = True
        return visited


def _add_nearest_neighbors(
    links: np.ndarray,
    link_cosines: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    cosines: np.ndarray,
) -> None:
    """Add links to each source's neighbor list in place, evicting the farthest on overflow."""
    updated_nodes = np.unique(sources)
    max_degree = links.shape[1]
    _, unique_indices = np.unique(sources * len(links) + targets, return_index=True)
    sources = np.r_[sources[unique_indices], np.repeat(updated_nodes, max_degree)]
    targets = np.r_[targets[unique_indices], links[updated_nodes].ravel()]
    cosines = np.r_[cosines[unique_indices], link_cosines[updated_nodes].ravel()]
    order = np.lexsort((-cosines, sources))
    top_k = order[
        ranges(
            run_offsets(sources[order])[:-1], np.full(len(updated_nodes), max_degree)
        )
    ]
    links[updated_nodes] = targets[top_k].reshape(-1, max_degree)
    link_cosines[updated_nodes] = cosines[top_k].reshape(-1, max_degree)
