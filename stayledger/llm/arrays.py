"""NumPy helpers for ragged arrays, stored as flat values plus row ``offsets``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row. The offsets must span all the values."""
    non_empty = offsets[1:] > offsets[:-1]
    sums = np.zeros(len(non_empty), values[:0].sum().dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the consecutive runs in which every key is constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def iter_slices(offsets: np.ndarray) -> Iterator[slice]:
    offset_list = offsets.tolist()
    return map(slice, offset_list, offset_list[1:])


def batch_slices(count: int, batch_size: int) -> Iterator[slice]:
    """Split ``count`` items into slices of at most ``batch_size``."""
    return iter_slices(np.append(np.arange(0, count, max(batch_size, 1)), count))


def mix(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose item ``i`` is the little-endian uint64 in bytes ``i`` to ``i + 7``."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance, and each value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(zero_copy_only=False), encoded.indices.to_numpy()


def argsort_rows(rows: np.ndarray) -> np.ndarray:
    """Argsort rows of non-negative integers lexicographically, using 16-bit digits for speed."""
    digits = [
        (column >> shift).astype(np.uint16)
        for column in rows.T[::-1]
        for shift in range(0, int(column.max(initial=1)).bit_length(), 16)
    ]
    return np.lexsort(digits)


def find(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(queries), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == queries, indices, -1)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_single_list_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    return to_list_array(values, np.array([0, len(values)]))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array holding the raw bytes of each row."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def from_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    counts = list_array.value_lengths().fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(zero_copy_only=False), counts_to_offsets(
        counts
    )


def from_binary_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def connected_component_labels(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node in its component, given edges ``(src[i], dst[i])``."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent


def spanning_forest_edges(
    adjacency: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a boolean adjacency matrix to at most one edge per ID, preserving connectivity."""
    num_rows = len(row_ids)
    num_nodes = len(row_ids) + len(column_ids)
    rows = np.flatnonzero(adjacency.any(1))
    columns = np.flatnonzero(adjacency.any(0))
    # Start with the first edge of each row and column; in a dense matrix these connect most nodes.
    labels = connected_component_labels(
        num_nodes,
        np.concatenate([rows, adjacency.argmax(0)[columns]]),
        np.concatenate([adjacency.argmax(1)[rows], columns]) + num_rows,
    )
    rows, columns = np.nonzero(
        adjacency & (labels[:num_rows, None] != labels[num_rows:])
    )
    labels = connected_component_labels(
        num_nodes, labels[rows], labels[columns + num_rows]
    )[labels]
    ids = np.concatenate([row_ids, column_ids])
    non_root = ids != ids[labels]
    return ids[non_root], ids[labels[non_root]]
