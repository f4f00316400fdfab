"""Connected components and root finding in a logarithmic number of iterations."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from stayledger.plans.joins import lookup_with_match_flag, lookup
from stayledger.plans.lineage import checkpointed
from stayledger.plans.merges import union_all

# Maximum number of edges that one task holds in memory at a time.
LINKS_PER_CHUNK = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with its component's minimum node (``group``) and ``size``.

    ``edges`` has the columns ``(node, other)``. Each iteration partitions the edges by node,
    contracts each task's local components to one representative each, and continues with the edges
    between representatives. Representatives are chosen by a hash that is reseeded every iteration,
    so long chains shrink by a constant factor
    (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions").
    Any partitioning is valid, so the edges of a high-degree node need not fit in one task.
    """
    contractions, remaining_edges = [], None
    while remaining_edges != 0:
        if remaining_edges is not None and 2 * remaining_edges <= LINKS_PER_CHUNK:
            # The remaining edges fit in one chunk, so one final contraction resolves them.
            contractions.append(
                _contract_edges(edges, len(contractions), in_one_chunk=True)
            )
            break
        local_heads = _contract_edges(edges, seed=len(contractions))
        representatives = local_heads.groupBy("node").agg(
            min_by("head", "head_rank").alias("head")
        )
        contractions.append(representatives)
        edges = checkpointed(
            lookup(
                local_heads.select("node", col("head").alias("other")),
                representatives,
                "node",
            )
            .where(col("head") != col("other"))
            .select(col("head").alias("node"), "other")
            .distinct()
        )
        remaining_edges = edges.count()

    heads = contractions.pop()
    for level in reversed(contractions):
        parent_heads = heads.select(col("node").alias("head"), col("head").alias("top"))
        heads = lookup(level, parent_heads, "head").select(
            "node", coalesce("top", "head").alias("head")
        )
    if contractions:
        heads = checkpointed(heads)
    components = heads.groupBy("head").agg(
        F.min("node").alias("group"), count("*").alias("size")
    )
    return lookup(heads, components, "head").drop("head")


def find_roots(pointers: DataFrame) -> DataFrame:
    """Follow ``(node, parent)`` pointers to find each node's root (``end``) and depth (``steps``).

    The root is the first node whose parent is null or not a known node. If the path enters a cycle
    instead, ``looped`` is true, ``end`` is the minimum node in the cycle and ``steps`` is null.

    Uses pointer jumping: each iteration doubles every unfinished path by appending the path of the
    node it has reached. Two consecutive segments with the same minimum node indicate a cycle, and
    that node is the cycle's minimum.
    """
    parents = pointers.select(col("node").alias("parent"))
    has_parent = col("has_parent")
    paths = checkpointed(
        lookup_with_match_flag(pointers, parents, "parent", "has_parent").select(
            "node",
            when(has_parent, col("parent")).otherwise(col("node")).alias("end"),
            has_parent.cast("long").alias("steps"),
            col("node").alias("least"),
            (~has_parent).alias("done"),
        )
    )
    finished = []
    while not paths.where(~col("done")).isEmpty():
        extended_paths = _pointer_jump(
            paths.where(~col("done")), union_all(paths, *finished)
        )
        finished.append(paths.where("done"))
        paths = checkpointed(extended_paths)
    return union_all(paths, *finished).select(
        "node", "end", "steps", col("steps").isNull().alias("looped")
    )


def _pointer_jump(unfinished: DataFrame, paths: DataFrame) -> DataFrame:
    next_segment = col("onward")
    segments = paths.select(
        col("node").alias("end"),
        struct("end", "steps", "least", "done").alias("onward"),
    )
    is_cycle = ~next_segment["done"] & (next_segment["least"] == col("least"))
    return lookup(unfinished, segments, "end").select(
        "node",
        when(is_cycle, col("least")).otherwise(next_segment["end"]).alias("end"),
        when(~is_cycle, col("steps") + next_segment["steps"]).alias("steps"),
        least("least", next_segment["least"]).alias("least"),
        (is_cycle | next_segment["done"]).alias("done"),
    )


def _contract_edges(
    edges: DataFrame, seed: int, in_one_chunk: bool = False
) -> DataFrame:
    """Return each node's local representative (``head``), once per edge chunk that contains it."""
    chunk_size = LINKS_PER_CHUNK

    def find_local_heads(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        node, other, node_rank, other_rank = (
            c.to_numpy() for c in pa.Table.from_batches(batches)
        )
        endpoints = np.concatenate([node, other])
        nodes, first_indices, codes = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        ranks = np.concatenate([node_rank, other_rank])[first_indices]
        rank_order = np.argsort(ranks, kind="stable")
        nodes = nodes[rank_order]
        ranks = ranks[rank_order]
        left, right = np.split(np.argsort(rank_order)[codes], 2)
        head = np.arange(len(nodes))
        while len(left):
            np.minimum.at(head, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(head, next_head := head[head]):
                head = next_head
            is_unmerged = head[left] != head[right]
            left = head[left[is_unmerged]]
            right = head[right[is_unmerged]]
        return pa.record_batch(
            {"node": nodes, "head": nodes[head], "head_rank": ranks[head]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, row_count = [], 0
        for batch in batches:
            chunk.append(batch)
            row_count += batch.num_rows
            if row_count >= chunk_size:
                yield find_local_heads(chunk)
                chunk, row_count = [], 0
        if chunk:
            yield find_local_heads(chunk)

    both_directions = array(
        struct("node", "other"),
        struct(col("other").alias("node"), col("node").alias("other")),
    )
    symmetric_edges = edges.select(inline(both_directions))
    partitioned = (
        symmetric_edges.coalesce(1)
        if in_one_chunk
        else symmetric_edges.hint("rebalance", "node")
    )
    ranked = partitioned.withColumns(
        {
            f"{endpoint}_rank": xxhash64(endpoint, lit(seed))
            for endpoint in ("node", "other")
        }
    )
    return checkpointed(
        ranked.mapInArrow(contract_partition, "node long, head long, head_rank long")
    )
