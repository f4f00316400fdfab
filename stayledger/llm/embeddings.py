"""Find near-duplicate embeddings by searching per-shard small-world graphs.

Identical vectors are deduplicated first. Each label's distinct vectors are then hash-partitioned
into shards of bounded size, and every shard's vectors query every graph for that label. Each shard
is written once to shared storage, so only its handle is shuffled to the tasks that compare shard
pairs. Those tasks return only neighbour counts and a spanning forest of the links.
"""

import pickle
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from stayledger.llm.arrays import (
    batch_slices,
    from_list_array,
    connected_component_labels,
    spanning_forest_edges,
)
from stayledger.llm.images import ImageStore
from stayledger.llm.scratch import Scratch, checkpoint_result
from stayledger.llm.small_world import BATCH_SIZE
from stayledger.llm.tasks import Columns, map_groups, numpy_columns
from stayledger.llm.vector_shards import Shard
from stayledger.plans.graphs import connected_components
from stayledger.plans.joins import lookup

# Maximum number of cosine similarities computed per verification block.
_MAX_MATRIX_CELLS = 1 << 21


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.99,
    shard_size: int = 16_384,
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id``, ``kept``, ``beam`` and ``recall`` for every
    input row. Two rows are linked if they have the same ``label`` and the double-precision cosine
    similarity of their ``embedding`` is at least ``threshold``. ``component_id`` is the smallest id
    in the component, and the row with that id is marked ``kept``. There are no false positives.
    The beam width is doubled until recall, measured against brute force, reaches ``recall``. The
    last two columns report the largest beam width and the lowest measured recall across the
    searches involving the row.

    A row has no links if its id or label is null, or if its vector is null, all zeros, or contains
    a null or non-finite value. Vectors of different dimensions are never linked. Duplicate rows
    count as additional copies, and the threshold is inclusive. Other columns are ignored, and empty
    input returns an empty DataFrame. Each task holds two shards of about ``shard_size`` vectors.
    """
    embedding = col("embedding")
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & forall(embedding, lambda value: F.abs(value) < float("inf"))
        & exists(embedding, lambda value: value != 0)
    )
    blocking_key = xxhash64("label", size(embedding))
    content_hash = struct(
        xxhash64(blocking_key, embedding), xxhash64(embedding, blocking_key)
    )
    hashed_df = vectors.select(
        col("vec_id").cast("long"),
        embedding,
        blocking_key.alias("cell"),
        when(is_valid, content_hash).alias("content"),
    )
    with Scratch(vectors.sparkSession) as scratch:
        nodes = scratch.store(
            hashed_df.where(col("content").isNotNull())
            .groupBy("content", "cell", "embedding")
            .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
        )
        images = ImageStore.at(scratch.path("shards"))
        shards = scratch.store(_build_shards(nodes, images, threshold, shard_size))
        matches = scratch.store(_search_shards(shards, images, threshold, recall))
        components = connected_components(
            matches.where("node != other").select("node", "other")
        )
        shard_metrics = matches.groupBy("shard").agg(
            F.max("beam").alias("beam"), F.min("recall").alias("recall")
        )
        node_stats = matches.groupBy("node", "shard").agg(
            (F.sum("n_close") - 1).alias("n_links")
        )
        node_stats = node_stats.join(shard_metrics, "shard")
        node_results = (
            nodes.select("content", "node")
            .join(node_stats, "node")
            .join(components, "node", "left")
        )
        component_id = coalesce("group", "node", "vec_id")
        return checkpoint_result(
            lookup(
                hashed_df.select("vec_id", "content"), node_results, "content"
            ).select(
                "vec_id",
                coalesce("n_links", lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                col("vec_id").eqNullSafe(component_id).alias("kept"),
                "beam",
                "recall",
            )
        )


def _build_shards(
    nodes: DataFrame, images: ImageStore, threshold: float, shard_size: int
) -> DataFrame:
    def build_shard(rows: pa.RecordBatch) -> Columns:
        rows = rows.sort_by("lot")
        vectors = from_list_array(rows["embedding"])[0].reshape(len(rows), -1)
        serialized = pickle.dumps(
            Shard(*numpy_columns(rows, "node", "copies"), vectors, threshold)
        )
        shard_metadata = {key: rows[key][:1] for key in ("cell", "shard", "shards")}
        return {**shard_metadata, "image": [images.put(serialized)]}

    shard_counts = nodes.groupBy("cell").agg(
        ceil(count("*") / shard_size).alias("shards")
    )
    sharded_nodes = lookup(
        nodes.drop("content"), shard_counts, "cell", "inner"
    ).withColumns(
        {"lot": xxhash64("node"), "shard": pmod(xxhash64("node"), col("shards"))}
    )
    schema = "cell long, shard long, shards long, image binary"
    return map_groups(sharded_nodes, ["cell", "shard"], build_shard, schema)


def _search_shards(
    shards: DataFrame, images: ImageStore, threshold: float, recall: float
) -> DataFrame:
    other_shard = explode(sequence(lit(0), col("shards") - 1))
    shard_pairs = shards.withColumn("other", other_shard).withColumns(
        {"low": least("shard", "other"), "high": greatest("shard", "other")}
    )
    schema = "node long, shard long, other long, n_close long, beam int, recall double"
    search_pair = partial(
        _search_shard_pair, images=images, threshold=threshold, recall=recall
    )
    return map_groups(shard_pairs, ["cell", "low", "high"], search_pair, schema)


def _search_shard_pair(
    rows: pa.RecordBatch, images: ImageStore, threshold: float, recall: float
) -> Columns:
    """Search two shards against each other, or one against itself, and verify all candidates.

    ``n_close`` counts the rows that meet the threshold for each node, including its own, and
    ``other`` is a node in the same component. Nodes without matches are omitted so that the output
    does not grow with the number of shards. ``shard`` is the id of the shard's first node, which is
    always emitted to report the beam width and recall.
    """
    shards = [pickle.loads(images.get(handle)) for handle in rows["image"].to_pylist()]
    shard, other = shards[0], shards[-1]
    results = [
        target.search(query, threshold, recall)
        for query, target in zip(shards, shards[::-1])
    ]
    hits, beam_widths, recalls = zip(*results)
    ids = np.concatenate([s.ids for s in shards])
    match_counts = np.zeros_like(ids)
    roots = np.arange(len(ids))
    offset = len(ids) - len(other.ids)
    for left, right, is_candidate in _iter_candidate_blocks(
        shard, other, hits[0], hits[-1]
    ):
        is_match = is_candidate & (
            shard.vectors[left] @ other.vectors[right].T >= threshold
        )
        if shard is other:
            is_match &= left[:, None] != right
        else:
            match_counts[right + offset] += shard.copies[left] @ is_match
        match_counts[left] += is_match @ other.copies[right]
        edges = spanning_forest_edges(is_match, roots[left], roots[right + offset])
        roots = connected_component_labels(len(ids), *edges)[roots]
    match_counts += shard.copies if shard is other else 0
    shard_ids = np.concatenate([np.full(len(s.ids), s.ids[0]) for s in shards])
    output_indices = np.flatnonzero((match_counts > 0) | (ids == shard_ids))
    return {
        "node": ids[output_indices],
        "shard": shard_ids[output_indices],
        "other": ids[roots[output_indices]],
        "n_close": match_counts[output_indices],
        "beam": np.full(len(output_indices), max(beam_widths)),
        "recall": np.full(len(output_indices), min(recalls)),
    }


def _iter_candidate_blocks(
    shard: Shard, other: Shard, forward_hits: np.ndarray, backward_hits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of (left indices, right indices, candidate mask) for two shards.

    A vector pair is a candidate if either search direction matched the balls that contain them.
    """
    for ball_slice in batch_slices(len(forward_hits), BATCH_SIZE):
        hits = np.unpackbits(forward_hits[ball_slice], axis=1, count=len(backward_hits))
        hits |= np.unpackbits(
            backward_hits[:, ball_slice.start // 8 :], axis=1, count=len(hits)
        ).T
        hits = hits.view(bool)
        if shard is other:
            np.fill_diagonal(hits[:, ball_slice], True)
        left = np.flatnonzero(
            np.isin(shard.balls, ball_slice.start + np.flatnonzero(hits.any(1)))
        )
        right = np.flatnonzero(hits.any(0)[other.balls])
        for block in batch_slices(len(left), _MAX_MATRIX_CELLS // max(len(right), 1)):
            yield left[block], right, hits[shard.balls[left[block]] - ball_slice.start][
                :, other.balls[right]
            ]
