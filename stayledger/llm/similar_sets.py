"""Cluster similar shingle sets using an inverted index, without materializing all pairs.

Documents and paragraphs differ only in their :class:`SimilarityScheme`. The steps are:

1. Deduplicate identical sets into one *node*, so exact duplicates add no further cost.
2. Index nodes by key and drop those that share too few keys. Prefix filtering keeps the rest only
   in their shortest posting lists, enough to guarantee that any two similar nodes share one. This
   stops boilerplate phrases from making unrelated texts candidates.
3. Compare each node with one *leader*, the most central node in any of its posting lists. This
   resolves a group of near-duplicates of any size with one comparison per member.
4. Screen nodes that share a posting list or a leader, and are not yet known to be connected, by
   comparing their sketches in tiles of bounded size. Verify the candidates on their full sets, one
   pair of blocks at a time. Each task emits only a spanning forest of the matches.

Posting lists are never truncated. A large group of sets that all fall *just below* the threshold
therefore takes quadratic time, spent in matrix products distributed across many tasks.
"""

from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from stayledger.llm.arrays import from_list_array, run_offsets, spanning_forest_edges
from stayledger.llm.scratch import Scratch, checkpoint_result
from stayledger.llm.shingles import JaccardThreshold, ShingleSets
from stayledger.llm.tasks import Columns, map_groups, map_texts, numpy_columns
from stayledger.llm.words import TokenizedTexts
from stayledger.plans.graphs import connected_components
from stayledger.plans.joins import lookup

# Columns that identify a text in the output of :func:`add_text_version`.
TEXT_KEY = ["doc_id", "version"]


class SimilarityScheme(Protocol):
    """Defines which spans of a text are compared and which keys index their shingle sets."""

    width: int
    similarity: JaccardThreshold

    def spans(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text row, start word index and exclusive end word index of each span."""

    def keys(self, sets: ShingleSets) -> pa.ListArray:
        """Return a bounded number of distinct 64-bit keys for each set."""

    def least_shared(self, n_shingles: Column) -> Column:
        """Return the minimum number of keys a set of this size shares with any similar set."""


@dataclass(frozen=True)
class TaskSizes:
    """Approximate size limits for one side of a comparison. These do not affect results."""

    sets: int = 1024
    shingles: int = 1 << 19


def add_text_version(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, plus a ``version`` hash to distinguish texts sharing an id."""
    return docs.select(
        col("doc_id").cast("long"), F.hash("text").alias("version"), "text"
    )


def cluster_similar_spans(
    docs: DataFrame, scheme: SimilarityScheme, sizes: TaskSizes = TaskSizes()
) -> DataFrame:
    """Return one row per text span, with the minimum ``doc_id`` of its connected component.

    The columns are ``doc_id``, ``version``, ``first_word``, ``end_word``, ``n_shingles`` and
    ``component_id``. Empty sets and rows with a null id never match.
    """
    docs = add_text_version(docs)
    with Scratch(docs.sparkSession) as scratch:
        spans = scratch.store(_compute_span_features(docs, scheme))
        eligible_spans = spans.where(col("digest").isNotNull())
        nodes = scratch.store(_select_candidate_nodes(eligible_spans, scheme))
        sets = scratch.store(_compute_shingle_sets(docs, nodes, scheme))
        members = scratch.store(_compare_with_leaders(nodes, sets, scheme.similarity))
        leader_edges = members.where("label != node").select(
            "node", col("label").alias("other")
        )
        candidates = _find_candidate_blocks(members, scheme.similarity, sizes)
        groups = connected_components(
            leader_edges.unionByName(
                _verify_candidates(candidates, sets, scheme.similarity)
            )
        )

        grouped_nodes = groups.join(nodes, "node").select("group", "digest", "doc_id")
        min_doc_ids = grouped_nodes.groupBy("group").agg(
            F.min("doc_id").alias("doc_id")
        )
        components = (
            lookup(grouped_nodes.drop("doc_id"), min_doc_ids, "group")
            .drop("group")
            .unionByName(eligible_spans.select("digest", "doc_id"))
            .groupBy("digest")
            .agg(F.min("doc_id").alias("component_id"))
        )
        return checkpoint_result(
            lookup(spans.drop("node", "keys"), components, "digest")
            .withColumn("component_id", coalesce("component_id", "doc_id"))
            .drop("digest")
        )


def _compute_span_features(docs: DataFrame, scheme: SimilarityScheme) -> DataFrame:
    def extract_features(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"], lower=True)
        rows, starts, ends = scheme.spans(words)
        sets = ShingleSets.of(words, starts, ends, scheme.width)
        return {
            "doc_id": batch["doc_id"].take(rows),
            "version": batch["version"].take(rows),
            "first_word": starts - words.bounds[rows],
            "end_word": ends - words.bounds[rows],
            "n_shingles": sets.sizes,
            "digest": sets.digests(),
            "keys": scheme.keys(sets),
        }

    schema = (
        "doc_id long, version int, first_word int, end_word int, n_shingles long, digest binary, "
        "keys array<long>"
    )
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    return map_texts(docs, extract_features, schema).withColumns(
        {
            "node": monotonically_increasing_id(),
            "digest": when(is_eligible, col("digest")),
        }
    )


def _select_candidate_nodes(spans: DataFrame, scheme: SimilarityScheme) -> DataFrame:
    """Return candidate nodes with their first text key, shortest posting ``lists`` and ``overlap``."""
    distinct_sets = spans.groupBy("digest", "keys").agg(F.min("node").alias("node"))
    postings = distinct_sets.select("node", explode("keys").alias("key"))
    # Count nodes rather than rows so that both uses of the postings share one shuffle.
    list_lengths = (
        postings.groupBy("key").agg(count("node").alias("length")).where("length > 1")
    )
    shared_keys = (
        lookup(postings, list_lengths, "key", "inner")
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("length", "key"))).alias("shared"),
            F.sum("length").alias("overlap"),
        )
    )
    # Prefix filter: two nodes with n common keys share one outside each node's n - 1 longest lists.
    prefix_length = (
        size("shared") - scheme.least_shared(col("n_shingles")).cast("int") + 1
    )
    prefix_keys = F.slice("shared.key", 1, prefix_length).alias("lists")
    first_occurrences = spans.groupBy("digest", "n_shingles").agg(
        F.min("node").alias("node"), F.min(struct(*TEXT_KEY)).alias("first")
    )
    return (
        shared_keys.join(first_occurrences, "node")
        .where(prefix_length > 0)
        .select("node", "first.*", "digest", "overlap", prefix_keys)
    )


def _compute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, scheme: SimilarityScheme
) -> DataFrame:
    """Recompute each node's ``shingles`` from its text, to avoid storing them for every span."""

    def extract_shingles(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"], lower=True)
        sets = ShingleSets.of(words, *scheme.spans(words)[1:], scheme.width)
        index_by_digest = {digest: i for i, digest in enumerate(sets.digests())}
        node_ids, digests = batch["wanted"].flatten().flatten()
        indices = np.array(
            [index_by_digest[digest] for digest in digests.to_pylist()], np.int64
        )
        return {"node": node_ids, "shingles": sets.to_arrow().take(indices)}

    nodes_by_text = nodes.groupBy(TEXT_KEY).agg(
        collect_list(struct("node", "digest")).alias("wanted")
    )
    texts = docs.join(nodes_by_text, TEXT_KEY).dropDuplicates(TEXT_KEY)
    return map_texts(texts, extract_shingles, "node long, shingles array<long>")


def _compare_with_leaders(
    nodes: DataFrame, sets: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Assign each node a ``leader`` and a ``label``: the leader if they match, else its own id."""
    postings = nodes.select("node", "overlap", explode("lists").alias("list"))
    central_nodes = postings.groupBy("list").agg(
        F.max(struct("overlap", "node")).alias("central")
    )
    node_leaders = (
        lookup(postings, central_nodes, "list", "inner")
        .groupBy("node")
        .agg(
            F.max("central")["node"].alias("leader"),
            collect_list("list").alias("lists"),
        )
    )
    pairs = lookup(
        node_leaders.join(sets, "node"),
        sets.toDF("leader", "leading"),
        "leader",
        "inner",
    )
    is_match = similarity.links(col("shingles"), col("leading"))
    return pairs.select(
        "node",
        "leader",
        "lists",
        when(is_match, col("leader")).otherwise(col("node")).alias("label"),
        size("shingles").cast("long").alias("n_shingles"),
        F.slice("shingles", 1, similarity.sketch_size).alias("sketch"),
    )


def _find_candidate_blocks(
    members: DataFrame, similarity: JaccardThreshold, sizes: TaskSizes
) -> DataFrame:
    """Pair each ``node`` and its ``block`` with every ``other`` block holding a candidate match."""
    entries = _get_entries_to_compare(members, sizes).join(
        _assign_blocks(members, sizes), "node"
    )
    tiles = _add_pair_key(
        entries.withColumn("other", explode("others")).drop("others"), "part"
    )
    screen_tile = partial(_find_tile_candidates, similarity=similarity)
    return map_groups(
        tiles, ["list", "low", "high"], screen_tile, "node long, block long, other long"
    )


def _get_entries_to_compare(members: DataFrame, sizes: TaskSizes) -> DataFrame:
    """Return the entries of posting lists that have more than one ``side``.

    Each entry gets a partition (``part``) and the partitions to compare it with (``others``).
    Nodes on the same side of a list need no comparison within that list. A leader's followers form
    their own list, with one side per label; in every other list they count as a single side. The
    largest side of a list is compared only with the remaining sides, so a few outliers among a
    million duplicates take linear time.
    """

    def make_entry(list_key: Column, side_col: str) -> Column:
        return struct(list_key.alias("list"), col(side_col).alias("side"))

    key_entries = transform("lists", lambda key: make_entry(key, "leader"))
    follower_entry = make_entry(xxhash64("leader"), "label")
    entries = members.select("node", inline(array_append(key_entries, follower_entry)))
    list_stats = (
        entries.groupBy("list", "side")
        .agg(count("*").alias("n"))
        .groupBy("list")
        .agg(F.max(struct("n", "side")).alias("major"), F.sum("n").alias("total"))
        .where("total > major.n")
    )
    total = col("total")
    major_count = col("major.n")
    is_minor = col("side") != col("major.side")
    minor_parts = ceil((total - major_count) / sizes.sets)
    major_parts = when(total > sizes.sets, ceil(major_count / sizes.sets)).otherwise(0)
    in_major_part = ~is_minor & (major_parts > 0)
    entry_hash = xxhash64("node", "list")
    part = when(in_major_part, minor_parts + pmod(entry_hash, major_parts)).otherwise(
        pmod(entry_hash, minor_parts)
    )
    n_parts_to_compare = minor_parts + when(in_major_part, 0).otherwise(major_parts)
    return lookup(entries, list_stats, "list", "inner").select(
        "node",
        "list",
        "side",
        is_minor.alias("minor"),
        part.alias("part"),
        sequence(lit(0), n_parts_to_compare - 1).alias("others"),
    )


def _assign_blocks(members: DataFrame, sizes: TaskSizes) -> DataFrame:
    """Hash-partition each leader's followers into blocks whose full sets fit in one task.

    Followers that match the leader are partitioned separately from those that do not.
    """
    grouped_members = members.withColumn(
        "crowd", xxhash64("leader", col("label") == col("leader"))
    )
    blocks_needed = greatest(
        count("*") / sizes.sets, F.sum("n_shingles") / sizes.shingles
    )
    block_counts = grouped_members.groupBy("crowd").agg(
        ceil(blocks_needed).alias("blocks")
    )
    block = xxhash64("crowd", pmod(xxhash64("node"), col("blocks"))).alias("block")
    return lookup(grouped_members, block_counts, "crowd", "inner").select(
        "node", "n_shingles", "sketch", block
    )


def _add_pair_key(df: DataFrame, id_col: str) -> DataFrame:
    """Add an order-independent (``low``, ``high``) key for ``id_col`` and ``other``; drop ``other``."""
    key_columns = {"low": least(id_col, "other"), "high": greatest(id_col, "other")}
    return df.withColumns(key_columns).drop("other")


def _find_tile_candidates(
    tile: pa.RecordBatch, similarity: JaccardThreshold
) -> Columns:
    node, block, side, set_sizes = numpy_columns(
        tile, "node", "block", "side", "n_shingles"
    )
    part, low, high, is_minor = numpy_columns(tile, "part", "low", "high", "minor")
    block_order = np.argsort(block)
    left = block_order[((part == low) & is_minor)[block_order]]
    right = block_order[(part == high)[block_order]]
    sources, targets = [left[:0]], [left[:0]]
    if len(left) and len(right):
        is_candidate = similarity.screen(
            ShingleSets(*from_list_array(tile["sketch"])), set_sizes, left, right
        )
        is_candidate &= side[left, None] != side[right]
        for matrix, source_indices, target_indices in (
            (is_candidate, left, right),
            (is_candidate.T, right, left),
        ):
            block_starts = run_offsets(block[target_indices])[:-1]
            rows, runs = np.nonzero(
                np.logical_or.reduceat(matrix, block_starts, axis=1)
            )
            sources.append(source_indices[rows])
            targets.append(target_indices[block_starts[runs]])
    sources = np.concatenate(sources)
    targets = np.concatenate(targets)
    return {"node": node[sources], "block": block[sources], "other": block[targets]}


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    def verify_block_pair(batch: pa.RecordBatch) -> Columns:
        node, block, low, high = numpy_columns(batch, "node", "block", "low", "high")
        left = np.flatnonzero(block == low)
        right = np.flatnonzero(block == high)
        is_match = similarity.verify(
            ShingleSets(*from_list_array(batch["shingles"])), left, right
        )
        return dict(
            zip(
                ("node", "other"),
                spanning_forest_edges(is_match, node[left], node[right]),
            )
        )

    block_pairs = _add_pair_key(candidates.distinct().join(sets, "node"), "block")
    return map_groups(
        block_pairs, ["low", "high"], verify_block_pair, "node long, other long"
    )
