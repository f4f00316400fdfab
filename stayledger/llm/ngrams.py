"""A single order of an n-gram model, stored as tries sharded by context.

Each shard holds all n-grams for its contexts, so it can apply smoothing and serve lookups
independently. The exception is a *hot* context (``wide`` in field and column names), which is
frequent enough to skew a shard. Its n-grams are distributed across all shards, and its total count
and back-off weight are kept in a small side table.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from stayledger.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    find,
    from_binary_array,
    to_single_list_array,
    ranges,
    argsort_rows,
    row_sums,
    run_offsets,
)
from stayledger.llm.elias_fano import Trie, pack_buffers, unpack_buffers
from stayledger.llm.images import ImageStore
from stayledger.llm.parcels import (
    ShuffleExchange,
    partition_by_hash,
    decode_varints,
    encode_varints,
)
from stayledger.llm.scratch import Scratch
from stayledger.llm.tasks import Columns
from stayledger.llm.vocabulary import ResolvedBlock

# Probabilities are quantized to one byte, in steps of -log10(p). The highest code represents zero.
LOG_QUANTIZATION_STEP = 0.05
_ZERO_CODE = 255

_HASH_MULTIPLIER = 0x2545F4914F6CDD1D

_CONTEXT_COUNTS_TYPE = "array<struct<context long, count long>>"
_TRIE_SCHEMA = f"shard long, image binary, n_grams long, wide {_CONTEXT_COUNTS_TYPE}, followed {_CONTEXT_COUNTS_TYPE}"


@dataclass(frozen=True)
class NgramOrder:
    """Smoothing and sharding parameters for order ``n`` over a corpus of ``n_tokens`` tokens.

    ``wide`` holds the sorted hashes of the hot contexts. ``totals`` and ``followers`` hold the
    total and distinct counts of the tokens that follow each one.
    """

    n: int
    n_tokens: int
    discount: float
    shards: int
    wide: list[int]
    totals: list[int]
    followers: list[int]

    @property
    def log_step(self) -> float:
        """The quantization step, increased if needed to cover the smallest possible probability."""
        min_probability = min(self.discount, 1 - self.discount) / max(self.n_tokens, 1)
        return max(LOG_QUANTIZATION_STEP, -log10(min_probability) / (_ZERO_CODE - 1))

    def encode(self, probabilities: np.ndarray) -> np.ndarray:
        return np.rint(np.log10(probabilities) / -self.log_step).astype(np.uint8)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return np.append(10 ** (-self.log_step * np.arange(_ZERO_CODE)), 0).take(codes)

    def find_wide(self, contexts: np.ndarray) -> np.ndarray:
        """Return each context's index in ``wide``, or -1. Prefilters on the top hash bits."""
        hot_hashes = np.array(self.wide, np.int64)
        prefix_filter = np.zeros(1 << 20, bool)
        prefix_filter[hot_hashes >> 44] = True
        candidates = np.flatnonzero(prefix_filter.take(contexts >> 44))
        indices = np.full(len(contexts), -1, np.int32)
        indices[candidates] = find(hot_hashes, contexts[candidates])
        return indices


def context_hashes(
    columns: Iterable[np.ndarray], hashes: np.ndarray | int = 0
) -> np.ndarray:
    """Compute a 64-bit hash per row of the id columns, optionally extending existing ``hashes``."""
    for ids in columns:
        hashes = ((hashes >> 32) + hashes + ids) * _HASH_MULTIPLIER
    return hashes


def build_tries(
    blocks: DataFrame,
    order: NgramOrder,
    frequent: int,
    images: ImageStore,
    exchange: ShuffleExchange,
) -> DataFrame:
    """Build one trie per ``shard``, returning a handle to the serialized trie in ``image``.

    ``wide`` lists the shard's n-grams that occur more than ``frequent`` times, which become the hot
    contexts of the next order. ``followed`` holds the shard's partial counts of distinct followers
    for this order's hot contexts.
    """

    def merge(parcels: pa.BinaryArray) -> pa.BinaryArray:
        rows = np.column_stack(_merge_ngram_counts(parcels, order.n))
        return encode_varints(rows, np.array([0, len(rows)]))

    partition_fn = partial(_partition_ngrams, order=order, counted=True)
    build_fn = partial(_build_trie, order=order, frequent=frequent, images=images)
    return exchange.gather(
        blocks.drop("doc_ids"), partition_fn, merge, build_fn, _TRIE_SCHEMA
    )


def build_and_query_tries(
    blocks: DataFrame,
    order: NgramOrder,
    frequent: int,
    images: ImageStore,
    exchange: ShuffleExchange,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the results of :func:`build_tries` and :func:`query_tries` for the same blocks.

    The query result is None if the exchange pre-aggregates payloads (``lanes > 1``). In that case,
    call :func:`query_tries` separately.
    """
    if exchange.lanes > 1:
        return build_tries(blocks, order, frequent, images, exchange), None
    partition_fn = partial(_partition_ngrams, order=order, counted=True)
    build_fn = partial(_build_trie, order=order, frequent=frequent, images=images)
    lookup_fn = partial(_answer_lookups, order=order, images=images, counted=True)
    return exchange.gather_and_answer(
        blocks.drop("doc_ids"), partition_fn, build_fn, lookup_fn, _TRIE_SCHEMA, scratch
    )


def aggregate_hot_context_stats(order: NgramOrder, tries: DataFrame) -> NgramOrder:
    """Return ``order`` with each hot context's follower counts summed across shards."""
    follower_counts = (
        tries.select(inline("followed")).groupBy("context").agg(F.sum("count"))
    )
    followers = dict(follower_counts.collect()) if order.wide else {}
    return replace(
        order, followers=[followers.get(context, 0) for context in order.wide]
    )


def query_tries(
    blocks: DataFrame,
    order: NgramOrder,
    tries: DataFrame,
    images: ImageStore,
    exchange: ShuffleExchange,
) -> DataFrame:
    """Look up each block's n-grams, returning two bytes each: discounted probability, back-off."""
    partition_fn = partial(_partition_ngrams, order=order, counted=False)
    lookup_fn = partial(_answer_lookups, order=order, images=images, counted=False)
    return exchange.ask(
        blocks.drop("doc_ids"), partition_fn, tries.select("shard", "image"), lookup_fn
    )


def interpolate(
    probabilities: np.ndarray,
    block: ResolvedBlock,
    order: NgramOrder,
    responses: pa.BinaryArray,
) -> None:
    """Interpolate a block's lower-order token probabilities with this order, in place.

    A shard sees only part of a hot context, so those back-off weights come from ``order`` instead.
    """
    ngrams = _BlockNgrams(block, order)
    codes = np.empty(len(ngrams.tokens), "<u2")
    codes[ngrams.sent] = from_binary_array(responses)[0].view("<u2")
    discounted_probs, backoffs = codes & 0xFF, codes >> 8
    hot_backoffs = order.discount * np.array(order.followers) / np.array(order.totals)
    backoffs[ngrams.after_wide] = order.encode(hot_backoffs[ngrams.wide])
    discounted_probs, backoffs = (
        order.decode(x.take(ngrams.stand_ins)) for x in (discounted_probs, backoffs)
    )
    probabilities[ngrams.tokens] = (
        discounted_probs + backoffs * probabilities[ngrams.tokens]
    )


class _BlockNgrams:
    """The n-grams of a block, mostly deduplicated and partitioned by shard.

    ``tokens`` holds each n-gram's end position, ``columns`` its token ids, and ``sent`` the indices
    of those sent to shards. An end-of-text marker precedes every text, and no n-gram extends back
    past it. ``after_wide`` indexes the sent n-grams that have a hot context, and ``wide`` holds the
    indices of those contexts in ``order.wide``.
    """

    def __init__(self, block: ResolvedBlock, order: NgramOrder):
        n_skipped = order.n - 2
        starts = counts_to_offsets(block.lengths)[:-1] + n_skipped
        self.tokens = ranges(starts, np.maximum(block.lengths - n_skipped, 0))
        self.columns = [
            block.ids.take(self.tokens - lag) for lag in reversed(range(order.n))
        ]
        contexts = context_hashes(self.columns[:-1])
        ngram_hashes = context_hashes(self.columns[-1:], contexts)
        self.stand_ins = _representative_indices(ngram_hashes)
        representatives = np.flatnonzero(self.stand_ins == np.arange(len(ngram_hashes)))
        contexts = contexts.take(representatives)
        ngram_hashes = ngram_hashes.take(representatives)
        hot_idx = order.find_wide(contexts)
        self.after_wide = representatives[hot_idx >= 0]
        self.wide = hot_idx[hot_idx >= 0]
        partition_keys = np.where(hot_idx >= 0, ngram_hashes, contexts)
        by_shard, self.bounds, self.shards = partition_by_hash(
            partition_keys, order.shards
        )
        self.sent = representatives.take(by_shard)


def _representative_indices(hashes: np.ndarray) -> np.ndarray:
    """Map each hash to the last index in its bucket if the hashes match, or else to its own index.

    This removes nearly all duplicates of frequent values, far more cheaply than an exact dedup.
    """
    indices = np.arange(len(hashes), dtype=np.int32)
    n_bits = len(hashes).bit_length() + 1
    buckets = (hashes.view(np.uint64) >> (64 - n_bits)).view(np.int64)
    table = np.zeros(1 << n_bits, np.int32)
    np.maximum.at(table, buckets, indices)
    last_in_bucket = table.take(buckets)
    return np.where(hashes.take(last_in_bucket) == hashes, last_in_bucket, indices)


def _partition_ngrams(
    block: pa.RecordBatch, order: NgramOrder, counted: bool
) -> tuple[np.ndarray, pa.BinaryArray]:
    ngrams = _BlockNgrams(ResolvedBlock(block), order)
    columns = (
        [*ngrams.columns, np.bincount(ngrams.stand_ins)] if counted else ngrams.columns
    )
    return ngrams.shards, encode_varints(
        np.column_stack(columns).take(ngrams.sent, axis=0), ngrams.bounds
    )


def _build_trie(
    shard: int,
    parcels: pa.BinaryArray,
    order: NgramOrder,
    frequent: int,
    images: ImageStore,
) -> Columns:
    ngrams, counts = _merge_ngram_counts(parcels, order.n)
    context_offsets = run_offsets(*ngrams.T[:-1])
    followers = np.diff(context_offsets)
    totals = row_sums(counts, context_offsets)
    hashes = context_hashes(ngrams[context_offsets[:-1]].T[:-1])
    hot_idx = order.find_wide(hashes)
    totals[hot_idx >= 0] = np.array(order.totals, np.int64)[hot_idx[hot_idx >= 0]]
    discounted_probs = order.encode(
        (counts - order.discount) / np.repeat(totals, followers)
    )
    backoffs = order.encode(order.discount * followers / totals)
    serialized = pack_buffers(
        [Trie.encode(ngrams), backoffs.tobytes(), discounted_probs.tobytes()]
    )
    return {
        "shard": [shard],
        "image": [images.put(serialized)],
        "n_grams": [len(ngrams)],
        "wide": _to_context_counts(
            context_hashes(ngrams[counts > frequent].T), counts[counts > frequent]
        ),
        "followed": _to_context_counts(hashes[hot_idx >= 0], followers[hot_idx >= 0]),
    }


def _answer_lookups(
    shard: pa.RecordBatch,
    parcels: pa.BinaryArray,
    order: NgramOrder,
    images: ImageStore,
    counted: bool,
) -> pa.BinaryArray:
    ngrams, offsets = decode_varints(parcels, order.n + counted)
    codes = np.tile(np.array([_ZERO_CODE, 0], np.uint8), (len(ngrams), 1))
    if handle := shard["image"][0].as_py():
        trie, backoffs, discounted_probs = unpack_buffers(images.get(handle))
        sort_idx = argsort_rows(ngrams[:, : order.n])
        ngrams = ngrams[sort_idx, : order.n]
        *_, contexts, leaves = Trie(trie).find(ngrams)
        codes[sort_idx[leaves >= 0], 0] = discounted_probs[leaves[leaves >= 0]]
        codes[sort_idx[contexts >= 0], 1] = backoffs[contexts[contexts >= 0]]
    return to_binary_array(codes.ravel(), 2 * offsets)


def _merge_ngram_counts(
    parcels: pa.BinaryArray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge encoded partial counts into sorted distinct n-grams and their total counts."""
    rows, _ = decode_varints(parcels, n + 1)
    rows = rows.take(argsort_rows(rows[:, :-1]), axis=0)
    group_offsets = run_offsets(*rows.T[:-1])
    return rows.take(group_offsets[:-1], axis=0)[:, :-1], row_sums(
        rows[:, -1], group_offsets
    )


def _to_context_counts(contexts: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return to_single_list_array(
        pa.StructArray.from_arrays([contexts, counts], ["context", "count"])
    )
