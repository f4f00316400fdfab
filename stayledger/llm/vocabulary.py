"""Tokenize a corpus into blocks and build a sharded vocabulary of word ids and counts.

A text's tokens are its words, with A-Z lowercased, followed by an end-of-sequence marker. A block
is one row holding a few megabytes of whole texts: their ``doc_ids`` and ``lengths``, the hashes of
their distinct ``words``, each word's frequency in ``seen``, and the dictionary-encoded tokens in
``codes``.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, size

from stayledger.llm.arrays import (
    to_binary_array,
    factorize,
    find,
    from_binary_array,
    from_list_array,
    to_single_list_array,
    row_sums,
    run_offsets,
)
from stayledger.llm.parcels import (
    Parcels,
    ShuffleExchange,
    partition_by_hash,
    deliver_messages,
    decode_varints,
    encode_varints,
)
from stayledger.llm.scratch import Scratch
from stayledger.llm.tasks import CHUNK_BYTES, Columns, map_texts
from stayledger.llm.words import TokenizedTexts

BLOCK_BYTES = 4 * CHUNK_BYTES

_EOS_MARKER = 0

# Shuffle message records: a word hash with either its count or its index in the requesting block.
_WORD_COUNT_DTYPE = np.dtype([("word", "<i8"), ("seen", "<i8")])
_WORD_LOOKUP_DTYPE = np.dtype([("word", "<i8"), ("place", "<i4")])


def build_token_blocks(docs: DataFrame) -> DataFrame:
    def build_block(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"], lower=True)
        tokens = np.insert(words.hashes.view(np.int64), words.bounds[1:], _EOS_MARKER)
        distinct, codes = factorize(tokens)
        return {
            "n_tokens": [len(tokens)],
            "doc_ids": to_single_list_array(batch["doc_id"]),
            "lengths": to_single_list_array(words.counts + 1),
            "words": to_single_list_array(distinct),
            "seen": to_single_list_array(np.bincount(codes)),
            "codes": encode_varints(codes[:, None], np.array([0, len(codes)])),
        }

    schema = (
        "n_tokens long, doc_ids array<long>, lengths array<long>, words array<long>, "
        "seen array<long>, codes binary"
    )
    texts = docs.select(col("doc_id").cast("long"), "text")
    return map_texts(texts, build_block, schema, BLOCK_BYTES).withColumn(
        "n_distinct", size("words")
    )


def assign_block_ids(blocks: DataFrame) -> DataFrame:
    """Add a unique ``block`` id. The ids are non-deterministic, so materialize the result."""
    return blocks.withColumn("block", monotonically_increasing_id())


def count_words(blocks: DataFrame, exchange: ShuffleExchange) -> DataFrame:
    """Return one row per ``shard`` with its sorted ``words`` and their ``counts`` and ``ids``.

    Ids start at 1 and interleave the per-shard frequency ranks. This gives frequent words small
    ids, which encode in few bytes, without a global sort.
    """

    def partition_counts(block: pa.RecordBatch) -> tuple[np.ndarray, pa.BinaryArray]:
        (words, _), (counts, _) = from_list_array(block["words"]), from_list_array(
            block["seen"]
        )
        return _partition_by_shard(
            np.rec.fromarrays([words, counts], _WORD_COUNT_DTYPE), exchange.shards
        )

    def sum_counts(messages: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        entries = from_binary_array(messages)[0].view(_WORD_COUNT_DTYPE)
        entries = entries.take(np.argsort(entries["word"]))
        offsets = run_offsets(entries["word"])
        return entries["word"][offsets[:-1]], row_sums(entries["seen"], offsets)

    def merge_counts(messages: pa.BinaryArray) -> pa.BinaryArray:
        return pa.array(
            [np.rec.fromarrays(sum_counts(messages), _WORD_COUNT_DTYPE).tobytes()]
        )

    def assign_word_ids(shard: int, messages: pa.BinaryArray) -> Columns:
        words, counts = sum_counts(messages)
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        columns = {
            "words": words,
            "counts": counts,
            "ids": ranks * exchange.shards + shard + 1,
        }
        return {
            "shard": [shard],
            **{name: to_single_list_array(values) for name, values in columns.items()},
        }

    schema = "shard long, words array<long>, counts array<long>, ids array<long>"
    return exchange.gather(
        blocks.select("block", "words", "seen"),
        partition_counts,
        merge_counts,
        assign_word_ids,
        schema,
    )


def resolve(
    blocks: DataFrame,
    vocabulary: DataFrame,
    exchange: ShuffleExchange,
    scratch: Scratch,
) -> DataFrame:
    """Replace each block's words with ``entries`` of id and count, both 0 if out of vocabulary."""
    blocks_without_words = blocks.drop("words", "seen")

    def build_requests(block: pa.RecordBatch) -> tuple[np.ndarray, pa.BinaryArray]:
        words, _ = from_list_array(block["words"])
        return _partition_by_shard(
            np.rec.fromarrays([words, np.arange(len(words))], _WORD_LOOKUP_DTYPE),
            exchange.shards,
        )

    def lookup_words(shard: pa.RecordBatch, messages: pa.BinaryArray) -> pa.BinaryArray:
        words, ids, counts = (
            from_list_array(shard[name])[0] for name in ("words", "ids", "counts")
        )
        data, offsets = from_binary_array(messages)
        requests = data.view(_WORD_LOOKUP_DTYPE)
        indices = find(words, requests["word"])
        entries = (
            requests["place"],
            np.append(ids, 0)[indices],
            np.append(counts, 0)[indices],
        )
        return encode_varints(
            np.column_stack(entries), offsets // _WORD_LOOKUP_DTYPE.itemsize
        )

    def attach_entries(block: pa.RecordBatch, responses: pa.RecordBatch) -> Columns:
        rows, _ = decode_varints(Parcels.in_crates(responses).content, 3)
        entries = np.empty((len(rows), 2), np.int64)
        entries[rows[:, 0]] = rows[:, 1:]
        block_columns = {name: block[name] for name in block.column_names}
        return {
            **block_columns,
            "entries": encode_varints(entries, np.array([0, len(entries)])),
        }

    responses = scratch.store(
        exchange.ask(
            blocks.select("block", "words"), build_requests, vocabulary, lookup_words
        )
    )
    schema = f"{blocks_without_words.schema.toDDL()}, entries binary"
    return deliver_messages(
        responses, blocks_without_words, "block", attach_entries, schema
    )


class ResolvedBlock:
    """The decoded tokens of a resolved block, with their vocabulary ``ids`` and ``counts``."""

    def __init__(self, row: pa.RecordBatch):
        self._codes = decode_varints(row["codes"], 1)[0][:, 0]
        self._entries = decode_varints(row["entries"], 2)[0]
        self.ids = self._entries[:, 0].take(self._codes)
        self.lengths, _ = from_list_array(row["lengths"])

    @cached_property
    def counts(self) -> np.ndarray:
        return self._entries[:, 1].take(self._codes)


def _partition_by_shard(
    entries: np.ndarray, num_shards: int
) -> tuple[np.ndarray, pa.BinaryArray]:
    order, offsets, shard_ids = partition_by_hash(entries["word"], num_shards)
    return shard_ids, to_binary_array(
        entries.take(order).view(np.uint8), offsets * entries.itemsize
    )
