"""Batched shuffle of integer data. One Spark row per n-gram would be ten times the n-gram's size.

A *message* (see ``Parcels``) holds all the data from one sender to one receiver, such as from a
block of texts to a model shard. Block and shard counts both grow with the corpus, so the message
count grows quadratically. Messages are therefore packed into *message batches*, one per shuffle
row, and each sender emits at most about ``fan_out`` batches. When there are more receivers than
that, a batch goes to a relay for a group of receivers, which rebatches messages from many senders
for smaller groups. This keeps the row count of each hop linear in the corpus size.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from stayledger.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    from_binary_array,
    mix,
    run_offsets,
)
from stayledger.llm.scratch import Scratch
from stayledger.llm.tasks import Columns, map_groups, map_rows

MAX_FAN_OUT = 512

_MESSAGE_BATCH_SCHEMA = "to long, origin long, labels binary, content binary"

# Maps a block to its destination shard ids and the message payload for each shard.
Sender = Callable[[pa.RecordBatch], tuple[np.ndarray, pa.BinaryArray]]


class Parcels(NamedTuple):
    to: np.ndarray
    sender: np.ndarray
    content: pa.BinaryArray

    @classmethod
    def in_crates(cls, batches: pa.RecordBatch) -> "Parcels":
        """Unpack message batches into messages sorted by sender."""
        receiver, sender, sizes = decode_varints(batches["labels"], 3)[0].T
        payloads = to_binary_array(
            from_binary_array(batches["content"])[0], counts_to_offsets(sizes)
        )
        return cls(receiver, sender, payloads).sorted_by(sender)

    def sorted_by(self, keys: np.ndarray) -> "Parcels":
        order = np.argsort(keys, kind="stable")
        return Parcels(*(field.take(order) for field in self))


@dataclass(frozen=True)
class _ShuffleRoute:
    """Multi-hop routing plan for a given number of senders and receivers."""

    senders: int
    receivers: int
    fan_out: int

    @property
    def relays(self) -> int:
        return next(
            hops for hops in count() if self.fan_out ** (hops + 1) >= self.receivers
        )

    def pack(self, messages: Parcels, hop: int = 0) -> Columns:
        """Batch messages by receiver on the last hop, and by receiver group on earlier hops."""
        targets = messages.to
        if hop < self.relays:
            targets = (
                mix(targets.astype(np.uint64)) % self.fan_out ** (hop + 1)
            ).astype(np.int64)
        (receiver, sender, payloads), targets = messages.sorted_by(targets), np.sort(
            targets
        )
        (data, byte_offsets), offsets = from_binary_array(payloads), run_offsets(
            targets
        )
        return {
            "to": targets[offsets[:-1]],
            "origin": sender[offsets[:-1]],
            "labels": encode_varints(
                np.column_stack([receiver, sender, np.diff(byte_offsets)]), offsets
            ),
            "content": to_binary_array(data, byte_offsets[offsets]),
        }

    def relay(self, batches: DataFrame) -> DataFrame:
        """Route batches up to the last hop. A relay holds no more data than a sender or receiver."""

        def rebatch(hop: int, incoming: pa.RecordBatch) -> Columns:
            return self.pack(Parcels.in_crates(incoming), hop)

        for hop in range(1, self.relays + 1):
            relays_per_group = (
                max(self.senders, self.receivers) // self.fan_out**hop + 1
            )
            bucketed = batches.withColumn(
                "origin", pmod(xxhash64("origin"), lit(relays_per_group))
            )
            batches = map_groups(
                bucketed, ["to", "origin"], partial(rebatch, hop), _MESSAGE_BATCH_SCHEMA
            )
        return batches


@dataclass(frozen=True)
class ShuffleExchange:
    """Exchanges messages between ``blocks`` and ``shards``, salting each shard over ``lanes`` tasks.

    Salting mitigates skew. A word that occurs in every text arrives once from every block, which
    alone can overload a task when there are many blocks. So can the lookups from a large corpus
    against a small model.
    """

    blocks: int
    shards: int
    lanes: int
    fan_out: int = MAX_FAN_OUT

    def gather(
        self,
        blocks: DataFrame,
        send_fn: Sender,
        merge_fn: Callable[[pa.BinaryArray], pa.BinaryArray],
        build_fn: Callable[[int, pa.BinaryArray], Columns],
        schema: str,
    ) -> DataFrame:
        """Aggregate each shard's messages with ``build_fn``, pre-merging lanes with ``merge_fn``."""
        direct_route = _ShuffleRoute(self.lanes, 1, self.fan_out)

        def merge_lane(batches: pa.RecordBatch) -> Columns:
            receiver, sender, payloads = Parcels.in_crates(batches)
            return direct_route.pack(
                Parcels(receiver[:1] // self.lanes, sender[:1], merge_fn(payloads))
            )

        def build_shard(batches: pa.RecordBatch) -> Columns:
            return build_fn(
                batches["to"][0].as_py(), Parcels.in_crates(batches).content
            )

        batches = self._send(blocks, send_fn)
        if self.lanes > 1:
            batches = map_groups(batches, ["to"], merge_lane, _MESSAGE_BATCH_SCHEMA)
        return map_groups(batches, ["to"], build_shard, schema)

    def gather_and_answer(
        self,
        blocks: DataFrame,
        send_fn: Sender,
        build_fn: Callable[[int, pa.BinaryArray], Columns],
        reply_fn: Callable[[pa.RecordBatch, pa.BinaryArray], pa.BinaryArray],
        schema: str,
        scratch: Scratch,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the results of :meth:`gather` and :meth:`ask`, shuffling the messages only once.

        Each shard replies to the messages it was built from, so ``lanes`` must be 1.
        """
        reply_route = _ShuffleRoute(self.shards, self.blocks, self.fan_out)

        def build_and_reply(batches: pa.RecordBatch) -> Columns:
            receiver, sender, payloads = Parcels.in_crates(batches)
            shard = pa.record_batch(build_fn(batches["to"][0].as_py(), payloads))
            replies = reply_route.pack(
                Parcels(sender, receiver, reply_fn(shard, payloads))
            )
            combined = pa.concat_tables(
                [pa.table(shard), pa.table(replies)], promote_options="default"
            )
            return {
                name: combined[name].combine_chunks() for name in combined.column_names
            }

        batches = self._send(blocks, send_fn)
        combined = scratch.store(
            map_groups(
                batches, ["to"], build_and_reply, f"{schema}, {_MESSAGE_BATCH_SCHEMA}"
            )
        )
        is_reply = col("to").isNotNull()
        batch_columns = batches.columns
        replies = combined.where(is_reply).select(batch_columns)
        if reply_route.relays:
            replies = scratch.store(reply_route.relay(replies))
        return combined.where(~is_reply).drop(*batch_columns), replies

    def ask(
        self,
        blocks: DataFrame,
        send_fn: Sender,
        shard_table: DataFrame,
        reply_fn: Callable[[pa.RecordBatch, pa.BinaryArray], pa.BinaryArray],
    ) -> DataFrame:
        """Query a table keyed by ``shard`` and return reply batches for :func:`deliver_messages`.

        ``reply_fn`` receives a shard's row and its messages. A shard missing from the table is
        passed as a row of nulls.
        """
        reply_route = _ShuffleRoute(self.shards * self.lanes, self.blocks, self.fan_out)

        def build_replies(shard: pa.RecordBatch, batches: pa.RecordBatch) -> Columns:
            receiver, sender, payloads = Parcels.in_crates(batches)
            return reply_route.pack(
                Parcels(sender, receiver, reply_fn(shard, payloads))
            )

        all_shards = shard_table.sparkSession.range(self.shards).toDF("shard")
        missing_shards = all_shards.join(
            shard_table.select("shard"), "shard", "left_anti"
        )
        first_lane = col("shard") * self.lanes
        lanes = explode(sequence(first_lane, first_lane + self.lanes - 1))
        receivers = shard_table.unionByName(
            missing_shards, allowMissingColumns=True
        ).withColumn("lane", lanes)
        return reply_route.relay(
            deliver_messages(
                self._send(blocks, send_fn),
                receivers,
                "lane",
                build_replies,
                _MESSAGE_BATCH_SCHEMA,
            )
        )

    def _send(self, blocks: DataFrame, send_fn: Sender) -> DataFrame:
        route = _ShuffleRoute(self.blocks, self.shards * self.lanes, self.fan_out)

        def pack_block(block: pa.RecordBatch) -> Columns:
            shards, payloads = send_fn(block)
            sender = np.full(len(shards), block["block"][0].as_py())
            lane = (mix(sender.astype(np.uint64)) % self.lanes).astype(np.int64)
            return route.pack(Parcels(shards * self.lanes + lane, sender, payloads))

        return route.relay(map_rows(blocks, pack_block, _MESSAGE_BATCH_SCHEMA))


def deliver_messages(
    batches: DataFrame,
    receivers: DataFrame,
    key: str,
    receive_fn: Callable[[pa.RecordBatch, pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Call ``receive_fn`` with each receiver's single row and the batches sent to its ``key``."""
    receiver_columns = receivers.columns

    def process_group(group: pa.RecordBatch) -> Columns:
        return receive_fn(
            group.select(receiver_columns).filter(group[key].is_valid()), group
        )

    combined = batches.unionByName(
        receivers.withColumn("to", col(key)), allowMissingColumns=True
    )
    return map_groups(combined, ["to"], process_group, schema)


def partition_by_hash(
    hashes: np.ndarray, shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash-partition items, returning their sort order, partition offsets and partition shard ids."""
    shard_ids = ((hashes.view(np.uint64) >> 32) * shards >> 32).astype(
        np.min_scalar_type(shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    offsets = run_offsets(shard_ids[order])
    return order, offsets, shard_ids[order[offsets[:-1]]].astype(np.int64)


def encode_varints(rows: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Varint-encode rows of non-negative integers, one binary value per range in ``offsets``.

    Each byte holds seven bits, and a clear high bit marks the last byte of an integer.
    """
    values = rows.ravel()
    values = values.astype(np.min_scalar_type(values.max(initial=0)))
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    starts = counts_to_offsets(sizes)
    data = np.zeros(starts[-1] + 9, np.uint8)
    # Write bytes in reverse order so that anything written past a short value is later overwritten.
    for byte_index in reversed(range(sizes.max(initial=1))):
        data[byte_index:][starts[:-1]] = (values >> 7 * byte_index).astype(
            np.uint8
        ) | 0x80
    data[starts[1:] - 1] &= 0x7F
    return to_binary_array(data, starts[offsets * rows.shape[1]])


def decode_varints(column: pa.BinaryArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`encode_varints` into the original rows and offsets."""
    data, byte_offsets = from_binary_array(column)
    starts = np.append(0, np.flatnonzero(data < 0x80) + 1)
    sizes = np.diff(starts).astype(np.uint8)
    digits = np.pad(data & 0x7F, (0, 9))
    max_size = sizes.max(initial=1)
    values = np.zeros(len(sizes), np.uint32 if max_size <= 4 else np.uint64)
    for byte_index in range(max_size):
        digit = digits[byte_index:].take(starts[:-1]) * (sizes > byte_index)
        values |= digit.astype(values.dtype) << 7 * byte_index
    return (
        values.astype(np.int64).reshape(-1, width),
        np.searchsorted(starts, byte_offsets) // width,
    )
