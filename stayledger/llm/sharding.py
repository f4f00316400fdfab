"""Shard assignment using Maglev consistent hashing.

See Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer". Shards fill a
lookup table round-robin and get equal shares of it, and adding or removing a shard moves few rows
between the others. Rows are processed with built-in DataFrame functions only.
"""

import json
from collections.abc import Iterable, Sequence
from hashlib import sha256
from itertools import count, cycle, islice
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, from_json, lit, pmod, posexplode, xxhash64

# Both sizes are prime. The size is capped because the table is broadcast.
DEFAULT_TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 2_097_169


def build_lookup_table(
    shards: int | Iterable[int], table_size: int = DEFAULT_TABLE_SIZE
) -> list[int]:
    """Return the shard id for each slot. ``shards`` is a shard count, or shard ids in any order.

    A shard's preference list is ``offset``, ``offset + skip``, ... modulo the table size, which
    must be prime so that the list covers every slot. Shards take turns claiming their first free
    slot. Slot counts differ by at most one, so use at least 100 slots per shard for good balance.
    """
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not 1 <= len(shard_ids) <= table_size <= MAX_TABLE_SIZE:
        raise ValueError(f"need 1 <= shards <= table_size <= {MAX_TABLE_SIZE}")
    if table_size < 2 or any(
        table_size % n == 0 for n in range(2, isqrt(table_size) + 1)
    ):
        raise ValueError(f"table_size must be a prime, which {table_size} is not")

    def permute_slots(shard: int) -> Iterable[int]:
        seed = int(sha256(str(shard).encode()).hexdigest(), 16)
        skip, offset = divmod(seed, table_size)
        return (
            slot % table_size for slot in count(offset, skip % (table_size - 1) + 1)
        )

    table = [None] * table_size
    for shard, preferred_slots in islice(
        cycle([(shard, permute_slots(shard)) for shard in shard_ids]), table_size
    ):
        table[next(slot for slot in preferred_slots if table[slot] is None)] = shard
    return table


def assign_shards(
    df: DataFrame,
    shards: int | Iterable[int],
    key: Sequence[str] = ("doc_id",),
    table_size: int = DEFAULT_TABLE_SIZE,
) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns without a shuffle.

    Assignment depends only on the key, so duplicate rows are co-located, as are rows with a null
    key, and hot sources and long texts are distributed like any others. Empty input produces empty
    output. Keep ``table_size`` fixed when adding or removing shards.
    """
    shard_by_slot = from_json(
        lit(json.dumps(build_lookup_table(shards, table_size))), "array<int>"
    )
    lookup_df = df.sparkSession.range(1, numPartitions=1).select(
        posexplode(shard_by_slot)
    )
    slot = pmod(xxhash64(*key), lit(table_size)).cast("int")
    slotted_df = df.withColumn("slot", slot).drop("shard")
    lookup_df = broadcast(lookup_df.toDF("slot", "shard"))
    return slotted_df.join(lookup_df, slotted_df["slot"] == lookup_df["slot"]).drop(
        lookup_df["slot"]
    )


def write_shards(
    df: DataFrame,
    path: str,
    shards: int | Iterable[int],
    key: Sequence[str] = ("doc_id",),
    table_size: int = DEFAULT_TABLE_SIZE,
) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to a new path and return the row count per shard.

    Rows within each file are sorted by key hash, which interleaves sources deterministically.
    """
    sharded_df = assign_shards(df, shards, key, table_size)
    sorted_df = sharded_df.hint("rebalance", "shard").sortWithinPartitions(
        "shard", xxhash64(*key)
    )
    sorted_df.write.partitionBy("shard").parquet(path)
    written_df = df.sparkSession.read.schema(sharded_df.schema).parquet(path)
    return written_df.groupBy("shard").agg(F.count("*").alias("n_rows"))
