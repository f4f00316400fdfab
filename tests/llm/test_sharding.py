"""Test the balance, stability and query plan of lookup-table sharding."""

import re
from collections import Counter
from hashlib import sha256

import pytest
import xxhash

from stayledger.llm.queries import shard_placement
from stayledger.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("shards", [1, 7, 64, 1009])
def test_slot_counts_per_shard_differ_by_at_most_one(shards):
    slot_counts = Counter(build_lookup_table(shards, 1009))
    assert set(slot_counts) == set(range(shards))
    assert max(slot_counts.values()) - min(slot_counts.values()) <= 1


def test_removing_shard_remaps_few_slots_of_other_shards():
    before = build_lookup_table(50)
    after = build_lookup_table(set(range(50)) - {17})
    n_remapped = sum(old not in (17, new) for old, new in zip(before, after))
    assert 17 not in after and n_remapped < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "size"), [(0, 7), (8, 7), (2, 9), (1, 1), (2, 2**31 - 1)]
)
def test_rejects_invalid_lookup_table_parameters(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_assigns_edge_case_rows_via_lookup_table(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        (3, "again"),
        (None, "a"),
        (None, "b"),
        (-(2**63), "least"),
    ]
    sharded_df = assign_shards(
        documents(spark, rows, shard="mine", slot="mine"), 5, table_size=101
    )
    actual = collect_sorted_tuples(sharded_df, "doc_id", "slot", "shard")
    lookup_table = build_lookup_table(5, 101)
    assert sorted(sharded_df.columns) == ["doc_id", "shard", "slot", "text"]
    assert len(actual) == len(rows) and len(set(actual)) == len(rows) - 2
    assert all(shard == lookup_table[slot] for _, slot, shard in actual)
    assert assign_shards(documents(spark, []), 5).count() == 0


def test_assignment_matches_reference_maglev_hashing(spark):
    size = 101
    shards = [3, 8, 20, 21]
    lookup_table = {}
    preferences = {}
    for shard in shards:
        step, offset = divmod(int(sha256(b"%d" % shard).hexdigest(), 16), size)
        preferences[shard] = [
            (offset + i * (step % (size - 1) + 1)) % size for i in range(size)
        ]
        assert sorted(preferences[shard]) == list(range(size))
    for shard in (shards * size)[:size]:
        lookup_table[
            [slot for slot in preferences[shard] if slot not in lookup_table][0]
        ] = shard

    def compute_slot(key: int) -> int:
        digest = xxhash.xxh64_digest(key.to_bytes(8, "little", signed=True), seed=42)
        return int.from_bytes(digest, "big", signed=True) % size

    keys = range(-200, 800)
    sharded_df = assign_shards(
        documents(spark, [(key, "") for key in keys]), shards, table_size=size
    )
    assert collect_sorted_tuples(sharded_df, "doc_id", "shard") == [
        (key, lookup_table[compute_slot(key)]) for key in keys
    ]


def test_placement_is_balanced_without_shuffle_or_python_udfs(spark, data_dir, capsys):
    sharded_df = shard_placement(spark, data_dir / "sf0.1")
    sharded_df.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and not re.search(
        "partitioning|Python|Arrow|RDD", plan
    )
    sizes = [
        size for _, size in collect_sorted_tuples(sharded_df.groupBy("shard").count())
    ]
    assert len(sizes) == 64 and max(sizes) < 1.4 * sum(sizes) / 64


def test_written_shards_contain_all_rows(spark, tmp_path):
    docs_df = documents(spark, ["text"] * 200)
    path = str(tmp_path / "shards")
    counts = collect_sorted_tuples(write_shards(docs_df, path, 4))
    assert [shard for shard, _ in counts] == [0, 1, 2, 3] and sum(
        n for _, n in counts
    ) == 200
    assert collect_sorted_tuples(spark.read.parquet(path)) == collect_sorted_tuples(
        assign_shards(docs_df, 4)
    )
