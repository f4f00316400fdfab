"""Tests for snapshot publishing: atomic commits, immutable files and cheap incremental writes."""

import random

import pytest
from pyspark.sql.functions import expr

from stayledger.sources.segments import (
    GREATEST_ID,
    LEAST_ID,
    MAX_RANGES,
    TableLayout,
    Reach,
)
from stayledger.sources.snapshots import (
    ROWS_PER_FILE_CONF,
    MAX_SMALL_FILES,
    Draft,
    Snapshot,
    publish_result,
    publishing,
)
from stayledger.sources.tables import Tables
from tests.support import read_published_table, collect_sorted_tuples, write_extract


def test_uncommitted_writes_are_invisible_to_readers(spark, tmp_path):
    publish_result(spark.range(1), tmp_path, "first")
    with pytest.raises(InterruptedError), publishing(spark, tmp_path) as draft:
        draft.replace("first", spark.range(5))
        draft.replace("second", spark.range(5))
        assert collect_sorted_tuples(
            read_published_table(spark, tmp_path, "first")
        ) == [(0,)]
        raise InterruptedError
    assert collect_sorted_tuples(read_published_table(spark, tmp_path, "first")) == [
        (0,)
    ]
    assert "second" not in Snapshot(spark, tmp_path)


def test_replaced_table_stays_readable_and_is_listed_as_unused(spark, tmp_path):
    publish_result(spark.range(3), tmp_path, "kept")
    old_df = publish_result(spark.range(1), tmp_path, "replaced")
    publish_result(spark.range(2), tmp_path, "replaced")
    assert (
        old_df.count(),
        read_published_table(spark, tmp_path, "replaced").count(),
    ) == (1, 2)
    assert Snapshot(spark, tmp_path).unused_paths() == list(
        map(str, tmp_path.glob("v00000002-*"))
    )


def test_concurrent_commit_is_rejected(spark, tmp_path):
    first_draft = Draft(spark, tmp_path)
    second_draft = Draft(spark, tmp_path)
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()


def test_append_rejects_schema_mismatch(spark, tmp_path):
    publish_result(spark.range(1), tmp_path, "ids")
    with pytest.raises(ValueError, match="other columns"):
        Draft(spark, tmp_path).append("ids", spark.range(1).toDF("number"))


def test_upsert_rewrites_only_affected_files(spark, configure, tmp_path):
    configure({ROWS_PER_FILE_CONF: "4"})
    rng = random.Random(1)
    keys = [None, LEAST_ID, GREATEST_ID, *range(-5, 60)]
    layout, expected, previous_paths = (
        TableLayout("key", expr("coalesce(pmod(key, 2), 0)")),
        {},
        set(),
    )
    for version in range(6):
        deleted_keys = rng.sample(keys, 1)
        updates = dict.fromkeys(
            [keys[version - 1], rng.choice(keys)] if version else keys, version
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | updates
        with publishing(spark, tmp_path) as draft:
            updates_df = spark.createDataFrame(
                list(updates.items()), "key long, value long"
            )
            deletes_df = spark.createDataFrame(
                [(key,) for key in deleted_keys], "key long"
            )
            draft.upsert("table", updates_df, ["key"], layout, deletes_df)
        actual = collect_sorted_tuples(spark.read.parquet(*draft.paths("table")))
        assert len(actual) == len(expected) and dict(actual) == expected
        assert (
            len(previous_paths - set(draft.paths("table")))
            <= 8
            < len(draft.paths("table")) / 2
        )
        previous_paths = set(draft.paths("table"))


def test_extend_appends_rows_and_compacts_small_files(spark, tmp_path):
    file_counts = []
    for batch in range(MAX_SMALL_FILES + 1):
        with publishing(spark, tmp_path) as draft:
            draft.extend(
                "log", spark.range(batch, batch + 1, numPartitions=1), TableLayout("id")
            )
        file_counts.append(len(draft.paths("log")))
    assert file_counts == [*range(1, MAX_SMALL_FILES + 1), 1]
    assert collect_sorted_tuples(draft.read("log")) == collect_sorted_tuples(
        spark.range(MAX_SMALL_FILES + 1)
    )


def test_file_pruning_covers_all_ids_with_bounded_range_count(
    spark, configure, tmp_path
):
    configure({ROWS_PER_FILE_CONF: "20000"})
    with publishing(spark, tmp_path) as draft:
        draft.extend("ids", spark.range(-200_000, 200_000), TableLayout("id"))
    lookup_ids_df = spark.range(-30_000, 0, 3).union(
        spark.sql(f"SELECT {GREATEST_ID} UNION SELECT 99999")
    )
    key_ranges = Reach.of(lookup_ids_df, "id")
    pruned_df = draft.read_near("ids", key_ranges)
    assert len(key_ranges.ranges) <= MAX_RANGES and pruned_df.count() < 100_000
    assert collect_sorted_tuples(lookup_ids_df.exceptAll(pruned_df)) == [(GREATEST_ID,)]


def test_target_overrides_existing_records_and_preserves_new_ones(spark, tmp_path):
    old_tables = Tables(
        spark,
        write_extract(tmp_path / "old", folios=[{"folio_id": 1}, {"folio_id": 2}]),
    )
    with publishing(spark, tmp_path / "out") as draft:
        draft.replace(
            "folios",
            old_tables.folios.where("folio_id = 1").fillna({"notes": "changed"}),
        )
        old_tables.record_removed(draft, folios=old_tables.folios.where("folio_id = 2"))
    new_extract = write_extract(
        tmp_path / "new", folios=[{"folio_id": key} for key in (1, 2, 3)]
    )
    layered_tables = Tables(spark, [new_extract, tmp_path / "out"])
    assert collect_sorted_tuples(layered_tables.folios, "folio_id", "notes") == [
        (1, "changed"),
        (3, None),
    ]
    assert Tables(spark, [tmp_path / "out", new_extract]).folios.count() == 3
    with pytest.raises(FileNotFoundError, match="no table 'hotels'"):
        Tables(spark, tmp_path / "out").hotels.count()
