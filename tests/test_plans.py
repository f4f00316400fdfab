"""Test the shared query plans against brute-force results on multi-partition inputs."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    last,
    lit,
    row_number,
    spark_partition_id,
)

from stayledger.plans import conflict_counts, graphs, ordered, spelling
from stayledger.plans.joins import lookup, salted_join, null_skew_lookup
from stayledger.plans.merges import (
    FIRST_SURROGATE_ID,
    apply_updates,
    replace_groups,
    assign_surrogate_ids,
)
from stayledger.plans.periods import Period, merge_periods, conflict_join
from tests.brute_force import components, periods_conflict, edit_distance
from tests.support import sort_rows, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("like_a_cluster")

MINE = Period("start", "end")
THEIRS = Period("their_start", "their_end")
INTERVAL_SCHEMA = "key long, id long, start timestamp_ntz, end timestamp_ntz"


def generate_random_intervals(seed: int, count: int) -> list[tuple]:
    """Generate intervals from zero to thousands of years long, before and after the Unix epoch.

    Some have null or reversed bounds.
    """
    rng = random.Random(seed)
    rows = []
    for row_id in range(count):
        unit = rng.choice([0.25, 1, 1024, 86_400, 86_400, 86_400 * 100])
        start = datetime(1970, 1, 1) + timedelta(seconds=unit * rng.randint(-12, 12))
        end = start + timedelta(seconds=unit * rng.choice([0, 1, 2, 7, 40, -1, -9]))
        bounds = [(start, end)] * 20 + [(start, None), (None, end), (None, None)]
        bounds += [(start, datetime(9999, 12, 31)), (datetime(9999, 12, 31), end)]
        rows.append((rng.choice([1, 1, 1, 2]), row_id, *rng.choice(bounds)))
    return rows


def test_window_measures_match_native_window_functions(spark):
    rng = random.Random(1)
    rows = []
    for row_id in range(600):
        key = rng.choice([0, 0, 0, None, None, rng.randrange(30)])
        sparse_value = rng.randrange(-9, 9) if rng.random() < 0.03 else None
        rows.append((key, rng.choice([1, 1, 2, None]), row_id, sparse_value))
    df = spark.createDataFrame(rows, "key long, time long, id long, value long")
    result_df = ordered.with_window_measures(
        df,
        ["key"],
        ["time", "id"],
        position=ordered.row_position(),
        countdown=ordered.row_position(from_end=True),
        total=ordered.total("value"),
        lowest=ordered.running_min("value"),
        highest=ordered.max_before("value"),
        latest=ordered.last_non_null("value"),
        previous=ordered.previous_non_null("value"),
        following=ordered.next_non_null("value"),
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = df.select(
        "*",
        row_number().over(window),
        F.count("*").over(following_window) + 1,
        coalesce(F.sum("value").over(window), lit(0)),
        F.min("value").over(window),
        F.max("value").over(preceding_window),
        last("value", True).over(window),
        last("value", True).over(preceding_window),
        first("value", True).over(following_window),
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(expected_df)


def test_slices_are_balanced_for_single_key_and_timestamp(spark):
    df = spark.range(8000).withColumns({"key": col("id") * 0, "time": col("id") * 0})
    sliced_df = ordered.Ordered.of(df, ["key"], ["time", "id"]).sliced
    assert (
        max(
            size
            for _, size in collect_sorted_tuples(
                sliced_df.groupBy(ordered.SLICE_COLUMN).count()
            )
        )
        < 2000
    )


@pytest.mark.parametrize("condensed", [False, True])
def test_conflict_join_finds_each_conflict_once(spark, condensed):
    left_rows = generate_random_intervals(1, 250)
    right_rows = generate_random_intervals(2, 250)
    left_df = spark.createDataFrame(left_rows, INTERVAL_SCHEMA)
    right_df = spark.createDataFrame(right_rows, INTERVAL_SCHEMA).toDF(
        "key", "their_id", *THEIRS
    )
    expected = [
        (a[1], b[1])
        for a in left_rows
        for b in right_rows
        if a[0] == b[0] and periods_conflict(a[2:], b[2:])
    ]
    if condensed:
        bucketed_df = right_df.withColumn("their_id", col("their_id") % 25)
        right_df = merge_periods(bucketed_df, THEIRS, ["key", "their_id"])
        expected = {(left_id, right_id % 25) for left_id, right_id in expected}
    result_df = conflict_join(left_df, MINE, right_df, THEIRS, ["key"]).select(
        "id", "their_id"
    )
    assert collect_sorted_tuples(
        result_df.distinct() if condensed else result_df
    ) == sort_rows(expected)


def test_merge_periods_collapses_overlapping_periods_of_a_hot_key(spark):
    start = lit("2019-01-01").cast("timestamp_ntz") + expr("id * INTERVAL 1 MINUTE")
    starts_df = spark.range(10_000).select(start.alias("start"), lit(1).alias("key"))
    stays_df = starts_df.withColumn("end", expr("start + INTERVAL 2 DAYS"))
    assert merge_periods(stays_df, MINE, ["key"]).count() < 10


@pytest.mark.parametrize("most_to_list", [0, 150, 1000])
def test_earlier_conflict_counts_are_independent_of_enumeration_threshold(
    spark, monkeypatch, most_to_list
):
    monkeypatch.setattr(conflict_counts, "MOST_PERIODS_TO_LIST", most_to_list)
    periods = generate_random_intervals(3, 400)
    expected = []
    for key, row_id, *period in periods:
        conflicting_ids = [
            p[1]
            for p in periods[:row_id]
            if p[0] == key and periods_conflict(period, p[2:])
        ]
        if conflicting_ids:
            expected.append((key, row_id, len(conflicting_ids), min(conflicting_ids)))
    df = spark.createDataFrame(periods, INTERVAL_SCHEMA)
    result_df = conflict_counts.count_earlier_conflicts(df, MINE, ["key"], "id")
    assert collect_sorted_tuples(result_df) == sort_rows(expected)


def test_connected_components_with_long_path_hub_and_singletons(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    monkeypatch.setattr(graphs, "LINKS_PER_CHUNK", 200)
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(-200, 400)] + [
        (1000, n) for n in range(1001, 1400)
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)
    ]
    edges += [(5000, 5000), (5000, 5000)]
    component_ids = components(edges)
    sizes = Counter(component_ids.values())
    result_df = graphs.connected_components(
        spark.createDataFrame(edges, "node long, other long")
    )
    assert collect_sorted_tuples(result_df) == sort_rows(
        (node, c, sizes[c]) for node, c in component_ids.items()
    )


def test_find_roots_with_long_paths_and_cycles_of_varying_length(spark):
    rng = random.Random(5)
    parents = (
        {n: n + 1 for n in range(70)} | {n: n + 1 for n in range(100, 150)} | {150: 131}
    )
    parents |= {200: 200, 201: 202, 202: 201, 203: None}
    parents |= {n: rng.randrange(300, 505) for n in range(300, 500)}
    expected = []
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        if parents[path[-1]] in path:
            expected.append(
                (node, min(path[path.index(parents[path[-1]]) :]), None, True)
            )
        else:
            expected.append((node, path[-1], len(path) - 1, False))
    parents_df = spark.createDataFrame(list(parents.items()), "node long, parent long")
    assert collect_sorted_tuples(graphs.find_roots(parents_df)) == sort_rows(expected)


@pytest.mark.parametrize("most_sharing", [1.5, 100])
def test_finds_all_pairs_within_edit_distance_two(spark, monkeypatch, most_sharing):
    monkeypatch.setattr(spelling, "MOST_SHARING", most_sharing)
    rng, alphabet = random.Random(6), "ab é😀"
    texts = set()
    for block in range(40):
        word = "".join(rng.choices(alphabet, k=rng.choice([1, 2, 4, 9, 23])))
        for _ in range(rng.choice([6, 25])):
            edited = word
            for _ in range(rng.randint(0, 2)):
                pos = rng.randint(0, len(edited))
                edited = (
                    edited[:pos]
                    + rng.choice(["", *alphabet])
                    + edited[pos + rng.randint(0, 1) :]
                )
            texts.add((block, edited or word))
    expected = [
        (a[0], a[1], b[1], distance)
        for a, b in combinations(sorted(texts), 2)
        if a[0] == b[0] and (distance := edit_distance(a[1], b[1])) <= 2
    ]
    df = spark.createDataFrame(sorted(texts), "block long, text string")
    actual = collect_sorted_tuples(spelling.pairs_within_two_edits(df, ["block"]))
    assert (
        sort_rows((block, *sorted(pair), distance) for block, *pair, distance in actual)
        == expected
    )


def test_lookup_allows_aqe_skew_join_between_two_aggregations(spark, configure, capsys):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "if(id % 10 = 0, id, 1) key", "hash(id) amount"
    )
    totals_df = skewed_df.groupBy("key").agg(F.sum("amount").alias("total"))
    result_df = (
        lookup(skewed_df, totals_df, "key")
        .groupBy("key")
        .agg(F.max(expr("amount - total")))
    )
    result_df.collect()
    result_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("for_null", [[], [(None, "n")]])
def test_null_skew_lookup_matches_lookup(spark, for_null):
    keys = [None, None, 0, 1, 1, 2, 3]
    df = spark.createDataFrame([(key, "row") for key in keys], "key long, own string")
    lookup_df = spark.createDataFrame(
        [(0, "z"), (1, "a"), (2, "b"), (2, "c"), (4, "d"), *for_null],
        "key long, detail string",
    )
    result_df = null_skew_lookup(df, lookup_df, "key")
    expected_df = lookup(df, lookup_df, "key")
    assert result_df.schema == expected_df.schema
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(expected_df)


def test_null_skew_lookup_allows_aqe_skew_join_on_non_null_hot_key(
    spark, configure, capsys
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 1L, NULL) key", "hash(id) own"
    )
    result_df = null_skew_lookup(
        skewed_df, spark.range(100).selectExpr("id key", "-id detail"), "key"
    )
    assert Counter(row.detail for row in result_df.collect()) == {
        -1: 13_334,
        None: 26_666,
    }
    result_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_salted_join_spreads_hot_key_across_partitions(spark):
    left_df = spark.range(2000).selectExpr("id * 0 key", "id")
    right_df = spark.range(30).selectExpr("id * 0 key", "id other")
    joined_df = salted_join(left_df, right_df, "key", "id")
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(
            joined_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == joined_df.distinct().count() == 60_000
    assert max(partition_sizes) < 20_000


def test_apply_updates_sets_explicit_nulls_and_preserves_other_values(spark):
    target_df = spark.createDataFrame(
        [(1, "a", "x"), (2, "b", "y")], "id long, one string, two string"
    )
    updates_df = spark.createDataFrame([(1, None), (3, "c")], "id long, one string")
    assert collect_sorted_tuples(apply_updates(target_df, updates_df, "id")) == [
        (1, None, "x"),
        (2, "b", "y"),
    ]
    with pytest.raises(ValueError, match="no column three"):
        apply_updates(target_df, updates_df.withColumn("three", lit(3)), "id")


def test_replace_groups_overwrites_only_incoming_groups(spark):
    existing_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "g long, v string"
    )
    incoming_df = spark.createDataFrame([(1, "e"), (None, "f")], existing_df.schema)
    assert collect_sorted_tuples(replace_groups(existing_df, incoming_df, "g")) == [
        (None, "f"),
        (1, "e"),
        (2, "c"),
    ]


def test_surrogate_ids_skip_existing_ids(spark):
    def get_id_offsets(*existing_ids):
        existing_df = spark.createDataFrame([(key,) for key in existing_ids], "id long")
        result_df = assign_surrogate_ids(spark.range(4), "new_id", ["id"], existing_df)
        return [
            new_id - FIRST_SURROGATE_ID
            for _, new_id in collect_sorted_tuples(result_df, "id", "new_id")
        ]

    assert get_id_offsets() == get_id_offsets(None, -5, 99) == [0, 1, 2, 3]
    assert get_id_offsets(
        FIRST_SURROGATE_ID, FIRST_SURROGATE_ID + 2, FIRST_SURROGATE_ID + 2, 2**63 - 1
    ) == [1, 3, 4, 5]
