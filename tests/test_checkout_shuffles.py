"""Tests that checkout matching has bounded shuffle volume and is independent of batch boundaries."""

import random

import pytest

from stayledger.streaming.billing import stream_checkout_payments
from tests.support import (
    to_money,
    day,
    sort_rows,
    shuffle_writes,
    collect_sorted_tuples,
)
from tests.test_streaming import append_table_file


@pytest.fixture(autouse=True)
def shuffled_joins(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def checkout(action_id, folio_id, ts):
    return {"action_id": action_id, "kind": "checkout", "folio_id": folio_id, "ts": ts}


def payment(payment_id, folio_id, ts, amount=to_money(1)):
    fields = {
        "payment_type": "inbound",
        "folio_id": folio_id,
        "create_date": ts,
        "amount": amount,
    }
    return {"payment_id": payment_id, **fields}


def test_shuffle_volume_per_batch_is_bounded(spark, tmp_path):
    source = tmp_path / "in"
    target = tmp_path / "out"
    folio_ids = range(1000)
    append_table_file(
        source, "desk_actions", [checkout(n, n, day(n % 7)) for n in folio_ids]
    )
    append_table_file(source, "payments", [])
    with shuffle_writes(spark) as first_writes:
        stream_checkout_payments(spark, source, target)

    append_table_file(
        source, "payments", [payment(n, n, day(n % 7)) for n in folio_ids]
    )
    with shuffle_writes(spark) as second_writes:
        result_df = stream_checkout_payments(spark, source, target)

    assert collect_sorted_tuples(result_df) == [
        (n, n, day(n % 7), 1, 1, False) for n in folio_ids
    ]
    assert 0 < sum(write.rows for write in first_writes) < 7 * len(folio_ids)
    assert 0 < sum(write.rows for write in second_writes) < 15 * len(folio_ids)


def test_first_batch_shuffles_only_rows_needed_for_matching(spark, tmp_path):
    source, folio_ids = tmp_path / "in", range(1000)
    append_table_file(
        source, "desk_actions", [checkout(n, n, day(1)) for n in folio_ids]
    )
    # Payment ids may collide with checkout ids, and most of these payments have a null folio id.
    append_table_file(
        source,
        "payments",
        [payment(n, None if n else 0, day(1)) for n in folio_ids] * 2,
    )
    with shuffle_writes(spark) as writes:
        result_df = stream_checkout_payments(spark, source, tmp_path / "out")

    unpaid = [(n, n, day(1), 0, 0, True) for n in folio_ids[1:]]
    assert collect_sorted_tuples(result_df) == [(0, 0, day(1), 1, 1, False), *unpaid]
    # One shuffle to deduplicate, one to write the log, two to compute totals, one to write the table.
    assert 0 < sum(write.rows for write in writes) < 5.5 * len(folio_ids)


def test_matches_late_and_edge_case_rows_across_day_and_week_boundaries(
    spark, like_a_cluster, tmp_path
):
    source = tmp_path / "in"
    target = tmp_path / "out"
    rng = random.Random(3)
    # Use whole hours around the start of a week, so many rows fall exactly on the match window's edge.
    timestamps = [None] * 8 + [day(hour / 24) for hour in range(30, 90)]
    folio_ids = [None, *[1] * 5, *range(2, 20)]
    amounts = [None, to_money(1), to_money("2.50")]
    checkouts = [
        checkout(n, rng.choice(folio_ids), rng.choice(timestamps)) for n in range(200)
    ]
    payments = [
        payment(n, *map(rng.choice, (folio_ids, timestamps, amounts)))
        for n in range(400)
    ]

    def is_within_window(left, right):
        return (
            left == right
            if None in (left, right)
            else abs(left - right) <= day(2 / 24) - day(0)
        )

    def build_expected_row(action, received_payments):
        paid = [
            row["amount"] or 0
            for row in received_payments
            if row["folio_id"] == action["folio_id"]
            and is_within_window(row["create_date"], action["ts"])
        ]
        return (
            action["action_id"],
            action["folio_id"],
            action["ts"],
            len(paid),
            sum(paid),
            not paid,
        )

    # The first batch is empty, and later batches overlap so that some rows are redelivered.
    for start, end in [(0, 0), (0, 170), (160, 190), (185, 200)]:
        append_table_file(source, "desk_actions", checkouts[start:end] * 2)
        append_table_file(source, "payments", payments[2 * start : 2 * end] * 2)
        with_folio = [row for row in checkouts[:end] if row["folio_id"] is not None]
        expected = sort_rows(
            build_expected_row(row, payments[: 2 * end]) for row in with_folio
        )
        assert (
            collect_sorted_tuples(stream_checkout_payments(spark, source, target))
            == expected
        )
