"""Tests for reconciling the room calendar with the folios."""

from stayledger.jobs.front_desk.stays import extend_stays
from stayledger.jobs.rooms.availability import reconcile_bookings
from stayledger.plans.merges import FIRST_SURROGATE_ID
from tests.support import (
    index_by_id,
    day,
    collect_dicts,
    read_published_table,
    stored,
    collect_sorted_tuples,
    write_extract,
)


def test_stay_extension_moves_adds_and_releases_bookings(spark, tmp_path):
    stay_dates = {"checkin_date": day(1), "checkout_date": day(3)}
    states = ["sent", None, "cancel"]
    base_booking = {"check_in": day(1), "check_out": day(3), "status": "sale"}
    source = write_extract(
        tmp_path / "in",
        folios=[
            stay_dates | {"folio_id": n, "state": state}
            for n, state in enumerate(states)
        ],
        folio_lines=[
            {"line_id": n, "kind": "room", "folio_id": folio_id, "product_id": room_id}
            | dates
            for n, (folio_id, room_id, dates) in enumerate(
                [
                    (0, 10, stay_dates),
                    (0, 11, stay_dates),
                    (1, 12, {}),
                    (2, 13, stay_dates),
                ]
            )
        ],
        bookings=[
            base_booking | {"booking_id": n, "folio_id": folio_id, "room_id": room_id}
            for n, (folio_id, room_id) in enumerate(
                [(0, 10), (1, 12), (1, 12), (2, 13), (9, 10)]
            )
        ],
        desk_actions=[{"action_id": 1, "kind": "add_day", "folio_id": 0, "ts": day(2)}],
    )
    extend_stays(spark, source, tmp_path / "out")
    outcomes_df = reconcile_bookings(
        spark, [source, tmp_path / "out"], tmp_path / "out"
    )
    assert collect_sorted_tuples(outcomes_df, "booking_id", "line_id", "outcome") == [
        (None, 1, "added"),
        (0, 0, "moved"),
        (1, 2, "kept"),
        (2, None, "released"),
        (3, None, "released"),
    ]
    bookings_df = read_published_table(spark, tmp_path / "out", "bookings")
    assert collect_sorted_tuples(
        bookings_df, "booking_id", "room_id", "check_out", "status"
    ) == [
        (0, 10, day(4), "sale"),
        (1, 12, day(3), "sale"),
        (2, 12, day(3), "cancel"),
        (3, 13, day(3), "cancel"),
        (4, 10, day(3), "sale"),
        (FIRST_SURROGATE_ID, 11, day(4), "sent"),
    ]


def test_reconciliation_applies_outcomes_and_is_idempotent(spark, extract, tmp_path):
    expected = index_by_id(stored(extract, "bookings"))
    folios = index_by_id(stored(extract, "folios"))
    outcomes_df = reconcile_bookings(spark, extract, tmp_path)
    next_id = FIRST_SURROGATE_ID
    for row in collect_dicts(outcomes_df.orderBy("line_id")):
        stay = {
            name: row[name] for name in ("room_id", "folio_id", "check_in", "check_out")
        }
        if row["outcome"] == "added":
            status = folios[row["folio_id"]]["state"]
            expected[next_id] = stay | {"booking_id": next_id, "status": status}
            next_id += 1
        else:
            is_released = row["outcome"] == "released"
            expected[row["booking_id"]].update(
                {"status": "cancel"} if is_released else stay
            )
    assert index_by_id(read_published_table(spark, tmp_path, "bookings")) == expected

    rerun_df = reconcile_bookings(spark, [extract, tmp_path], tmp_path)
    assert set(collect_sorted_tuples(rerun_df, "outcome")) == {("kept",)}
    assert index_by_id(read_published_table(spark, tmp_path, "bookings")) == expected
