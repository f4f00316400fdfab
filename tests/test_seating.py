"""Compare room assignment with a reference implementation that assigns bookings sequentially."""

import pytest

from stayledger.jobs.rooms.availability import assign_rooms
from stayledger.operators import seating
from stayledger.sources.tables import Tables
from tests.support import index_by_id, sort_rows, stored, collect_sorted_tuples


def expected_seat_assignments(extract_dir) -> list[tuple]:
    rooms = {
        room_id: row
        for room_id, row in index_by_id(stored(extract_dir, "products")).items()
        if row["kind"] == "room" and row["warehouse_id"] is not None
    }
    sorted_bookings = sorted(
        (row["check_in"], row["booking_id"], row["check_out"], row["room_id"])
        for row in stored(extract_dir, "bookings")
        if row["status"] != "cancel" and row["room_id"] in rooms
        if row["check_in"] and row["check_out"] and row["check_in"] <= row["check_out"]
    )
    pool_by_room = {
        room_id: (room["warehouse_id"], room["category"])
        for room_id, room in rooms.items()
    }
    occupied_until, assignments = {}, []
    for check_in, booking_id, check_out, requested_id in sorted_bookings:
        available_ids = [
            room_id
            for room_id, room in rooms.items()
            if room["active"] and pool_by_room[room_id] == pool_by_room[requested_id]
            if room_id not in occupied_until or occupied_until[room_id] < check_in
        ]
        assigned_id = (
            requested_id
            if requested_id in available_ids
            else min(available_ids, default=None)
        )
        occupied_until[assigned_id] = check_out
        outcome = (
            "unseated"
            if assigned_id is None
            else "kept" if assigned_id == requested_id else "moved"
        )
        assignments.append((booking_id, assigned_id, outcome))
    return sort_rows(assignments)


def test_rooms_are_assigned_in_check_in_order(spark, extract):
    expected = expected_seat_assignments(extract)
    assert {outcome for _, _, outcome in expected} == {"kept", "moved", "unseated"}
    assert collect_sorted_tuples(assign_rooms(spark, extract)) == expected


@pytest.mark.parametrize("bookings_per_wave", [6, 20])
def test_batched_assignment_matches_sequential_reference(
    spark, awkward, bookings_per_wave
):
    tables = Tables(spark, awkward)
    assignments_df = seating.assign_rooms(
        tables.bookings, tables.products, bookings_per_wave
    )
    assert collect_sorted_tuples(assignments_df) == expected_seat_assignments(awkward)
