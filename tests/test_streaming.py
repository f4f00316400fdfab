"""Streaming jobs converge to the batch result regardless of micro-batch boundaries and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from stayledger.registry import discover_jobs
from stayledger.sources.schemas import TABLE_SCHEMAS
from stayledger.sources.snapshots import ROWS_PER_FILE_CONF, Draft, Snapshot
from stayledger.streaming.billing import stream_checkout_payments
from stayledger.streaming.housekeeping import (
    stream_dirty_room_alerts,
    stream_room_status,
)
from stayledger.streaming.runner import Pace
from tests.support import make_arrow_table, to_money, day, collect_sorted_tuples

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": "3"})


def append_table_file(base_dir, name, rows):
    """Append one Parquet file to a table's directory."""
    table_dir = base_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = make_arrow_table(name, rows) if isinstance(rows, list) else rows
    pq.write_table(table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def test_interval_trigger_keeps_processing_new_files(spark, tmp_path):
    source, target = tmp_path / "in", tmp_path / "out"
    status_event = {"kind": "room_status", "room_id": 1, "ts": day(1)}
    append_table_file(
        source, "desk_actions", [status_event | {"action_id": 1, "new_value": "dirty"}]
    )
    append_table_file(
        tmp_path,
        "desk_actions",
        [status_event | {"action_id": 2, "new_value": "available"}],
    )

    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while Snapshot(spark, target).version < version:
            assert not stream_future.done() and time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        trigger = Pace(interval="1 second")
        stream_future = pool.submit(
            stream_room_status, spark, source, target, pace=trigger
        )
        try:
            wait_for_version(1)
            (tmp_path / "desk_actions.parquet/0.parquet").rename(
                source / "desk_actions.parquet/1.parquet"
            )
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_tuples(stream_future.result(), "status") == [("available",)]


def test_late_payment_clears_unpaid_flag(spark, tmp_path):
    source, target = tmp_path / "in", tmp_path / "out"
    checkout = {"action_id": 1, "kind": "checkout", "folio_id": 5, "ts": day(1)}
    append_table_file(
        source, "desk_actions", [checkout, checkout | {"action_id": 2, "ts": day(90)}]
    )
    append_table_file(source, "payments", [])
    assert collect_sorted_tuples(
        stream_checkout_payments(spark, source, target), "unpaid"
    ) == [(True,), (True,)]

    payment = {
        "payment_id": 1,
        "payment_type": "inbound",
        "folio_id": 5,
        "amount": to_money(8),
    }
    append_table_file(
        source, "payments", [payment | {"create_date": day(1 + 2 / 24)}] * 2
    )
    result = stream_checkout_payments(spark, source, target)
    assert collect_sorted_tuples(result, "action_id", "amount_paid", "unpaid") == [
        (1, 8, False),
        (2, 0, True),
    ]


def test_dirty_room_alert_fires_on_timeout_and_is_retracted_by_late_event(
    spark, tmp_path
):
    source, target = tmp_path / "in", tmp_path / "out"

    def process_status_event(action_id, room_id, hour, status):
        status_event = {"action_id": action_id, "room_id": room_id, "new_value": status}
        append_table_file(
            source,
            "desk_actions",
            [status_event | {"kind": "room_status", "ts": day(hour / 24)}],
        )
        return collect_sorted_tuples(stream_dirty_room_alerts(spark, source, target))

    assert process_status_event(1, 10, 0, "dirty") == []
    assert process_status_event(2, 20, 4, "occupied") == []
    assert process_status_event(3, 20, 5, "occupied") == [(1, 10, day(0), None)]
    assert process_status_event(4, 10, 3, "available") == []


def append_hotel_activity(
    base_dir, hotel_ids: range, days: range, first_id: int, table_names: set[str]
):
    """Append test data for each hotel: one room, one folio, and daily actions, payments and bookings."""
    rows = {name: [] for name in TABLE_SCHEMAS}
    action_specs = [("search_rooms", None), ("checkout", None), ("add_day", None)]
    action_specs += [("room_status", "available"), ("room_status", "dirty")]
    for hotel_id in hotel_ids:
        id_fields = dict.fromkeys(
            ["warehouse_id", "folio_id", "room_id", "product_id"], hotel_id
        )
        rows["hotels"].append(id_fields)
        rows["folios"].append(id_fields | {"checkout_date": day(1)})
        rows["products"].append(id_fields | {"kind": "room", "active": True})
        for day_number in days:
            base_id = first_id + 10 * len(rows["payments"])
            base_row = id_fields | dict.fromkeys(
                ["ts", "create_date", "check_in", "check_out"], day(day_number)
            )
            rows["payments"].append(
                base_row | {"payment_id": base_id, "payment_type": "inbound"}
            )
            rows["bookings"] += [
                base_row | {"booking_id": base_id + n} for n in range(2)
            ]
            rows["desk_actions"] += [
                base_row | {"action_id": base_id + n, "kind": kind, "new_value": status}
                for n, (kind, status) in enumerate(action_specs)
            ]
    for name in table_names:
        append_table_file(base_dir, name, rows[name])


def measure_small_batch_io(
    spark, base_dir, monkeypatch, job_name: str, num_hotels: int
) -> tuple[int, int]:
    """Return (rows in existing files opened, rows written) for one hotel's late-arriving batch."""
    job, source, target = discover_jobs()[job_name], base_dir / "in", base_dir / "out"
    append_hotel_activity(source, range(num_hotels), range(12), 0, set(TABLE_SCHEMAS))
    job(spark, source, target)
    existing_files = set(base_dir.glob("*/*/**/*.parquet"))

    opened_files = set()
    original_read = DataFrameReader.parquet

    def track_and_read(reader, *paths):
        opened_files.update(
            file for path in paths for file in (Path(path), *Path(path).rglob("*"))
        )
        return original_read(reader, *paths)

    def unpatch_and_publish(draft, original_publish=Draft.publish):
        monkeypatch.undo()
        original_publish(draft)

    incremental_tables = (
        {"bookings"}
        if job_name == "stream_double_booking_alerts"
        else {"desk_actions", "payments"}
    )
    # Corrupt the static tables so that any read fails, preserving size and mtime so they look unchanged.
    for file in (
        source / f"{table}.parquet/0.parquet"
        for table in set(TABLE_SCHEMAS) - incremental_tables
    ):
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
        existing_files.remove(file)
    source = base_dir / "delivery" if job_name == "room_status_history" else source
    append_hotel_activity(source, range(3, 4), range(8, 9), 10**6, incremental_tables)
    monkeypatch.setattr(DataFrameReader, "parquet", track_and_read)
    monkeypatch.setattr(Draft, "publish", unpatch_and_publish)
    job(spark, source, target)
    written_files = set(target.glob("v00000002-*/**/*.parquet"))
    return tuple(
        sum(pq.read_metadata(file).num_rows for file in files)
        for files in (opened_files & existing_files, written_files)
    )


@pytest.mark.parametrize(
    "name",
    [
        "room_status_history",
        "stream_dirty_room_alerts",
        "stream_checkout_payments",
        "stream_double_booking_alerts",
        "stream_room_searches",
        "stream_stay_extensions",
        "stream_folio_balance",
    ],
)
def test_small_batch_in_fully_populated_week_has_bounded_io(
    spark, configure, tmp_path, monkeypatch, name
):
    rows_per_file, num_hotels = 250, 3000
    configure({ROWS_PER_FILE_CONF: str(rows_per_file)})
    rows_read, rows_written = measure_small_batch_io(
        spark, tmp_path, monkeypatch, name, num_hotels
    )
    # Each table has at least one row per hotel, and a full week has at least seven. A late status event
    # is the worst case for writes: its own few rows, plus one file in each of six segments across three tables.
    assert (
        0 < rows_read <= 8 * rows_per_file
        and 0 < rows_written <= 6 * rows_per_file + 10
    )


def test_stream_preserves_caller_session_config(spark, data_dir):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    original_conf = session.conf.getAll
    stream_room_status(session, data_dir / "sf0.001")
    assert session.conf.getAll == original_conf
