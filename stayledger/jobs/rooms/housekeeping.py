"""Jobs for the housekeeping board, room status updates and status history."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.operators import housekeeping, rooms
from stayledger.operators.feeds import select_actions, count_actions_by_target
from stayledger.operators.stays import departures
from stayledger.sources.snapshots import publish_result, publishing
from stayledger.sources.tables import Source, Tables
from stayledger.streaming.status_history import (
    STATUS_HISTORY_TABLE,
    record_reports,
    filter_new_reports,
)


def room_status_board(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the housekeeping board: active rooms by status, with a room count per group."""
    board = rooms.room_status_board(Tables(spark, source).products)
    return publish_result(board, target, "room_status_board")


def mark_rooms_dirty(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Mark the rooms of departing folios as dirty. Publishes the full ``products`` table."""
    tables = Tables(spark, source)
    departing_folios = departures(tables.desk_actions, tables.folios)
    dirty_rooms = rooms.mark_rooms_dirty(
        departing_folios, tables.folio_lines, tables.products
    )
    if target:
        publish_result(
            rooms.update_rooms(tables.products, dirty_rooms, "status", "color"),
            target,
            "products",
        )
    return dirty_rooms


def toggle_room_status(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply ``toggle_room`` actions: available becomes occupied; occupied or dirty, available.

    Publishes the full ``products`` table together with ``applied_actions``.
    """
    tables = Tables(spark, source)
    actions = tables.pending_actions()
    toggle_counts = count_actions_by_target(actions, "toggle_room", "room_id")
    toggled = rooms.toggle_room_status(toggle_counts, tables.products)
    if target:
        statuses = toggled.withColumnRenamed("status_after", "status")
        with publishing(spark, target) as out:
            out.replace(
                "products", rooms.update_rooms(tables.products, statuses, "status")
            )
            tables.record_applied(select_actions(actions, "toggle_room"), out)
    return toggled


def room_status_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build each room's status intervals, with start and end times, from status reports.

    Reports not yet recorded in the target are merged into its ``room_status_history``. A
    late-arriving report splits or shifts the intervals it falls in.
    """
    reports = housekeeping.status_reports(Tables(spark, source).desk_actions).distinct()
    if target:
        with publishing(spark, target) as out:
            record_reports(filter_new_reports(reports, out), out)
        intervals = out.read(STATUS_HISTORY_TABLE)
    else:
        intervals = housekeeping.build_status_intervals(reports)
    return intervals.select(
        "room_id", "spell_no", "status", "valid_from", "valid_to", "reports"
    )


def housekeeping_turnaround(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Measure how long rooms stay dirty before they are available again, by hotel and month."""
    tables = Tables(spark, source)
    intervals = housekeeping.build_status_intervals(
        housekeeping.status_reports(tables.desk_actions).distinct()
    )
    turnaround_times = housekeeping.housekeeping_turnaround(intervals, tables.products)
    return publish_result(turnaround_times, target, "housekeeping_turnaround")
