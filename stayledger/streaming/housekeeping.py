"""Streaming room statuses and overdue-cleaning alerts, updated from housekeeping reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from stayledger.functions.dates import epoch_seconds, hours_interval, timestamp_literal
from stayledger.operators.housekeeping import status_reports
from stayledger.sources.segments import LEAST_ID, TableLayout, Reach
from stayledger.sources.snapshots import Draft
from stayledger.sources.tables import Source, Tables
from stayledger.streaming.runner import AVAILABLE_NOW, LiveTable, Pace, run_stream
from stayledger.streaming.status_history import KEY_COLUMNS, record_reports

# A room that stays dirty for longer than this raises an alert.
CLEANING_HOURS = 4

LATEST_REPORT_TABLE = "latest_status_report"
PENDING_ROOMS_TABLE = "rooms_waiting_for_cleaning"

# Many rooms may be due in the same second, so the clustering key is salted with a sub-second tick.
_TICKS_PER_SECOND = 1 << 16

STATUSES_TABLE = LiveTable(
    "live_room_statuses",
    "room_id bigint, status string, status_at timestamp_ntz, action_id bigint",
    key=["room_id"],
)
ALERTS_TABLE = LiveTable(
    "live_dirty_room_alerts",
    "action_id bigint, room_id bigint, dirty_since timestamp_ntz, cleared_at timestamp_ntz",
    key=KEY_COLUMNS,
    dated_by="dirty_since",
)


def stream_room_status(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain each room's latest reported status; a late report never overwrites a newer one."""
    reports = status_reports(
        Tables(spark, source).stream("desk_actions", pace.files_per_batch)
    )
    latest_report = F.max(struct(col("ts").alias("status_at"), "action_id", "status"))
    statuses = (
        reports.groupBy("room_id")
        .agg(latest_report.alias("newest"))
        .select("room_id", "newest.*")
    )
    return run_stream(STATUSES_TABLE, statuses, target, pace)


def stream_dirty_room_alerts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Raise an alert for each interval in which a room stayed dirty for more than four hours.

    The maximum event time across all rooms is used as the current time, so rooms with no further
    reports are also detected. A late report can retract an alert.
    """
    reports = status_reports(
        Tables(spark, source).stream("desk_actions", pace.files_per_batch)
    )
    return run_stream(
        ALERTS_TABLE,
        reports.dropDuplicates(["action_id"]),
        target,
        pace,
        _update_dirty_room_alerts,
    )


def _update_dirty_room_alerts(reports: DataFrame, out: Draft) -> None:
    """Check the intervals rebuilt by a micro-batch and those that became due since the last one.

    Dirty rooms that are not yet overdue are stored in a pending table clustered by deadline.
    """
    stored_reports, changes = record_reports(reports, out, prefix="watched_")
    max_ts_expr = greatest(
        F.max("ts"), timestamp_literal(out.marks.get(LATEST_REPORT_TABLE))
    )
    max_event_time, max_epoch_seconds = stored_reports.agg(
        max_ts_expr.cast("string"), epoch_seconds(max_ts_expr)
    ).first()
    out.marks[LATEST_REPORT_TABLE] = max_event_time

    outdated, candidates = map(_dirty_intervals, changes)
    pending_to_remove = outdated
    if PENDING_ROOMS_TABLE in out and max_event_time:
        due_bounds = Reach([(LEAST_ID, (max_epoch_seconds + 1) * _TICKS_PER_SECOND)])
        due_intervals = out.read_near(PENDING_ROOMS_TABLE, due_bounds).drop("due")
        candidates = candidates.unionByName(
            due_intervals.join(outdated, KEY_COLUMNS, "left_anti")
        )
        pending_to_remove = outdated.unionByName(due_intervals)
    deadline = col("dirty_since") + hours_interval(CLEANING_HOURS)
    is_overdue = coalesce("cleared_at", timestamp_literal(max_event_time)) > deadline
    ALERTS_TABLE.upsert(candidates.where(is_overdue), out, remove=outdated)

    def to_pending_rows(spells: DataFrame) -> DataFrame:
        salt = pmod(xxhash64("room_id"), lit(_TICKS_PER_SECOND))
        due_key = epoch_seconds(deadline) * _TICKS_PER_SECOND + salt
        return spells.where(isnull("cleared_at")).withColumn("due", due_key)

    out.upsert(
        PENDING_ROOMS_TABLE,
        to_pending_rows(candidates.where(~is_overdue)),
        KEY_COLUMNS,
        TableLayout("due"),
        to_pending_rows(pending_to_remove),
    )


def _dirty_intervals(spells: DataFrame) -> DataFrame:
    return spells.where(col("status") == "dirty").select(
        "action_id",
        "room_id",
        col("valid_from").alias("dirty_since"),
        col("valid_to").alias("cleared_at"),
    )
