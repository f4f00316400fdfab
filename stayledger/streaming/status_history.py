"""Persisted room status history, updated incrementally from new reports.

Reports are partitioned by week and status intervals by the week they ended; both are clustered by
room. Open intervals, one per room, are stored in a dedicated final segment. A micro-batch reads
only the files covering its rooms and skips segments before its earliest week.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from stayledger.operators.housekeeping import (
    StatusIntervalChanges,
    merge_status_reports,
    build_status_intervals,
)
from stayledger.sources.segments import (
    NUM_WEEK_SEGMENTS,
    TableLayout,
    Reach,
    collect_segments,
    week_of,
)
from stayledger.sources.snapshots import Draft

REPORTS_TABLE = "room_status_reports"
STATUS_HISTORY_TABLE = "room_status_history"

CURRENT_SEGMENT = NUM_WEEK_SEGMENTS

# A report is keyed by its action id, and an interval by the action id of its first report.
KEY_COLUMNS = ["action_id"]


def filter_new_reports(reports: DataFrame, out: Draft) -> DataFrame:
    """Return the reports that are not already in the history."""
    if REPORTS_TABLE not in out:
        return reports
    return reports.join(
        out.read_near(REPORTS_TABLE, _weekly_layout().reach_of(reports)),
        KEY_COLUMNS,
        "left_anti",
    )


def record_reports(
    new_reports: DataFrame, out: Draft, prefix: str = ""
) -> tuple[DataFrame, StatusIntervalChanges]:
    """Append reports known to be new and rebuild the status intervals they affect.

    Returns the stored reports and the interval changes. Jobs that share a folder use a table name
    ``prefix`` to keep their histories separate.
    """
    reports_table = prefix + REPORTS_TABLE
    history_table = prefix + STATUS_HISTORY_TABLE
    stored_reports = out.extend(reports_table, new_reports, _weekly_layout())
    if history_table in out:
        segments = range(
            min(
                collect_segments(stored_reports, week_of("ts")), default=CURRENT_SEGMENT
            ),
            CURRENT_SEGMENT + 1,
        )
        bounds = Reach.of(stored_reports, "room_id", segments)
        recent_dfs = (
            out.read_near(name, bounds) for name in (history_table, reports_table)
        )
        outdated, rebuilt = merge_status_reports(*recent_dfs, stored_reports)
    else:
        rebuilt = build_status_intervals(stored_reports)
        outdated = rebuilt.limit(0)
    end_segment = when(col("valid_to").isNull(), CURRENT_SEGMENT).otherwise(
        week_of("valid_to")
    )
    stored_intervals = out.upsert(
        history_table,
        rebuilt,
        KEY_COLUMNS,
        TableLayout("room_id", end_segment),
        remove=outdated,
    )
    return stored_reports, StatusIntervalChanges(outdated, stored_intervals)


def _weekly_layout() -> TableLayout:
    return TableLayout("room_id", week_of("ts"))
