"""Room status history derived from housekeeping reports."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from stayledger.functions.columns import null_safe_not_equal, coalesce_zero
from stayledger.functions.dates import month_start, seconds_between
from stayledger.functions.states import ROOM_STATUSES
from stayledger.plans.joins import lookup
from stayledger.plans.lineage import checkpointed
from stayledger.plans.merges import union_all
from stayledger.plans.ordered import (
    Ordered,
    next_non_null,
    row_position,
    previous_non_null,
    with_window_measures,
    total,
)


class StatusIntervalChanges(NamedTuple):
    """Status intervals to delete from the history, and the intervals that replace them."""

    outdated: DataFrame
    rebuilt: DataFrame


def status_reports(desk_actions: DataFrame) -> DataFrame:
    """Return the feed rows that report a valid room ``status``, without deduplicating them."""
    return desk_actions.where(
        (col("kind") == "room_status")
        & col("room_id").isNotNull()
        & col("new_value").isin(*ROOM_STATUSES)
    ).select("action_id", "room_id", "ts", col("new_value").alias("status"))


def build_status_intervals(reports: DataFrame) -> DataFrame:
    """Collapse consecutive reports of the same status into one interval with its ``next_status``.

    ``reports`` must already be deduplicated.
    """
    interval_starts = (
        Ordered.of(reports, ["room_id"], ["ts", "action_id"])
        .scan(before=previous_non_null("status"), remaining=row_position(from_end=True))
        .where(null_safe_not_equal("status", col("before")))
        .scan(
            next=next_non_null(struct("ts", "status", "remaining")),
            spell_no=row_position(),
        )
    )
    return interval_starts.rows.select(
        "room_id",
        "spell_no",
        "status",
        col("ts").alias("valid_from"),
        col("next.ts").alias("valid_to"),
        (col("remaining") - coalesce_zero("next.remaining")).alias("reports"),
        "action_id",
        col("next.status").alias("next_status"),
    )


def merge_status_reports(
    intervals: DataFrame, reports: DataFrame, new_reports: DataFrame
) -> StatusIntervalChanges:
    """Compute the incremental changes that ``new_reports`` make to the existing ``intervals``.

    Each room's history is rebuilt only from the interval containing its earliest new report. That
    is the current interval, unless the report arrived late. ``reports`` must include the new ones.
    Neither it nor ``intervals`` needs rows that ended before the earliest new report: the start of
    the overlapping interval acts as a seed row representing all of its earlier reports.
    """
    batch_stats = new_reports.groupBy("room_id").agg(
        F.min("ts").alias("earliest"), count("*").alias("new")
    )
    earliest_ts = col("earliest")
    new_count = col("new")
    outdated = checkpointed(
        lookup(intervals, batch_stats, "room_id", "inner").where(
            col("valid_to").isNull() | (col("valid_to") >= earliest_ts)
        )
    )
    starts_before_batch = col("valid_from") < earliest_ts
    seed_reports = outdated.where(starts_before_batch).withColumnRenamed(
        "valid_from", "ts"
    )
    recent_reports = lookup(reports, batch_stats, "room_id", "inner").where(
        col("ts") >= earliest_ts
    )
    replay_reports = checkpointed(
        union_all(recent_reports, seed_reports).select(reports.columns)
    )

    outdated_stats = outdated.groupBy("room_id").agg(
        (F.min("spell_no") - 1).alias("spells_kept"),
        (F.sum("reports") + F.max(new_count)).alias("due"),
    )
    offsets = outdated_stats.join(replay_reports.groupBy("room_id").count(), "room_id")
    omitted_count = when(col("spell_no") == 1, col("due") - col("count"))
    rebuilt = lookup(
        build_status_intervals(replay_reports), offsets, "room_id"
    ).withColumns(
        {
            "spell_no": col("spell_no") + coalesce_zero("spells_kept"),
            "reports": col("reports") + coalesce_zero(omitted_count),
        }
    )
    return StatusIntervalChanges(
        outdated.select(intervals.columns), rebuilt.select(intervals.columns)
    )


def housekeeping_turnaround(intervals: DataFrame, products: DataFrame) -> DataFrame:
    """Compute exact quantiles of dirty-to-available room turnaround time per hotel and month."""
    group_keys = ["warehouse_id", "month"]
    cleanings = intervals.where(
        (col("status") == "dirty") & (col("next_status") == "available")
    )
    room_hotels = products.select(col("product_id").alias("room_id"), "warehouse_id")
    duration_counts = (
        lookup(cleanings, room_hotels, "room_id")
        .groupBy(
            "warehouse_id",
            month_start("valid_from").alias("month"),
            seconds_between("valid_from", "valid_to").alias("seconds"),
        )
        .agg(count("*").alias("times"))
    )
    cumulative_counts = with_window_measures(
        checkpointed(duration_counts),
        group_keys,
        ["seconds"],
        up_to=total("times"),
        from_here=total("times", looks_ahead=True),
    )
    total_count = col("up_to") + col("from_here") - col("times")

    def percentile(percent: int) -> Column:
        return F.min(when(col("up_to") * 100 >= total_count * percent, col("seconds")))

    return cumulative_counts.groupBy(*group_keys).agg(
        F.sum("times").alias("cleanings"),
        percentile(50).alias("median_seconds"),
        percentile(90).alias("p90_seconds"),
        F.max("seconds").alias("max_seconds"),
    )
