"""Streaming jobs for room searches, stay extensions and double-booking alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, lit, struct

from stayledger.functions.columns import coalesce_zero
from stayledger.operators.availability import (
    BOOKING_PERIOD,
    SEARCH_PERIOD,
    active_bookings,
    free_room_counts,
    room_searches,
)
from stayledger.operators.feeds import count_actions_by_target
from stayledger.operators.rooms import select_rooms
from stayledger.operators.stays import extend_stays
from stayledger.plans.conflict_counts import count_earlier_conflicts
from stayledger.plans.joins import lookup
from stayledger.plans.lineage import checkpointed
from stayledger.sources.segments import (
    TableLayout,
    Reach,
    period_segment,
    overlapping_segments,
)
from stayledger.sources.snapshots import Draft
from stayledger.sources.tables import Source, Tables
from stayledger.streaming.runner import AVAILABLE_NOW, LiveTable, Pace, run_stream

SEARCHED_BOOKINGS_TABLE = "searched_bookings"
SEARCHED_ROOMS_TABLE = "searched_rooms"
PLANNED_STAYS_TABLE = "planned_stays"
LATE_HOURS_TABLE = "late_hours"
ROOM_CLAIMS_TABLE = "room_claims"

SEARCH_RESULTS_TABLE = LiveTable(
    "live_search_answers",
    "action_id bigint, rooms bigint, free_rooms bigint, lowest_price decimal(18,2)",
    key=["action_id"],
)
EXTENSIONS_TABLE = LiveTable(
    "live_stay_extensions",
    "folio_id bigint, days_added bigint, checkout_date timestamp_ntz, nights bigint",
    key=["folio_id"],
)
ALERTS_TABLE = LiveTable(
    "live_double_booking_alerts",
    "booking_id bigint, room_id bigint, conflicts bigint, first_booking_id bigint",
    key=["booking_id"],
)


def stream_room_searches(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Process each room search once, computing the number of free rooms and their lowest price.

    Rooms and bookings are copied to the target, clustered by hotel (with bookings partitioned by
    date), and refreshed whenever a run detects changed source files. Each micro-batch reads only
    the hotels and dates in its searches.
    """
    tables = Tables(spark, source)
    fingerprint = tables.fingerprint("bookings", "products")
    rooms = tables.products.where(col("kind") == "room")
    room_hotels = select_rooms(rooms).select("room_id", "warehouse_id")
    claims = lookup(
        _select_room_claims(tables.bookings), room_hotels, "room_id", "inner"
    )

    def process_searches(batch_df: DataFrame, out: Draft) -> None:
        out.mirror(
            SEARCHED_ROOMS_TABLE, rooms, TableLayout("warehouse_id"), fingerprint
        )
        bookings_layout = TableLayout("warehouse_id", period_segment(BOOKING_PERIOD))
        out.mirror(SEARCHED_BOOKINGS_TABLE, claims, bookings_layout, fingerprint)
        staged_df = SEARCH_RESULTS_TABLE.staged(batch_df, out)
        bounds = Reach.of(
            staged_df, "warehouse_id", overlapping_segments(staged_df, SEARCH_PERIOD)
        )
        candidate_rooms = out.read_near(SEARCHED_ROOMS_TABLE, Reach(bounds.ranges))
        candidate_bookings = out.read_near(SEARCHED_BOOKINGS_TABLE, bounds).drop(
            "warehouse_id"
        )
        SEARCH_RESULTS_TABLE.extend(
            free_room_counts(staged_df, candidate_rooms, candidate_bookings), out
        )

    searches = room_searches(tables.stream("desk_actions", pace.files_per_batch))
    return run_stream(SEARCH_RESULTS_TABLE, searches, target, pace, process_searches)


def stream_stay_extensions(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Extend check-out dates as ``add_day`` actions arrive, applying each exactly once.

    Folio dates are copied to the target and clustered by id, so each micro-batch reads only the id
    ranges its actions reference.
    """
    tables = Tables(spark, source)
    fingerprint = tables.fingerprint("folios", "hotels")
    stays = tables.folios.select("folio_id", "warehouse_id", *SEARCH_PERIOD)
    thresholds = tables.hotels.select("warehouse_id", "additional_hours")

    def apply_extensions(action_counts: DataFrame, out: Draft) -> None:
        out.mirror(PLANNED_STAYS_TABLE, stays, TableLayout("folio_id"), fingerprint)
        out.mirror(
            LATE_HOURS_TABLE, thresholds, TableLayout("warehouse_id"), fingerprint
        )
        staged_df = EXTENSIONS_TABLE.staged(action_counts, out)
        folios = out.read_near(PLANNED_STAYS_TABLE, Reach.of(staged_df, "folio_id"))
        hotels = out.read_near(LATE_HOURS_TABLE, Reach.of(folios, "warehouse_id"))
        extended_folios = extend_stays(staged_df, folios, hotels).folios
        days_added = col("presses").alias("days_added")
        EXTENSIONS_TABLE.upsert(
            extended_folios.select("folio_id", days_added, "checkout_date", "nights"),
            out,
        )

    actions = tables.stream("desk_actions", pace.files_per_batch)
    return run_stream(
        EXTENSIONS_TABLE,
        count_actions_by_target(actions, "add_day", "folio_id"),
        target,
        pace,
        apply_extensions,
    )


def stream_double_booking_alerts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Raise an alert for each booking that overlaps one with a lower id in the same room."""
    bookings = Tables(spark, source).stream("bookings", pace.files_per_batch)
    return run_stream(
        ALERTS_TABLE,
        _select_room_claims(bookings),
        target,
        pace,
        _update_double_booking_alerts,
    )


def _select_room_claims(bookings: DataFrame) -> DataFrame:
    assigned_bookings = active_bookings(bookings).where(col("room_id").isNotNull())
    return assigned_bookings.select("booking_id", "room_id", *BOOKING_PERIOD, "status")


def _update_double_booking_alerts(claims: DataFrame, out: Draft) -> None:
    """Add the conflicts introduced by a micro-batch to the alerts table.

    The delta is the conflicts among the new bookings and the existing bookings that may overlap
    them, minus the conflicts among those existing bookings alone.
    """
    staged_df = ALERTS_TABLE.staged(claims, out)
    signed_bookings = staged_df.withColumn("sign", lit(1))
    if ROOM_CLAIMS_TABLE in out:
        segments = overlapping_segments(staged_df, BOOKING_PERIOD)
        existing_bookings = out.read_near(
            ROOM_CLAIMS_TABLE, Reach.of(staged_df, "room_id", segments)
        )
        signed_candidates = _find_overlap_candidates(
            existing_bookings, staged_df
        ).withColumn("sign", explode(lit([1, -1])))
        signed_bookings = signed_bookings.unionByName(signed_candidates)
    out.extend(
        ROOM_CLAIMS_TABLE,
        staged_df,
        TableLayout("room_id", period_segment(BOOKING_PERIOD)),
    )
    new_conflicts = checkpointed(
        count_earlier_conflicts(
            signed_bookings, BOOKING_PERIOD, ["room_id", "sign"], "booking_id"
        )
        .groupBy("booking_id", "room_id")
        .agg(
            F.sum(col("sign") * col("conflicts")).alias("conflicts"),
            F.min("first_id").alias("first_booking_id"),
        )
        .where(col("conflicts") > 0)
    )
    existing_alerts = new_conflicts.limit(0)
    if ALERTS_TABLE.name in out:
        existing_alerts = out.read_near(
            ALERTS_TABLE.name, ALERTS_TABLE.filing().reach_of(new_conflicts)
        )
    previous_values = existing_alerts.select(
        "booking_id", struct("conflicts", "first_booking_id").alias("before")
    )
    alerts = new_conflicts.join(previous_values, "booking_id", "left").withColumns(
        {
            "conflicts": col("conflicts") + coalesce_zero("before.conflicts"),
            "first_booking_id": least("first_booking_id", "before.first_booking_id"),
        }
    )
    ALERTS_TABLE.upsert(alerts.drop("before"), out)


def _find_overlap_candidates(
    existing_bookings: DataFrame, new_bookings: DataFrame
) -> DataFrame:
    """Return existing bookings that overlap the overall time range of their room's new bookings."""
    start = least(*BOOKING_PERIOD)
    end = greatest(*BOOKING_PERIOD)
    time_ranges = new_bookings.groupBy("room_id").agg(
        F.min(start).alias("from"), F.max(end).alias("to")
    )
    return (
        lookup(existing_bookings, time_ranges, "room_id", "inner")
        .where((start <= col("to")) & (end >= col("from")))
        .select(existing_bookings.columns)
    )
