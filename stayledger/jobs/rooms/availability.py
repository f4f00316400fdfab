"""Jobs for room availability and for detecting and resolving booking conflicts."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.operators import availability, room_calendar, seating
from stayledger.operators.feeds import count_actions_by_target
from stayledger.plans.lineage import checkpointed
from stayledger.sources.snapshots import publish_result
from stayledger.sources.tables import Source, Tables


def quote_stays(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Return the billable nights and the hotel's available rooms for each room search."""
    tables = Tables(spark, source)
    searches = _extract_searches(tables)
    quotes = availability.quote_stays(
        searches, tables.hotels, tables.products, tables.bookings
    )
    return publish_result(quotes, target, "stay_quotes")


def available_rooms(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Return one row per search and available room, with its list price, for the room picker."""
    tables = Tables(spark, source)
    searches = _extract_searches(tables)
    available = availability.available_rooms(searches, tables.products, tables.bookings)
    return publish_result(available, target, "available_rooms")


def cheapest_free_rooms(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Count the available rooms and find the cheapest one per search and room type."""
    tables = Tables(spark, source)
    searches = _extract_searches(tables)
    offers = availability.cheapest_free_rooms(
        searches, tables.products, tables.bookings
    )
    return publish_result(offers, target, "cheapest_free_rooms")


def booking_conflicts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """List the bookings that conflict with each room search."""
    tables = Tables(spark, source)
    searches = _extract_searches(tables)
    conflicts = availability.booking_conflicts(
        searches, tables.products, tables.bookings
    )
    return publish_result(conflicts, target, "booking_conflicts")


def double_bookings(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Find pairs of active bookings that overlap for the same room."""
    pairs = availability.double_bookings(Tables(spark, source).bookings)
    return publish_result(pairs, target, "double_bookings")


def extension_conflicts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Find requested extensions that would overlap another guest's booking of the same room."""
    tables = Tables(spark, source)
    extension_counts = count_actions_by_target(
        tables.pending_actions(), "add_day", "folio_id"
    )
    conflicts = availability.extension_conflicts(
        extension_counts, tables.folios, tables.folio_lines, tables.bookings
    )
    return publish_result(conflicts, target, "extension_conflicts")


def assign_rooms(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Resolve double bookings by reassigning guests to an available room of the same type, if any."""
    tables = Tables(spark, source)
    assignments = seating.assign_rooms(tables.bookings, tables.products)
    return publish_result(assignments, target, "room_assignments")


def reconcile_bookings(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Reconcile the room calendar with the folios by moving, adding and releasing bookings.

    Publishes the full ``bookings`` table. The job is idempotent: rerunning it on that output
    reports every booking as ``kept``.
    """
    tables = Tables(spark, source)
    outcomes = room_calendar.reconcile_bookings(
        tables.folio_lines, tables.folios, tables.bookings
    )
    if target:
        outcomes = checkpointed(outcomes)
        updated_bookings = room_calendar.apply_booking_reconciliation(
            tables.bookings, outcomes, tables.ids_in_use("bookings")
        )
        publish_result(updated_bookings, target, "bookings")
    return outcomes.drop("state")


def _extract_searches(tables: Tables) -> DataFrame:
    """Extract room searches from the action feed, checkpointed because several steps reuse them."""
    return checkpointed(availability.room_searches(tables.desk_actions))
