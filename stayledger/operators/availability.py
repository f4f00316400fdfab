"""Room availability and booking conflict detection.

Two periods conflict if an endpoint of either lies within the other. Bounds are inclusive, so stays
that share only an endpoint also conflict. Housekeeping status and capacity are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    flatten,
    greatest,
    inline,
    least,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from stayledger.functions.columns import null_safe_not_equal, is_true, coalesce_zero
from stayledger.functions.dates import add_days, seconds_between
from stayledger.operators.feeds import select_actions
from stayledger.operators.rooms import select_rooms
from stayledger.operators.stays import rented_rooms, stay_duration
from stayledger.plans.joins import lookup, salted_join
from stayledger.plans.periods import (
    Period,
    merge_periods,
    conflict_join,
    conflict_self_join,
)

BOOKING_PERIOD = Period("check_in", "check_out")
SEARCH_PERIOD = Period("checkin_date", "checkout_date")

# Rooms are grouped into pages of 64 consecutive ids, so each page's bitmask fits in one long.
PAGE_BITS = 6


def active_bookings(bookings: DataFrame) -> DataFrame:
    """Return bookings that are not cancelled. A null status counts as active."""
    return bookings.where(null_safe_not_equal("status", "cancel"))


def room_searches(desk_actions: DataFrame) -> DataFrame:
    """Return one row per room search. Null dates default to the search timestamp."""
    with_default_dates = desk_actions.withColumns(
        {date: coalesce(date, "ts") for date in SEARCH_PERIOD}
    )
    return select_actions(
        with_default_dates, "search_rooms", "warehouse_id", *SEARCH_PERIOD
    )


def booking_conflicts(
    searches: DataFrame, products: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Join each search to the active bookings in its hotel that conflict with its period."""
    rooms = select_rooms(products).select("room_id", "warehouse_id")
    room_bookings = lookup(active_bookings(bookings), rooms, "room_id", "inner")
    return conflict_join(
        searches, SEARCH_PERIOD, room_bookings, BOOKING_PERIOD, ["warehouse_id"]
    ).select("action_id", "booking_id", "room_id")


def room_availability_pages(
    searches: DataFrame,
    products: DataFrame,
    bookings: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the room count and ``free`` rooms per search and page of its hotel's active rooms.

    A page holds up to 64 ``(room_id, list_price)`` structs for rooms with the same ``by`` values.
    Searches join to pages instead of individual rooms, and booked rooms are encoded as a bitmask.
    """
    rooms = select_rooms(products).where("active")
    page = shiftright("room_id", PAGE_BITS).alias("page")
    pages = rooms.groupBy("warehouse_id", *by, page).agg(
        collect_list(struct("room_id", "list_price")).alias("listed")
    )
    booked_periods = lookup(
        merge_periods(active_bookings(bookings), BOOKING_PERIOD, ["room_id"]),
        rooms.select("room_id", "warehouse_id"),
        "room_id",
        "inner",
    )
    booked_bitmasks = (
        conflict_join(
            searches, SEARCH_PERIOD, booked_periods, BOOKING_PERIOD, ["warehouse_id"]
        )
        .groupBy("action_id", page)
        .agg(bit_or(_room_bitmask(col("room_id"))).alias("taken"))
    )

    def is_free(room: Column) -> Column:
        return coalesce_zero("taken").bitwiseAND(_room_bitmask(room["room_id"])) == 0

    search_keys = searches.select("action_id", "warehouse_id")
    return (
        salted_join(search_keys, pages, "warehouse_id", spread_by="action_id")
        .join(booked_bitmasks, ["action_id", "page"], "left")
        .select(
            "action_id",
            *by,
            size("listed").alias("rooms"),
            F.filter("listed", is_free).alias("free"),
        )
    )


def available_rooms(
    searches: DataFrame, products: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Return one row per search and free room, with the room's list price."""
    return room_availability_pages(searches, products, bookings).select(
        "action_id", inline("free")
    )


def quote_stays(
    searches: DataFrame, hotels: DataFrame, products: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Return each search with its billable nights and its free room ids in ascending order."""
    free_rooms = (
        room_availability_pages(searches, products, bookings)
        .groupBy("action_id")
        .agg(sort_array(flatten(collect_list("free.room_id"))).alias("free"))
    )
    free_ids = coalesce("free", array().cast("array<bigint>"))
    return (
        stay_duration(searches, hotels)
        .join(free_rooms, "action_id", "left")
        .select("action_id", *SEARCH_PERIOD, "nights", free_ids.alias("free_room_ids"))
    )


def cheapest_free_rooms(
    searches: DataFrame, products: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Return total and free room counts and the cheapest free room per search and category."""

    def price_sort_key(room: Column) -> Column:
        price = room["list_price"]
        return struct(
            price.isNull().alias("unpriced"),
            price.alias("list_price"),
            room["room_id"].alias("room_id"),
        )

    cheapest = F.min(array_min(transform("free", price_sort_key)))
    return (
        room_availability_pages(searches, products, bookings, by=["category"])
        .groupBy("action_id", "category")
        .agg(
            *_room_count_aggregates(),
            cheapest["room_id"].alias("room_id"),
            cheapest["list_price"].alias("list_price"),
        )
    )


def free_room_counts(
    searches: DataFrame, products: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Return the hotel's total and free room counts and the lowest available price per search."""
    lowest_price = F.min(array_min("free.list_price")).alias("lowest_price")
    counts = (
        room_availability_pages(searches, products, bookings)
        .groupBy("action_id")
        .agg(*_room_count_aggregates(), lowest_price)
    )
    search_counts = searches.select("action_id").join(counts, "action_id", "left")
    return search_counts.fillna(0, ["rooms", "free_rooms"])


def double_bookings(bookings: DataFrame) -> DataFrame:
    """Return each pair of active bookings that overlap for the same room."""
    room_bookings = active_bookings(bookings).select(
        "room_id", "booking_id", "folio_id", *BOOKING_PERIOD
    )
    first = Period("first_check_in", "first_check_out")
    second = Period("second_check_in", "second_check_out")
    overlap = seconds_between(
        greatest(first.start, second.start), least(first.end, second.end)
    )
    return conflict_self_join(
        room_bookings, BOOKING_PERIOD, ["room_id"], "booking_id"
    ).select(
        col("first_booking_id").alias("booking_id"),
        col("second_booking_id").alias("other_booking_id"),
        "room_id",
        is_true(col("first_folio_id") == col("second_folio_id")).alias("same_folio"),
        when(first.is_sound() & second.is_sound(), overlap).alias("overlap_seconds"),
    )


def extension_conflicts(
    extension_counts: DataFrame,
    folios: DataFrame,
    folio_lines: DataFrame,
    bookings: DataFrame,
) -> DataFrame:
    """Return other folios' bookings that conflict with extending a stay by ``presses`` days."""
    extension_period = Period("checkout_date", "new_checkout")
    extensions = extension_counts.join(
        folios.where(col("checkout_date").isNotNull()), "folio_id"
    ).select(
        "folio_id",
        "checkout_date",
        add_days("checkout_date", "presses").alias("new_checkout"),
    )
    requested_rooms = rented_rooms(extensions, folio_lines)
    other_bookings = active_bookings(bookings).withColumnRenamed(
        "folio_id", "other_folio_id"
    )
    return (
        conflict_join(
            requested_rooms,
            extension_period,
            other_bookings,
            BOOKING_PERIOD,
            ["room_id"],
        )
        .where(null_safe_not_equal("folio_id", col("other_folio_id")))
        .select("folio_id", "booking_id", "room_id", "other_folio_id", "new_checkout")
    )


def _room_bitmask(room_id: Column) -> Column:
    bit_index = room_id.bitwiseAND((1 << PAGE_BITS) - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)


def _room_count_aggregates() -> list[Column]:
    return [F.sum("rooms").alias("rooms"), F.sum(size("free")).alias("free_rooms")]
