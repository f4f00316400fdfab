"""Room inventory and housekeeping status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    sort_array,
    when,
)

from stayledger.functions.columns import is_true, coalesce_zero
from stayledger.functions.states import DIRTY_COLOR, toggled_status
from stayledger.operators.stays import rented_rooms
from stayledger.plans.joins import lookup
from stayledger.plans.merges import apply_updates

# Default values for null room columns.
ROOM_DEFAULTS = {
    "status": "available",
    "isroom": True,
    "rental": True,
    "available_in_pos": False,
}


def select_rooms(products: DataFrame) -> DataFrame:
    """Return room products, including archived ones, keyed by ``room_id``."""
    return products.where(col("kind") == "room").withColumnRenamed(
        "product_id", "room_id"
    )


def update_rooms(products: DataFrame, rooms: DataFrame, *columns: str) -> DataFrame:
    """Return the products table with the given ``columns`` updated from ``rooms``."""
    updates = rooms.select(col("room_id").alias("product_id"), *columns)
    return apply_updates(products, updates, "product_id")


def fill_room_defaults(rooms: DataFrame) -> DataFrame:
    """Fill null status and flag columns with their defaults."""
    return rooms.fillna(ROOM_DEFAULTS)


def catalog_by_category(products: DataFrame) -> DataFrame:
    """Return the product count, hotel count and distinct names per kind and category."""
    group_keys = ["kind", "category"]
    counts = products.groupBy(*group_keys).agg(
        count("*").alias("products"), count_distinct("warehouse_id").alias("hotels")
    )
    names = products.groupBy(*group_keys).agg(
        sort_array(collect_set("name")).alias("names")
    )
    return lookup(counts, names, group_keys, "inner")


def room_status_board(products: DataFrame) -> DataFrame:
    """Return active rooms with per-hotel and chain-wide counts of rooms in the same status."""
    active_rooms = fill_room_defaults(select_rooms(products).where("active")).select(
        "room_id", "warehouse_id", "status", "name", "list_price", "capacity", "color"
    )
    hotel_counts = active_rooms.groupBy("warehouse_id", "status").agg(
        count("*").alias("rooms_in_hotel")
    )
    chain_counts = hotel_counts.groupBy("status").agg(
        F.sum("rooms_in_hotel").alias("rooms_in_chain")
    )
    return lookup(
        active_rooms,
        lookup(hotel_counts, chain_counts, "status"),
        ["warehouse_id", "status"],
    )


def vacated_room_names(
    departing_folios: DataFrame, folio_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Expand ``departing_folios`` from one row per folio to one per distinct rented room ``name``.

    Rooms are identified by the line's product name, which is only meaningful within a hotel.
    """
    folio_rooms = rented_rooms(
        departing_folios.where(col("warehouse_id").isNotNull()), folio_lines
    )
    names = products.select(col("product_id").alias("room_id"), "name")
    return lookup(folio_rooms, names, "room_id", "inner").drop("room_id").distinct()


def mark_rooms_dirty(
    departing_folios: DataFrame, folio_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return every room's status and colour after ``departing_folios`` have checked out."""
    room_keys = ["warehouse_id", "name"]
    departure_counts = (
        vacated_room_names(
            departing_folios.select("folio_id", "warehouse_id"), folio_lines, products
        )
        .groupBy(*room_keys)
        .agg(count("*").alias("departures"))
    )
    should_mark = is_true(col("active") & (col("departures") > 0))
    return lookup(select_rooms(products), departure_counts, room_keys).select(
        "room_id",
        coalesce_zero("departures").alias("departures"),
        should_mark.alias("marked"),
        when(should_mark, "dirty").otherwise(col("status")).alias("status"),
        when(should_mark, DIRTY_COLOR).otherwise(col("color")).alias("color"),
    )


def toggle_room_status(toggle_counts: DataFrame, products: DataFrame) -> DataFrame:
    """Return every room's status before and after toggling it ``presses`` times."""
    return (
        select_rooms(products)
        .join(toggle_counts, "room_id", "left")
        .select(
            "room_id",
            coalesce_zero("presses").alias("presses"),
            col("status").alias("status_before"),
            toggled_status("status", "presses").alias("status_after"),
        )
    )
