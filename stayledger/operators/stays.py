"""Stay dates and billable nights, and the operations that change them: extension and check-out."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when

from stayledger.functions import clocks
from stayledger.functions.columns import (
    ColumnOrName,
    null_safe_not_equal,
    coalesce_zero,
)
from stayledger.functions.dates import (
    billable_nights,
    is_late_checkout,
    add_days,
    timestamp_literal,
)
from stayledger.functions.states import CHECKED_OUT
from stayledger.operators.balances import with_totals_from_lines
from stayledger.operators.feeds import select_actions
from stayledger.plans.joins import lookup

STAY_COLUMNS = ("checkin_date", "checkout_date", "additional_hours")


class StayChanges(NamedTuple):
    """The ``folios`` changed by an operation and the date changes (``moves``) for their lines.

    ``folios`` holds full rows with updated values and billable ``nights``. ``moves`` is the input
    to :func:`move_lines`.
    """

    folios: DataFrame
    moves: DataFrame


def is_room_line() -> Column:
    return col("kind") == "room"


def folio_additional_hours(folios: DataFrame, hotels: DataFrame) -> DataFrame:
    """Add the hotel's late check-out threshold, ``additional_hours``, defaulting to 0."""
    thresholds = hotels.select("warehouse_id", "additional_hours")
    return lookup(folios, thresholds, "warehouse_id").withColumn(
        "additional_hours", coalesce_zero("additional_hours")
    )


def stay_duration(folios: DataFrame, hotels: DataFrame) -> DataFrame:
    """Add ``additional_hours``, a ``late`` check-out flag and billable ``nights`` to each stay."""
    return folio_additional_hours(folios, hotels).withColumns(
        {
            "late": is_late_checkout(*STAY_COLUMNS),
            "nights": billable_nights(*STAY_COLUMNS),
        }
    )


def line_default_dates(
    room_lines: DataFrame,
    now: ColumnOrName,
    checkin: ColumnOrName | None = None,
    checkout: ColumnOrName | None = None,
) -> DataFrame:
    """Fill null line dates from ``checkin`` and ``checkout``, falling back to ``now``."""
    defaults = {"checkin_date": checkin, "checkout_date": checkout}
    return room_lines.withColumns(
        {
            name: coalesce(name, now if default is None else default, now)
            for name, default in defaults.items()
        }
    )


def room_line_nights(
    folio_lines: DataFrame, folios: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Compute billable nights per room line, after filling its null dates from its folio."""
    stays = folio_additional_hours(folios, hotels).select(
        "folio_id",
        struct("checkin_date", "checkout_date").alias("folio"),
        "additional_hours",
    )
    dated_lines = line_default_dates(
        lookup(folio_lines.where(is_room_line()), stays, "folio_id"),
        now="create_date",
        checkin="folio.checkin_date",
        checkout="folio.checkout_date",
    )
    return dated_lines.withColumn("nights", billable_nights(*STAY_COLUMNS)).select(
        "line_id",
        "folio_id",
        "checkin_date",
        "checkout_date",
        "nights",
        null_safe_not_equal("qty", col("nights")).alias("qty_differs"),
    )


def rented_rooms(folios: DataFrame, folio_lines: DataFrame) -> DataFrame:
    """Return one row per folio and distinct ``room_id`` on its room lines."""
    rooms = folio_lines.where(is_room_line() & col("product_id").isNotNull()).select(
        "folio_id", col("product_id").alias("room_id")
    )
    return lookup(rooms, folios, "folio_id", "inner").distinct()


def first_room_line(folio_lines: DataFrame) -> DataFrame:
    """Return the ``room_id``, ``room`` and ``rate`` of each folio's first room line, if any."""
    room = struct(
        col("product_id").alias("room_id"),
        col("name").alias("room"),
        col("price_unit").alias("rate"),
    )
    return (
        folio_lines.where(is_room_line() & col("folio_id").isNotNull())
        .groupBy("folio_id")
        .agg(min_by(room, "line_id").alias("first"))
        .select("folio_id", "first.*")
    )


def client_times_to_utc(desk_actions: DataFrame) -> DataFrame:
    """Convert each new folio's local client time to UTC text, with lenient and strict parsing."""
    return (
        select_actions(desk_actions, "new_folio", "wall_time", "tz")
        .withColumn("zone", clocks.timezone_or_utc("tz"))
        .select(
            "action_id",
            clocks.local_to_utc("wall_time", "zone").alias("utc_text"),
            clocks.local_to_utc("wall_time", "zone", keep_unparsable=False).alias(
                "utc_strict"
            ),
        )
    )


def default_stay_dates(client_times: DataFrame) -> DataFrame:
    """Add ``default_checkin`` and ``default_checkout`` based on each row's ``wall_time``."""
    temp_columns = {
        "_now": clocks.parse_local_timestamp("wall_time"),
        "_zone": clocks.timezone_or_utc("tz"),
    }
    defaults = {
        "default_checkin": clocks.default_checkin(*temp_columns),
        "default_checkout": clocks.default_checkout(*temp_columns),
    }
    return (
        client_times.withColumns(temp_columns).withColumns(defaults).drop(*temp_columns)
    )


def move_lines(
    folio_lines: DataFrame, date_changes: DataFrame, keep_others: bool = False
) -> DataFrame:
    """Return the lines of folios whose check-out changed, updated to the new check-out date.

    ``date_changes`` holds each folio's new ``checkout_date``, its ``additional_hours`` and the
    change timestamp, ``now``. Room lines are rebilled for their own nights, with a null check-in
    defaulting to ``now``. Other lines keep their quantity. Set ``keep_others`` to also return the
    lines of all other folios.
    """
    joined = lookup(
        folio_lines,
        date_changes_for_lines(date_changes),
        "folio_id",
        "left" if keep_others else "inner",
    )
    return apply_date_changes(joined).select(folio_lines.columns)


def date_changes_for_lines(date_changes: DataFrame) -> DataFrame:
    """Select the date change columns to join onto folio lines, aliased to avoid name collisions."""
    new_checkout = col("checkout_date").alias("moved_to")
    return date_changes.select("folio_id", new_checkout, "additional_hours", "now")


def apply_date_changes(lines: DataFrame) -> DataFrame:
    """Update the dates and quantities of lines joined to :func:`date_changes_for_lines`."""
    should_rebill = is_room_line() & col("moved_to").isNotNull()
    dates = {
        "checkin_date": coalesce("checkin_date", when(should_rebill, col("now"))),
        "checkout_date": coalesce("moved_to", "checkout_date"),
    }
    qty = when(should_rebill, billable_nights(*STAY_COLUMNS)).otherwise(col("qty"))
    return lines.withColumns(dates).withColumn("qty", qty)


def extend_stays(
    extensions: DataFrame, folios: DataFrame, hotels: DataFrame
) -> StayChanges:
    """Extend each stay by ``presses`` days, without checking room availability.

    ``extensions`` has the columns ``(folio_id, presses, now)``.
    """
    to_extend = extensions.join(
        folios.where(col("checkout_date").isNotNull()), "folio_id"
    )
    extended = stay_duration(
        to_extend.withColumn("checkout_date", add_days("checkout_date", "presses")),
        hotels,
    )
    return StayChanges(folios=extended, moves=extended)


def departures(
    desk_actions: DataFrame,
    folios: DataFrame,
    prior_departures: DataFrame | None = None,
) -> DataFrame:
    """Return folios with a check-out date and action, with the earliest action time as ``now``.

    Folios in ``prior_departures``, given as ``(folio_id, left_at)``, are returned again only if
    they have a check-out action earlier than ``left_at``.
    """
    first_checkouts = (
        desk_actions.where(col("kind") == "checkout")
        .groupBy("folio_id")
        .agg(F.min("ts").alias("now"))
    )
    if prior_departures is not None:
        joined = first_checkouts.join(prior_departures, "folio_id", "left")
        first_checkouts = joined.where("left_at IS NULL OR now < left_at").drop(
            "left_at"
        )
    return folios.where(col("checkout_date").isNotNull()).join(
        first_checkouts, "folio_id"
    )


def checkout_folios(
    departing_folios: DataFrame, folio_lines: DataFrame, hotels: DataFrame
) -> StayChanges:
    """End each stay in ``departing_folios`` at its ``now`` and flag the folio as checked out.

    Totals are recomputed from the shortened or extended lines. Folios that are already invoiced
    keep their dates, lines and totals. Null line check-ins stay null so that a check-out can be
    reapplied with a different timestamp.
    """
    should_reprice = null_safe_not_equal("invoice_status", "invoiced")
    checkout = when(should_reprice, col("now")).otherwise(col("checkout_date"))
    checked_out = stay_duration(
        departing_folios.withColumn("checkout_date", checkout), hotels
    )
    date_changes = checked_out.where(should_reprice).withColumn(
        "now", timestamp_literal(None)
    )
    repriced = with_totals_from_lines(
        checked_out, move_lines(folio_lines, date_changes), where=should_reprice
    )
    return StayChanges(
        repriced.withColumn("hotel_policy", lit(CHECKED_OUT)), date_changes
    )
