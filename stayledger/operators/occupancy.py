"""Hotel occupancy and room revenue metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    last_day,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    struct,
    try_divide,
)

from stayledger.functions.clocks import local_date, timezone_or_utc
from stayledger.functions.columns import null_safe_not_equal, is_true, coalesce_zero
from stayledger.functions.dates import (
    billable_nights,
    date_of,
    is_late_checkout,
    month_start,
)
from stayledger.functions.money import money_sum
from stayledger.operators.availability import BOOKING_PERIOD, active_bookings
from stayledger.operators.rooms import select_rooms
from stayledger.operators.stays import (
    STAY_COLUMNS,
    folio_additional_hours,
    is_room_line,
)
from stayledger.plans.calendar import fill_gaps
from stayledger.plans.joins import lookup
from stayledger.plans.lineage import checkpointed
from stayledger.plans.ordered import max_before, with_window_measures, total


def nightly_counts(
    stays: DataFrame, first_night: Column, last_night: Column
) -> DataFrame:
    """Count distinct booked rooms and distinct rooms with an arrival, per hotel and night."""
    return (
        stays.select(
            "warehouse_id",
            "room_id",
            posexplode(sequence(first_night, last_night)).alias(
                "nights_before", "night"
            ),
        )
        .groupBy("warehouse_id", "night", "room_id")
        .agg(bool_or(col("nights_before") == 0).alias("arrives"))
        .groupBy("warehouse_id", "night")
        .agg(count("*").alias("rooms_booked"), count_if("arrives").alias("arrivals"))
    )


def night_audit(
    bookings: DataFrame, products: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Compute each hotel's nightly occupancy in local time, from first to last booked night."""
    timezones = hotels.select("warehouse_id", timezone_or_utc("tz").alias("zone"))
    rooms = select_rooms(products)
    stays = lookup(
        active_bookings(bookings).where(col("check_in") < col("check_out")),
        lookup(
            rooms.select("room_id", "warehouse_id"), timezones, "warehouse_id", "inner"
        ),
        "room_id",
        "inner",
    ).withColumns({column: local_date(column, "zone") for column in BOOKING_PERIOD})
    counts = nightly_counts(
        stays, col("check_in"), _last_night("check_in", "check_out")
    )
    capacity = rooms.groupBy("warehouse_id").agg(
        count_if("active").alias("rooms_active")
    )
    nights = fill_gaps(counts, ["warehouse_id"], "night", "day")
    return nights.join(capacity, "warehouse_id").withColumn(
        "occupancy", try_divide("rooms_booked", "rooms_active")
    )


def room_free_windows(bookings: DataFrame) -> DataFrame:
    """Return the gaps between each room's bookings, with their length in whole days."""
    gap = col("check_in") - col("held_until")
    return (
        _with_max_prior_checkout(bookings)
        .where(col("held_until") < col("check_in"))
        .select(
            "room_id",
            col("held_until").alias("free_from"),
            col("check_in").alias("free_until"),
            gap.cast("interval day").cast("long").alias("whole_days"),
        )
    )


def peak_rooms_booked(bookings: DataFrame, products: DataFrame) -> DataFrame:
    """Find the peak of concurrently booked rooms and its earliest time, per hotel and chain-wide.

    Uses a sweep line. Each booking is trimmed to the interval not covered by earlier bookings of
    the same room, then emits +1 at the start of that interval and -1 just after its end. The peak
    is the maximum running sum.
    """
    rooms = select_rooms(products).select("room_id", "warehouse_id").dropna()
    extends_coverage = ~is_true(col("held_until") >= col("check_out"))
    overlaps_prior = is_true(col("held_until") >= col("check_in"))

    def build_event(timestamp: Column, just_after: Column, delta: int) -> Column:
        return struct(
            timestamp.alias("at"),
            just_after.alias("just_after"),
            lit(delta).alias("change"),
        )

    def build_scope(name: str, warehouse_id: Column) -> Column:
        return struct(
            lit(name).alias("scope"), warehouse_id.cast("long").alias("warehouse_id")
        )

    events = array(
        build_event(greatest("check_in", "held_until"), overlaps_prior, 1),
        build_event(col("check_out"), lit(True), -1),
    )
    scopes = array(
        build_scope("hotel", col("warehouse_id")), build_scope("chain", lit(None))
    )
    group_keys = ["scope", "warehouse_id"]
    order_keys = ["at", "just_after"]
    deltas = (
        lookup(
            _with_max_prior_checkout(bookings).where(extends_coverage),
            rooms,
            "room_id",
            "inner",
        )
        .select("warehouse_id", inline(events))
        .select(inline(scopes), *order_keys, "change")
        .groupBy(*group_keys, *order_keys)
        .agg(F.sum("change").alias("change"))
    )
    return (
        with_window_measures(
            checkpointed(deltas), group_keys, order_keys, held=total("change")
        )
        .groupBy(*group_keys)
        .agg(
            F.max("held").alias("peak_rooms"),
            min_by("at", struct(-col("held"), "at")).alias("peak_at"),
        )
    )


def room_revenue_by_month(
    folio_lines: DataFrame, folios: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate room nights, revenue and average rate by hotel, currency, room category and month.

    Each line's amount is prorated evenly across its nights. Lines are exploded by month rather
    than by night.
    """
    first_night = col("first_night")
    last_night = col("last_night")
    month = col("month")
    nights_in_month = (
        datediff(least(last_night, last_day(month)), greatest(first_night, month)) + 1
    )
    amount = (col("qty") * col("price_unit")).cast("double")
    months = sequence(
        month_start(first_night), month_start(last_night), expr("INTERVAL 1 MONTH")
    )
    return (
        _active_room_lines(folio_lines.dropna(subset=["qty", "price_unit"]), folios)
        .transform(lookup, products.select("product_id", "category"), "product_id")
        .withColumns(
            {
                "first_night": date_of("checkin_date"),
                "last_night": _last_night("checkin_date", "checkout_date"),
            }
        )
        .withColumn("month", explode(months))
        .groupBy("warehouse_id", "currency", "category", "month")
        .agg(
            F.sum(nights_in_month).alias("room_nights"),
            F.sum(
                amount * nights_in_month / (datediff(last_night, first_night) + 1)
            ).alias("revenue"),
        )
        .withColumn("average_rate", col("revenue") / col("room_nights"))
    )


def late_hours_revenue(
    folio_lines: DataFrame, folios: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Aggregate late check-out revenue and unbilled amounts by hotel and currency.

    The unbilled amount is the billable nights minus the entered quantity, times the unit price.
    """
    is_late, nights = col("late"), col("nights")
    return (
        folio_additional_hours(_active_room_lines(folio_lines, folios), hotels)
        .withColumns(
            {
                "late": is_late_checkout(*STAY_COLUMNS),
                "nights": billable_nights(*STAY_COLUMNS),
            }
        )
        .groupBy("warehouse_id", "currency")
        .agg(
            count("*").alias("room_lines"),
            count_if(is_late).alias("late_lines"),
            F.sum(nights).alias("billable_nights"),
            money_sum("price_unit", where=is_late).alias("late_revenue"),
            money_sum((nights - coalesce_zero("qty")) * col("price_unit")).alias(
                "unbilled_amount"
            ),
        )
    )


def _last_night(checkin: str, checkout: str) -> Column:
    """Return the date before check-out, or the check-in date if that is later."""
    return greatest(date_of(checkin), date_sub(date_of(checkout), 1))


def _with_max_prior_checkout(bookings: DataFrame) -> DataFrame:
    """Return valid, active bookings with ``held_until``, the room's latest prior check-out."""
    valid_bookings = active_bookings(bookings).where(
        BOOKING_PERIOD.is_sound() & col("room_id").isNotNull()
    )
    return with_window_measures(
        valid_bookings.select("room_id", "booking_id", *BOOKING_PERIOD),
        ["room_id"],
        ["check_in", "booking_id"],
        held_until=max_before("check_out"),
    )


def _active_room_lines(folio_lines: DataFrame, folios: DataFrame) -> DataFrame:
    """Return dated room lines of non-cancelled folios, with the folio's hotel and currency."""
    dated_lines = folio_lines.where(is_room_line()).dropna(
        subset=["checkin_date", "checkout_date"]
    )
    active_folios = folios.where(null_safe_not_equal("state", "cancel")).select(
        "folio_id", "warehouse_id", "currency"
    )
    return lookup(dated_lines, active_folios, "folio_id", "inner")
