"""Jobs for stay dates, billable nights, extensions and check-outs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from stayledger.operators import balances, rooms, stays
from stayledger.operators.feeds import select_actions, count_actions_by_target
from stayledger.plans.lineage import checkpointed
from stayledger.plans.merges import apply_updates, replace_groups
from stayledger.sources.snapshots import Draft, publish_result, publishing
from stayledger.sources.tables import Source, Tables


def stay_duration(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Count each folio's billable nights under its hotel's late-hours rule."""
    tables = Tables(spark, source)
    durations = stays.stay_duration(tables.folios, tables.hotels).select(
        "folio_id", "additional_hours", "late", "nights"
    )
    return publish_result(durations, target, "stay_durations")


def room_line_nights(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Fill in missing room line dates and compare entered quantities with billable nights."""
    tables = Tables(spark, source)
    nights = stays.room_line_nights(tables.folio_lines, tables.folios, tables.hotels)
    return publish_result(nights, target, "room_line_nights")


def first_room_line(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Return each folio's primary room and rate, taken from its first room line."""
    first_lines = stays.first_room_line(Tables(spark, source).folio_lines)
    return publish_result(first_lines, target, "first_room_lines")


def local_to_utc(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Convert client local times to UTC strings, tolerating malformed input and unknown zones."""
    utc_times = stays.client_times_to_utc(Tables(spark, source).desk_actions)
    return publish_result(utc_times, target, "clock_readings")


def default_stay_dates(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Derive each new folio's default check-in and check-out from the client's time and zone."""
    new_folio_actions = select_actions(
        Tables(spark, source).desk_actions, "new_folio", "wall_time", "tz"
    )
    dates = stays.default_stay_dates(new_folio_actions).drop("wall_time", "tz")
    return publish_result(dates, target, "default_stay_dates")


def extend_stays(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Extend folios and all their lines by one day per ``add_day`` action and recompute nights.

    Publishes the full ``folios`` and ``folio_lines`` tables together with ``applied_actions``, so
    a later run that reads them does not apply any action twice.
    """
    tables = Tables(spark, source)
    actions = tables.pending_actions().where(col("kind") == "add_day")
    extension_counts = count_actions_by_target(actions, "add_day", "folio_id")
    changes = stays.extend_stays(extension_counts, tables.folios, tables.hotels)
    if target:
        with publishing(spark, target) as out:
            _write_changes(changes, tables, out)
            tables.record_applied(actions, out)

    def select_output_columns(
        df: DataFrame, record_type: str, id_col: str, quantity_col: str
    ) -> DataFrame:
        return df.select(
            lit(record_type), id_col, "folio_id", "checkout_date", quantity_col
        )

    return (
        select_output_columns(changes.folios, "folio", "folio_id", "nights")
        .union(
            select_output_columns(
                stays.move_lines(tables.folio_lines, changes.moves),
                "line",
                "line_id",
                "qty",
            )
        )
        .toDF("record_type", "record_id", "folio_id", "checkout_date", "quantity")
    )


def checkout_folios(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Check guests out: end and reprice their stays, mark their rooms dirty and request payment.

    Publishes the full ``folios``, ``folio_lines`` and ``products`` tables, ``departures`` with each
    guest's departure time, ``payment_requests`` for departed guests with an outstanding balance,
    and ``applied_actions``. When its previous output is included in the sources, it ignores repeat
    check-out actions for a departed guest, and recomputes the check-out if an action with an
    earlier timestamp arrives late.
    """
    tables = Tables(spark, source)
    actions = tables.pending_actions().where(col("kind") == "checkout")
    recorded_departures = tables.find("departures")
    departing_folios = stays.departures(actions, tables.folios, recorded_departures)
    changes = stays.checkout_folios(departing_folios, tables.folio_lines, tables.hotels)
    folio_balances = balances.folio_balance(changes.folios, tables.payments)
    if target:
        folio_balances = checkpointed(folio_balances)
        dirty_rooms = rooms.mark_rooms_dirty(
            folio_balances, tables.folio_lines, tables.products
        )
        departure_times = folio_balances.select("folio_id", col("now").alias("left_at"))
        with publishing(spark, target) as out:
            _write_changes(changes._replace(folios=folio_balances), tables, out)
            out.replace(
                "products",
                rooms.update_rooms(tables.products, dirty_rooms, "status", "color"),
            )
            recorded_departures = out.replace(
                "departures",
                replace_groups(recorded_departures, departure_times, "folio_id"),
            )
            departed_folios = out.read("folios").join(
                recorded_departures, "folio_id", "left_semi"
            )
            departed_balances = balances.folio_balance(departed_folios, tables.payments)
            out.replace(
                "payment_requests",
                balances.checkout_payment_requests(departed_balances),
            )
            tables.record_applied(actions, out)
    balance = col("amount_balance")
    return folio_balances.select(
        "folio_id",
        "state",
        "hotel_policy",
        "checkout_date",
        "nights",
        "amount_total",
        balance,
        when(balance > 0, balance).alias("request_amount"),
    )


def _write_changes(changes: stays.StayChanges, tables: Tables, out: Draft) -> None:
    folios = changes.folios.select(tables.folios.columns)
    lines = stays.move_lines(tables.folio_lines, changes.moves, keep_others=True)
    out.replace("folios", apply_updates(tables.folios, folios, "folio_id"))
    out.replace("folio_lines", lines)
