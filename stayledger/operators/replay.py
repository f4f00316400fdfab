"""Rebuild tables by replaying all desk actions in event-time order.

Each action sees the effects of the earlier ones:

* ``set_state``, ``print_card`` and ``edit_folio`` update a folio as their batch jobs do.
* ``create_invoice`` with a known invoice marks the folio as invoiced and links its payments.
* ``add_day`` extends the current check-out, and ``checkout`` ends the stay unless the folio is
  already invoiced. In both cases the folio lines are updated and the totals are recomputed.
* ``duplicate`` copies the folio as of that action, and ``new_folio`` creates one with default
  dates. The new folio's id is derived only from the action id, and later actions can reference it.
* ``delete_folio`` deletes a folio without payments, and its lines. Later actions on it are no-ops.
* ``print_receipt`` posts a draft payment.
* ``set_vehicle`` bills the vehicle's driver, or clears the partner if the vehicle is already
  deleted. ``delete_vehicle`` succeeds only if no invoice references the vehicle at that time.
* ``room_status``, ``toggle_room`` and check-outs, which mark rooms dirty, all update room status.

Searches and actions that only open a form are no-ops.

Actions are not applied sequentially per record. Each column's final value is derived from the last
action that overwrites it and the number of relative changes after that. These are aggregations and
ordered scans, which Spark can parallelize even when the actions are heavily skewed to one record.
The only sequential dependency is that of a copy on its source folio, so copies that have actions
are processed iteratively, one generation at a time, using only those actions.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from stayledger.functions.columns import null_safe_not_equal, is_true, coalesce_zero
from stayledger.functions.dates import add_days
from stayledger.functions.money import line_charge, stored_total
from stayledger.functions.states import (
    CHECKED_OUT,
    DIRTY_COLOR,
    REACHABLE_FOLIO_STATES,
    advance_draft_state,
    toggled_status,
)
from stayledger.operators import folios, invoices, rooms, stays
from stayledger.operators.balances import with_totals_from_lines
from stayledger.operators.feeds import (
    select_actions,
    distinct_action_targets,
    deduplicate_payments,
)
from stayledger.operators.housekeeping import status_reports
from stayledger.operators.payments import post_draft_payments
from stayledger.plans.joins import lookup
from stayledger.plans.lineage import checkpointed
from stayledger.plans.merges import apply_updates, replace_groups, union_all
from stayledger.plans.ordered import (
    Ordered,
    last_non_null,
    previous_non_null,
    with_window_measures,
    total,
)
from stayledger.plans.parallel import run_concurrently
from stayledger.sources.tables import Tables

EVENT_ORDER = ["ts", "action_id"]
FOLIO_ACTIONS = (
    "set_state",
    "print_card",
    "edit_folio",
    "add_day",
    "checkout",
    "duplicate",
)
REBUILT_TABLES = (
    "folios",
    "folio_lines",
    "payments",
    "invoices",
    "vehicles",
    "products",
)

# A folio created by an action gets the action id with this bit flipped. This avoids collisions with
# ids assigned by hotels and other jobs, and is still exactly representable as a double.
OPENED_FOLIO_BIT = 1 << 52

# Materializes a rebuilt table under the given name and returns the materialized DataFrame.
Materializer = Callable[[str, DataFrame], DataFrame]


class _FolioHistories(NamedTuple):
    """Initial folio states, their deletion times, and the actions applied while they exist."""

    folios: DataFrame
    deleted: DataFrame
    timeline: DataFrame


def replay(
    actions: DataFrame, tables: Tables, keep: Materializer | None = None
) -> dict[str, DataFrame]:
    """Apply ``actions``, which may be duplicated or out of order, to ``tables``.

    Returns the rebuilt tables keyed by name, including ``payment_invoices``.
    """
    keep = keep or (
        lambda name, table: checkpointed(table) if name == "folio_lines" else table
    )
    (all_folios, deleted_folios, timeline), deleted_vehicles = run_concurrently(
        tables.spark,
        lambda: _build_folio_histories(actions, tables),
        lambda: checkpointed(_vehicle_deletions(actions, tables.invoices)),
    )
    final_states = checkpointed(_final_folio_states(timeline, all_folios))
    lines, products = run_concurrently(
        tables.spark,
        lambda: keep(
            "folio_lines", _replay_folio_lines(final_states, deleted_folios, tables)
        ),
        lambda: _replay_room_statuses(actions, final_states, tables),
    )
    repriced_folios = with_totals_from_lines(
        final_states, lines, where=col("now").isNotNull()
    )
    updated_folios = apply_updates(
        all_folios, repriced_folios.select(all_folios.columns), "folio_id"
    )
    printed_payments = distinct_action_targets(actions, "print_receipt", "payment_id")
    folio_invoices = (
        timeline.where(_is_kind("create_invoice"))
        .select("folio_id", "invoice_id")
        .distinct()
    )
    links = invoices.link_payments_to_invoices(tables.payments, folio_invoices).select(
        invoices.LINK_KEYS
    )
    other_tables = {
        "folios": updated_folios.join(deleted_folios, "folio_id", "left_anti"),
        "payments": post_draft_payments(
            deduplicate_payments(tables.payments), printed_payments
        ),
        "invoices": _rebilled_invoices(actions, deleted_vehicles, tables),
        "vehicles": tables.vehicles.join(deleted_vehicles, "vehicle_id", "left_anti"),
        "products": products,
        invoices.LINKS_TABLE: replace_groups(
            tables.find(invoices.LINKS_TABLE), links, invoices.LINK_KEYS
        ),
    }
    return {"folio_lines": lines} | {
        name: keep(name, table) for name, table in other_tables.items()
    }


def summarize_rebuilt_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the rebuilt tables into one row per record, with every column a desk action can set.

    A ``link`` record is a payment-invoice pair whose ``record_id`` is the payment id.
    """

    def select_records(
        table: DataFrame, record_type: str, *columns: Column | str
    ) -> DataFrame:
        record_id = col(table.columns[0]).alias("record_id")
        return table.select(lit(record_type).alias("record_type"), record_id, *columns)

    billing_columns = ["folio_id", "partner_id", "state"]
    stay_columns = ["folio_id", "checkin_date", "checkout_date"]
    room_status = col("status").alias("state")
    folio_total = stored_total().alias("amount")
    invoice_total = col("amount_total_signed").alias("amount")
    return union_all(
        select_records(tables["folios"].drop("name"), "folio", "*", folio_total),
        select_records(
            tables["folio_lines"],
            "line",
            *stay_columns,
            "qty",
            line_charge().alias("amount"),
        ),
        select_records(tables["payments"], "payment", *billing_columns, "amount"),
        select_records(
            tables["invoices"], "invoice", *billing_columns, "vehicle_id", invoice_total
        ),
        select_records(tables[invoices.LINKS_TABLE], "link", "invoice_id"),
        select_records(
            tables["vehicles"], "vehicle", col("driver_id").alias("partner_id")
        ),
        select_records(
            rooms.select_rooms(tables["products"]), "room", room_status, "color"
        ),
    )


def _is_kind(kind: str) -> Column:
    return col("kind") == kind


def _event_order_key() -> Column:
    return struct(*EVENT_ORDER)


def _build_folio_histories(actions: DataFrame, tables: Tables) -> _FolioHistories:
    """Build histories for stored and new blank folios, then for each generation of copies."""

    def create_folios(folios_by_action: DataFrame) -> DataFrame:
        values = {
            "folio_id": _new_folio_id(),
            "opened_at": _event_order_key(),
            **folios.new_folio_defaults(),
        }
        new_folios = (
            union_all(tables.folios.limit(0), folios_by_action)
            .withColumns(values)
            .drop(*EVENT_ORDER)
        )
        # The source extract may already contain the folio, in which case it is not created again.
        return new_folios.join(tables.folios, "folio_id", "left_anti")

    copy_ids = (
        actions.where(_is_kind("duplicate"))
        .select(_new_folio_id().alias("folio_id"))
        .distinct()
    )
    generation, actions_on_copies = run_concurrently(
        tables.spark,
        lambda: union_all(
            tables.folios,
            checkpointed(create_folios(_blank_folios(actions, tables.hotels))),
        ),
        lambda: checkpointed(lookup(actions, copy_ids, "folio_id", "left_semi")),
    )
    generations = [generation]
    deletions = []
    timelines = []
    while (
        not timelines
        or not lookup(actions, generation, "folio_id", "left_semi").isEmpty()
    ):
        deletions.append(
            checkpointed(_folio_deletions(actions, generation, tables.payments))
        )
        timelines.append(
            checkpointed(_folio_timeline(actions, generation, deletions[-1], tables))
        )
        generation, actions = (
            checkpointed(create_folios(_copied_folios(timelines[-1], generation))),
            actions_on_copies,
        )
        generations.append(generation)
    all_folios = union_all(*generations).drop("opened_at")
    return _FolioHistories(all_folios, union_all(*deletions), union_all(*timelines))


def _new_folio_id() -> Column:
    return col("action_id").bitwiseXOR(OPENED_FOLIO_BIT)


def _folio_is_created() -> Column:
    """Check whether the folio was created before the action; always true for stored folios."""
    return col("opened_at").isNull() | (col("opened_at") < _event_order_key())


def _folio_deletions(
    actions: DataFrame, known_folios: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return the deletion time of each deleted folio.

    Actions never add payments, so the first delete request determines the outcome.
    """
    requests = actions.where(_is_kind("delete_folio")).select("folio_id", *EVENT_ORDER)
    return (
        lookup(
            requests, known_folios.select("folio_id", "opened_at"), "folio_id", "inner"
        )
        .where(_folio_is_created())
        .groupBy("folio_id")
        .agg(F.min(_event_order_key()).alias("deleted_at"))
        .join(payments.select("folio_id").distinct(), "folio_id", "left_anti")
    )


def _folio_timeline(
    actions: DataFrame,
    known_folios: DataFrame,
    deleted_folios: DataFrame,
    tables: Tables,
) -> DataFrame:
    """Return actions applied while their folio exists, with resulting settings and check-out."""
    projected_actions = actions.select(
        *EVENT_ORDER, "kind", "folio_id", "invoice_id", "new_value"
    )
    known_invoices = tables.invoices.select("invoice_id")
    folio_actions = union_all(
        projected_actions.where(col("kind").isin(*FOLIO_ACTIONS)),
        lookup(
            projected_actions.where(_is_kind("create_invoice")),
            known_invoices,
            "invoice_id",
            "left_semi",
        ),
    ).distinct()
    initial_states = known_folios.select(
        "folio_id", "checkout_date", "invoice_status", "opened_at"
    )
    has_checkout = col("checkout_date").isNotNull()
    is_departure = _is_kind("checkout") & has_checkout
    is_extension = _is_kind("add_day") & has_checkout

    def override_setting(
        column: str, value: str, condition: Column
    ) -> dict[str, Column]:
        setting = when(condition, struct(lit(value).alias("value")))
        return {f"sets_{column}": coalesce(setting, f"sets_{column}")}

    events = (
        lookup(
            folio_actions,
            initial_states.join(deleted_folios, "folio_id", "left"),
            "folio_id",
            "inner",
        )
        .where(_folio_is_created() & ~is_true(col("deleted_at") < _event_order_key()))
        .transform(folios.with_edit_settings)
        .withColumns(override_setting("hotel_policy", CHECKED_OUT, is_departure))
        .withColumns(
            override_setting("invoice_status", "invoiced", _is_kind("create_invoice"))
        )
    )
    settings = {
        f"set_{name}": last_non_null(f"sets_{name}") for name in folios.EDITABLE_COLUMNS
    }
    invoice_status = folios.override_or_stored(
        col("set_invoice_status"), "invoice_status"
    )
    ends_stay = is_departure & null_safe_not_equal(invoice_status, "invoiced")
    timeline = (
        Ordered.of(events, ["folio_id"], EVENT_ORDER)
        .scan(days=total(is_extension.cast("int")), **settings)
        .scan(end=last_non_null(when(ends_stay, struct("ts", "days"))))
    )
    days_since_end = col("days") - coalesce_zero("end.days")
    checkout = add_days(coalesce("end.ts", "checkout_date"), days_since_end)
    is_valid_state_change = _is_kind("set_state") & col("new_value").isin(
        *REACHABLE_FOLIO_STATES
    )
    return timeline.rows.select(
        *EVENT_ORDER,
        "kind",
        "folio_id",
        "invoice_id",
        when(is_valid_state_change, col("new_value")).alias("to_state"),
        is_departure.alias("departs"),
        (ends_stay | is_extension).alias("moves_checkout"),
        struct(checkout.alias("checkout_date"), *settings).alias("after"),
    )


def _post_action_values() -> dict[str, Column]:
    return {"checkout_date": col("after.checkout_date")} | {
        name: folios.override_or_stored(col(f"after.set_{name}"), name)
        for name in folios.EDITABLE_COLUMNS
    }


def _final_folio_states(timeline: DataFrame, initial_folios: DataFrame) -> DataFrame:
    """Return the final state of each folio in the timeline.

    ``now`` is the time of the first check-out date change, and ``left`` is the event order key of
    the last ``checkout`` action.
    """
    state_change_order = when(col("to_state").isNotNull(), _event_order_key())
    state = coalesce(
        "to_state", when(col("printed"), advance_draft_state("state", "sent")), "state"
    )
    return (
        timeline.groupBy("folio_id")
        .agg(
            max_by("after", _event_order_key()).alias("after"),
            max_by("to_state", state_change_order).alias("to_state"),
            bool_or(_is_kind("print_card")).alias("printed"),
            F.min(when(col("moves_checkout"), col("ts"))).alias("now"),
            F.max(when(col("departs"), _event_order_key())).alias("left"),
        )
        .join(initial_folios, "folio_id")
        .withColumns({"state": state, **_post_action_values()})
    )


def _replay_folio_lines(
    final_states: DataFrame, deleted_folios: DataFrame, tables: Tables
) -> DataFrame:
    """Apply folio date changes and deletions to the lines, joining this largest table only once."""
    rescheduled_folios = stays.folio_additional_hours(
        final_states.where(col("now").isNotNull()), tables.hotels
    )
    folio_changes = stays.date_changes_for_lines(rescheduled_folios).join(
        deleted_folios, "folio_id", "full"
    )
    remaining_lines = lookup(tables.folio_lines, folio_changes, "folio_id").where(
        col("deleted_at").isNull()
    )
    return stays.apply_date_changes(remaining_lines).select(tables.folio_lines.columns)


def _copied_folios(timeline: DataFrame, source_folios: DataFrame) -> DataFrame:
    return (
        lookup(
            timeline.where(_is_kind("duplicate")), source_folios, "folio_id", "inner"
        )
        .withColumns({**_post_action_values(), "copied_from": col("folio_id")})
        .select(*EVENT_ORDER, *folios.COPIED_COLUMNS, "companion_ids", "copied_from")
    )


def _blank_folios(actions: DataFrame, hotels: DataFrame) -> DataFrame:
    requests = select_actions(
        actions, "new_folio", "ts", "warehouse_id", "wall_time", "tz"
    )
    currencies = hotels.select("warehouse_id", "currency")
    return lookup(
        stays.default_stay_dates(requests), currencies, "warehouse_id"
    ).select(
        *EVENT_ORDER,
        "warehouse_id",
        "currency",
        col("default_checkin").alias("checkin_date"),
        col("default_checkout").alias("checkout_date"),
    )


def _vehicle_deletions(actions: DataFrame, stored_invoices: DataFrame) -> DataFrame:
    """Return each vehicle's first delete request made while no invoice references it."""
    changes = lookup(
        select_actions(actions, "set_vehicle", "ts", "invoice_id", "vehicle_id"),
        stored_invoices.select("invoice_id", struct("vehicle_id").alias("stored")),
        "invoice_id",
        "inner",
    )
    old_vehicle = coalesce("before", "stored")["vehicle_id"]
    ref_count_deltas = array(
        struct(old_vehicle.alias("vehicle_id"), lit(-1).alias("change")),
        struct("vehicle_id", lit(1).alias("change")),
    )
    changes = with_window_measures(
        changes,
        ["invoice_id"],
        EVENT_ORDER,
        before=previous_non_null(struct("vehicle_id")),
    )
    requests = select_actions(actions, "delete_vehicle", "ts", "vehicle_id")
    reassignments = changes.where(
        null_safe_not_equal("vehicle_id", old_vehicle)
    ).select(*EVENT_ORDER, inline(ref_count_deltas))
    events = union_all(reassignments, requests).where(col("vehicle_id").isNotNull())
    initial_ref_counts = stored_invoices.groupBy("vehicle_id").agg(
        count("*").alias("at_first")
    )
    return (
        with_window_measures(
            checkpointed(events), ["vehicle_id"], EVENT_ORDER, gained=total("change")
        )
        .where(col("change").isNull())
        .transform(lookup, initial_ref_counts, "vehicle_id")
        .where(coalesce_zero("at_first") + col("gained") == 0)
        .groupBy("vehicle_id")
        .agg(F.min(_event_order_key()).alias("deleted_at"))
    )


def _rebilled_invoices(
    actions: DataFrame, deleted_vehicles: DataFrame, tables: Tables
) -> DataFrame:
    drivers = tables.vehicles.select("vehicle_id", "driver_id").join(
        deleted_vehicles, "vehicle_id", "left"
    )
    is_not_deleted = ~is_true(col("deleted_at") < _event_order_key())
    updates = lookup(
        invoices.latest_vehicle_changes(actions), drivers, "vehicle_id"
    ).select(
        "invoice_id",
        "vehicle_id",
        when(is_not_deleted, col("driver_id")).alias("partner_id"),
    )
    return apply_updates(tables.invoices, updates, "invoice_id")


def _replay_room_statuses(
    actions: DataFrame, final_states: DataFrame, tables: Tables
) -> DataFrame:
    """Return all products, applying each room's last explicit status and any later toggles."""
    all_rooms = rooms.select_rooms(tables.products)
    room_keys = ["warehouse_id", "name"]
    checked_out_folios = final_states.where(col("left").isNotNull()).select(
        "folio_id", "warehouse_id", "left"
    )
    latest_checkouts = (
        rooms.vacated_room_names(
            checked_out_folios, tables.folio_lines, tables.products
        )
        .groupBy(*room_keys)
        .agg(F.max("left").alias("left"))
    )
    vacated_rooms = lookup(
        all_rooms.where("active"), latest_checkouts, room_keys, "inner"
    ).select(
        "room_id",
        "left.*",
        lit("dirty").alias("status"),
        lit(DIRTY_COLOR).alias("color"),
    )
    latest_statuses = checkpointed(
        union_all(status_reports(actions), vacated_rooms)
        .groupBy("room_id")
        .agg(
            F.max(_event_order_key()).alias("set_at"),
            max_by("status", _event_order_key()).alias("set_status"),
            F.max("color").alias("set_color"),
        )
    )
    toggle_counts = (
        lookup(
            select_actions(actions, "toggle_room", "ts", "room_id"),
            latest_statuses,
            "room_id",
        )
        .where(~is_true(_event_order_key() < col("set_at")))
        .groupBy("room_id")
        .agg(count("*").alias("presses"))
    )
    final_values = {
        "status": toggled_status(coalesce("set_status", "status"), "presses"),
        "color": coalesce("set_color", "color"),
    }
    rooms_with_changes = all_rooms.join(latest_statuses, "room_id", "left").join(
        toggle_counts, "room_id", "left"
    )
    return rooms.update_rooms(
        tables.products, rooms_with_changes.withColumns(final_values), *final_values
    )
