"""Folio lifecycle: allowed actions, state transitions, edits, duplication and deletion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from stayledger.functions.columns import (
    null_safe_not_equal,
    first_matching_condition,
    is_in,
    coalesce_zero,
)
from stayledger.functions.dates import date_of
from stayledger.functions.guests import companion_ids
from stayledger.functions.money import money
from stayledger.functions.records import text_setting, with_json_members
from stayledger.functions.states import (
    REACHABLE_FOLIO_STATES,
    action_flags,
    advance_draft_state,
)
from stayledger.operators.feeds import select_actions
from stayledger.plans.graphs import find_roots
from stayledger.plans.joins import lookup_with_match_flag, lookup
from stayledger.plans.merges import update_targets, assign_surrogate_ids
from stayledger.plans.ordered import last_non_null, with_window_measures

EDITABLE_COLUMNS = ("notes", "hotel_policy", "invoice_status")

# Columns carried over when a folio is duplicated, in addition to its companions.
COPIED_COLUMNS = (
    "partner_id",
    "warehouse_id",
    "currency",
    "checkin_date",
    "checkout_date",
    "notes",
)

# Maps each guarded desk action kind to the folio flag that must be true to allow it.
ACTION_GUARDS = {
    "register_payment": "can_register_payment",
    "print_card": "can_print_registration",
    "add_order": "can_add_charges",
    "add_day": "can_extend",
    "checkout": "can_checkout",
}


def folio_action_flags(folios: DataFrame) -> DataFrame:
    """Return flags indicating which front-desk actions each folio allows."""
    return folios.select(
        "folio_id", *(flag.alias(name) for name, flag in action_flags().items())
    )


def disallowed_actions(desk_actions: DataFrame, folios: DataFrame) -> DataFrame:
    """Return actions not allowed by their folio, each with its user's total violation count."""
    output_columns = ["action_id", "kind", "folio_id", "user_id"]
    is_allowed = coalesce(
        *(when(col("kind") == kind, col(flag)) for kind, flag in ACTION_GUARDS.items())
    )
    guarded_actions = desk_actions.where(col("kind").isin(*ACTION_GUARDS))
    violations = (
        lookup(guarded_actions, folio_action_flags(folios), "folio_id", "inner")
        .where(~is_allowed)
        .select(output_columns)
        .distinct()
    )
    user_counts = violations.groupBy("user_id").agg(count("*").alias("user_total"))
    return lookup(violations, user_counts, "user_id")


def mark_folios_sent(folios: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Mark draft folios as sent, limiting the update to ``targets`` if given."""
    return update_targets(
        folios, targets, "folio_id", state=advance_draft_state("state", "sent")
    )


def validate_state_requests(desk_actions: DataFrame, folios: DataFrame) -> DataFrame:
    """Return each state change request with whether it is accepted and the resulting state.

    Resetting to draft is always rejected. Rejected requests are flagged and do not stop processing.
    """
    requests = select_actions(desk_actions, "set_state", "folio_id", "ts", "new_value")
    to_state = col("new_value")
    reason = first_matching_condition(
        {
            "reset_to_draft": to_state == "draft",
            "unknown_folio": ~col("is_known"),
            "unknown_state": ~is_in(to_state, *REACHABLE_FOLIO_STATES),
        }
    )
    joined = lookup_with_match_flag(
        requests, folios.select("folio_id", "state"), "folio_id", "is_known"
    )
    return with_window_measures(
        joined,
        ["folio_id"],
        ["ts", "action_id"],
        set_to=last_non_null(when(reason.isNull(), to_state)),
    ).select(
        "action_id",
        "folio_id",
        to_state.alias("to_state"),
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        coalesce("set_to", "state").alias("state_after"),
        "ts",
    )


def final_states(validated_requests: DataFrame) -> DataFrame:
    """Return the ``state`` set by the latest accepted request for each folio."""
    return (
        validated_requests.where("accepted")
        .groupBy("folio_id")
        .agg(max_by("to_state", struct("ts", "action_id")).alias("state"))
    )


def with_edit_settings(actions: DataFrame) -> DataFrame:
    """Add ``sets_<column>``, holding ``struct(value)`` where an edit sets or clears that column."""
    edit_json = when(col("kind") == "edit_folio", col("new_value"))
    parsed = with_json_members(actions, edit_json, EDITABLE_COLUMNS)
    settings = {
        f"sets_{name}": text_setting(col("members")[name]) for name in EDITABLE_COLUMNS
    }
    return parsed.withColumns(settings).drop("members")


def override_or_stored(override: Column, column: str) -> Column:
    """Return the override's value, even if null, or the stored value if there is no override."""
    return when(override.isNull(), col(column)).otherwise(override["value"])


def apply_folio_edits(desk_actions: DataFrame, folios: DataFrame) -> DataFrame:
    """Return all folios with the latest edit to each column applied and a ``changed`` flag."""

    def get_latest_override(name: str) -> Column:
        override = col(f"sets_{name}")
        return max_by(override, when(override.isNotNull(), struct("ts", "action_id")))

    overrides = (
        with_edit_settings(desk_actions.where(col("kind") == "edit_folio"))
        .groupBy("folio_id")
        .agg(
            *(
                get_latest_override(name).alias(f"set_{name}")
                for name in EDITABLE_COLUMNS
            )
        )
    )
    editable_values = struct(*EDITABLE_COLUMNS)
    updates = {
        name: override_or_stored(col(f"set_{name}"), name) for name in EDITABLE_COLUMNS
    }
    return (
        folios.join(overrides, "folio_id", "left")
        .withColumns({"before": editable_values, **updates})
        .select(
            *folios.columns,
            null_safe_not_equal("before", editable_values).alias("changed"),
        )
    )


def find_invalid_edits(desk_actions: DataFrame, folios: DataFrame) -> DataFrame:
    """Return edits that are not JSON objects or reference an unknown folio, with the ``error``."""
    edits = select_actions(desk_actions, "edit_folio", "ts", "folio_id", "new_value")
    error = first_matching_condition(
        {
            "not_a_json_object": col("members").isNull(),
            "unknown_folio": ~col("is_known"),
        }
    )
    parsed = with_json_members(edits, col("new_value"), EDITABLE_COLUMNS)
    joined = lookup_with_match_flag(
        parsed, folios.select("folio_id"), "folio_id", "is_known"
    )
    return joined.select(*edits.columns, error.alias("error")).where(
        col("error").isNotNull()
    )


def new_folio_defaults() -> dict[str, Column]:
    """Return the initial column values for a folio created by an action at time ``ts``."""
    return {
        "date_order": col("ts"),
        "companion_ids": companion_ids(),
        "state": lit("draft"),
        "invoice_status": lit("no"),
        "amount_untaxed": money(lit(0)),
        "amount_tax": money(lit(0)),
    }


def duplicate_folios(
    desk_actions: DataFrame, folios: DataFrame, existing_ids: DataFrame
) -> DataFrame:
    """Create a draft for each request to duplicate a known folio, tagged with its ``action_id``.

    A copy keeps the guest, hotel, dates, notes and companions, but has no lines or payments.
    """
    originals = folios.select("folio_id", *COPIED_COLUMNS, "companion_ids")
    requests = select_actions(desk_actions, "duplicate", "folio_id", "ts")
    copies = (
        lookup(requests, originals, "folio_id", "inner")
        .withColumnRenamed("folio_id", "copied_from")
        .withColumns(new_folio_defaults())
    )
    return assign_surrogate_ids(
        copies, "folio_id", ["ts", "action_id"], existing_ids
    ).drop("ts")


def rebooking_chains(folios: DataFrame) -> DataFrame:
    """Return each copied folio's root folio, chain depth and check-in offset from the root."""
    copies = folios.where(col("copied_from").isNotNull())
    chain_members = copies.select(
        explode(array("folio_id", "copied_from")).alias("folio_id")
    )
    edges = folios.join(chain_members.distinct(), "folio_id", "left_semi").select(
        col("folio_id").alias("node"), col("copied_from").alias("parent")
    )
    roots = find_roots(edges).select(
        col("node").alias("folio_id"),
        when(~col("looped"), col("end")).alias("root_folio_id"),
        col("steps").cast("int").alias("depth"),
    )
    root_checkins = folios.select(
        col("folio_id").alias("root_folio_id"),
        date_of("checkin_date").alias("root_checkin"),
    )
    return lookup(
        copies.join(roots, "folio_id"), root_checkins, "root_folio_id"
    ).select(
        "folio_id",
        "root_folio_id",
        "depth",
        datediff(date_of("checkin_date"), "root_checkin").alias("days_moved"),
    )


def check_delete_restrictions(
    targets: DataFrame, records: DataFrame, dependents: DataFrame, key: str
) -> DataFrame:
    """Return each distinct target's ``outcome``: unknown, blocked by dependents, or deleted."""
    dependent_counts = dependents.groupBy(key).agg(count("*").alias("dependents"))
    outcome = first_matching_condition(
        {
            "unknown": col("is_known").isNull(),
            "blocked": col("dependents") > 0,
            "deleted": lit(True),
        }
    )
    return (
        targets.join(records.select(key, lit(True).alias("is_known")), key, "left")
        .join(dependent_counts, key, "left")
        .select(
            key,
            coalesce_zero("dependents").alias("dependents"),
            outcome.alias("outcome"),
        )
    )
