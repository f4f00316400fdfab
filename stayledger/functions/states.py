"""Folio, room and invoice states, with their transitions and allowed actions."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from stayledger.functions.columns import (
    ColumnOrName,
    as_column,
    first_matching_condition,
    is_in,
)

# Valid target states for a folio. A folio cannot return to draft: cancel and copy it instead.
REACHABLE_FOLIO_STATES = ("sent", "sale", "done", "cancel")

# The hotel_policy value of a checked-out folio.
CHECKED_OUT = "picking"

# Housekeeping statuses, and the room board colour assigned after check-out.
ROOM_STATUSES = ("available", "occupied", "dirty")
DIRTY_COLOR = 7

# Invoice states in which the invoice has been issued to the customer.
ISSUED_INVOICE_STATES = ("open", "paid")

# Maps each invoice board colour class to its invoice states.
INVOICE_STATE_CLASSES = {
    "default": ("draft", "cancel"),
    "danger": ("none",),
    "warning": ("proforma", "proforma2", "open"),
    "success": ("paid",),
}


def action_flags() -> dict[str, Column]:
    """Return non-null flags for the front-desk actions a folio allows, keyed by flag name."""
    is_closed = is_in("state", "cancel", "done")
    is_draft = is_in("state", "draft")
    is_billed = is_closed | is_in("invoice_status", "invoiced")
    is_checked_out = is_in("hotel_policy", CHECKED_OUT)
    return {
        "can_register_payment": ~is_billed,
        "can_print_registration": is_draft,
        "can_add_charges": ~(is_billed & is_checked_out),
        "can_extend": ~(is_billed & is_checked_out),
        "can_checkout": ~(is_closed | is_draft | is_checked_out),
        "can_edit_guests_and_payments": is_in("state", "draft", "sent"),
        "can_edit_lines": ~is_closed,
    }


def advance_draft_state(state: ColumnOrName, next_state: str) -> Column:
    """Return the state after printing: ``next_state`` for a draft, otherwise unchanged."""
    state = as_column(state)
    return when(state == "draft", next_state).otherwise(state)


def toggled_status(status: ColumnOrName, toggle_count: ColumnOrName) -> Column:
    """Return a room's status after it is toggled ``toggle_count`` times on the room board.

    The first toggle makes an occupied or dirty room available, and an available room occupied.
    Later toggles alternate between the two, so only the parity of the count matters. Any other
    status is left unchanged.
    """
    status = as_column(status)
    toggle_count = as_column(toggle_count)
    ends_occupied = (status == "available") == (toggle_count % 2 == 1)
    new_status = when(ends_occupied, "occupied").otherwise("available")
    return when((toggle_count > 0) & status.isin(*ROOM_STATUSES), new_status).otherwise(
        status
    )


def invoice_state_class(state: ColumnOrName) -> Column:
    """Return the colour class for an invoice state, or null if the state is unmapped."""
    return first_matching_condition(
        {
            name: as_column(state).isin(*states)
            for name, states in INVOICE_STATE_CLASSES.items()
        }
    )
