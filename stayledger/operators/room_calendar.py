"""Reconcile room calendar bookings with the stays billed on folios."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from stayledger.functions.columns import null_safe_not_equal, first_matching_condition
from stayledger.operators.availability import BOOKING_PERIOD, active_bookings
from stayledger.operators.stays import is_room_line
from stayledger.plans.joins import lookup
from stayledger.plans.lineage import checkpointed
from stayledger.plans.merges import union_all, assign_surrogate_ids
from stayledger.plans.ordered import row_position, with_window_measures

FOLIO_ROOM_KEYS = ["folio_id", "room_id"]


def reconcile_bookings(
    folio_lines: DataFrame, folios: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Match stays to active bookings per existing folio and room, and classify the ``outcome``.

    A stay is a room line of a non-cancelled folio; its null dates default to the folio's. Stays and
    bookings with identical timestamps are matched in id order and marked ``kept``. The rest are
    matched in timestamp order, nulls last, and marked ``moved``. Unmatched stays are ``added`` and
    unmatched bookings are ``released``. ``state`` is the state of the stay's folio.
    """
    folio = struct("state", "checkin_date", "checkout_date").alias("folio")
    room_lines = folio_lines.where(is_room_line()).withColumnRenamed(
        "product_id", "room_id"
    )
    records = union_all(
        room_lines.select(*FOLIO_ROOM_KEYS, "line_id", "checkin_date", "checkout_date"),
        active_bookings(bookings).select(
            *FOLIO_ROOM_KEYS, "booking_id", *BOOKING_PERIOD
        ),
    ).where(col("room_id").isNotNull())
    is_stay = col("line_id").isNotNull()

    def resolve_timestamp(booking_col: str, stay_col: str) -> Column:
        return when(is_stay, coalesce(stay_col, f"folio.{stay_col}")).otherwise(
            col(booking_col)
        )

    records = (
        lookup(records, folios.select("folio_id", folio), "folio_id", "inner")
        .where(~is_stay | null_safe_not_equal("folio.state", "cancel"))
        .select(
            *FOLIO_ROOM_KEYS,
            is_stay.alias("is_stay"),
            coalesce("line_id", "booking_id").alias("id"),
            resolve_timestamp("check_in", "checkin_date").alias("check_in"),
            resolve_timestamp("check_out", "checkout_date").alias("check_out"),
            "folio.state",
        )
    )
    exact_pairs = checkpointed(
        _pair_by_rank(
            checkpointed(records), [*FOLIO_ROOM_KEYS, *BOOKING_PERIOD], ["id"]
        )
    )
    is_matched = col("stay").isNotNull() & col("booking").isNotNull()
    unmatched = exact_pairs.where(~is_matched).select(
        coalesce("stay", "booking").alias("claim")
    )
    null_flags = {f"no_{name}": isnull(name) for name in BOOKING_PERIOD}
    time_order = ["no_check_in", "check_in", "no_check_out", "check_out", "id"]
    fallback_pairs = _pair_by_rank(
        unmatched.select("claim.*").withColumns(null_flags), FOLIO_ROOM_KEYS, time_order
    )
    outcome = first_matching_condition(
        {"moved": is_matched, "added": isnull("booking"), "released": isnull("stay")}
    )
    return _shown(exact_pairs.where(is_matched), lit("kept")).unionByName(
        _shown(fallback_pairs, outcome)
    )


def apply_booking_reconciliation(
    bookings: DataFrame, outcomes: DataFrame, existing_ids: DataFrame
) -> DataFrame:
    """Return all bookings with moved ones rescheduled, released ones cancelled, new ones added."""
    outcome = col("outcome")
    inserts = outcomes.where(outcome == "added").withColumnRenamed("state", "status")
    inserts = assign_surrogate_ids(inserts, "booking_id", ["line_id"], existing_ids)
    changes = outcomes.where(outcome.isin("moved", "released"))
    changes = changes.select(
        "booking_id", "outcome", struct(*BOOKING_PERIOD).alias("stay")
    )
    update_exprs = {
        name: when(outcome == "moved", col("stay")[name]) for name in BOOKING_PERIOD
    }
    update_exprs["status"] = when(outcome == "released", "cancel")
    updated = bookings.join(changes, "booking_id", "left").withColumns(
        {name: value.otherwise(col(name)) for name, value in update_exprs.items()}
    )
    return union_all(updated, inserts).select(bookings.columns)


def _pair_by_rank(
    records: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Pair the n-th ``stay`` of each key with its n-th ``booking``; either may be null."""
    record = struct(*records.columns)
    is_stay = col("is_stay")
    ranked = with_window_measures(
        records, [*keys, "is_stay"], order, nth=row_position()
    )
    side_aggs = F.max(when(is_stay, record)), F.max(when(~is_stay, record))
    pairs = ranked.groupBy(*keys, "nth").agg(
        side_aggs[0].alias("stay"), side_aggs[1].alias("booking")
    )
    return pairs.select("stay", "booking")


def _shown(pairs: DataFrame, outcome: Column) -> DataFrame:
    return pairs.select(
        col("stay.id").alias("line_id"),
        col("booking.id").alias("booking_id"),
        *(
            coalesce(f"stay.{name}", f"booking.{name}").alias(name)
            for name in FOLIO_ROOM_KEYS
        ),
        outcome.alias("outcome"),
        *(f"stay.{name}" for name in BOOKING_PERIOD),
        *(col(f"booking.{name}").alias(f"previous_{name}") for name in BOOKING_PERIOD),
        "stay.state",
    )
