"""Streaming folio balances, folio totals and shift takings, updated from the payment feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from stayledger.functions.dates import time_bucket_start, hours_interval
from stayledger.functions.money import (
    line_net,
    line_tax,
    money,
    money_sum,
    stored_total,
)
from stayledger.operators.feeds import select_actions, deduplicate_payments
from stayledger.operators.payments import non_draft_payments, payment_aggregates
from stayledger.plans.joins import lookup
from stayledger.plans.lineage import checkpointed
from stayledger.plans.merges import union_all
from stayledger.plans.ordered import with_window_measures, total
from stayledger.sources.segments import TableLayout, Reach, collect_segments, week_of
from stayledger.sources.snapshots import Draft, Snapshot
from stayledger.sources.tables import Source, Tables
from stayledger.streaming.runner import AVAILABLE_NOW, LiveTable, Pace, run_stream

SAVED_TOTALS_TABLE = "saved_folio_totals"
CHECKOUT_EVENTS_TABLE = "checkout_events"

SHIFT_HOURS = 8

# A payment matches a check-out if it is at most this many hours before or after it.
CHECKOUT_WINDOW_HOURS = 2

BALANCES_TABLE = LiveTable(
    "live_folio_balances",
    """folio_id bigint, payments bigint, amount_payments decimal(18,2),
    amount_balance decimal(18,2), last_payment_at timestamp_ntz""",
    key=["folio_id"],
)
TOTALS_TABLE = LiveTable(
    "live_folio_totals",
    """folio_id bigint, amount_untaxed decimal(18,2), amount_tax decimal(18,2),
    amount_payments decimal(18,2), amount_balance decimal(18,2)""",
    key=["folio_id"],
)
SHIFTS_TABLE = LiveTable(
    "live_shift_takings",
    """warehouse_id bigint, currency string, shift_start timestamp_ntz, payments bigint,
    received decimal(18,2), paid_out decimal(18,2)""",
    key=["warehouse_id", "currency", "shift_start"],
    dated_by="shift_start",
)
CHECKOUTS_TABLE = LiveTable(
    "live_checkout_payments",
    """action_id bigint, folio_id bigint, checkout_at timestamp_ntz, payments bigint,
    amount_paid decimal(18,2), unpaid boolean""",
    key=["action_id"],
    dated_by="checkout_at",
)


def stream_folio_balance(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Update the balance of each folio that has a payment as new payments arrive.

    Folio totals are copied to the target, clustered by id, and refreshed whenever a run detects
    changed source files. Each micro-batch reads only the id ranges its payments reference.
    """
    tables = Tables(spark, source)
    fingerprint = tables.fingerprint("folios")
    totals = tables.folios.select("folio_id", stored_total().alias("total"))

    def update_balances(batch_df: DataFrame, out: Draft) -> None:
        out.mirror(SAVED_TOTALS_TABLE, totals, TableLayout("folio_id"), fingerprint)
        staged_df = BALANCES_TABLE.staged(batch_df, out)
        matched_df = staged_df.join(
            out.read_near(SAVED_TOTALS_TABLE, Reach.of(staged_df, "folio_id")),
            "folio_id",
        )
        balance = money(col("total") - col("amount_payments")).alias("amount_balance")
        BALANCES_TABLE.upsert(matched_df.select(*batch_df.columns, balance), out)

    payments = tables.stream("payments", pace.files_per_batch).where(
        col("folio_id").isNotNull()
    )
    payment_totals = (
        deduplicate_payments(payments, "folio_id", "amount", "create_date")
        .groupBy("folio_id")
        .agg(
            count("*").alias("payments"),
            money_sum("amount").alias("amount_payments"),
            F.max("create_date").alias("last_payment_at"),
        )
    )
    return run_stream(BALANCES_TABLE, payment_totals, target, pace, update_balances)


def stream_folio_totals(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Recompute a folio's totals and balance whenever a charge or a payment arrives."""
    tables = Tables(spark, source)
    charges = tables.stream("folio_lines", pace.files_per_batch).select(
        "folio_id", line_net().alias("net"), line_tax().alias("tax")
    )
    payments = deduplicate_payments(
        tables.stream("payments", pace.files_per_batch), "folio_id", "amount"
    )
    totals = (
        union_all(charges, payments)
        .where(col("folio_id").isNotNull())
        .groupBy("folio_id")
        .agg(
            money_sum("net").alias("amount_untaxed"),
            money_sum("tax").alias("amount_tax"),
            money_sum("amount").alias("amount_payments"),
        )
        .withColumn("amount_balance", money(stored_total() - col("amount_payments")))
    )
    return run_stream(TOTALS_TABLE, totals, target, pace)


def stream_shift_takings(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Aggregate incoming payments by hotel, currency and eight-hour shift."""
    payments = Tables(spark, source).stream("payments", pace.files_per_batch)
    shift_payments = non_draft_payments(payments).withColumn(
        "shift_start", time_bucket_start("create_date", SHIFT_HOURS)
    )
    deduplicated_df = deduplicate_payments(
        shift_payments, *SHIFTS_TABLE.key, "payment_type", "amount"
    )
    return run_stream(
        SHIFTS_TABLE,
        deduplicated_df.groupBy(*SHIFTS_TABLE.key).agg(*payment_aggregates()),
        target,
        pace,
    )


def stream_checkout_payments(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Match check-outs to the payments received within two hours, and flag those with none.

    A stream-stream outer join could not retract the flag when a payment arrives late. Instead,
    both feeds are appended to an event log, partitioned by week and clustered by folio, and each
    micro-batch recomputes the check-outs it may affect.
    """
    tables = Tables(spark, source)
    actions = tables.stream("desk_actions", pace.files_per_batch)
    payments = tables.stream("payments", pace.files_per_batch)
    inbound_payments = payments.where("payment_type = 'inbound'").withColumnRenamed(
        "create_date", "ts"
    )
    # Filter first: Spark does not push predicates below a streaming deduplication.
    has_folio = col("folio_id").isNotNull()
    events = union_all(
        select_actions(actions.where(has_folio), "checkout", "folio_id", "ts"),
        deduplicate_payments(
            inbound_payments.where(has_folio), "folio_id", "ts", "amount"
        ),
    )
    return run_stream(CHECKOUTS_TABLE, events, target, pace, _match_checkouts)


def _match_checkouts(events: DataFrame, out: Draft) -> None:
    """Match a micro-batch's check-outs, and recompute logged check-outs near its events."""
    previous_snapshot = Snapshot(out.spark, out.folder.location)
    events_to_match = out.extend(
        CHECKOUT_EVENTS_TABLE, events, TableLayout("folio_id", week_of("ts"))
    )
    if CHECKOUT_EVENTS_TABLE in previous_snapshot:
        # Checkpoint because the running totals scan their input repeatedly and would rerun the join.
        events_to_match = union_all(
            events_to_match,
            checkpointed(_find_nearby_events(events_to_match, previous_snapshot)),
        )
    CHECKOUTS_TABLE.upsert(_payments_around_checkouts(events_to_match), out)


def _find_nearby_events(new_events: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return logged events near the time range of the new events, per folio and day.

    Check-outs are included within one match window of the range, and payments within two, since
    those check-outs need every payment in their own window. Null timestamps match each other.
    """
    ts = col("ts")
    tolerance = hours_interval(CHECKOUT_WINDOW_HOURS)
    days = array(
        time_bucket_start(ts - 2 * tolerance, 24),
        time_bucket_start(ts + 2 * tolerance, 24),
    )
    time_ranges = (
        new_events.withColumn("day", explode(array_distinct(days)))
        .groupBy("folio_id", "day")
        .agg(F.min(ts).alias("first"), F.max(ts).alias("last"))
    )
    weeks = collect_segments(time_ranges, week_of("day"))
    logged_events = snapshot.read_near(
        CHECKOUT_EVENTS_TABLE, Reach.of(new_events, "folio_id", weeks), like=new_events
    )
    margin = when(col("action_id").isNull(), 2 * tolerance).otherwise(tolerance)
    return (
        lookup(
            logged_events.withColumn("day", time_bucket_start(ts, 24)),
            time_ranges,
            ["folio_id", "day"],
            "inner",
        )
        .where(ts.isNull() | ts.between(col("first") - margin, col("last") + margin))
        .select(new_events.columns)
    )


def _payments_around_checkouts(events: DataFrame) -> DataFrame:
    """Total each check-out's payments by subtracting the folio's running sums at its window bounds.

    This avoids joining check-outs to payments, which would be quadratic on the house account.
    To keep the shuffle narrow, each sweep point carries one id and one timestamp; its sign marks
    it as a window start (-1), a payment (0) or a window end (1).
    """

    def sweep_point(timestamp: Column, sign: int) -> Column:
        return struct(timestamp.alias("at"), lit(sign).alias("sign"))

    tolerance = hours_interval(CHECKOUT_WINDOW_HOURS)
    ts = col("ts")
    sign = col("sign")
    sweep_points = when(col("action_id").isNull(), array(sweep_point(ts, 0))).otherwise(
        array(sweep_point(ts - tolerance, -1), sweep_point(ts + tolerance, 1))
    )
    event_id = coalesce("action_id", "payment_id").alias("event_id")
    running_totals = with_window_measures(
        events.select("folio_id", event_id, "amount", inline(sweep_points)),
        ["folio_id"],
        ["at", "sign", "event_id"],
        count=total((sign == 0).cast("int")),
        paid=total("amount"),
    )
    checkout_at = (col("at") - sign * tolerance).alias("checkout_at")
    return (
        running_totals.where(sign != 0)
        .groupBy(col("event_id").alias("action_id"), "folio_id", checkout_at)
        .agg(
            F.sum(sign * col("count")).alias("payments"),
            money_sum(sign * col("paid")).alias("amount_paid"),
        )
        .withColumn("unpaid", col("payments") == 0)
    )
