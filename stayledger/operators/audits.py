"""Audits that reconcile front-desk figures with the underlying records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, floor, when

from stayledger.functions.columns import null_safe_not_equal, coalesce_zero
from stayledger.functions.dates import month_start
from stayledger.functions.money import (
    array_money_sum,
    line_charge,
    money,
    money_sum,
    stored_total,
)
from stayledger.functions.states import CHECKED_OUT
from stayledger.operators.availability import BOOKING_PERIOD, active_bookings
from stayledger.operators.balances import with_totals_from_lines
from stayledger.operators.feeds import deduplicate_payments
from stayledger.operators.payments import payments_in_company_currency
from stayledger.plans.joins import lookup
from stayledger.plans.merges import union_all
from stayledger.plans.ordered import max_before, with_window_measures


def balance_reconciliation(
    folios: DataFrame, folio_lines: DataFrame, payments: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Return folios whose ``desk_balance`` differs from their ``true_balance``, with the causes.

    The desk balance uses the stored total and every payment at face value. The true balance
    recomputes the total from the lines, excludes draft payments and treats refunds as negative.
    A foreign-currency payment is valued at its journal debit in the folio's currency, falling back
    to its amount at the latest booked rate. If neither is available, it counts as ``unvalued`` and
    the true balance is null.
    """
    with_saved_total = folios.withColumn("saved_total", stored_total())
    count_columns = ["drafts", "refunds", "converted", "unvalued"]
    true_balance = money(stored_total() - coalesce_zero("collected"))
    return (
        with_totals_from_lines(with_saved_total, folio_lines)
        .join(_summarize_folio_payments(folios, payments, hotels), "folio_id", "left")
        .fillna(0, count_columns)
        .select(
            "folio_id",
            "currency",
            money(col("saved_total") - coalesce_zero("face_value")).alias(
                "desk_balance"
            ),
            when(col("unvalued") == 0, true_balance).alias("true_balance"),
            (col("saved_total") != stored_total()).alias("stale_total"),
            *count_columns,
        )
        .where(null_safe_not_equal("desk_balance", col("true_balance")))
    )


def _summarize_folio_payments(
    folios: DataFrame, payments: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Aggregate payments per folio: ``face_value``, net amount ``collected`` and counts by type."""
    unique_payments = deduplicate_payments(
        payments.withColumns(
            {
                "posted": null_safe_not_equal("state", "draft"),
                "sign": when(col("payment_type") == "outbound", -1).otherwise(1),
                "debit": array_money_sum("move_lines.debit"),
            }
        ),
        *("folio_id", "amount", "currency", "posted", "sign", "debit"),
    )
    conversions = payments_in_company_currency(payments, hotels).drop("currency")
    folio_currencies = folios.select("folio_id", col("currency").alias("billed_in"))
    is_posted = col("posted")
    is_foreign = null_safe_not_equal("currency", col("billed_in"))
    at_latest_rate = (
        floor(col("company_amount") * 100 + 0.5).cast("decimal(20,0)") / 100
    )
    converted_amount = when(col("basis") == "booked", col("debit")).otherwise(
        at_latest_rate
    )
    folio_amount = when(~is_foreign, col("amount")).when(
        col("company_currency") == col("billed_in"), converted_amount
    )
    return (
        lookup(
            unique_payments.join(conversions, "payment_id", "left"),
            folio_currencies,
            "folio_id",
            "inner",
        )
        .groupBy("folio_id")
        .agg(
            F.sum("amount").alias("face_value"),
            F.sum(when(is_posted, col("sign") * folio_amount)).alias("collected"),
            count_if(~is_posted).alias("drafts"),
            count_if(is_posted & (col("sign") < 0)).alias("refunds"),
            count_if(is_posted & is_foreign & folio_amount.isNotNull()).alias(
                "converted"
            ),
            count_if(is_posted & folio_amount.isNull()).alias("unvalued"),
        )
    )


def late_charges(folio_lines: DataFrame, folios: DataFrame) -> DataFrame:
    """Aggregate charges posted after check-out by hotel, currency and posting month."""
    checked_out = folios.where(
        (col("hotel_policy") == CHECKED_OUT) & null_safe_not_equal("state", "cancel")
    )
    stays = checked_out.select(
        "folio_id", "warehouse_id", "currency", col("checkout_date").alias("left")
    )
    return (
        lookup(folio_lines, stays, "folio_id", "inner")
        .where(col("create_date") > col("left"))
        .groupBy("warehouse_id", "currency", month_start("create_date").alias("month"))
        .agg(
            count("*").alias("charges"),
            count_distinct("folio_id").alias("folios"),
            money_sum(line_charge()).alias("amount"),
            money_sum(line_charge(), where=col("invoice_id").isNull()).alias(
                "not_invoiced"
            ),
        )
    )


def room_status_discrepancies(reports: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return reports that mark an unbooked room as occupied or a booked room as available.

    To avoid a join, bookings and reports are unioned into one timeline per room. A running maximum
    gives each report the latest check-out among the bookings that had started by then.
    """
    valid_bookings = active_bookings(bookings).where(
        BOOKING_PERIOD.is_sound() & col("room_id").isNotNull()
    )
    occupancy_reports = reports.where(
        col("status").isin("occupied", "available")
    ).distinct()
    timeline = union_all(
        valid_bookings.select(
            "room_id", "booking_id", col("check_in").alias("ts"), "check_out"
        ),
        occupancy_reports,
    )
    # A booking has a null action_id, so it sorts before a report with the same timestamp.
    order_by = ["ts", "action_id", "booking_id"]
    booked_until = when(col("latest_check_out") >= col("ts"), col("latest_check_out"))
    return (
        with_window_measures(
            timeline, ["room_id"], order_by, latest_check_out=max_before("check_out")
        )
        .where(booked_until.isNull() == (col("status") == "occupied"))
        .select(*occupancy_reports.columns, booked_until.alias("booked_until"))
    )
