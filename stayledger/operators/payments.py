"""Payment registration, posting, cashier close reports and journal line audits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    grouping,
    lit,
    struct,
    when,
)

from stayledger.functions.columns import (
    null_safe_not_equal,
    first_matching_condition,
    is_true,
)
from stayledger.functions.dates import month_start
from stayledger.functions.money import array_money_sum, money, money_sum
from stayledger.functions.states import advance_draft_state
from stayledger.operators.feeds import select_actions, deduplicate_payments
from stayledger.plans.joins import lookup_with_match_flag, lookup
from stayledger.plans.merges import update_targets
from stayledger.plans.ordered import last_non_null, with_window_measures


def ledger_month() -> Column:
    """Return a payment's accounting month from ``payment_date``, or ``create_date`` if null."""
    return coalesce(month_start("payment_date"), month_start("create_date"))


def payment_aggregates() -> list[Column]:
    """Return aggregate expressions for the payment count and the inbound and outbound totals."""
    return [
        count("*").alias("payments"),
        money_sum("amount", where=col("payment_type") == "inbound").alias("received"),
        money_sum("amount", where=col("payment_type") == "outbound").alias("paid_out"),
    ]


def non_draft_payments(payments: DataFrame) -> DataFrame:
    """Filter out draft payments, keeping rows with a null state."""
    return payments.where(null_safe_not_equal("state", "draft"))


def with_company_currency(payments: DataFrame, hotels: DataFrame) -> DataFrame:
    """Add ``company_currency``, the currency of the hotel that took each payment."""
    currencies = hotels.select(
        "warehouse_id", col("currency").alias("company_currency")
    )
    return lookup(payments, currencies, "warehouse_id")


def payment_drafts(desk_actions: DataFrame, folios: DataFrame) -> DataFrame:
    """Return a prefilled inbound payment, or an ``error``, per ``register_payment`` action."""
    requests = select_actions(desk_actions, "register_payment", "folio_id")
    return _validate_against_folio(requests, folios).select(
        "action_id",
        "folio_id",
        col("guest_id").alias("partner_id"),
        when(col("error").isNull(), "inbound").alias("payment_type"),
        "error",
    )


def register_payments(payments: DataFrame, folios: DataFrame) -> DataFrame:
    """Build a ledger entry per payment, with an ``error`` if its folio is unknown or has no guest.

    The folio is optional. A null ``partner_id`` defaults to the folio's guest.
    """
    entries = deduplicate_payments(
        payments.withColumn("ledger_month", ledger_month()),
        *("folio_id", "partner_id", "amount", "currency", "ledger_month"),
    )
    return (
        _validate_against_folio(entries, folios)
        .withColumns(
            {
                "partner_id": coalesce("partner_id", "guest_id"),
                "error": when(col("folio_id").isNotNull(), col("error")),
            }
        )
        .select(*entries.columns, "error")
    )


def post_draft_payments(
    payments: DataFrame, targets: DataFrame | None = None
) -> DataFrame:
    """Mark draft payments as posted, limited to those in ``targets`` if it is given."""
    return update_targets(
        payments, targets, "payment_id", state=advance_draft_state("state", "posted")
    )


def cashier_close(payments: DataFrame) -> DataFrame:
    """Aggregate payments by clerk, day and payment method, with daily and per-hotel subtotals."""
    hotel_keys = ["warehouse_id", "currency"]
    day_keys = [*hotel_keys, "payment_date"]
    clerk_keys = [*day_keys, "create_uid", "journal"]
    scope = first_matching_condition(
        {
            "hotel": grouping("payment_date") == 1,
            "day": grouping("journal") == 1,
            "clerk": lit(True),
        }
    )
    return (
        deduplicate_payments(
            non_draft_payments(payments), *clerk_keys, "payment_type", "amount"
        )
        .groupingSets([clerk_keys, day_keys, hotel_keys], *clerk_keys)
        .agg(scope.alias("scope"), *payment_aggregates())
        .select("scope", *clerk_keys, "payments", "received", "paid_out")
        .withColumn("net", money(col("received") - col("paid_out")))
    )


def payment_journal_audit(payments: DataFrame, hotels: DataFrame) -> DataFrame:
    """Find non-draft payments with missing or unbalanced journal lines, or an amount mismatch."""
    debit = col("total_debit")
    credit = col("total_credit")
    is_domestic = col("currency") == col("company_currency")
    finding = first_matching_condition(
        {
            "no_lines": ~col("has_lines"),
            "unbalanced": debit != credit,
            "amount_mismatch": is_domestic & (debit != col("amount")),
        }
    )
    payments_with_totals = non_draft_payments(payments).withColumns(
        {
            "has_lines": is_true(exists("move_lines", lambda line: line.isNotNull())),
            "total_debit": array_money_sum("move_lines.debit"),
            "total_credit": array_money_sum("move_lines.credit"),
        }
    )
    findings = with_company_currency(payments_with_totals, hotels).withColumn(
        "finding", finding
    )
    return deduplicate_payments(
        findings.where(col("finding").isNotNull()),
        *("warehouse_id", "amount", "total_debit", "total_credit", "finding"),
    )


def payments_in_company_currency(payments: DataFrame, hotels: DataFrame) -> DataFrame:
    """Convert foreign-currency payments to their hotel's currency.

    A payment with journal lines uses the exchange rate they imply. For other payments, the rate is
    forward-filled from the latest booked payment with the same currency pair, across all hotels.
    """
    currency_pair = ["currency", "company_currency"]
    foreign_payments = deduplicate_payments(
        with_company_currency(payments, hotels)
        .where(col("currency") != col("company_currency"))
        .withColumn("debit", array_money_sum("move_lines.debit")),
        *(*currency_pair, "create_date", "amount", "debit"),
    ).withColumn("needs_rate", (col("amount") <= 0) | (col("debit") <= 0))
    amount = col("amount").cast("double")
    implied_quote = struct(
        "payment_id", (col("debit").cast("double") / amount).alias("rate")
    )
    payments_with_quotes = with_window_measures(
        foreign_payments,
        currency_pair,
        ["create_date", "needs_rate", "payment_id"],
        quote=last_non_null(when(~col("needs_rate"), implied_quote)),
    )
    basis = first_matching_condition(
        {
            "booked": ~col("needs_rate"),
            "carried": col("quote").isNotNull(),
            "none": lit(True),
        }
    )
    return payments_with_quotes.select(
        "payment_id",
        *currency_pair,
        basis.alias("basis"),
        col("quote.payment_id").alias("rate_payment_id"),
        col("quote.rate").alias("rate"),
        (amount * col("quote.rate")).alias("company_amount"),
    )


def _validate_against_folio(df: DataFrame, folios: DataFrame) -> DataFrame:
    guests = folios.select("folio_id", col("partner_id").alias("guest_id"))
    error = first_matching_condition(
        {"unknown_folio": ~col("is_known"), "no_guest": col("guest_id").isNull()}
    )
    return lookup_with_match_flag(df, guests, "folio_id", "is_known").withColumn(
        "error", error
    )
