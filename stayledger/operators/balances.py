"""Folio totals, payments and outstanding balances.

Every payment that references a folio counts at face value, regardless of its state, direction or
currency. To exclude payments, filter them before calling these functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from stayledger.functions.columns import null_safe_not_equal
from stayledger.functions.money import (
    line_net,
    line_tax,
    money,
    money_sum,
    stored_total,
)
from stayledger.operators.feeds import deduplicate_payments
from stayledger.plans.joins import lookup

TOTAL_COLUMNS = ["amount_untaxed", "amount_tax"]


def folio_payments_total(folios: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``amount_payments`` to each folio, defaulting to 0 if it has no payments."""
    payment_totals = _sum_payments_by_folio(
        deduplicate_payments(payments, "folio_id", "amount")
    )
    return folios.join(payment_totals, "folio_id", "left").withColumn(
        "amount_payments", money("amount_payments")
    )


def folio_balance(folios: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``amount_total``, ``amount_payments`` and ``amount_balance`` to each folio.

    The balance is negative when the guest has overpaid.
    """
    return folio_payments_total(folios, payments).withColumns(
        {
            "amount_total": stored_total(),
            "amount_balance": money(stored_total() - col("amount_payments")),
        }
    )


def open_balances(folios: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the rows of :func:`folio_balance` with a positive balance."""
    return folio_balance(folios, payments).where(col("amount_balance") > 0)


def with_totals_from_lines(
    folios: DataFrame, folio_lines: DataFrame, where: Column | None = None
) -> DataFrame:
    """Recompute folio totals from their lines, optionally only for folios matching ``where``."""
    line_totals = folio_lines.groupBy("folio_id").agg(
        F.sum(line_net()).alias("_net"), F.sum(line_tax()).alias("_tax")
    )
    updates = {"amount_untaxed": money("_net"), "amount_tax": money("_tax")}
    if where is not None:
        updates = {
            name: when(where, value).otherwise(col(name))
            for name, value in updates.items()
        }
    return (
        folios.join(line_totals, "folio_id", "left")
        .withColumns(updates)
        .select(folios.columns)
    )


def recompute_folio_amounts(
    folios: DataFrame, folio_lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Recompute each folio's totals and balance from its lines, and flag stale stored totals."""
    stored_amounts = folios.select(
        "folio_id", *TOTAL_COLUMNS, struct(*TOTAL_COLUMNS).alias("saved")
    )
    return folio_balance(
        with_totals_from_lines(stored_amounts, folio_lines), payments
    ).select(
        "folio_id",
        *TOTAL_COLUMNS,
        "amount_total",
        "amount_payments",
        "amount_balance",
        null_safe_not_equal("saved", struct(*TOTAL_COLUMNS)).alias("was_stale"),
    )


def folio_payment_lines(folios: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the payments that match a folio, each with that folio's payment total."""
    detail_columns = ["payment_date", "journal", "amount", "state", "create_uid"]
    lines = deduplicate_payments(
        payments.where(col("folio_id").isNotNull()), "folio_id", *detail_columns
    )
    folio_totals = folios.select("folio_id", col("name").alias("folio_name")).join(
        _sum_payments_by_folio(lines), "folio_id"
    )
    return lookup(lines, folio_totals, "folio_id", "inner").select(
        "payment_id",
        "folio_id",
        "folio_name",
        *detail_columns,
        col("amount_payments").alias("folio_payments_total"),
    )


def checkout_payment_requests(balances: DataFrame) -> DataFrame:
    """Build an inbound payment request for the full amount of each outstanding folio balance."""
    return balances.where(col("amount_balance") > 0).select(
        "folio_id",
        "partner_id",
        lit("inbound").alias("payment_type"),
        col("amount_balance").alias("amount"),
        "currency",
    )


def _sum_payments_by_folio(unique_payments: DataFrame) -> DataFrame:
    return unique_payments.groupBy("folio_id").agg(
        money_sum("amount").alias("amount_payments")
    )
