"""Folio totals, payments and balances."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.operators import balances
from stayledger.plans.merges import apply_updates
from stayledger.sources.snapshots import publish_result, publishing
from stayledger.sources.tables import Source, Tables


def folio_balance(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Compute each folio's total, payments and outstanding balance."""
    tables = Tables(spark, source)
    balances_df = balances.folio_balance(tables.folios, tables.payments).select(
        "folio_id",
        "partner_id",
        "currency",
        "amount_total",
        "amount_payments",
        "amount_balance",
    )
    return publish_result(balances_df, target, "folio_balances")


def recompute_folio_amounts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Recompute each folio's totals from its lines and flag stale stored totals.

    Publishes ``folio_amounts`` and the full ``folios`` table with the updated totals.
    """
    tables = Tables(spark, source)
    amounts_df = balances.recompute_folio_amounts(
        tables.folios, tables.folio_lines, tables.payments
    )
    if target:
        with publishing(spark, target) as writer:
            amounts_df = writer.replace("folio_amounts", amounts_df)
            updates_df = amounts_df.where("was_stale").select(
                "folio_id", *balances.TOTAL_COLUMNS
            )
            writer.replace(
                "folios", apply_updates(tables.folios, updates_df, "folio_id")
            )
    return amounts_df


def folio_payment_lines(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """List each folio's payments along with their total."""
    tables = Tables(spark, source)
    lines_df = balances.folio_payment_lines(tables.folios, tables.payments)
    return publish_result(lines_df, target, "folio_payment_lines")
