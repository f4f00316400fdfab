"""Statements, period reports and receivables."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.operators import ledgers
from stayledger.sources.snapshots import publish_result
from stayledger.sources.tables import Source, Tables


def folio_statement(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """List each folio's charges and payments in chronological order with a running balance."""
    tables = Tables(spark, source)
    entries_df = ledgers.folio_statement(
        tables.folios, tables.folio_lines, tables.payments
    )
    return publish_result(entries_df, target, "folio_statements")


def month_end_guest_ledger(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Compute monthly charges, payments and closing balances per hotel and currency.

    Publishes ``guest_ledger``, partitioned by month. Every run recomputes all months, so a late or
    backdated payment restates its own month and all later ones.
    """
    tables = Tables(spark, source)
    ledger_df = ledgers.month_end_guest_ledger(
        tables.folios, tables.folio_lines, tables.payments
    )
    return publish_result(ledger_df, target, "guest_ledger", split_by=["month"])


def folio_total_report(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    date_start: str = "2019-04-01",
    date_end: str = "2019-09-30",
) -> DataFrame:
    """Report all stays within a date range, with the net total per currency."""
    tables = Tables(spark, source)
    report_df = ledgers.folio_total_report(
        tables.folios, tables.partners, date_start, date_end
    )
    return publish_result(report_df, target, "folio_total_report")


def receivables_aging(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    as_of: str = "2020-01-01",
) -> DataFrame:
    """Group open balances by hotel, currency and time since check-out to prioritize collections."""
    tables = Tables(spark, source)
    aging_df = ledgers.receivables_aging(tables.folios, tables.payments, as_of)
    return publish_result(aging_df, target, "receivables_aging")


def company_receivables(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Roll up open balances to each guest's top-level parent company."""
    tables = Tables(spark, source)
    receivables_df = ledgers.company_receivables(
        tables.partners, tables.folios, tables.payments
    )
    return publish_result(receivables_df, target, "company_receivables")


def approx_balance_quantiles(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Estimate the median and upper quantiles of open balances, per currency and folio state."""
    tables = Tables(spark, source)
    quantiles_df = ledgers.approx_balance_quantiles(tables.folios, tables.payments)
    return publish_result(quantiles_df, target, "balance_quantiles")
