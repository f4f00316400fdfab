"""Audits of balances, charges and room statuses."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.operators import audits
from stayledger.operators.housekeeping import status_reports
from stayledger.sources.snapshots import publish_result
from stayledger.sources.tables import Source, Tables


def balance_reconciliation(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Find and recompute balances distorted by stale totals, drafts, refunds or currencies."""
    tables = Tables(spark, source)
    discrepancies_df = audits.balance_reconciliation(
        tables.folios, tables.folio_lines, tables.payments, tables.hotels
    )
    return publish_result(discrepancies_df, target, "balance_reconciliation")


def late_charges(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Summarize charges posted after check-out, including the uninvoiced amount."""
    tables = Tables(spark, source)
    return publish_result(
        audits.late_charges(tables.folio_lines, tables.folios), target, "late_charges"
    )


def room_status_discrepancies(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """List rooms reported as occupied without a booking, or as available while booked."""
    tables = Tables(spark, source)
    discrepancies_df = audits.room_status_discrepancies(
        status_reports(tables.desk_actions), tables.bookings
    )
    return publish_result(discrepancies_df, target, "room_status_discrepancies")
