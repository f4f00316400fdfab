"""Payment feed jobs: ledger ingestion, cashier close, journal audits and currency conversion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayledger.operators import payments
from stayledger.operators.feeds import deduplicate_payments
from stayledger.plans.lineage import checkpointed
from stayledger.plans.merges import replace_groups
from stayledger.sources.snapshots import publish_result, publishing
from stayledger.sources.tables import Source, Tables


def register_payments(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Validate payments against their folios and idempotently insert valid ones into the ledger.

    Publishes ``payment_ledger``, partitioned by month, and ``payment_quarantine``. Both are updated
    incrementally. A quarantined payment moves to the ledger once it is redelivered and its folio
    passes validation.
    """
    tables = Tables(spark, source)
    entries_df = payments.register_payments(tables.payments, tables.folios)
    if target:
        entries_df = checkpointed(entries_df)
        valid_df = entries_df.where(col("error").isNull()).drop("error")
        invalid_df = entries_df.where(col("error").isNotNull())
        with publishing(spark, target) as writer:
            writer.insert_new(
                "payment_ledger", valid_df, ["payment_id"], split_by=["ledger_month"]
            )
            quarantine_df = replace_groups(
                writer.read("payment_quarantine", invalid_df), invalid_df, "payment_id"
            )
            ledger_df = writer.read("payment_ledger")
            writer.replace(
                "payment_quarantine",
                quarantine_df.join(ledger_df, "payment_id", "left_anti"),
            )
    return entries_df


def payment_drafts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Create a draft inbound payment for each register-payment request whose folio has a guest."""
    tables = Tables(spark, source)
    drafts_df = payments.payment_drafts(tables.desk_actions, tables.folios)
    return publish_result(drafts_df, target, "payment_drafts")


def non_draft_payments(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    first: int | None = None
) -> DataFrame:
    """List payments with reprintable receipts, optionally limited to the ``first`` N by id."""
    non_draft_df = payments.non_draft_payments(Tables(spark, source).payments)
    output_columns = ["name", "folio_id", "payment_date", "amount", "currency", "state"]
    result_df = deduplicate_payments(non_draft_df, *output_columns)
    if first is not None:
        result_df = result_df.orderBy("payment_id").limit(first)
    return publish_result(result_df, target, "non_draft_payments")


def cashier_close(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Aggregate payments by clerk, day and payment method, with subtotals per day and hotel."""
    return publish_result(
        payments.cashier_close(Tables(spark, source).payments), target, "cashier_close"
    )


def payment_journal_audit(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Find posted payments whose journal lines are missing, unbalanced or don't match the amount."""
    tables = Tables(spark, source)
    findings_df = payments.payment_journal_audit(tables.payments, tables.hotels)
    return publish_result(findings_df, target, "payment_journal_findings")


def payments_in_company_currency(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Convert foreign payments to the hotel's currency at their own or the latest booked rate."""
    tables = Tables(spark, source)
    converted_df = payments.payments_in_company_currency(tables.payments, tables.hotels)
    return publish_result(converted_df, target, "payments_in_company_currency")
