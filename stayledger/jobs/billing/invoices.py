"""Invoice jobs: creation, settlement, payer assignment, printing and summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stayledger.operators import billing_run, invoices
from stayledger.operators.invoices import LINK_KEYS, LINKS_TABLE
from stayledger.plans.lineage import checkpointed
from stayledger.plans.merges import replace_groups
from stayledger.sources.snapshots import publish_result, publishing
from stayledger.sources.tables import Source, Tables


def invoice_folios(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Invoice the unbilled charges of confirmed folios and link their payments to the invoices.

    Publishes the full ``invoices``, ``folios``, ``folio_lines`` and ``payments`` tables, and writes
    unbillable folios to ``billing_quarantine``. Rerunning with this output overlaid on the source
    creates no new invoices.
    """
    tables = Tables(spark, source)
    bills_df = billing_run.build_pending_bills(
        tables.folios,
        tables.folio_lines,
        tables.payments,
        tables.ids_in_use("invoices"),
    )
    if target:
        bills_df = checkpointed(bills_df)
        with publishing(spark, target) as writer:
            for name, df in billing_run.apply_billing(bills_df, tables).items():
                writer.replace(name, df)
            writer.replace("billing_quarantine", bills_df.where("error IS NOT NULL"))
    return bills_df


def link_payments_to_invoices(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Link each folio's new invoices to all of its payments, preserving existing links.

    Merges the links into ``payment_invoices``. Links already in the source's ``payment_invoices``
    table have ``is_new`` set to false.
    """
    tables = Tables(spark, source)
    new_invoices_df = invoices.new_invoices(tables.desk_actions, tables.invoices)
    links_df = invoices.link_payments_to_invoices(tables.payments, new_invoices_df)
    if (existing_df := tables.find(LINKS_TABLE)) is not None:
        links_df = replace_groups(
            links_df, existing_df.withColumn("is_new", lit(False)), LINK_KEYS
        )
    if target:
        with publishing(spark, target) as writer:
            writer.insert_new(LINKS_TABLE, links_df.select(LINK_KEYS), LINK_KEYS)
    return links_df


def invoice_settlement(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Allocate each folio's payments to its invoices in FIFO order and return the allocations."""
    tables = Tables(spark, source)
    allocations_df = invoices.invoice_settlement(tables.payments, tables.invoices)
    return publish_result(allocations_df, target, "invoice_settlement")


def bill_invoices_to_drivers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply vehicle changes to invoices and bill each one to its new vehicle's driver.

    Publishes the full ``invoices`` table.
    """
    tables = Tables(spark, source)
    existing_df = tables.invoices
    updated_df = invoices.bill_invoices_to_drivers(
        tables.desk_actions, existing_df, tables.vehicles
    )
    publish_result(updated_df.select(existing_df.columns), target, "invoices")
    return updated_df.select(
        "invoice_id", "vehicle_id", "partner_id", "previous_partner_id", "rebilled"
    )


def print_invoice_lines(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Format each invoice's lines for printing, adding a prefix to room charges."""
    tables = Tables(spark, source)
    lines_df = invoices.print_invoice_lines(
        tables.folio_lines, tables.invoices, tables.products
    )
    return publish_result(lines_df, target, "printable_invoice_lines")


def invoice_cards(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build invoice board cards with the partner, vehicle, total and state colour class."""
    tables = Tables(spark, source)
    cards_df = invoices.invoice_cards(tables.invoices, tables.partners, tables.vehicles)
    return publish_result(cards_df, target, "invoice_cards")


def vehicle_billing_summary(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Aggregate monthly billing per vehicle and count invoices not billed to its driver."""
    tables = Tables(spark, source)
    summary_df = invoices.vehicle_billing_summary(
        tables.invoices, tables.vehicles, tables.partners
    )
    return publish_result(summary_df, target, "vehicle_billing")
