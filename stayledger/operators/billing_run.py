"""Batch invoicing of unbilled charges on confirmed folios."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_append, coalesce, col, count, lit, when

from stayledger.functions.columns import first_matching_condition, coalesce_zero
from stayledger.functions.money import line_net, line_tax, money_sum, stored_total
from stayledger.operators.feeds import deduplicate_payments
from stayledger.plans.joins import lookup
from stayledger.plans.lineage import checkpointed
from stayledger.plans.merges import union_all, update_targets, assign_surrogate_ids
from stayledger.sources.tables import Tables

CONFIRMED_STATES = ("sale", "done")


def build_pending_bills(
    folios: DataFrame,
    folio_lines: DataFrame,
    payments: DataFrame,
    existing_ids: DataFrame,
) -> DataFrame:
    """Total the uninvoiced lines per confirmed folio and assign a new invoice id or an ``error``.

    Folios already marked as invoiced are included, so late charges get an additional invoice.
    """
    unbilled_totals = (
        folio_lines.where(col("invoice_id").isNull())
        .groupBy("folio_id")
        .agg(
            count("*").alias("lines"),
            money_sum(line_net()).alias("amount_untaxed"),
            money_sum(line_tax()).alias("amount_tax"),
        )
    )
    confirmed_folios = folios.where(col("state").isin(*CONFIRMED_STATES))
    payment_counts = (
        deduplicate_payments(payments, "folio_id").groupBy("folio_id").count()
    )
    error = first_matching_condition(
        {
            "no_guest": col("partner_id").isNull(),
            "no_currency": col("currency").isNull(),
        }
    )
    bills = checkpointed(
        confirmed_folios.select("folio_id", "partner_id", "currency")
        .join(unbilled_totals, "folio_id")
        .join(payment_counts, "folio_id", "left")
        .withColumn("amount_total_signed", stored_total())
        .withColumn(
            "payments_linked", coalesce_zero(when(error.isNull(), col("count")))
        )
        .withColumn("error", error)
        .drop("count")
    )
    valid_bills = bills.where("error IS NULL")
    bills_with_ids = assign_surrogate_ids(
        valid_bills, "new_invoice_id", ["folio_id"], existing_ids
    )
    all_bills = union_all(bills_with_ids, bills.where("error IS NOT NULL"))
    return all_bills.select("folio_id", "new_invoice_id", *bills.columns[1:])


def apply_billing(bills: DataFrame, tables: Tables) -> dict[str, DataFrame]:
    """Create draft invoices for the valid bills and return the four updated tables in full."""
    valid_bills = bills.where("error IS NULL")
    new_id = col("new_invoice_id")
    id_mapping = valid_bills.select("folio_id", new_id)
    draft_invoices = valid_bills.select(
        new_id.alias("invoice_id"),
        *("folio_id", "partner_id", "amount_total_signed", "currency"),
        lit("draft").alias("state"),
    )
    lines = lookup(tables.folio_lines, id_mapping, "folio_id")
    payments = lookup(deduplicate_payments(tables.payments), id_mapping, "folio_id")
    appended_ids = coalesce(array_append("invoice_ids", new_id), array(new_id))
    invoice_ids = when(new_id.isNull(), col("invoice_ids")).otherwise(appended_ids)
    return {
        "invoices": union_all(tables.invoices, draft_invoices),
        "folios": update_targets(
            tables.folios, id_mapping, "folio_id", invoice_status=lit("invoiced")
        ),
        "folio_lines": lines.withColumn(
            "invoice_id", coalesce("invoice_id", new_id)
        ).drop(new_id),
        "payments": payments.withColumn("invoice_ids", invoice_ids).drop(new_id),
    }
