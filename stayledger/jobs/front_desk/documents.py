"""Jobs that build, render and localize receipts, registration cards and invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayledger.functions import money
from stayledger.operators import documents, rendering
from stayledger.operators.feeds import distinct_action_targets, deduplicate_payments
from stayledger.operators.folios import mark_folios_sent
from stayledger.operators.imports import label_catalogue
from stayledger.operators.invoices import invoice_line_labels
from stayledger.operators.payments import post_draft_payments
from stayledger.plans.joins import lookup
from stayledger.sources.snapshots import publish_result, publishing
from stayledger.sources.tables import Source, Tables


def print_receipts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the data for requested receipts and post any of their payments still in draft.

    Publishes the full ``payments`` table, deduplicated to one row per payment, and ``receipts``.
    """
    tables = Tables(spark, source)
    requested_ids_df = distinct_action_targets(
        tables.desk_actions, "print_receipt", "payment_id"
    )
    printed_df = post_draft_payments(
        lookup(tables.payments, requested_ids_df, "payment_id", "left_semi")
    )
    receipts_df = _build_receipts(printed_df, tables).drop("warehouse_id")
    if target:
        payments_df = post_draft_payments(
            deduplicate_payments(tables.payments), requested_ids_df
        )
        with publishing(spark, target) as writer:
            writer.replace("payments", payments_df)
            receipts_df = writer.replace("receipts", receipts_df)
    return receipts_df


def render_receipts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Render a printable HTML receipt for every payment, partitioned by language."""
    tables = Tables(spark, source)
    pages_df = rendering.render_receipts(
        _build_receipts(tables.payments, tables), _load_labels(tables)
    )
    return publish_result(pages_df, target, "receipt_pages", split_by=["lang"])


def receipt_company_amount(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Compute the company-currency amount printed on each foreign-currency payment's receipt."""
    tables = Tables(spark, source)
    amounts_df = deduplicate_payments(
        documents.receipt_company_amount(tables.payments, tables.hotels),
        *("amount", "currency", "company_currency", "company_amount"),
    )
    return publish_result(amounts_df, target, "receipt_company_amounts")


def print_registration_cards(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the data for requested registration cards and mark their draft folios as sent.

    Publishes the full ``folios`` table and ``registration_cards``.
    """
    tables = Tables(spark, source)
    requested_ids_df = distinct_action_targets(
        tables.desk_actions, "print_card", "folio_id"
    )
    printed_df = mark_folios_sent(
        tables.folios.join(requested_ids_df, "folio_id", "left_semi")
    )
    cards_df = _build_registration_cards(printed_df, tables).drop("warehouse_id")
    if target:
        with publishing(spark, target) as writer:
            writer.replace("folios", mark_folios_sent(tables.folios, requested_ids_df))
            cards_df = writer.replace("registration_cards", cards_df)
    return cards_df


def render_registration_cards(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Render a printable HTML registration card for every folio, partitioned by language."""
    tables = Tables(spark, source)
    cards_df = _build_registration_cards(tables.folios, tables)
    pages_df = rendering.render_registration_cards(
        cards_df, tables.hotels, _load_labels(tables)
    )
    return publish_result(
        pages_df, target, "registration_card_pages", split_by=["lang"]
    )


def render_invoices(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Render a printable HTML page for every invoice, localized with its hotel's label files."""
    tables = Tables(spark, source)
    labels_df = label_catalogue(tables.import_lines)
    lines_df = invoice_line_labels(
        tables.folio_lines.where("invoice_id IS NOT NULL"), tables.products
    )
    invoices_df = documents.invoice_documents(
        tables.invoices,
        lines_df,
        tables.folios,
        tables.partners,
        tables.payments,
        labels_df,
    )
    pages_df = rendering.render_invoices(invoices_df, labels_df)
    return publish_result(pages_df, target, "invoice_pages", split_by=["lang"])


def translate_labels(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Translate payment methods into the payer's language, falling back to the stored label."""
    tables = Tables(spark, source)
    payments_df = deduplicate_payments(
        tables.payments, "partner_id", "warehouse_id", "journal"
    )
    with_lang_df = documents.with_partner_lang(payments_df, tables.partners)
    translated_df = documents.translate_labels(
        with_lang_df, label_catalogue(tables.import_lines), "journal"
    ).select("payment_id", "lang", col("journal").alias("label"), "shown", "translated")
    return publish_result(translated_df, target, "payment_labels")


def format_money(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Format each payment's amount for the payer's locale."""
    tables = Tables(spark, source)
    payments_df = deduplicate_payments(
        tables.payments, "partner_id", "amount", "currency"
    )
    formatted_df = documents.with_partner_lang(payments_df, tables.partners).select(
        "payment_id",
        "lang",
        money.format_money("amount", "currency", "lang").alias("amount_text"),
    )
    return publish_result(formatted_df, target, "payment_amount_texts")


def _build_receipts(payments_df: DataFrame, tables: Tables) -> DataFrame:
    return documents.payment_receipts(
        payments_df, tables.payments, tables.folios, tables.partners, tables.hotels
    )


def _build_registration_cards(folios_df: DataFrame, tables: Tables) -> DataFrame:
    return documents.registration_cards(
        folios_df, tables.partners, tables.folio_lines, tables.hotels
    )


def _load_labels(tables: Tables) -> DataFrame | None:
    """Load the hotels' custom labels, or return None if the source has no ``import_lines``."""
    lines_df = tables.find("import_lines")
    return None if lines_df is None else label_catalogue(lines_df)
