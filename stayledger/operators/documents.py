"""Denormalised data for receipts, registration cards and invoices, with one row per document."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    nullif,
    sort_array,
    struct,
    when,
)

from stayledger.functions.columns import null_safe_not_equal
from stayledger.functions.money import last_journal_amount
from stayledger.functions.text import language_or_default
from stayledger.operators.balances import TOTAL_COLUMNS, folio_balance
from stayledger.operators.feeds import deduplicate_payments
from stayledger.operators.guests import folio_adults
from stayledger.operators.payments import with_company_currency
from stayledger.operators.stays import first_room_line, stay_duration
from stayledger.plans.joins import lookup, null_skew_lookup


def with_partner_lang(df: DataFrame, partners: DataFrame) -> DataFrame:
    """Add the partner's ``lang`` to each row."""
    return lookup(df, partners.select("partner_id", "lang"), "partner_id")


def translate_labels(
    df: DataFrame, catalogue: DataFrame, label_column: str
) -> DataFrame:
    """Add ``shown``, the translation of ``label_column`` for each row's hotel and ``lang``.

    If there is no translation, ``shown`` falls back to the label and ``translated`` is false.
    """
    entries = catalogue.withColumnRenamed("msgid", label_column)
    translation = nullif("msgstr", lit(""))
    output_columns = {
        "shown": coalesce(translation, label_column),
        "translated": translation.isNotNull(),
    }
    joined = lookup(df, entries, ["warehouse_id", "lang", label_column])
    return joined.withColumns(output_columns).drop("msgstr")


def receipt_company_amount(payments: DataFrame, hotels: DataFrame) -> DataFrame:
    """Add ``company_currency`` and, for foreign-currency payments, ``company_amount``."""
    with_journal_amount = payments.withColumn(
        "company_amount", last_journal_amount("move_lines")
    )
    is_foreign = null_safe_not_equal("currency", col("company_currency"))
    return with_company_currency(with_journal_amount, hotels).withColumn(
        "company_amount", when(is_foreign, col("company_amount"))
    )


def payment_receipts(
    payments_to_print: DataFrame,
    payments: DataFrame,
    folios: DataFrame,
    partners: DataFrame,
    hotels: DataFrame,
) -> DataFrame:
    """Build a receipt for each payment in ``payments_to_print``.

    The balance is the folio's current balance after all ``payments``, not as of the payment date.
    """
    payment_columns = [
        "state",
        "reference",
        "partner_type",
        "payment_date",
        "journal",
        "amount",
        "currency",
    ]
    hotel_columns = ["company_currency", "company_amount", "warehouse_id"]
    payers = partners.select(
        "partner_id", col("name").alias("partner_name"), "street", "city", "vat", "lang"
    )
    balances = folio_balance(folios, payments).select(
        "folio_id", col("name").alias("folio_name"), *TOTAL_COLUMNS, "amount_balance"
    )
    receipts = deduplicate_payments(
        receipt_company_amount(payments_to_print, hotels).withColumnRenamed(
            "name", "reference"
        ),
        *("partner_id", "folio_id", *payment_columns, *hotel_columns),
    )
    return (
        receipts.transform(lookup, balances, "folio_id")
        .transform(lookup, payers, "partner_id")
        .select(
            "payment_id",
            *payment_columns,
            *payers.columns[1:],
            *balances.columns[1:],
            *hotel_columns,
        )
    )


def registration_cards(
    folios: DataFrame, partners: DataFrame, folio_lines: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Build a registration card for each folio with its guest, first room and stay details."""
    guest_columns = [
        "country",
        "birthday_date",
        "vat",
        "street",
        "city",
        "phone",
        "email",
        "lang",
    ]
    guests = partners.select(
        "partner_id", col("name").alias("guest_name"), *guest_columns, "company_id"
    )
    companies = partners.select(
        col("partner_id").alias("company_id"), col("name").alias("company")
    )
    return (
        stay_duration(folio_adults(folios), hotels)
        .join(first_room_line(folio_lines), "folio_id", "left")
        .transform(
            lookup, null_skew_lookup(guests, companies, "company_id"), "partner_id"
        )
        .select(
            "folio_id",
            "state",
            col("name").alias("folio_name"),
            "guest_name",
            *guest_columns,
            "company",
            "notes",
            "room",
            "rate",
            "currency",
            "adults",
            "checkin_date",
            "checkout_date",
            col("nights").alias("days"),
            "warehouse_id",
        )
    )


def invoice_documents(
    invoices: DataFrame,
    labelled_lines: DataFrame,
    folios: DataFrame,
    partners: DataFrame,
    payments: DataFrame,
    catalogue: DataFrame,
) -> DataFrame:
    """Return each invoice with its recipient, hotel, ``charges`` and linked ``payments``.

    A printed invoice is a single value, so its lines must be collected into arrays, sorted by id.
    """
    recipients = partners.select(
        "partner_id", col("name").alias("partner_name"), "lang"
    )
    headers = (
        invoices.transform(
            lookup, folios.select("folio_id", "warehouse_id"), "folio_id"
        )
        .transform(lookup, recipients, "partner_id")
        .withColumn("lang", language_or_default("lang"))
    )
    invoice_payments = deduplicate_payments(
        payments, "journal", "amount", "currency", "invoice_ids"
    ).withColumn("invoice_id", explode(array_distinct("invoice_ids")))
    payments_with_lang = lookup(
        invoice_payments,
        headers.select("invoice_id", "warehouse_id", "lang"),
        "invoice_id",
    )

    def collect_by_invoice(
        df: DataFrame, output_column: str, *columns: str
    ) -> DataFrame:
        sorted_items = sort_array(collect_list(struct(*columns))).alias(output_column)
        return (
            df.where(col("invoice_id").isNotNull())
            .groupBy("invoice_id")
            .agg(sorted_items)
        )

    charge_arrays = collect_by_invoice(
        labelled_lines, "charges", "line_id", "label", "qty", "price_unit"
    )
    translated_payments = translate_labels(payments_with_lang, catalogue, "journal")
    payment_arrays = collect_by_invoice(
        translated_payments, "payments", "payment_id", "shown", "amount", "currency"
    )
    return headers.join(charge_arrays, "invoice_id", "left").join(
        payment_arrays, "invoice_id", "left"
    )
