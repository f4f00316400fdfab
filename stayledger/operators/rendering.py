"""Render receipts, registration cards and invoices as printable HTML using column expressions.

Captions are translated using the hotel's label ``catalogue``. If it has no entry, receipts and
cards fall back to built-in translations for Spanish locales; everything else stays in English.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
)

from stayledger.functions.columns import null_safe_not_equal, coalesce_zero
from stayledger.functions.money import format_money
from stayledger.functions.text import (
    render_template,
    escape_html,
    is_spanish,
    language_or_default,
)
from stayledger.plans.joins import lookup

PAGE_TEMPLATE = (
    '<!DOCTYPE html><html><head><meta charset="utf-8"></head><body>{body}</body></html>'
)
ROW_TEMPLATE = "<tr><th>{label}</th><td>{value}</td></tr>"
AMOUNT_TEMPLATE = '<data value="{exact}">{styled}</data>'
RECEIPT_TEMPLATE = (
    "<section><h1>{guest_title}</h1><table>{rows}</table></section><hr>"
    "<section><h1>{hotel_title}</h1><table>{rows}</table></section>"
)
CARD_TEMPLATE = (
    "<header><h1>{hotel}</h1><h2>{folio}</h2></header>"
    '<table style="white-space:pre-line">{rows}</table>'
    "<p>{signature}: ____________________</p><footer>{terms}</footer>"
)
INVOICE_TEMPLATE = (
    "<h1>{title}</h1><table>{rows}</table><table>{charges}</table>"
    "<h2>{payments_title}</h2><table>{payments}</table>"
)
INVOICE_CAPTIONS = (
    *(
        "Invoice",
        "Number",
        "Date",
        "Customer",
        "Total",
        "Description",
        "Quantity",
        "Unit price",
    ),
    *("Payments", "Payment", "Means of payment", "Amount", "Currency"),
)

# Built-in Spanish translations of the receipt and registration card captions.
SPANISH_CAPTIONS = {
    "Address": "Dirección",
    "Adults": "Adultos",
    "Amount paid": "Importe pagado",
    "Arrival (UTC)": "Llegada (UTC)",
    "Before tax": "Antes de impuestos",
    "Born": "Nacimiento",
    "City": "Ciudad",
    "Country": "País",
    "Date": "Fecha",
    "Departure (UTC)": "Salida (UTC)",
    "Email": "Correo",
    "Firm": "Empresa",
    "Folio": "Folio",
    "Guest": "Huésped",
    "Identity number": "Documento",
    "In the hotel's currency": "En la moneda del hotel",
    "Means of payment": "Medio de pago",
    "Name": "Nombre",
    "Nights": "Noches",
    "Notes": "Notas",
    "Payer": "Pagador",
    "Phone": "Teléfono",
    "Rate": "Tarifa",
    "Receipt: guest copy": "Recibo: copia del huésped",
    "Receipt: hotel copy": "Recibo: copia del hotel",
    "Reference": "Referencia",
    "Room": "Habitación",
    "Signature": "Firma",
    "Still owed": "Saldo",
    "Tax": "Impuestos",
}


def render_receipts(
    receipts: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Render one HTML page per receipt, containing a guest copy and a hotel copy."""
    is_foreign = null_safe_not_equal("currency", col("company_currency"))
    rows = [
        _render_row("Payer", escape_html("partner_type")),
        _render_row("Name", escape_html("partner_name")),
        _render_row("Address", escape_html("street")),
        _render_row("City", escape_html("city")),
        _render_optional_row("Identity number", "vat"),
        _render_optional_row("Date", "payment_date"),
        _render_optional_row("Reference", "reference"),
        _render_optional_row("Means of payment", "journal"),
        _render_row("Folio", escape_html("folio_name")),
        _render_row("Before tax", _render_amount("amount_untaxed")),
        _render_row("Tax", _render_amount("amount_tax")),
        _render_row("Amount paid", _render_amount("amount")),
        _render_row("Still owed", _render_amount("amount_balance")),
        when(
            is_foreign,
            _render_row(
                "In the hotel's currency",
                _render_amount("company_amount", "company_currency"),
            ),
        ),
    ]
    body = render_template(
        RECEIPT_TEMPLATE,
        guest_title=_translate_caption("Receipt: guest copy"),
        hotel_title=_translate_caption("Receipt: hotel copy"),
        rows=col("rows"),
    )
    return (
        _localize_documents(receipts, catalogue)
        .withColumn("rows", concat_ws("", *rows))
        .withColumns(
            {
                "is_foreign": is_foreign,
                "html": render_template(PAGE_TEMPLATE, body=body),
            }
        )
        .select("payment_id", "lang", "is_foreign", "html")
    )


def render_registration_cards(
    cards: DataFrame, hotels: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Render one HTML page per card, with the hotel's name as header and its terms as footer."""
    hotel_details = hotels.select(
        "warehouse_id",
        escape_html("name").alias("hotel"),
        escape_html("card_terms").alias("terms"),
    )
    rows = [
        _render_row("Guest", escape_html("guest_name")),
        _render_row("Country", escape_html("country")),
        _render_row("Born", escape_html("birthday_date")),
        _render_row("Identity number", escape_html("vat")),
        _render_row("Address", escape_html("street")),
        _render_row("City", escape_html("city")),
        _render_row("Phone", escape_html("phone")),
        _render_row("Email", escape_html("email")),
        _render_row("Firm", escape_html("company")),
        _render_row("Room", escape_html("room")),
        _render_row("Rate", _render_amount("rate")),
        _render_row("Adults", escape_html("adults")),
        _render_row("Arrival (UTC)", escape_html("checkin_date")),
        _render_row("Departure (UTC)", escape_html("checkout_date")),
        _render_row("Nights", escape_html("days")),
        _render_row("Notes", escape_html("notes")),
    ]
    body = render_template(
        CARD_TEMPLATE,
        hotel=col("hotel"),
        folio=escape_html("folio_name"),
        rows=concat_ws("", *rows),
        signature=_translate_caption("Signature"),
        terms=col("terms"),
    )
    return lookup(
        _localize_documents(cards, catalogue), hotel_details, "warehouse_id"
    ).select(
        "folio_id", "lang", render_template(PAGE_TEMPLATE, body=body).alias("html")
    )


def render_invoices(invoices: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Render one HTML page per invoice, with its ``title``, ``lines`` count and ``paid_by``."""

    def render_table_rows(array_column: str, **field_captions: str) -> Column:
        def render_cells(tag: str, values: Iterable[Column]) -> Column:
            cells = (
                render_template(f"<{tag}>{{value}}</{tag}>", value=value)
                for value in values
            )
            return render_template("<tr>{cells}</tr>", cells=concat(*cells))

        body = transform(
            array_column,
            lambda item: render_cells(
                "td", (escape_html(item[f]) for f in field_captions)
            ),
        )
        return concat_ws(
            "",
            render_cells("th", map(_translate_caption, field_captions.values())),
            body,
        )

    rows = [
        _render_row("Number", escape_html("number")),
        _render_row("Date", escape_html("date_invoice")),
        _render_row("Customer", escape_html("partner_name")),
        _render_row("Total", escape_html("amount_total_signed")),
        _render_row("Currency", escape_html("currency")),
    ]
    payment_captions = {
        "payment_id": "Payment",
        "shown": "Means of payment",
        "amount": "Amount",
    }
    body = render_template(
        INVOICE_TEMPLATE,
        title=_translate_caption("Invoice"),
        rows=concat(*rows),
        charges=render_table_rows(
            "charges", label="Description", qty="Quantity", price_unit="Unit price"
        ),
        payments_title=_translate_caption("Payments"),
        payments=render_table_rows("payments", **payment_captions, currency="Currency"),
    )
    journals = sort_array(array_distinct(array_compact("payments.shown")))
    return (
        _with_captions(invoices.withColumn("reads_spanish", lit(False)), catalogue)
        .withColumn("title", coalesce(col("captions")["Invoice"], lit("Invoice")))
        .withColumn("lines", coalesce_zero(array_size("charges")).cast("long"))
        .withColumn("paid_by", coalesce(journals, array().cast("array<string>")))
        .withColumn("html", render_template(PAGE_TEMPLATE, body=body))
        .select("invoice_id", "lang", "title", "lines", "paid_by", "html")
    )


def _localize_documents(documents: DataFrame, catalogue: DataFrame | None) -> DataFrame:
    locale_columns = {
        "lang": language_or_default("lang"),
        "reads_spanish": is_spanish("lang"),
    }
    return _with_captions(documents.withColumns(locale_columns), catalogue)


def _with_captions(documents: DataFrame, catalogue: DataFrame | None) -> DataFrame:
    """Add raw and HTML-escaped caption maps for each document's hotel and language."""
    if catalogue is None:
        return documents.withColumn(
            "html_captions", lit(None).cast("map<string,string>")
        )
    join_keys = ["warehouse_id", "lang"]
    captions = (
        catalogue.where(col("msgid").isin(*SPANISH_CAPTIONS, *INVOICE_CAPTIONS))
        .where(col("msgstr").isNotNull())
        .groupBy(join_keys)
        .agg(
            map_from_entries(collect_list(struct("msgid", "msgstr"))).alias("captions")
        )
        .withColumn(
            "html_captions",
            transform_values("captions", lambda _, text: escape_html(text)),
        )
    )
    return lookup(documents, captions, join_keys)


def _translate_caption(english: str) -> Column:
    fallback = when(
        col("reads_spanish"), SPANISH_CAPTIONS.get(english, english)
    ).otherwise(english)
    return coalesce(col("html_captions")[english], fallback)


def _render_row(label: str, value: Column) -> Column:
    return render_template(ROW_TEMPLATE, label=_translate_caption(label), value=value)


def _render_optional_row(label: str, column: str) -> Column:
    return when(
        col(column).cast("string") != "", _render_row(label, escape_html(column))
    )


def _render_amount(column: str, currency: str = "currency") -> Column:
    formatted = escape_html(format_money(column, currency, "lang"))
    markup = render_template(
        AMOUNT_TEMPLATE, exact=col(column).cast("string"), styled=formatted
    )
    return when(col(column).isNotNull(), markup)
