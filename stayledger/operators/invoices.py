"""Stay and vehicle invoices: line items, billed partners, payment allocation and board cards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    least,
    lit,
    struct,
    when,
)

from stayledger.functions.columns import null_safe_not_equal, is_true
from stayledger.functions.dates import month_start
from stayledger.functions.money import MONEY_TYPE, money, money_sum
from stayledger.functions.states import ISSUED_INVOICE_STATES, invoice_state_class
from stayledger.operators.feeds import deduplicate_payments
from stayledger.operators.payments import non_draft_payments
from stayledger.plans.joins import lookup, salted_join
from stayledger.plans.lineage import checkpointed
from stayledger.plans.merges import apply_updates, union_all
from stayledger.plans.ordered import (
    last_non_null,
    row_position,
    with_window_measures,
    total,
)

# Printed before the description of a room charge.
ROOM_PREFIX = "Habitación: "

# Name and key columns of the published payment-to-invoice link table.
LINKS_TABLE = "payment_invoices"
LINK_KEYS = ["payment_id", "invoice_id"]


def new_invoices(desk_actions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return distinct ``(folio_id, invoice_id)`` pairs for known invoices created at the desk."""
    create_actions = desk_actions.where(col("kind") == "create_invoice")
    pairs = create_actions.select("folio_id", "invoice_id").dropna().distinct()
    return lookup(pairs, invoices.select("invoice_id"), "invoice_id", "left_semi")


def link_payments_to_invoices(
    payments: DataFrame, folio_invoices: DataFrame
) -> DataFrame:
    """Return existing payment links plus a link from each payment to each new invoice of its folio.

    A hot folio has far more links than payments and invoices, so the links are never shuffled:
    each payment row carries its existing invoice ids, which lets duplicates be filtered locally.
    """
    unique_payments = deduplicate_payments(payments, "folio_id", "invoice_ids")
    existing_links = unique_payments.select(
        "payment_id",
        explode(array_distinct(array_compact("invoice_ids"))).alias("invoice_id"),
        lit(False).alias("is_new"),
    )
    new_links = (
        salted_join(unique_payments, folio_invoices, "folio_id", spread_by="payment_id")
        .where(~is_true(array_contains("invoice_ids", col("invoice_id"))))
        .select("payment_id", "invoice_id", lit(True).alias("is_new"))
    )
    return existing_links.unionByName(new_links)


def invoice_settlement(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Allocate payments to invoices in FIFO order, per folio and currency.

    Running totals turn payments and invoices into two sequences of amount intervals. The amount
    applied is the overlap between a payment's interval and an invoice's. Every overlap begins at
    the start of one of the two, so a single ordered pass over the interval starts finds them all.
    """
    account_keys = ["folio_id", "currency"]

    def select_items(
        df: DataFrame, side: str, id_column: str, amount_column: str, item_date: Column
    ) -> DataFrame:
        return df.where(col("folio_id").isNotNull() & (col(amount_column) > 0)).select(
            *account_keys,
            lit(side).alias("side"),
            item_date.isNull().alias("undated"),
            item_date.cast("timestamp_ntz").alias("due"),
            col(id_column).alias("id"),
            col(amount_column).alias("amount"),
        )

    inbound_payments = non_draft_payments(payments).where(
        col("payment_type") == "inbound"
    )
    issued_invoices = invoices.where(col("state").isin(*ISSUED_INVOICE_STATES))
    intervals = with_window_measures(
        union_all(
            select_items(
                inbound_payments, "payment", "payment_id", "amount", col("create_date")
            ).distinct(),
            select_items(
                issued_invoices,
                "invoice",
                "invoice_id",
                "amount_total_signed",
                col("date_invoice"),
            ),
        ),
        [*account_keys, "side"],
        ["undated", "due", "id"],
        end=total("amount"),
    ).select(
        *account_keys, "side", "id", "end", (col("end") - col("amount")).alias("start")
    )
    latest_by_side = {
        side: last_non_null(when(col("side") == side, struct("id", "end")))
        for side in ("payment", "invoice")
    }
    payment_end = col("payment.end")
    invoice_end = col("invoice.end")
    overlap_end = least(payment_end, invoice_end)
    return (
        with_window_measures(
            checkpointed(intervals), account_keys, ["start", "side"], **latest_by_side
        )
        .where((payment_end > col("start")) & (invoice_end > col("start")))
        .select(
            col("payment.id").alias("payment_id"),
            col("invoice.id").alias("invoice_id"),
            "folio_id",
            money(overlap_end - col("start")).alias("amount_applied"),
            money(invoice_end - overlap_end).alias("invoice_residual"),
        )
    )


def invoice_line_labels(invoice_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add a ``label`` column holding the line description, prefixed if the product is a room."""
    rooms = products.where("isroom").select("product_id", "isroom")
    room_label = concat_ws("", lit(ROOM_PREFIX), "name")
    return (
        lookup(invoice_lines, rooms, "product_id")
        .withColumn("label", when(col("isroom"), room_label).otherwise(col("name")))
        .drop("isroom")
    )


def print_invoice_lines(
    folio_lines: DataFrame, invoices: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the lines of every invoice, numbered and labelled for printing."""
    billed_lines = lookup(
        folio_lines.where(col("invoice_id").isNotNull()),
        invoices.select("invoice_id", "number"),
        "invoice_id",
        "inner",
    )
    id_columns = ["line_id", "invoice_id", "number"]
    detail_columns = ["label", "qty", "price_unit"]
    labelled_lines = invoice_line_labels(billed_lines, products).select(
        *id_columns, *detail_columns
    )
    return with_window_measures(
        labelled_lines, ["invoice_id"], ["line_id"], line_no=row_position()
    ).select(
        *id_columns,
        "line_no",
        *detail_columns,
        (col("qty") * col("price_unit")).cast(MONEY_TYPE).alias("subtotal"),
    )


def invoice_cards(
    invoices: DataFrame, partners: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Return the fields displayed for each invoice on the invoice board."""
    return (
        invoices.transform(
            lookup, _name_lookup(partners, "partner_id", "partner_name"), "partner_id"
        )
        .transform(
            lookup, _name_lookup(vehicles, "vehicle_id", "vehicle_name"), "vehicle_id"
        )
        .select(
            "invoice_id",
            "number",
            "partner_name",
            "vehicle_name",
            "amount_total_signed",
            "currency",
            "date_invoice",
            "state",
            invoice_state_class("state").alias("state_class"),
        )
    )


def invoice_partner_from_vehicle(invoices: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Set each invoice's ``partner_id`` to the driver of its vehicle.

    A missing vehicle or driver nulls the partner, so pass only invoices whose vehicle has changed.
    """
    with_drivers = lookup(
        invoices, vehicles.select("vehicle_id", "driver_id"), "vehicle_id"
    )
    return with_drivers.withColumn("partner_id", col("driver_id")).drop("driver_id")


def latest_vehicle_changes(desk_actions: DataFrame) -> DataFrame:
    """Return ``vehicle_id``, ``ts`` and ``action_id`` of each invoice's latest vehicle change."""
    return (
        desk_actions.where(col("kind") == "set_vehicle")
        .groupBy("invoice_id")
        .agg(F.max(struct("ts", "action_id", "vehicle_id")).alias("change"))
        .select("invoice_id", "change.*")
    )


def bill_invoices_to_drivers(
    desk_actions: DataFrame, invoices: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Apply vehicle changes and return all invoices with ``previous_partner_id`` and ``rebilled``."""
    changes = latest_vehicle_changes(desk_actions).select("invoice_id", "vehicle_id")
    updates = invoice_partner_from_vehicle(changes, vehicles).withColumn(
        "rebilled", lit(True)
    )
    base_invoices = invoices.withColumns(
        {"previous_partner_id": col("partner_id"), "rebilled": lit(False)}
    )
    return apply_updates(base_invoices, updates, "invoice_id")


def vehicle_billing_summary(
    invoices: DataFrame, vehicles: DataFrame, partners: DataFrame
) -> DataFrame:
    """Summarise issued invoices per vehicle, currency and month.

    Includes the number of invoices that were not billed to the vehicle's driver.
    """
    issued_invoices = invoices.where(
        col("state").isin(*ISSUED_INVOICE_STATES) & col("vehicle_id").isNotNull()
    )
    group_keys = ["vehicle_id", "currency", "month", "driver_id"]
    metrics = {
        "invoices": count("*"),
        "amount_billed": money_sum("amount_total_signed"),
        "amount_open": money_sum("amount_total_signed", where=col("state") == "open"),
        "not_to_driver": count_if(null_safe_not_equal("partner_id", col("driver_id"))),
    }
    monthly_totals = (
        lookup(
            issued_invoices,
            vehicles.select("vehicle_id", "driver_id"),
            "vehicle_id",
            "inner",
        )
        .withColumn("month", month_start("date_invoice"))
        .groupBy(*group_keys)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    drivers = _name_lookup(partners, "partner_id", "driver_name").withColumnRenamed(
        "partner_id", "driver_id"
    )
    return lookup(monthly_totals, drivers, "driver_id").select(
        *group_keys, "driver_name", *metrics
    )


def _name_lookup(table: DataFrame, key: str, alias: str) -> DataFrame:
    return table.select(key, col("name").alias(alias))
