"""Post restaurant orders that guests have charged to their rooms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    flatten,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from stayledger.functions.columns import first_matching_condition, coalesce_zero
from stayledger.functions.money import array_money_sum, money, money_sum
from stayledger.functions.states import action_flags
from stayledger.plans.joins import lookup
from stayledger.plans.merges import assign_surrogate_ids

# Description used for an order's tax line.
TAX_LINE_NAME = "Restaurant tax"

CHARGES_SCHEMA = "array<struct<name string, qty bigint, price_unit decimal(18,2)>>"


def validate_room_orders(orders: DataFrame, folios: DataFrame) -> DataFrame:
    """Return orders charged to a room, with ``charges`` if valid or an ``error`` otherwise."""
    folio_status = folios.select(
        "folio_id", "date_order", action_flags()["can_add_charges"].alias("is_open")
    )
    error = first_matching_condition(
        {
            "no_folio": col("is_open").isNull(),
            "no_customer": col("partner_id").isNull(),
            "folio_closed": ~col("is_open"),
        }
    )
    items = array_compact("order_list").cast(CHARGES_SCHEMA)
    tax_line = array(struct(lit(TAX_LINE_NAME), lit(1), "tax")).cast(CHARGES_SCHEMA)
    tax = when(col("tax") != 0, tax_line)
    return lookup(orders.where("is_folio"), folio_status, "folio_id").select(
        "order_id",
        "folio_id",
        coalesce("o_date", "date_order").alias("create_date"),
        when(error.isNull(), flatten(array_compact(array(items, tax)))).alias(
            "charges"
        ),
        error.alias("error"),
    )


def add_charges_to_folios(validated_orders: DataFrame, folios: DataFrame) -> DataFrame:
    """Return the folios referenced by the orders, adding posted charges to their stored totals."""
    line_amounts = transform(
        "charges", lambda charge: charge["qty"] * charge["price_unit"]
    )
    totals = validated_orders.groupBy("folio_id").agg(
        count_if(col("error").isNull()).alias("orders_posted"),
        count("error").alias("orders_refused"),
        coalesce_zero(F.sum(array_size("charges"))).alias("lines_added"),
        money_sum(array_money_sum(line_amounts)).alias("amount_charged"),
    )
    new_amount = money(coalesce_zero("amount_untaxed") + col("amount_charged"))
    untaxed = when(col("lines_added") > 0, new_amount).otherwise(col("amount_untaxed"))
    return folios.join(totals, "folio_id").withColumn("amount_untaxed", untaxed)


def build_service_lines(
    validated_orders: DataFrame, existing_ids: DataFrame
) -> DataFrame:
    """Build one folio line per charge, with its ``order_id``.

    The tax rate is 0 because tax is posted as a separate line.
    """
    charges = validated_orders.select(
        "*", posexplode("charges").alias("place", "charge")
    ).select(
        "order_id",
        "place",
        "folio_id",
        lit("service").alias("kind"),
        "charge.*",
        lit(0).cast("decimal(6,4)").alias("tax_rate"),
        "create_date",
    )
    return assign_surrogate_ids(
        charges, "line_id", ["order_id", "place"], existing_ids
    ).drop("place")
