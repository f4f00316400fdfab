"""Restaurant orders: drafts from folios, order totals and best-seller rankings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    count_distinct,
    desc,
    inline,
    lit,
    transform,
    trim,
    when,
)

from stayledger.functions.columns import first_matching_condition, coalesce_zero
from stayledger.functions.dates import month_start
from stayledger.functions.money import array_money_sum, money, money_sum
from stayledger.functions.text import normalize_text
from stayledger.operators.feeds import select_actions
from stayledger.operators.stays import first_room_line
from stayledger.plans.joins import lookup_with_match_flag
from stayledger.plans.ranking import top_n_per_key


def restaurant_order_drafts(
    desk_actions: DataFrame, folios: DataFrame, folio_lines: DataFrame
) -> DataFrame:
    """Return an order prefilled with the guest and first room, or an ``error``, per request."""
    rooms = first_room_line(folio_lines).withColumn("is_folio", lit(True))
    guests = folios.select("folio_id", "partner_id").join(rooms, "folio_id", "left")
    error = first_matching_condition(
        {"unknown_folio": ~col("is_known"), "no_room_line": col("is_folio").isNull()}
    )
    requests = select_actions(desk_actions, "add_order", "folio_id")
    return lookup_with_match_flag(requests, guests, "folio_id", "is_known").select(
        "action_id",
        "folio_id",
        "is_folio",
        when(col("is_folio"), col("partner_id")).alias("partner_id"),
        "room_id",
        error.alias("error"),
    )


def restaurant_order_totals(orders: DataFrame, folios: DataFrame) -> DataFrame:
    """Compute order totals, with an ``error`` for room charges without a known folio or customer."""
    amounts = transform("order_list", lambda item: item["item_qty"] * item["item_rate"])
    priced_orders = orders.withColumns(
        {
            "entries": coalesce_zero(array_size(array_compact("order_list"))),
            "amount_subtotal": array_money_sum(amounts),
            "amount_tax": money("tax"),
        }
    )
    error = first_matching_condition(
        {"no_folio": ~col("is_known"), "no_customer": col("partner_id").isNull()}
    )
    return lookup_with_match_flag(
        priced_orders, folios.select("folio_id"), "folio_id", "is_known"
    ).select(
        "order_id",
        "folio_id",
        "entries",
        "amount_subtotal",
        "amount_tax",
        money(col("amount_subtotal") + col("amount_tax")).alias("amount_total"),
        when(col("is_folio"), error).alias("error"),
    )


def dishes_sold(orders: DataFrame) -> DataFrame:
    """Explode dated orders into line items, with the normalized item name as ``dish``.

    Only items with a positive quantity and a non-blank name are kept.
    """
    return (
        orders.where(col("o_date").isNotNull())
        .select(
            "order_id", "warehouse_id", "partner_id", "o_date", inline("order_list")
        )
        .where((col("item_qty") > 0) & (trim("name") != ""))
        .withColumn("dish", normalize_text("name"))
        .drop("name")
    )


def menu_best_sellers(orders: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` dishes by quantity sold, per hotel and month."""
    sales = (
        dishes_sold(orders.where(col("warehouse_id").isNotNull()))
        .groupBy("warehouse_id", month_start("o_date").alias("month"), "dish")
        .agg(
            F.sum("item_qty").alias("quantity"),
            money_sum(col("item_qty") * col("item_rate")).alias("revenue"),
            count_distinct("order_id").alias("order_count"),
        )
    )
    partition_keys = ["warehouse_id", "month"]
    top_dishes = top_n_per_key(sales, partition_keys, [desc("quantity"), "dish"], top_n)
    return top_dishes.select(
        *partition_keys, "place", "dish", "quantity", "revenue", "order_count"
    )
