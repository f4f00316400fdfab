"""Jobs for restaurant orders and menu sales."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.operators import restaurant, room_charges
from stayledger.operators.balances import folio_balance
from stayledger.plans.lineage import checkpointed
from stayledger.plans.merges import apply_updates, replace_groups, union_all
from stayledger.sources.snapshots import publish_result, publishing
from stayledger.sources.tables import Source, Tables


def restaurant_order_drafts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Prefill a restaurant order with the folio, its guest and its first room."""
    tables = Tables(spark, source)
    drafts = restaurant.restaurant_order_drafts(
        tables.desk_actions, tables.folios, tables.folio_lines
    )
    return publish_result(drafts, target, "restaurant_order_drafts")


def restaurant_order_totals(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Compute order totals and validate that orders charged to a room have a folio and a customer.

    Publishes ``priced_orders`` and ``order_quarantine``.
    """
    tables = Tables(spark, source)
    priced_orders = restaurant.restaurant_order_totals(
        tables.restaurant_orders, tables.folios
    )
    if target:
        priced_orders = checkpointed(priced_orders)
        with publishing(spark, target) as out:
            out.replace(
                "priced_orders", priced_orders.where("error IS NULL").drop("error")
            )
            out.replace("order_quarantine", priced_orders.where("error IS NOT NULL"))
    return priced_orders


def charge_restaurant_orders(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Post orders charged to rooms to their folios, and update folio totals and balances.

    Publishes the full ``folios`` and ``folio_lines`` tables, ``charge_quarantine``, and
    ``charged_orders`` with each posted order and its lines. When this output is included in the
    sources of a later run, orders that were already posted are skipped.
    """
    tables = Tables(spark, source)
    orders = tables.restaurant_orders
    previously_charged = tables.find("charged_orders")
    if previously_charged is not None:
        orders = orders.join(previously_charged, "order_id", "left_anti")
    validated = room_charges.validate_room_orders(orders, tables.folios)
    if target:
        validated = checkpointed(validated)
    charged_folios = room_charges.add_charges_to_folios(validated, tables.folios)
    if target:
        lines = checkpointed(
            room_charges.build_service_lines(
                validated, tables.ids_in_use("folio_lines")
            )
        )
        posted_orders = validated.where("error IS NULL").select("order_id")
        posted_orders = posted_orders.join(
            lines.select("order_id", "line_id"), "order_id", "left"
        )
        totals = charged_folios.select("folio_id", "amount_untaxed")
        with publishing(spark, target) as out:
            out.replace("folios", apply_updates(tables.folios, totals, "folio_id"))
            out.replace(
                "folio_lines", union_all(tables.folio_lines, lines.drop("order_id"))
            )
            out.replace(
                "charged_orders",
                replace_groups(previously_charged, posted_orders, "order_id"),
            )
            out.replace(
                "charge_quarantine",
                validated.where("error IS NOT NULL").drop("charges"),
            )
    return folio_balance(charged_folios, tables.payments).select(
        "folio_id",
        "orders_posted",
        "orders_refused",
        "lines_added",
        "amount_charged",
        "amount_total",
        "amount_balance",
    )


def menu_best_sellers(
    spark: SparkSession, source: Source, target: str | None = None, *, top_n: int = 5
) -> DataFrame:
    """Rank the best-selling dishes per hotel and month."""
    best_sellers = restaurant.menu_best_sellers(
        Tables(spark, source).restaurant_orders, top_n
    )
    return publish_result(best_sellers, target, "menu_best_sellers")
