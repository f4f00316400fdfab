"""Guest analytics: companions, arrivals, stay history and travel groups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    array_min,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    min_by,
    struct,
    trim,
)

from stayledger.functions.columns import (
    null_safe_not_equal,
    first_matching_condition,
    is_true,
)
from stayledger.functions.dates import date_of, month_start
from stayledger.functions.guests import adults, companion_ids, people
from stayledger.plans.graphs import connected_components
from stayledger.plans.joins import lookup
from stayledger.plans.ordered import (
    max_before,
    row_position,
    previous_non_null,
    with_window_measures,
    total,
)

AGE_OF_MAJORITY = 18

# HLL sketches have 2**15 registers: at most 32 KiB each, with a standard error of about 0.6%.
SKETCH_BITS = 15


def folio_adults(folios: DataFrame) -> DataFrame:
    """Add an ``adults`` column counting the guest and each distinct companion."""
    return folios.withColumn("adults", adults())


def folio_companions(folios: DataFrame, partners: DataFrame) -> DataFrame:
    """Return each folio's known companions with their identity details."""
    identity_columns = ["partner_id", "name", "country", "birthday_date", "vat"]
    companions = folio_adults(folios).select(
        "folio_id", "adults", explode(companion_ids()).alias("partner_id")
    )
    matched = lookup(
        companions, partners.select(identity_columns), "partner_id", "inner"
    )
    return matched.select("folio_id", *identity_columns, "adults")


def guest_stay_history(folios: DataFrame) -> DataFrame:
    """Number each guest's stays, adding days since their last stay and hotels visited so far."""
    order_by = ["checkin_date", "folio_id"]
    visit_keys = ["partner_id", "warehouse_id"]
    stays = (
        folios.where(null_safe_not_equal("state", "cancel"))
        .dropna(subset=["partner_id", "checkin_date"])
        .select(*visit_keys, *order_by, "checkout_date")
    )
    first_visits = (
        stays.where(col("warehouse_id").isNotNull())
        .groupBy(*visit_keys)
        .agg(min_by("folio_id", struct(*order_by)).alias("folio_id"))
        .select("folio_id", lit(1).alias("new_hotel"))
    )
    return with_window_measures(
        stays.join(first_visits, "folio_id", "left"),
        ["partner_id"],
        order_by,
        stay_no=row_position(),
        previous_folio_id=previous_non_null("folio_id"),
        last_seen=max_before("checkout_date"),
        hotels_visited=total("new_hotel"),
    ).select(
        "folio_id",
        "partner_id",
        "stay_no",
        "previous_folio_id",
        datediff(date_of("checkin_date"), date_of("last_seen")).alias("days_away"),
        is_true(col("last_seen") >= col("checkin_date")).alias("overlapping"),
        "hotels_visited",
    )


def guest_arrivals_by_country(folios: DataFrame, partners: DataFrame) -> DataFrame:
    """Count arrivals, minors and guests without an ID number per hotel, month and country."""
    arrivals = folios.where(
        col("state").isin("sale", "done") & col("checkin_date").isNotNull()
    ).select(
        "warehouse_id",
        date_of("checkin_date").alias("day"),
        explode(people()).alias("partner_id"),
    )
    identities = partners.select(
        "partner_id",
        "country",
        "birthday_date",
        is_true(trim("vat") != "").alias("has_id"),
    )
    day = col("day")
    birthday = col("birthday_date")
    is_minor = (birthday <= day) & (day < add_months(birthday, 12 * AGE_OF_MAJORITY))
    return (
        lookup(arrivals, identities, "partner_id", "inner")
        .groupBy("warehouse_id", month_start(day).alias("month"), "country")
        .agg(
            count("*").alias("arrivals"),
            count_distinct("partner_id").alias("persons"),
            count_if(is_minor).alias("minors"),
            count_if(~col("has_id")).alias("without_id"),
        )
    )


def guest_sketches(folios: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of guests and companions per hotel and check-in month."""
    return (
        folios.where(null_safe_not_equal("state", "cancel"))
        .dropna(subset=["warehouse_id", "checkin_date"])
        .select(
            "warehouse_id",
            month_start("checkin_date").alias("month"),
            explode(people()).alias("partner_id"),
        )
        .groupBy("warehouse_id", "month")
        .agg(hll_sketch_agg("partner_id", SKETCH_BITS).alias("sketch"))
    )


def approx_distinct_guests(sketches: DataFrame) -> DataFrame:
    """Estimate distinct guests per hotel and month, per hotel, and across all given sketches."""
    scope = first_matching_condition(
        {
            "chain": col("warehouse_id").isNull(),
            "hotel": col("month").isNull(),
            "month": lit(True),
        }
    )
    # Union each sketch with itself to make the estimate deterministic: a merged sketch is
    # estimated from its registers alone, regardless of insertion order.
    estimate = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return (
        sketches.rollup("warehouse_id", "month")
        .agg(hll_union_agg("sketch").alias("sketch"))
        .select(scope.alias("scope"), "warehouse_id", "month", estimate.alias("people"))
    )


def travel_groups(folios: DataFrame, partners: DataFrame) -> DataFrame:
    """Group guests who have stayed together, directly or through shared companions."""
    folio_guests = folios.where(null_safe_not_equal("state", "cancel")).select(
        "folio_id", explode(people()).alias("partner_id")
    )
    parties = (
        lookup(folio_guests, partners.select("partner_id"), "partner_id", "left_semi")
        .groupBy("folio_id")
        .agg(collect_list("partner_id").alias("party"))
    )
    # Linking everyone to one party member gives the same connected components as all-pairs edges.
    edges = parties.select(array_min("party").alias("other"), "party").select(
        explode("party").alias("node"), "other"
    )
    return connected_components(edges).toDF("partner_id", "group_id", "group_size")
