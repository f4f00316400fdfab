"""Guest ledgers: statements, month-end closing and receivables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from stayledger.functions.columns import null_safe_not_equal, first_matching_condition
from stayledger.functions.dates import date_of, month_start
from stayledger.functions.money import line_charge, money, money_sum, stored_total
from stayledger.operators.balances import open_balances
from stayledger.operators.feeds import deduplicate_payments
from stayledger.operators.payments import ledger_month
from stayledger.plans.calendar import fill_gaps
from stayledger.plans.graphs import find_roots
from stayledger.plans.joins import lookup
from stayledger.plans.merges import union_all
from stayledger.plans.ordered import row_position, with_window_measures, total

# Inclusive upper bound in days for each aging bucket; older receivables fall into "over_90".
AGE_BUCKETS = {"not_due": 0, "1-30": 30, "31-60": 60, "61-90": 90}

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The KLL sketch is exact up to this many values; beyond that, its rank error is about 0.04%.
QUANTILE_SKETCH_SIZE = 8192


def folio_statement(
    folios: DataFrame, folio_lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return each known folio's charges and payments in time order, with a running balance."""

    def select_entries(
        df: DataFrame, entry_type: str, id_column: str, amount: Column
    ) -> DataFrame:
        return df.select(
            lit(entry_type).alias("entry_type"),
            col(id_column).alias("entry_id"),
            "folio_id",
            col("create_date").alias("entry_time"),
            amount.alias("amount"),
        )

    unique_payments = deduplicate_payments(
        payments, "folio_id", "create_date", "amount"
    )
    all_entries = union_all(
        select_entries(folio_lines, "charge", "line_id", line_charge()),
        select_entries(unique_payments, "payment", "payment_id", -col("amount")),
    )
    matched_entries = lookup(
        all_entries, folios.select("folio_id"), "folio_id", "left_semi"
    )
    # Charges must come first on timestamp ties; sorting entry_type alphabetically ensures that.
    order_by = ["entry_time", "entry_type", "entry_id"]
    return with_window_measures(
        matched_entries,
        ["folio_id"],
        order_by,
        entry_no=row_position(),
        balance=total("amount"),
    ).select(
        "entry_type",
        "entry_id",
        "folio_id",
        "entry_no",
        "entry_time",
        "amount",
        money("balance").alias("balance"),
    )


def month_end_guest_ledger(
    folios: DataFrame, folio_lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return charges, payments and opening and closing balances per hotel, currency and month."""
    account_keys = ["warehouse_id", "currency"]
    aggregations = [
        money_sum("charged").alias("charged"),
        money_sum("paid").alias("paid"),
    ]
    charges = folio_lines.select(
        "folio_id",
        month_start("create_date").alias("month"),
        line_charge().alias("charged"),
    )
    unique_payments = deduplicate_payments(
        payments.withColumns({"month": ledger_month(), "paid": col("amount")}),
        "folio_id",
        "month",
        "paid",
    )
    monthly_totals = (
        union_all(charges, unique_payments)
        .groupBy("folio_id", "month")
        .agg(*aggregations)
        .join(folios.select("folio_id", *account_keys), "folio_id")
        .groupBy(*account_keys, "month")
        .agg(*aggregations)
    )
    net_change = col("charged") - col("paid")
    closing_balance = F.sum(net_change).over(
        Window.partitionBy(*account_keys).orderBy("month")
    )
    return fill_gaps(monthly_totals, account_keys, "month", "month").select(
        *account_keys,
        "month",
        money(closing_balance - net_change).alias("opening_balance"),
        "charged",
        "paid",
        money(closing_balance).alias("closing_balance"),
    )


def folio_total_report(
    folios: DataFrame, partners: DataFrame, date_start: str, date_end: str
) -> DataFrame:
    """Return stays entirely within the inclusive date range, plus a net total row per currency."""
    start = date_of(lit(date_start))
    end = date_of(lit(date_end))
    stays = folios.where(
        date_of("checkin_date").between(start, end)
        & date_of("checkout_date").between(start, end)
    )
    customers = partners.select("partner_id", col("name").alias("customer"))
    details = lookup(stays, customers, "partner_id").select(
        lit("folio").alias("row_type"),
        "folio_id",
        "currency",
        col("name").alias("folio_name"),
        "customer",
        "checkin_date",
        "checkout_date",
        stored_total().alias("amount_total"),
    )
    totals = stays.groupBy("currency").agg(
        money_sum(stored_total()).alias("amount_total")
    )
    return union_all(details, totals.withColumn("row_type", lit("net_total")))


def receivables_aging(folios: DataFrame, payments: DataFrame, as_of: str) -> DataFrame:
    """Aggregate receivables by hotel, currency and aging bucket (check-out to ``as_of``)."""
    age_days = datediff(date_of(lit(as_of)), date_of("checkout_date"))
    bucket = first_matching_condition(
        {
            "undated": age_days.isNull(),
            **{name: age_days <= max_days for name, max_days in AGE_BUCKETS.items()},
            "over_90": lit(True),
        }
    )
    receivables = _receivables(folios, payments).withColumn("bucket", bucket)
    return receivables.groupBy("warehouse_id", "currency", "bucket").agg(
        count("*").alias("folios"),
        count_distinct("partner_id").alias("guests"),
        money_sum("amount_balance").alias("amount_due"),
    )


def company_receivables(
    partners: DataFrame, folios: DataFrame, payments: DataFrame
) -> DataFrame:
    """Roll up receivables of companies and their members to the top-level company, per currency."""
    guest_totals = (
        _receivables(folios, payments)
        .groupBy("partner_id", "currency")
        .agg(count("*").alias("folios"), F.sum("amount_balance").alias("amount_due"))
    )
    company_names = partners.select(
        col("partner_id").alias("top_partner_id"), col("name").alias("top_name")
    )
    return (
        guest_totals.join(resolve_parent_companies(partners), "partner_id")
        .groupBy("top_partner_id", "currency")
        .agg(
            F.sum("folios").alias("folios"),
            count("*").alias("guests"),
            money_sum("amount_due").alias("amount_due"),
        )
        .join(company_names, "top_partner_id")
        .select(
            "top_partner_id", "currency", "top_name", "folios", "guests", "amount_due"
        )
    )


def resolve_parent_companies(partners: DataFrame) -> DataFrame:
    """Return the ``top_partner_id`` of every company and every member of a known company.

    If the company hierarchy contains a cycle, the company with the lowest id in it is the root.
    """
    companies = partners.select(col("company_id").alias("partner_id")).distinct()
    companies = partners.join(companies, "partner_id", "left_semi")
    roots = find_roots(
        companies.select(
            col("partner_id").alias("node"), col("company_id").alias("parent")
        )
    ).select(col("node").alias("partner_id"), col("end").alias("top_partner_id"))
    # Most partners are individuals (leaf nodes), so join them once after resolving the hierarchy.
    individuals = partners.where(col("company_id").isNotNull()).join(
        roots, "partner_id", "left_anti"
    )
    members = lookup(
        individuals,
        roots.withColumnRenamed("partner_id", "company_id"),
        "company_id",
        "inner",
    )
    return roots.unionByName(members.select(roots.columns))


def approx_balance_quantiles(folios: DataFrame, payments: DataFrame) -> DataFrame:
    """Estimate quantiles of positive balances per currency and state, without interpolation.

    The sketch stores integer cents because a double would lose precision on the largest amounts.
    """
    cents = (col("amount_balance") * 100).cast("long")
    sketches = (
        open_balances(folios, payments)
        .groupBy("currency", "state")
        .agg(
            count("*").alias("folios"),
            kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )

    def quantile(probability: float) -> Column:
        quantile_cents = kll_sketch_get_quantile_bigint("sketch", lit(probability))
        return money(quantile_cents.cast("decimal(18,0)") / 100)

    return sketches.withColumns(
        {name: quantile(q) for name, q in QUANTILES.items()}
    ).drop("sketch")


def _receivables(folios: DataFrame, payments: DataFrame) -> DataFrame:
    return open_balances(folios.where(null_safe_not_equal("state", "cancel")), payments)
