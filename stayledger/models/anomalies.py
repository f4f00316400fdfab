"""Payment anomaly detection, ranked for review by the night auditor.

Each metric compares one log-scaled feature of a payment with its peer group, using the median and
interquartile range because they are robust to outliers. Statistics from small groups are
unreliable, so they are shrunk towards the chain-wide values, which lets new clerks and small hotels
be audited like any other. A payment's score is the Euclidean norm of its deviations.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from stayledger.functions.columns import coalesce_zero
from stayledger.functions.dates import date_of
from stayledger.functions.money import stored_total
from stayledger.operators.feeds import deduplicate_payments
from stayledger.operators.payments import with_company_currency
from stayledger.plans.joins import lookup
from stayledger.plans.lineage import checkpointed
from stayledger.plans.ordered import row_position, with_window_measures

# Weight of the chain-wide prior, in pseudo-observations, when shrinking a group's statistics.
PRIOR_WEIGHT = 5

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349

# Lower bound on the spread: in a near-constant group, a factor of about 1.6 is one deviation.
MIN_SPREAD = 0.5


class AnomalyMetric(NamedTuple):
    """A feature column to score, and whether low values are also anomalous.

    ``alike`` holds the grouping keys for the chain-wide baseline. ``local`` holds the additional
    keys that define a peer group.
    """

    measure: str
    alike: tuple[str, ...]
    local: tuple[str, ...]
    two_sided: bool


ANOMALY_METRICS = {
    "amount_for_hotel": AnomalyMetric(
        "log_amount", ("currency",), ("warehouse_id",), two_sided=True
    ),
    "amount_for_clerk": AnomalyMetric(
        "log_amount", ("currency",), ("create_uid",), two_sided=False
    ),
    "share_of_folio": AnomalyMetric(
        "log_share", ("currency", "billed_in"), (), two_sided=False
    ),
    "back_dated": AnomalyMetric(
        "log_days_back", (), ("warehouse_id",), two_sided=False
    ),
}


def payment_anomaly_scores(
    payments: DataFrame, folios: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Return each payment's ``score``, top contributing metric (``reason``) and rank per hotel."""
    output_columns = [
        "payment_id",
        "warehouse_id",
        "create_uid",
        "folio_id",
        "amount",
        "currency",
    ]
    features = checkpointed(_payment_features(payments, folios, hotels))
    scored = features
    for name, metric in ANOMALY_METRICS.items():
        scored = lookup(
            scored, _peer_group_stats(features, metric), [*metric.alike, *metric.local]
        )
        deviation = coalesce_zero((col(metric.measure) - col("usual")) / col("spread"))
        magnitude = (
            F.abs(deviation) if metric.two_sided else greatest(deviation, lit(0.0))
        )
        scored = scored.withColumn(name, magnitude).drop("usual", "spread")
    score = sqrt(sum(col(name) ** 2 for name in ANOMALY_METRICS))
    top_metric = greatest(
        *(
            struct(col(name).alias("size"), lit(name).alias("view"))
            for name in ANOMALY_METRICS
        )
    )
    reason = when(score > 0, top_metric["view"]).alias("reason")
    scores = scored.select(
        *output_columns, score.alias("score"), reason, (-score).alias("ordinariness")
    )
    order_by = ["ordinariness", "payment_id"]
    ranked = with_window_measures(
        checkpointed(scores), ["warehouse_id"], order_by, rank_in_hotel=row_position()
    )
    return ranked.drop("ordinariness")


def _payment_features(
    payments: DataFrame, folios: DataFrame, hotels: DataFrame
) -> DataFrame:
    days_backdated = greatest(datediff(date_of("create_date"), "payment_date"), lit(0))
    deduplicated = deduplicate_payments(
        payments.withColumn("log_days_back", log1p(days_backdated) / 2),
        *(
            "warehouse_id",
            "create_uid",
            "folio_id",
            "amount",
            "currency",
            "log_days_back",
        ),
    )
    folio_totals = folios.select(
        "folio_id",
        stored_total().alias("total"),
        col("currency").alias("folio_currency"),
    )
    return lookup(
        with_company_currency(deduplicated, hotels), folio_totals, "folio_id"
    ).select(
        *deduplicated.columns,
        coalesce("folio_currency", "company_currency").alias("billed_in"),
        log1p(F.abs("amount")).alias("log_amount"),
        (log("amount") - log("total")).alias("log_share"),
    )


def _peer_group_stats(features: DataFrame, metric: AnomalyMetric) -> DataFrame:
    """Return each peer group's median (``usual``) and ``spread``, shrunk to the chain's values."""
    quartiles = percentile_approx(metric.measure, [0.25, 0.5, 0.75], 1000)
    spread = greatest((quartiles[2] - quartiles[0]) / NORMAL_IQR, lit(MIN_SPREAD))
    weight = count(metric.measure) / (count(metric.measure) + PRIOR_WEIGHT)
    stats = struct(
        quartiles[1].alias("usual"), spread.alias("spread"), weight.alias("trust")
    )
    group_stats = features.groupBy(*metric.alike, *metric.local).agg(stats.alias("own"))
    chain_stats = features.groupBy(*metric.alike).agg(stats.alias("chain"))
    joined = (
        lookup(group_stats, chain_stats, metric.alike)
        if metric.alike
        else group_stats.withColumn("chain", chain_stats.scalar())
    )

    def shrink_to_prior(level: str, field: str, prior: Column | float) -> Column:
        return prior + col(level)["trust"] * (col(level)[field] - prior)

    return joined.select(
        *metric.alike,
        *metric.local,
        shrink_to_prior("own", "usual", col("chain.usual")).alias("usual"),
        shrink_to_prior(
            "own", "spread", shrink_to_prior("chain", "spread", MIN_SPREAD)
        ).alias("spread"),
    )
