"""Predict a folio's cancellation probability from features available when it is opened."""

from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, log1p, struct

from stayledger.functions.columns import coalesce_zero
from stayledger.functions.dates import days_between
from stayledger.functions.guests import adults
from stayledger.models.linear import INTERCEPT, clip, fit_weights, linear_score
from stayledger.plans.joins import lookup
from stayledger.plans.lineage import checkpointed
from stayledger.sources.snapshots import Draft, Snapshot

MODEL_NAME = "cancellation_model"

# Guests and hotels are target-encoded by their historical cancellation rate.
TARGET_ENCODED_COLUMNS = ("partner_id", "warehouse_id")

# Target encoding smoothing: the chain-wide cancellation rate is weighted as this many folios.
PRIOR_FOLIOS = 200


@dataclass(frozen=True)
class CancellationModel:
    """A logistic regression on lead time, length of stay, party size and cancellation history."""

    weights: dict[str, float]
    base_rate: float
    records: dict[str, DataFrame]

    @classmethod
    def fit(cls, folios: DataFrame) -> "CancellationModel":
        """Fit the model on folios with a ``cancelled`` label column."""
        num_folios, num_cancelled = folios.agg(
            count("*"), count_if("cancelled")
        ).first()
        base_rate = (num_cancelled + 0.5) / (num_folios + 1)
        counts = struct(
            count("*").alias("folios"), count_if("cancelled").alias("cancelled")
        )
        history_by_key = {
            key: checkpointed(folios.groupBy(key).agg(counts.alias(f"{key}_record")))
            for key in TARGET_ENCODED_COLUMNS
        }
        if num_cancelled in (0, num_folios):
            return cls(
                {INTERCEPT: log(base_rate / (1 - base_rate))}, base_rate, history_by_key
            )
        features = _features(base_rate, own_outcome=col("cancelled").cast("int"))
        training_df = checkpointed(
            _with_cancellation_history(folios, history_by_key)
            .withColumns(features)
            .select("cancelled", *features)
        )
        estimator = LogisticRegression(regParam=1e-4, tol=1e-5)
        feature_columns = {name: col(name) for name in features}
        return cls(
            fit_weights(estimator, training_df, feature_columns, col("cancelled")),
            base_rate,
            history_by_key,
        )

    def score(self, folios: DataFrame) -> DataFrame:
        """Add a ``risk`` column with each folio's cancellation probability."""
        log_odds = linear_score(self.weights, _features(self.base_rate))
        risk = 1 / (1 + exp(-log_odds))
        return _with_cancellation_history(folios, self.records).select(
            *folios.columns, risk.alias("risk")
        )

    def save(self, draft: Draft) -> None:
        draft.marks[MODEL_NAME] = {"weights": self.weights, "base_rate": self.base_rate}
        for key, history_df in self.records.items():
            draft.replace(f"{MODEL_NAME}_by_{key}", history_df)

    @classmethod
    def load(cls, snapshot: Snapshot) -> "CancellationModel":
        history_by_key = {
            key: snapshot.read(f"{MODEL_NAME}_by_{key}")
            for key in TARGET_ENCODED_COLUMNS
        }
        return cls(**snapshot.marks[MODEL_NAME], records=history_by_key)


def _with_cancellation_history(
    folios: DataFrame, history_by_key: dict[str, DataFrame]
) -> DataFrame:
    for key, history_df in history_by_key.items():
        folios = lookup(folios, history_df, key)
    return folios


def _features(base_rate: float, own_outcome: Column | None = None) -> dict[str, Column]:
    """Build the feature columns. In training, pass ``own_outcome`` for leave-one-out encoding."""

    def excess_rate(key: str) -> Column:
        num_folios = coalesce_zero(f"{key}_record.folios")
        num_cancelled = coalesce_zero(f"{key}_record.cancelled")
        if own_outcome is not None:
            num_folios = num_folios - 1
            num_cancelled = num_cancelled - own_outcome
        return (num_cancelled - base_rate * num_folios) / (num_folios + PRIOR_FOLIOS)

    lead_days = clip(days_between("date_order", "checkin_date"), 0, 180)
    return {
        "lead_days": lead_days,
        "log_lead_days": log1p(lead_days),
        "stay_days": clip(days_between("checkin_date", "checkout_date"), 0, 21),
        "undated": col("checkin_date").isNull(),
        "alone": adults() == 1,
        "log_party": F.log(adults()),
        **{f"excess_rate_by_{key}": excess_rate(key) for key in TARGET_ENCODED_COLUMNS},
    }
