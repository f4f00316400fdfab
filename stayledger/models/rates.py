"""Predict the nightly rate charged for a room as a multiple of its list price."""

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, log, log1p, when

from stayledger.functions.columns import coalesce_zero
from stayledger.functions.dates import date_of, days_between
from stayledger.models.linear import clip, fit_weights, linear_score
from stayledger.operators.stays import is_room_line
from stayledger.plans.joins import lookup
from stayledger.plans.lineage import checkpointed
from stayledger.sources.snapshots import Draft, Snapshot

MODEL_NAME = "room_rate_model"
ROOM_TYPE_KEYS = ["warehouse_id", "category"]

# Shrinks each room type's premium towards zero; it gets half weight at this many folio lines.
PRIOR_LINES = 50


def priced_room_lines(folio_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Join dated room lines to their room type and list price. Both prices must be positive."""
    lines = folio_lines.where(
        is_room_line() & col("checkin_date").isNotNull() & (col("price_unit") > 0)
    )
    rooms = products.where(col("list_price") > 0).select(
        "product_id", "list_price", *ROOM_TYPE_KEYS
    )
    return lookup(lines, rooms, "product_id", "inner")


@dataclass(frozen=True)
class RoomRateModel:
    """A log-linear model of weekday, lead time and length of stay, with a premium per room type."""

    weights: dict[str, float]
    premiums: DataFrame

    @classmethod
    def fit(cls, lines: DataFrame) -> "RoomRateModel":
        """Fit on :func:`priced_room_lines` output. If empty, the model predicts the list price."""
        features = _features()
        log_markup = log("price_unit") - log("list_price")
        training_df = checkpointed(
            lines.withColumns(features).select(
                *ROOM_TYPE_KEYS, *features, log_markup.alias("markup")
            )
        )
        feature_columns = {name: col(name) for name in features}
        weights = {}
        if not training_df.isEmpty():
            estimator = LinearRegression(solver="normal")
            weights = fit_weights(
                estimator, training_df, feature_columns, col("markup")
            )
        residual = col("markup") - linear_score(weights, feature_columns)
        premium = F.sum(residual) / (count("*") + PRIOR_LINES)
        return cls(
            weights, training_df.groupBy(*ROOM_TYPE_KEYS).agg(premium.alias("premium"))
        )

    def predict(self, lines: DataFrame) -> DataFrame:
        """Add a ``predicted_rate`` column. The line's actual price is not used."""
        log_markup = linear_score(self.weights, _features()) + coalesce_zero("premium")
        rate = col("list_price") * exp(clip(log_markup, -50, 50))
        lines_with_premium = lookup(lines, self.premiums, ROOM_TYPE_KEYS)
        return lines_with_premium.select(*lines.columns, rate.alias("predicted_rate"))

    def save(self, draft: Draft) -> None:
        draft.marks[MODEL_NAME] = self.weights
        draft.replace(f"{MODEL_NAME}_premiums", self.premiums)

    @classmethod
    def load(cls, snapshot: Snapshot) -> "RoomRateModel":
        return cls(snapshot.marks[MODEL_NAME], snapshot.read(f"{MODEL_NAME}_premiums"))


def _features() -> dict[str, Column]:
    weekday = F.weekday(date_of("checkin_date"))
    lead_days = clip(days_between("create_date", "checkin_date"), 0, 180)
    stay_days = days_between("checkin_date", "checkout_date")
    valid_stay_days = when((stay_days > 0) & (stay_days <= 60), stay_days)
    return {
        **{f"weekday_{day}": weekday == day for day in range(1, 7)},
        "lead_days": lead_days,
        "log_lead_days": log1p(lead_days),
        "stay_days": clip(valid_stay_days, 0, 14),
        "log_stay_days": log1p(valid_stay_days),
        "length_unknown": valid_stay_days.isNull(),
    }
