"""Machine learning jobs. Each returns actual outcomes alongside predictions where available."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayledger.functions.dates import timestamp_literal
from stayledger.models import anomalies, forecast, segments, tastes
from stayledger.models.cancellations import CancellationModel
from stayledger.models.rates import RoomRateModel, priced_room_lines
from stayledger.operators.restaurant import dishes_sold
from stayledger.sources.snapshots import Snapshot, publish_result, publishing
from stayledger.sources.tables import Source, Tables

DEFAULT_TRAINING_CUTOFF = "2019-09-01"


def cancellation_risk(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    learn_before: str = DEFAULT_TRAINING_CUTOFF,
    saved_model: str | None = None,
) -> DataFrame:
    """Train on folios opened before a cutoff date and score the cancellation risk of later ones.

    Publishes ``cancellation_risks`` and the model. Pass that directory as ``saved_model`` to score
    new folios without retraining.
    """
    folios_df = Tables(spark, source).folios.where(col("state").isNotNull())
    folios_df = folios_df.withColumn("cancelled", col("state") == "cancel")
    is_training = col("date_order") < timestamp_literal(learn_before)
    if saved_model:
        model = CancellationModel.load(Snapshot(spark, saved_model))
    else:
        model = CancellationModel.fit(folios_df.where(is_training))
    risks_df = model.score(folios_df.where(~is_training)).select(
        "folio_id", "cancelled", "risk"
    )
    if target:
        with publishing(spark, target) as writer:
            model.save(writer)
            risks_df = writer.replace("cancellation_risks", risks_df)
    return risks_df


def room_rate_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    learn_before: str = DEFAULT_TRAINING_CUTOFF,
    saved_model: str | None = None,
) -> DataFrame:
    """Train on nightly rates before a cutoff date and predict a rate for each later room line.

    Publishes ``suggested_rates`` and the model. Pass that directory as ``saved_model`` to price new
    lines without retraining.
    """
    tables = Tables(spark, source)
    lines_df = priced_room_lines(tables.folio_lines, tables.products)
    is_training = col("create_date") < timestamp_literal(learn_before)
    if saved_model:
        model = RoomRateModel.load(Snapshot(spark, saved_model))
    else:
        model = RoomRateModel.fit(lines_df.where(is_training))
    rates_df = model.predict(lines_df.where(~is_training)).select(
        "line_id", "price_unit", "predicted_rate"
    )
    if target:
        with publishing(spark, target) as writer:
            model.save(writer)
            rates_df = writer.replace("suggested_rates", rates_df)
    return rates_df


def occupancy_forecast(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    first_night: str = "2019-12-04",
    nights: int = 28,
) -> DataFrame:
    """Forecast the number of occupied rooms per hotel and night."""
    tables = Tables(spark, source)
    forecast_df = forecast.occupancy_forecast(
        tables.bookings, tables.products, first_night, nights
    )
    return publish_result(forecast_df, target, "occupancy_forecast")


def guest_segments(
    spark: SparkSession, source: Source, target: str | None = None, *, count: int = 5
) -> DataFrame:
    """Segment guests by visit frequency, length of stay and booking lead time."""
    segments_df = segments.guest_segments(Tables(spark, source).folios, count)
    return publish_result(segments_df, target, "guest_segments")


def menu_recommendations(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    learn_before: str = DEFAULT_TRAINING_CUTOFF,
    places: int = 3,
) -> DataFrame:
    """Recommend dishes each diner has not ordered yet, based on all diners' order history."""
    orders_df = Tables(spark, source).restaurant_orders.where(
        col("partner_id").isNotNull()
        & (col("o_date") < timestamp_literal(learn_before))
    )
    recommendations_df = tastes.menu_recommendations(dishes_sold(orders_df), places)
    return publish_result(recommendations_df, target, "menu_recommendations")


def payment_anomaly_scores(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rank each hotel's payments by anomaly score relative to the hotel, clerk and folio."""
    tables = Tables(spark, source)
    scores_df = anomalies.payment_anomaly_scores(
        tables.payments, tables.folios, tables.hotels
    )
    return publish_result(scores_df, target, "payment_anomaly_scores")
