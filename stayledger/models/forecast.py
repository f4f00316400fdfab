"""Forecast nightly occupancy per hotel as a recency-weighted level times weekly seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    least,
    lit,
    sequence,
    weekday,
)

from stayledger.functions.dates import date_of
from stayledger.operators.availability import active_bookings
from stayledger.operators.occupancy import nightly_counts
from stayledger.plans.calendar import fill_gaps
from stayledger.plans.joins import lookup
from stayledger.plans.lineage import checkpointed

# Half-life of the exponential decay that weights past nights when estimating a hotel's level.
HALF_LIFE_NIGHTS = 21

# A hotel's own seasonality outweighs the chain-wide prior above this many room nights per weekday.
PRIOR_ROOM_NIGHTS = 200


def occupancy_forecast(
    bookings: DataFrame, products: DataFrame, first_night: str, horizon_nights: int
) -> DataFrame:
    """Return ``forecast`` and actual ``rooms_booked`` per hotel and night from ``first_night``.

    Only nights before ``first_night`` are used for training.
    """
    start = date_of(lit(first_night))
    series = checkpointed(
        _rooms_per_night(bookings, products, date_add(start, horizon_nights))
    )
    series = series.withColumn("weekday", weekday("night"))
    history = series.where(col("night") < start).withColumn(
        "recency", F.pow(0.5, datediff(start, "night") / HALF_LIFE_NIGHTS)
    )
    return (
        series.where(col("night") >= start)
        .join(_forecast_by_weekday(history), ["warehouse_id", "weekday"])
        .select("warehouse_id", "night", "rooms_booked", "forecast")
    )


def _rooms_per_night(
    bookings: DataFrame, products: DataFrame, end: Column
) -> DataFrame:
    """Count booked rooms per hotel and night, from its first booked night to ``end`` exclusive."""
    rooms = products.select(col("product_id").alias("room_id"), "warehouse_id").dropna()
    first_night = date_of("check_in")
    last_night = date_sub(least(date_of("check_out"), end), 1)
    stays = active_bookings(bookings).where(
        col("check_out").isNotNull() & (first_night <= last_night)
    )
    counts = nightly_counts(
        lookup(stays, rooms, "room_id", "inner"), first_night, last_night
    ).drop("arrivals")
    end_markers = rooms.select("warehouse_id", end, lit(0)).distinct()
    filled = fill_gaps(counts.union(end_markers), ["warehouse_id"], "night", "day")
    return filled.where(col("night") < end)


def _forecast_by_weekday(history: DataFrame) -> DataFrame:
    """Return a ``forecast`` for all seven weekdays for each hotel in ``history``."""
    hotel_window = Window.partitionBy("warehouse_id")
    weekday_totals = history.groupBy("warehouse_id", "weekday").agg(
        count("*").alias("nights"),
        F.sum("rooms_booked").alias("rooms"),
        F.sum("recency").alias("recent_nights"),
        F.sum(col("recency") * col("rooms_booked")).alias("recent_rooms"),
    )
    all_weekdays = explode(sequence(lit(0), lit(6))).alias("weekday")
    avg_rooms_per_night = F.sum("rooms").over(hotel_window) / F.sum("nights").over(
        hotel_window
    )
    hotel_weekdays = (
        weekday_totals.select("warehouse_id")
        .distinct()
        .select("warehouse_id", all_weekdays)
        .join(weekday_totals, ["warehouse_id", "weekday"], "left")
        .fillna(0)
        .withColumn("rooms_if_flat", avg_rooms_per_night * col("nights"))
    )
    chain_factors = hotel_weekdays.groupBy("weekday").agg(
        ((F.sum("rooms") + 1) / (F.sum("rooms_if_flat") + 1)).alias("chain_factor")
    )
    seasonal_factor = (col("rooms") + PRIOR_ROOM_NIGHTS * col("chain_factor")) / (
        col("rooms_if_flat") + PRIOR_ROOM_NIGHTS
    )
    level = F.sum("recent_rooms").over(hotel_window) / F.sum(
        col("recent_nights") * seasonal_factor
    ).over(hotel_window)
    return lookup(hotel_weekdays, chain_factors, "weekday").select(
        "warehouse_id", "weekday", (level * seasonal_factor).alias("forecast")
    )
