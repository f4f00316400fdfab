"""Jobs for occupancy and room revenue."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.functions.dates import month_start
from stayledger.operators import occupancy
from stayledger.plans.lineage import checkpointed
from stayledger.plans.merges import replace_groups
from stayledger.sources.snapshots import publish_result, publishing
from stayledger.sources.tables import Source, Tables


def night_audit(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Count booked rooms and arrivals per hotel and night, in the hotel's local time zone.

    Publishes ``night_audit``, partitioned by month. A run overwrites only the months it covers.
    """
    tables = Tables(spark, source)
    nightly_counts = occupancy.night_audit(
        tables.bookings, tables.products, tables.hotels
    )
    if target:
        nightly_counts = checkpointed(nightly_counts)
        updates = nightly_counts.withColumn("month", month_start("night"))
        with publishing(spark, target) as out:
            merged = replace_groups(
                out.read("night_audit", like=updates), updates, "month"
            )
            out.replace("night_audit", merged, split_by=["month"])
    return nightly_counts


def room_free_windows(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """List the gaps between bookings in which each room could still be sold."""
    windows = occupancy.room_free_windows(Tables(spark, source).bookings)
    return publish_result(windows, target, "room_free_windows")


def peak_rooms_booked(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Find the peak count of concurrently booked rooms and its time, per hotel and chain-wide."""
    tables = Tables(spark, source)
    peaks = occupancy.peak_rooms_booked(tables.bookings, tables.products)
    return publish_result(peaks, target, "peak_rooms_booked")


def room_revenue_by_month(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Prorate room revenue over the nights stayed and aggregate by hotel, room type and month."""
    tables = Tables(spark, source)
    revenue = occupancy.room_revenue_by_month(
        tables.folio_lines, tables.folios, tables.products
    )
    return publish_result(revenue, target, "room_revenue_by_month")


def late_hours_revenue(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Compute each hotel's late-hours revenue and the amount left unbilled by entered quantities."""
    tables = Tables(spark, source)
    revenue = occupancy.late_hours_revenue(
        tables.folio_lines, tables.folios, tables.hotels
    )
    return publish_result(revenue, target, "late_hours_revenue")
