"""Guest register jobs: stay history, companions and guest deduplication."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.operators import duplicates, guests
from stayledger.sources.snapshots import publish_result, publishing
from stayledger.sources.tables import Source, Tables


def folio_adults(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Count the adults on each folio: the primary guest plus distinct companions."""
    counts = guests.folio_adults(Tables(spark, source).folios).select(
        "folio_id", "adults"
    )
    return publish_result(counts, target, "folio_adults")


def folio_companions(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """List each folio's companions with their identity details, and the number of adults."""
    tables = Tables(spark, source)
    companions = guests.folio_companions(tables.folios, tables.partners)
    return publish_result(companions, target, "folio_companions")


def guest_stay_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Number each guest's stays, with the gap since the previous stay and an overlap flag."""
    history = guests.guest_stay_history(Tables(spark, source).folios)
    return publish_result(history, target, "guest_stay_history")


def guest_arrivals_by_country(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Count arrivals, minors and missing identity numbers per hotel, month and country."""
    tables = Tables(spark, source)
    arrivals = guests.guest_arrivals_by_country(tables.folios, tables.partners)
    return publish_result(arrivals, target, "guest_arrivals_by_country")


def approx_distinct_guests(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Estimate distinct guest counts per hotel and month, per hotel and overall.

    Publishes ``distinct_guests`` and ``guest_sketches``. The operator of the same name can estimate
    the count for any subset of hotels and months from the sketches alone.
    """
    sketches = guests.guest_sketches(Tables(spark, source).folios)
    if not target:
        return guests.approx_distinct_guests(sketches)
    with publishing(spark, target) as out:
        stored_sketches = out.replace("guest_sketches", sketches)
        return out.replace(
            "distinct_guests", guests.approx_distinct_guests(stored_sketches)
        )


def travel_groups(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Group guests who have stayed together, directly or transitively through shared companions."""
    tables = Tables(spark, source)
    return publish_result(
        guests.travel_groups(tables.folios, tables.partners), target, "travel_groups"
    )


def merge_duplicate_guests(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Map the partners that share an identity number, email or phone to one master record."""
    tables = Tables(spark, source)
    master_mapping = duplicates.merge_duplicate_guests(tables.partners, tables.folios)
    return publish_result(master_mapping, target, "guest_masters")


def similar_guest_names(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Find likely duplicate guests by exact match on birth date and fuzzy match on name."""
    pairs = duplicates.similar_guest_names(Tables(spark, source).partners)
    return publish_result(pairs, target, "similar_guest_names")
