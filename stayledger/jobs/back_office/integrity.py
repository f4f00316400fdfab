"""Referential integrity checks to run before billing."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.operators import integrity
from stayledger.sources.snapshots import publishing
from stayledger.sources.tables import Source, Tables


def broken_references(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Count missing and orphaned foreign keys across tables.

    Publishes ``reference_counts`` and ``broken_references``, which has one row per invalid value.
    """
    tables = Tables(spark, source)
    tables_to_check = {name: getattr(tables, name) for name in integrity.CHECKED_TABLES}
    counts_df = integrity.reference_counts(tables_to_check)
    if target:
        with publishing(spark, target) as writer:
            counts_df = writer.replace("reference_counts", counts_df)
            writer.replace(
                "broken_references", integrity.find_orphaned_references(tables_to_check)
            )
    return counts_df
