"""Referential integrity checks for null and orphaned foreign keys."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from stayledger.functions.columns import coalesce_zero
from stayledger.plans.joins import lookup_with_match_flag, lookup
from stayledger.plans.merges import union_all

FEED_TABLES = ("payments", "desk_actions")


class Reference(NamedTuple):
    """A foreign key from ``table.column`` to the ``target`` table."""

    table: str
    column: str
    target: str


FOREIGN_KEYS = (
    Reference("folios", "partner_id", "partners"),
    Reference("folios", "companion_ids", "partners"),
    Reference("folio_lines", "folio_id", "folios"),
    Reference("payments", "folio_id", "folios"),
    Reference("desk_actions", "folio_id", "folios"),
    Reference("folio_lines", "product_id", "products"),
    Reference("bookings", "room_id", "products"),
    Reference("invoices", "vehicle_id", "vehicles"),
)

CHECKED_TABLES = sorted(
    {name for table, _, target in FOREIGN_KEYS for name in (table, target)}
)


def reference_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the checked, null and orphaned values for each foreign key.

    Values are aggregated before the join, so a hot key is looked up only once.
    """
    spark = tables[FOREIGN_KEYS[0].table].sparkSession
    # Zero-count placeholder rows keep each foreign key in the output even if its table is empty.
    placeholders = spark.range(1).select(
        inline(array(*map(_reference_struct, FOREIGN_KEYS)))
    )
    value_counts = (
        union_all(_foreign_key_values(tables), placeholders)
        .groupBy(*Reference._fields, "value")
        .agg(count("row_id").alias("uses"))
    )
    is_missing = col("value").isNull()
    is_orphaned = ~is_missing & ~col("is_known")
    return (
        lookup_with_match_flag(
            value_counts, _referenced_keys(tables), ["target", "value"], "is_known"
        )
        .groupBy(concat_ws(".", "table", "column").alias("reference"))
        .agg(
            F.sum("uses").alias("checked"),
            F.sum(when(is_missing, col("uses"))).alias("missing"),
            coalesce_zero(F.sum(when(is_orphaned, col("uses")))).alias("broken"),
            count_if(is_orphaned).alias("broken_ids"),
        )
    )


def find_orphaned_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each foreign key value with no matching row, with its table, column and ``row_id``."""
    non_null_values = _foreign_key_values(tables).where(col("value").isNotNull())
    return lookup(
        non_null_values, _referenced_keys(tables), ["target", "value"], "left_anti"
    )


def _reference_struct(reference: Reference) -> Column:
    return struct(
        *(lit(value).alias(name) for name, value in reference._asdict().items())
    )


def _foreign_key_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    def select_values(reference: Reference) -> DataFrame:
        table = tables[reference.table]
        df = table.select(table.columns[0], reference.column).toDF("row_id", "value")
        if reference.table in FEED_TABLES:
            df = df.distinct()
        if isinstance(df.schema["value"].dataType, ArrayType):
            df = df.withColumn("value", explode("value"))
        return df.select(_reference_struct(reference).alias("of"), "*").select(
            "of.*", "row_id", "value"
        )

    return union_all(*map(select_values, FOREIGN_KEYS))


def _referenced_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    def select_primary_keys(name: str) -> DataFrame:
        return (
            tables[name]
            .select(lit(name), tables[name].columns[0])
            .toDF("target", "value")
        )

    return union_all(
        *map(
            select_primary_keys,
            sorted({reference.target for reference in FOREIGN_KEYS}),
        )
    )
