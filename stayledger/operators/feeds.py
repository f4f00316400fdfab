"""Deduplication of the payment and desk-action feeds.

Duplicate rows are exact copies, so a ``distinct`` over only the required columns removes them
without reading or shuffling any other columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count


def deduplicate_payments(payments: DataFrame, *columns: str) -> DataFrame:
    """Return one row per payment with ``payment_id`` and ``columns`` (all columns by default)."""
    return (payments.select("payment_id", *columns) if columns else payments).distinct()


def select_actions(desk_actions: DataFrame, kind: str, *columns: str) -> DataFrame:
    """Return one row per action of the given ``kind``, with ``action_id`` and ``columns``."""
    return (
        desk_actions.where(col("kind") == kind).select("action_id", *columns).distinct()
    )


def distinct_action_targets(desk_actions: DataFrame, kind: str, key: str) -> DataFrame:
    """Return the distinct non-null ``key`` values referenced by actions of the given ``kind``."""
    matching_actions = desk_actions.where((col("kind") == kind) & col(key).isNotNull())
    return matching_actions.select(key).distinct()


def count_actions_by_target(desk_actions: DataFrame, kind: str, key: str) -> DataFrame:
    """Count actions of a ``kind`` per ``key`` as ``presses``, with the earliest time as ``now``."""
    return (
        select_actions(desk_actions, kind, key, "ts")
        .groupBy(key)
        .agg(count("*").alias("presses"), F.min("ts").alias("now"))
    )
