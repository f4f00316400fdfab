"""Change detection for export deliveries: catalogue entries added, changed or removed.

A hotel has one catalogue per file kind, and deliveries apply to it in id order. Instead of
replaying each delivery, the change type is derived from the entry's previous record and its current
validity from the next one, so even a long history needs only one ordered scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    trim,
    when,
)

from stayledger.functions.columns import first_matching_condition, is_true
from stayledger.operators.imports import record_error
from stayledger.plans.joins import lookup
from stayledger.plans.lineage import checkpointed
from stayledger.plans.ordered import (
    next_non_null,
    previous_non_null,
    with_window_measures,
)
from stayledger.sources.hotel_files import fields_by_kind, raw_field, with_delivery_ids
from stayledger.sources.schemas import FILE_SCHEMAS

CATALOGUE_KEYS = ["warehouse_id", "kind"]
CHANGE_KEYS = ["delivery_id", "entry"]


def validate_import_lines(import_lines: DataFrame) -> DataFrame:
    """Return all non-header lines with their ``delivery_id``, ``entry`` and ``fields``.

    ``error`` is set if the line belongs to no delivery or fails validation for its file kind.
    """
    structural_error = first_matching_condition(
        {
            "unknown_layout": ~is_true(col("kind").isin(*FILE_SCHEMAS)),
            "no_header": col("delivery_id").isNull(),
            "bad_line_no": col("line_no") < 1,
        }
    )
    entry_keys = {
        "rooms": raw_field("rooms", "id"),
        "menu": trim(raw_field("menu", "name")),
        "ids": raw_field("ids", "id"),
        "labels": concat(
            raw_field("labels", "lang"), lit(":"), raw_field("labels", "msgid")
        ),
    }
    validation_error = _case_by_kind(
        {kind: record_error(kind) for kind in FILE_SCHEMAS}
    )
    return (
        with_delivery_ids(import_lines)
        .where(col("line_no") != 1)
        .withColumn("fields", explode(array(fields_by_kind())))
        .withColumns(
            {
                "entry": _case_by_kind(entry_keys),
                "error": coalesce(structural_error, validation_error),
            }
        )
    )


def delivery_changes(validated_lines: DataFrame) -> DataFrame:
    """Return one row per delivery and entry, with its ``change`` type and ``in_force`` flag.

    The last record for each entry in a delivery is kept and classified as ``added``, ``changed`` or
    ``unchanged``. Menus are full snapshots, so a delivery with at least one valid record also marks
    omitted dishes as ``removed`` if they were last delivered under the same file name.
    """
    file_keys = [*CATALOGUE_KEYS, "file_name"]
    records = checkpointed(
        validated_lines.where(col("error").isNull())
        .groupBy(*CHANGE_KEYS, *file_keys)
        .agg(
            F.max("line_id").alias("line_id"),
            max_by("fields", "line_id").alias("fields"),
        )
    )
    menu_deliveries = (
        records.where(col("kind") == "menu")
        .select(*file_keys, "delivery_id")
        .distinct()
    )
    menu_versions = with_window_measures(
        menu_deliveries,
        file_keys,
        ["delivery_id"],
        lapses_at=next_non_null("delivery_id"),
    )
    history = with_window_measures(
        lookup(
            records, menu_versions.select("delivery_id", "lapses_at"), "delivery_id"
        ),
        [*CATALOGUE_KEYS, "entry"],
        ["delivery_id"],
        before=previous_non_null(struct("fields", "lapses_at")),
        sent_again_at=next_non_null("delivery_id"),
    )
    change_type = first_matching_condition(
        {
            "added": isnull("before") | (col("before.lapses_at") < col("delivery_id")),
            "unchanged": col("before.fields") == col("fields"),
            "changed": lit(True),
        }
    )
    is_expired = isnotnull("lapses_at") & ~is_true(
        col("sent_again_at") <= col("lapses_at")
    )
    is_sent = col("sent")
    return history.withColumn(
        "sent", explode(when(is_expired, lit([True, False])).otherwise(lit([True])))
    ).select(
        when(is_sent, col("delivery_id"))
        .otherwise(col("lapses_at"))
        .alias("delivery_id"),
        "entry",
        *file_keys,
        *(when(is_sent, col(name)).alias(name) for name in ("line_id", "fields")),
        when(is_sent, change_type).otherwise("removed").alias("change"),
        (isnull("sent_again_at") & ~is_expired).alias("in_force"),
    )


def _case_by_kind(values_by_kind: dict[str, Column]) -> Column:
    return coalesce(
        *(when(col("kind") == kind, value) for kind, value in values_by_kind.items())
    )
