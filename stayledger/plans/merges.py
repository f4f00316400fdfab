"""Merge changes into an existing table to produce its next version."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from stayledger.plans.joins import JoinKey, lookup_with_match_flag, key_columns, lookup
from stayledger.plans.ordered import row_position, with_window_measures

# Surrogate ids start far above the hotels' source system ids, which keep incrementing.
FIRST_SURROGATE_ID = 10**15


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def apply_updates(table: DataFrame, updates: DataFrame, key: JoinKey) -> DataFrame:
    """Overwrite matching rows with the column values in ``updates``, including explicit nulls.

    ``updates`` must have at most one row per key. Other rows and columns are unchanged, and updates
    for keys that are not in the table are ignored.
    """
    keys = key_columns(key)
    unknown_cols = sorted(set(updates.columns) - set(table.columns))
    if unknown_cols:
        raise ValueError(f"the table has no column {', '.join(unknown_cols)}")
    update_cols = [column for column in updates.columns if column not in keys]
    update = col("_update")
    update_exprs = {
        name: when(update.isNull(), col(name)).otherwise(update[name])
        for name in update_cols
    }
    return (
        table.join(
            updates.select(*keys, struct(*update_cols).alias("_update")), keys, "left"
        )
        .withColumns(update_exprs)
        .select(table.columns)
    )


def update_targets(
    table: DataFrame, targets: DataFrame | None, key: JoinKey, **values: Column
) -> DataFrame:
    """Set columns on rows whose key is in ``targets`` (unique by key), or on all rows if None."""
    if targets is None:
        return table.withColumns(values)
    is_target = col("_is_target")
    update_exprs = {
        name: when(is_target, value).otherwise(col(name))
        for name, value in values.items()
    }
    flagged = lookup_with_match_flag(
        table, targets.select(key_columns(key)), key, "_is_target"
    )
    return flagged.withColumns(update_exprs).select(table.columns)


def replace_groups(
    table: DataFrame | None, new_rows: DataFrame, key: JoinKey
) -> DataFrame:
    """Upsert by group: return ``new_rows`` plus the ``table`` rows whose key is not among them."""
    if table is None:
        return new_rows
    replaced_keys = new_rows.select(key_columns(key)).distinct()
    return new_rows.unionByName(lookup(table, replaced_keys, key, "left_anti"))


def assign_surrogate_ids(
    df: DataFrame, id_col: str, order: Sequence[str], existing_ids: DataFrame
) -> DataFrame:
    """Assign ids in ``order``, starting at ``FIRST_SURROGATE_ID`` and skipping ``existing_ids``.

    Ids do not depend on the maximum existing id, so an outlier cannot cause overflow or id reuse.
    """
    row_number = col("_number")
    numbered = with_window_measures(df, [], order, _number=row_position())
    reserved_ids = (
        existing_ids.toDF("id").where(col("id") >= FIRST_SURROGATE_ID).distinct()
    )
    if not (reserved_count := reserved_ids.count()):
        return numbered.withColumn(id_col, row_number + (FIRST_SURROGATE_ID - 1)).drop(
            "_number"
        )
    candidate_ids = df.sparkSession.range(
        FIRST_SURROGATE_ID, FIRST_SURROGATE_ID + df.count() + reserved_count
    )
    free_ids = with_window_measures(
        candidate_ids.join(reserved_ids, "id", "left_anti"),
        [],
        ["id"],
        _number=row_position(),
    )
    joined = numbered.join(
        free_ids.select(row_number, col("id").alias("_fresh")), "_number"
    )
    return joined.withColumn(id_col, col("_fresh")).drop("_number", "_fresh")
