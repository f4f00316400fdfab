"""Interval joins that find overlapping time periods without comparing every pair."""

from collections.abc import Sequence
from math import isqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    floor,
    inline,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    when,
)

from stayledger.functions.columns import is_true
from stayledger.functions.dates import epoch_seconds
from stayledger.plans.ordered import get_hot_key_threshold, hot_key_condition

# Time grids with cells of 2**n seconds: about half an hour, 36 hours, 97 days and 17 years.
# Each period uses the finest grid that covers it in few cells, so a mistyped year costs no more
# than a weekend stay, and short periods are not compared with every other period on the same day.
GRID_LEVELS = (11, 17, 23, 29)
CELLS_PER_PERIOD = 16

# Join output is quadratic in a slot's row count, so slots need a much lower skew threshold than keys.
HOT_SLOT_DIVISOR = 100

START, END = 0, 1


class Period(NamedTuple):
    """The start and end timestamp column names of a closed interval.

    A period is *invalid* if it ends before it starts or has a null endpoint. It then contains no
    timestamp, but its endpoints can still fall within another period.
    """

    start: str
    end: str

    def is_sound(self) -> Column:
        return col(self.start) <= col(self.end)

    def contains(self, timestamp_col: str) -> Column:
        return col(timestamp_col).between(col(self.start), col(self.end))


def conflict_join(
    left: DataFrame,
    left_period: Period,
    right: DataFrame,
    right_period: Period,
    on: Sequence[str],
) -> DataFrame:
    """Join rows that match on ``on`` and where either period contains an endpoint of the other.

    This is an equi-join between the cells containing one side's endpoints and the cells covered by
    the other side's periods. A pair is kept only for its first matching endpoint, which deduplicates
    the result without a second shuffle. Non-key column names must differ between the two sides.
    """
    is_first_match = (
        when(right_period.contains(left_period.start), col("_left") == START)
        .when(left_period.contains(right_period.start), col("_right") == START)
        .when(right_period.contains(left_period.end), col("_left") == END)
        .when(left_period.contains(right_period.end), col("_right") == END)
    )
    left_cells_df = _explode_to_cells(
        left, left_period, "_left", probe_lane=0, cover_lane=1
    )
    right_cells_df = _explode_to_cells(
        right, right_period, "_right", probe_lane=1, cover_lane=0
    )
    return _join_on_slots(left_cells_df, right_cells_df, on, is_first_match)


def conflict_self_join(
    df: DataFrame, period: Period, on: Sequence[str], id_col: str
) -> DataFrame:
    """Return each conflicting pair of rows once, as ``first_<column>`` and ``second_<column>``.

    The first row has the lower id. Conflicts are symmetric, so one side only emits its endpoints
    (probe) and the other only emits the cells it spans (cover).
    """
    non_key_cols = [column for column in df.columns if column not in on]

    def add_prefix(prefix: str) -> tuple[DataFrame, Period]:
        renamed_df = df.withColumnsRenamed(
            {column: f"{prefix}_{column}" for column in non_key_cols}
        )
        return renamed_df, Period(*(f"{prefix}_{endpoint}" for endpoint in period))

    (left_df, left), (right_df, right) = add_prefix("one"), add_prefix("other")
    probe_df = _explode_to_cells(left_df, left, "_left", probe_lane=0)
    cover_df = _explode_to_cells(right_df, right, "_right", cover_lane=0)
    has_lower_id = col(f"one_{id_col}") < col(f"other_{id_col}")
    # Periods with the same start match in both directions and match themselves; break ties by id.
    is_canonical = has_lower_id | ~is_true(left.contains(right.start))
    is_first_match = when(
        right.contains(left.start), (col("_left") == START) & is_canonical
    ).when(right.contains(left.end), col("_left") == END)
    pair_cols = (
        when(use_left, col(f"one_{column}"))
        .otherwise(col(f"other_{column}"))
        .alias(f"{prefix}_{column}")
        for prefix, use_left in (("first", has_lower_id), ("second", ~has_lower_id))
        for column in non_key_cols
    )
    return _join_on_slots(probe_df, cover_df, on, is_first_match).select(
        *on, *pair_cols
    )


def merge_periods(df: DataFrame, period: Period, keys: Sequence[str]) -> DataFrame:
    """Reduce the number of periods per key without changing what they conflict with.

    Valid periods are grouped by an aligned anchor timestamp they contain, with coarser alignment for
    longer periods. All periods in a group overlap at the anchor, so their union is a single period.
    As a plain aggregation, this shrinks hot keys before the shuffle and leaves only a few periods
    covering any timestamp. Invalid periods become their distinct endpoints, each with a null end.
    """
    start, end = period
    is_valid = is_true(period.is_sound())
    duration = epoch_seconds(end) - epoch_seconds(start)
    alignment = F.pow(2, floor(log2(duration + 1))).cast("long")
    anchor = epoch_seconds(end) - pmod(epoch_seconds(end), alignment)
    starts = when(is_valid, array(start)).otherwise(array(start, end))
    return (
        df.select(
            *keys,
            when(is_valid & (anchor > epoch_seconds(start)), anchor).alias("_at"),
            explode(starts).alias("_start"),
            when(is_valid, col(end)).alias("_end"),
        )
        .where(col("_start").isNotNull())
        .groupBy(*keys, "_at", when(col("_at").isNull(), col("_start")))
        .agg(F.min("_start").alias(start), F.max("_end").alias(end))
        .select(*keys, start, end)
    )


def _explode_to_cells(
    df: DataFrame,
    period: Period,
    endpoint_col: str,
    probe_lane: int | None = None,
    cover_lane: int | None = None,
) -> DataFrame:
    """Explode each row into one row per probe endpoint and grid level, plus one per covered cell.

    The lane is part of the join key, so rows only match within a lane. Two valid periods conflict
    only if one contains the other's start, so only invalid periods also probe with their end.
    """

    def cell_range(
        lane: int, endpoint: int | None, grids: Column, first: Column, last: Column
    ) -> Column:
        return struct(
            lit(lane).alias("_lane"),
            lit(endpoint).cast("int").alias(endpoint_col),
            grids.alias("_grids"),
            first.alias("_first"),
            last.alias("_last"),
        )

    start, end = col("_from"), col("_to")
    is_valid = is_true(period.is_sound())
    cell_ranges = []
    if probe_lane is not None:
        all_grids = lit(list(GRID_LEVELS))
        end_if_invalid = when(~is_valid, end)
        cell_ranges.append(cell_range(probe_lane, START, all_grids, start, start))
        cell_ranges.append(
            cell_range(probe_lane, END, all_grids, end_if_invalid, end_if_invalid)
        )
    if cover_lane is not None:
        candidates = (
            when(end - start < CELLS_PER_PERIOD << grid, grid) for grid in GRID_LEVELS
        )
        cover_grid = array(coalesce(*candidates, lit(GRID_LEVELS[-1])))
        cell_ranges.append(
            cell_range(cover_lane, None, cover_grid, when(is_valid, start), end)
        )
    cells = expr("sequence(shiftright(_first, _grid), shiftright(_last, _grid))")
    return (
        df.withColumns(
            {"_from": epoch_seconds(period.start), "_to": epoch_seconds(period.end)}
        )
        .select(*df.columns, inline(array(*cell_ranges)))
        .where(col("_first").isNotNull())
        .withColumn("_grid", explode("_grids"))
        .withColumn("_cell", explode(cells))
        .select(
            *df.columns, endpoint_col, expr("(_cell * 64 + _grid) * 2 + _lane AS _slot")
        )
    )


def _join_on_slots(
    left: DataFrame, right: DataFrame, on: Sequence[str], condition: Column
) -> DataFrame:
    """Join both sides by slot, salting skewed slots to spread their pairs across all tasks.

    A skewed slot has small input but huge output, which adaptive execution cannot detect. It is
    salted in two dimensions: each side is hashed along one and replicated along the other.
    """
    join_keys = [*on, "_slot"]
    min_rows = get_hot_key_threshold(left) // HOT_SLOT_DIVISOR
    if (
        is_skewed := hot_key_condition(
            left, join_keys, left.columns, min_rows, least_share=0
        )
    ) is not None:
        num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_salts = when(is_skewed, 2 * isqrt(num_partitions)).otherwise(1)
        join_keys += ["_across", "_down"]

        def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
            return (
                df.withColumn(salt_col, pmod(F.hash(*df.columns), num_salts))
                .withColumn(replica_col, explode(sequence(lit(0), num_salts - 1)))
                .repartition(num_partitions, *join_keys)
            )

        left = add_salt(left, "_down", "_across")
        right = add_salt(right, "_across", "_down")
    # Force a sort-merge join: size estimates ignore the explode and would allow an oversized broadcast.
    joined_df = left.join(right.hint("merge"), join_keys)
    return joined_df.where(condition).drop(
        "_slot", "_left", "_right", "_across", "_down"
    )
