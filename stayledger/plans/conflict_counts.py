"""Count each period's conflicts with earlier periods, even when nearly all of them overlap.

Enumerating and counting conflicting pairs is fastest for a typical room. However, n mutually
overlapping periods yield n*n/2 pairs for only n counts, so hot keys are counted without
materializing the pairs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log2,
    sequence,
    struct,
    when,
)

from stayledger.functions.columns import is_true
from stayledger.plans.joins import lookup
from stayledger.plans.lineage import checkpointed
from stayledger.plans.merges import union_all
from stayledger.plans.ordered import running_min, with_window_measures, total
from stayledger.plans.periods import Period, conflict_join, conflict_self_join

# A key with more periods than this is treated as a hot key.
MOST_PERIODS_TO_LIST = 500


def count_earlier_conflicts(
    rows: DataFrame, period: Period, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Count each row's ``conflicts`` with rows that have the same key and a smaller id.

    ``first_id`` is the smallest conflicting id. Rows with no such conflicts are omitted.
    """
    bounds = Period("start", "end")
    periods = rows.select(*keys, id_col, *period).toDF(*keys, "id", *bounds)
    key_counts = periods.groupBy(*keys).agg(count("*").alias("crowd"))
    hot_keys = checkpointed(key_counts.where(col("crowd") > MOST_PERIODS_TO_LIST))
    if hot_keys.isEmpty():
        partial_counts = _enumerate_conflicts(periods, bounds, keys)
    else:
        hot_periods = lookup(periods, hot_keys, keys, "inner")
        # Rank-based counting finds a conflict once per matching endpoint, so it could double-count
        # reversed periods. Enumerate those instead.
        is_reversed = is_true(col("start") > col("end"))
        partial_counts = union_all(
            _enumerate_conflicts(
                lookup(periods, hot_keys, keys, "left_anti"), bounds, keys
            ),
            _enumerate_reversed_conflicts(
                hot_periods.where(is_reversed), hot_periods, bounds, keys
            ),
            _count_conflicts_by_rank(hot_periods.where(~is_reversed), bounds, keys),
        )
    return partial_counts.groupBy(*keys, col("id").alias(id_col)).agg(
        F.sum("conflicts").alias("conflicts"), F.min("first_id").alias("first_id")
    )


def _enumerate_conflicts(
    periods: DataFrame, bounds: Period, keys: Sequence[str]
) -> DataFrame:
    pairs = conflict_self_join(periods, bounds, keys, "id")
    return pairs.select(*keys, *_single_conflict_columns("first_id", "second_id"))


def _enumerate_reversed_conflicts(
    reversed_periods: DataFrame, periods: DataFrame, bounds: Period, keys: Sequence[str]
) -> DataFrame:
    other_bounds = Period("other_start", "other_end")
    other_periods = periods.select(*keys, "id", *bounds).toDF(
        *keys, "other_id", *other_bounds
    )
    pairs = conflict_join(reversed_periods, bounds, other_periods, other_bounds, keys)
    return pairs.select(*keys, *_single_conflict_columns("id", "other_id"))


def _single_conflict_columns(*ids: str) -> list[Column]:
    return [
        greatest(*ids).alias("id"),
        lit(1).alias("conflicts"),
        least(*ids).alias("first_id"),
    ]


def _count_conflicts_by_rank(
    periods: DataFrame, bounds: Period, keys: Sequence[str]
) -> DataFrame:
    """Return partial conflict counts for non-reversed periods, including those with one endpoint.

    With periods ranked by start, each conflicts with a contiguous range of later ranks: those that
    start before it ends. As in a segment tree, a range is decomposed into aligned blocks of size
    1, 2, 4..., at most two per size, and each period is a member of one block per size. Every
    conflict then appears in exactly one block, between a member and a period that covers the
    block, so running counts in id order give the result.
    """

    def make_event(timestamp: Column, phase: Column) -> Column:
        return struct(timestamp.alias("at"), phase.alias("phase"))

    def make_block_entry(block: Column, covers: bool) -> Column:
        return struct(block.alias("block"), lit(covers).alias("covers"))

    # At equal timestamps, order period starts first, then single endpoints, then period ends.
    events = array(
        make_event(coalesce(*bounds), when(bounds.is_sound(), 0).otherwise(1)),
        make_event(when(bounds.is_sound(), col(bounds.end)), lit(2)),
    )
    ranked_events = with_window_measures(
        periods.select(*keys, "id", "crowd", inline(events)).where(
            col("at").isNotNull()
        ),
        keys,
        ["at", "phase", "id"],
        started=total((col("phase") < 2).cast("int")),
    )
    lower_block = expr("shiftright(number, level)")
    upper_block = expr("shiftright(last + 1, level)")
    has_inner_blocks = upper_block - lower_block > 1
    block_entries = array(
        make_block_entry(lower_block, covers=False),
        make_block_entry(
            when(has_inner_blocks & (lower_block % 2 == 0), lower_block + 1),
            covers=True,
        ),
        make_block_entry(
            when(has_inner_blocks & (upper_block % 2 == 1), upper_block - 1),
            covers=True,
        ),
    )
    rank_ranges = ranked_events.groupBy(*keys, "id", "crowd").agg(
        F.min("started").alias("number"), F.max("started").alias("last")
    )
    period_blocks = (
        checkpointed(rank_ranges)
        .withColumn("level", explode(sequence(lit(0), ceil(log2("crowd")).cast("int"))))
        .select(*keys, "id", "level", inline(block_entries))
        .where(col("block").isNotNull())
    )
    covers = col("covers")
    running_counts = with_window_measures(
        period_blocks,
        [*keys, "level", "block"],
        ["id"],
        covering=total(covers.cast("int")),
        members=total((~covers).cast("int")),
        first_covering=running_min(when(covers, col("id"))),
        first_member=running_min(when(~covers, col("id"))),
    )
    return running_counts.select(
        *keys,
        "id",
        when(covers, col("members")).otherwise(col("covering")).alias("conflicts"),
        when(covers, col("first_member"))
        .otherwise(col("first_covering"))
        .alias("first_id"),
    ).where(col("conflicts") > 0)
