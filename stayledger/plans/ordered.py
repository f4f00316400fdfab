"""Skew-tolerant window functions: running totals, row numbers and lag/lead lookups.

A window sends all rows of a key to one task, and the house account alone can make up a third of a
table. Hot keys are therefore detected from a small sample and range-partitioned into evenly sized
slices. Windows run within each slice, and a one-row aggregate per slice carries the result across
slice boundaries. The output is identical to a plain window, and other keys only pay for that window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from stayledger.functions.columns import ColumnOrName, as_column, coalesce_zero
from stayledger.plans.joins import lookup
from stayledger.plans.lineage import checkpointed

SLICE_COLUMN = "_slice"
UNSLICED = -1

# A key is hot if its row count exceeds both this setting and the average shuffle partition size.
HOT_KEY_ROWS_CONF = "spark.stayledger.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
SAMPLES_PER_HOT_KEY = 100


@dataclass(frozen=True)
class WindowMeasure:
    """A window aggregate over the rows preceding or following each row."""

    value: Column
    fold: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    includes_row: bool = True
    looks_ahead: bool = False

    def over(
        self,
        value: Column,
        partition_cols: list[str],
        order: list[str],
        includes_row: bool,
    ) -> Column:
        direction = desc if self.looks_ahead else asc
        window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
        frame = window.rowsBetween(Window.unboundedPreceding, 0 if includes_row else -1)
        return self.fold(value).over(frame)


def total(value: ColumnOrName, looks_ahead: bool = False) -> WindowMeasure:
    """Return the running sum through the current row, or from it onward if ``looks_ahead``."""
    return WindowMeasure(
        coalesce_zero(value),
        fold=F.sum,
        summarize=lambda values, _: F.sum(values),
        combine=lambda slice_sum, carry_over: slice_sum + coalesce_zero(carry_over),
        looks_ahead=looks_ahead,
    )


def row_position(from_end: bool = False) -> WindowMeasure:
    """Return the 1-based row number within the group."""
    return total(lit(1), looks_ahead=from_end)


def max_before(value: ColumnOrName) -> WindowMeasure:
    """Return the maximum over the preceding rows, excluding the current row."""
    return WindowMeasure(
        as_column(value),
        F.max,
        lambda values, _: F.max(values),
        greatest,
        includes_row=False,
    )


def running_min(value: ColumnOrName) -> WindowMeasure:
    """Return the minimum up to and including the current row."""
    return WindowMeasure(
        as_column(value), F.min, lambda values, _: F.min(values), least
    )


def last_non_null(value: ColumnOrName) -> WindowMeasure:
    """Return the last non-null value up to and including the current row."""
    return _nearest_non_null(value, includes_row=True, looks_ahead=False)


def previous_non_null(value: ColumnOrName) -> WindowMeasure:
    """Return the last non-null value before the current row."""
    return _nearest_non_null(value, includes_row=False, looks_ahead=False)


def next_non_null(value: ColumnOrName) -> WindowMeasure:
    """Return the first non-null value after the current row."""
    return _nearest_non_null(value, includes_row=False, looks_ahead=True)


@dataclass(frozen=True)
class Ordered:
    """Rows partitioned by ``keys`` (null is a valid key) and sorted by ``order``, with no ties.

    Use this class directly when measures depend on earlier ones; all scans reuse the same slices.
    """

    sliced: DataFrame
    keys: list[str]
    order: list[str]
    has_cuts: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        least_rows: int = 0,
    ) -> "Ordered":
        """Slice hot keys. ``least_rows`` overrides the session threshold for low-cardinality keys."""
        is_hot = hot_key_condition(
            rows, keys, order, least_rows or get_hot_key_threshold(rows)
        )
        sliced_df = rows.withColumn(SLICE_COLUMN, lit(UNSLICED))
        if is_hot is not None:
            # Range boundaries are randomly sampled, so checkpoint to give all readers the same slices.
            hot_df = rows.where(is_hot).repartitionByRange(*keys, *order)
            hot_slices_df = checkpointed(
                hot_df.withColumn(SLICE_COLUMN, spark_partition_id())
            )
            sliced_df = sliced_df.where(~is_hot).unionByName(hot_slices_df)
        return cls(sliced_df, list(keys), list(order), has_cuts=is_hot is not None)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE_COLUMN)

    def where(self, condition: Column) -> "Ordered":
        return replace(self, sliced=self.sliced.where(condition))

    def scan(self, **measures: WindowMeasure) -> "Ordered":
        """Add one column per measure."""
        partition_cols = [*self.keys, SLICE_COLUMN]
        window_exprs = {
            name: measure.over(
                measure.value, partition_cols, self.order, measure.includes_row
            )
            for name, measure in measures.items()
        }
        result_df = self.sliced.withColumns(window_exprs)
        if self.has_cuts:
            carry_over = col("_carried")
            result_df = (
                lookup(result_df, broadcast(self._carried(measures)), partition_cols)
                .withColumns(
                    {n: m.combine(col(n), carry_over[n]) for n, m in measures.items()}
                )
                .drop("_carried")
            )
        return replace(self, sliced=result_df)

    def _carried(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Compute the values carried into each slice of a hot key from that key's other slices.

        Hot keys and slice boundaries are each capped at the shuffle partition count, so the result
        has at most two rows per partition regardless of input size and is safe to broadcast.
        """
        sort_key = struct(*self.order)
        carry_over_cols = [
            measure.over(
                col(name), self.keys, [SLICE_COLUMN], includes_row=False
            ).alias(name)
            for name, measure in measures.items()
        ]
        return (
            self.sliced.where(col(SLICE_COLUMN) != UNSLICED)
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(
                *(
                    m.summarize(m.value, sort_key).alias(name)
                    for name, m in measures.items()
                )
            )
            .select(
                *self.keys, SLICE_COLUMN, struct(*carry_over_cols).alias("_carried")
            )
        )


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed per key in ascending ``order``.

    ``rows`` is also evaluated for hot key sampling. Checkpoint it first if its key or order columns
    come from expensive transformations that block filter pushdown.
    """
    return Ordered.of(rows, keys, order).scan(**measures).rows


def get_hot_key_threshold(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def hot_key_condition(
    rows: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    least_rows: int,
    least_share: float = 1.0,
) -> Column | None:
    """Return a predicate matching the rows of the hottest keys, or None if no key is hot.

    A key is hot if its row count exceeds both ``least_rows`` and ``least_share`` times the average
    shuffle partition size. The number of keys is capped at the partition count. Sampling filters on
    a hash of ``keys`` and ``id_cols``, which Spark pushes down past joins and aggregates to the scans.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_interval = max(1, least_rows // SAMPLES_PER_HOT_KEY)
    key_hash_sql = f"xxhash64({', '.join(['0', *keys])})"
    sample_counts = dict(
        rows.where(xxhash64(*keys, *id_cols) % sample_interval == 0)
        .rollup(expr(key_hash_sql))
        .count()
        .where(col("count") * sample_interval > least_rows)
        .orderBy(desc("count"))
        .take(num_partitions + 1)
    )
    threshold = least_share * sample_counts.pop(None, 0) / num_partitions
    hot_hashes = [
        f"{key_hash}L" for key_hash, count in sample_counts.items() if count > threshold
    ]
    return expr(f"{key_hash_sql} IN ({', '.join(hot_hashes)})") if hot_hashes else None


def _nearest_non_null(
    value: ColumnOrName, includes_row: bool, looks_ahead: bool
) -> WindowMeasure:
    agg_func = min_by if looks_ahead else max_by
    return WindowMeasure(
        as_column(value),
        fold=lambda values: last(values, ignorenulls=True),
        summarize=lambda values, sort_key: agg_func(
            values, when(values.isNotNull(), sort_key)
        ),
        combine=coalesce,
        includes_row=includes_row,
        looks_ahead=looks_ahead,
    )
