"""Table layout and file pruning, so that a batch reads only the relevant files of a growing table.

A table is partitioned into at most a few thousand numbered *segments*, such as weeks. Within a
segment, files are sorted by an id and capped in size, so more data produces more files rather than
larger ones.
"""

from bisect import bisect_right
from collections.abc import Container, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    shiftright,
    when,
)

from stayledger.functions.columns import ColumnOrName, coalesce_zero
from stayledger.functions.dates import SECONDS_PER_DAY, epoch_seconds
from stayledger.plans.periods import Period

LEAST_ID, GREATEST_ID = -(2**63), 2**63 - 1

# Maximum number of id ranges used to summarize a batch and to filter a scan, respectively.
MAX_RANGES = 4096
MAX_FILTERED_RANGES = 64

# Weeks are numbered from 1970. Timestamps before 1970 or after 2126 clamp to the first or last week.
NUM_WEEK_SEGMENTS = 8192

# Cell sizes in weeks. A period is partitioned by the first size at which it spans at most three
# cells, which separates ordinary stays from very long ones caused by a mistyped year.
PERIOD_CELLS = (1, 32, NUM_WEEK_SEGMENTS)
CELLS_PER_PERIOD = 3


class Reach(NamedTuple):
    """A batch's pruning criteria: ascending id ``ranges``, optionally limited to ``segments``."""

    ranges: Sequence[tuple[int, int]]
    segments: Container[int] | None = None

    @classmethod
    def of(
        cls, df: DataFrame, id_col: str, segments: Container[int] | None = None
    ) -> "Reach":
        """Build ranges covering a column's ids (null as 0): one per id if few, else wider buckets."""
        for bits in range(0, 64, 8):
            bucket_expr = shiftright(coalesce_zero(id_col).cast("long"), bits)
            buckets = sorted(
                bucket
                for (bucket,) in df.select(bucket_expr).distinct().take(MAX_RANGES + 1)
            )
            if len(buckets) <= MAX_RANGES:
                break
        return cls(
            [(bucket << bits, (bucket + 1 << bits) - 1) for bucket in buckets], segments
        )

    def meets(self, segment: int, min_id: int, max_id: int) -> bool:
        """Return whether a file in ``segment`` with ids from ``min_id`` to ``max_id`` may be needed."""
        index = bisect_right(self.ranges, (max_id, GREATEST_ID))
        in_range = index > 0 and self.ranges[index - 1][1] >= min_id
        return in_range and (self.segments is None or segment in self.segments)

    def covers(self, id_col: str) -> Column:
        """Return a coarse id predicate that lets Parquet skip most pages of the files it reads."""
        ids = col(id_col)
        step = len(self.ranges) // MAX_FILTERED_RANGES + 1
        chunks = (
            self.ranges[start : start + step]
            for start in range(0, len(self.ranges), step)
        )
        predicates = (ids.between(chunk[0][0], chunk[-1][1]) for chunk in chunks)
        return reduce(lambda acc, predicate: acc | predicate, predicates, ids.isNull())


class TableLayout(NamedTuple):
    """A table's sort column (``by``) and optional partition expression (``segment``)."""

    by: str
    segment: Column | None = None

    def reach_of(self, df: DataFrame) -> Reach:
        """Return the id ranges and segments that these rows belong to."""
        segments = None if self.segment is None else collect_segments(df, self.segment)
        return Reach.of(df, self.by, segments)


def collect_segments(df: DataFrame, segment_expr: Column) -> set[int]:
    return {segment for (segment,) in df.select(segment_expr).distinct().collect()}


def week_of(moment: ColumnOrName) -> Column:
    week = coalesce_zero(floor(epoch_seconds(moment) / (7 * SECONDS_PER_DAY)))
    return least(greatest(week, lit(0)), lit(NUM_WEEK_SEGMENTS - 1))


def period_segment(period: Period) -> Column:
    """Return a period's segment, which encodes its duration tier and the cell it starts in."""
    candidates = []
    for tier, cell_weeks in enumerate(PERIOD_CELLS):
        first, last = (
            floor(week_of(bound(*period)) / cell_weeks) for bound in (least, greatest)
        )
        candidates.append(
            when(last - first < CELLS_PER_PERIOD, tier * NUM_WEEK_SEGMENTS + first)
        )
    return coalesce(*candidates)


def overlapping_segments(df: DataFrame, period: Period) -> set[int]:
    """Return every :func:`period_segment` value that may hold a conflict with these periods.

    An invalid period conflicts only at its endpoints, so the weeks between them are excluded.
    """
    first, last = map(week_of, period)
    spans_df = df.select(
        period.is_sound().alias("sound"), first.alias("first"), last.alias("last")
    )
    covered_weeks = expr("if(sound, sequence(first, last), array(first, last))")
    return {
        tier * NUM_WEEK_SEGMENTS + max(week // cell_weeks - lookback, 0)
        for week in collect_segments(spans_df.distinct(), explode(covered_weeks))
        for tier, cell_weeks in enumerate(PERIOD_CELLS)
        for lookback in range(CELLS_PER_PERIOD)
    }
