"""Billable nights and date arithmetic on UTC timestamps.

Nothing here converts to a time-zone-aware timestamp, so results are independent of the session
time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, make_dt_interval, trunc, when

from stayledger.functions.columns import ColumnOrName, as_column, is_true, coalesce_zero

SECONDS_PER_DAY = 86_400


def hours_interval(hours: int | Column) -> Column:
    """Build a day-time interval from a number of hours."""
    return make_dt_interval(lit(0), lit(hours))


def add_days(ts: ColumnOrName, days: ColumnOrName) -> Column:
    """Add a number of 24-hour days to a timestamp."""
    return as_column(ts) + hours_interval(24) * as_column(days)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("long")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional days from ``start`` to ``end``."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(20,6)")
    return seconds.cast("double") / SECONDS_PER_DAY


def timestamp_literal(value: date | str | None) -> Column:
    """Build a UTC timestamp literal from a datetime, date or ISO string."""
    return lit(value and str(value)).cast("timestamp_ntz")


def epoch_seconds(ts: ColumnOrName) -> Column:
    return seconds_between(timestamp_literal("1970-01-01"), ts)


def date_of(ts: ColumnOrName) -> Column:
    return as_column(ts).cast("date")


def month_start(ts: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(date_of(ts), "month")


def time_bucket_start(ts: ColumnOrName, bucket_hours: int) -> Column:
    """Floor a timestamp to the start of its ``bucket_hours``-hour bucket, aligned to midnight."""
    hour = F.hour(ts)
    return date_of(ts).cast("timestamp_ntz") + hours_interval(
        hour - hour % bucket_hours
    )


def is_late_checkout(
    checkin: ColumnOrName, checkout: ColumnOrName, threshold: ColumnOrName
) -> Column:
    """Check whether the stay duration modulo 24 hours reaches a positive ``threshold``, in hours.

    The remainder is never negative: a duration of -1 hour has a remainder of 23 hours.
    """
    _, remainder = _whole_days_and_remainder(checkin, checkout)
    overstay = when(
        remainder < hours_interval(0), remainder + hours_interval(24)
    ).otherwise(remainder)
    threshold_hours = as_column(threshold)
    return is_true(
        (threshold_hours > 0) & (overstay >= hours_interval(threshold_hours))
    )


def billable_nights(
    checkin: ColumnOrName, checkout: ColumnOrName, threshold: ColumnOrName
) -> Column:
    """Return the stay duration in days, rounded up, plus one for a late check-out.

    A partial day can therefore count twice. The result is 0 if either date is null, and can be
    negative if check-out precedes check-in.
    """
    days, remainder = _whole_days_and_remainder(checkin, checkout)
    is_late = is_late_checkout(checkin, checkout, threshold)
    return coalesce_zero(
        days + (remainder > hours_interval(0)).cast("long") + is_late.cast("long")
    )


def _whole_days_and_remainder(
    start: ColumnOrName, end: ColumnOrName
) -> tuple[Column, Column]:
    duration = as_column(end) - as_column(start)
    whole_days = duration.cast("interval day")
    return whole_days.cast("long"), duration - whole_days
