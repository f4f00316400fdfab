"""Local timestamp parsing and time zone conversion. Nothing here reads the system clock."""

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    convert_timezone,
    expr,
    get_json_object,
    lit,
    nullif,
    struct,
    to_json,
    try_to_timestamp,
    unix_micros,
    when,
)

from stayledger.functions.columns import ColumnOrName, as_column
from stayledger.functions.dates import date_of, hours_interval, timestamp_literal

# By default, a new stay starts 20 minutes from now and ends 24 hours after today's check-out hour.
CHECKIN_DELAY_INTERVAL = "INTERVAL 20 MINUTES"
CHECKOUT_HOUR = 13

LOCAL_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}(-[0-9]{1,2}){2} [0-9]{1,2}(:[0-9]{1,2}){2}\z"
)

# Maps IANA zone names missing from Java's available zone ids to supported equivalents.
ZONE_ALIASES = {
    "EST": "America/Panama",
    "GMT+0": "UTC",
    "GMT-0": "UTC",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def timezone_or_utc(column: str) -> Column:
    """Return the column's IANA time zone, or UTC for other values such as ``+05:00`` or ``pst``."""
    zones_sql = ", ".join(f"'{zone}'" for zone in _spark_supported_timezones())
    aliases_sql = " ".join(
        f"WHEN '{alias}' THEN '{zone}'" for alias, zone in ZONE_ALIASES.items()
    )
    return expr(
        f"IF({column} IN ({zones_sql}), {column}, CASE {column} {aliases_sql} ELSE 'UTC' END)"
    )


def parse_local_timestamp(text: ColumnOrName, pattern: str | None = None) -> Column:
    """Parse a string as ``timestamp_ntz``, returning null if it is not a valid date and time.

    The default format is ``year-month-day hour:minute:second``, with optional zero padding. Pass a
    Spark datetime ``pattern`` to use another format.
    """
    text = as_column(text)
    if pattern is None:
        return when(text.rlike(LOCAL_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    parsed_as_utc = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    epoch_offset = expr("INTERVAL 1 MICROSECOND") * unix_micros(parsed_as_utc)
    return timestamp_literal("1970-01-01") + epoch_offset


def to_utc(local_ts: ColumnOrName, zone: ColumnOrName) -> Column:
    """Convert a local timestamp to UTC, treating DST gaps and overlaps as daylight time."""
    local_ts = as_column(local_ts)
    zone = as_column(zone)
    utc = lit("UTC")
    utc_ts = convert_timezone(zone, utc, local_ts)
    # Spark treats a time in a DST gap as standard time, so a round trip adds the gap's length.
    dst_gap = convert_timezone(utc, zone, utc_ts) - local_ts
    return utc_ts - dst_gap


def local_date(utc_ts: ColumnOrName, zone: ColumnOrName) -> Column:
    """Return the date of a UTC timestamp in the given time zone."""
    return date_of(convert_timezone(lit("UTC"), as_column(zone), utc_ts))


def local_to_utc(
    text: ColumnOrName,
    zone: ColumnOrName,
    src_format: str | None = None,
    dst_format: str | None = None,
    keep_unparsable: bool = True,
) -> Column:
    """Convert a local timestamp string to a UTC string.

    Empty input returns null. Unparsable input is returned unchanged if ``keep_unparsable`` is set,
    and as null otherwise. An omitted format defaults to the standard one. If either format is an
    empty string, conversion is skipped.
    """
    unconverted = nullif(text, lit(""))
    if "" in (src_format, dst_format):
        return unconverted
    utc_ts = to_utc(parse_local_timestamp(text, src_format), zone)
    converted = utc_ts.cast("string")
    if dst_format is not None:
        # Avoid date_format: it uses the session time zone, where this time may be in a DST gap.
        json_str = to_json(
            struct(utc_ts.alias("at")), {"timestampNTZFormat": dst_format}
        )
        converted = get_json_object(json_str, "$.at")
    return coalesce(converted, unconverted) if keep_unparsable else converted


def default_checkin(now: ColumnOrName, zone: ColumnOrName) -> Column:
    """Return the default check-in time in UTC, given the clerk's local time ``now``."""
    return to_utc(now, zone) + expr(CHECKIN_DELAY_INTERVAL)


def default_checkout(now: ColumnOrName, zone: ColumnOrName) -> Column:
    """Return the default check-out time in UTC.

    The extra day is added after conversion to UTC, so DST transitions do not shift the result.
    """
    checkout_today = date_of(now).cast("timestamp_ntz") + hours_interval(CHECKOUT_HOUR)
    return to_utc(checkout_today, zone) + hours_interval(24)


@cache
def _spark_supported_timezones() -> tuple[str, ...]:
    query = "SELECT java_method('java.time.ZoneId', 'getAvailableZoneIds')"
    zones = SparkSession.active().sql(query).first()[0].strip("[]").split(", ")
    return tuple(sorted(zone for zone in zones if not zone.startswith("SystemV/")))
