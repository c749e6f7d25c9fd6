"""Time arithmetic on UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

# The first second of the year 1 and the last of the year 9999, as Unix time.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a UTC ``TIMESTAMP_NTZ`` literal. Naive datetimes are assumed to be in UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def hours_interval(hours: int) -> Column:
    return F.expr(f"INTERVAL {hours} HOURS")


def unix_minutes(timestamp: Column | str) -> Column:
    """Convert a timestamp to minutes since the Unix epoch, rounded down."""
    epoch_days = F.unix_date(F.to_date(timestamp)).cast("bigint")
    return epoch_days * 1_440 + F.hour(timestamp) * 60 + F.minute(timestamp)


def unix_microseconds(timestamp: str) -> Column:
    seconds = f"CAST({timestamp} - TIMESTAMP_NTZ '1970-01-01' AS decimal(18, 6))"
    return F.expr(f"bigint({seconds} * 1000000)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in seconds, including fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time, truncated to whole seconds."""
    return (end - start).cast("bigint")


def _null_if_out_of_range(seconds: str) -> str:
    return f"if({seconds} >= {FIRST_SECOND} AND {seconds} <= {LAST_SECOND}, {seconds}, NULL)"


def _epoch_to_timestamp(seconds: str) -> str:
    return f"(TIMESTAMP_NTZ '1970-01-01' + CAST({seconds} AS INTERVAL SECOND))"


def event_times(epoch_seconds: str, timezone: str = "UTC") -> dict[str, Column]:
    """Derive the event timestamp, hour and date columns; null outside years 1 to 9999.

    Hour and date boundaries follow ``timezone``, but both timestamps stay in UTC, so the two
    occurrences of the repeated hour at the end of daylight saving time remain distinct.
    """
    seconds = local_seconds = _null_if_out_of_range(epoch_seconds)
    timestamp = _epoch_to_timestamp(seconds)
    if timezone != "UTC":
        offset = (
            f"bigint(convert_timezone('UTC', '{timezone}', {timestamp}) - {timestamp})"
        )
        local_seconds = _null_if_out_of_range(f"({seconds} + {offset})")
    hour_start = _epoch_to_timestamp(
        f"{seconds} - pmod({local_seconds}, {HOUR_SECONDS})"
    )
    return {
        "event_timestamp_utc": F.expr(timestamp),
        "event_hour_utc": F.expr(hour_start),
        "event_date": F.expr(
            f"date_from_unix_date(int(floor({local_seconds} / {DAY_SECONDS})))"
        ),
    }
