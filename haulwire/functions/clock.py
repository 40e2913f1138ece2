"""Timestamp arithmetic, parsing and formatting. Results are independent of the session and system time zones."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulwire.functions.columns import ColumnOrName, as_column

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Source systems write this value for a missing timestamp.
NULL_TIMESTAMP_SENTINEL = "1900-01-01 00:00:00.000"

_TIMESTAMP_SECONDS_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit used for all time arithmetic here."""
    return duration // timedelta(microseconds=1)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide by a positive divisor. The result is exact over the full 64-bit range."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def parse_time_text(text: ColumnOrName, *, microseconds: bool = False) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss[.SSS]`` as UTC, returning null for other formats or invalid dates.

    With ``microseconds``, a six-digit fraction is accepted as well.
    """
    text = as_column(text)
    fraction_pattern = r"\.[0-9]{3}(?:[0-9]{3})?" if microseconds else r"\.[0-9]{3}"
    is_well_formed = text.rlike(
        rf"\A{_TIMESTAMP_SECONDS_PATTERN}(?:{fraction_pattern})?\z"
    )
    return F.when(is_well_formed, F.concat(text, F.lit("Z")).try_cast("timestamp"))


def parse_nullable_timestamp(text: ColumnOrName) -> Column:
    """Parse like :func:`parse_time_text`, but also return null for ``NULL_TIMESTAMP_SENTINEL``."""
    return F.when(as_column(text) != NULL_TIMESTAMP_SENTINEL, parse_time_text(text))


def utc_timestamp_literal(text: str) -> Column:
    """Create a timestamp literal from a ``yyyy-MM-dd HH:mm:ss`` string in UTC."""
    return F.lit(f"{text}Z").cast("timestamp")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the date in UTC. A plain cast would use the session time zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(timestamp), DAY).cast("int"))


def utc_midnight(date: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC at the start of the date."""
    return F.timestamp_micros(F.unix_date(date).cast("bigint") * DAY)


def micros_of_day(timestamp: ColumnOrName) -> Column:
    """Return the microseconds since midnight UTC."""
    return F.pmod(F.unix_micros(timestamp), F.lit(DAY))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds, negative if ``end`` is before ``start``."""
    return F.unix_micros(end) - F.unix_micros(start)


def duration_parts(duration: Column) -> list[Column]:
    """Split a duration in microseconds into days (rounded down) and non-negative hours, minutes and seconds."""
    time_parts = (
        F.pmod(floor_div(duration, unit), F.lit(modulus))
        for unit, modulus in ((HOUR, 24), (MINUTE, 60), (SECOND, 60))
    )
    return [part.cast("int") for part in (floor_div(duration, DAY), *time_parts)]


def add_micros(timestamp: ColumnOrName, micros: Column | int) -> Column:
    """Add elapsed microseconds to a timestamp. Adding an interval would be affected by DST in the session time zone."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def to_local_timestamp(timestamp: ColumnOrName, time_zone: str = "UTC") -> Column:
    """Convert a timestamp to local time in ``time_zone``, as a ``timestamp_ntz``."""
    shifted = (
        timestamp if time_zone == "UTC" else F.from_utc_timestamp(timestamp, time_zone)
    )
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(shifted),
        F.expr("timestamp_ntz'1970-01-01 00:00:00'"),
    )


def format_local_timestamp(
    timestamp: ColumnOrName,
    time_zone: str = "UTC",
    *,
    date_separator: str = "-",
    before_time: str = " ",
) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in ``time_zone``, truncating fractional seconds.

    ``date_separator`` and ``before_time`` replace the hyphens and the space. Each must be a single character.
    """
    text = F.substring_index(
        to_local_timestamp(timestamp, time_zone).cast("string"), ".", 1
    )
    separators = date_separator + before_time
    return text if separators == "- " else F.translate(text, "- ", separators)


def format_timestamp_micros(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC."""
    fraction = F.lpad(
        F.pmod(F.unix_micros(timestamp), F.lit(SECOND)).cast("string"), 6, "0"
    )
    return F.concat(format_local_timestamp(timestamp), F.lit("."), fraction)


def format_timestamp_compact(timestamp: ColumnOrName) -> Column:
    """Format a timestamp in UTC with the fewest fractional digits (0, 3 or 6) that preserve its precision."""
    return F.regexp_replace(format_timestamp_micros(timestamp), r"(?:\.000)?000\z", "")
