"""Parsing and formatting of durations and times of day, both stored as microseconds. Invalid text parses as null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulwire.functions.clock import DAY, HOUR, MINUTE, SECOND, duration_parts
from haulwire.functions.columns import ColumnOrName, as_column

# Accepted names for each unit. Months and years are excluded because they have no fixed length.
_MICROS_BY_UNIT_PATTERN = {
    "w(?:eeks?)?": 7 * DAY,
    "d(?:ays?)?": DAY,
    "h(?:ours?|rs?)?": HOUR,
    "m(?:in(?:ute)?s?)?": MINUTE,
    "s(?:ec(?:ond)?s?)?": SECOND,
    "ms": 1000,
    "us": 1,
}
_AMOUNT_PATTERN = r"\d{1,12}+(?:\.\d{1,6}+)?"
_HMS_PATTERN = r"(\d{1,9}):([0-5]\d):([0-5]\d(?:\.\d{1,6})?)"


def parse_duration(text: ColumnOrName) -> Column:
    """Parse ``1h 30min``, ``2.5 days``, ``3 days 04:05:06`` or ISO 8601 ``P3DT4H``; a minus negates the total."""
    normalized = F.regexp_replace(
        F.lower(F.trim(text)), r"\A(-?)p((?:[\d.]++[wd])*+)(?:t|\z)", "$1$2"
    )
    units_pattern = "".join(
        rf"(?:({_AMOUNT_PATTERN}) *+{unit}(?![a-z]),? *+)?"
        for unit in _MICROS_BY_UNIT_PATTERN
    )
    pattern = rf"\A-?(?=\d){units_pattern}(?:{_HMS_PATTERN})?\z"
    component_micros = (
        F.concat(F.lit("0"), F.regexp_extract(normalized, pattern, group)).cast(
            "decimal(18, 6)"
        )
        * unit_micros
        for group, unit_micros in enumerate(
            [*_MICROS_BY_UNIT_PATTERN.values(), HOUR, MINUTE, SECOND], start=1
        )
    )
    total_micros = F.bround(sum(component_micros)) * F.when(
        normalized.startswith("-"), -1
    ).otherwise(1)
    return F.when(normalized.rlike(pattern), total_micros.try_cast("bigint"))


def format_iso_duration(duration: ColumnOrName) -> Column:
    """The ISO 8601 text in days, hours, minutes and seconds, such as ``P3DT4H0M6.5S`` or ``-P0DT1H0M0S``."""
    abs_micros = F.abs(duration)
    fraction = F.regexp_replace(
        F.format_string(".%06d", abs_micros % SECOND), r"\.?0*\z", ""
    )
    sign = F.when(as_column(duration) < 0, "-").otherwise("")
    return F.when(
        abs_micros.isNotNull(),
        F.format_string(
            "%sP%dDT%dH%dM%d%sS", sign, *duration_parts(abs_micros), fraction
        ),
    )


def parse_time_of_day(text: ColumnOrName) -> Column:
    """Parse ``14:05``, ``1405``, ``14:05:09``, ``140509`` or their am/pm forms into microseconds since midnight."""
    normalized = F.lower(F.trim(text))
    pattern = r"\A(\d\d?)(:?)([0-5]\d)(?:\2([0-5]\d))? ?(?:([ap])m)?\z"
    hour, minute, second = (
        F.concat(F.lit("0"), F.regexp_extract(normalized, pattern, group)).cast(
            "bigint"
        )
        for group in (1, 3, 4)
    )
    am_pm = F.regexp_extract(normalized, pattern, 5)
    converted_hour = F.when(
        hour.between(1, 12), hour % 12 + F.when(am_pm == "p", 12).otherwise(0)
    )
    hour_of_day = F.when(am_pm != "", converted_hour).when(hour < 24, hour)
    return F.when(
        normalized.rlike(pattern),
        hour_of_day * HOUR + minute * MINUTE + second * SECOND,
    )
