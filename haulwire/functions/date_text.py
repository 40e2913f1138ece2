"""Date string parsing: a strict parser for common formats and a fuzzy parser for dates in free text.

Both run entirely in the JVM, treat times without an offset as UTC, and return null instead of raising.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.functions.calendars import iso_week_date, weekday_on_or_after
from haulwire.functions.clock import HOUR, MINUTE, SECOND, add_micros, utc_midnight
from haulwire.functions.columns import ColumnOrName, let, with_columns_once

MONTH_NAMES = "january february march april may june july august september october november december".split()
WEEKDAY_NAMES = "monday tuesday wednesday thursday friday saturday sunday".split()

_MONTH_PATTERN = "|".join(f"{name[:3]}(?:{name[3:]})?" for name in MONTH_NAMES)
_WEEKDAY_PATTERN = "|".join(f"{name[:3]}(?:{name[3:]})?" for name in WEEKDAY_NAMES)
_ORDINAL_SUFFIX_PATTERN = r"(?:st|nd|rd|th)"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_ZERO_TO_12_PATTERN = r"(?:0?\d|1[0-2])"
_UTC_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"

# Patterns for the fuzzy parser, applied in three passes over the lowercased text.
_TIME_OF_DAY_PATTERN = (
    r"(?:(?<=\d)t|(?<![\d:]))(\d\d?)(?=:\d\d|\s?[ap]\.?m\b)(?::(\d\d)(?::(\d\d)(?:\.\d+)?)?)?"
    r"(?:\s?([ap])\.?m\b)?(?:z\b|(?:\s?(?:utc|gmt))?\s?([+-])(\d\d):?(\d\d)\b)?"
)
# Matches the positions at which to insert colons in a compact timestamp such as 20240301t083000.
_COMPACT_TIME_SPLIT_PATTERN = r"(?<=\d{8}t\d\d)(?=\d\d)|(?<=\d{8}t\d{4})(?=\d\d)"
_TIME_PATTERNS = {"clock": _TIME_OF_DAY_PATTERN, "noon": r"\b(noon)\b"}
_NUMERIC_DATE_PATTERNS = {
    "week": r"(?<!\d)([1-9]\d{3})-w(\d\d)-(\d)(?!\d)",
    "long_year_first": r"(?<!\d)(\d{4})(?:([-/.])(\d\d?)\2(\d\d?)|(?<=19\d\d|20\d\d)(\d\d)(\d\d))(?!\d)",
    "short_first": r"(?<![\d/.-])(\d\d?)(?=/|[-.]\d\d?[-.]\d)([-/.])(\d\d?)(?:\2(\d{4}|\d\d))?(?!\d)",
}
_MONTH_WORD_PATTERN = rf"(?<![a-z])({_MONTH_PATTERN}|sept)(?![a-z])"
_SHORT_YEAR_PATTERN = r"(?:\.?,?[ /-]'?(\d\d)(?!\w))?"
_TEXTUAL_DATE_PATTERNS = {
    "year": r"(?<![\d#])((?:19|20)\d\d)(?!\d)",
    "month": _MONTH_WORD_PATTERN,
    "day_before_month": rf"(?<!\d)(\d\d?){_ORDINAL_SUFFIX_PATTERN}?(?: of)?[ /-]*{_MONTH_WORD_PATTERN}{_SHORT_YEAR_PATTERN}",
    "day_after_month": rf"{_MONTH_WORD_PATTERN}\.?[ /-]*(?:the )?(\d\d?)(?!\d){_ORDINAL_SUFFIX_PATTERN}?{_SHORT_YEAR_PATTERN}",
    "ordinal": rf"\b(\d\d?){_ORDINAL_SUFFIX_PATTERN}\b",
    "weekday": rf"\b({_WEEKDAY_PATTERN}|tues|thurs?)\b",
}


def _with_regex_groups(
    df: DataFrame, text_col: str, patterns: Mapping[str, str]
) -> DataFrame:
    """Add the groups of each pattern's first match as an array; ``regexp_extract`` would search once per group."""

    def extract_groups(pattern: str) -> Column:
        replacement = "|".join(
            f"${group}" for group in range(1, re.compile(pattern).groups + 1)
        )
        joined_groups = F.regexp_replace(
            text_col, rf"(?s)\A.*?(?:{pattern}).*", replacement
        )
        return F.when(F.col(text_col).rlike(pattern), F.split(joined_groups, r"\|"))

    return with_columns_once(
        df, {f"_{name}": extract_groups(pattern) for name, pattern in patterns.items()}
    )


class _RegexMatch:
    """Capture groups of a named pattern. All are null without a match; unmatched optional groups are empty."""

    def __init__(self, name: str) -> None:
        self.groups = F.col(f"_{name}")
        self.found = self.groups.isNotNull()

    def __getitem__(self, group: int) -> Column:
        return self.groups[group - 1]

    def number(self, group: int) -> Column:
        return F.when(self[group] != "", self[group].cast("int"))

    def numbers(self, *groups: int) -> list[Column]:
        return [self.number(group) for group in groups]

    def name_number(self, group: int, names: list[str]) -> Column:
        return _name_to_number(self[group], names)

    def offset_minutes(self, sign_group: int) -> Column:
        """Return the UTC offset in minutes from the sign, hour and minute groups: 0 if absent, null if invalid."""
        hours, minutes = (
            F.zeroifnull(number)
            for number in self.numbers(sign_group + 1, sign_group + 2)
        )
        sign = F.when(self[sign_group] == "-", -1).otherwise(1)
        return F.when((hours < 24) & (minutes < 60), sign * (hours * 60 + minutes))


def _name_to_number(name: Column, names: list[str]) -> Column:
    """Return the 1-based index in ``names`` of a full or three-letter English name."""
    abbreviations = F.lit(",".join(full_name[:3] for full_name in names))
    return F.nullifzero(F.find_in_set(F.lower(F.left(name, F.lit(3))), abbreviations))


def _try_make_date(year: Column, month: Column, day: Column) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(
        F.nullifzero(year), month, day, zero, zero, zero
    ).cast("date")


def _try_make_timestamp(
    date: Column,
    hour: Column,
    minute: Column,
    second: Column,
    offset_minutes: Column | int = 0,
) -> Column:
    hour, minute, second = (
        F.zeroifnull(part).cast("bigint") for part in (hour, minute, second)
    )
    since_midnight = hour * HOUR + (minute - offset_minutes) * MINUTE + second * SECOND
    return F.when(
        (hour < 24) & (minute < 60) & (second < 60),
        add_micros(utc_midnight(date), since_midnight),
    )


def _resolve_month_and_day(
    first: Column, second: Column, day_first: bool
) -> tuple[Column, Column]:
    """Return (month, day) using the preferred field order, swapping the two if the month would exceed 12."""
    is_month_first = second > 12 if day_first else first <= 12
    return F.when(is_month_first, first).otherwise(second), F.when(
        is_month_first, second
    ).otherwise(first)


def parse_mixed_date(text: ColumnOrName, *, day_first: bool = False) -> Column:
    """Parse a string as a timestamp if, after trimming, it fully matches one of these formats.

    ``2024-03-01``, ``20240301``, ``2024-03-01T08:30:00`` with an optional ``Z`` or ``+05:30``, ``2024-W09-5``,
    ``3/1/2024`` with an optional ``8:30``, ``1 March 2024`` and ``Mar 1, 2024``.
    """
    trimmed = F.trim(text)

    def matches(pattern: str) -> Column:
        return trimmed.rlike(rf"\A{pattern}\z")

    def normalize_textual_date(name: Column, day: Column) -> Column:
        month = _name_to_number(name, MONTH_NAMES).cast("string")
        return F.concat(
            F.concat_ws("-", F.right(trimmed, F.lit(4)), month, day), F.lit(" 0:0:0")
        )

    # Normalize each format to "year-month-day hour:minute:second" so that a single cast validates the date.
    is_month_first = trimmed.rlike(
        rf"\A\d++/(?!{_ZERO_TO_12_PATTERN}/)"
        if day_first
        else rf"\A{_ZERO_TO_12_PATTERN}/"
    )
    normalized_slash_date = F.regexp_replace(
        F.concat(trimmed, F.lit(" 0:0")),
        r"(\d++)/(\d++)/(\d++) (\S++).*",
        F.when(is_month_first, "$3-$1-$2 $4:0").otherwise("$3-$2-$1 $4:0"),
    )
    first_word, second_word = (
        F.split_part(trimmed, F.lit(" "), F.lit(position)) for position in (1, 2)
    )
    normalized = (
        F.when(
            matches(rf"\d\d?/\d\d?/{_YEAR_PATTERN}(?: \d\d?:\d\d)?"),
            normalized_slash_date,
        )
        .when(
            matches(rf"{_YEAR_PATTERN}(-?)\d\d\1\d\d"),
            F.regexp_replace(trimmed, r"(....)-?(..)-?(..)", "$1-$2-$3 0:0:0"),
        )
        .when(
            matches(
                rf"{_YEAR_PATTERN}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|{_UTC_OFFSET_PATTERN})?"
            ),
            F.left(trimmed, F.lit(19)),
        )
        .when(
            matches(rf"(?i)\d\d? (?:{_MONTH_PATTERN}) {_YEAR_PATTERN}"),
            normalize_textual_date(second_word, first_word),
        )
        .when(
            matches(rf"(?i)(?:{_MONTH_PATTERN}) \d\d?, {_YEAR_PATTERN}"),
            normalize_textual_date(first_word, F.rtrim(second_word, F.lit(","))),
        )
    )
    # Only the ISO timestamp with an offset is 25 characters long. Casting "+05:30" to an interval keeps its sign.
    offset = F.when(
        F.length(trimmed) == 25,
        F.right(trimmed, F.lit(6)).try_cast("interval hour to minute"),
    )
    timestamp = F.concat(normalized, F.lit("Z")).try_cast("timestamp")
    adjusted_timestamp = add_micros(
        timestamp, -MINUTE * F.coalesce(offset.cast("bigint"), F.lit(0))
    )

    def parse_week_date(week_text: Column) -> Column:
        return utc_midnight(
            iso_week_date(
                *(
                    F.substring(week_text, *span).cast("int")
                    for span in ((1, 4), (7, 2), (10, 1))
                )
            )
        )

    return F.when(
        matches(rf"{_YEAR_PATTERN}-W\d\d-\d"), let(trimmed, parse_week_date)
    ).otherwise(adjusted_timestamp)


def with_fuzzy_date(
    df: DataFrame,
    text_col: str,
    default: Column,
    name: str,
    *,
    day_first: bool = False,
    year_first: bool = False,
) -> DataFrame:
    """Add column ``name`` with the timestamp parsed from free text, or null if it is missing or invalid.

    Unknown words are skipped. A missing year, month or day comes from the date ``default`` (with the day clamped to
    the end of the month), a missing time is midnight, and a weekday without a day means its next occurrence. Each
    pass removes its matches from the text, so no number is parsed twice.

    Two-digit years map to 1969-2068. The year is taken to be the last field, unless the first number is above 31, or
    ``year_first`` is set and the last could be a day.
    """
    # Fast path: most strings match a strict format. They enter the fuzzy passes as null, which skips the regex work.
    parsed_df = df.withColumn(
        "_strict", parse_mixed_date(text_col, day_first=day_first)
    )
    passes = (
        (
            F.when(
                F.isnull("_strict"),
                F.regexp_replace(F.lower(text_col), _COMPACT_TIME_SPLIT_PATTERN, ":"),
            ),
            _TIME_PATTERNS,
        ),
        (F.regexp_replace("_rest", _TIME_OF_DAY_PATTERN, " "), _NUMERIC_DATE_PATTERNS),
        (
            F.regexp_replace("_rest", r"\d++(?:[-/.]w?\d++)++", " "),
            _TEXTUAL_DATE_PATTERNS,
        ),
    )
    for remaining_text, patterns in passes:
        parsed_df = _with_regex_groups(
            parsed_df.withColumn("_rest", remaining_text), "_rest", patterns
        )
    fields_by_column = {
        "_time": _parse_time_fields(),
        "_digits": _parse_numeric_date(day_first, year_first),
        "_words": _parse_textual_date(year_first),
    }
    for struct_col, fields in fields_by_column.items():
        parsed_df = parsed_df.withColumn(
            struct_col,
            F.struct(*(value.alias(field) for field, value in fields.items())),
        )

    year, month, day = (
        F.coalesce(f"_digits.{part}", f"_words.{part}")
        for part in ("year", "month", "day")
    )
    weekday = F.col("_words.weekday")
    time_fields = F.col("_time")
    month_start = _try_make_date(
        F.coalesce(year, F.year(default)), F.coalesce(month, F.month(default)), F.lit(1)
    )

    def resolve_date(start: Column) -> Column:
        fallback_date = F.date_add(
            start, F.least(F.day(default), F.day(F.last_day(start))) - 1
        )
        fallback_date = F.when(default.isNotNull(), fallback_date)
        explicit_date = _try_make_date(F.year(start), F.month(start), day)
        return F.when(day.isNotNull(), explicit_date).otherwise(
            F.coalesce(weekday_on_or_after(fallback_date, weekday), fallback_date)
        )

    has_any_field = F.coalesce(
        year, month, day, weekday, time_fields["hour"]
    ).isNotNull()
    fuzzy_timestamp = _try_make_timestamp(
        let(month_start, resolve_date),
        time_fields["hour"],
        time_fields["minute"],
        time_fields["second"],
        time_fields["offset"],
    )
    return parsed_df.select(
        *df.columns,
        F.coalesce("_strict", F.when(has_any_field, fuzzy_timestamp)).alias(name),
    )


def _parse_time_fields() -> dict[str, Column]:
    """Parse ``14:30``, ``2:30:15 pm`` or ``2pm`` with an optional UTC offset, or the word ``noon``."""
    time_match = _RegexMatch("clock")
    hour, am_pm = time_match.number(1), time_match[4]
    converted_hour = F.when(
        hour <= 12, hour % 12 + F.when(am_pm == "p", 12).when(am_pm == "a", 0)
    )
    return {
        "hour": F.coalesce(converted_hour, hour, F.when(_RegexMatch("noon").found, 12)),
        "minute": time_match.number(2),
        "second": time_match.number(3),
        "offset": time_match.offset_minutes(5),
    }


def _parse_numeric_date(day_first: bool, year_first: bool) -> dict[str, Column]:
    """Parse ``2024-03-01``, ``20240301``, ``2024-w09-5``, ``3/1/2024``, ``3.1.24``, ``24/03/01`` or ``3/1``."""
    week_match = _RegexMatch("week")
    long_match = _RegexMatch("long_year_first")
    short_match = _RegexMatch("short_first")
    week_date = iso_week_date(*week_match.numbers(1, 2, 3))
    first, second, third = short_match.numbers(1, 3, 4)
    has_leading_year = _is_year_first(short_match[1], short_match[4], year_first) & (
        second <= 12
    )
    trailing_year = F.when(F.length(short_match[4]) == 4, third).otherwise(
        _expand_two_digit_year(third)
    )
    month, day = _resolve_month_and_day(first, second, day_first)
    return {
        "year": F.coalesce(
            F.year(week_date),
            long_match.number(1),
            F.when(has_leading_year, _expand_two_digit_year(first)),
            trailing_year,
        ),
        "month": F.coalesce(
            F.month(week_date),
            *long_match.numbers(3, 5),
            F.when(has_leading_year, second),
            month,
        ),
        # Day 0 makes an invalid week date parse as null instead of falling back to the default.
        "day": F.coalesce(
            F.day(week_date),
            F.when(week_match.found, 0),
            *long_match.numbers(4, 6),
            F.when(has_leading_year, third),
            day,
        ),
    }


def _parse_textual_date(year_first: bool) -> dict[str, Column]:
    """Parse month and weekday names, the year, and the day (before the month, else after it, else as in ``3rd``)."""
    before_month = _RegexMatch("day_before_month")
    after_month = _RegexMatch("day_after_month")
    long_year = _RegexMatch("year").number(1)
    has_leading_year = (
        _is_year_first(before_month[1], before_month[3], year_first)
        & long_year.isNull()
    )
    short_year = F.coalesce(
        F.when(has_leading_year, before_month.number(1)),
        before_month.number(3),
        after_month.number(3),
    )
    day_candidates = (
        F.when(has_leading_year, before_month.number(3)),
        before_month.number(1),
        after_month.number(2),
        _RegexMatch("ordinal").number(1),
    )
    return {
        "year": F.coalesce(long_year, _expand_two_digit_year(short_year)),
        "month": _RegexMatch("month").name_number(1, MONTH_NAMES),
        "day": F.coalesce(*day_candidates),
        "weekday": _RegexMatch("weekday").name_number(1, WEEKDAY_NAMES) - 1,
    }


def _is_year_first(first: Column, last: Column, year_first: bool) -> Column:
    """Return whether the year is the first field of a date rather than the last."""
    is_possible = (F.length(first) == 2) & (F.length(last) == 2) & (last <= "31")
    return is_possible if year_first else is_possible & (first > "31")


def _expand_two_digit_year(short_year: Column) -> Column:
    return 1969 + F.pmod(short_year - 69, F.lit(100))
