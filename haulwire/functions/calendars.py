"""Calendar arithmetic on dates. Weekdays are numbered from Monday (0) to Sunday (6)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulwire.functions.clock import (
    DAY,
    floor_div,
    to_micros,
    add_micros,
    utc_date,
    utc_midnight,
)
from haulwire.functions.columns import ColumnOrName, as_column
from haulwire.functions.numbers import clip

MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY, SUNDAY = range(7)

_UNIX_EPOCH_JULIAN_DAY = 2440587.5
_PERIOD_MONTHS = {"month": 1, "quarter": 3, "year": 12}


def is_leap_year(date: ColumnOrName) -> Column:
    """Return whether the date falls in a leap year."""
    return F.dayofyear(F.make_date(F.year(date), F.lit(12), F.lit(31))) == 366


def iso_year(date: ColumnOrName) -> Column:
    """Return the ISO week-numbering year of the date."""
    return F.extract(F.lit("YEAROFWEEK"), date)


def iso_week_date(year: Column, week: Column, weekday: Column) -> Column:
    """Return the date for an ISO year, week and weekday (1 to 7), or null if the combination is invalid."""
    date = F.date_add(
        weekday_on_or_before(F.make_date(year, F.lit(1), F.lit(4)), MONDAY),
        (week - 1) * 7 + weekday - 1,
    )
    return F.when(weekday.between(1, 7) & (iso_year(date) == year), date)


def fiscal_quarter(date: ColumnOrName, last_month: int) -> Column:
    """Return a fiscal quarter label such as ``2025Q1``.

    Fiscal years end with ``last_month`` and are named after the calendar year they end in.
    """
    shifted = F.add_months(date, 12 - last_month)
    return F.concat(
        F.year(shifted).cast("string"), F.lit("Q"), F.quarter(shifted).cast("string")
    )


def period_bounds(date: ColumnOrName, period: str) -> tuple[Column, Column]:
    """Return the first and last microsecond, in UTC, of the date's month, quarter or year."""
    start = F.trunc(date, period)
    return utc_midnight(start), add_micros(
        utc_midnight(F.add_months(start, _PERIOD_MONTHS[period])), -1
    )


def julian_day(timestamp: ColumnOrName) -> Column:
    """Return the fractional Julian day. Julian days begin at noon UTC."""
    return F.unix_micros(timestamp) / DAY + _UNIX_EPOCH_JULIAN_DAY


def floor_time(timestamp: ColumnOrName, step: timedelta) -> Column:
    """Round the timestamp down to a multiple of ``step`` since the Unix epoch."""
    return add_micros(
        timestamp, -F.pmod(F.unix_micros(timestamp), F.lit(to_micros(step)))
    )


def ceil_time(timestamp: ColumnOrName, step: timedelta) -> Column:
    """Round the timestamp up to a multiple of ``step`` since the Unix epoch."""
    return add_micros(
        timestamp, F.pmod(-F.unix_micros(timestamp), F.lit(to_micros(step)))
    )


def round_time(timestamp: ColumnOrName, step: timedelta) -> Column:
    """Round the timestamp to the nearest multiple of ``step``, using half-even rounding."""
    step_micros = to_micros(step)
    epoch_micros = F.unix_micros(timestamp)
    twice_remainder = 2 * F.pmod(epoch_micros, F.lit(step_micros))
    is_odd = floor_div(epoch_micros, step_micros) % 2 != 0
    should_round_up = (twice_remainder > step_micros) | (
        (twice_remainder == step_micros) & is_odd
    )
    return F.when(should_round_up, ceil_time(timestamp, step)).otherwise(
        floor_time(timestamp, step)
    )


def weekday_on_or_after(date: ColumnOrName, weekday: int | Column) -> Column:
    """Return the first occurrence of ``weekday`` (Monday is 0) on or after the date."""
    return F.date_add(date, (weekday + 7 - F.weekday(date)) % 7)


def weekday_on_or_before(date: ColumnOrName, weekday: int) -> Column:
    """Return the last occurrence of ``weekday`` (Monday is 0) on or before the date."""
    return F.date_sub(date, (F.weekday(date) + 7 - weekday) % 7)


def nth_weekday_of_month(date: ColumnOrName, weekday: int, n: int) -> Column:
    """Return the ``n``-th ``weekday`` of the date's month. ``n`` is one-based; negative values count from the end."""
    if n > 0:
        return F.date_add(
            weekday_on_or_after(F.trunc(date, "month"), weekday), 7 * (n - 1)
        )
    return F.date_add(weekday_on_or_before(F.last_day(date), weekday), 7 * (n + 1))


def period_end(date: ColumnOrName, period: str) -> Column:
    """Return the last day of the date's month, quarter or year."""
    return F.last_day(F.add_months(F.trunc(date, period), _PERIOD_MONTHS[period] - 1))


def workday_on_or_before(date: ColumnOrName) -> Column:
    """Roll weekend dates back to Friday, leaving other dates unchanged."""
    return F.date_sub(date, F.greatest(F.weekday(date) - FRIDAY, F.lit(0)))


def workday_on_or_after(date: ColumnOrName) -> Column:
    """Roll weekend dates forward to Monday, leaving other dates unchanged."""
    return F.when(
        F.weekday(date) > FRIDAY, weekday_on_or_after(date, MONDAY)
    ).otherwise(as_column(date))


def next_anchor(
    date: ColumnOrName, period: str, anchor_fn: Callable[[Column], Column]
) -> Column:
    """Return the first anchor date strictly after ``date``.

    ``anchor_fn`` maps any date to the anchor date of its month, quarter or year.
    """
    date = as_column(date)
    candidate = anchor_fn(date)
    return F.when(candidate > date, candidate).otherwise(
        anchor_fn(F.add_months(date, _PERIOD_MONTHS[period]))
    )


def previous_anchor(
    date: ColumnOrName, period: str, anchor_fn: Callable[[Column], Column]
) -> Column:
    """Return the last anchor date on or before ``date``."""
    date = as_column(date)
    candidate = anchor_fn(date)
    return F.when(candidate <= date, candidate).otherwise(
        anchor_fn(F.add_months(date, -_PERIOD_MONTHS[period]))
    )


def nearest_anchor(
    date: ColumnOrName, period: str, anchor_fn: Callable[[Column], Column]
) -> Column:
    """Return the anchor date closest to ``date``, choosing the later one on a tie."""
    earlier = previous_anchor(date, period, anchor_fn)
    later = next_anchor(date, period, anchor_fn)
    return F.when(
        F.date_diff(date, earlier) < F.date_diff(later, date), earlier
    ).otherwise(later)


def orthodox_easter(year: Column) -> Column:
    """Return Orthodox Easter Sunday, computed with the Julian calendar, as a Gregorian date."""
    calendar_offset = F.floor(year / 100) - F.floor(year / 400) - 2
    days_after_equinox = (19 * (year % 19) + 15) % 30 + calendar_offset
    return F.next_day(
        F.date_add(
            F.make_date(year, F.lit(3), F.lit(21)), days_after_equinox.cast("int")
        ),
        "Sunday",
    )


def easter(year: Column) -> Column:
    """Return Western Easter, the Sunday after the Paschal full moon, using the Gauss-Lichtenberg algorithm."""
    century = F.floor(year / 100)
    metonic_index = year % 19
    lunar_shift = 15 + F.floor((3 * century + 3) / 4) - F.floor((8 * century + 13) / 25)
    full_moon_offset = (19 * metonic_index + lunar_shift) % 30
    days_after_equinox = full_moon_offset - F.floor(
        (full_moon_offset + F.floor(metonic_index / 11)) / 29
    )
    return F.next_day(
        F.date_add(
            F.make_date(year, F.lit(3), F.lit(21)), days_after_equinox.cast("int")
        ),
        "Sunday",
    )


def whole_months_until(start: ColumnOrName, end: Column) -> Column:
    """Return the largest ``n``, possibly negative, for which ``add_months(start, n) <= end``."""
    months = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    return months - (F.add_months(start, months) > end).cast("int")


def calendar_difference(
    start: ColumnOrName, end: Column
) -> tuple[Column, Column, Column]:
    """Return the years, months and days to add to ``start``, in that order, to reach ``end``. All share one sign."""
    whole_months = whole_months_until(start, end)
    months = whole_months + (
        (whole_months < 0) & (F.add_months(start, whole_months) < end)
    ).cast("int")
    return (
        (months / 12).cast("int"),
        months % 12,
        F.date_diff(end, F.add_months(start, months)),
    )


def add_workdays(timestamp: ColumnOrName, num_days: int) -> Column:
    """Add ``num_days`` business days (Monday to Friday), keeping the UTC time of day. Negative values subtract."""
    weekday = F.weekday(utc_date(timestamp))
    # Treat a weekend date as the previous Friday when adding days, and as the next Monday when subtracting.
    target = F.least(weekday, F.lit(FRIDAY if num_days > 0 else FRIDAY + 1)) + num_days
    return add_micros(
        timestamp, (floor_div(target, 5) * 7 + F.pmod(target, F.lit(5)) - weekday) * DAY
    )


def next_semi_month_end(date: ColumnOrName, mid_month_day: int = 15) -> Column:
    """Return the first ``mid_month_day`` or month end strictly after ``date``."""
    next_date = F.date_add(date, 1)
    mid_month = F.date_add(F.trunc(next_date, "month"), mid_month_day - 1)
    return F.when(next_date <= mid_month, mid_month).otherwise(F.last_day(next_date))


@dataclass(frozen=True)
class RetailCalendar:
    """A 52/53-week fiscal calendar. Years end on the last ``weekday`` of ``last_month`` or the one nearest its end."""

    last_month: int = 1
    weekday: int = SATURDAY
    nearest: bool = True

    def year_bounds(self, date: ColumnOrName) -> tuple[Column, Column]:
        """Return the first and last day of the fiscal year containing the date."""
        # A week belongs to the month of its last day, or of its middle day under the "nearest" rule.
        offset_days = 3 if self.nearest else 0
        reference_date = F.date_sub(
            weekday_on_or_after(date, self.weekday), offset_days
        )
        end_year = F.year(F.add_months(reference_date, 12 - self.last_month))

        def get_year_end(year: Column) -> Column:
            month_end = F.last_day(F.make_date(year, F.lit(self.last_month), F.lit(1)))
            return weekday_on_or_before(
                F.date_add(month_end, offset_days), self.weekday
            )

        return F.date_add(get_year_end(end_year - 1), 1), get_year_end(end_year)


def fiscal_week_and_quarter(
    date: ColumnOrName, year_start: ColumnOrName
) -> tuple[Column, Column]:
    """Return the fiscal week and 13-week quarter, both one-based. Week 53 belongs to the fourth quarter."""
    elapsed_weeks = F.floor(F.date_diff(date, year_start) / 7)
    return (elapsed_weeks + 1).cast("int"), clip(
        F.floor(elapsed_weeks / 13) + 1, upper=4
    ).cast("int")
