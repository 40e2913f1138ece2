"""Tests for durations, times of day and 52/53-week fiscal years."""

from __future__ import annotations

import calendar
from datetime import date, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from haulwire.functions.calendars import RetailCalendar
from haulwire.functions.clock import DAY, HOUR, MINUTE, SECOND
from haulwire.functions.durations import (
    format_iso_duration,
    parse_time_of_day,
    parse_duration,
)
from tests.support import evaluate


def test_parses_duration_strings(spark):
    cases = {
        "1h 30min": 90 * MINUTE,
        " 2.5 Days": 60 * HOUR,
        "3 days, 04:05:06.5": 3 * DAY + 4 * HOUR + 5 * MINUTE + 6 * SECOND + 500_000,
        "-100:00:00": -100 * HOUR,
        "1m5ms7us": MINUTE + 5007,
        "P1W": 7 * DAY,
        "PT15M": 15 * MINUTE,
    }
    invalid = [
        "",
        "P",
        "P1M",
        "5",
        "1 month",
        "30min 1h",
        "1:60:00",
        "999999999999 weeks",
        "1h soon",
        None,
    ]
    assert evaluate(spark, parse_duration("x"), [*cases, *invalid]) == [
        *cases.values(),
        *[None] * len(invalid),
    ]


def test_iso_durations_round_trip(spark):
    durations = [0, 1, -HOUR, 10 * SECOND, 3 * DAY + 4 * HOUR + 6_500_000, 2**62, None]
    assert evaluate(spark, format_iso_duration("x"), durations[2:5], "bigint") == [
        "-P0DT1H0M0S",
        "P0DT0H0M10S",
        "P3DT4H0M6.5S",
    ]
    assert (
        evaluate(spark, parse_duration(format_iso_duration("x")), durations, "bigint")
        == durations
    )


def test_parses_time_of_day(spark):
    afternoon = 14 * HOUR + 5 * MINUTE
    cases = {
        "14:05": afternoon,
        "1405": afternoon,
        "2:05 PM": afternoon,
        "140509": afternoon + 9 * SECOND,
        "12:00am": 0,
    }
    invalid = ["24:00", "13:00pm", "14:0509", "14:60", "14", "", None]
    assert evaluate(spark, parse_time_of_day("x"), [*cases, *invalid]) == [
        *cases.values(),
        *[None] * len(invalid),
    ]


@pytest.mark.parametrize(
    "rule",
    [RetailCalendar(), RetailCalendar(12, 0), RetailCalendar(8, 6, nearest=False)],
)
def test_retail_calendar_year_bounds(spark, rule):
    def get_year_end(year: int) -> date:
        month_end = date(
            year, rule.last_month, calendar.monthrange(year, rule.last_month)[1]
        )
        candidates = (
            month_end + timedelta(offset)
            for offset in (range(-3, 4) if rule.nearest else range(-6, 1))
        )
        return next(day for day in candidates if day.weekday() == rule.weekday)

    expected = {
        prev_year_end + timedelta(offset): [prev_year_end + timedelta(1), year_end]
        for prev_year_end, year_end in pairwise(map(get_year_end, range(2015, 2027)))
        for offset in range(1, (year_end - prev_year_end).days + 1)
    }
    assert evaluate(spark, F.array(*rule.year_bounds("x")), expected, "date") == list(
        expected.values()
    )
