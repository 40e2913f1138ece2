"""Tests for date parsing, time zones, calendars and recurrence rules."""

from __future__ import annotations

import calendar
from collections import Counter
from datetime import date, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from haulwire.functions import calendars, clock
from haulwire.functions.date_text import parse_mixed_date, with_fuzzy_date
from haulwire.functions.zones import localize
from haulwire.operators.business_days import BusinessCalendar
from haulwire.operators.recurrence import WEEKDAY_CODES, expand_recurrences
from haulwire.plans import dates
from haulwire.plans.equivalent_sql import load_equivalent_sql
from haulwire.sources.tables import create_literal_df
from tests.support import assert_same_rows, evaluate, run_sql, collect_tuples, parse_utc


def parse_timestamps(texts) -> list:
    return [text and parse_utc(text) for text in texts]


def test_parse_time_text_requires_exact_format(spark):
    valid = [
        "2024-02-29 23:59:59",
        "2024-03-10 02:30:00.250",
        "1900-01-01 00:00:00.000",
    ]
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "2024-1-1 00:00:00",
        "2024-01-01",
    ]
    invalid += [
        "2024-01-01 00:00:00.5",
        "2024-01-01 00:00:00\n",
        "2024-01-01T00:00:00",
        "",
        None,
    ]
    assert evaluate(
        spark, clock.parse_time_text("x"), valid + invalid
    ) == parse_timestamps(valid) + [None] * len(invalid)


def test_parses_mixed_date_formats(spark):
    cases = {
        " 20240229 ": "2024-02-29",
        "2024-03-01T00:10:00+05:30": "2024-02-29 18:40",
        "2020-W53-7": "2021-01-03",
        "13/2/2024 7:05": "2024-02-13 07:05",
        "2/3/2024": "2024-02-03",
        "1 mAy 2024": "2024-05-01",
        "SEPTEMBER 30, 2024": "2024-09-30",
    }
    invalid = [
        "2024-W53-1",
        "2024-W00-1",
        "2024-W01-8",
        "2024-0301",
        "13/13/2024",
        "2/3/2024 24:00",
        "Sept 3, 2024",
    ]
    invalid += [
        "31 Apr 2024",
        "2024-01-01T00:00:60",
        "0000-01-01",
        "\t2024-01-01",
        None,
    ]
    actual = evaluate(spark, parse_mixed_date("x"), [*cases, *invalid])
    assert actual == parse_timestamps(cases.values()) + [None] * len(invalid)
    day_first = evaluate(
        spark, parse_mixed_date("x", day_first=True), ["2/3/2024", "2/13/2024"]
    )
    assert day_first == parse_timestamps(["2024-03-02", "2024-02-13"])


def test_extracts_dates_from_free_text(spark):
    cases = {
        "ready Apr 10 after lunch": "2024-04-10",
        "pick up on the 3rd of March 2025 at 2:30 pm, dock 7": "2025-03-03 14:30",
        "sometime in February": "2024-02-29",
        "Friday at noon": "2024-02-02 12:00",
        "by 12am on the 5th": "2024-01-05",
        "10 May 9am": "2024-05-10 09:00",
        "confirmed 2024-06-01T08:00:00-06:00 by phone": "2024-06-01 14:00",
        "ETA 25.12.24": "2024-12-25",
        "around 7/4 maybe": "2024-07-04",
        "1-DEC-2023": "2023-12-01",
        "February 30": None,
        "at 25:00": None,
        "market decides, 3 pallets": None,
        "": None,
        None: None,
    }
    df = create_literal_df(spark, [(note,) for note in cases], "note string")
    actual_df = with_fuzzy_date(df, "note", F.lit(date(2024, 1, 31)), "at")
    assert_same_rows(actual_df, list(zip(cases, parse_timestamps(cases.values()))))


def test_fuzzy_parser_results_are_superset_of_strict_parser_results(spark, data_root):
    strict_dates = dict(
        collect_tuples(
            dates.mixed_date_parse(spark, str(data_root / "sf0.01")).dropna()
        )
    )
    fuzzy_dates = dict(
        collect_tuples(
            dates.fuzzy_date_parse(spark, str(data_root / "sf0.01")).select(
                "pk_order_no", "ready_at"
            )
        )
    )
    assert (
        strict_dates.items()
        < {
            order: ready_at for order, ready_at in fuzzy_dates.items() if ready_at
        }.items()
    )


@pytest.mark.parametrize(
    ("zone", "wall", "expected"),
    [
        (
            "America/Chicago",
            "2024-03-10 02:00:00",
            ("nonexistent", "2024-03-10 08:00", "2024-03-10 08:00"),
        ),
        (
            "America/Chicago",
            "2024-03-10 02:59:59.999",
            ("nonexistent", "2024-03-10 08:00", "2024-03-10 08:00"),
        ),
        (
            "America/Chicago",
            "2024-11-03 01:00:00",
            ("ambiguous", "2024-11-03 06:00", "2024-11-03 07:00"),
        ),
        (
            "America/Chicago",
            "2024-11-03 02:00:00",
            ("normal", "2024-11-03 08:00", "2024-11-03 08:00"),
        ),
        (
            "Australia/Lord_Howe",
            "2024-10-06 02:10:00",
            ("nonexistent", "2024-10-05 15:30", "2024-10-05 15:30"),
        ),
        (
            "Pacific/Apia",
            "2011-12-30 12:00:00",
            ("nonexistent", "2011-12-30 10:00", "2011-12-30 10:00"),
        ),
    ],
)
def test_localize_handles_utc_offset_transitions(spark, zone, wall, expected):
    (actual,) = evaluate(spark, localize("x", zone), [parse_utc(wall)], "timestamp")
    assert list(actual.values()) == [expected[0], *parse_timestamps(expected[1:])]


def test_round_time_rounds_half_to_even(spark):
    timestamps = parse_timestamps(
        ["1969-12-31 22:30", "1969-12-31 23:30", "2024-01-01 00:30:00.000001"]
    )
    actual = evaluate(
        spark, calendars.round_time("x", timedelta(hours=1)), timestamps, "timestamp"
    )
    assert actual == parse_timestamps(
        ["1969-12-31 22:00", "1970-01-01 00:00", "2024-01-01 01:00"]
    )


def test_easter_matches_known_dates(spark):
    western = [
        date(1818, 3, 22),
        date(1943, 4, 25),
        date(1954, 4, 18),
        date(1981, 4, 19),
        date(2024, 3, 31),
    ]
    assert evaluate(spark, calendars.easter(F.year("x")), western, "date") == western
    orthodox = [date(2010, 4, 4), date(2021, 5, 2), date(2024, 5, 5)]
    assert (
        evaluate(spark, calendars.orthodox_easter(F.year("x")), orthodox, "date")
        == orthodox
    )


@pytest.mark.parametrize("count", [-6, -1, 1, 5])
def test_workday_offsets(spark, count):
    starts = [parse_utc("2024-01-01 08:00") + timedelta(days) for days in range(7)]
    date_ranges = (
        [start + timedelta(offset if count > 0 else -offset) for offset in range(1, 15)]
        for start in starts
    )
    expected = [
        [day for day in date_range if day.weekday() < 5][abs(count) - 1]
        for date_range in date_ranges
    ]
    assert (
        evaluate(spark, calendars.add_workdays("x", count), starts, "timestamp")
        == expected
    )


def test_holiday_is_observed_across_year_boundary(spark):
    df = create_literal_df(
        spark,
        [(date(2021, 12, 31), date(2021, 12, 23)), (date(1985, 1, 21), None)],
        "a date, b date",
    )
    actual_df = BusinessCalendar().measure(df, "a", "b", due_after=1).drop("a", "b")
    assert_same_rows(
        actual_df, [(False, -5, date(2022, 1, 4)), (True, None, date(1985, 1, 22))]
    )


def occurrences(rule: str, start: date, horizon_days: int) -> list[date]:
    """Expand a valid recurrence rule by brute force, checking every day in the years around its start."""
    parts = {
        name: value.split(",")
        for name, value in (part.split("=") for part in rule.split(";"))
    }
    numeric_parts = {
        name: [int(item) for item in parts[name]]
        for name in parts.keys() - {"FREQ", "BYDAY"}
    }
    freq = parts["FREQ"][0]
    if not parts.keys() & {"BYDAY", "BYMONTHDAY"}:
        if freq == "WEEKLY":
            parts["BYDAY"] = [WEEKDAY_CODES[start.weekday()]]
        elif freq != "DAILY":
            numeric_parts["BYMONTHDAY"] = [start.day]
        if freq == "YEARLY":
            numeric_parts.setdefault("BYMONTH", [start.month])

    def get_period_index(day):
        by_freq = {
            "DAILY": day.toordinal(),
            "WEEKLY": (day.toordinal() - 1) // 7,
            "MONTHLY": day.year * 12 + day.month,
        }
        return by_freq.get(freq, day.year)

    def select_nth(items, n):
        return items[n - (n > 0) :][:1] if abs(n) <= len(items) else []

    def matches_byday(day, token):
        if token[-2:] != WEEKDAY_CODES[day.weekday()]:
            return False
        whole_year = freq == "YEARLY" and "BYMONTH" not in numeric_parts
        same_weekdays = (day + timedelta(weeks=weeks) for weeks in range(-53, 54))
        candidates = [
            other
            for other in same_weekdays
            if other.year == day.year and (whole_year or other.month == day.month)
        ]
        return len(token) == 2 or day in select_nth(candidates, int(token[:-2]))

    def matches_rule(day):
        month_day_indices = {
            day.day,
            day.day - calendar.monthrange(day.year, day.month)[1] - 1,
        }
        return (
            day.month in numeric_parts.get("BYMONTH", [day.month])
            and month_day_indices
            & set(numeric_parts.get("BYMONTHDAY", month_day_indices))
            and (
                "BYDAY" not in parts
                or any(matches_byday(day, token) for token in parts["BYDAY"])
            )
        )

    matches = []
    for period_index, group in groupby(
        (start + timedelta(offset) for offset in range(-366, horizon_days + 367)),
        key=get_period_index,
    ):
        if (period_index - get_period_index(start)) % numeric_parts.get(
            "INTERVAL", [1]
        )[0] == 0:
            period_matches = list(filter(matches_rule, group))
            if "BYSETPOS" in parts:
                period_matches = sorted(
                    {
                        day
                        for n in numeric_parts["BYSETPOS"]
                        for day in select_nth(period_matches, n)
                    }
                )
            matches += period_matches
    dates_in_range = [
        d
        for d in matches
        if 0 <= (d - start).days <= horizon_days
        and f"{d:%Y%m%d}" <= parts.get("UNTIL", ["9"])[0]
    ]
    return dates_in_range[: numeric_parts.get("COUNT", [None])[0]]


VALID_RULES = [
    "FREQ=DAILY;INTERVAL=10;BYMONTH=2,3",
    "FREQ=DAILY;BYMONTHDAY=-1,13;BYDAY=FR",
    "BYDAY=SU,MO;FREQ=WEEKLY;INTERVAL=3;COUNT=7",
    "FREQ=WEEKLY;BYDAY=MO,WE,SA;BYSETPOS=2",
    "FREQ=MONTHLY;UNTIL=20241031",
    "FREQ=MONTHLY;INTERVAL=5;BYDAY=-1FR,+2TU,5MO,SA",
    "FREQ=MONTHLY;BYDAY=MO,TU,WE,TH,FR;BYSETPOS=-1,1,30",
    "FREQ=YEARLY",
    "FREQ=YEARLY;BYDAY=20MO,-1SU",
    "FREQ=YEARLY;BYMONTH=11;BYDAY=4TH",
    "FREQ=YEARLY;BYMONTHDAY=31;BYSETPOS=-2",
    "FREQ=YEARLY;INTERVAL=99999999999;BYMONTH=1,12",
]
INVALID_RULES = [
    "",
    "freq=daily",
    "COUNT=3",
    "FREQ=HOURLY",
    "FREQ=DAILY;",
    "FREQ=DAILY;FREQ=DAILY",
    "FREQ=DAILY;INTERVAL=0",
    "FREQ=DAILY;COUNT=2;UNTIL=20250101",
    "FREQ=DAILY;UNTIL=20250230",
    "FREQ=DAILY;BYSETPOS=1",
    "FREQ=WEEKLY;BYDAY=1MO",
    "FREQ=WEEKLY;BYMONTHDAY=1",
    "FREQ=MONTHLY;BYMONTHDAY=1,0",
    "FREQ=YEARLY;BYMONTH=1,13",
]


def test_expands_valid_recurrence_rules_and_skips_invalid_rules(spark):
    starts = [date(2024, 1, 31), date(2024, 2, 29), date(2023, 12, 31)]
    df = create_literal_df(
        spark,
        [(rule, start) for rule in VALID_RULES + INVALID_RULES for start in starts],
        "r string, s date",
    )
    expected = [
        (rule, start, day, occurrence_no)
        for rule in VALID_RULES
        for start in starts
        for occurrence_no, day in enumerate(occurrences(rule, start, 800), 1)
    ]
    assert_same_rows(
        expand_recurrences(df, ["r", "s"], "r", F.col("s"), F.date_add("s", 800)),
        expected,
    )


def test_recurring_pickups_and_account_calendars_match_reference(spark, data_root):
    tables_dir = data_root / "sf0.01"
    rules_sql = """SELECT pk_order_no, bill_to_nbr, pickup_rule, ordered_at::DATE FROM {{headers}}
               WHERE pickup_rule LIKE 'FREQ=%' AND pickup_rule NOT LIKE '%INTERVAL=0%' AND ordered_at IS NOT NULL"""
    pickups = [
        (account, order, day, occurrence_no)
        for order, account, rule, start in collect_tuples(
            run_sql(rules_sql, tables_dir)
        )
        for occurrence_no, day in enumerate(occurrences(rule, start, 365), 1)
    ]
    non_holiday_pickups = [
        row[1:] for row in pickups if f"{row[2]:%m-%d}" not in ("12-25", "01-01")
    ]
    assert_same_rows(
        dates.recurrence_expand(spark, str(tables_dir)), non_holiday_pickups
    )

    parsed_dates_sql = load_equivalent_sql()["mixed_date_parse"]
    ready_dates_sql = f"SELECT bill_to_nbr, ready_at::DATE FROM ({parsed_dates_sql}) JOIN shipment_header USING (pk_order_no)"
    business_days_sql = "SELECT DATE '2023-01-01' + range::INT AS d FROM range(1500) WHERE {{is_business_day d}}"
    business_days = {
        day for (day,) in collect_tuples(run_sql(business_days_sql, tables_dir))
    }
    ((last_day,),) = collect_tuples(
        run_sql("SELECT max(ordered_at::DATE) + 365 FROM {{headers}}", tables_dir)
    )
    recurring_counts = Counter(
        (account, day)
        for _, account, rule, start in collect_tuples(run_sql(rules_sql, tables_dir))
        for day in occurrences(rule, start, (last_day - start).days)
    )
    one_off_counts = Counter(collect_tuples(run_sql(ready_dates_sql, tables_dir)))
    expected = [
        (*key, recurring_counts[key], one_off_counts[key])
        for key in recurring_counts | one_off_counts
        if key[0] is not None and key[1] in business_days
    ]
    assert_same_rows(dates.account_pickup_calendar(spark, str(tables_dir)), expected)
