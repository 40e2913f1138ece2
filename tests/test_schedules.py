from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from haulwire.operators.schedules import expand_schedule
from haulwire.plans import dates
from haulwire.sources.tables import create_literal_df
from tests.support import assert_same_rows, make_table, collect_tuples, parse_utc


def evaluate_check_rules(start: datetime, ts: datetime) -> list[int]:
    """Return the 1-based numbers of the default tracking check rules that match a timestamp."""
    minutes = (ts - start) // timedelta(minutes=1)
    weekday = ts.weekday()
    time_of_day = (ts.hour, ts.minute)
    iso_year, week, _ = ts.isocalendar()
    weeks_apart = ts.toordinal() // 7 - start.toordinal() // 7
    year_days = ts.timetuple().tm_yday, (ts.date() - date(ts.year + 1, 1, 1)).days
    matches = [
        minutes % 420 == 0,
        minutes % 100 == 0 and ts.hour in (8, 9),
        weeks_apart % 2 == 0 and weekday in (6, 0, 4) and time_of_day == (12, 0),
        week in (1, 26, date(iso_year, 12, 28).isocalendar().week - 2)
        and weekday in (0, 3)
        and time_of_day == (6, 0),
        {60, 200, -100} & set(year_days) and time_of_day in ((18, 15), (18, 45)),
    ]
    return (
        []
        if weekday == 5 and ts.minute == 0
        else [rule_no for rule_no, matched in enumerate(matches, 1) if matched]
    )


def test_tracking_checks_match_brute_force_reference(spark, tmp_path, either_size):
    spans = {
        "long": (parse_utc("2024-02-24 09:40:01"), parse_utc("2027-01-20")),
        "before 1970": (parse_utc("1969-12-20 12:00"), parse_utc("1970-01-03 12:00")),
        "instant": (parse_utc("2024-03-01 08:00"), parse_utc("2024-03-01 08:00")),
        "backwards": (parse_utc("2024-03-01 08:30"), parse_utc("2024-03-01 08:00")),
    }
    rows = (
        {"pk_order_no": name, "ordered_at": first, "delivered_at": last}
        for name, (first, last) in spans.items()
    )
    make_table(spark, "shipment_header", *rows).write.parquet(
        str(tmp_path / "shipment_header.parquet")
    )
    expected = []
    for name, (first, last) in spans.items():
        start, step = first.replace(minute=0, second=0), timedelta(minutes=5)
        timestamps = (start + n * step for n in range((last - start) // step + 1))
        checks = [
            (ts, rules)
            for ts in timestamps
            if ts >= first and (rules := evaluate_check_rules(start, ts))
        ]
        expected += [
            (name, ts, check_no, rules)
            for check_no, (ts, rules) in enumerate(checks, 1)
        ]
    assert_same_rows(dates.transit_check_schedule(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (
            "FREQ=SECONDLY;INTERVAL=50000;COUNT=3",
            ["2024-01-31 09:00:07", "2024-01-31 22:53:27", "2024-02-01 12:46:47"],
        ),
        (
            "FREQ=HOURLY;INTERVAL=50;BYMINUTE=30;UNTIL=20240202",
            ["2024-01-31 09:30:07", "2024-02-02 11:30:07"],
        ),
        (
            "FREQ=DAILY;INTERVAL=2;BYHOUR=8,10;BYSECOND=0;COUNT=2",
            ["2024-01-31 10:00", "2024-02-02 08:00"],
        ),
        ("FREQ=MONTHLY;COUNT=2", ["2024-01-31 09:00:07", "2024-03-31 09:00:07"]),
        (
            "FREQ=YEARLY;BYMONTH=5;BYDAY=-1MO,2TU",
            ["2024-05-14 09:00:07", "2024-05-27 09:00:07"],
        ),
    ],
)
def test_expand_schedule_with_custom_rules(spark, rule, expected):
    df = create_literal_df(
        spark,
        [(1, parse_utc("2024-01-31 09:00:07"), parse_utc("2025-01-01"))],
        "id int, a timestamp, b timestamp",
    )
    actual = expand_schedule(
        df, ["id"], [rule], start=F.col("a"), first=F.col("a"), last=F.col("b")
    )
    assert sorted(collect_tuples(actual.select("at"))) == [
        (parse_utc(text),) for text in expected
    ]


@pytest.mark.parametrize(
    "rule", ["INTERVAL=2", "FREQ=DAILY;BYHOUR=24", "FREQ=DAILY;FREQ=DAILY"]
)
def test_expand_schedule_rejects_invalid_rule(spark, rule):
    with pytest.raises(ValueError, match="rule"):
        expand_schedule(
            spark.range(1), ["id"], [rule], start=F.now(), first=F.now(), last=F.now()
        )


def test_open_ended_rule_covers_entire_pickup_calendar(spark, tmp_path):
    order = {
        "pk_order_no": "1",
        "bill_to_nbr": "A",
        "ordered_at": parse_utc("2020-01-07"),
        "pickup_rule": "FREQ=WEEKLY",
    }
    make_table(spark, "shipment_header", order).write.parquet(
        str(tmp_path / "shipment_header.parquet")
    )
    actual = dates.account_pickup_calendar(
        spark, str(tmp_path), first_day=date(2024, 3, 1), last_day=date(2024, 3, 12)
    )
    assert sorted(collect_tuples(actual.select("pickup_day"))) == [
        (date(2024, 3, 5),),
        (date(2024, 3, 12),),
    ]
