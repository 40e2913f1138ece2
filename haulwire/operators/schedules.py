"""Expand a fixed set of RFC 5545 recurrence rules over each row's time range, in UTC at one-second resolution.

The rules are known at planning time, so each compiles to a column expression for its occurrence times on a given day.
For per-row rules and BYSETPOS, see :mod:`~haulwire.operators.recurrence`.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime, timezone
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.functions.calendars import period_end, weekday_on_or_before
from haulwire.functions.clock import floor_div, utc_date
from haulwire.functions.columns import all_of, any_of
from haulwire.operators.measures import count_rows
from haulwire.operators.recurrence import WEEKDAY_CODES
from haulwire.operators.series import Series
from haulwire.operators.sizing import materialize_if_large

_DAY_SECONDS = 86_400
# Time-of-day rule part -> (corresponding FREQ, unit length in seconds, number of possible values).
_CLOCK_PARTS = {
    "BYHOUR": ("HOURLY", 3600, 24),
    "BYMINUTE": ("MINUTELY", 60, 60),
    "BYSECOND": ("SECONDLY", 1, 60),
}
_WEEKDAY = "|".join(WEEKDAY_CODES)
_ORDINAL_PATTERN = "[+-]?(?:0?[1-9]|[1-4][0-9]|5[0-3])"
# Regex for a single value of each rule part. The BY* parts accept comma-separated lists.
_RULE_PART_PATTERNS = {
    "FREQ": "SECONDLY|MINUTELY|HOURLY|DAILY|WEEKLY|MONTHLY|YEARLY",
    "INTERVAL": "[1-9][0-9]*",
    "COUNT": "[1-9][0-9]*",
    "UNTIL": "[0-9]{8}(?:T[0-9]{6}Z?)?",
    "WKST": _WEEKDAY,
    "BYMONTH": "0?[1-9]|1[0-2]",
    "BYWEEKNO": _ORDINAL_PATTERN,
    "BYYEARDAY": "[+-]?(?:[1-9][0-9]?|[12][0-9][0-9]|3[0-5][0-9]|36[0-6])",
    "BYMONTHDAY": "[+-]?(?:0?[1-9]|[12][0-9]|3[01])",
    "BYDAY": f"(?:{_ORDINAL_PATTERN})?(?:{_WEEKDAY})",
    "BYHOUR": "[01]?[0-9]|2[0-3]",
    "BYMINUTE": "[0-5]?[0-9]",
    "BYSECOND": "[0-5]?[0-9]",
}


def expand_schedule(
    df: DataFrame,
    id_cols: Sequence[str],
    rules: Sequence[str],
    exclusions: Sequence[str] = (),
    *,
    start: Column,
    first: Column,
    last: Column,
) -> DataFrame:
    """Return ``id_cols`` and each timestamp ``at`` from ``first`` to ``last`` that matches a rule and no exclusion.

    All rules are anchored at ``start``, which counts as an occurrence only for the rules it matches. ``rule_nos`` lists
    the one-based indexes of the matching rules, and ``occurrence_no`` numbers each input row's occurrences from 1.
    """
    rules_by_no = {
        **dict(enumerate(map(_Rule, rules), 1)),
        **{-n: _Rule(text) for n, text in enumerate(exclusions, 1)},
    }
    ranges_df = df.select(
        *id_cols, start.alias("start"), first.alias("first"), last.alias("last")
    ).where("start <= last")
    days_df = ranges_df.withColumn(
        "day",
        F.explode(
            F.sequence(F.unix_date(utc_date("start")), F.unix_date(utc_date("last")))
        ),
    )
    stack_args = (
        arg
        for rule_no, rule in rules_by_no.items()
        for arg in (F.lit(rule_no), rule.seconds_of_day())
    )
    candidates_df = (
        days_df.select(
            "*",
            F.stack(F.lit(len(rules_by_no)), *stack_args).alias("rule_no", "seconds"),
        )
        .withColumn("second", F.explode("seconds"))
        .withColumn(
            "at",
            F.timestamp_seconds(
                F.col("day").cast("bigint") * _DAY_SECONDS + F.col("second")
            ),
        )
        .where(
            F.col("at").between(
                F.timestamp_seconds(F.unix_seconds("start")), F.col("last")
            )
        )
        .select(*id_cols, "first", "rule_no", "at")
    )
    if any("COUNT" in rule.parts for rule in rules_by_no.values()):
        candidates_df = Series(
            materialize_if_large(candidates_df), [*id_cols, "rule_no"], ["at"]
        ).with_columns(so_far=count_rows())
    is_active = any_of(
        (F.col("rule_no") == rule_no) & rule.has_not_ended()
        for rule_no, rule in rules_by_no.items()
    )
    by_timestamp = (
        candidates_df.where(is_active).where("at >= first").groupBy(*id_cols, "at")
    )
    occurrences_df = by_timestamp.agg(
        F.sort_array(F.collect_set("rule_no")).alias("rule_nos")
    ).where("rule_nos[0] > 0")
    return Series(materialize_if_large(occurrences_df), id_cols, ["at"]).with_columns(
        occurrence_no=count_rows()
    )


class _Rule:
    """A parsed recurrence rule that builds expressions over the ``start`` and ``day`` (days since epoch) columns."""

    def __init__(self, text: str) -> None:
        self.parts: dict[str, str] = {}
        for name, _, value in (
            part.partition("=")
            for part in text.upper().removeprefix("RRULE:").split(";")
        ):
            values = value.split(",") if name.startswith("BY") else [value]
            if (
                name in self.parts
                or name not in _RULE_PART_PATTERNS
                or not all(re.fullmatch(_RULE_PART_PATTERNS[name], v) for v in values)
            ):
                raise ValueError(f"cannot use {name}={value} in the rule {text!r}")
            self.parts[name] = value
        if "FREQ" not in self.parts:
            raise ValueError(f"the rule {text!r} has no FREQ")
        self.frequency, self.interval = self.parts["FREQ"], int(
            self.parts.get("INTERVAL", 1)
        )
        self.week_start = WEEKDAY_CODES.index(self.parts.get("WKST", "MO"))

    def seconds_of_day(self) -> Column:
        """Return the rule's occurrence times on ``day`` as seconds since midnight.

        Time parts at least as coarse as the frequency filter the occurrences; finer parts expand them.
        """
        unit = {frequency: size for frequency, size, _ in _CLOCK_PARTS.values()}.get(
            self.frequency, _DAY_SECONDS
        )
        start = F.unix_seconds("start")
        step = unit * self.interval
        ticks = F.array(F.lit(0).cast("bigint"))
        if unit < _DAY_SECONDS:
            first_tick = F.pmod(
                start
                - F.pmod(start, unit)
                - F.col("day").cast("bigint") * _DAY_SECONDS,
                step,
            )
            ticks = F.when(
                first_tick < _DAY_SECONDS,
                F.sequence(first_tick, F.lit(_DAY_SECONDS - 1), F.lit(step)),
            )

        def extract_part(seconds: Column, name: str) -> Column:
            return F.pmod(
                floor_div(seconds, _CLOCK_PARTS[name][1]), _CLOCK_PARTS[name][2]
            )

        filters = [
            name
            for name, (_, size, _) in _CLOCK_PARTS.items()
            if size >= unit and name in self.parts
        ]
        expansions = [
            [
                value * size
                for value in self._numbers(name) or [extract_part(start, name)]
            ]
            for name, (_, size, _) in _CLOCK_PARTS.items()
            if size < unit
        ]
        ticks = F.filter(
            ticks,
            lambda tick: all_of(
                extract_part(tick, n).isin(self._numbers(n)) for n in filters
            ),
        )
        times = F.transform(
            ticks,
            lambda tick: F.array(
                *(sum(offsets, tick) for offsets in product(*expansions))
            ),
        )
        return F.when(
            self._allows(F.date_from_unix_date("day"), utc_date("start")),
            F.flatten(times),
        )

    def has_not_ended(self) -> Column:
        """Check that the running count ``so_far`` and timestamp ``at`` are within the rule's COUNT and UNTIL limits."""
        limits = (
            [F.col("so_far") <= int(self.parts["COUNT"])]
            if "COUNT" in self.parts
            else []
        )
        if "UNTIL" in self.parts:
            until = datetime.strptime(
                f"{self.parts['UNTIL']}T235959"[:15], "%Y%m%dT%H%M%S"
            )
            limits.append(F.col("at") <= F.lit(until.replace(tzinfo=timezone.utc)))
        return all_of(limits)

    def _allows(self, day: Column, start: Column) -> Column:
        # A week belongs to the year that contains its fourth day.
        midweek = F.date_add(weekday_on_or_before(day, self.week_start), 3)
        ordinals = {
            "BYMONTH": [F.month(day)],
            "BYWEEKNO": _ordinals_in_period(midweek, "year", 7),
            "BYYEARDAY": _ordinals_in_period(day, "year", 1),
            "BYMONTHDAY": _ordinals_in_period(day, "month", 1),
        }
        filters = (name for name in ordinals if name in self.parts)
        conditions = [
            any_of(ordinal.isin(self._numbers(name)) for ordinal in ordinals[name])
            for name in filters
        ]
        if "BYDAY" in self.parts:
            conditions.append(
                any_of(
                    self._is_named(day, day_spec)
                    for day_spec in self.parts["BYDAY"].split(",")
                )
            )
        elif not self.parts.keys() & {"BYWEEKNO", "BYYEARDAY", "BYMONTHDAY"}:
            yearly_fields = [F.day] if "BYMONTH" in self.parts else [F.day, F.month]
            anchor_fields = {
                "WEEKLY": [F.weekday],
                "MONTHLY": [F.day],
                "YEARLY": yearly_fields,
            }.get(self.frequency, [])
            conditions += [field(day) == field(start) for field in anchor_fields]
        return all_of(
            [
                *conditions,
                (self._period(day) - self._period(start)) % self.interval == 0,
            ]
        )

    def _period(self, day: Column) -> Column:
        periods = {
            "DAILY": F.unix_date(day),
            "WEEKLY": floor_div(
                F.unix_date(weekday_on_or_before(day, self.week_start)), 7
            ),
            "MONTHLY": 12 * F.year(day) + F.month(day),
            "YEARLY": F.year(day),
        }
        return periods.get(self.frequency, F.lit(0))

    def _is_named(self, day: Column, day_spec: str) -> Column:
        matches_weekday = F.weekday(day) == WEEKDAY_CODES.index(day_spec[-2:])
        period = (
            "year"
            if self.frequency == "YEARLY" and "BYMONTH" not in self.parts
            else "month"
        )
        return (
            matches_weekday
            & F.lit(int(day_spec[:-2])).isin(_ordinals_in_period(day, period, 7))
            if day_spec[:-2]
            else matches_weekday
        )

    def _numbers(self, name: str) -> list[int]:
        return (
            sorted(set(map(int, self.parts[name].split(","))))
            if name in self.parts
            else []
        )


def _ordinals_in_period(day: Column, period: str, unit_days: int) -> list[Column]:
    """Return the ordinals of ``day`` within its month or year, in units of ``unit_days`` days.

    The first is positive and counts from the start of the period; the second is negative and counts from the end.
    """
    days_before = F.date_diff(day, F.trunc(day, period))
    days_after = F.date_diff(period_end(day, period), day)
    return [
        floor_div(days_before, unit_days) + 1,
        -floor_div(days_after, unit_days) - 1,
    ]
