"""Business-day arithmetic under a rule-based holiday calendar.

The calendar is a table with one row per date and a cumulative count of business days. Any count or offset takes two
lookups and a subtraction, regardless of the distance between the dates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwire.functions.calendars import MONDAY, SATURDAY, SUNDAY, THURSDAY
from haulwire.functions.clock import (
    HOUR,
    floor_div,
    to_micros,
    micros_of_day,
    add_micros,
    utc_date,
    utc_midnight,
)
from haulwire.functions.columns import ColumnOrName
from haulwire.functions.numbers import clip
from haulwire.operators.lookups import join_lookup
from haulwire.operators.sizing import broadcast_if_tiny

# Observance rules map the weekday a holiday falls on to the offset, in days, of its observed date.
NEAREST_WORKDAY = {SATURDAY: -1, SUNDAY: 1}
NEXT_MONDAY = {SATURDAY: 2, SUNDAY: 1}
PREVIOUS_FRIDAY = {SATURDAY: -1, SUNDAY: -2}
SUNDAY_TO_MONDAY = {SUNDAY: 1}


def on_or_after(weekday: int) -> dict[int, int]:
    """Return an observance rule that rolls a date forward to ``weekday``.

    Applied to the 15th, it gives the third occurrence of that weekday in the month.
    """
    return {start: (weekday - start) % 7 for start in range(7)}


@dataclass(frozen=True)
class Holiday:
    """An annual holiday, adjusted by its ``observance`` rule and effective from ``first_year`` to ``last_year``."""

    name: str
    month: int
    day: int
    observance: Mapping[int, int] = field(default_factory=dict)
    first_year: int = date.min.year
    last_year: int = date.max.year

    def dates(self, first_year: int, last_year: int) -> list[date]:
        """Return the observed dates for the given years. An observed date may fall in an adjacent year."""
        years = range(
            max(first_year, self.first_year), min(last_year, self.last_year) + 1
        )
        nominal_dates = (date(year, self.month, self.day) for year in years)
        return [
            day + timedelta(self.observance.get(day.weekday(), 0))
            for day in nominal_dates
        ]


US_FEDERAL_HOLIDAYS = (
    Holiday("New Year's Day", 1, 1, NEAREST_WORKDAY),
    Holiday("Martin Luther King Jr. Day", 1, 15, on_or_after(MONDAY), first_year=1986),
    Holiday("Presidents' Day", 2, 15, on_or_after(MONDAY)),
    Holiday("Memorial Day", 5, 25, on_or_after(MONDAY)),
    Holiday("Independence Day", 7, 4, NEAREST_WORKDAY),
    Holiday("Labor Day", 9, 1, on_or_after(MONDAY)),
    Holiday("Columbus Day", 10, 8, on_or_after(MONDAY)),
    Holiday("Veterans Day", 11, 11, NEAREST_WORKDAY),
    Holiday("Thanksgiving", 11, 22, on_or_after(THURSDAY)),
    Holiday("Christmas Day", 12, 25, NEAREST_WORKDAY),
)
MAX_BROADCAST_DAYS = 100_000


@dataclass(frozen=True)
class BusinessCalendar:
    """A calendar in which every day except the ``weekend`` and ``holidays`` is a business day."""

    holidays: Sequence[Holiday] = US_FEDERAL_HOLIDAYS
    weekend: Sequence[int] = (SATURDAY, SUNDAY)

    def table(
        self, spark: SparkSession, start_date: date, end_date: date, reach: int = 0
    ) -> DataFrame:
        """Build a calendar table for the date range, padded by ``reach`` business days on each side.

        Each ``day`` has an ``is_business_day`` flag and ``elapsed``, the number of preceding business days. The size
        depends only on the date range, not on the data joined to it. The table gets a broadcast hint unless an
        outlier date makes it longer than ``MAX_BROADCAST_DAYS``.
        """
        margin = 2 + reach // 50
        holidays = [
            d
            for rule in self.holidays
            for d in rule.dates(start_date.year - margin, end_date.year + margin)
        ]
        calendar = np.busdaycalendar(
            [weekday not in self.weekend for weekday in range(7)], holidays
        )
        padded_start = np.busday_offset(
            start_date, -reach, roll="backward", busdaycal=calendar
        )
        days = np.arange(
            padded_start,
            np.busday_offset(end_date, reach, roll="forward", busdaycal=calendar) + 1,
        )
        is_busday = np.is_busday(days, busdaycal=calendar)
        elapsed = (np.cumsum(is_busday) - is_busday).astype(np.int32)
        calendar_df = spark.createDataFrame(
            pa.table({"day": days, "is_business_day": is_busday, "elapsed": elapsed})
        )
        return (
            F.broadcast(calendar_df) if len(days) <= MAX_BROADCAST_DAYS else calendar_df
        )

    def covering(
        self, df: DataFrame, date_cols: Sequence[ColumnOrName], reach: int = 0
    ) -> DataFrame:
        """Build the calendar :meth:`table` that covers all dates in ``date_cols``."""
        start, end = df.agg(
            F.min(F.array_min(F.array(*date_cols))),
            F.max(F.array_max(F.array(*date_cols))),
        ).first()
        fallback_date = date(2000, 1, 1)
        return self.table(
            df.sparkSession, start or fallback_date, end or fallback_date, reach
        )

    def measure(
        self, df: DataFrame, start_col: str, end_col: str, due_after: int
    ) -> DataFrame:
        """Add business-day metrics for the date columns ``start_col`` and ``end_col``.

        ``is_business_day`` applies to the start date. ``business_days`` counts from the earlier date (inclusive) to
        the later (exclusive), and is negative if the end precedes the start. ``due_day`` is ``due_after`` business
        days from the first business day on or after the start.
        """
        calendar_df = self.covering(df, [start_col, end_col], abs(due_after))
        due_df = calendar_df.where("is_business_day").selectExpr(
            f"elapsed - ({due_after}) AS elapsed", "day AS due_day"
        )
        start_df = calendar_df.join(due_df, "elapsed").withColumnsRenamed(
            {"day": start_col, "elapsed": "_at_start"}
        )
        end_df = calendar_df.select(
            F.col("day").alias(end_col), F.col("elapsed").alias("_at_end")
        )
        joined_df = join_lookup(
            join_lookup(df, broadcast_if_tiny(start_df), [start_col]), end_df, [end_col]
        )
        business_days = (F.col("_at_end") - F.col("_at_start")).alias("business_days")
        return joined_df.select(
            *df.columns, "is_business_day", business_days, "due_day"
        )

    def open_hours(
        self,
        df: DataFrame,
        start_col: str,
        end_col: str,
        opens: timedelta,
        closes: timedelta,
    ) -> DataFrame:
        """Add ``business_hours`` between two timestamps, counting ``opens`` to ``closes`` on UTC business days."""
        calendar_df = self.covering(df, [utc_date(start_col), utc_date(end_col)])
        start_df = _with_elapsed_business_time(
            df, calendar_df, start_col, opens, closes, "_at_start"
        )
        elapsed_df = _with_elapsed_business_time(
            start_df, calendar_df, end_col, opens, closes, "_at_end"
        )
        return elapsed_df.select(
            *df.columns,
            ((F.col("_at_end") - F.col("_at_start")) / HOUR).alias("business_hours"),
        )

    def deadline(
        self,
        df: DataFrame,
        start_col: str,
        duration: timedelta,
        opens: timedelta,
        closes: timedelta,
    ) -> DataFrame:
        """Add ``due_at``, the start timestamp plus ``duration`` of business time.

        A deadline that falls exactly at closing time rolls forward to the next opening time.
        """
        workday_micros = to_micros(closes - opens)
        calendar_df = self.covering(
            df,
            [utc_date(start_col)],
            reach=abs(to_micros(duration)) // workday_micros + 2,
        )
        due_micros = F.col("_worked") + to_micros(duration)
        start_df = _with_elapsed_business_time(
            df, calendar_df, start_col, opens, closes, "_worked"
        )
        due_df = calendar_df.where("is_business_day").selectExpr(
            "elapsed AS _shifts", "day AS _due_day"
        )
        joined_df = join_lookup(
            start_df.withColumn("_shifts", floor_div(due_micros, workday_micros)),
            due_df,
            ["_shifts"],
        )
        due_at = add_micros(
            utc_midnight("_due_day"),
            to_micros(opens) + F.pmod(due_micros, F.lit(workday_micros)),
        )
        return joined_df.select(*df.columns, due_at.alias("due_at"))


def _with_elapsed_business_time(
    df: DataFrame,
    calendar_df: DataFrame,
    time_col: str,
    opens: timedelta,
    closes: timedelta,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the business time in microseconds from the start of the calendar to ``time_col``."""
    workday_micros = to_micros(closes - opens)
    intraday = clip(micros_of_day(time_col) - to_micros(opens), 0, workday_micros)
    elapsed = F.col("elapsed").cast("bigint") * workday_micros + F.when(
        F.col("is_business_day"), intraday
    ).otherwise(0)
    joined_df = join_lookup(
        df.withColumn("day", utc_date(time_col)), calendar_df, ["day"]
    )
    return joined_df.select(*df.columns, elapsed.alias(output_col))
