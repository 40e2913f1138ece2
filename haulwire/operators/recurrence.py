"""Expand per-row RFC 5545 recurrence rules into dates without a shuffle.

Supports the frequencies DAILY through YEARLY with INTERVAL, COUNT, UNTIL (a date), BYDAY, BYMONTHDAY, BYMONTH and
BYSETPOS. Weeks start on Monday.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.functions.columns import all_of, let, with_columns_once

WEEKDAY_CODES = ["MO", "TU", "WE", "TH", "FR", "SA", "SU"]

_POSITIVE_INT_PATTERN = r"0*+[1-9][0-9]*+"
# Regex for a single value of each rule part. The BYxxx parts accept comma-separated lists.
_RULE_PART_PATTERNS = {
    "FREQ": "DAILY|WEEKLY|MONTHLY|YEARLY",
    "INTERVAL": _POSITIVE_INT_PATTERN,
    "COUNT": _POSITIVE_INT_PATTERN,
    "UNTIL": "[0-9]{8}",
    "BYDAY": f"(?:[+-]?[0-9]{{1,2}})?(?:{'|'.join(WEEKDAY_CODES)})",
    "BYMONTHDAY": "[+-]?[0-9]{1,2}",
    "BYMONTH": "[0-9]{1,2}",
    "BYSETPOS": "[+-]?[0-9]{1,3}",
}
# Cap for COUNT and INTERVAL. Larger values make no difference within the supported date range.
_RULE_NUMBER_CAP = 10_000_000


def expand_recurrences(
    df: DataFrame, ids: Sequence[str], rule: str, start: Column, end: Column
) -> DataFrame:
    """Return ``ids``, ``day`` and a one-based ``occurrence_no`` for each occurrence from date ``start`` to ``end``.

    The recurrence begins at ``start``, which is included only if it matches the rule. Invalid rules produce no rows.
    """
    rules_df = _parse_rules(
        df.select(
            *ids, F.col(rule).alias("rule"), start.alias("start"), end.alias("end")
        )
    )
    end_date = F.least("end", "until")
    days = F.filter(
        F.flatten(F.transform(_periods(end_date), _days_of_period)),
        lambda day: day.between(F.col("start"), end_date),
    )
    occurrences_df = rules_df.where(end_date >= F.col("start")).select(
        *ids, F.posexplode(F.slice(days, 1, F.col("count")))
    )
    return occurrences_df.select(
        *ids, F.col("col").alias("day"), (F.col("pos") + 1).alias("occurrence_no")
    )


def _parse_rules(df: DataFrame) -> DataFrame:
    """Drop invalid rules and add one column per rule part."""
    part_pattern = "|".join(
        (
            f"{name}=(?:{pattern})(?:,(?:{pattern}))*+"
            if name.startswith("BY")
            else f"{name}=(?:{pattern})"
        )
        for name, pattern in _RULE_PART_PATTERNS.items()
    )
    rule = F.col("rule")
    is_well_formed = rule.rlike(
        rf"\A(?:{part_pattern})(?:;(?:{part_pattern}))*+\z"
    ) & ~rule.rlike(r"\b([A-Z]++)=.*;\1=")

    def extract_part(name: str) -> Column:
        return F.regexp_substr(rule, F.lit(rf"(?<=\b{name}=)[^;]++"))

    def parse_int_part(name: str, default: int) -> Column:
        return F.least(
            F.coalesce(extract_part(name).try_cast("double"), F.lit(default)),
            F.lit(_RULE_NUMBER_CAP),
        ).cast("int")

    def parse_weekday(token: Column) -> Column:
        weekday_index = (
            F.array_position(F.lit(WEEKDAY_CODES), F.right(token, F.lit(2))) - 1
        )
        return F.struct(
            F.left(token, F.length(token) - 2).try_cast("int").alias("nth"),
            weekday_index.alias("weekday"),
        )

    parts = {
        "freq": extract_part("FREQ"),
        "interval": parse_int_part("INTERVAL", 1),
        "count": parse_int_part("COUNT", _RULE_NUMBER_CAP),
        "until": F.regexp_replace(
            extract_part("UNTIL"), "(....)(..)(..)", "$1-$2-$3"
        ).try_cast("date"),
        "weekdays": F.transform(F.split(extract_part("BYDAY"), ","), parse_weekday),
        "month_days": F.split(extract_part("BYMONTHDAY"), ",").try_cast("array<int>"),
        "months": F.split(extract_part("BYMONTH"), ",").try_cast("array<int>"),
        "set_positions": F.split(extract_part("BYSETPOS"), ",").try_cast("array<int>"),
    }
    return with_columns_once(df.where(is_well_formed), parts).where(_is_consistent())


def _is_consistent() -> Column:
    """Check a parsed rule against the semantic constraints of RFC 5545."""
    rule, freq = F.col("rule"), F.col("freq")

    def all_in_range(values: Column | str, limit: int) -> Column:
        return F.coalesce(
            F.forall(F.array_compact(values), lambda n: F.abs(n).between(1, limit)),
            F.lit(True),
        )

    return all_of(
        [
            freq.isNotNull(),
            ~rule.contains("UNTIL=")
            | (F.isnotnull("until") & ~rule.contains("COUNT=")),
            all_in_range("month_days", 31)
            & all_in_range("months", 12)
            & all_in_range("set_positions", 366),
            F.when(
                freq.isin("MONTHLY", "YEARLY"), all_in_range("weekdays.nth", 53)
            ).otherwise(all_in_range("weekdays.nth", 0)),
            (freq != "WEEKLY") | F.isnull("month_days"),
            F.isnull("set_positions") | rule.rlike("BYDAY|BYMONTH"),
        ]
    )


def _periods(end_date: Column) -> Column:
    """Return the zero-based day, week, month or year offsets up to ``end_date``, stepping by the rule's interval."""
    min_period_days = F.expr(
        "CASE freq WHEN 'DAILY' THEN 1 WHEN 'WEEKLY' THEN 7 WHEN 'MONTHLY' THEN 28 ELSE 365 END"
    )
    return F.sequence(
        F.lit(0),
        F.ceil(F.date_diff(end_date, "start") / min_period_days).cast("int"),
        "interval",
    )


def _period_start(number: Column) -> Column:
    freq = F.col("freq")
    return (
        F.when(freq == "DAILY", F.date_add("start", number))
        .when(freq == "WEEKLY", F.date_add(F.trunc("start", "week"), number * 7))
        .when(freq == "MONTHLY", F.add_months(F.trunc("start", "month"), number))
        .otherwise(F.add_months(F.trunc("start", "year"), number * 12))
    )


def _days_of_period(number: Column) -> Column:
    def filter_by_set_positions(days: Column) -> Column:
        def matches_set_position(_: Column, index: Column) -> Column:
            return _allows("set_positions", index + 1, index - F.size(days))

        return F.filter(days, matches_set_position)

    candidate_days = F.sequence(
        _period_start(number), F.date_sub(_period_start(number + 1), 1)
    )
    return let(F.filter(candidate_days, _matches_by_parts), filter_by_set_positions)


def _allows(part: str, *equivalent_values: Column) -> Column:
    return F.isnull(part) | F.arrays_overlap(part, F.array(*equivalent_values))


def _matches_by_parts(day: Column) -> Column:
    """Check whether ``day`` matches the BYxxx parts, taking defaults for unspecified parts from the start date."""
    freq = F.col("freq")
    month_length = F.day(F.last_day(day))
    is_year_relative = (freq == "YEARLY") & F.isnull("months")
    days_before = F.when(is_year_relative, F.dayofyear(day)).otherwise(F.day(day)) - 1
    year_end = F.make_date(F.year(day), F.lit(12), F.lit(31))
    days_after = F.date_diff(
        F.when(is_year_relative, year_end).otherwise(F.last_day(day)), day
    )

    def matches_weekday(entry: Column) -> Column:
        nth = entry["nth"]
        matches_ordinal = (
            nth.isNull()
            | (nth == F.floor(days_before / 7) + 1)
            | (-nth == F.floor(days_after / 7) + 1)
        )
        return (entry["weekday"] == F.weekday(day)) & matches_ordinal

    matches_defaults = (
        F.when(
            F.isnotnull("weekdays") | F.isnotnull("month_days") | (freq == "DAILY"),
            True,
        )
        .when(freq == "WEEKLY", F.weekday(day) == F.weekday("start"))
        .otherwise(
            (F.day(day) == F.day("start"))
            & (~is_year_relative | (F.month(day) == F.month("start")))
        )
    )
    return (
        matches_defaults
        & _allows("months", F.month(day))
        & _allows("month_days", F.day(day), F.day(day) - month_length - 1)
        & (F.isnull("weekdays") | F.exists("weekdays", matches_weekday))
    )
