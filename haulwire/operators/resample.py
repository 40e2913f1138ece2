"""Resample irregular observations onto a regular time grid."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.functions.calendars import period_end
from haulwire.functions.clock import floor_div, to_micros, utc_date
from haulwire.operators.lookups import last_per_key
from haulwire.operators.measures import shifted
from haulwire.operators.series import Series
from haulwire.operators.sizing import materialize_if_large

_PERIOD_LENGTHS = {
    "day": "1 DAY",
    "month": "1 MONTH",
    "quarter": "3 MONTHS",
    "year": "1 YEAR",
}


@dataclass(frozen=True)
class Frequency:
    """Consecutive time buckets: ``number`` maps a timestamp to a bucket index, ``label`` maps an index to its label."""

    number: Callable[[Column], Column]
    label: Callable[[Column], Column]

    @classmethod
    def days(cls, length: int = 1, first_day: int = 0) -> Frequency:
        """Create buckets of UTC days, anchored ``first_day`` days after 1970-01-01 and labelled by their last date."""
        return cls(
            lambda timestamp: floor_div(
                F.unix_date(utc_date(timestamp)) - first_day, length
            ),
            lambda bucket: F.date_from_unix_date(
                ((bucket + 1) * length + first_day - 1).cast("int")
            ),
        )

    @classmethod
    def weeks(cls) -> Frequency:
        """Create Monday-to-Sunday buckets, labelled by the Sunday."""
        return cls.days(7, first_day=4)

    @classmethod
    def months(cls, length: int = 1) -> Frequency:
        """Create buckets of calendar months, quarters (3) or years (12), labelled by their last date."""

        def get_bucket(timestamp: Column) -> Column:
            day = utc_date(timestamp)
            return floor_div((F.year(day) - 1970) * 12 + F.month(day) - 1, length)

        def get_label(bucket: Column) -> Column:
            return F.last_day(
                F.add_months(
                    F.date_from_unix_date(F.lit(0)),
                    ((bucket + 1) * length - 1).cast("int"),
                )
            )

        return cls(get_bucket, get_label)

    @classmethod
    def fixed(
        cls,
        width: timedelta,
        *,
        closed_right: bool = False,
        offset: timedelta = timedelta(0),
    ) -> Frequency:
        """Create fixed-width buckets, anchored ``offset`` after midnight and labelled by their inclusive boundary."""
        width_micros = to_micros(width)
        offset_micros = to_micros(offset)
        boundary_shift = int(closed_right)
        return cls(
            lambda timestamp: floor_div(
                F.unix_micros(timestamp) - offset_micros - boundary_shift, width_micros
            ),
            lambda bucket: F.timestamp_micros(
                (bucket + boundary_shift) * width_micros + offset_micros
            ),
        )


def downsample(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    frequencies: Mapping[str, Frequency],
    **aggregates: Column,
) -> DataFrame:
    """Aggregate per ``freq``, key and ``bucket_label``, from each key's first bucket to its last.

    Empty buckets are included with null aggregates. All frequencies share one scan and must have the same label type.
    """
    stack_args = [
        arg
        for name, frequency in frequencies.items()
        for arg in (F.lit(name), frequency.number(F.col(time)))
    ]
    bucketed_df = rows.where(F.isnotnull(time)).select(
        "*", F.stack(F.lit(len(frequencies)), *stack_args).alias("freq", "_no")
    )
    results = F.struct(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    aggregated_df = bucketed_df.groupBy("freq", *keys, "_no").agg(
        results.alias("_results")
    )
    ranges_df = Series(
        materialize_if_large(aggregated_df), ["freq", *keys], ["_no"]
    ).with_columns(_next=shifted("_no", -1))
    grid_df = ranges_df.withColumn(
        "_bucket", F.explode(F.sequence("_no", F.coalesce(F.col("_next") - 1, "_no")))
    )
    labels = (
        F.when(F.col("freq") == name, f.label(F.col("_bucket")))
        for name, f in frequencies.items()
    )
    bucket_results = F.when(F.col("_bucket") == F.col("_no"), F.col("_results"))
    label = F.coalesce(*labels).alias("bucket_label")
    return grid_df.select(
        "freq", *keys, label, *(bucket_results[name].alias(name) for name in aggregates)
    )


def upsample(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    tiebreaker: str,
    step: timedelta,
) -> DataFrame:
    """Return one row per key and ``grid_time`` from the first observation to the last, both floored to the grid.

    Rows have the structs ``here``, ``known_before`` and ``known_after`` with ``time`` as the axis, so any function in
    :mod:`haulwire.operators.gaps` can fill them. Observations with the same timestamp are deduplicated by keeping the
    highest ``tiebreaker``. Each observation generates the grid times since the previous one, which avoids a join.
    """
    valid_df = rows.select(*keys, time, value, tiebreaker).dropna(subset=[time, value])
    observations_df = last_per_key(valid_df, [*keys, time], tiebreaker).select(
        *keys,
        time,
        F.struct(F.col(value).alias("value"), F.unix_micros(time).alias("time")).alias(
            "known_after"
        ),
    )
    lagged_df = Series(
        materialize_if_large(observations_df), keys, [time]
    ).with_columns(_previous=shifted("known_after", 1))
    step_micros = to_micros(step)
    last_index = floor_div(F.col("known_after.time"), step_micros)
    first_index = F.coalesce(
        floor_div(F.col("_previous.time"), step_micros) + 1, last_index
    )
    grid_df = lagged_df.where(first_index <= last_index).withColumn(
        "_at",
        F.explode(
            F.sequence(
                first_index * step_micros, last_index * step_micros, F.lit(step_micros)
            )
        ),
    )
    is_exact_match = F.col("_at") == F.col("known_after.time")
    return grid_df.select(
        *keys,
        F.timestamp_micros("_at").alias("grid_time"),
        F.struct(
            F.when(is_exact_match, F.col("known_after.value")).alias("value"),
            F.col("_at").alias("time"),
        ).alias("here"),
        F.when(is_exact_match, F.col("known_after"))
        .otherwise(F.col("_previous"))
        .alias("known_before"),
        "known_after",
    )


def upsample_periods(
    totals_df: DataFrame,
    keys: Sequence[str],
    start: str,
    value: str,
    coarse: str,
    fine: str,
) -> DataFrame:
    """Return one row per ``fine`` period from each key's first ``coarse`` period to its last.

    ``start`` holds the first day of a period in both the input and the output. A coarse period's ``value`` appears in
    ``at_start`` for its first fine period and in ``at_end`` for its last; both are null elsewhere. Supported periods
    are day, month, quarter and year.
    """
    periods = list(_PERIOD_LENGTHS)
    if periods.index(fine) >= periods.index(coarse):
        raise ValueError(f"a {fine} is not finer than a {coarse}")
    last_day = period_end(start, coarse)
    anchor_dates = {
        "at_start": F.col(start),
        "at_end": last_day if fine == "day" else F.trunc(last_day, fine),
    }
    ranges_df = totals_df.groupBy(*keys).agg(
        F.min(start).alias("_first"), F.max(last_day).alias("_last")
    )
    period_starts = F.sequence(
        "_first", "_last", F.expr(f"INTERVAL {_PERIOD_LENGTHS[fine]}")
    )
    grid_df = ranges_df.select(*keys, F.explode(period_starts).alias(start))
    for name, day in anchor_dates.items():
        anchors_df = totals_df.select(*keys, day.alias(start), F.col(value).alias(name))
        grid_df = grid_df.unionByName(anchors_df, allowMissingColumns=True)
    return grid_df.groupBy(*keys, start).agg(
        *(F.max(name).alias(name) for name in anchor_dates)
    )
