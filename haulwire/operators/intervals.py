"""Time interval operations that use a sweep line over the endpoints instead of a range join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.functions.clock import to_micros, micros_between
from haulwire.operators.measures import Extent, Max, Min, Nearest, Sum, count_rows
from haulwire.operators.series import Series
from haulwire.operators.sizing import materialize_if_large


def intervals_at_points(
    points_df: DataFrame,
    time_col: str,
    intervals_df: DataFrame,
    start_col: str,
    end_col: str,
    id_col: str,
    amount_col: str,
) -> DataFrame:
    """Aggregate the intervals that contain each distinct point, treating intervals as (start, end].

    Returns the point, ``holding`` (the interval count), ``total`` (the sum of ``amount_col``) and ``oldest``, the
    unique ``id_col`` value of the interval that started first, with ties broken by the lowest id.
    """
    endpoints = F.stack(
        F.lit(2), F.col(start_col), F.lit(1), F.col(end_col), F.lit(-1)
    ).alias(time_col, "change")
    endpoints_df = intervals_df.where(F.col(end_col) > F.col(start_col)).select(
        endpoints, start_col, id_col, amount_col
    )
    events_df = (
        points_df.select(time_col)
        .dropna()
        .distinct()
        .unionByName(endpoints_df, allowMissingColumns=True)
    )
    change = F.col("change")
    # Points have a null ``change``, so they sort before endpoints at the same time, giving (start, end] semantics.
    state_df = Series(events_df, [], [time_col, "change", id_col]).with_columns(
        holding=Sum(change),
        total=Sum(F.when(change > 0, F.col(amount_col)).otherwise(-F.col(amount_col))),
        first_unfinished=Min(
            F.when(change < 0, F.struct(start_col, id_col)), Extent.ONWARD
        ),
    )
    return state_df.where(change.isNull()).select(
        time_col,
        F.coalesce("holding", F.lit(0)).alias("holding"),
        F.coalesce("total", F.lit(0)).alias("total"),
        F.when(F.col("holding") > 0, F.col("first_unfinished")[id_col]).alias("oldest"),
    )


def overlap_counts(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    id_col: str,
) -> DataFrame:
    """For each non-empty interval, identified by a unique ``id_col``, count the others it overlaps within its key.

    ``overlapping`` treats intervals as half-open; ``overlapping_closed`` also counts those that only touch. Each is
    the number of intervals started by this one's end, minus those ended by its start, minus the interval itself.
    """
    open_end_event = 0
    start_event = 1
    closed_end_event = 2
    endpoints = F.stack(
        F.lit(3),
        F.col(end_col),
        F.lit(open_end_event),
        F.col(start_col),
        F.lit(start_event),
        F.col(end_col),
        F.lit(closed_end_event),
    ).alias("at", "mark")
    event = F.col("mark")
    events_df = intervals_df.where(F.col(end_col) > F.col(start_col)).select(
        *keys, id_col, endpoints
    )
    running_counts_df = Series(events_df, keys, ["at", "mark", id_col]).with_columns(
        begun=count_rows(event == start_event),
        over=count_rows(event == open_end_event),
        gone=count_rows(event == closed_end_event),
    )

    def count_overlaps(end_event: int, ended_count_col: str) -> Column:
        return (
            F.sum(
                F.when(event == end_event, F.col("begun")).when(
                    event == start_event, -F.col(ended_count_col)
                )
            )
            - 1
        )

    return running_counts_df.groupBy(id_col, *keys).agg(
        count_overlaps(open_end_event, "over").alias("overlapping"),
        count_overlaps(closed_end_event, "gone").alias("overlapping_closed"),
    )


def merge_intervals(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    *,
    gap: timedelta = timedelta(0),
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Merge intervals with the same key that overlap or are at most ``gap`` apart.

    ``totals`` must be aggregates that can be reapplied to their own partial results, such as ``{"n": sum("n")}``.
    """
    aggregates = [
        F.max(end_col).alias(end_col),
        *(agg.alias(name) for name, agg in (totals or {}).items()),
    ]
    distinct_starts_df = intervals_df.groupBy(*keys, start_col).agg(*aggregates)
    series = Series(materialize_if_large(distinct_starts_df), keys, [start_col]).extend(
        reach=Max(end_col, Extent.BEFORE)
    )
    starts_new_interval = F.isnull("reach") | (
        micros_between("reach", start_col) > to_micros(gap)
    )
    labelled_df = series.with_columns(
        united_start=Nearest(F.when(starts_new_interval, F.col(start_col)))
    )
    return labelled_df.groupBy(*keys, F.col("united_start").alias(start_col)).agg(
        *aggregates
    )
