"""Cumulative statistics, differencing, and numerical differentiation and integration over a series."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from haulwire.functions.clock import SECOND, micros_between
from haulwire.functions.columns import ColumnOrName, as_column
from haulwire.functions.numbers import divide
from haulwire.functions.statistics import all_true, correlation
from haulwire.operators.measures import (
    Extent,
    FramedMeasure,
    Max,
    Min,
    Nearest,
    RunningMeasure,
    Spread,
    Sum,
    count_rows,
    shifted,
)
from haulwire.operators.series import Series


def with_cumulative_stats(
    series: Series, value_col: str, min_values: int = 1
) -> DataFrame:
    """Add a zero-based ``row_no``, the running total, min and max, and the expanding mean and sample stddev.

    Running statistics are null where the current value is null. Expanding statistics are null until there are
    ``min_values`` non-null values.
    """
    running_stats = {
        "running_total": Sum(value_col),
        "running_min": Min(value_col),
        "running_max": Max(value_col),
    }
    df = series.with_columns(
        row_no=count_rows(extent=Extent.BEFORE),
        **running_stats,
        _spread=Spread(value_col),
    )
    moments = F.when(F.col("_spread.n") >= min_values, F.col("_spread"))
    return df.withColumns(
        {
            **{
                name: F.when(F.isnotnull(value_col), F.col(name))
                for name in running_stats
            },
            "expanding_mean": moments["mean"],
            "expanding_std": F.sqrt(
                F.try_divide(F.abs(moments["squares"]), moments["n"] - 1)
            ),
        }
    ).drop("_spread")


def difference(value: ColumnOrName, order: int = 1, periods: int = 1) -> FramedMeasure:
    """Compute the discrete difference of the given ``order`` with a lag of ``periods`` rows."""

    def over_window(window: WindowSpec) -> Column:
        terms = [
            as_column(value),
            *(
                F.lag(value, step * periods).over(window)
                for step in range(1, order + 1)
            ),
        ]
        for _ in range(order):
            terms = [later - earlier for later, earlier in pairwise(terms)]
        return terms[0]

    return FramedMeasure(over_window, max(order * periods, 0), max(-order * periods, 0))


def with_lag_changes(
    series: Series, value_col: str, **extra_measures: FramedMeasure | RunningMeasure
) -> DataFrame:
    """Add ``rolled`` (the values circularly shifted forward by one row), ``pct_change`` and any ``extra_measures``.

    ``pct_change`` forward-fills nulls. It is infinite or undefined when the previous value is 0.
    """
    df = series.with_columns(
        **extra_measures,
        _previous=shifted(F.struct(value_col), 1),
        _final=Nearest(F.struct(value_col), Extent.ALL),
        _base=Nearest(value_col, Extent.BEFORE),
    )
    pct_change = divide(F.coalesce(value_col, "_base") - F.col("_base"), "_base")
    rolled = F.coalesce("_previous", "_final")[value_col]
    return df.select(
        *series.columns,
        *extra_measures,
        rolled.alias("rolled"),
        pct_change.alias("pct_change"),
    )


def gradient(value: ColumnOrName) -> FramedMeasure:
    """Compute central differences of non-null values, one-sided at the boundaries; null for a single-row series."""
    value = as_column(value)

    def over_window(window: WindowSpec) -> Column:
        prev_value = F.lag(value).over(window)
        next_value = F.lead(value).over(window)
        one_sided = F.coalesce(next_value - value, value - prev_value).cast("double")
        return F.coalesce((next_value - prev_value).cast("double") / 2, one_sided)

    return FramedMeasure(over_window, 1, 1)


def slope(y: Column, x: Column, x_unit: float = 1) -> FramedMeasure:
    """Compute the gradient of ``y`` per ``x_unit`` for strictly increasing, unevenly spaced ``x``.

    The backward and forward slopes are averaged, each weighted by the width of the other's interval.
    """

    def over_window(window: WindowSpec) -> Column:
        prev_dx = (x - F.lag(x).over(window)) / x_unit
        next_dx = (F.lead(x).over(window) - x) / x_unit
        prev_slope = (y - F.lag(y).over(window)) / prev_dx
        next_slope = (F.lead(y).over(window) - y) / next_dx
        return F.coalesce(
            (prev_slope * next_dx + next_slope * prev_dx) / (prev_dx + next_dx),
            prev_slope,
            next_slope,
        )

    return FramedMeasure(over_window, 1, 1)


def trapezoid_area(y: Column, x: Column, x_unit: float = 1) -> FramedMeasure:
    """Compute the trapezoidal area under ``y`` over ``x / x_unit`` between the previous and current rows.

    The running sum of these areas is the cumulative integral.
    """

    def over_window(window: WindowSpec) -> Column:
        dx = x - F.lag(x).over(window)
        y_sum = y + F.lag(y).over(window)
        return F.coalesce(dx / x_unit * y_sum.cast("double") / 2, F.lit(0.0))

    return FramedMeasure(over_window, 1, 0)


def phase_step(phase: Column, period: float) -> FramedMeasure:
    """Compute the shortest signed phase difference from the previous row, or the phase itself for the first row.

    The running sum of these steps is the unwrapped phase.
    """

    def over_window(window: WindowSpec) -> Column:
        delta = phase - F.lag(phase).over(window)
        wrapped = (
            F.when(delta * 2 > period, delta - period)
            .when(delta * 2 < -period, delta + period)
            .otherwise(delta)
        )
        return F.coalesce(wrapped, phase)

    return FramedMeasure(over_window, 1, 0)


def diagnose_series(series: Series, time_col: str, value_col: str) -> DataFrame:
    """Profile each series: row count, lag-1 autocorrelation, monotonicity, timestamp uniqueness and regular spacing."""
    df = series.with_columns(
        _last_value=shifted(value_col, 1), _last_time=shifted(time_col, 1)
    )
    gap = micros_between("_last_time", time_col)
    row_count = F.count("*")
    is_regular = (row_count >= 3) & (F.min(gap) == F.max(gap)) & (F.min(gap) > 0)
    return df.groupBy(*series.keys).agg(
        row_count.alias("row_count"),
        correlation(value_col, "_last_value").alias("autocorrelation"),
        (
            (F.count(value_col) == row_count)
            & all_true(F.col(value_col) >= F.col("_last_value"))
        ).alias("monotonic"),
        all_true(gap > 0).alias("times_unique"),
        F.when(is_regular, F.min(gap) / SECOND).alias("regular_gap_seconds"),
    )
