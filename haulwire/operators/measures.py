"""Window measures that can be computed over a :class:`~haulwire.operators.series.Series`.

A :class:`FramedMeasure` uses a bounded frame of neighbouring rows. A :class:`RunningMeasure` uses an unbounded frame
and defines how partial aggregates are merged across blocks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from haulwire.functions.columns import ColumnOrName


@dataclass(frozen=True)
class FramedMeasure:
    """A window expression over at most ``before`` preceding and ``after`` following rows."""

    over: Callable[[WindowSpec], Column]
    before: int
    after: int


def over_rows(aggregate: Column, start: int, end: int) -> FramedMeasure:
    """Apply an aggregate over the row frame from ``start`` to ``end``, relative to the current row."""
    return FramedMeasure(
        lambda window: aggregate.over(window.rowsBetween(start, end)),
        max(-start, 0),
        max(end, 0),
    )


def shifted(value: ColumnOrName, periods: int, default: object = None) -> FramedMeasure:
    """Lag ``value`` by ``periods`` rows (lead if negative), using ``default`` where there is no such row."""
    return FramedMeasure(
        lambda window: F.lag(value, periods, default).over(window),
        max(periods, 0),
        max(-periods, 0),
    )


class Extent(Enum):
    """The window frame of a running measure within its series."""

    THROUGH = "the current row and all before it"
    BEFORE = "all rows before the current one"
    ONWARD = "the current row and all after it"
    AFTER = "all rows after the current one"
    ALL = "the whole series"

    @property
    def looks_ahead(self) -> bool:
        """Whether the frame extends to the end of the series rather than from its start."""
        return self in (Extent.ONWARD, Extent.AFTER)


@dataclass(frozen=True)
class RunningMeasure:
    """An aggregate of the non-null values within an extent, or null if there are none."""

    value: ColumnOrName
    extent: Extent = Extent.THROUGH

    def over(self, value: Column, window: WindowSpec) -> Column:
        """Compute the window aggregate within a single block."""
        raise NotImplementedError

    def summary(self, value: Column, order: Column) -> Column:
        """Compute the partial aggregate of a whole block, whose rows may arrive in any order."""
        raise NotImplementedError

    def rebase(self, summary: Column, series_window: WindowSpec) -> Column:
        """Adjust a block's summary using all blocks in its series, before the summaries are aggregated."""
        return summary

    def over_summaries(self, summary: Column, window: WindowSpec) -> Column:
        """Compute the window aggregate over block summaries."""
        return self.over(summary, window)

    def combine(self, current_block: Column, other_blocks: Column) -> Column:
        """Merge the current block's result with that of the other blocks in the extent. Either may be null."""
        raise NotImplementedError


class Sum(RunningMeasure):
    """The sum of the values."""

    def over(self, value: Column, window: WindowSpec) -> Column:
        return F.sum(value).over(window)

    def summary(self, value: Column, order: Column) -> Column:
        return F.sum(value)

    def combine(self, current_block: Column, other_blocks: Column) -> Column:
        return F.coalesce(current_block + other_blocks, current_block, other_blocks)


class Count(Sum):
    """The number of non-null values, or 0 if there are none."""

    def over(self, value: Column, window: WindowSpec) -> Column:
        return F.count(value).over(window)

    def summary(self, value: Column, order: Column) -> Column:
        return F.count(value)

    def over_summaries(self, summary: Column, window: WindowSpec) -> Column:
        return F.sum(summary).over(window)


def count_rows(
    condition: Column | None = None, extent: Extent = Extent.THROUGH
) -> Count:
    """Count rows, optionally only those matching ``condition``. By default this is the one-based row number."""
    return Count(F.lit(1) if condition is None else F.when(condition, 1), extent)


class Product(RunningMeasure):
    """The product of the values. It is exactly 0 if any value is zero, even after an overflow."""

    def over(self, value: Column, window: WindowSpec) -> Column:
        return F.when(F.bool_or(value == 0).over(window), 0.0).otherwise(
            F.product(value).over(window)
        )

    def summary(self, value: Column, order: Column) -> Column:
        return F.when(F.bool_or(value == 0), 0.0).otherwise(F.product(value))

    def combine(self, current_block: Column, other_blocks: Column) -> Column:
        zero = F.when((current_block == 0) | (other_blocks == 0), 0.0)
        return F.coalesce(
            zero, current_block * other_blocks, current_block, other_blocks
        )


class Min(RunningMeasure):
    """The minimum value."""

    def over(self, value: Column, window: WindowSpec) -> Column:
        return F.min(value).over(window)

    def summary(self, value: Column, order: Column) -> Column:
        return F.min(value)

    def combine(self, current_block: Column, other_blocks: Column) -> Column:
        return F.least(current_block, other_blocks)


class Max(RunningMeasure):
    """The maximum value."""

    def over(self, value: Column, window: WindowSpec) -> Column:
        return F.max(value).over(window)

    def summary(self, value: Column, order: Column) -> Column:
        return F.max(value)

    def combine(self, current_block: Column, other_blocks: Column) -> Column:
        return F.greatest(current_block, other_blocks)


class Nearest(RunningMeasure):
    """The nearest non-null value: the most recent, the next when looking ahead, or the last in the series for ``ALL``."""

    def over(self, value: Column, window: WindowSpec) -> Column:
        return F.last(value, ignorenulls=True).over(window)

    def summary(self, value: Column, order: Column) -> Column:
        agg_func = F.min_by if self.extent.looks_ahead else F.max_by
        return agg_func(value, F.when(value.isNotNull(), order))

    def combine(self, current_block: Column, other_blocks: Column) -> Column:
        return F.coalesce(current_block, other_blocks)


class Spread(RunningMeasure):
    """Variance statistics as a struct of ``n`` (count), ``mean`` and ``squares`` (sum of squared deviations).

    Partial results are merged with the Chan-Golub-LeVeque update, which is numerically stable when the mean is large.
    """

    def over(self, value: Column, window: WindowSpec) -> Column:
        n = F.count(value).over(window)
        return _spread(
            n,
            F.avg(value.cast("double")).over(window),
            F.var_pop(value).over(window) * n,
        )

    def summary(self, value: Column, order: Column) -> Column:
        return _spread(
            F.count(value),
            F.avg(value.cast("double")),
            F.var_pop(value) * F.count(value),
        )

    def rebase(self, summary: Column, series_window: WindowSpec) -> Column:
        return summary.withField(
            "origin", F.first(summary["mean"], ignorenulls=True).over(series_window)
        )

    def over_summaries(self, summary: Column, window: WindowSpec) -> Column:
        offset = summary["mean"] - summary["origin"]
        n = F.sum(summary["n"]).over(window)
        mean_offset = F.sum(summary["n"] * offset).over(window) / n
        shifted_sum_squares = F.sum(
            summary["squares"] + summary["n"] * offset * offset
        ).over(window)
        return _spread(
            n,
            F.max(summary["origin"]).over(window) + mean_offset,
            shifted_sum_squares - n * mean_offset * mean_offset,
        )

    def combine(self, current_block: Column, other_blocks: Column) -> Column:
        a, b = current_block, other_blocks
        n, delta = a["n"] + b["n"], b["mean"] - a["mean"]
        weight = b["n"] / n
        merged = _spread(
            n,
            a["mean"] + delta * weight,
            a["squares"] + b["squares"] + delta * delta * a["n"] * weight,
        )
        return F.coalesce(merged, a, b)


def _spread(n: Column, mean: Column, sum_squares: Column) -> Column:
    return F.when(
        n > 0, F.struct(n.alias("n"), mean.alias("mean"), sum_squares.alias("squares"))
    )


def window_for_extent(
    extent: Extent, base_window: WindowSpec, order: list[str], *, own: bool
) -> WindowSpec:
    """Build the window spec for ``extent``. ``own=False`` excludes the current row, except for ``Extent.ALL``.

    Forward-looking frames use a descending sort, because Spark evaluates a shrinking frame in quadratic time.
    """
    if extent is Extent.ALL:
        return base_window.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    sort_cols = [F.desc(name) for name in order] if extent.looks_ahead else order
    includes_current_row = own and extent in (Extent.THROUGH, Extent.ONWARD)
    return base_window.orderBy(*sort_cols).rowsBetween(
        Window.unboundedPreceding, 0 if includes_current_row else -1
    )
