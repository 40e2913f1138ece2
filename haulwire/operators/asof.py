"""As-of joins: match each left row to the preceding, following or nearest right row.

Both sides are unioned into one sorted series and the right rows are forward- or backward-filled. No candidate pairs
are generated, so the cost does not depend on the tolerance.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.functions.clock import to_micros
from haulwire.operators.measures import Extent, Nearest, RunningMeasure, count_rows
from haulwire.operators.series import Series

# Sort tags that order right rows around left rows with the same as-of key. Right rows are copied per required tag.
_AHEAD, _LEFT, _BEHIND = 0, 1, 2


@dataclass(frozen=True)
class AsofMatch:
    """A lookup that returns the matching right row as a struct, or null if there is no match.

    ``exact`` allows matches on an equal as-of key, ``tolerance`` is the maximum distance (inclusive), and
    ``where`` filters the candidate right rows. "nearest" breaks distance ties by taking the earlier row.
    """

    direction: Literal["backward", "forward", "nearest"] = "backward"
    exact: bool = True
    tolerance: timedelta | float | None = None
    where: Column | None = None

    def __post_init__(self) -> None:
        if self.direction not in ("backward", "forward", "nearest"):
            raise ValueError(f"unknown direction {self.direction!r}")
        if self.reach is not None and self.reach < 0:
            raise ValueError("tolerance must not be negative")

    @property
    def reach(self) -> float | None:
        """The numeric tolerance, in microseconds if given as a timedelta."""
        return (
            to_micros(self.tolerance)
            if isinstance(self.tolerance, timedelta)
            else self.tolerance
        )

    def places(self) -> dict[Extent, int]:
        """Map each search direction to the sort tag of the right rows it reads."""
        backward_tag, forward_tag = (
            (_AHEAD, _BEHIND) if self.exact else (_BEHIND, _AHEAD)
        )
        tags_by_direction = {
            "backward": {Extent.THROUGH: backward_tag},
            "forward": {Extent.ONWARD: forward_tag},
        }
        return tags_by_direction.get(
            self.direction, {Extent.THROUGH: backward_tag, Extent.ONWARD: forward_tag}
        )


@dataclass(frozen=True)
class AsofPosition:
    """A lookup that counts the right rows before the left row. ``exact`` includes rows with an equal as-of key."""

    exact: bool = False

    def places(self) -> dict[Extent, int]:
        """Map the counting direction to the sort tag of the right rows to count."""
        return {Extent.THROUGH: _AHEAD if self.exact else _BEHIND}


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    lookups: Mapping[str, AsofMatch | AsofPosition],
    *,
    by: Sequence[str] = (),
    tie_break: str | None = None,
) -> DataFrame:
    """Return each left row once, adding one column per lookup. The ``on`` columns must be timestamps or numbers.

    ``by`` keys use null-safe equality, and rows with a null ``on`` value never match. Among right rows with the same
    ``on`` value, a backward search takes the largest ``tie_break`` and a forward search the smallest.
    """
    sort_tags = sorted(
        {tag for lookup in lookups.values() for tag in lookup.places().values()}
    )
    conditions = {
        name: m.where
        for name, m in lookups.items()
        if isinstance(m, AsofMatch) and m.where is not None
    }
    left_rows = left.select(
        "*",
        _as_numeric(left, left_on).alias("_at"),
        F.lit(_LEFT).alias("_tag"),
        # Salt the sort key so that many left rows with the same as-of key can be split across blocks.
        F.xxhash64(*left.columns).alias("_spread"),
    )
    right_rows = right.where(F.isnotnull(right_on)).select(
        *by,
        _as_numeric(right, right_on).alias("_at"),
        F.explode(F.lit(sort_tags)).alias("_tag"),
        F.struct(*(name for name in right.columns if name not in by)).alias("_right"),
        (F.col(tie_break) if tie_break else F.xxhash64(*right.columns)).alias("_tie"),
        *(condition.alias(f"_fits_{name}") for name, condition in conditions.items()),
    )
    unioned = left_rows.unionByName(right_rows, allowMissingColumns=True)
    measures_by_lookup = {
        name: _lookup_measures(name, lookup) for name, lookup in lookups.items()
    }
    measures = {
        column: measure
        for required in measures_by_lookup.values()
        for column, measure in required.items()
    }
    matched = Series(unioned, by, ["_at", "_tag", "_tie", "_spread"]).with_columns(
        **measures
    )

    def distance(match_col: str) -> Column:
        return F.abs(_as_numeric(right, right_on, inside=match_col) - F.col("_at"))

    results = (
        _result(lookup, list(measures_by_lookup[name]), distance).alias(name)
        for name, lookup in lookups.items()
    )
    return matched.where(F.col("_tag") == _LEFT).select(*left.columns, *results)


def interval_lookup(
    points: DataFrame,
    on: str,
    intervals: DataFrame,
    start: str,
    end: str,
    output_col: str,
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the struct ``output_col`` with the interval containing each point, or null if there is none.

    Intervals are half-open, ``[start, end)``, and must not overlap within a key. A null end is unbounded.
    """
    non_empty = intervals.where(F.isnull(end) | (F.col(end) > F.col(start)))
    candidate = F.col(output_col)
    joined = asof_join(
        points, non_empty, on, start, {output_col: AsofMatch("backward")}, by=by
    )
    return joined.withColumn(
        output_col,
        F.when(candidate[end].isNull() | (F.col(on) < candidate[end]), candidate),
    )


def interpolate_curve(
    points: DataFrame,
    on: str,
    curve: DataFrame,
    x: str,
    y: str,
    output_col: str,
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col`` by linear interpolation on each key's curve. Out-of-range points take the endpoint value."""
    lookups = {"_lower": AsofMatch("backward"), "_upper": AsofMatch("forward")}
    joined = asof_join(
        points, curve.select(*by, x, y).dropna(subset=[y]), on, x, lookups, by=by
    )
    lower, upper = F.col("_lower"), F.col("_upper")
    interpolated = lower[y] + (upper[y] - lower[y]) * F.try_divide(
        F.col(on) - lower[x], upper[x] - lower[x]
    )
    return joined.select(
        *points.columns, F.coalesce(interpolated, lower[y], upper[y]).alias(output_col)
    )


def _as_numeric(df: DataFrame, name: str, inside: str | None = None) -> Column:
    """Return a column of ``df``, or the same field of the struct ``inside``, with timestamps as epoch microseconds."""
    value = F.col(inside)[name] if inside else F.col(name)
    return (
        F.unix_micros(value)
        if df.schema[name].dataType.typeName() == "timestamp"
        else value
    )


def _lookup_measures(
    name: str, lookup: AsofMatch | AsofPosition
) -> dict[str, RunningMeasure]:
    """Build the measures for a lookup, named so that identical measures are shared across lookups."""
    measures = {}
    for extent, tag in lookup.places().items():
        has_tag = F.col("_tag") == tag
        if isinstance(lookup, AsofPosition):
            measures[f"_count_{tag}"] = count_rows(has_tag)
        elif lookup.where is None:
            measures[f"_{extent.name}_{tag}"] = Nearest(
                F.when(has_tag, F.col("_right")), extent
            )
        else:
            candidate = F.when(has_tag & F.col(f"_fits_{name}"), F.col("_right"))
            measures[f"_{extent.name}_{tag}_{name}"] = Nearest(candidate, extent)
    return measures


def _result(
    lookup: AsofMatch | AsofPosition,
    measure_cols: list[str],
    distance: Callable[[str], Column],
) -> Column:
    has_asof_key = F.isnotnull("_at")
    if isinstance(lookup, AsofPosition):
        return F.when(has_asof_key, F.col(measure_cols[0]))

    def apply_tolerance(match_col: str) -> Column:
        return F.when(
            (
                has_asof_key
                if lookup.reach is None
                else distance(match_col) <= lookup.reach
            ),
            F.col(match_col),
        )

    if len(measure_cols) == 1:
        return apply_tolerance(measure_cols[0])
    earlier, later = measure_cols
    later_is_closer = F.isnull(earlier) | (distance(later) < distance(earlier))
    return F.when(later_is_closer, apply_tolerance(later)).otherwise(
        apply_tolerance(earlier)
    )
