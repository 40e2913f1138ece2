"""Null imputation for ordered series: forward/backward fill and nearest, linear or cubic interpolation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.operators.lookups import join_lookup
from haulwire.operators.measures import Count, Extent, Nearest, count_rows, shifted
from haulwire.operators.scans import scan
from haulwire.operators.series import Series
from haulwire.operators.sizing import materialize_if_large

# Gaps are joined to their spline segment in chunks of this many rows, so a very large gap does not skew the join.
GAP_CHUNK_SIZE = 1000


def with_known_neighbours(series: Series, value: Column, **axes: Column) -> DataFrame:
    """Add the ``here``, ``known_before`` and ``known_after`` structs required by the fill functions below.

    Each holds a row's ``value``, ``position`` and any extra ``axes``. A row with a non-null value is its own neighbour.
    """
    numbered = series.extend(_position=count_rows())
    fields = {"value": value, "position": F.col("_position"), **axes}
    current_point = F.struct(*(column.alias(name) for name, column in fields.items()))
    known_point = F.when(value.isNotNull(), current_point)
    df = numbered.with_columns(
        known_before=Nearest(known_point),
        known_after=Nearest(known_point, Extent.ONWARD),
    )
    return df.withColumn("here", current_point).drop("_position")


def fill_from_neighbour(
    direction: Literal["forward", "backward"],
    limit: int | None = None,
    axis: str = "position",
) -> Column:
    """Fill forward or backward from the nearest non-null value, up to a distance of ``limit`` along ``axis``."""
    source = F.col({"forward": "known_before", "backward": "known_after"}[direction])
    if limit is None:
        return source["value"]
    return F.when(F.abs(source[axis] - F.col("here")[axis]) <= limit, source["value"])


def nearest(axis: str = "position") -> Column:
    """Return the value of the nearest non-null neighbour, preferring the later one on a tie."""
    before = F.col("known_before")
    after = F.col("known_after")
    x = F.col("here")[axis]
    return F.when(
        after.isNull() | (x - before[axis] < after[axis] - x), before["value"]
    ).otherwise(after["value"])


def interpolated(
    axis: str = "position", *, hold_first: bool = False, hold_last: bool = True
) -> Column:
    """Interpolate linearly between the non-null neighbours, using the later value if they coincide on ``axis``.

    ``hold_first`` and ``hold_last`` pad leading and trailing nulls with the nearest value; nothing is extrapolated.
    """
    before = F.col("known_before")
    after = F.col("known_after")
    start = before["value"].cast("double")
    end = after["value"].cast("double")
    fraction = F.try_divide(
        F.col("here")[axis] - before[axis], after[axis] - before[axis]
    )
    return (
        F.when(before.isNull(), end if hold_first else None)
        .when(after.isNull(), start if hold_last else None)
        .otherwise(F.coalesce(start + (end - start) * fraction, end))
    )


def interpolate_gaps_pchip(series: Series, value: Column, output_col: str) -> DataFrame:
    """Return the interior gap rows with a monotone cubic (PCHIP) interpolation over row positions in ``output_col``.

    The slope at a knot is the weighted harmonic mean of the two adjacent secants, or 0 at a local extremum
    (Fritsch and Butland). The first and last knots of a series use their only adjacent secant.
    """
    numbered = series.extend(_x=count_rows())
    knot = F.when(
        value.isNotNull(),
        F.struct(F.col("_x").alias("x"), value.cast("double").alias("y")),
    )
    with_neighbours = numbered.extend(
        _left=Nearest(knot, Extent.BEFORE), _right=Nearest(knot, Extent.AFTER)
    )
    left, right = F.col("_left"), F.col("_right")
    df = with_neighbours.with_columns(
        _outer_left=Nearest(F.when(value.isNotNull(), left)),
        _outer_right=Nearest(F.when(value.isNotNull(), right), Extent.ONWARD),
    )
    width, secant = _interval(left, right)

    def estimate_slope(near: Column, far: Column) -> Column:
        outer_width = F.abs(far["x"] - near["x"])
        outer_secant = (far["y"] - near["y"]) / (far["x"] - near["x"])
        mean = (
            3
            * (width + outer_width)
            / (
                (2 * width + outer_width) / outer_secant
                + (width + 2 * outer_width) / secant
            )
        )
        return (
            F.when(far.isNull(), secant)
            .when(secant * outer_secant > 0, mean)
            .otherwise(0.0)
        )

    cubic = _hermite(
        left,
        right,
        estimate_slope(left, F.col("_outer_left")),
        estimate_slope(right, F.col("_outer_right")),
    )
    return df.where(value.isNull() & left.isNotNull() & right.isNotNull()).select(
        *series.columns, cubic.alias(output_col)
    )


def interpolate_gaps_spline(
    series: Series, value: Column, output_col: str
) -> DataFrame:
    """Return the interior gap rows with a not-a-knot cubic spline interpolation over row positions in ``output_col``.

    Series with fewer than four non-null values produce no rows. The system for each series is solved globally in
    two scans, so every knot contributes regardless of how the series is partitioned.
    """
    numbered = series.extend(
        _x=count_rows(), _knot=Count(value), _knots=Count(value, Extent.ALL)
    )
    eligible_df = materialize_if_large(
        numbered.rows.where(F.col("_knots") >= 4).select(*numbered.columns)
    )
    point = F.struct(
        F.col("_x").cast("double").alias("x"), value.cast("double").alias("y")
    ).alias("_point")
    slopes_df = _with_slopes(
        eligible_df.where(value.isNotNull()).select(*series.keys, "_knot", point),
        series.keys,
    )

    row_chunk, first_chunk, last_chunk = (
        F.floor(F.col(x_col) / GAP_CHUNK_SIZE)
        for x_col in ("_x", "_point.x", "_next.x")
    )
    chunks_df = slopes_df.where("_next.x > _point.x + 1").withColumn(
        "_stretch", F.explode(F.sequence(first_chunk, last_chunk))
    )
    gaps_df = eligible_df.where(value.isNull()).withColumn("_stretch", row_chunk)
    joined_df = join_lookup(
        gaps_df,
        chunks_df,
        [*series.keys, "_knot", "_stretch"],
        "inner",
        match_nulls=True,
    )
    cubic = _hermite(
        F.col("_point"), F.col("_next"), F.col("_slopes")[0], F.col("_slopes")[1]
    )
    return joined_df.select(*series.columns, cubic.alias(output_col))


def _hermite(
    left: Column, right: Column, left_slope: Column, right_slope: Column
) -> Column:
    """Evaluate the cubic Hermite polynomial with the given endpoints and slopes at position ``_x``."""
    width, secant = _interval(left, right)
    t = (F.col("_x") - left["x"]) / width
    left_delta = left_slope - secant
    right_delta = right_slope - secant
    return left["y"] + width * t * (
        secant + (1 - t) * ((1 - t) * left_delta - t * right_delta)
    )


def _interval(left: Column, right: Column) -> tuple[Column, Column]:
    """Return the width and secant slope of the interval between two points."""
    return right["x"] - left["x"], (right["y"] - left["y"]) / (right["x"] - left["x"])


def _with_slopes(knots_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the ``_next`` point and ``_slopes``, whose first two elements are the slopes at this knot and the next."""
    lags = {"_second_last": 2, "_last": 1, "_next": -1, "_second_next": -2}
    with_neighbours = Series(knots_df, keys, ["_knot"]).extend(
        **{name: shifted("_point", lag) for name, lag in lags.items()}
    )
    points = map(F.col, ("_second_last", "_last", "_point", "_next", "_second_next"))
    equation = _slope_equation(
        *(_interval(*endpoints) for endpoints in pairwise(points))
    )
    reduced_df = scan(
        with_neighbours,
        "_ends",
        F.flatten(F.array_repeat(equation, 2)),
        _merge_knot_runs,
    )
    # Back substitution: after forward elimination, each slope depends only on the next one.
    slope_map = F.array(
        F.col("_ends")[3], F.lit(0.0), F.col("_ends")[5], F.lit(1.0)
    ).alias("_link")
    reversed_series = Series(
        materialize_if_large(reduced_df.select(*knots_df.columns, "_next", slope_map)),
        keys,
        [-F.col("_knot")],
    )
    return scan(reversed_series, "_slopes", F.col("_link"), _compose_slope_maps)


def _slope_equation(*intervals: tuple[Column, Column]) -> Column:
    """Build a knot's slope equation from its intervals: a constant and coefficients of the previous and next slopes."""
    outer_left, left, right, outer_right = intervals

    def not_a_knot(
        near: tuple[Column, Column], far: tuple[Column, Column]
    ) -> tuple[Column, Column]:
        (width, secant), (far_width, far_secant) = near, far
        weighted_sum = (
            3 * width + 2 * far_width
        ) * far_width * secant + width * width * far_secant
        return (
            weighted_sum / (width + far_width) / far_width,
            -(width + far_width) / far_width,
        )

    (start_const, next_coef), (end_const, prev_coef), zero = (
        not_a_knot(right, outer_right),
        not_a_knot(left, outer_left),
        F.lit(0.0),
    )
    interior_terms = (
        3 * (right[0] * left[1] + left[0] * right[1]),
        -right[0],
        -left[0],
    )
    return (
        F.when(left[0].isNull(), F.array(start_const, zero, next_coef))
        .when(right[0].isNull(), F.array(end_const, prev_coef, zero))
        .otherwise(
            F.array(*(term / (2 * (left[0] + right[0])) for term in interior_terms))
        )
    )


def _merge_knot_runs(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Merge two adjacent runs of knots by eliminating the two slopes at their shared boundary.

    A run is represented by the equations for its first and last slopes in terms of the slopes just outside it.
    """
    (first, first_before, first_after), (last, last_before, last_after) = (
        earlier.T[:3],
        later.T[3:],
    )
    (left, left_before, left_after), (right, right_before, right_after) = (
        earlier.T[3:],
        later.T[:3],
    )
    pivot = 1 - left_after * right_before
    solved_left = (
        np.stack([left + left_after * right, left_before, left_after * right_after])
        / pivot
    )
    solved_right = (
        np.stack([right + right_before * left, right_before * left_before, right_after])
        / pivot
    )
    zeros = np.zeros_like(first)
    first_equation = np.stack([first, first_before, zeros]) + first_after * solved_right
    return np.vstack(
        [
            first_equation,
            np.stack([last, zeros, last_after]) + last_before * solved_left,
        ]
    ).T


def _compose_slope_maps(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Compose affine maps from a run's input slope to two slopes, each stored as two constants then two coefficients."""
    return np.hstack(
        [later[:, :2] + later[:, 2:] * earlier[:, :1], later[:, 2:] * earlier[:, 2:3]]
    )
