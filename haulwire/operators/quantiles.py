"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds a group's values in one task. This module instead counts each distinct value, computes
cumulative counts over the sorted values in parallel blocks, and selects the quantile with a regular aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.functions.clock import floor_div
from haulwire.functions.columns import ColumnOrName, as_column
from haulwire.operators.measures import Extent, Sum
from haulwire.operators.series import Series
from haulwire.operators.sizing import materialize_if_large

INTERPOLATIONS = ("lower", "higher", "midpoint", "linear", "nearest")


def cumulative_value_counts(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    *,
    tallies: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each group's distinct non-null values with their count (``copies``) and any aggregates in ``tallies``.

    ``through`` is the cumulative count including the current value, and ``size`` is the group's total count.
    """
    extra_aggregates = (
        aggregate.alias(name) for name, aggregate in (tallies or {}).items()
    )
    counts_df = (
        df.where(F.isnotnull(value))
        .groupBy(*keys, value)
        .agg(F.count("*").alias("copies"), *extra_aggregates)
    )
    series = Series(materialize_if_large(counts_df), keys, [value])
    return series.with_columns(through=Sum("copies"), size=Sum("copies", Extent.ALL))


def bracket(value: str, numerator: Column | int, denominator: int) -> Column:
    """Aggregate :func:`cumulative_value_counts` to the two values around ``(size - 1) * numerator / denominator``.

    The struct holds ``lower``, ``higher``, the ``position`` of the lower value and the interpolation ``fraction``,
    whose exact numerator is ``remainder``.
    """
    scaled_position = (F.col("size") - 1) * numerator
    position = F.call_function("div", scaled_position, F.lit(denominator))
    remainder = scaled_position % denominator

    def get_value_at(index: Column) -> Column:
        return F.min(F.when(F.col("through") > index, F.col(value)))

    return F.struct(
        get_value_at(position).alias("lower"),
        get_value_at(position + (remainder > 0).cast("int")).alias("higher"),
        F.max(position).alias("position"),
        F.max(remainder).alias("remainder"),
        (F.max(remainder) / denominator).alias("fraction"),
    )


def make_bracket(
    lower: Column, higher: Column, size: Column, quantile: Fraction
) -> Column:
    """Build a :func:`bracket` struct from the two values around ``quantile`` in ``size`` sorted values."""
    scaled_position = (size - 1) * quantile.numerator
    position = floor_div(scaled_position, quantile.denominator)
    fraction = scaled_position % quantile.denominator / quantile.denominator
    return F.struct(
        lower.alias("lower"),
        higher.alias("higher"),
        position.alias("position"),
        fraction.alias("fraction"),
    )


def interpolate(bounds: ColumnOrName, interpolation: str = "linear") -> Column:
    """Interpolate the quantile within a :func:`bracket` as a double. "nearest" rounds ties to the even position."""
    bounds = as_column(bounds)
    lower = bounds["lower"].cast("double")
    higher = bounds["higher"].cast("double")
    fraction = bounds["fraction"]
    match interpolation:
        case "lower":
            return lower
        case "higher":
            return higher
        case "midpoint":
            return (lower + higher) / 2
        case "linear":
            return F.when(lower == higher, lower).otherwise(
                lower + fraction * (higher - lower)
            )
        case "nearest":
            rounds_up = (fraction > 0.5) | (
                (fraction == 0.5) & (bounds["position"] % 2 == 1)
            )
            return F.when(rounds_up, higher).otherwise(lower)
    raise ValueError(
        f"interpolation must be one of {INTERPOLATIONS}, not {interpolation!r}"
    )


def median(value: str) -> Column:
    """Return the exact median as an aggregate over :func:`cumulative_value_counts`."""
    return interpolate(bracket(value, 1, 2))


def quantile_brackets(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    steps: Sequence[int],
    out_of: int = 100,
) -> DataFrame:
    """Return one row per group and ``step`` with its ``size`` and the :func:`bracket` ``around`` ``step / out_of``."""
    exploded_df = cumulative_value_counts(
        df.select(*keys, value), keys, value
    ).withColumn("step", F.explode(F.lit(list(steps))))
    return exploded_df.groupBy(*keys, "step", "size").agg(
        bracket(value, F.col("step"), out_of).alias("around")
    )


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Sequence[int],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return an estimate and the exact count ``n`` per group and ``pct``, using one mergeable sketch per group."""
    estimates = F.percentile_approx(
        value, [percentile / 100 for percentile in percentiles], round(1 / rank_error)
    )
    estimates_df = df.groupBy(*keys).agg(
        F.count(value).alias("n"), estimates.alias(value)
    )
    pairs = F.arrays_zip(F.lit(list(percentiles)), F.col(value))
    return estimates_df.select(*keys, F.inline(pairs).alias("pct", value), "n").select(
        *keys, "pct", "n", value
    )
