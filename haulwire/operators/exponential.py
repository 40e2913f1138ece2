"""Exponentially weighted means, variances and correlations over the full history of a series."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.functions.clock import to_micros
from haulwire.operators.measures import count_rows
from haulwire.operators.scans import scan
from haulwire.operators.series import Series

# Scan state of a segment as of its latest observation: that observation's clock, the sum of weights, the sum of
# pairwise weight products, both weighted means, and the weighted sums of squares and cross products of deviations.
_STATE = ("clock", "weight", "weight_pairs", "mean_x", "mean_y", "xx", "yy", "xy")


def smoothing_factor(
    *,
    center_of_mass: float | None = None,
    span: float | None = None,
    half_life: float | None = None,
) -> float:
    """Compute the smoothing factor ``alpha`` from exactly one of ``center_of_mass``, ``span`` and ``half_life``."""
    if [center_of_mass, span, half_life].count(None) != 2:
        raise ValueError("give exactly one of center_of_mass, span and half_life")
    if center_of_mass is not None:
        return 1 / (1 + center_of_mass)
    return 2 / (span + 1) if span is not None else 1 - 0.5 ** (1 / half_life)


@dataclass(frozen=True)
class Decay:
    """Exponential decay: an observation's initial ``weight`` is multiplied by ``exp(-rate)`` per unit of ``clock``."""

    clock: Column
    rate: float
    weight: Column

    @classmethod
    def per_row(cls, alpha: float) -> Decay:
        """Decay weights on every row, including rows with null values."""
        return cls(F.col("_row_no"), _decay_rate(alpha), F.lit(1.0))

    @classmethod
    def per_observation(cls, alpha: float) -> Decay:
        """Decay weights on every observation, ignoring rows with null values."""
        return cls(F.col("_observation_no"), _decay_rate(alpha), F.lit(1.0))

    @classmethod
    def recursive(cls, alpha: float) -> Decay:
        """Use the recursion ``mean += alpha * (x - mean)``, initialized with the first observation."""
        return cls(
            F.col("_observation_no"),
            _decay_rate(alpha),
            F.when(F.col("_observation_no") == 1, 1.0).otherwise(alpha),
        )

    @classmethod
    def never(cls) -> Decay:
        """Weight all observations equally, which gives the expanding sample statistics."""
        return cls(F.lit(0), 0.0, F.lit(1.0))

    @classmethod
    def over_time(cls, time_col: str, half_life: timedelta) -> Decay:
        """Halve weights every ``half_life``, as measured by the timestamp column ``time_col``."""
        return cls(
            F.unix_micros(time_col), math.log(2) / to_micros(half_life), F.lit(1.0)
        )


def _decay_rate(alpha: float) -> float:
    if not 0 < alpha <= 1:
        raise ValueError("alpha must be above 0 and at most 1")
    return math.inf if alpha == 1 else -math.log1p(-alpha)


def exponential_statistics(
    series: Series, x: Column, decays: Mapping[str, Decay], y: Column | None = None
) -> DataFrame:
    """Add a struct per decay: ``mean``, unbiased ``variance``, and ``covariance`` and ``correlation`` with ``y``.

    Observations are rows where both values are non-null; other rows carry the previous result forward. The history is
    not truncated: the weighted moments of two segments merge exactly, so the recursion runs as a parallel scan.
    """
    y = x if y is None else y
    is_observed = x.isNotNull() & y.isNotNull()
    numbered_series = series.extend(
        _row_no=count_rows(), _observation_no=count_rows(is_observed)
    )
    zero = F.lit(0.0)
    values = (x.cast("double"), y.cast("double"))
    state_exprs = [
        expr
        for d in decays.values()
        for expr in (d.clock.cast("double"), d.weight, zero, *values, zero, zero, zero)
    ]
    row_state = F.when(is_observed, F.array(*state_exprs)).otherwise(
        F.array_repeat(zero, len(state_exprs))
    )
    rates = np.array([decay.rate for decay in decays.values()])
    scanned_df = scan(
        numbered_series,
        "_state",
        row_state,
        lambda earlier, later: _merge(earlier, later, rates),
    )
    return scanned_df.select(
        *series.columns,
        *(_results(index).alias(name) for index, name in enumerate(decays)),
    )


def _merge(earlier: np.ndarray, later: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Decay the earlier state to the later state's clock, then merge them. A zero-weight state is the identity."""
    state_a, state_b = (
        np.moveaxis(arr.reshape(len(arr), len(rates), len(_STATE)), 2, 0)
        for arr in (earlier, later)
    )
    clock_a, weight_a, pairs_a, x_a, y_a, xx_a, yy_a, xy_a = state_a
    clock_b, weight_b, pairs_b, x_b, y_b, xx_b, yy_b, xy_b = state_b
    with np.errstate(all="ignore"):
        decay_factor = np.exp(-rates * (clock_b - clock_a))
        decayed_weight = weight_a * decay_factor
        weight = decayed_weight + weight_b
        dx = x_a - x_b
        dy = y_a - y_b
        fraction_a = decayed_weight / weight
        cross_weight = fraction_a * weight_b
        pooled = np.stack(
            [
                clock_b,
                weight,
                pairs_a * decay_factor * decay_factor
                + pairs_b
                + 2 * decayed_weight * weight_b,
                x_b + dx * fraction_a,
                y_b + dy * fraction_a,
                xx_a * decay_factor + xx_b + cross_weight * dx * dx,
                yy_a * decay_factor + yy_b + cross_weight * dy * dy,
                xy_a * decay_factor + xy_b + cross_weight * dx * dy,
            ]
        )
    merged = np.where(weight_a == 0, state_b, np.where(weight_b == 0, state_a, pooled))
    return np.moveaxis(merged, 0, 2).reshape(earlier.shape)


def _results(decay_index: int) -> Column:
    state_fields = {
        name: f"_state[{decay_index * len(_STATE) + offset}]"
        for offset, name in enumerate(_STATE)
    }
    sql_template = """IF({weight} > 0, struct(
        {mean_x} AS mean,
        try_divide({xx} * {weight}, {weight_pairs}) AS variance,
        try_divide({xy} * {weight}, {weight_pairs}) AS covariance,
        try_divide({xy}, sqrt({xx}) * sqrt({yy})) AS correlation), NULL)"""
    return F.expr(sql_template.format(**state_fields))
