"""Rolling statistics over fixed-size row frames, expressed as measures for a series."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from haulwire.functions import statistics
from haulwire.functions.columns import ColumnOrName, as_column, let
from haulwire.functions.statistics import AggregateWrapper
from haulwire.operators.measures import FramedMeasure
from haulwire.operators.quantiles import make_bracket, interpolate


@dataclass(frozen=True)
class Rolling:
    """A window frame from row offset ``start`` to ``end``, relative to the current row.

    Nulls count toward the frame size but not toward ``min_values``. Statistics are null when the frame has fewer than
    ``min_values`` non-null values.
    """

    start: int
    end: int
    min_values: int

    @classmethod
    def trailing(
        cls, size: int, min_values: int | None = None, closed: str = "right"
    ) -> Rolling:
        """Create a trailing frame over (current row - size, current row); ``closed`` selects the inclusive bounds."""
        if closed not in ("right", "left", "both", "neither"):
            raise ValueError(f"unknown closed side {closed!r}")
        start = -size if closed in ("left", "both") else 1 - size
        return cls(
            start,
            0 if closed in ("right", "both") else -1,
            size if min_values is None else min_values,
        )

    @classmethod
    def centred(cls, size: int, min_values: int | None = None) -> Rolling:
        """Create a centred frame of ``size`` rows. For even sizes, the extra row precedes the current row."""
        return cls(
            -(size // 2), (size - 1) // 2, size if min_values is None else min_values
        )

    @classmethod
    def forward(cls, size: int, min_values: int | None = None) -> Rolling:
        """Create a forward-looking frame of ``size`` rows starting at the current row."""
        return cls(0, size - 1, size if min_values is None else min_values)

    def count(self, value: ColumnOrName) -> FramedMeasure:
        """Count the non-null values in the frame, regardless of ``min_values``."""
        return self._measure(lambda over: over(F.count(value)).cast("int"))

    def aggregate(
        self, agg_func: Callable[[ColumnOrName], Column], value: ColumnOrName
    ) -> FramedMeasure:
        """Apply any Spark aggregate, such as ``sum``, ``avg``, ``min``, ``stddev`` or a grouped-aggregate UDF."""
        return self._gated(value, lambda over: over(agg_func(value)))

    def variance(self, value: ColumnOrName, ddof: int = 1) -> FramedMeasure:
        """Compute the variance with divisor ``n - ddof``."""
        return self._gated(value, lambda over: statistics.variance(value, ddof, over))

    def standard_error(self, value: ColumnOrName) -> FramedMeasure:
        """Compute the standard error as ``stddev_samp / sqrt(n - 1)``. The grouped version divides by ``sqrt(n)``."""
        return self._gated(
            value,
            lambda over: F.sqrt(
                F.try_divide(over(F.var_samp(value)), over(F.count(value)) - 1)
            ),
        )

    def skew(self, value: ColumnOrName) -> FramedMeasure:
        """Compute the bias-corrected skewness; null if all values are equal."""
        return self._gated(
            value, lambda over: statistics.skew(value, if_constant=None, over=over)
        )

    def kurtosis(self, value: ColumnOrName) -> FramedMeasure:
        """Compute the bias-corrected excess kurtosis; null if all values are equal."""
        return self._gated(
            value,
            lambda over: statistics.excess_kurtosis(value, if_constant=None, over=over),
        )

    def covariance(self, x: ColumnOrName, y: ColumnOrName) -> FramedMeasure:
        """Compute the sample covariance over rows where both values are non-null."""
        return self._gated(
            statistics.complete_pairs(x, y)[0], lambda over: over(F.covar_samp(x, y))
        )

    def correlation(self, x: ColumnOrName, y: ColumnOrName) -> FramedMeasure:
        """Compute the Pearson correlation over rows where both values are non-null; null if either is constant."""
        return self._gated(
            statistics.complete_pairs(x, y)[0],
            lambda over: statistics.correlation(x, y, over),
        )

    def values(self, value: ColumnOrName) -> FramedMeasure:
        """Collect the frame's values into an array, oldest first, for the frame functions below or custom ones."""
        return self.aggregate(F.collect_list, value)

    def _gated(
        self, value: ColumnOrName, build_expr: Callable[[AggregateWrapper], Column]
    ) -> FramedMeasure:
        return self._measure(
            lambda over: F.when(
                over(F.count(value)) >= self.min_values, build_expr(over)
            )
        )

    def _measure(
        self, build_expr: Callable[[AggregateWrapper], Column]
    ) -> FramedMeasure:
        def over_window(window: WindowSpec) -> Column:
            frame = window.rowsBetween(self.start, self.end)
            return build_expr(lambda aggregate: aggregate.over(frame))

        return FramedMeasure(over_window, max(-self.start, 0), max(self.end, 0))


def frame_quantile(
    values: ColumnOrName, quantile: Fraction, interpolation: str = "linear"
) -> Column:
    """Compute an exact quantile of a frame's values."""
    sorted_values = F.sort_array(values)
    position = (F.size(values) - 1) * quantile.numerator / quantile.denominator
    lower, higher = (
        F.get(sorted_values, round_func(position).cast("int"))
        for round_func in (F.floor, F.ceil)
    )
    return interpolate(
        make_bracket(lower, higher, F.size(values), quantile), interpolation
    )


def convolution(value: ColumnOrName, kernel: Sequence[float]) -> FramedMeasure:
    """Compute the convolution centred on each row, zero-padding the series; null if the frame contains a null."""
    lookahead = (len(kernel) - 1) // 2

    def over_window(window: WindowSpec) -> Column:
        return sum(
            F.lag(value, lag, 0).over(window) * float(weight)
            for lag, weight in enumerate(kernel, start=-lookahead)
        )

    return FramedMeasure(over_window, len(kernel) - 1 - lookahead, lookahead)


def convolve(values: ColumnOrName, kernel: Sequence[float]) -> Column:
    """Compute the convolution at the frame's last row. The first kernel weight applies to the latest value."""
    values = as_column(values)
    return sum(
        F.try_element_at(values, F.lit(-i)) * float(weight)
        for i, weight in enumerate(kernel, start=1)
    )


def frame_mean(values: ColumnOrName, weights: Sequence[float]) -> Column:
    """Compute the weighted mean of a full frame, with ``weights`` ordered oldest first."""
    return convolve(values, list(weights)[::-1]) / float(sum(weights))


def frame_variance(
    values: ColumnOrName, weights: Sequence[float], ddof: int = 1
) -> Column:
    """Compute the weighted mean squared deviation of a full frame of ``n`` rows, scaled by ``n / (n - ddof)``."""

    def variance_about(mean: Column) -> Column:
        return let(
            F.transform(values, lambda value: (value - mean) ** 2),
            lambda squares: frame_mean(squares, weights),
        )

    return let(frame_mean(values, weights), variance_about) * (
        len(weights) / (len(weights) - ddof)
    )


def gaussian_taper(size: int, deviation: float) -> list[float]:
    """Return Gaussian window weights; ``deviation`` is the standard deviation in rows."""
    return np.exp(-0.5 * ((np.arange(size) - (size - 1) / 2) / deviation) ** 2).tolist()


def taper(window_type: str, size: int) -> list[float]:
    """Return the weights of a symmetric smoothing window: triangular, hamming, hanning, blackman or bartlett."""
    if window_type == "triangular":
        return [(size - abs(2 * i - size + 1) + size % 2) / 2 for i in range(size)]
    window_funcs = {
        "hamming": np.hamming,
        "hanning": np.hanning,
        "blackman": np.blackman,
        "bartlett": np.bartlett,
    }
    return window_funcs[window_type](size).tolist()
