"""Binning and histograms. Decimal and integer values are compared with bin edges exactly."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.functions.clock import floor_div
from haulwire.functions.columns import ColumnOrName, as_column
from haulwire.functions.numbers import finite, is_finite
from haulwire.operators.hot_keys import find_hot_keys
from haulwire.operators.lookups import join_lookup
from haulwire.operators.quantiles import (
    bracket,
    interpolate,
    quantile_brackets,
    cumulative_value_counts,
)
from haulwire.operators.sizing import materialize_if_large, get_shuffle_partitions
from haulwire.sources.storage import materialize

# Standard estimators for the number of equal-width bins, using the count, range, standard deviation and IQR.
BIN_COUNT_RULES = {
    "square_root": "sqrt(n)",
    "sturges": "log2(n) + 1",
    "rice": "2 * cbrt(n)",
    "scott": "try_divide(span, deviation * cbrt(24 * sqrt(pi()) / n))",
    "freedman_diaconis": "try_divide(span * cbrt(n), 2 * iqr)",
}


def cut(
    value: ColumnOrName,
    edges: Sequence,
    *,
    right: bool = True,
    include_outer: bool = True,
) -> Column:
    """Return the zero-based bin index for strictly increasing ``edges``, or null for out-of-range values.

    Bins are right-closed if ``right`` is set, otherwise left-closed. ``include_outer`` includes both outermost edges.
    """
    if any(low >= high for low, high in zip(edges, edges[1:])):
        raise ValueError("edges must rise strictly")
    if len(edges) < 2:
        return F.lit(None).cast("int")
    value = as_column(value)
    in_range = value.between(edges[0], edges[-1])
    if not include_outer:
        in_range &= value != (edges[0] if right else edges[-1])

    def binary_search(low: int, high: int) -> Column:
        if high - low == 1:
            return F.lit(low)
        middle = (low + high) // 2
        in_lower_half = value <= edges[middle] if right else value < edges[middle]
        return F.when(in_lower_half, binary_search(low, middle)).otherwise(
            binary_search(middle, high)
        )

    return F.when(in_range, binary_search(0, len(edges) - 1))


@dataclass(frozen=True)
class DataBins:
    """Bins with edges fitted to the data. Edges and values are scaled by the number of bins to avoid division."""

    value: str
    bins: int
    scaled_quantiles: list

    @classmethod
    def fit(cls, df: DataFrame, value: str, bins: int) -> DataBins:
        """Compute the ``bins + 1`` exact quantiles of the finite values, from the minimum to the maximum."""
        quantile_rows = quantile_brackets(
            df.where(is_finite(value)), [], value, range(bins + 1), out_of=bins
        ).collect()
        brackets = (row.around for row in quantile_rows)
        return cls(
            value,
            bins,
            sorted(
                {b.lower * bins + (b.higher - b.lower) * b.remainder for b in brackets}
            ),
        )

    def equal_count(self) -> Column:
        """Return the quantile bin index, with duplicate edges dropped, or null if all values are equal."""
        return cut(F.col(self.value) * self.bins, self.scaled_quantiles)

    def equal_width(self) -> Column:
        """Return the equal-width bin index. If all values are equal, they fall in the middle bin."""
        if len(self.scaled_quantiles) < 2:
            return F.when(is_finite(self.value), (self.bins - 1) // 2)
        scaled_min = self.scaled_quantiles[0]
        scaled_max = self.scaled_quantiles[-1]
        edges = [
            scaled_min * (self.bins - step) + scaled_max * step
            for step in range(self.bins + 1)
        ]
        return cut(F.col(self.value) * self.bins * self.bins, edges)


@dataclass(frozen=True)
class Axis:
    """A histogram axis of equal-width, left-closed bins from ``low`` to ``high``. The last bin includes both edges."""

    column: str
    low: float
    high: float
    bins: int

    @property
    def width(self) -> float:
        """The width of one bin."""
        return (self.high - self.low) / self.bins

    def index(self) -> Column:
        """Return each row's zero-based bin index, or null for out-of-range values."""
        edges = [self.low + self.width * step for step in range(self.bins)] + [
            self.high
        ]
        return cut(self.column, edges, right=False)


def histogram(df: DataFrame, axes: Mapping[str, Axis], weight: str) -> DataFrame:
    """Compute ``row_count``, ``weight_total`` and ``density`` for every cell of an N-dimensional histogram."""
    cell_id, cell_count, indices = F.lit(0), 1, {}
    for name, axis in axes.items():
        cell_id += axis.index().cast("bigint") * cell_count
        indices[name] = (
            (floor_div(F.col("id"), cell_count) % axis.bins).cast("int").alias(name)
        )
        cell_count *= axis.bins
    entries = df.select(
        cell_id.alias("id"), F.lit(1).alias("present"), F.col(weight).alias("weight")
    )
    binned = entries.dropna(subset=["id"])
    all_cells = df.sparkSession.range(
        cell_count, numPartitions=1 + cell_count // 1_000_000
    )
    cells = (
        binned.unionByName(all_cells, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.count("present").alias("row_count"),
            F.coalesce(F.sum("weight"), F.lit(0)).alias("weight_total"),
        )
    )
    volume = math.prod(axis.width for axis in axes.values())
    density = F.try_divide("row_count", cells.agg(F.sum("row_count")).scalar() * volume)
    return cells.select(
        *indices.values(), "row_count", "weight_total", density.alias("density")
    )


def fitted_histograms(
    df: DataFrame, keys: Sequence[str], value: str, rules: Sequence[str]
) -> DataFrame:
    """Compute a histogram of finite values per key and ``BIN_COUNT_RULES`` rule, including edges and empty bins."""
    value_counts = materialize_if_large(
        cumulative_value_counts(df.select(*keys, finite(value).alias("x")), keys, "x")
    )
    n = F.sum("copies")
    offset = F.col("x") - F.col("low")
    quartiles = [interpolate(bracket("x", quartile, 4)) for quartile in (1, 3)]
    ranges = value_counts.groupBy(*keys).agg(
        F.min("x").alias("low"),
        (F.max("x") - F.min("x")).alias("span"),
        (quartiles[1] - quartiles[0]).alias("iqr"),
    )
    hot_keys = find_hot_keys(value_counts, keys, spread_by="x")
    mean, mean_square = (F.sum(F.col("copies") * offset**power) / n for power in (1, 2))
    stats = (
        join_lookup(value_counts, ranges, keys, match_nulls=True, hot=hot_keys)
        .groupBy(*ranges.columns)
        .agg(n.alias("n"), F.sqrt(F.abs(mean_square - mean * mean)).alias("deviation"))
    )
    stack_args = (
        arg
        for rule in rules
        for arg in (
            F.lit(rule),
            F.expr(f"greatest(ceil(round({BIN_COUNT_RULES[rule]}, 9)), 1)"),
        )
    )
    grids = materialize(
        stats.select(
            *keys,
            "low",
            "span",
            F.stack(F.lit(len(rules)), *stack_args).alias("rule", "bins"),
        )
    )
    bin_no = F.least(
        F.zeroifnull(F.floor(F.try_divide(offset, "span") * F.col("bins"))),
        F.col("bins") - 1,
    )
    binned = join_lookup(
        value_counts, grids, keys, match_nulls=True, hot=hot_keys
    ).withColumn("bin_no", bin_no)
    entries = binned.select(*grids.columns, "bin_no", "copies").unionByName(
        _generate_empty_bins(grids)
    )
    bin_totals = entries.groupBy(*grids.columns, "bin_no").agg(n.alias("row_count"))
    edges = [
        "low + span * bin_no / bins AS lower_edge",
        "low + span * (bin_no + 1) / bins AS upper_edge",
    ]
    return bin_totals.selectExpr(*keys, "rule", "bins", "bin_no", *edges, "row_count")


def _generate_empty_bins(grids: DataFrame, chunk_size: int = 100_000) -> DataFrame:
    """Generate zero-count bins in parallel chunks, since an extreme outlier can produce a very large number of bins."""
    last_bin = F.col("bins") - 1
    chunks = grids.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), last_bin, F.lit(chunk_size)))
    )
    bin_numbers = F.explode(
        F.sequence("bin_no", F.least(F.col("bin_no") + chunk_size - 1, last_bin))
    )
    repartitioned = chunks.repartition(get_shuffle_partitions(grids), *chunks.columns)
    return repartitioned.withColumn("bin_no", bin_numbers).withColumn(
        "copies", F.lit(0)
    )
