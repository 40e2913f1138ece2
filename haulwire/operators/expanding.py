"""Expanding-window statistics that need more than a cumulative sum: skewness, kurtosis and exact quantiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from haulwire.functions.columns import any_of
from haulwire.functions.vectors import from_matrix
from haulwire.operators.block_tasks import map_blocks
from haulwire.operators.blocks import BLOCK, SPLIT_GROUP, complete_grid
from haulwire.operators.quantiles import make_bracket, interpolate
from haulwire.operators.scans import scan
from haulwire.operators.series import IS_HALO, Series
from haulwire.sources.storage import materialize


def expanding_shape(series: Series, value: Column) -> DataFrame:
    """Add the expanding count ``n`` and the bias-corrected skewness ``skew`` and excess kurtosis ``kurt``.

    Skewness and kurtosis are null while all values are equal.
    """
    zero = F.lit(0.0)
    row_state = F.array(
        value.isNotNull().cast("double"),
        F.coalesce(value.cast("double"), zero),
        zero,
        zero,
        zero,
    )
    n, _, m2, m3, m4 = (F.col("_moments")[index] for index in range(5))
    skew = n * F.sqrt(n - 1) / (n - 2) * m3 / m2**1.5
    kurt = (n - 1) / ((n - 2) * (n - 3)) * (n * (n + 1) * m4 / m2**2 - 3 * (n - 1))
    return scan(series, "_moments", row_state, _merge_moments).select(
        *series.columns,
        n.cast("bigint").alias("n"),
        F.when((n >= 3) & (m2 > 0), skew).alias("skew"),
        F.when((n >= 4) & (m2 > 0), kurt).alias("kurt"),
    )


def _merge_moments(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Merge the counts, means and central moment sums of two states by recentring both on their combined mean."""
    count = earlier[:, 0] + later[:, 0]
    mean = earlier[:, 1] + (later[:, 1] - earlier[:, 1]) * (
        later[:, 0] / np.maximum(count, 1)
    )

    def shift_moments(state: np.ndarray) -> np.ndarray:
        n, local_mean, m2, m3, m4 = state.T
        delta = local_mean - mean
        return np.column_stack(
            [
                m2 + n * delta**2,
                m3 + 3 * delta * m2 + n * delta**3,
                m4 + 4 * delta * m3 + 6 * delta**2 * m2 + n * delta**4,
            ]
        )

    return np.column_stack([count, mean, shift_moments(earlier) + shift_moments(later)])


def expanding_quantile(
    series: Series,
    value: Column,
    quantile: Fraction,
    output_col: str,
    interpolation: str = "linear",
) -> DataFrame:
    """Add ``output_col``, the exact quantile of the finite ``value`` over the current and all preceding rows."""
    brackets_df = expanding_brackets(series, value, F.lit(1), {output_col: quantile})
    return brackets_df.select(
        *series.columns, interpolate(output_col, interpolation).alias(output_col)
    )


def expanding_brackets(
    series: Series, value: Column, weight: Column, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Add the expanding count ``_size`` and a :func:`~haulwire.operators.quantiles.make_bracket` column per quantile.

    A row's ``weight`` is 1 to add its value, 0 to ignore it, or -1 to retract an earlier occurrence. Within a block, a
    quantile can move past at most as many earlier values as the block has rows. Each block receives only those
    candidates, plus counts of the earlier values in between, and is then processed independently.
    """
    weight = F.when(value.isNotNull(), weight).otherwise(0).cast("bigint")
    helper_cols = {
        "_value": value.cast("double"),
        "_copies": weight,
        IS_HALO: F.lit(False),
    }
    df = series.rows.withColumns(helper_cols)
    probs = list(quantiles.values())
    if series.cuts:
        carry_in_df = _carry_in_values(
            series.cut_rows.withColumns(helper_cols), series.keys, probs
        )
        df = df.unionByName(carry_in_df, allowMissingColumns=True)

    def compute_order_statistics(table: pa.Table, start_mask: np.ndarray) -> pa.Table:
        values = table["_value"].fill_null(0.0).to_numpy()
        weights = table["_copies"].to_numpy()
        ends = np.arange(len(table)) + 1
        starts = np.maximum.accumulate(np.where(start_mask, ends - 1, 0))
        prefix_sums = np.concatenate([[0], np.cumsum(weights)])
        sizes = prefix_sums[ends] - prefix_sums[starts]
        ranks = [
            sign * (sign * (sizes - 1) * q.numerator // q.denominator)
            for q in probs
            for sign in (1, -1)
        ]
        bounds = from_matrix(
            kth_smallest(values, weights, starts, ends, np.stack(ranks)).T
        )
        result = table.drop_columns(["_value", "_copies", IS_HALO]).append_column(
            "_size", pa.array(sizes)
        )
        return result.append_column("_found", bounds).filter(~table[IS_HALO].to_numpy())

    schema = (
        df.select(*series.columns)
        .schema.add("_size", "long")
        .add("_found", ArrayType(DoubleType()))
    )
    bounds_df = map_blocks(
        series, df, [*series.columns, *helper_cols], compute_order_statistics, schema
    )
    size, bounds = F.col("_size"), F.col("_found")
    brackets = (
        F.when(size > 0, make_bracket(bounds[2 * i], bounds[2 * i + 1], size, q))
        for i, q in enumerate(probs)
    )
    return bounds_df.withColumns(dict(zip(quantiles, brackets))).drop("_found")


def kth_smallest(
    values: np.ndarray,
    weights: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    ranks: np.ndarray,
) -> np.ndarray:
    """Return the value at each zero-based rank within its index range, using a vectorized wavelet matrix query."""
    distinct, codes = np.unique(values, return_inverse=True)
    result_codes = np.zeros_like(ranks)
    for bit in reversed(range((len(distinct) - 1).bit_length())):
        is_zero = (codes >> bit) & 1 == 0
        zero_counts, zero_weights = (
            np.concatenate([[0], np.cumsum(arr)])
            for arr in (is_zero, is_zero * weights)
        )
        weight_below = zero_weights[ends] - zero_weights[starts]
        is_set = ranks >= weight_below
        ranks = ranks - weight_below * is_set
        result_codes = 2 * result_codes + is_set
        starts, ends = (
            np.where(is_set, zero_counts[-1] + i - zero_counts[i], zero_counts[i])
            for i in (starts, ends)
        )
        codes, weights = (
            np.concatenate([arr[is_zero], arr[~is_zero]]) for arr in (codes, weights)
        )
    return distinct[np.minimum(result_codes, len(distinct) - 1)]


def _carry_in_values(
    split_df: DataFrame, keys: Sequence[str], quantiles: Sequence[Fraction]
) -> DataFrame:
    """Return the candidate values each block needs from preceding blocks, with their counts in ``_copies``.

    Each value band outside the block's candidate range is collapsed into one row. The returned rows have no ordering
    columns, so they sort before the block's own rows.
    """
    group_cols = [*keys, "_series"]
    weight_sum = F.sum("_copies").alias("_copies")
    source_df = split_df.withColumnsRenamed({SPLIT_GROUP: "_series", BLOCK: "_source"})
    update_count = F.sum(F.abs("_copies")).alias("_moves")
    value_counts_df = materialize(
        source_df.groupBy(*group_cols, "_source", "_value").agg(
            weight_sum, update_count
        )
    )
    # A series without keys is split even if it is small. That matters because a band is replicated to many blocks.
    banded_df = Series(
        value_counts_df, [], ["_series", "_value"]
    ).rows.withColumnRenamed(BLOCK, "_band")
    agg_exprs = (
        weight_sum,
        F.sum("_moves").alias("_moves"),
        F.min("_value").alias("_value"),
    )
    cells_df = materialize(
        banded_df.groupBy(*group_cols, "_band", "_source").agg(*agg_exprs)
    )
    grid_df = materialize(_prior_bands_per_block(cells_df, group_cols, quantiles))

    targets_df = (
        grid_df.where("_in_reach")
        .groupBy("_series", "_band")
        .agg(F.collect_list(BLOCK).alias("_blocks"))
    )
    # Most blocks need the same band. Joining on band and source spreads its replication across tasks to avoid skew.
    routing_df = cells_df.select("_series", "_band", "_source").join(
        targets_df, ["_series", "_band"]
    )
    replicated_df = banded_df.join(
        routing_df, ["_series", "_band", "_source"]
    ).withColumn(BLOCK, F.explode("_blocks"))
    collapsed_df = grid_df.where("NOT _in_reach")
    carry_in_df = replicated_df.where(F.col("_source") < F.col(BLOCK)).unionByName(
        collapsed_df, allowMissingColumns=True
    )
    return (
        carry_in_df.groupBy(*keys, BLOCK, "_value")
        .agg(weight_sum, F.lit(True).alias(IS_HALO))
        .where("_copies != 0")
    )


def _prior_bands_per_block(
    cells_df: DataFrame, group_cols: list[str], quantiles: Sequence[Fraction]
) -> DataFrame:
    """Summarize the preceding blocks' values for each block and value band.

    ``_copies`` is the band's count in preceding blocks, ``_value`` is its minimum, and ``_in_reach`` flags bands that
    may contain one of the block's quantiles.
    """
    grid_df = complete_grid(
        cells_df.withColumnRenamed("_source", BLOCK),
        group_cols,
        "_band",
        BLOCK,
        "_copies",
        "_moves",
    )
    min_df = cells_df.groupBy("_series", "_band").agg(F.min("_value").alias("_value"))
    prior_window = (
        Window.partitionBy("_series", "_band")
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = Window.partitionBy(BLOCK)
    weight_sum = F.sum("_copies")
    cum_weight = weight_sum.over(block_window.orderBy("_band"))
    margin = F.sum("_moves").over(block_window) + 2
    target_ranks = (float(q) * weight_sum.over(block_window) for q in quantiles)
    in_range = any_of(
        (cum_weight >= r - margin) & (cum_weight - F.col("_copies") <= r + margin)
        for r in target_ranks
    )
    prior_df = grid_df.join(min_df, ["_series", "_band"]).withColumn(
        "_copies", F.zeroifnull(weight_sum.over(prior_window))
    )
    return prior_df.withColumn("_in_reach", in_range).where(F.col("_copies") > 0)
