"""Exact covariance and Pearson, Spearman and Kendall correlation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulwire.functions.numbers import finite
from haulwire.functions.statistics import correlation
from haulwire.operators.block_tasks import map_blocks
from haulwire.operators.blocks import BLOCK, complete_grid
from haulwire.operators.hot_keys import find_hot_keys
from haulwire.operators.lookups import join_lookup
from haulwire.operators.measures import Sum
from haulwire.operators.series import Series
from haulwire.operators.sets import stack_tables
from haulwire.operators.sizing import materialize_if_large
from haulwire.sources.storage import materialize
from haulwire.sources.tables import create_literal_df


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return covariance and correlations per ordered column pair, using the ``n`` rows where both are finite.

    Any other columns in ``df``, such as an id, help to salt hot keys when values are skewed.
    """
    numeric_df = df.select(
        *(finite(name).alias(name) for name in columns),
        F.hash(*df.columns).alias("_row"),
    )
    ranks_df = materialize_if_large(_pairwise_ranks(numeric_df.drop("_row")))
    ranked_df = numeric_df
    for name in columns:
        lookup_df = ranks_df.where(F.col("name") == name).selectExpr(
            f"value AS `{name}`", f"ranks AS `_ranks_{name}`"
        )
        ranked_df = join_lookup(
            ranked_df,
            lookup_df,
            [name],
            hot=find_hot_keys(numeric_df, [name], spread_by="_row"),
        )
    pairs = list(combinations_with_replacement(columns, 2))
    pair_exprs = (
        f"struct('{x}' AS x_name, '{y}' AS y_name, `{x}` AS x, `{y}` AS y,"
        f" `_ranks_{x}`.`{y}` AS x_rank, `_ranks_{y}`.`{x}` AS y_rank)"
        for x, y in pairs
    )
    exploded_df = ranked_df.selectExpr(f"inline(array({', '.join(pair_exprs)}))")
    all_pairs_df = create_literal_df(
        df.sparkSession, pairs, "x_name string, y_name string"
    )
    upper_triangle_df = (
        exploded_df.unionByName(all_pairs_df, allowMissingColumns=True)
        .groupBy("x_name", "y_name")
        .agg(
            F.regr_count("y", "x").alias("n"),
            F.covar_samp("x", "y").alias("covariance"),
            correlation("x", "y").alias("pearson"),
            correlation("x_rank", "y_rank").alias("spearman"),
        )
    )
    mirror_expr = "inline(array_distinct(array(struct(x_name, y_name), struct(y_name AS x_name, x_name AS y_name))))"
    return upper_triangle_df.selectExpr(
        mirror_expr, "n", "covariance", "pearson", "spearman"
    )


def _pairwise_ranks(df: DataFrame) -> DataFrame:
    """Return average ranks per column ``name`` and distinct ``value``, over each column pair's complete rows."""
    columns = df.columns
    unpivoted_df = df.withColumn("row", F.struct(*columns)).unpivot(
        ["row"], columns, "name", "value"
    )
    count_exprs = (
        F.count(F.col("row")[other]).alias(f"copies_{index}")
        for index, other in enumerate(columns)
    )
    counts_df = (
        unpivoted_df.where(F.isnotnull("value"))
        .groupBy("name", "value")
        .agg(*count_exprs)
    )
    cumulative_df = Series(
        materialize_if_large(counts_df), ["name"], ["value"]
    ).with_columns(
        **{f"through_{index}": Sum(f"copies_{index}") for index in range(len(columns))}
    )
    rank_exprs = (
        f"through_{index} - (copies_{index} - 1) / 2 AS `{other}`"
        for index, other in enumerate(columns)
    )
    return cumulative_df.selectExpr(
        "name", "value", f"struct({', '.join(rank_exprs)}) AS ranks"
    )


def kendall_tau(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Compute ``n``, ``concordant`` and ``discordant`` pair counts and ``tau_b`` per key, without enumerating pairs.

    A pair is discordant if and only if sorting by (x, y) and by (y, x) puts it in opposite orders. Both orderings are
    split into blocks, and each pair is counted at the first stage that contains both its points: a block of the first
    ordering, a block of the second, or the coarse grid of blocks. The remaining untied pairs are concordant.
    """
    complete_df = df.select(*keys, F.col(x).alias("x"), F.col(y).alias("y")).dropna(
        subset=["x", "y"]
    )
    points_df = materialize(
        complete_df.groupBy(*keys, "x", "y").agg(F.count("*").alias("copies"))
    )
    by_x = Series(points_df, keys, ["x", "y"])
    by_y = Series(
        by_x.rows.select(*points_df.columns, F.col(BLOCK).alias("x_block")),
        keys,
        ["y", "x"],
    )
    y_rank = F.dense_rank().over(by_x.block_window.orderBy("y"))
    discordant_df = _inversions_in_blocks(by_x, by_x.rows.withColumn("level", y_rank))
    if by_x.cuts:
        discordant_df = discordant_df.union(
            _inversions_in_blocks(by_y, by_y.rows.withColumn("level", F.col("x_block")))
        )
        discordant_df = discordant_df.union(_inversions_between_blocks(by_y))

    def count_tied_pairs(*tie_cols: str) -> DataFrame:
        return (
            points_df.groupBy(*keys, *tie_cols)
            .agg(_pairs(F.sum("copies")).alias("amount"))
            .drop(*tie_cols)
        )

    components = {
        "n": points_df.select(*keys, F.col("copies").alias("amount")),
        "tied_x": count_tied_pairs("x"),
        "tied_y": count_tied_pairs("y"),
        "tied_both": points_df.select(*keys, _pairs(F.col("copies")).alias("amount")),
        "discordant": discordant_df,
    }
    sum_exprs = (
        F.sum(F.when(F.col("part") == name, F.col("amount"))).alias(name)
        for name in components
    )
    totals_df = (
        stack_tables(components, "part")
        .groupBy(*keys)
        .agg(*sum_exprs)
        .withColumn("pairs", _pairs(F.col("n")))
    )
    return totals_df.select(
        *keys,
        "n",
        F.expr("pairs - tied_x - tied_y + tied_both - discordant AS concordant"),
        "discordant",
        F.expr(
            "try_divide(concordant - discordant, sqrt(double(pairs - tied_x) * (pairs - tied_y))) AS tau_b"
        ),
    )


def _pairs(count: Column) -> Column:
    return F.shiftright(count * (count - 1), 1)


def weighted_inversion_counts(levels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return, for each item, the total weight of preceding items with a higher level, using an MSD radix sort."""
    result = np.zeros(len(levels), dtype=np.int64)
    order = np.arange(len(levels))
    for bit in reversed(range(int(levels.max()).bit_length())):
        prefixes = levels[order] >> bit
        is_set = (prefixes & 1).astype(bool)
        set_weights = np.where(is_set, weights[order], 0)
        preceding_weight = np.cumsum(set_weights) - set_weights
        group_start_mask = np.diff(prefixes >> 1, prepend=-1) != 0
        within_group = preceding_weight - np.maximum.accumulate(
            np.where(group_start_mask, preceding_weight, 0)
        )
        result[order[~is_set]] += within_group[~is_set]
        order = np.concatenate([order[~is_set], order[is_set]])
    return result


def _inversions_in_blocks(series: Series, df: DataFrame) -> DataFrame:
    """Count inversions per block: pairs of rows where the earlier row has the higher integer ``level``."""

    def count_inversions(table: pa.Table, start_mask: np.ndarray) -> pa.Table:
        levels = table["level"].to_numpy().astype(np.int64)
        weights = table["copies"].to_numpy()
        # Offset each block's levels above those of preceding blocks so that no inversion spans two blocks.
        ranks = np.unique(
            np.cumsum(start_mask) * (np.ptp(levels) + 1) + levels, return_inverse=True
        )[1]
        counts = np.add.reduceat(
            weighted_inversion_counts(ranks, weights) * weights,
            np.flatnonzero(start_mask),
        )
        return (
            table.filter(start_mask)
            .append_column("amount", pa.array(counts))
            .drop_columns(["level", "copies"])
        )

    schema = df.select(*series.keys, F.lit(None).cast("bigint").alias("amount")).schema
    return map_blocks(
        series, df, [*series.keys, "level", "copies"], count_inversions, schema
    )


def _inversions_between_blocks(by_y: Series) -> DataFrame:
    """Count inversions between points that differ in both x and y block, using prefix sums over a bounded grid."""
    keys = by_y.keys
    cells_df = by_y.cut_rows.groupBy(*keys, "x_block", BLOCK).agg(
        F.sum("copies").alias("copies")
    )
    grid_df = complete_grid(
        cells_df.withColumnRenamed(BLOCK, "y_block"),
        keys,
        "x_block",
        "y_block",
        "copies",
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    higher_y_window = (
        Window.partitionBy(*keys, "x_block")
        .orderBy(F.desc("y_block"))
        .rowsBetween(*preceding_frame)
    )
    lower_x_window = (
        Window.partitionBy(*keys, "y_block")
        .orderBy("x_block")
        .rowsBetween(*preceding_frame)
    )
    cumulative_df = grid_df.withColumn("higher", F.sum("copies").over(higher_y_window))
    return cumulative_df.select(
        *keys, (F.col("copies") * F.sum("higher").over(lower_x_window)).alias("amount")
    )
