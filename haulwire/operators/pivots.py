"""Pivot tables and cross-tabulations with margins."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.operators.lookups import join_lookup
from haulwire.operators.measures import Extent, Sum, count_rows
from haulwire.operators.series import Series
from haulwire.operators.sizing import get_shuffle_partitions
from haulwire.sources.storage import materialize
from haulwire.sources.tables import create_literal_df


def pivot_table(
    df: DataFrame,
    index: str,
    column: str,
    levels: Mapping[str, object],
    value: Column,
    aggregate: Callable[[Column], Column] = F.avg,
    *,
    margin_label: str = "All",
    margin_column: str = "all",
) -> DataFrame:
    """Pivot to one row per ``index`` value and one column per entry of ``levels``, with row and column totals.

    ``levels`` maps output names to values of ``column``; rows with other levels or a null are dropped. Totals are
    computed from the input rows, not the cells. ``is_total`` distinguishes the total row from an identical index label.
    """
    filtered_df = (
        df.select(index, column, value.alias("_value"))
        .dropna()
        .where(F.col(column).isin(list(levels.values())))
    )
    # Add a row of nulls so that empty input still produces a total row. It does not affect the aggregates.
    padded_df = filtered_df.unionByName(
        create_literal_df(df.sparkSession, [(True,)], "_padding boolean"),
        allowMissingColumns=True,
    )
    value_col = F.col("_value")
    cells = (
        aggregate(F.when(F.col(column) == level, value_col)).alias(name)
        for name, level in levels.items()
    )
    is_total = (F.grouping(index) == 1).alias("is_total")
    pivot_df = padded_df.rollup(index).agg(
        is_total, *cells, aggregate(value_col).alias(margin_column)
    )
    index_label = F.when(F.col("is_total"), margin_label).otherwise(
        F.col(index).cast("string")
    )
    return pivot_df.withColumn(index, index_label).where(F.isnotnull(index))


def crosstab(df: DataFrame, index: str, column: str) -> DataFrame:
    """Count every combination of the two columns' values, including combinations that never occur.

    Each cell has a ``row_count``, plus ``index_total``, ``column_total`` and ``grand_total`` for normalization. The
    grid is built from the distinct labels by numbering the column labels, so the cost scales with the output size.
    """
    counts_df = materialize(
        df.select(index, column)
        .dropna()
        .groupBy(index, column)
        .agg(F.count("*").alias("row_count"))
    )
    column_totals_df = counts_df.groupBy(column).agg(
        F.sum("row_count").alias("column_total")
    )
    column_lookup_df = Series(column_totals_df, [], [column]).with_columns(
        _column_no=count_rows(), grand_total=Sum("column_total", Extent.ALL)
    )
    num_columns = column_totals_df.agg(F.count("*")).scalar()
    index_totals_df = (
        counts_df.groupBy(index)
        .agg(F.sum("row_count").alias("index_total"))
        .withColumn("_width", num_columns)
    )
    repartitioned_df = index_totals_df.repartition(get_shuffle_partitions(df), index)
    grid_df = repartitioned_df.withColumn(
        "_column_no", F.explode(F.sequence(F.lit(1), "_width"))
    )
    filled_df = (
        join_lookup(grid_df, column_lookup_df, ["_column_no"])
        .join(counts_df, [index, column], "left")
        .fillna(0, ["row_count"])
    )
    return filled_df.select(
        index, column, "row_count", "index_total", "column_total", "grand_total"
    )
