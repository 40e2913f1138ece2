"""Column profiles, frequency tables and other summaries that require multiple aggregations."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.functions.clock import floor_div
from haulwire.functions.numbers import finite
from haulwire.operators.lookups import with_group_aggregates
from haulwire.operators.measures import Extent, count_rows
from haulwire.operators.quantiles import bracket, interpolate, cumulative_value_counts
from haulwire.operators.series import Series
from haulwire.operators.sizing import materialize_if_large
from haulwire.sources.tables import create_literal_df

# Builds an aggregate over a group's sorted values from the value, its zero-based position and the group size.
OrderedAggregate = Callable[[Column, Column, Column], Column]

# 2^14 buckets give a standard error of 0.8 %.
_SKETCH_BITS = 14


def profile_numeric_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each column's finite values.

    Columns with no finite values are omitted.
    """
    finite_df = rows.select(*(finite(name).alias(name) for name in columns))
    unpivoted_df = finite_df.unpivot([], list(columns), "column_name", "value")
    stats_df = (
        unpivoted_df.dropna()
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("sample_std"),
            F.min("value").alias("smallest"),
            F.max("value").alias("largest"),
        )
    )
    quartiles = {"p25": 1, "p50": 2, "p75": 3}
    brackets_df = (
        cumulative_value_counts(unpivoted_df, ["column_name"], "value")
        .groupBy("column_name")
        .agg(
            *(
                bracket("value", quartile, 4).alias(name)
                for name, quartile in quartiles.items()
            )
        )
    )
    quartile_cols = (interpolate(name).alias(name) for name in quartiles)
    return stats_df.join(brackets_df, "column_name").select(
        *stats_df.columns[:-1], *quartile_cols, "largest"
    )


def profile_string_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, distinct count and mode (smallest on a tie), omitting all-null columns."""
    unpivoted_df = (
        rows.select(*columns)
        .unpivot([], list(columns), "column_name", "value")
        .dropna()
    )
    return (
        unpivoted_df.groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n"),
            F.count("*").alias("distinct_count"),
            F.min_by("value", F.struct(-F.col("count"), "value")).alias("top_value"),
            F.max("count").alias("top_count"),
        )
    )


def profile(
    rows: DataFrame, numeric_cols: Sequence[str], string_cols: Sequence[str]
) -> DataFrame:
    """Profile numeric and string columns, one row each, including columns with no values."""
    column_names_df = create_literal_df(
        rows.sparkSession,
        [(name,) for name in (*numeric_cols, *string_cols)],
        "column_name string",
    )
    profiles_df = profile_numeric_columns(rows, numeric_cols).unionByName(
        profile_string_columns(rows, string_cols), allowMissingColumns=True
    )
    distinct_count = F.coalesce(
        "distinct_count", F.when(F.col("column_name").isin(list(string_cols)), 0)
    )
    return (
        column_names_df.join(profiles_df, "column_name", "left")
        .fillna(0, ["n"])
        .withColumn("distinct_count", distinct_count)
    )


def value_counts(
    rows: DataFrame, keys: Sequence[str], value: str, *, keep_nulls: bool = False
) -> DataFrame:
    """Return each value's ``row_count``, ``share`` and ``is_mode`` flag per key. All tied modes are flagged."""
    selected_df = rows.select(*keys, value)
    counts_df = (
        (selected_df if keep_nulls else selected_df.dropna())
        .groupBy(*keys, value)
        .agg(F.count("*").alias("row_count"))
    )
    group_aggs = {"_total": F.sum("row_count"), "_highest": F.max("row_count")}
    return with_group_aggregates(
        materialize_if_large(counts_df),
        keys,
        spread_by=value,
        match_nulls=True,
        **group_aggs,
    ).select(
        *counts_df.columns,
        (F.col("row_count") / F.col("_total")).alias("share"),
        (F.col("row_count") == F.col("_highest")).alias("is_mode"),
    )


def approximate_distinct(
    rows: DataFrame, value: str, grains: Mapping[str, Column]
) -> DataFrame:
    """Return the exact ``row_count`` and a distinct count ``estimate`` per ``grain`` and non-null ``group_value``.

    HyperLogLog sketches are built once at the finest grain, then merged for the coarser grains.
    """
    # Hash the value first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(value), _SKETCH_BITS)
    sketches_df = (
        rows.where(F.isnotnull(value))
        .groupBy(*(expr.alias(grain) for grain, expr in grains.items()))
        .agg(F.count("*").alias("_rows"), sketch.alias("_sketch"))
    )
    unpivoted_df = sketches_df.unpivot(
        ["_rows", "_sketch"], list(grains), "grain", "group_value"
    ).dropna()
    return unpivoted_df.groupBy("grain", "group_value").agg(
        F.sum("_rows").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias("estimate"),
    )


def aggregate_sorted(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    tie_break: str,
    **aggregates: OrderedAggregate,
) -> DataFrame:
    """Apply custom aggregates to each key's sorted non-null values without loading a whole group into one task."""
    non_null_df = rows.select(*keys, value, tie_break).where(F.isnotnull(value))
    ranked_df = Series(non_null_df, keys, [value, tie_break]).with_columns(
        _position=count_rows(extent=Extent.BEFORE), _size=count_rows(extent=Extent.ALL)
    )
    agg_args = F.col(value), F.col("_position"), F.col("_size")
    return ranked_df.groupBy(*keys).agg(
        *(agg_func(*agg_args).alias(name) for name, agg_func in aggregates.items())
    )


def trimmed_mean(percent: int) -> OrderedAggregate:
    """Build a mean that excludes the lowest and highest ``percent`` of values, rounding the trim count down."""

    def aggregate(value: Column, position: Column, group_size: Column) -> Column:
        trim_count = floor_div(group_size * percent, 100)
        return F.avg(
            F.when(
                (position >= trim_count) & (position < group_size - trim_count),
                value.cast("double"),
            )
        )

    return aggregate
