"""Merge and align DataFrames on join keys. Joins are null-safe: unlike in SQL, null keys match each other."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.functions.clock import format_timestamp_micros
from haulwire.functions.columns import ColumnOrName, all_of, first_matching_label
from haulwire.operators.hot_keys import SALT, find_hot_keys
from haulwire.operators.lookups import join_lookup
from haulwire.operators.measures import Nearest
from haulwire.operators.series import Series
from haulwire.operators.sizing import materialize_if_large

LEFT_ONLY = "left_only"
RIGHT_ONLY = "right_only"
BOTH = "both"
_MERGE_KINDS = ("1:1", "1:m", "m:1", "m:m")
# The sides whose unmatched rows each join type preserves.
_PRESERVED_SIDES = {
    "inner": [],
    "left": ["left"],
    "right": ["right"],
    "outer": ["left", "right"],
}


class CardinalityError(ValueError):
    """Raised when a join side declared unique has duplicate keys."""


def align(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "outer"
) -> DataFrame:
    """Join on ``keys``, packing the other columns into ``left`` and ``right`` structs (null for a missing side)."""

    def pack_columns(df: DataFrame, side: str) -> DataFrame:
        values = F.struct(*(name for name in df.columns if name not in keys))
        return df.select(
            *(F.col(key).alias(f"_{side}_{key}") for key in keys), values.alias(side)
        )

    join_condition = all_of(
        F.equal_null(f"_left_{key}", f"_right_{key}") for key in keys
    )
    joined_df = pack_columns(left, "left").join(
        pack_columns(right, "right"), join_condition, how
    )
    return joined_df.select(
        *(F.coalesce(f"_left_{key}", f"_right_{key}").alias(key) for key in keys),
        "left",
        "right",
    )


def outer_join_all(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join any number of DataFrames in a single shuffle. Each must be unique on ``keys``."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    value_columns = [name for df in dfs for name in df.columns if name not in keys]
    if len(set(value_columns)) < len(value_columns):
        raise ValueError(
            f"the tables may share no column but their keys, got {value_columns}"
        )
    return union_df.groupBy(*keys).agg(
        *(F.any_value(name, True).alias(name) for name in value_columns)
    )


def reindex(df: DataFrame, index: DataFrame, **fill_values: object) -> DataFrame:
    """Return one row per ``index`` row, using ``fill_values`` only for rows missing from ``df``.

    ``df`` must be unique on the columns of ``index``.
    """
    aligned_df = align(
        index.withColumn("_wanted", F.lit(True)), df, index.columns, "left"
    )
    values = (
        F.when(F.isnull("right"), fill_values.get(name))
        .otherwise(F.col("right")[name])
        .alias(name)
        for name in df.columns
        if name not in index.columns
    )
    return aligned_df.select(*index.columns, *values)


def merge(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    suffixes: tuple[str, str] = ("_x", "_y"),
    indicator: str | None = None,
    validate: str | None = None,
) -> DataFrame:
    """Run an inner, left, right or outer join that handles hot keys on either side. Both inputs should be reusable.

    Overlapping non-key columns get ``suffixes``. ``indicator`` names a column that records each row's source.
    ``validate`` ("1:1", "1:m", "m:1") raises :class:`CardinalityError` if a side marked 1 has duplicate keys.
    """
    if how not in _PRESERVED_SIDES:
        raise ValueError(f"how must be one of {list(_PRESERVED_SIDES)}, not {how!r}")
    if validate is not None:
        _validate_cardinality(left, right, keys, validate)
    aligned_df = _align_skewed(left, right, keys, how)
    shared_columns = set(left.columns) & set(right.columns)
    columns = [
        F.col(side)[name].alias(name + suffix if name in shared_columns else name)
        for side, df, suffix in zip(("left", "right"), (left, right), suffixes)
        for name in df.columns
        if name not in keys
    ]
    if indicator:
        columns.append(
            first_matching_label(
                {LEFT_ONLY: F.isnull("right"), RIGHT_ONLY: F.isnull("left")}, BOTH
            ).alias(indicator)
        )
    return aligned_df.select(*keys, *columns)


def _align_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Like :func:`align`, but salt hot keys. Salting replicates rows, so unmatched rows need separate anti joins."""
    packed_dfs = {
        side: df.select(*keys, F.struct(*df.drop(*keys).columns).alias(side))
        for side, df in (("left", left), ("right", right))
    }
    hot_keys = {
        side: find_hot_keys(df, keys, spread_by=side) for side, df in packed_dfs.items()
    }
    if not any(hot_keys.values()):
        return align(left, right, keys, how)

    salted_dfs = hot_keys["right"].salt(packed_dfs["right"], packed_dfs["left"])
    salted_right_df, replicated_left_df = (
        df.withColumnRenamed(SALT, "_piece") for df in salted_dfs
    )
    matched_df = join_lookup(
        replicated_left_df,
        salted_right_df,
        [*keys, "_piece"],
        "inner",
        match_nulls=True,
        hot=hot_keys["left"],
    )
    aligned_df = matched_df.drop("_piece")
    for side in _PRESERVED_SIDES[how]:
        other_keys_df = (right if side == "left" else left).select(*keys).distinct()
        unmatched_df = join_lookup(
            packed_dfs[side],
            other_keys_df,
            keys,
            "left_anti",
            match_nulls=True,
            hot=hot_keys[side],
        )
        aligned_df = aligned_df.unionByName(unmatched_df, allowMissingColumns=True)
    return aligned_df


def profile_join_cardinality(
    left_keys_df: DataFrame, right_keys_df: DataFrame
) -> DataFrame:
    """Profile the cardinality of a join from each side's key columns, without running the join.

    Return one row with the number of duplicated keys per side, the ``merge_kind`` and the inner join's row count.
    """
    keys = left_keys_df.columns
    union_df = left_keys_df.withColumn("_left", F.lit(True)).union(
        right_keys_df.withColumn("_left", F.lit(False))
    )
    counts_df = union_df.groupBy(*keys).agg(
        F.count_if("_left").alias("_l"), F.count_if(~F.col("_left")).alias("_r")
    )
    totals_df = counts_df.selectExpr(
        "count_if(_l > 1) AS left_repeated",
        "count_if(_r > 1) AS right_repeated",
        "nvl(sum(_l * _r), 0) AS inner_rows",
    )
    merge_kind_expr = "concat(IF(left_repeated > 0, 'm', '1'), ':', IF(right_repeated > 0, 'm', '1')) AS merge_kind"
    return totals_df.selectExpr(
        "left_repeated", "right_repeated", merge_kind_expr, "inner_rows"
    )


def _validate_cardinality(
    left: DataFrame, right: DataFrame, keys: Sequence[str], expected: str
) -> None:
    if expected not in _MERGE_KINDS:
        raise ValueError(f"validate must be one of {_MERGE_KINDS}, not {expected!r}")
    actual = (
        profile_join_cardinality(left.select(*keys), right.select(*keys))
        .first()
        .merge_kind
    )
    if any(
        expected_side == "1" and actual_side == "m"
        for expected_side, actual_side in zip(expected, actual)
    ):
        raise CardinalityError(f"the merge on {list(keys)} is {actual}, not {expected}")


def merge_ordered(
    left: DataFrame, right: DataFrame, by: Sequence[str], on: str
) -> DataFrame:
    """Outer join two series and forward-fill each side's missing rows. Both must be unique on ``by`` and ``on``."""
    timeline = Series(materialize_if_large(align(left, right, [*by, on])), by, [on])
    filled_df = timeline.with_columns(
        last_left=Nearest("left"), last_right=Nearest("right")
    )
    return filled_df.select(*by, on, "last_left.*", "last_right.*")


def patched(name: str) -> Column:
    """Return the left value of an aligned row, falling back to the right value if it is null."""
    return F.coalesce(F.col("left")[name], F.col("right")[name])


def updated(name: str) -> Column:
    """Return the right value of an aligned row, falling back to the left value. Right-only keys yield null."""
    return F.when(
        F.isnotnull("left"), F.coalesce(F.col("right")[name], F.col("left")[name])
    )


def fill_one_sided_null(
    left: ColumnOrName, right: ColumnOrName, fill_value: Column
) -> tuple[Column, Column]:
    """Return both operands, replacing a null with ``fill_value`` unless both are null."""
    return (
        F.coalesce(left, F.when(F.isnotnull(right), fill_value)),
        F.coalesce(right, F.when(F.isnotnull(left), fill_value)),
    )


def compare_cells(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per changed cell, with values as strings, for keys with exactly one distinct row on each side."""

    def get_unambiguous_rows(df: DataFrame, side: str) -> DataFrame:
        row = F.struct(*(name for name in old_df.columns if name not in keys))
        min_max_df = df.groupBy(*keys).agg(
            F.min(row).alias(side), F.max(row).alias("_greatest")
        )
        return min_max_df.where(F.col(side) == F.col("_greatest")).drop("_greatest")

    def diff_cell(name: str, data_type: str) -> Column:
        old_value = F.col("old")[name]
        new_value = F.col("new")[name]
        formatted = [
            (
                format_timestamp_micros(value)
                if data_type == "timestamp"
                else value.cast("string")
            )
            for value in (old_value, new_value)
        ]
        diff = F.struct(
            F.lit(name).alias("column_name"),
            formatted[0].alias("old_value"),
            formatted[1].alias("new_value"),
        )
        return F.when(~old_value.eqNullSafe(new_value), diff)

    changed_df = (
        get_unambiguous_rows(old_df, "old")
        .join(get_unambiguous_rows(new_df, "new"), list(keys))
        .where(F.col("old") != F.col("new"))
    )
    diffs = F.array(
        *(
            diff_cell(name, data_type)
            for name, data_type in old_df.dtypes
            if name not in keys
        )
    )
    return changed_df.select(*keys, F.inline(F.array_compact(diffs)))
