"""Deduplication by key and lookup joins for large, skewed tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.functions.columns import ColumnOrName, all_of
from haulwire.operators.hot_keys import NO_HOT_KEYS, SALT, HotKeys, find_hot_keys
from haulwire.operators.sizing import is_small

MAX_LISTED_KEYS = 2000


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: ColumnOrName, **totals: Column
) -> DataFrame:
    """Return the row with the lowest ``order`` per key. ``totals`` are aggregates that add or replace columns."""
    return _select_row_per_key(rows, keys, order, F.min_by, totals)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: ColumnOrName, **totals: Column
) -> DataFrame:
    """Return the row with the highest ``order`` per key. ``totals`` are aggregates that add or replace columns."""
    return _select_row_per_key(rows, keys, order, F.max_by, totals)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: ColumnOrName,
    agg_func: Callable[..., Column],
    totals: dict[str, Column],
) -> DataFrame:
    """Deduplicate with an aggregate instead of a window, so each task shuffles only one row per key."""
    value_cols = [
        name for name in rows.columns if name not in keys and name not in totals
    ]
    deduplicated_df = rows.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), order).alias("_picked"),
        *(agg.alias(name) for name, agg in totals.items()),
    )
    new_cols = [name for name in totals if name not in rows.columns]
    return deduplicated_df.selectExpr(
        *(
            f"_picked.`{name}`" if name in value_cols else f"`{name}`"
            for name in rows.columns + new_cols
        )
    )


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Join ``lookup_df`` to ``rows`` on identically named keys, using an inner, left, semi or anti join.

    Spark broadcasts the lookup if its measured size is small and shuffles both sides otherwise. The ``hot`` keys are
    salted. AQE can split any other skewed keys, but only if both inputs come directly from a shuffle, which is not
    true of a lookup just grouped by the same keys. The null-safe comparison hashes differently, forcing a separate
    shuffle for each input.
    """
    if not set(hot.keys) <= set(keys):
        raise ValueError(
            f"the hot keys {list(hot.keys)} must be among the join keys {list(keys)}"
        )
    if not match_nulls:
        lookup_df = lookup_df.where(all_of(F.isnotnull(key) for key in keys))
    if hot:
        rows, lookup_df = hot.salt(rows, lookup_df)
        keys = [*keys, SALT]
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = all_of(
        F.equal_null(key, alias) for key, alias in key_aliases.items()
    )
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values(), SALT)


def filter_by_keys(
    rows: DataFrame, key: str, key_values_df: DataFrame, *, spread_by: str | None
) -> DataFrame:
    """Return the rows whose ``key`` appears in the single-column ``key_values_df``.

    Up to ``MAX_LISTED_KEYS`` values are pushed down as an IN filter to skip Parquet row groups, so a small micro-batch
    avoids a full table scan. Larger key sets use a range filter and a semi join, with hot keys salted by
    ``spread_by``. Pass None if ``key`` is unique to skip the scan for hot keys.
    """
    keys = key_values_df.toDF(key).dropna().distinct()
    if not is_small(rows):
        collected_keys = [row[key] for row in keys.take(MAX_LISTED_KEYS + 1)]
        if len(collected_keys) <= MAX_LISTED_KEYS:
            return rows.where(F.col(key).isin(collected_keys))
        rows = rows.where(F.col(key).between(*keys.agg(F.min(key), F.max(key)).first()))
    hot = find_hot_keys(rows, [key], spread_by) if spread_by else NO_HOT_KEYS
    return join_lookup(rows, keys, [key], "left_semi", hot=hot)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    match_nulls: bool = False,
    **aggregates: Column,
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this does not need a whole group in one task.

    ``spread_by`` names a column that varies within a group and is used to salt the largest groups.
    """
    aggregated_df = rows.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return join_lookup(
        rows,
        aggregated_df,
        keys,
        match_nulls=match_nulls,
        hot=find_hot_keys(rows, keys, spread_by),
    )
