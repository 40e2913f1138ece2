"""Ranking, label encoding and top-k selection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulwire.operators.hot_keys import find_hot_keys
from haulwire.operators.lookups import join_lookup
from haulwire.operators.measures import Count, Extent, Sum, count_rows
from haulwire.operators.series import Series
from haulwire.operators.sizing import materialize_if_large
from haulwire.sources.storage import materialize


@dataclass(frozen=True)
class RankSpec:
    """How ties and nulls are ranked. Nulls are unranked, or tie first or last; ``share`` normalizes ranks to (0, 1]."""

    ties: Literal["average", "min", "max", "first", "dense"] = "average"
    nulls: Literal["keep", "top", "bottom"] = "keep"
    share: bool = False

    def __post_init__(self) -> None:
        if self.ties not in (
            "average",
            "min",
            "max",
            "first",
            "dense",
        ) or self.nulls not in ("keep", "top", "bottom"):
            raise ValueError(f"unknown rank policy {self}")

    def expression(self) -> str:
        """Build the SQL rank expression from tie statistics sorted nulls first. Dense ranks count distinct values."""
        is_dense = self.ties == "dense"
        cumulative_count, total_count = (
            ("_runs_through", "_runs") if is_dense else ("_through", "_size")
        )
        null_count = "least(_nulls, 1)" if is_dense else "_nulls"
        tie_offsets = {
            "min": "_copies - 1",
            "average": "(_copies - 1) / 2",
            "first": "_through - _position",
        }
        null_offsets = {
            "top": "0",
            "keep": f"IF(_is_null, NULL, -{null_count})",
            "bottom": f"IF(_is_null, {total_count} - {null_count}, -{null_count})",
        }
        rank_expr = f"{cumulative_count} - ({tie_offsets.get(self.ties, 0)}) + {null_offsets[self.nulls]}"
        ranked_count = (
            f"{total_count} - {null_count}" if self.nulls == "keep" else total_count
        )
        return f"try_divide({rank_expr}, {ranked_count})" if self.share else rank_expr


def rank(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    tiebreaker: str,
    rank_specs: Mapping[str, RankSpec],
) -> DataFrame:
    """Add ascending ranks of ``value`` within each key. For descending ranks, negate the column.

    Tie statistics are computed on the distinct values, so a very frequent value costs no more than a rare one.
    """
    counts_df = (
        df.groupBy(*keys, value)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_is_null", F.isnull(value))
    )
    tie_stats_df = Series(materialize_if_large(counts_df), keys, [value]).with_columns(
        _through=Sum("_copies"),
        _size=Sum("_copies", Extent.ALL),
        _nulls=Sum(
            F.when(F.col("_is_null"), F.col("_copies")).otherwise(0), Extent.ALL
        ),
        _runs_through=count_rows(),
        _runs=count_rows(extent=Extent.ALL),
    )
    base_df = df
    if any(spec.ties == "first" for spec in rank_specs.values()):
        base_df = Series(df, keys, [value, tiebreaker]).with_columns(
            _position=count_rows()
        )
    hot_keys = find_hot_keys(df, [*keys, value], spread_by=tiebreaker)
    joined_df = join_lookup(
        base_df, tie_stats_df, [*keys, value], match_nulls=True, hot=hot_keys
    )
    return joined_df.select(
        *df.columns,
        *(F.expr(spec.expression()).alias(name) for name, spec in rank_specs.items()),
    )


def factorize(df: DataFrame, value: str, order_by: str) -> DataFrame:
    """Add ``appearance_code`` and ``sorted_code`` (consecutive from 0, -1 for null) and the value's ``occurrences``."""
    grouped = df.where(F.isnotnull(value)).groupBy(value)
    counts_df = materialize(
        grouped.agg(F.min(order_by).alias("_first"), F.count("*").alias("occurrences"))
    )
    code = Count(value, Extent.BEFORE)
    appearance_codes_df = Series(
        counts_df.drop("occurrences"), [], ["_first", value]
    ).with_columns(appearance_code=code)
    sorted_codes_df = Series(counts_df.drop("_first"), [], [value]).with_columns(
        sorted_code=code
    )
    codes_df = appearance_codes_df.join(sorted_codes_df, value).select(
        value, "appearance_code", "sorted_code", "occurrences"
    )
    encoded_df = join_lookup(
        df, codes_df, [value], hot=find_hot_keys(df, [value], spread_by=order_by)
    )
    return encoded_df.fillna(-1, ["appearance_code", "sorted_code"])


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    k: int,
    order_by: Sequence[Column],
    place: str | None = None,
) -> DataFrame:
    """Return the first ``k`` rows per key in the total order ``order_by``, optionally numbered from 1 in ``place``.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles only ``k`` rows per task.
    """
    rank_column = place or "_place"
    numbered_df = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return numbered_df.where(F.col(rank_column) <= k).drop("_place")


def top_with_ties(
    df: DataFrame, k: int, value: str, *, largest: bool = True
) -> DataFrame:
    """Return the top ``k`` rows by ``value``, using a threshold filter that keeps any number of ties at the cutoff."""
    non_null_df = df.select(value).dropna()
    if largest:
        return df.where(
            F.col(value)
            >= non_null_df.orderBy(F.desc(value)).limit(k).agg(F.min(value)).scalar()
        )
    return df.where(
        F.col(value) <= non_null_df.orderBy(value).limit(k).agg(F.max(value)).scalar()
    )
