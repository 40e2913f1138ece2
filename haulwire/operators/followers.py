"""Match each event to its first follow-up event when sequence order and timestamp order may differ."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulwire.functions.clock import floor_div, to_micros
from haulwire.operators.block_tasks import block_ranges, map_blocks
from haulwire.operators.blocks import BLOCK, SPLIT_GROUP
from haulwire.operators.measures import Extent, window_for_extent
from haulwire.operators.series import Series
from haulwire.operators.sizing import materialize_if_large


def with_first_follower(
    leaders_df: DataFrame,
    followers_df: DataFrame,
    keys: Sequence[str],
    seq_col: str,
    time_col: str,
    tolerance: timedelta,
    name: str,
) -> DataFrame:
    """Add a struct column ``name`` with the sequence number and timestamp of each leader's first follower, or null.

    The first follower has the same key and the lowest sequence number above the leader's, among those between the
    leader's timestamp and ``tolerance`` later (inclusive). Sequence numbers must be unique.

    To avoid a range join, time is split into buckets of width ``tolerance``, so a leader's window covers the end of
    one bucket and the start of the next. Each part becomes a query for the next row with a greater or equal ``level``,
    which is the timestamp in the first part and the negated timestamp in the second.
    """
    bucket_width = to_micros(tolerance)
    time_micros = F.unix_micros(time_col)

    def build_probes(events_df: DataFrame, is_query: bool, offset: int) -> DataFrame:
        stack_expr = F.stack(
            F.lit(2), F.lit(1), time_micros, F.lit(-1), time_micros + offset
        ).alias("sign", "at")
        stacked_df = events_df.select(
            *keys,
            F.col(seq_col).alias("seq"),
            F.lit(is_query).alias("asks"),
            stack_expr,
        )
        return stacked_df.withColumns(
            {
                "slot": floor_div(F.col("at"), bucket_width),
                "level": F.col("sign") * F.col("at"),
            }
        )

    probes_df = build_probes(leaders_df, True, bucket_width).unionByName(
        build_probes(followers_df, False, 0)
    )
    series = Series(
        materialize_if_large(probes_df), [*keys, "sign", "slot"], ["seq", "asks"]
    )
    df = (
        series.rows.unionByName(_forward_queries(series))
        if series.cuts
        else series.rows
    )
    schema = df.select(F.col("seq").alias("asker"), "seq", "at").schema
    matches_df = map_blocks(
        series, df, ["seq", "at", "asks", "level"], _resolve_queries, schema
    )
    follower = F.struct(
        F.col("seq").alias(seq_col), F.timestamp_micros("at").alias(time_col)
    )
    first_match_df = matches_df.groupBy(F.col("asker").alias(seq_col)).agg(
        F.min(follower).alias(name)
    )
    return leaders_df.join(first_match_df, seq_col, "left")


def _forward_queries(series: Series) -> DataFrame:
    """Copy each query to the first subsequent block that has a follower at or above the query's level."""
    max_level = F.max(F.when(~F.col("asks"), F.col("level"))).alias("peak")
    block_max_df = series.cut_rows.groupBy(SPLIT_GROUP, BLOCK).agg(max_level)
    later_blocks = window_for_extent(
        Extent.AFTER, Window.partitionBy(SPLIT_GROUP), [BLOCK], own=False
    )
    entry = F.when(F.isnotnull("peak"), F.struct(BLOCK, "peak"))
    lookahead_df = block_max_df.select(
        BLOCK,
        F.last(entry, True).over(later_blocks).alias("next"),
        F.max("peak").over(later_blocks).alias("highest"),
    )
    groups_df = block_max_df.groupBy(SPLIT_GROUP).agg(
        F.collect_list(entry).alias("peaks")
    )

    def has_match(block: Column) -> Column:
        return (block[BLOCK] > F.col(BLOCK)) & (block["peak"] >= F.col("level"))

    # Both tables are safe to broadcast: they have one entry per block, and the number of blocks is bounded.
    queries_df = (
        series.cut_rows.where("asks")
        .join(F.broadcast(lookahead_df), BLOCK)
        .join(F.broadcast(groups_df), SPLIT_GROUP)
    )
    # Timestamps mostly follow sequence order, so nearly all queries match the next block or none and skip the search.
    target = F.when(has_match(F.col("next")), F.col("next")).otherwise(
        F.array_min(F.filter("peaks", has_match))
    )
    forwarded_df = queries_df.where(F.col("level") <= F.col("highest")).withColumn(
        BLOCK, target[BLOCK]
    )
    return forwarded_df.select(*series.rows.columns)


def _resolve_queries(table: pa.Table, opens: np.ndarray) -> pa.Table:
    """Find each query's next follower at or above its level by scanning each block backwards with a monotonic stack."""
    is_query = table["asks"].to_pylist()
    levels = table["level"].to_pylist()
    query_indices, match_indices = [], []
    for start, end in block_ranges(opens):
        stack, negated_levels = [], []
        for index in reversed(range(start, end)):
            negated_level = -levels[index]
            if not is_query[index]:
                while negated_levels and negated_levels[-1] >= negated_level:
                    stack.pop()
                    negated_levels.pop()
                stack.append(index)
                negated_levels.append(negated_level)
            elif num_candidates := bisect_right(negated_levels, negated_level):
                query_indices.append(index)
                match_indices.append(stack[num_candidates - 1])
    matches = table.select(["seq", "at"]).take(np.array(match_indices, dtype=np.int64))
    return matches.add_column(
        0, "asker", table["seq"].take(np.array(query_indices, dtype=np.int64))
    )
