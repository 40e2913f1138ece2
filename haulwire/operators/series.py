"""Window functions that stay parallel when a key is heavily skewed or there is no partition key.

A standard window sorts each group in one task. Here, large groups are range-partitioned into blocks and the window
runs per block. Results stay exact across block boundaries in one of two ways:

* running measures get a *carry*, the aggregate of the other blocks in the frame, from a table with one row per block;
* framed measures get a *halo*, copies of the few rows adjacent to the block, which are dropped afterwards.

Both are reduced before they are shuffled, so the full dataset is still shuffled only once. When no group needs
splitting, the plan is a standard window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from copy import copy
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from haulwire.functions.columns import ColumnOrName, as_column
from haulwire.operators.blocks import BLOCK, SPLIT_GROUP, SplitPoints, find_split_points
from haulwire.operators.measures import (
    Extent,
    FramedMeasure,
    RunningMeasure,
    window_for_extent,
)
from haulwire.operators.sizing import broadcast_per_block, is_small

# Flags halo rows, which are copied into a block from neighbouring blocks.
IS_HALO = "_borrowed"


class Series:
    """Rows grouped by ``keys`` and sorted by ``order``: ascending, nulls first. Null keys form a group.

    ``order`` should be unique within a group, since tied rows stay in one block. Computing split points and carries
    rescans ``rows``, so pass expensive inputs through :func:`~haulwire.operators.sizing.materialize_if_large` first.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
    ) -> None:
        self.keys = list(keys)
        self.columns = rows.columns
        self.order = [
            expr if isinstance(expr, str) else f"_order_{index}"
            for index, expr in enumerate(order)
        ]
        may_split = not self.keys or not is_small(rows)
        sort_exprs = {
            name: expr
            for name, expr in zip(self.order, order)
            if not isinstance(expr, str)
        }
        sortable_df = rows.withColumns(sort_exprs) if sort_exprs else rows
        self.cuts = (
            find_split_points(sortable_df, self.keys, self.order)
            if may_split
            else SplitPoints(self.keys, self.order)
        )
        self.rows = self.cuts.assign(sortable_df)

    @property
    def block_columns(self) -> list[str]:
        """The partition columns that identify a block or an unsplit group."""
        return [*self.keys, BLOCK] if self.cuts or not self.keys else self.keys

    @property
    def block_window(self) -> WindowSpec:
        """An unordered window over each block."""
        return Window.partitionBy(*self.block_columns)

    @property
    def cut_rows(self) -> DataFrame:
        """The rows of groups that are split across multiple blocks."""
        return self.rows.where(F.isnotnull(SPLIT_GROUP))

    def with_columns(self, **measures: FramedMeasure | RunningMeasure) -> DataFrame:
        """Return a DataFrame with one column added per measure."""
        extended = self.extend(**measures)
        return extended.rows.select(*extended.columns)

    def extend(self, **measures: FramedMeasure | RunningMeasure) -> Series:
        """Return a series with the same blocks and one column added per measure, for chaining dependent measures."""
        framed_measures = {
            name: measure
            for name, measure in measures.items()
            if isinstance(measure, FramedMeasure)
        }
        running_measures = {
            name: measure
            for name, measure in measures.items()
            if isinstance(measure, RunningMeasure)
        }
        padded_df = self.with_margins(
            before=max(
                (measure.before for measure in framed_measures.values()), default=0
            ),
            after=max(
                (measure.after for measure in framed_measures.values()), default=0
            ),
        )
        block_window = self.block_window
        is_original = ~F.col(IS_HALO)
        ordered_window = block_window.orderBy(*self.order)
        windows_by_extent = {
            extent: window_for_extent(extent, block_window, self.order, own=True)
            for extent in {m.extent for m in running_measures.values()}
        }
        measure_cols = {
            name: measure.over(ordered_window)
            for name, measure in framed_measures.items()
        }
        for name, measure in running_measures.items():
            measure_cols[name] = measure.over(
                F.when(is_original, as_column(measure.value)),
                windows_by_extent[measure.extent],
            )
        # Repartition explicitly, or Spark would compute the measure inputs first and include them in the shuffle.
        result_df = (
            padded_df.repartition(*self.block_columns)
            .withColumns(measure_cols)
            .where(is_original)
        )
        if running_measures and self.cuts:
            result_df = self._add_carries(result_df, running_measures)
        extended = copy(self)
        extended.rows = result_df.drop(IS_HALO)
        extended.columns = [
            *self.columns,
            *(name for name in measures if name not in self.columns),
        ]
        return extended

    def where(self, condition: Column) -> Series:
        """Filter the series by ``condition``, preserving block assignments."""
        filtered = copy(self)
        filtered.rows = self.rows.where(condition)
        return filtered

    def with_margins(self, before: int, after: int) -> DataFrame:
        """Pad each block with copies of the rows just before and after it, flagged with ``IS_HALO``."""
        dfs = [self.rows.withColumn(IS_HALO, F.lit(False))]
        if self.cuts:
            dfs += [
                self._margin(halo_size, step)
                for halo_size, step in ((before, 1), (after, -1))
                if halo_size
            ]
        return reduce(DataFrame.unionByName, dfs)

    def _margin(self, halo_size: int, step: int) -> DataFrame:
        """Replicate each block's boundary rows to the following (``step`` 1) or preceding (-1) blocks.

        A row is copied to every block within ``halo_size`` rows of it, so blocks may be shorter than the frame.
        """
        step_order = [F.asc(name) if step > 0 else F.desc(name) for name in self.order]
        reverse_order = [
            F.desc(name) if step > 0 else F.asc(name) for name in self.order
        ]
        boundary_rank = F.row_number().over(
            Window.partitionBy(BLOCK).orderBy(*reverse_order)
        )
        boundary_df = (
            self.cut_rows.withColumn("_depth", boundary_rank)
            .where(F.col("_depth") <= halo_size)
            .drop("_depth")
        )
        group_window = Window.partitionBy(SPLIT_GROUP).orderBy(*step_order)
        final_block = F.last(BLOCK).over(
            group_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        return (
            boundary_df.withColumn(
                "_farthest",
                F.coalesce(F.lead(BLOCK, halo_size).over(group_window), final_block),
            )
            .where(F.col("_farthest") != F.col(BLOCK))
            .withColumn(
                BLOCK,
                F.explode(F.sequence(F.col(BLOCK) + step, "_farthest", F.lit(step))),
            )
            .withColumn(IS_HALO, F.lit(True))
            .drop("_farthest")
        )

    def _add_carries(
        self, partial_df: DataFrame, running_measures: Mapping[str, RunningMeasure]
    ) -> DataFrame:
        """Merge per-block partial results with the aggregates of the group's other blocks."""
        sort_key = F.struct(*self.order)
        group_window = Window.partitionBy(SPLIT_GROUP)
        all_blocks_window = window_for_extent(
            Extent.ALL, group_window, [BLOCK], own=True
        )
        block_aggs = []
        rebased_cols = {}
        carry_cols = {}
        merged_cols = {}
        for name, measure in running_measures.items():
            carry_name = f"_carry_{name}"
            carry = F.col(carry_name)
            block_aggs.append(
                measure.summary(as_column(measure.value), sort_key).alias(carry_name)
            )
            rebased_cols[carry_name] = measure.rebase(carry, all_blocks_window)
            carry_cols[carry_name] = measure.over_summaries(
                carry,
                window_for_extent(measure.extent, group_window, [BLOCK], own=False),
            )
            value = (
                F.coalesce(carry, name)
                if measure.extent is Extent.ALL
                else measure.combine(F.col(name), carry)
            )
            merged_cols[name] = _cast_to_original_type(value, partial_df, name)
        carries_df = (
            self.cut_rows.groupBy(SPLIT_GROUP, BLOCK)
            .agg(*block_aggs)
            .withColumns(rebased_cols)
            .withColumns(carry_cols)
        )
        return partial_df.join(
            broadcast_per_block(carries_df.drop(SPLIT_GROUP)), BLOCK, "left"
        ).withColumns(merged_cols)


def _cast_to_original_type(value: Column, rows: DataFrame, col_name: str) -> Column:
    """Undo the decimal widening from adding a carry, so the schema is the same whether or not a group was split."""
    data_type = rows.schema[col_name].dataType
    return value.cast(data_type) if data_type.typeName() == "decimal" else value
