"""Prefix scans and state machines over a series, parallelized even within a single group.

Both operators reduce each block of a large group to a summary, scan these few summaries to get each block's entry
state, and then process all blocks in parallel.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.functions.vectors import from_matrix, to_matrix
from haulwire.operators.block_tasks import block_ranges, block_end_mask, map_blocks
from haulwire.operators.blocks import BLOCK, SPLIT_GROUP
from haulwire.operators.series import Series

Combine = Callable[[np.ndarray, np.ndarray], np.ndarray]


def prefix_combine(
    states: np.ndarray, start_mask: np.ndarray, combine: Combine
) -> np.ndarray:
    """Compute a segmented inclusive prefix scan of ``states`` in linear work by combining adjacent pairs.

    ``start_mask`` marks the first row of each segment.
    """
    if start_mask[1:].all():
        return states

    def combine_at(prefix: np.ndarray, index: slice) -> np.ndarray:
        return np.where(
            start_mask[index, None], states[index], combine(prefix, states[index])
        )

    left = slice(0, len(states) - 1, 2)
    right = slice(1, None, 2)
    remaining = slice(2, None, 2)
    result = states.copy()
    result[right] = prefix_combine(
        combine_at(states[left], right), start_mask[left] | start_mask[right], combine
    )
    result[remaining] = combine_at(result[1:-1:2], remaining)
    return result


def scan(series: Series, output_col: str, state: Column, combine: Combine) -> DataFrame:
    """Add ``output_col`` with the inclusive prefix scan of the ``state`` arrays.

    ``combine(earlier, later)`` must be associative. It takes and returns matrices with one state per row.
    """

    def summarize_blocks(table: pa.Table, start_mask: np.ndarray) -> pa.Table:
        totals = prefix_combine(to_matrix(table[output_col]), start_mask, combine)[
            block_end_mask(start_mask)
        ]
        return (
            table.drop_columns(output_col)
            .filter(start_mask)
            .append_column(output_col, from_matrix(totals))
        )

    def get_entry_states(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by(BLOCK)
        totals = prefix_combine(
            to_matrix(blocks[output_col]), np.arange(len(blocks)) == 0, combine
        )
        return pa.table({BLOCK: blocks[BLOCK][1:], "_entry": from_matrix(totals[:-1])})

    def scan_blocks(table: pa.Table, start_mask: np.ndarray) -> pa.Table:
        states = to_matrix(table[output_col]).copy()
        entry_mask = start_mask & table["_entry"].is_valid().to_numpy()
        if entry_mask.any():
            states[entry_mask] = combine(
                to_matrix(table["_entry"].filter(entry_mask)), states[entry_mask]
            )
        scanned = from_matrix(prefix_combine(states, start_mask, combine))
        return table.drop_columns([output_col, "_entry"]).append_column(
            output_col, scanned
        )

    df = series.rows.withColumn(output_col, state.cast("array<double>"))
    df = _with_block_entry_states(
        series, df, output_col, summarize_blocks, get_entry_states, "array<double>"
    )
    result_cols = [*series.columns, output_col]
    return map_blocks(
        series,
        df,
        [*result_cols, "_entry"],
        scan_blocks,
        df.select(*result_cols).schema,
    )


@dataclass(frozen=True)
class FiniteStateCounter:
    """A user-defined finite-state machine that accumulates a count over a series.

    ``step(state, value)`` returns the next state and the increment. States are the integers in ``range(states)``,
    and each series starts in state 0.
    """

    step: Callable[[int, Any], tuple[int, int]]
    states: int


def run_state_machine(
    series: Series, output_col: str, value: Column, counter: FiniteStateCounter
) -> DataFrame:
    """Add ``output_col`` with the running total of ``counter`` after it processes each row's ``value``."""
    step, state_count = counter.step, counter.states

    def summarize_blocks(table: pa.Table, start_mask: np.ndarray) -> pa.Table:
        values = table[output_col].to_pylist()
        summaries = [
            _summarize_transitions(step, state_count, values[start:end])
            for start, end in block_ranges(start_mask)
        ]
        return (
            table.drop_columns(output_col)
            .filter(start_mask)
            .append_column(output_col, pa.array(summaries, pa.list_(pa.int64())))
        )

    def get_entry_states(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by(BLOCK)
        entry_states = [[0, 0]]
        for summary in blocks[output_col].to_pylist()[:-1]:
            state, total = entry_states[-1]
            entry_states.append([summary[state], total + summary[state_count + state]])
        return pa.table(
            {
                BLOCK: blocks[BLOCK],
                "_entry": pa.array(entry_states, pa.list_(pa.int64())),
            }
        )

    def scan_blocks(table: pa.Table, start_mask: np.ndarray) -> pa.Table:
        values, totals = table[output_col].to_pylist(), []
        for (start, end), entry_state in zip(
            block_ranges(start_mask), table["_entry"].filter(start_mask).to_pylist()
        ):
            state, total = entry_state or (0, 0)
            for item in values[start:end]:
                state, increment = step(state, item)
                total += increment
                totals.append(total)
        return table.drop_columns([output_col, "_entry"]).append_column(
            output_col, pa.array(totals, pa.int64())
        )

    df = _with_block_entry_states(
        series,
        series.rows.withColumn(output_col, value),
        output_col,
        summarize_blocks,
        get_entry_states,
        "array<bigint>",
    )
    schema = df.select(
        *series.columns, F.lit(None).cast("bigint").alias(output_col)
    ).schema
    return map_blocks(
        series, df, [*series.columns, output_col, "_entry"], scan_blocks, schema
    )


def _summarize_transitions(
    step: Callable[[int, Any], tuple[int, int]], state_count: int, values: list
) -> list[int]:
    """Return the final state for each initial state, followed by the total for each.

    Paths that converge on the same state are evaluated only once in subsequent chunks.
    """
    final_states, totals = list(range(state_count)), [0] * state_count
    for start in range(0, len(values), 64):
        transitions = {}
        for entry_state in set(final_states):
            state, total = entry_state, 0
            for item in values[start : start + 64]:
                state, increment = step(state, item)
                total += increment
            transitions[entry_state] = state, total
        totals = [
            total + transitions[state][1] for state, total in zip(final_states, totals)
        ]
        final_states = [transitions[state][0] for state in final_states]
    return final_states + totals


def _with_block_entry_states(
    series: Series,
    df: DataFrame,
    value_col: str,
    summarize: Callable,
    get_entry_states: Callable,
    entry_type: str,
) -> DataFrame:
    """Add ``_entry``, the state at the start of each row's block; null where there is no prior state."""
    if not series.cuts:
        return df.withColumn("_entry", F.lit(None).cast(entry_type))
    schema = f"{SPLIT_GROUP} int, {BLOCK} int, `{value_col}` {entry_type}"
    summaries_df = map_blocks(
        series,
        df.where(F.isnotnull(SPLIT_GROUP)),
        [SPLIT_GROUP, BLOCK, value_col],
        summarize,
        schema,
    )
    entry_states_df = summaries_df.groupBy(SPLIT_GROUP).applyInArrow(
        get_entry_states, f"{BLOCK} int, _entry {entry_type}"
    )
    # There is one entry state per block. Broadcast join after repartitioning to avoid shuffling it with every row.
    return df.repartition(*series.block_columns).join(
        F.broadcast(entry_states_df), BLOCK, "left"
    )
