"""Apply NumPy functions to the blocks of a series, for recurrences that window functions cannot express."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulwire.operators.series import Series

_IS_BLOCK_START = "_opens_block"

BlockFunction = Callable[[pa.Table, np.ndarray], pa.Table]


def map_blocks(
    series: Series,
    df: DataFrame,
    columns: list[str],
    func: BlockFunction,
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func(table, start_mask)`` to ``columns`` of ``df``, which needs the series' key, order and block columns.

    Each Arrow table holds one or more complete, sorted blocks, and ``start_mask`` marks the first row of each. Small
    groups are therefore batched into one call, and a task holds little more than one block in memory.
    """

    def process_blocks(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        return (
            func(
                table.drop_columns(_IS_BLOCK_START), table[_IS_BLOCK_START].to_numpy()
            ).to_batches()
            if table.num_rows
            else []
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            starts = np.flatnonzero(
                batch[_IS_BLOCK_START].to_numpy(zero_copy_only=False)
            )
            if starts.size:
                yield from process_blocks([*buffer, batch.slice(0, starts[-1])])
                buffer = [batch.slice(starts[-1])]
            else:
                buffer.append(batch)
        if buffer:
            yield from process_blocks(buffer)

    is_block_start = (
        F.row_number().over(series.block_window.orderBy(*series.order)) == 1
    )
    return df.select(*columns, is_block_start.alias(_IS_BLOCK_START)).mapInArrow(
        process_partition, schema
    )


def block_ranges(start_mask: np.ndarray) -> list[tuple[int, int]]:
    """Return the ``[start, end)`` row range of each block in a table."""
    starts = np.flatnonzero(start_mask).tolist()
    return list(zip(starts, [*starts[1:], len(start_mask)]))


def block_end_mask(start_mask: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the last row of each block."""
    return np.roll(start_mask, -1)
