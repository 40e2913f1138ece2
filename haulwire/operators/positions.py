"""Positional indexing of rows in an explicit sort order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.functions.clock import floor_div
from haulwire.functions.columns import ColumnOrName
from haulwire.operators.measures import Extent, count_rows
from haulwire.operators.merges import align
from haulwire.operators.series import Series


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``row_no``, the zero-based position within each key, and ``rows_after``, the number of following rows."""
    numbered_df = Series(df, keys, order_by).with_columns(
        row_no=count_rows(extent=Extent.BEFORE),
        rows_after=count_rows(extent=Extent.ALL),
    )
    return numbered_df.withColumn(
        "rows_after", F.col("rows_after") - F.col("row_no") - 1
    )


def chunk_index(num_chunks: int) -> Column:
    """Assign each numbered row to one of ``num_chunks`` contiguous chunks of near-equal size, larger chunks first."""
    row_no = F.col("row_no")
    base_size = floor_div(_row_count(), num_chunks)
    num_large_chunks = _row_count() % num_chunks
    in_large_chunk = row_no < num_large_chunks * (base_size + 1)
    return (
        F.when(in_large_chunk, floor_div(row_no, base_size + 1))
        .otherwise(floor_div(row_no - num_large_chunks, base_size))
        .cast("int")
    )


def at_positions(positions: slice | Sequence[int]) -> Column:
    """Return a predicate that selects numbered rows by index or slice, with Python list semantics."""
    row_no = F.col("row_no")
    if not isinstance(positions, slice):
        return row_no.isin(list(positions)) | (row_no - _row_count()).isin(
            list(positions)
        )
    step = 1 if positions.step is None else positions.step
    if step == 0:
        raise ValueError("a slice's step must not be 0")
    lower_bound, upper_bound = (
        (F.lit(0), _row_count()) if step > 0 else (F.lit(-1), _row_count() - 1)
    )

    def resolve_bound(index: int | None, default: Column) -> Column:
        if index is None:
            return default
        return (
            F.least(F.lit(index), upper_bound)
            if index >= 0
            else F.greatest(_row_count() + index, lower_bound)
        )

    start = resolve_bound(positions.start, lower_bound if step > 0 else upper_bound)
    stop = resolve_bound(positions.stop, upper_bound if step > 0 else lower_bound)
    in_range = (
        row_no.between(start, stop - 1) if step > 0 else row_no.between(stop + 1, start)
    )
    return in_range & ((row_no - start) % step == 0)


def zip_by_position(left: Series, right: Series) -> DataFrame:
    """Join two series by key and ``row_no`` into ``left`` and ``right`` structs, padding the shorter with nulls."""
    numbered_dfs = (
        series.with_columns(row_no=count_rows(extent=Extent.BEFORE))
        for series in (left, right)
    )
    return align(*numbered_dfs, [*left.keys, "row_no"])


def _row_count() -> Column:
    return F.col("row_no") + F.col("rows_after") + 1
