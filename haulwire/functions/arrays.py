"""Row-wise functions for numeric array columns. Indices are zero-based."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulwire.functions.columns import ColumnOrName, as_column
from haulwire.functions.numbers import is_finite


def filter_finite(array: ColumnOrName) -> Column:
    """Remove null, NaN and infinite elements."""
    return F.filter(array, is_finite)


def sort_positions(array: ColumnOrName) -> Column:
    """Return the indices that sort the array in ascending order (argsort), breaking ties by index."""
    indexed = F.transform(
        array, lambda value, index: F.struct(value.alias("value"), index.alias("index"))
    )
    return F.sort_array(indexed)["index"]


def nonzero_positions(array: ColumnOrName) -> Column:
    """Return the indices of elements that are neither 0 nor null."""
    return F.array_compact(
        F.transform(array, lambda value, index: F.when(value != 0, index))
    )


def take(array: ColumnOrName, indices: Column) -> Column:
    """Return the elements at ``indices``, with null for any index out of range."""
    return F.transform(indices, lambda index: F.get(array, index))


def delete_at(array: ColumnOrName, indices: Column) -> Column:
    """Remove the elements at ``indices``."""
    return F.filter(array, lambda _, index: ~F.array_contains(indices, index))


def reshape_rows(array: ColumnOrName, width: int) -> Column:
    """Split the array into consecutive rows of ``width`` elements. The last row may be shorter."""
    starts = F.filter(
        F.sequence(F.lit(0), F.size(array), F.lit(width)),
        lambda start: start < F.size(array),
    )
    return F.transform(starts, lambda start: F.slice(array, start + 1, width))


def transpose_rows(matrix: ColumnOrName) -> Column:
    """Transpose an array of rows. The first row sets the column count, and shorter rows are padded with null."""
    return F.transform(
        F.flatten(F.slice(matrix, 1, 1)),
        lambda _, i: F.transform(matrix, lambda row: F.get(row, i)),
    )


def trim_zeros(array: ColumnOrName) -> Column:
    """Without leading and trailing zeros."""
    nonzero_indices = nonzero_positions(array)
    first = F.coalesce(F.array_min(nonzero_indices), F.lit(0))
    last = F.coalesce(F.array_max(nonzero_indices), F.lit(-1))
    return F.slice(array, first + 1, last - first + 1)


def pad_array(
    array: ColumnOrName, before: int, after: int, mode: str = "edge"
) -> Column:
    """Pad both ends of a non-empty array using the "edge", "wrap" or "reflect" mode, as in ``numpy.pad``."""
    size = F.size(array)
    period = F.greatest(2 * size - 2, F.lit(1))
    index_mappers = {
        "edge": lambda index: F.least(F.greatest(index, F.lit(0)), size - 1),
        "wrap": lambda index: F.pmod(index, size),
        "reflect": lambda index: F.least(F.pmod(index, period), F.pmod(-index, period)),
    }
    indices = F.transform(
        F.sequence(F.lit(-before), size + after - 1), index_mappers[mode]
    )
    return F.when(size > 0, take(array, indices)).otherwise(as_column(array))


def adjacent_differences(array: ColumnOrName) -> Column:
    """Return the difference between each element and the previous one."""
    count = F.greatest(F.size(array) - 1, F.lit(0))
    return F.zip_with(
        F.slice(array, 2, count),
        F.slice(array, 1, count),
        lambda current, previous: current - previous,
    )


def array_total(array: ColumnOrName) -> Column:
    """Return the sum of the elements, or 0 for an empty array."""
    return F.aggregate(array, F.lit(0.0), lambda total, value: total + value)


def cumulative_sum(array: ColumnOrName) -> Column:
    """Return the running total at each element."""

    def append_running_total(totals: Column, value: Column) -> Column:
        return F.array_append(totals, F.element_at(totals, -1) + value)

    return F.slice(
        F.aggregate(array, F.lit([0.0]).cast("array<double>"), append_running_total),
        2,
        F.size(array),
    )


def dot_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product, or null if the array lengths differ."""
    return array_total(F.zip_with(left, right, lambda a, b: a * b))


def norm(array: ColumnOrName) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(dot_product(array, array))


def cross_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the cross product of two three-element arrays."""
    a, b = as_column(left), as_column(right)
    return F.array(*(a[i] * b[j] - a[j] * b[i] for i, j in ((1, 2), (2, 0), (0, 1))))


def evenly_spaced_values(
    start: Column, stop: Column, count: int, *, geometric: bool = False
) -> Column:
    """Return ``count`` evenly spaced values from ``start`` to ``stop``, inclusive.

    With ``geometric``, return a geometric progression, or null unless both endpoints have the same sign.
    """
    fractions = [index / (count - 1) for index in range(1, count - 1)]
    if geometric:
        return F.when(
            start * stop > 0,
            F.array(
                start, *(start * (stop / start) ** frac for frac in fractions), stop
            ),
        )
    return F.when(
        F.isnotnull(stop - start),
        F.array(start, *(start + (stop - start) * frac for frac in fractions), stop),
    )
