"""Shared helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once and apply ``func``, so the optimizer cannot inline it at every use."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns, evaluating each expensive expression only once per row.

    Predicate pushdown inlines a regular column's expression into every filter on it, but cannot cross a generator.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def is_null_or_empty(text: ColumnOrName) -> Column:
    """Return whether a string is null or empty. Whitespace is not considered empty, and the result is never null."""
    return F.coalesce(text, F.lit("")) == ""


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none match."""
    (label, condition), *rest = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the labels whose conditions are true."""
    labels = (
        F.when(conditions[label], label).otherwise("") for label in sorted(conditions)
    )
    return F.array_remove(F.array(*labels), "")


def recode(column: ColumnOrName, mapping: Mapping) -> Column:
    """Look up each value in a small, static mapping, returning null for unmapped values."""
    lookup_map = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(lookup_map, as_column(column))


def nulls_last(column: ColumnOrName) -> list[ColumnOrName]:
    """Return sort keys that order the column ascending with nulls last."""
    return [F.isnull(column), column]
