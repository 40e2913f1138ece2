"""Sample statistics that Spark lacks or defines differently. All of them ignore nulls.

Each is a plain aggregate by default. Pass ``over``, which wraps every underlying aggregate, to get a
window expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulwire.functions.columns import ColumnOrName, as_column

AggregateWrapper = Callable[[Column], Column]


def _without_window(aggregate: Column) -> Column:
    return aggregate


def total(value: ColumnOrName, min_count: int = 0) -> Column:
    """Return the sum (0 for empty input), or null if there are fewer than ``min_count`` values."""
    value_sum = F.coalesce(F.sum(value), F.lit(0))
    return F.when(F.count(value) >= min_count, value_sum) if min_count else value_sum


def product(value: ColumnOrName) -> Column:
    """Return the product: 1 for empty input, and exactly 0 if any value is zero, even after an overflow."""
    return F.when(F.bool_or(as_column(value) == 0), 0.0).otherwise(
        F.coalesce(F.product(value), F.lit(1.0))
    )


def any_true(flag: ColumnOrName) -> Column:
    """Return whether any flag is true; false for empty input."""
    return F.coalesce(F.bool_or(flag), F.lit(False))


def all_true(flag: ColumnOrName) -> Column:
    """Return whether all non-null flags are true; true for empty input."""
    return F.coalesce(F.bool_and(flag), F.lit(True))


def first_non_null(value: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Return the first non-null value ordered by ``order_by``; Spark's ``first`` does not guarantee an order."""
    return F.min_by(value, F.when(F.isnotnull(value), F.struct(*order_by)))


def last_non_null(value: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Return the last non-null value ordered by ``order_by``."""
    return F.max_by(value, F.when(F.isnotnull(value), F.struct(*order_by)))


def argmin_label(label: ColumnOrName, value: Column, *order_by: ColumnOrName) -> Column:
    """Return the ``label`` of the row with the minimum value, breaking ties by ascending ``order_by``."""
    return F.min_by(label, F.when(value.isNotNull(), F.struct(value, *order_by)))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return the weighted mean of rows with a non-null value and weight; null if their weights sum to 0."""
    total_weight = F.sum(F.when(F.isnotnull(value), as_column(weight)))
    return F.try_divide(
        F.sum(as_column(value) * as_column(weight)).cast("double"), total_weight
    )


def is_non_constant(
    value: ColumnOrName, over: AggregateWrapper = _without_window
) -> Column:
    """Return whether the values differ. Unlike a check for non-zero variance, this is immune to rounding error."""
    return over(F.min(value)) < over(F.max(value))


def variance(
    value: ColumnOrName, ddof: int = 1, over: AggregateWrapper = _without_window
) -> Column:
    """Return the variance with divisor ``n - ddof``; null unless the divisor is positive."""
    if ddof == 1:
        return over(F.var_samp(value))
    n = over(F.count(value))
    return F.when(n > ddof, over(F.var_pop(value)) * n / (n - ddof))


def standard_error(value: ColumnOrName) -> Column:
    """Return the standard error of the mean: the sample standard deviation divided by ``sqrt(n)``."""
    return F.sqrt(F.try_divide(F.var_samp(value), F.count(value)))


def skew(
    value: ColumnOrName,
    *,
    if_constant: float | None = 0.0,
    over: AggregateWrapper = _without_window,
) -> Column:
    """Return the bias-corrected sample skewness; null for fewer than three values."""
    n = over(F.count(value)).cast("double")
    corrected = over(F.skewness(value)) * F.sqrt(n * (n - 1)) / (n - 2)
    return F.when(
        n >= 3, F.when(is_non_constant(value, over), corrected).otherwise(if_constant)
    )


def excess_kurtosis(
    value: ColumnOrName,
    *,
    if_constant: float | None = 0.0,
    over: AggregateWrapper = _without_window,
) -> Column:
    """Return the bias-corrected sample excess kurtosis (kurtosis minus 3); null for fewer than four values."""
    n = over(F.count(value)).cast("double")
    corrected = ((n + 1) * over(F.kurtosis(value)) + 6) * (n - 1) / ((n - 2) * (n - 3))
    return F.when(
        n >= 4, F.when(is_non_constant(value, over), corrected).otherwise(if_constant)
    )


def complete_pairs(x: ColumnOrName, y: ColumnOrName) -> tuple[Column, Column]:
    """Return both columns, setting each to null wherever the other is null (pairwise deletion)."""
    return F.when(F.isnotnull(y), as_column(x)), F.when(F.isnotnull(x), as_column(y))


def correlation(
    x: ColumnOrName, y: ColumnOrName, over: AggregateWrapper = _without_window
) -> Column:
    """Return the Pearson correlation of complete pairs; null if either column is constant, where ``corr`` raises."""
    x, y = complete_pairs(x, y)
    stddev_product = over(F.stddev_pop(x)) * over(F.stddev_pop(y))
    return F.when(
        is_non_constant(x, over) & is_non_constant(y, over),
        F.try_divide(over(F.covar_pop(x, y)), stddev_product),
    )
