"""Data validation rules for required columns and allowed values."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.functions.columns import (
    first_matching_label,
    is_null_or_empty,
    with_columns_once,
)
from haulwire.operators.selection import ColumnSelector

_TRAILING_WHITESPACE = " \t\n\v\f\r"


@dataclass(frozen=True)
class Required:
    """A rule that flags null, empty and whitespace-only values as ``missing``."""

    columns: ColumnSelector

    def problem(self, value: Column) -> Column:
        """Return the error code for ``value``, or null if it is valid."""
        return F.when(is_null_or_empty(_rtrim_whitespace(value)), "missing")


@dataclass(frozen=True)
class AllowedValues:
    """A rule that flags anything outside ``values`` as ``not_allowed``.

    A value that would be allowed without its trailing whitespace is flagged as ``padded`` instead.
    """

    columns: ColumnSelector
    values: Collection[str | None]

    def problem(self, value: Column) -> Column:
        """Return the error code for ``value``, or null if it is valid."""
        allowed = [text for text in self.values if text is not None]
        valid = F.when(value.isNull(), None in self.values).otherwise(
            value.isin(allowed)
        )
        return F.when(
            ~valid,
            first_matching_label(
                {"padded": _rtrim_whitespace(value).isin(allowed)}, "not_allowed"
            ),
        )


def with_validation_errors(
    df: DataFrame, rules: Sequence[Required | AllowedValues]
) -> DataFrame:
    """Add a ``problems`` array with each invalid column's name, string value and first failing rule's error code."""
    entries = []
    for name in df.columns:
        value = F.col(f"`{name}`").cast("string")
        rule_errors = (
            rule.problem(value) for rule in rules if name in rule.columns.of(df)
        )
        first_error = F.coalesce(*rule_errors, F.lit(None).cast("string"))
        entry = F.struct(
            F.lit(name).alias("field_name"),
            value.alias("field_value"),
            first_error.alias("problem"),
        )
        entries.append(F.when(first_error.isNotNull(), entry))
    return with_columns_once(df, {"problems": F.array_compact(F.array(*entries))})


def _rtrim_whitespace(value: Column) -> Column:
    return F.rtrim(value, F.lit(_TRAILING_WHITESPACE))
