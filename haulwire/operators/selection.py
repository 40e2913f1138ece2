"""Select columns by name or type, and filter rows by SQL expression, time or completeness."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from haulwire.functions.clock import micros_between, micros_of_day


@dataclass(frozen=True)
class ColumnSelector:
    """Selects columns that are listed in ``names``, match the regex ``pattern`` or have one of the given ``types``."""

    names: Collection[str] = ()
    pattern: str | None = None
    types: tuple[type[DataType], ...] = ()

    def of(self, df: DataFrame) -> list[str]:
        """Return the matching column names in schema order. Raise ``KeyError`` if any of ``names`` is missing."""
        if missing_cols := set(self.names) - set(df.columns):
            raise KeyError(f"the table has no columns {sorted(missing_cols)}")
        name_matches = {
            *self.names,
            *(
                name
                for name in df.columns
                if self.pattern and re.search(self.pattern, name)
            ),
        }
        return [
            field.name
            for field in df.schema
            if field.name in name_matches or isinstance(field.dataType, self.types)
        ]


def apply_sql_expressions(
    df: DataFrame,
    conditions: Sequence[str] = (),
    columns: Mapping[str, str] | None = None,
    params: Mapping[str, object] | None = None,
) -> DataFrame:
    """Filter to rows that satisfy all ``conditions`` and add ``columns``, both given as Spark SQL expressions.

    Expressions reference ``params`` as ``:name``. Parameters are bound as literals, never interpolated into the SQL.
    """
    projections = (
        f"({expr}) AS `{name.replace('`', '``')}`"
        for name, expr in (columns or {}).items()
    )
    predicate = " AND ".join(f"({expr})" for expr in conditions) or "true"
    select_list, predicate = (
        part.replace("{", "{{").replace("}", "}}")
        for part in (", ".join(["*", *projections]), predicate)
    )
    return df.sparkSession.sql(
        f"SELECT {select_list} FROM {{rows}} WHERE {predicate}",
        dict(params or {}),
        rows=df,
    )


def with_time_offsets(df: DataFrame, time_col: str) -> DataFrame:
    """Add interval columns for filtering by time: ``time_of_day`` (UTC), ``after_first`` and ``before_last``.

    The last two are offsets from the earliest and latest timestamps in ``df``, which are only computed if a
    downstream step uses them.
    """
    min_time, max_time = (
        df.agg(agg_func(time_col)).scalar() for agg_func in (F.min, F.max)
    )
    offsets = {
        "time_of_day": micros_of_day(time_col),
        "after_first": micros_between(min_time, time_col),
        "before_last": micros_between(time_col, max_time),
    }
    return df.withColumns(
        {
            name: micros * F.lit(timedelta(microseconds=1))
            for name, micros in offsets.items()
        }
    )


def non_null_values(columns: Sequence[Column]) -> Column:
    """Return an array of each row's non-null values, for completeness thresholds and row-wise aggregations."""
    return F.array_compact(F.array(*columns))
