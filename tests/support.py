"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulwire.operators.blocks import MIN_BLOCK_ROWS_SETTING
from haulwire.operators.sizing import SMALL_INPUT_SETTING
from haulwire.plans.equivalent_sql import expand_sql_macros
from haulwire.sources.tables import SCHEMAS, create_literal_df

LARGE_INPUT_SETTINGS = {SMALL_INPUT_SETTING: "0", MIN_BLOCK_ROWS_SETTING: "2"}


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def collect_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, casting timestamp columns to UTC."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = (
        c.cast(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(c.type) else c
        for c in arrow_table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def records(table: DataFrame | pa.Table) -> list[dict]:
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def make_table(spark: SparkSession, table_name: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with the named input table's schema, filling omitted columns with null."""
    columns = StructType.fromDDL(SCHEMAS[table_name]).names
    return create_literal_df(
        spark,
        [[row.get(column) for column in columns] for row in rows],
        SCHEMAS[table_name],
    )


def evaluate(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate an expression with each value as column ``x`` and return the results in input order."""
    df = create_literal_df(
        spark, list(enumerate(values)), f"n int, x {data_type}"
    ).repartition(1)
    return [
        value
        for _, value in sorted(
            collect_tuples(df.select("n", expression.alias("y"))),
            key=lambda row: row[0],
        )
    ]


def run_sql(statement: str, tables_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(expand_sql_macros(statement)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floating-point rounding."""
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
    actual_rows, expected_rows = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame | pa.Table) else rows,
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _is_close(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)}/{len(expected_rows)} rows differ, first: {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so rounding errors do not misalign the compared rows."""
    return tuple(
        _value_sort_key(value)
        for value in sorted(row, key=lambda value: isinstance(value, float))
    )


def _value_sort_key(value: object) -> tuple:
    if value is None or value != value:
        return (str(value),)
    if isinstance(value, dict | list | tuple):
        return "nested", tuple(
            map(_value_sort_key, value.values() if isinstance(value, dict) else value)
        )
    if isinstance(value, float):
        return "number", float(f"{value:.7g}")
    return (
        "number" if isinstance(value, int | Decimal) else type(value).__name__
    ), value


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
