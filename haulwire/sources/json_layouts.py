"""Small tables as whole JSON documents, in the six layouts that data frame tools exchange.

======= ==============================================================================
records ``[{column: value}]``
values  ``[[value]]``
index   ``{label: {column: value}}``
columns ``{column: {label: value}}``
split   ``{"columns": [column], "index": [label], "data": [[value]]}``
table   ``{"schema": {"fields": [{"name": column, "type": type}]}, "data": [{column: value}]}``
======= ==============================================================================

A table is an array of structs, and its labels count from 0. Nulls are always written out.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StructType,
)

from haulwire.functions.columns import ColumnOrName, as_column, let

LAYOUTS = ("records", "values", "index", "columns", "split", "table")

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}
_JSON_TYPES = {
    BooleanType: "boolean",
    IntegralType: "integer",
    NumericType: "number",
    DataType: "string",
}


def to_document(table: ColumnOrName, columns: StructType, layout: str) -> Column:
    """The text of an array of structs that have these ``columns``."""
    table = as_column(table)
    labels = F.transform(table, lambda _, label: label)

    def labelled(values: Column) -> Column:
        return F.map_from_arrays(labels, values)

    def listed(texts: Column) -> Column:
        return F.concat(F.lit("["), F.array_join(texts, ","), F.lit("]"))

    def cells(row: Column) -> Column:
        # An array has one type, so each value is written as an array of its own, which then loses its brackets.
        return listed(
            F.array(
                *(
                    F.btrim(F.to_json(F.array(row[name])), F.lit("[]"))
                    for name in columns.names
                )
            )
        )

    match layout:
        case "records":
            return F.to_json(table, _KEEP_NULLS_OPTIONS)
        case "values":
            return listed(F.transform(table, cells))
        case "index":
            return F.to_json(labelled(table), _KEEP_NULLS_OPTIONS)
        case "columns":
            return F.to_json(
                F.struct(*(labelled(table[name]).alias(name) for name in columns.names))
            )
        case "split":
            parts = (
                F.lit(json.dumps(columns.names)),
                F.to_json(labels),
                listed(F.transform(table, cells)),
            )
            return F.format_string('{"columns":%s,"index":%s,"data":%s}', *parts)
        case "table":
            fields = json.dumps(
                [
                    {"name": field.name, "type": _get_json_type(field.dataType)}
                    for field in columns
                ]
            )
            return F.format_string(
                '{"schema":{"fields":%s},"data":%s}',
                F.lit(fields),
                F.to_json(table, _KEEP_NULLS_OPTIONS),
            )
    raise ValueError(f"the layout must be one of {LAYOUTS}, not {layout!r}")


def from_document(text: ColumnOrName, columns: StructType, layout: str) -> Column:
    """The rows of a document as an array of structs with these ``columns``, in the order of their labels."""
    records = ArrayType(columns)

    def by_label(entries: Column) -> Column:
        numbered = F.arrays_zip(
            F.map_keys(entries).cast("array<bigint>"),
            F.map_values(entries).alias("value"),
        )
        return F.sort_array(numbered)["value"]

    def typed(rows: Column, places: list[Column | int]) -> Column:
        def row(cells: Column) -> Column:
            return F.struct(
                *(
                    F.get(cells, at).cast(f.dataType).alias(f.name)
                    for at, f in zip(places, columns)
                )
            )

        return F.transform(rows, row)

    def from_split(parts: Column) -> Column:
        return typed(
            parts["data"],
            [
                F.array_position(parts["columns"], n).cast("int") - 1
                for n in columns.names
            ],
        )

    def from_columns(parts: Column) -> Column:
        return F.arrays_zip(
            *(by_label(parts[name]).alias(name) for name in columns.names)
        )

    match layout:
        case "records":
            return F.from_json(text, records)
        case "values":
            return typed(
                F.from_json(text, "array<array<string>>"), list(range(len(columns)))
            )
        case "index":
            return let(
                F.from_json(text, f"map<string, struct<{columns.toDDL()}>>"), by_label
            )
        case "columns":
            maps = ", ".join(
                f"`{field.name}` map<string, {field.dataType.simpleString()}>"
                for field in columns
            )
            return let(F.from_json(text, maps), from_columns)
        case "split":
            return let(
                F.from_json(text, "columns array<string>, data array<array<string>>"),
                from_split,
            )
        case "table":
            return F.from_json(text, StructType().add("data", records))["data"]
    raise ValueError(f"the layout must be one of {LAYOUTS}, not {layout!r}")


def _get_json_type(data_type: DataType) -> str:
    return next(
        name for kind, name in _JSON_TYPES.items() if isinstance(data_type, kind)
    )
