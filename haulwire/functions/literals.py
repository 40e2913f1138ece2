"""Parsing and formatting of PostgreSQL-style range, hstore and composite literals."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.functions.clock import parse_time_text
from haulwire.functions.columns import (
    ColumnOrName,
    as_column,
    first_matching_label,
    let,
    with_columns_once,
)

RANGE = "range"
EMPTY = "empty"
MALFORMED = "malformed"

_BOUND_PATTERN = r'("[^",]++"|[^",\])]*+)'
_RANGE_PATTERN = rf"\A([\[(]){_BOUND_PATTERN},{_BOUND_PATTERN}([\])])\z"

_QUOTED_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_HSTORE_PAIR_PATTERN = (
    rf"(?s)({_QUOTED_STRING_PATTERN}) *+=> *+({_QUOTED_STRING_PATTERN}|NULL)"
)

_COMPOSITE_FIELD_PATTERN = r'(?:[^",()\\]++|\\.|"(?:[^"\\]++|\\.)*+")*+'


def with_parsed_range(
    df: DataFrame, text_col: str, parse_bound: Callable[[str], Column] = parse_time_text
) -> DataFrame:
    """Parse literals like ``["2024-03-01 08:00:00",)`` into ``range_kind``, both bounds and the two brackets.

    A bound that is left out is unbounded and null. For the kinds "empty" and "malformed", all three are null.
    ``parse_bound`` gives null for text that it cannot read; pass another one for ranges of numbers or dates.
    """
    opening, lower, upper, closing = (
        F.regexp_extract(text_col, _RANGE_PATTERN, group) for group in range(1, 5)
    )
    raw_bounds = {
        "_lower": F.btrim(lower, F.lit('"')),
        "_upper": F.btrim(upper, F.lit('"')),
    }
    parsed_df = df.withColumns(raw_bounds).withColumns(
        {
            "lower_bound": parse_bound("_lower"),
            "upper_bound": parse_bound("_upper"),
            "bounds": F.concat(opening, closing),
        }
    )
    is_valid = F.expr(
        "bounds <> '' AND (_lower = '' OR lower_bound IS NOT NULL) AND (_upper = '' OR upper_bound IS NOT NULL)"
    )
    range_kind = first_matching_label(
        {
            RANGE: is_valid,
            EMPTY: F.col(text_col) == EMPTY,
            MALFORMED: F.isnotnull(text_col),
        }
    )
    bound_cols = (
        F.when(is_valid, F.col(name)).alias(name)
        for name in ("lower_bound", "upper_bound", "bounds")
    )
    return parsed_df.select(*df.columns, range_kind.alias("range_kind"), *bound_cols)


def range_contains(value: ColumnOrName) -> Column:
    """Return whether the parsed range contains the value; null for a null value or a malformed literal."""
    value, bounds = as_column(value), F.col("bounds")
    lower = F.col("lower_bound")
    upper = F.col("upper_bound")
    satisfies_lower = (
        lower.isNull() | (value > lower) | ((value == lower) & bounds.startswith("["))
    )
    satisfies_upper = (
        upper.isNull() | (value < upper) | ((value == upper) & bounds.endswith("]"))
    )
    is_comparable = value.isNotNull() & (F.col("range_kind") != MALFORMED)
    return F.when(
        is_comparable,
        (F.col("range_kind") == RANGE) & satisfies_lower & satisfies_upper,
    )


def is_valid_hstore(text: ColumnOrName) -> Column:
    """Return whether the text consists entirely of comma-separated ``"key"=>"value"`` or ``"key"=>NULL`` pairs."""
    return as_column(text).rlike(
        rf"\A{_HSTORE_PAIR_PATTERN}(?: *+, *+{_HSTORE_PAIR_PATTERN})*+\z"
    )


def explode_hstore(
    df: DataFrame, id_cols: Sequence[str], text_col: str, key_col: str, value_col: str
) -> DataFrame:
    """Explode each hstore into one row per distinct key, keeping its last value. Invalid literals produce no rows."""

    def unquote(token: Column) -> Column:
        inner = F.substring(token, 2, F.length(token) - 2)
        return F.when(token != "NULL", F.regexp_replace(inner, r"(?s)\\(.)", "$1"))

    def extract_reversed(group: int) -> Column:
        return F.reverse(
            F.transform(
                F.regexp_extract_all(text_col, F.lit(_HSTORE_PAIR_PATTERN), group),
                unquote,
            )
        )

    def build_entry(key: Column) -> Column:
        last_value = F.element_at("_values", F.array_position("_keys", key).cast("int"))
        return F.struct(key.alias(key_col), last_value.alias(value_col))

    parsed_df = df.where(is_valid_hstore(text_col)).withColumns(
        {"_keys": extract_reversed(1), "_values": extract_reversed(2)}
    )
    return parsed_df.select(
        *id_cols, F.inline(F.transform(F.array_distinct("_keys"), build_entry))
    )


def find_malformed_hstore(
    df: DataFrame, id_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Return the non-empty literals that :func:`explode_hstore` skips, for reporting."""
    return df.where((F.col(text_col) != "") & ~is_valid_hstore(text_col)).select(
        *id_cols, text_col
    )


def format_composite(*fields: ColumnOrName) -> Column:
    """Format a composite literal such as ``(1,,"a b")``, leaving null fields empty and quoting values as needed."""

    def format_field(field: ColumnOrName) -> Column:
        text = as_column(field).cast("string")
        quoted = F.concat(
            F.lit('"'), F.regexp_replace(text, r'["\\]', "$0$0"), F.lit('"')
        )
        return (
            F.when(text.isNull(), "")
            .when(text.rlike(r'["\\,()\s]|\A\z'), quoted)
            .otherwise(text)
        )

    return F.concat(
        F.lit("("), F.concat_ws(",", *map(format_field, fields)), F.lit(")")
    )


def with_parsed_composite(
    df: DataFrame, text_col: str, fields: Mapping[str, str | Callable[[Column], Column]]
) -> DataFrame:
    """Parse composite literals into columns. ``fields`` maps each column name to a SQL type or a parser function.

    ``defect`` flags a literal that is malformed or has the wrong number of fields; all its fields are then null. A
    field that cannot be cast to its type is also null.
    """
    is_well_formed = F.col(text_col).rlike(
        rf"(?s)\A\({_COMPOSITE_FIELD_PATTERN}(?:,{_COMPOSITE_FIELD_PATTERN})*+\)\z"
    )
    tokens = F.when(
        is_well_formed,
        F.regexp_extract_all(text_col, F.lit(rf"(?s)[(,]({_COMPOSITE_FIELD_PATTERN})")),
    )
    field_count_matches = F.array_size("_tokens") == len(fields)

    def parse_field(
        index: int, type_or_parser: str | Callable[[Column], Column]
    ) -> Column:
        token = F.when(
            field_count_matches, F.nullif(F.col("_tokens")[index], F.lit(""))
        )
        value = F.regexp_replace(token, r'(?s)\A"|\\(.)|"(")|"', "$1$2")
        return (
            value.try_cast(type_or_parser)
            if isinstance(type_or_parser, str)
            else let(value, type_or_parser)
        )

    defect = first_matching_label(
        {
            "wrong_field_count": ~field_count_matches,
            MALFORMED: F.isnotnull(text_col) & F.isnull("_tokens"),
        }
    )
    parsed_fields = {
        name: parse_field(index, type_or_parser)
        for index, (name, type_or_parser) in enumerate(fields.items())
    }
    return (
        with_columns_once(df, {"_tokens": tokens})
        .withColumns({**parsed_fields, "defect": defect})
        .drop("_tokens")
    )
