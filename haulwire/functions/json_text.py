"""Strict JSON parsing and byte-exact JSON serialization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.functions.columns import ColumnOrName, as_column, let, with_columns_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Control characters that have no short escape and whose hex code contains a letter.
_ESCAPES_WITH_HEX_LETTERS = ("0B", "0E", "0F", "1A", "1B", "1C", "1D", "1E", "1F")


def with_json_object(
    df: DataFrame, text: ColumnOrName, members: str, name: str
) -> DataFrame:
    """Parse JSON into struct column ``name`` with DDL schema ``members``; null unless the text is exactly one object.

    Spark's parser stops after the first value and returns partial results for malformed input. The text is therefore
    parsed as the first element of an array, and accepted only if the sentinel element after it parses intact.
    """
    text = as_column(text)
    sentinel = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), sentinel.cast("string"), F.lit("}]")
    )
    fields = ", ".join(filter(None, [members, "_seal bigint"]))
    parsed = F.from_json(wrapped_json, f"array<struct<{fields}>>", _STRICT_JSON_OPTIONS)

    def unwrap_if_valid(items: Column) -> Column:
        return F.when(
            (F.size(items) == 2) & (F.get(items, 1)["_seal"] == sentinel),
            F.get(items, 0),
        )

    return with_columns_once(df, {name: let(parsed, unwrap_if_valid)})


def with_string_members(
    df: DataFrame, text: ColumnOrName, members: Sequence[str]
) -> DataFrame:
    """Extract top-level ``members`` as columns; null unless the text is a JSON object and the member is a string."""
    parsed_df = with_json_object(
        df, text, ", ".join(f"`{member}` variant" for member in members), "_object"
    )
    values = {member: F.col("_object")[member] for member in members}
    string_cols = {
        name: F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
        for name, value in values.items()
    }
    return parsed_df.withColumns(string_cols).drop("_object")


def to_json_object(*members: ColumnOrName) -> Column:
    """Serialize columns as a compact JSON object, preserving column order and null fields."""
    return F.to_json(F.struct(*members), {"ignoreNullFields": "false"})


def lowercase_unicode_escapes(text: ColumnOrName) -> Column:
    """Rewrite Spark's ``\\u001F`` escapes as ``\\u001f`` to match JavaScript and Python output."""
    text = lowercased = as_column(text)
    # Swap escaped backslashes for a placeholder control character, which cannot occur unescaped in JSON.
    lowercased = F.replace(lowercased, F.lit("\\\\"), F.lit("\x01"))
    for code in _ESCAPES_WITH_HEX_LETTERS:
        lowercased = F.replace(
            lowercased, F.lit(f"\\u00{code}"), F.lit(f"\\u00{code.lower()}")
        )
    return F.when(
        text.contains("\\u00"), F.replace(lowercased, F.lit("\x01"), F.lit("\\\\"))
    ).otherwise(text)


def append_json_member(text: ColumnOrName, name: str, value: ColumnOrName) -> Column:
    """Append a member to a serialized non-empty JSON object, leaving the preceding bytes unchanged."""
    prefix = F.substring(text, 1, F.length(text) - 1)
    return F.concat(
        prefix,
        F.lit(","),
        F.substr(to_json_object(as_column(value).alias(name)), F.lit(2)),
    )
