"""Lossless RFC 4180 CSV options and a parallel reader that assigns record numbers.

Spark's built-in reader needs one task per file when values can contain line breaks, rewrites those breaks in CRLF files
and cannot number records. This module reads files as splittable text lines instead. A line with an odd number of quotes
opens a multiline value, and the next such line closes it. A first pass counts the records in each split for both
possible initial states (inside or outside quotes); prefix sums over the splits then resolve the quote state and record
offsets. Only multiline records require a group-by.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulwire.functions.columns import with_columns_once
from haulwire.operators.sizing import broadcast_if_tiny
from haulwire.sources.storage import materialize

# Null is written as an empty field and an empty string as "". A null sentinel that appears in no file stops Spark from
# reading both as null; U+FFFF is a noncharacter. The parser drops NULs unless the escape character escapes itself.
_PARSE_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "nullValue": "\uffffnull\uffff",
}
READ_OPTIONS = {**_PARSE_OPTIONS, "header": "true", "multiLine": "true"}
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"

_SPLIT_KEY = ["file_path", "file_block_start"]
_COUNTED_LINES_SCHEMA = """
    file_path string, file_block_start bigint, value string, toggles boolean, ends_run boolean,
    lines bigint, toggled bigint, opened_from_outside bigint, opened_from_inside bigint"""


def parse_numbered_records(
    text_df: DataFrame,
    fields: Sequence[str],
    group_key_fn: Callable[[Column], Column] = lambda path: path,
    sort_key_fn: Callable[[Column], Column] = lambda path: path,
) -> DataFrame:
    """Parse CSV lines from ``spark.read.text`` into ``unit``, a 1-based ``record_no`` and the string ``fields``.

    Files whose paths have the same ``group_key_fn`` result share one number sequence, ordered by ``sort_key_fn``.
    Field positions come from each file's header; fields missing from the header are null.
    """
    raw_lines_df = text_df.select(
        *(f"_metadata.{name}" for name in _SPLIT_KEY), "value"
    )
    lines_df = raw_lines_df.mapInArrow(_count_lines, _COUNTED_LINES_SCHEMA)
    splits_df = materialize(
        _describe_splits(lines_df, fields, group_key_fn, sort_key_fn)
    )
    num_columns = splits_df.agg(F.max("width")).first()[0] or 1

    starts_in_quotes = F.col("starts_inside")
    toggles_quote = F.col("toggles")
    is_continuation = (
        (F.col("toggled") - toggles_quote.cast("int")) % 2 == 1
    ) != starts_in_quotes
    split_record_no = _get_opened_record_count(starts_in_quotes) - F.col(
        "header_ahead"
    ).cast("int")
    numbered_df = (
        lines_df.join(broadcast_if_tiny(splits_df), _SPLIT_KEY)
        .where(
            (~F.col("header_ahead") | (split_record_no > 0))
            & (is_continuation | ~F.col("value").isin("", "\r"))
        )
        .withColumns(
            {
                "record_no": F.col("records_before") + split_record_no,
                "spans_lines": toggles_quote | is_continuation,
            }
        )
    )
    single_line_df = numbered_df.where(~F.col("spans_lines")).select(
        "unit", "record_no", "positions", "value"
    )
    records_df = single_line_df.unionByName(
        _merge_multiline_records(numbered_df.where("spans_lines"))
    )

    csv_schema = ", ".join(f"c{position} string" for position in range(num_columns))
    parsed = F.from_csv(F.rtrim("value", F.lit("\r")), csv_schema, _PARSE_OPTIONS)
    cells_df = with_columns_once(
        records_df.withColumn("parsed", parsed), {"cells": F.expr("array(parsed.*)")}
    )
    field_cols = (
        F.get("cells", F.col("positions")[index] - 1).alias(name)
        for index, name in enumerate(fields)
    )
    return cells_df.select("unit", "record_no", *field_cols)


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add running counts of lines, quote state toggles and record starts within each split."""
    current_split = None
    totals = np.zeros(4, dtype=np.int64)
    for chunk in (chunk for batch in batches for chunk in _slice_batch_by_split(batch)):
        split = [chunk[name][0].as_py() for name in _SPLIT_KEY]
        if split != current_split:
            current_split = split
            totals = np.zeros(4, dtype=np.int64)
        toggles_quote = pc.count_substring(chunk["value"], '"').to_numpy() % 2 == 1
        non_empty = ~pc.is_in(chunk["value"], pa.array(["", "\r"])).to_numpy(
            zero_copy_only=False
        )
        is_toggled = (totals[1] + np.cumsum(toggles_quote) - toggles_quote) % 2 == 1
        deltas = [
            np.ones(len(chunk), dtype=np.int64),
            toggles_quote,
            non_empty & ~is_toggled,
            non_empty & is_toggled,
        ]
        counts = totals[:, None] + np.cumsum(deltas, axis=1)
        totals = counts[:, -1]
        new_cols = {"toggles": toggles_quote, "ends_run": counts[0] == totals[0]}
        new_cols.update(
            zip(
                ("lines", "toggled", "opened_from_outside", "opened_from_inside"),
                counts,
            )
        )
        yield pa.record_batch(
            {**dict(zip(chunk.schema.names, chunk.columns)), **new_cols}
        )


def _slice_batch_by_split(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Slice a batch at split boundaries. Tasks read splits sequentially, so each split's rows are contiguous."""
    if not len(batch):
        return []
    is_boundary = pc.or_(
        *(pc.not_equal(batch[name][1:], batch[name][:-1]) for name in _SPLIT_KEY)
    )
    starts = [0, *(np.flatnonzero(is_boundary.to_numpy(zero_copy_only=False)) + 1)]
    return [batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)])]


def _get_opened_record_count(starts_in_quotes: Column) -> Column:
    return F.when(starts_in_quotes, F.col("opened_from_inside")).otherwise(
        F.col("opened_from_outside")
    )


def _describe_splits(
    lines_df: DataFrame,
    fields: Sequence[str],
    group_key_fn: Callable[[Column], Column],
    sort_key_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return each split's initial quote state, record offset, column layout and whether it starts before the header."""
    is_first_record = (F.col("opened_from_outside") == 1) & ~F.col("value").isin(
        "", "\r"
    )
    totals = (
        F.max(name).alias(name)
        for name in ("toggled", "opened_from_outside", "opened_from_inside")
    )
    first_line = F.min_by("value", F.when(is_first_record, F.col("lines"))).alias(
        "first_line"
    )
    splits_df = (
        lines_df.where(F.col("ends_run") | is_first_record)
        .groupBy(*_SPLIT_KEY)
        .agg(*totals, first_line)
    )

    path = F.col("file_path")
    preceding = (Window.unboundedPreceding, -1)
    file_window = Window.partitionBy("unit", path).orderBy("file_block_start")
    unit_window = (
        Window.partitionBy("unit")
        .orderBy(sort_key_fn(path), *_SPLIT_KEY)
        .rowsBetween(*preceding)
    )
    header = F.first("first_line", ignorenulls=True).over(file_window)
    quoted_names = F.regexp_extract_all(
        F.rtrim(header, F.lit("\r")), F.lit(rf"(?:\A|(?<=,))\G({_FIELD_PATTERN}),?")
    )
    names = F.transform(quoted_names, lambda name: F.btrim(name, F.lit('"')))
    record_count = F.greatest(
        F.col("opened") - F.col("header_ahead").cast("int"), F.lit(0)
    )
    return (
        splits_df.withColumn("unit", group_key_fn(path))
        .withColumn(
            "starts_inside",
            F.zeroifnull(F.sum("toggled").over(file_window.rowsBetween(*preceding))) % 2
            == 1,
        )
        .withColumns(
            {"opened": _get_opened_record_count(F.col("starts_inside")), "names": names}
        )
        .withColumn(
            "header_ahead",
            F.zeroifnull(F.sum("opened").over(file_window.rowsBetween(*preceding)))
            == 0,
        )
        .select(
            *_SPLIT_KEY,
            "unit",
            "starts_inside",
            "header_ahead",
            F.zeroifnull(F.sum(record_count).over(unit_window)).alias("records_before"),
            F.size("names").alias("width"),
            F.array(
                *(F.array_position("names", name).cast("int") for name in fields)
            ).alias("positions"),
        )
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble multiline records. Raise on a quote inside an unquoted value, which would merge separate records."""
    parts = F.sort_array(F.collect_list(F.struct("file_block_start", "lines", "value")))
    merged_df = lines_df.groupBy("unit", "record_no", "positions").agg(
        F.array_join(parts["value"], "\n").alias("value")
    )
    error = F.raise_error(
        F.format_string("record %d of %s has a stray quote", "record_no", "unit")
    )
    return merged_df.withColumn(
        "value",
        F.when(F.col("value").rlike(_RECORD_PATTERN), F.col("value")).otherwise(error),
    )
