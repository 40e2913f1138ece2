"""Rolling aggregates over trailing window frames of any length.

The cost is independent of the number of rows in a frame, and a frame may span any number of blocks. Frames never
include rows that sort after the current row.

The ``*_totals`` functions subtract two running totals, which is exact for integers and decimals. They return each
frame as a struct of ``rows`` (row count), ``values`` (non-null count) and ``total`` (sum, null if there are no values).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from fractions import Fraction
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.functions.clock import floor_div, to_micros, add_micros
from haulwire.operators.expanding import expanding_brackets
from haulwire.operators.lookups import join_lookup
from haulwire.operators.measures import Count, Extent, RunningMeasure, Sum, count_rows
from haulwire.operators.quantiles import interpolate
from haulwire.operators.series import Series

# Sort position of a frame's lower bound relative to data rows with the same timestamp.
_BEFORE_ROWS, _ROW, _AFTER_ROWS = 0, 1, 2
_PARTIAL_AGGREGATES = ("rows", "values", "total")


@dataclass(frozen=True)
class Since:
    """A window frame that starts at ``bound``, a timestamp earlier than the current row's."""

    bound: Column
    include_bound: bool = False


def compute_range_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    value_col: str,
    frames: Mapping[str, Since],
) -> DataFrame:
    """Return ``id_col``, ``value_col`` and each frame's totals, for series ordered by ``time_col`` and the unique ``id_col``."""

    def build_marker(name: str, timestamp: Column, tag: int, value: Column) -> Column:
        return F.struct(
            F.lit(name).alias("_frame"),
            timestamp.alias("_at"),
            F.lit(tag).alias("_tag"),
            value.alias(value_col),
        )

    markers = [build_marker("", F.col(time_col), _ROW, F.col(value_col))] + [
        build_marker(
            name,
            frame.bound,
            _BEFORE_ROWS if frame.include_bound else _AFTER_ROWS,
            F.lit(None),
        )
        for name, frame in frames.items()
    ]
    series = Series(
        df.select(*keys, id_col, F.inline(F.array(*markers))),
        keys,
        ["_at", "_tag", id_col],
    )
    running_df = _add_running_totals(series, value_col, is_row=F.col("_tag") == _ROW)

    def get_marker_totals(name: str) -> Column:
        fields = (
            F.max(F.when(F.col("_frame") == name, F.col("_so_far")[field])).alias(field)
            for field in _PARTIAL_AGGREGATES
        )
        return F.struct(*fields)

    totals_df = running_df.groupBy(id_col).agg(
        F.max(value_col).alias(value_col),
        get_marker_totals("").alias("_so_far"),
        *(get_marker_totals(name).alias(name) for name in frames),
    )
    return totals_df.select(
        id_col,
        value_col,
        *(
            _subtract_totals(totals_df, "_so_far", F.col(name)).alias(name)
            for name in frames
        ),
    )


def compute_rolling_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    value_col: str,
    duration: timedelta,
) -> DataFrame:
    """Compute totals over the trailing ``duration`` for windows closed on ``right``, ``both``, ``neither`` and ``left``.

    The right endpoint is the current row, so earlier rows with the same timestamp are included in all four.
    """
    lower_bound = add_micros(time_col, -to_micros(duration))
    totals_df = compute_range_totals(
        df,
        keys,
        time_col,
        id_col,
        value_col,
        {"right": Since(lower_bound), "both": Since(lower_bound, True)},
    )
    current_row = F.struct(
        F.lit(1).alias("rows"),
        F.isnotnull(value_col).cast("int").alias("values"),
        F.col(value_col).alias("total"),
    )
    return totals_df.withColumns(
        {
            "neither": _subtract_totals(totals_df, "right", current_row),
            "left": _subtract_totals(totals_df, "both", current_row),
        }
    )


def add_last_n_totals(
    series: Series, value_col: str, window_size: Column, output_col: str
) -> DataFrame:
    """Add ``output_col`` with totals over the ``window_size`` rows ending at the current row. The size may vary by row."""
    running_df = _add_running_totals(series, value_col)
    prefix_df = running_df.select(
        *series.keys,
        F.col("_so_far.rows").alias("_skipped"),
        F.col("_so_far").alias("_before"),
    )
    probe_df = running_df.withColumn("_skipped", F.col("_so_far.rows") - window_size)
    joined_df = join_lookup(
        probe_df, prefix_df, [*series.keys, "_skipped"], match_nulls=True
    )
    return joined_df.select(
        *series.columns,
        _subtract_totals(joined_df, "_so_far", F.col("_before")).alias(output_col),
    )


def compute_rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    value_col: str,
    duration: timedelta,
    **measure_types: type[RunningMeasure],
) -> DataFrame:
    """Return ``id_col`` and running measures of ``value_col``, such as ``Max`` or ``Spread``, over (time - duration, time].

    Time is bucketed by ``duration``, so a frame is a suffix of one bucket plus a prefix of the next. Each is a running
    measure within its bucket, so no subtraction is needed (the van Herk/Gil-Werman algorithm).
    """
    duration_micros = to_micros(duration)
    time_micros = F.unix_micros(time_col)
    endpoints = F.stack(
        F.lit(2),
        time_micros,
        F.lit(_ROW),
        F.col(value_col),
        time_micros - duration_micros,
        F.lit(_AFTER_ROWS),
        F.lit(None),
    )
    markers_df = df.select(*keys, id_col, endpoints.alias("_at", "_tag", value_col))
    bucketed_series = Series(
        markers_df.withColumn("_slot", floor_div(F.col("_at"), duration_micros)),
        [*keys, "_slot"],
        ["_at", "_tag", id_col],
    )
    partial_df = bucketed_series.with_columns(
        **{
            f"_late_{name}": measure_type(value_col)
            for name, measure_type in measure_types.items()
        },
        **{
            f"_early_{name}": measure_type(value_col, Extent.ONWARD)
            for name, measure_type in measure_types.items()
        },
    )

    def get_partial(col_name: str, tag: int) -> Column:
        return F.any_value(F.when(F.col("_tag") == tag, F.col(col_name)), True)

    def merge_partials(name: str) -> Column:
        return measure_types[name](value_col).combine(
            get_partial(f"_late_{name}", _ROW),
            get_partial(f"_early_{name}", _AFTER_ROWS),
        )

    return partial_df.groupBy(id_col).agg(
        *(merge_partials(name).alias(name) for name in measure_types)
    )


def compute_rolling_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    value_col: str,
    duration: timedelta,
    quantiles: Mapping[str, tuple[Fraction, str]],
    closed: Literal["right", "both", "neither", "left"] = "right",
) -> DataFrame:
    """Return ``id_col``, the count ``n`` and the exact ``quantiles`` over the trailing ``duration``.

    Each quantile is a (probability, interpolation method) pair. Endpoints follow :func:`compute_rolling_totals`.
    Each value is inserted at its timestamp and removed ``duration`` later. This turns the frame into an expanding
    window with removals, so no task has to hold a whole frame.
    """
    if duration <= timedelta(0):
        raise ValueError("the span must be positive")
    time_micros = F.unix_micros(time_col)
    includes_current_row = closed in ("right", "both")
    removal_tag = {
        "right": _BEFORE_ROWS,
        "neither": _BEFORE_ROWS,
        "both": _AFTER_ROWS,
        "left": _AFTER_ROWS,
    }[closed]
    events = [
        (time_micros, _ROW, 1),
        (time_micros + to_micros(duration), removal_tag, -1),
        *([] if includes_current_row else [(time_micros, _ROW, 0)]),
    ]
    stacked_events = F.stack(
        F.lit(len(events)), *(F.lit(field) for event in events for field in event)
    )
    events_df = df.select(
        *keys, id_col, value_col, stacked_events.alias("_at", "_tag", "_move")
    )
    series = Series(events_df, keys, ["_at", "_tag", id_col, "_move"])
    bracket_names = {
        probability: f"_around_{index}"
        for index, (probability, _) in enumerate(quantiles.values())
    }
    brackets_df = expanding_brackets(
        series,
        F.col(value_col),
        F.col("_move"),
        {name: probability for probability, name in bracket_names.items()},
    )
    quantile_cols = (
        interpolate(bracket_names[probability], method).alias(name)
        for name, (probability, method) in quantiles.items()
    )
    return brackets_df.where(F.col("_move") == int(includes_current_row)).select(
        id_col, F.col("_size").alias("n"), *quantile_cols
    )


def _add_running_totals(
    series: Series, value_col: str, is_row: Column | None = None
) -> DataFrame:
    totals_df = series.with_columns(
        _rows=count_rows(is_row), _values=Count(value_col), _total=Sum(value_col)
    )
    return totals_df.select(
        *series.columns,
        F.struct(
            *(F.col(f"_{field}").alias(field) for field in _PARTIAL_AGGREGATES)
        ).alias("_so_far"),
    )


def _subtract_totals(df: DataFrame, totals_col: str, excluded_totals: Column) -> Column:
    """Subtract ``excluded_totals`` from ``totals_col`` field by field, treating nulls in ``excluded_totals`` as zero."""
    differences = {
        field: F.col(totals_col)[field] - F.coalesce(excluded_totals[field], F.lit(0))
        for field in _PARTIAL_AGGREGATES
    }
    differences["total"] = F.when(differences["values"] > 0, differences["total"]).cast(
        df.schema[totals_col].dataType["total"].dataType
    )
    return F.struct(*(value.alias(field) for field, value in differences.items()))
