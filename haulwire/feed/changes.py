"""Field-level change detection for each shipment file in an extract."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.feed.model import MILESTONE, NEW, X12_FIELDS, get_record_fields
from haulwire.functions.columns import nulls_last
from haulwire.operators.measures import Extent, count_rows, shifted
from haulwire.operators.series import Series

FILE_KEY_COLUMNS = ["file_nbr", "object_key"]


class FieldComparison(NamedTuple):
    """A field's old and new values. ``had_value`` is false for an X12 field if the previous row's ``x12`` is null."""

    old: Column
    new: Column
    changed: Column
    had_value: Column


def pair_with_previous_rows(prepared_feed: DataFrame) -> DataFrame:
    """Return the NEW rows to report changes for, each with its preceding row in the ``previous`` struct.

    Within a shipment file, rows are ordered OLD before NEW and then by event time, so the first NEW row (``step`` 0)
    is paired with the last OLD row. Files that lack either OLD or NEW rows are dropped. Milestones keep every step;
    other event types keep only the last. ``prepared_feed`` is read several times, so it should be materialized.
    """
    is_new = F.col("record_type") == NEW
    series = Series(
        prepared_feed,
        FILE_KEY_COLUMNS,
        [is_new, *nulls_last("event_time"), "input_seq"],
    )
    paired_rows = series.with_columns(
        previous=shifted(
            F.struct(*get_record_fields(prepared_feed), "x12", "customer_id"), 1
        ),
        old_rows=count_rows(~is_new),
        new_rows=count_rows(is_new),
        all_new_rows=count_rows(is_new, Extent.ALL),
    )
    is_last = F.col("new_rows") == F.col("all_new_rows")
    should_report = (
        is_new
        & (F.col("old_rows") > 0)
        & (is_last | (F.col("event_type") == MILESTONE))
    )
    return paired_rows.where(should_report).select(
        *prepared_feed.columns,
        "previous",
        (F.col("new_rows") - 1).cast("int").alias("step"),
    )


def explode_field_changes(paired_rows: DataFrame) -> DataFrame:
    """Return one row per step and changed field."""
    comparisons = _build_field_comparisons(paired_rows)
    stack_args = (
        column
        for name, comparison in comparisons.items()
        for column in (F.lit(name), comparison.old, comparison.new, comparison.changed)
    )
    unpivoted_fields = F.stack(F.lit(len(comparisons)), *stack_args).alias(
        "field_name", "old_value", "new_value", "changed"
    )
    changes = paired_rows.select(
        "input_seq", *FILE_KEY_COLUMNS, "step", unpivoted_fields
    ).where("changed")
    return changes.select(
        "input_seq",
        "field_name",
        "object_key",
        "file_nbr",
        "step",
        "old_value",
        "new_value",
    )


def changed_fields(paired_rows: DataFrame) -> Column:
    """Return an array of the names of the fields changed in each step, in message order."""
    names = (
        F.when(comparison.changed, name).otherwise("")
        for name, comparison in _build_field_comparisons(paired_rows).items()
    )
    return F.array_remove(F.array(*names), "")


def build_change_set_json(paired_rows: DataFrame) -> Column:
    """Serialize each step's changes as the JSON object ``{"field":{"old":...,"new":...},...}``."""

    def build_change_map(comparison: FieldComparison) -> Column:
        # Use a map because to_json omits null struct fields but preserves null map values.
        old_and_new = F.create_map(
            F.lit("old"), comparison.old, F.lit("new"), comparison.new
        )
        return F.when(
            comparison.changed,
            F.when(comparison.had_value, old_and_new).otherwise(
                F.create_map(F.lit("new"), comparison.new)
            ),
        )

    change_maps = (
        build_change_map(comparison).alias(name)
        for name, comparison in _build_field_comparisons(paired_rows).items()
    )
    return F.to_json(F.struct(*change_maps), {"ignoreNullFields": "true"})


def _build_field_comparisons(paired_rows: DataFrame) -> dict[str, FieldComparison]:
    """Build a comparison per field, in message order. X12 fields count as changed only if the current row has them."""
    previous, comparisons = F.col("previous"), {}
    for name in paired_rows.schema["previous"].dataType.names:
        old, new = previous[name], F.col(f"`{name}`")
        if name == "x12":
            for field in X12_FIELDS:
                changed = new.isNotNull() & (
                    old.isNull() | ~old[field].eqNullSafe(new[field])
                )
                comparisons[field] = FieldComparison(
                    old[field], new[field], changed, had_value=old.isNotNull()
                )
        else:
            comparisons[name] = FieldComparison(
                old, new, ~old.eqNullSafe(new), had_value=F.lit(True)
            )
    return comparisons
