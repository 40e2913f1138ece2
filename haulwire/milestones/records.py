"""Flatten milestone change records and select the ones to process."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.functions.clock import NULL_TIMESTAMP_SENTINEL, parse_nullable_timestamp
from haulwire.functions.columns import first_matching_label, recode
from haulwire.milestones.statuses import STATUSES

UNPROCESSED = "Not Processed"


def flatten_changes(changes: DataFrame) -> DataFrame:
    """Flatten the attribute maps of batch or streaming change records. Missing attributes become null.

    ``event_time`` is the parsed ``event_date_time``, or null if that is invalid or the null timestamp sentinel.
    """
    flattened = changes.selectExpr(
        "sequence_no",
        "event_name",
        "created_at",
        "new_image IS NOT NULL AS has_image",
        "new_image.fk_order_no.s AS fk_order_no",
        "new_image.fk_order_status_id.s AS status_code",
        "new_image.event_date_time.s AS event_date_time",
        "new_image.process_state.s AS process_state",
        "new_image.uuid.s AS uuid",
    )
    return flattened.withColumn(
        "event_time", parse_nullable_timestamp("event_date_time")
    )


def is_known_status() -> Column:
    """Return whether a flattened record has a known carrier status code. The result is never null."""
    return F.coalesce(F.col("status_code").isin(*STATUSES), F.lit(False))


def with_processing_decision(records: DataFrame) -> DataFrame:
    """Add the status's ``description`` and ``stop_sequence``, plus a ``verdict`` of ``process`` or the skip reason."""
    decision = first_matching_label(
        {
            "no_image": ~F.col("has_image"),
            "unknown_status": F.isnull("description"),
            "no_time": F.col("event_date_time") == NULL_TIMESTAMP_SENTINEL,
            "other_state": ~F.col("process_state").eqNullSafe(UNPROCESSED),
        },
        otherwise="process",
    )
    decoded = records.withColumns(
        {
            "description": recode(
                "status_code", {code: text for code, (text, _) in STATUSES.items()}
            ),
            "stop_sequence": recode(
                "status_code", {code: stop for code, (_, stop) in STATUSES.items()}
            ),
        }
    )
    return decoded.withColumn("verdict", decision)


def get_processable_records(changes: DataFrame) -> DataFrame:
    """Return the records to process, with the columns a payload needs. Redelivered records are not deduplicated."""
    processable = with_processing_decision(flatten_changes(changes)).where(
        F.col("verdict") == "process"
    )
    return processable.drop(
        "event_name", "has_image", "process_state", "event_time", "verdict"
    )
