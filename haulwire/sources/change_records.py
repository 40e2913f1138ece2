"""Parsing of DynamoDB Streams change records: JSON lines whose row images are maps of typed attributes.

::

    {"eventName": "INSERT", "dynamodb": {"SequenceNumber": "17", "ApproximateCreationDateTime": 1709280000.25,
                                         "Keys": {...}, "NewImage": {"FK_OrderNo": {"S": "10000045"}, ...}}}

The output matches the change table schemas, except that ``sequence_no`` is a string, which all jobs can still sort
and deduplicate by. All functions support both ``spark.read.text`` and ``spark.readStream.text`` input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.functions.clock import SECOND
from haulwire.functions.columns import first_matching_label
from haulwire.functions.json_text import with_json_object

# Map output column names to DynamoDB attribute names for the milestone and event status tables.
MILESTONE_ATTRIBUTES = {
    "fk_order_no": "FK_OrderNo",
    "fk_order_status_id": "FK_OrderStatusId",
    "event_date_time": "EventDateTime",
    "process_state": "ProcessState",
    "uuid": "UUid",
}
STATUS_ATTRIBUTES = {
    "fk_order_no": "FK_OrderNo",
    "tracking_no": "trackingNo",
    "customer_id": "customerId",
    "inserted_time_stamp": "InsertedTimeStamp",
    "payload": "payload",
    "delivery_status": "deliveryStatus",
}

_SEQUENCE_DIGITS = 40
_CHANGE_RECORD_SCHEMA = """
    eventName string,
    dynamodb struct<SequenceNumber: string, ApproximateCreationDateTime: decimal(17, 6),
                    Keys: map<string, struct<S: string>>, NewImage: map<string, struct<S: string>>>"""


def to_sortable_number(digits: Column) -> Column:
    """Encode a digit string of any length so that it sorts in numeric order. Return null for any other input.

    DynamoDB sequence numbers have up to 40 digits, exceeding the precision of Spark's numeric types, so they are
    zero-padded to that length. Longer values are prefixed with one colon per extra digit, as colons sort after digits.
    """
    significant_digits = F.ltrim(digits, F.lit("0"))
    excess_length = F.length(significant_digits) - _SEQUENCE_DIGITS
    padded = F.concat(
        F.repeat(F.lit(":"), excess_length),
        F.repeat(F.lit("0"), -excess_length),
        significant_digits,
    )
    return F.when(digits.rlike(r"\A[0-9]+\z"), padded)


def parse_change_records(lines_df: DataFrame) -> DataFrame:
    """Parse each non-blank line into a row. Malformed records get a ``defect`` and keep their raw text in ``line``."""
    parsed_df = with_json_object(
        lines_df.where(F.trim("value") != ""), "value", _CHANGE_RECORD_SCHEMA, "record"
    )
    change = F.col("record.dynamodb")
    records = parsed_df.select(
        to_sortable_number(change["SequenceNumber"]).alias("sequence_no"),
        F.col("record.eventName").alias("event_name"),
        F.timestamp_micros(
            (change["ApproximateCreationDateTime"] * SECOND).cast("bigint")
        ).alias("created_at"),
        change["Keys"].alias("keys"),
        change["NewImage"].alias("image"),
        F.isnull("record").alias("unreadable"),
        "value",
    )
    null_checks = {
        f"no_{name}": F.isnull(name)
        for name in ("sequence_no", "event_name", "created_at")
    }
    validated_df = records.withColumn(
        "defect", first_matching_label({"not_json": F.col("unreadable"), **null_checks})
    )
    return validated_df.withColumn(
        "line", F.when(F.isnotnull("defect"), F.col("value"))
    ).drop("unreadable", "value")


def get_malformed_lines(records: DataFrame) -> DataFrame:
    """Return the lines skipped by ``as_milestone_changes`` and ``as_status_changes``, each with its ``defect``."""
    return records.where(F.isnotnull("defect")).select("defect", "line")


def as_milestone_changes(records: DataFrame) -> DataFrame:
    """Convert valid records to the ``milestone_changes`` schema."""
    image = F.col("image")
    attribute_cols = (
        image[attribute].cast("struct<s: string>").alias(name)
        for name, attribute in MILESTONE_ATTRIBUTES.items()
    )
    new_image = F.when(image.isNotNull(), F.struct(*attribute_cols)).alias("new_image")
    return records.where(F.isnull("defect")).select(
        "sequence_no", "event_name", "created_at", new_image
    )


def as_status_changes(records: DataFrame) -> DataFrame:
    """The usable records in the shape of the ``event_status_changes`` table. A removal names its row by key only."""
    row_id = F.coalesce(F.col("keys")["id"]["S"], F.col("image")["id"]["S"]).alias("id")
    attribute_cols = (
        F.col("image")[attribute]["S"].alias(name)
        for name, attribute in STATUS_ATTRIBUTES.items()
    )
    return records.where(F.isnull("defect")).select(
        "sequence_no", "event_name", "created_at", row_id, *attribute_cols
    )
