"""Constants and schema helpers for the diff feed.

A *feed* is a DataFrame of extract records: ``object_key`` identifies the extract, ``input_seq`` orders the records
within it, and every other column except ``arrived_at`` is a string field of the record.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.functions.columns import (
    ColumnOrName,
    all_of,
    any_of,
    as_column,
    first_matching_label,
)

EXTRACT_SUFFIX = ".csv000"

SHIPMENT_UPDATES = "ShipmentUpdates"
CUSTOMER_INVOICES = "CustomerInvoices"
MILESTONE = "Milestone"

# Maps warehouse subjects to event types. Subjects are matched against an extract's key in this order.
EVENT_TYPES = {
    "shipment-info": SHIPMENT_UPDATES,
    "customer-invoices": CUSTOMER_INVOICES,
    "shipment-milestone": MILESTONE,
}
ALL_EVENT_TYPES = tuple(EVENT_TYPES.values())

FEED_FIELDS = (
    "id",
    "file_nbr",
    "bill_to_nbr",
    "source_system",
    "record_type",
    "event_date",
    "order_status",
    "house_bill_nbr",
    "weight_kg",
    "total_charges",
    "remarks",
)
X12_FIELDS = ("x12_cd", "x12_event_desc")

OLD, NEW = "OLD", "NEW"
FULL, DIFF = "FULL", "DIFF"

# Metadata and enrichment columns that are not part of the source record.
_METADATA_COLUMNS = {
    "input_seq",
    "object_key",
    "landing_no",
    "arrived_at",
    "event_type",
    "event_time",
    "customer_id",
    "x12",
}


def parse_event_type(object_key: ColumnOrName) -> Column:
    """Derive the event type from an extract's key. Return null for unknown subjects and incomplete files."""
    key = as_column(object_key)
    matched_type = first_matching_label(
        {
            event_type: key.contains(subject)
            for subject, event_type in EVENT_TYPES.items()
        }
    )
    return F.when(key.endswith(EXTRACT_SUFFIX), matched_type)


def has_event_type(object_key: ColumnOrName, event_types: Collection[str]) -> Column:
    """Check if :func:`parse_event_type` is in ``event_types``, using a predicate that lets Parquet skip row groups."""
    key = as_column(object_key)
    subjects = list(EVENT_TYPES)
    first_match_conditions = (
        all_of(
            [
                key.contains(subject),
                *(~key.contains(prior_subject) for prior_subject in subjects[:index]),
            ]
        )
        for index, subject in enumerate(subjects)
        if EVENT_TYPES[subject] in event_types
    )
    return key.endswith(EXTRACT_SUFFIX) & any_of(first_match_conditions)


def get_record_fields(df: DataFrame) -> list[str]:
    """Return the non-metadata column names in order. Any fields beyond ``FEED_FIELDS`` are also published."""
    return [name for name in df.columns if name not in _METADATA_COLUMNS]
