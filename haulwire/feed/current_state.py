"""Current state of shipments, invoices and milestones, updated incrementally from diff extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwire.feed.model import NEW, OLD, parse_event_type, get_record_fields
from haulwire.functions.columns import is_null_or_empty
from haulwire.operators.lookups import last_per_key
from haulwire.sources.batch_tables import KeyedTable

_KEY_COLUMNS = ["event_type", "id"]


class CurrentStateTable:
    """A persistent table keyed by event type and id. Merges are idempotent and independent of batching and order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark,
            path,
            lambda changes: last_per_key(changes, _KEY_COLUMNS, "decided_at_seq"),
        )

    def apply(self, feed: DataFrame) -> None:
        """Merge complete extracts: upsert each key's last NEW row and delete keys that have only OLD rows."""
        records = feed.select(
            parse_event_type("object_key").alias("event_type"),
            "object_key",
            "input_seq",
            *get_record_fields(feed),
        )
        valid_records = records.where(
            F.isnotnull("event_type")
            & ~is_null_or_empty("id")
            & F.col("record_type").isin(OLD, NEW)
        )
        sort_key = F.struct(F.col("record_type") == NEW, "input_seq")
        self.table.merge(
            last_per_key(
                valid_records,
                [*_KEY_COLUMNS, "object_key"],
                sort_key,
                decided_at_seq=F.max("input_seq"),
            )
        )

    def read(self) -> DataFrame:
        """Return the current row for each key, excluding deleted keys."""
        return (
            self.table.current()
            .where(F.col("record_type") == NEW)
            .drop("record_type", "decided_at_seq")
        )
