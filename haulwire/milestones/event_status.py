"""The event status table: one row per milestone event, Pending until it is published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwire.functions.clock import format_local_timestamp
from haulwire.functions.columns import ColumnOrName
from haulwire.functions.json_text import lowercase_unicode_escapes, to_json_object
from haulwire.functions.signing import stable_uuid
from haulwire.operators.lookups import last_per_key
from haulwire.sources.batch_tables import KeyedTable

PENDING = "Pending"
DELIVERED = "Delivered"
ERROR = "Error"
PROCESSED = "Processed"
OFFICE_ZONE = "America/Chicago"
NO_TRACKING_NO = "No trackingNo"

_MILESTONE = ["fk_order_no", "status_code"]


def format_office_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp for the status table as ``yyyy:MM:dd HH:mm:ss`` in the America/Chicago time zone."""
    return format_local_timestamp(timestamp, OFFICE_ZONE, date_separator=":")


def build_status_changes(validation_results: DataFrame) -> DataFrame:
    """Build a Pending row for each successful record and an Error row with a generated id for each failed record."""
    succeeded = F.isnull("reason")

    def choose_by_outcome(on_success: Column | str, on_error: Column | str) -> Column:
        return F.when(succeeded, on_success).otherwise(on_error)

    statuses = validation_results.withColumns(
        {
            "id": choose_by_outcome(
                F.col("uuid"), stable_uuid("milestone-error", "sequence_no")
            ),
            "fk_order_no": F.coalesce("fk_order_no", F.lit("")),
            "tracking_no": choose_by_outcome(
                F.col("payload.trackingNo"), NO_TRACKING_NO
            ),
            "customers": choose_by_outcome(F.col("customers"), F.array()),
            "delivery_status": choose_by_outcome(PENDING, ERROR),
            "inserted_time_stamp": format_office_timestamp(F.current_timestamp()),
        }
    )
    error_payload = to_json_object(
        "id",
        F.col("fk_order_no").alias("FK_OrderNo"),
        F.col("tracking_no").alias("trackingNo"),
        F.col("inserted_time_stamp").alias("InsertedTimeStamp"),
        F.col("delivery_status").alias("deliveryStatus"),
        _error_message().alias("errorMessage"),
    )
    payload = lowercase_unicode_escapes(
        choose_by_outcome(F.to_json("payload"), error_payload)
    )
    output_columns = [
        "tracking_no",
        "customers",
        "delivery_status",
        "inserted_time_stamp",
        "reason",
    ]
    return statuses.select(
        "sequence_no",
        "created_at",
        "id",
        *_MILESTONE,
        *output_columns,
        payload.alias("payload"),
    )


def _error_message() -> Column:
    def build_detail(field: Column) -> Column:
        return F.struct(
            field.alias("path"), F.struct(F.lit("required").alias("kind")).alias("rule")
        )

    return F.struct(
        F.col("reason").alias("code"),
        F.transform("invalid_fields", build_detail).alias("details"),
    )


def latest_per_id(changes: DataFrame) -> DataFrame:
    """Return the latest version of each status row."""
    return last_per_key(changes, ["id"], "sequence_no")


def process_states(validation_results: DataFrame) -> DataFrame:
    """Map each validation result or status change to one processing attempt for its order and status code."""
    failed = F.isnotnull("reason")
    return validation_results.where(F.col("fk_order_no") != "").select(
        *_MILESTONE,
        F.when(failed, ERROR).otherwise(PROCESSED).alias("process_state"),
        F.col("sequence_no").alias("last_sequence_no"),
        F.lit(1).cast("bigint").alias("attempts"),
        failed.cast("bigint").alias("failures"),
    )


def fold_process_states(states: DataFrame) -> DataFrame:
    """Return the latest state and the total attempts and failures for each order and status code."""
    return last_per_key(
        states,
        _MILESTONE,
        "last_sequence_no",
        attempts=F.sum("attempts"),
        failures=F.sum("failures"),
    )


class StatusTable:
    """The status table shared by two stages: one upserts rows, the other records delivery markers after publishing.

    Each stage writes to its own table, so no lock is needed. A marker applies only to the published row version.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self.changes = KeyedTable(
            spark, f"{state_dir}/event_status", latest_per_id, log_every_change=True
        )
        self.marks = KeyedTable(spark, f"{state_dir}/delivered", self._fold_marks)

    def mark_delivered(self, messages: DataFrame, batch_id: int) -> None:
        """Record a delivery marker (``id`` and ``sequence_no``) for each stored message."""
        self.marks.merge(
            messages.select("id", "sequence_no", F.lit(1).alias("message_count")),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return non-deleted rows with each id's ``message_count``, setting published rows to Delivered."""
        statuses = self.changes.current()
        if "event_name" in statuses.columns:
            statuses = statuses.where(F.col("event_name") != "REMOVE")
        if "customer_id" not in statuses.columns:
            statuses = statuses.withColumn(
                "customer_id", F.array_join("customers", ",")
            )
        if not self.marks.exists():
            return statuses.withColumn("message_count", F.lit(0).cast("bigint"))
        joined = statuses.join(
            self.marks.current().withColumnRenamed("sequence_no", "published_no"),
            "id",
            "left",
        )
        status = F.when(
            F.col("published_no") == F.col("sequence_no"), DELIVERED
        ).otherwise(F.col("delivery_status"))
        result = joined.withColumns(
            {"delivery_status": status, "message_count": F.zeroifnull("message_count")}
        )
        return result.select(*statuses.columns, "message_count")

    @staticmethod
    def _fold_marks(markers: DataFrame) -> DataFrame:
        return markers.groupBy("id").agg(
            F.max("sequence_no").alias("sequence_no"),
            F.sum("message_count").alias("message_count"),
        )


class CompactedStatus:
    """The current status table, compacted from its change log. Batches may overlap and arrive out of order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        # Retain the full log to deduplicate changes that are replayed in later batches.
        self.table = KeyedTable(spark, path, self._fold, log_every_change=True)

    def merge(self, changes: DataFrame) -> None:
        """Apply inserts, updates and deletes, skipping any that have already been applied."""
        new_changes = changes.distinct()
        if self.table.exists():
            min_seq, max_seq = changes.agg(
                F.min("sequence_no"), F.max("sequence_no")
            ).first()
            # The range predicate is pushed down to the Parquet reader, which skips batches that cannot overlap.
            existing = (
                self.table.read()
                .where(F.col("sequence_no").between(min_seq, max_seq))
                .select("sequence_no")
            )
            new_changes = new_changes.join(existing, "sequence_no", "left_anti")
        versions = new_changes.withColumn("versions", F.lit(1).cast("bigint"))
        self.table.merge(versions.withColumnRenamed("created_at", "first_created_at"))

    def compact(self) -> None:
        """Write a snapshot of the current table so that reads no longer replay the log."""
        self.table.compact()

    def read(self) -> DataFrame:
        """Return the latest change for each id, excluding deleted ids."""
        return (
            self.table.current()
            .where(F.col("event_name") != "REMOVE")
            .drop("event_name")
        )

    @staticmethod
    def _fold(changes: DataFrame) -> DataFrame:
        aggregations = {
            "versions": F.sum("versions"),
            "first_created_at": F.min("first_created_at"),
        }
        return last_per_key(changes, ["id"], "sequence_no", **aggregations)
