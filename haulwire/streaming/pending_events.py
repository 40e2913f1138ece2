"""Stage two of milestone tracking: publish Pending status rows as messages and webhook deliveries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwire.feed.events import find_hot_customers, fan_out_to_subscriptions
from haulwire.feed.model import FULL
from haulwire.functions.columns import first_matching_label
from haulwire.functions.json_text import with_json_object
from haulwire.functions.text import strip
from haulwire.milestones.event_status import PENDING, StatusTable
from haulwire.sources.batch_tables import BatchTable
from haulwire.streaming.job import SequenceDedupJob

TRACKING_EVENT_TYPE = "ShipmentAndMilestone"


def split_customer_lists(changes: DataFrame) -> DataFrame:
    """Split the comma-separated ``customer_id`` into a ``customers`` array, keeping empty and duplicate entries."""
    return changes.withColumn(
        "customers",
        F.transform(F.split(F.coalesce("customer_id", F.lit("")), ","), strip),
    )


class PendingEvents(SequenceDedupJob):
    """Publishes each Pending status change once per entry in its ``customers``, then marks it Delivered.

    With ``subscriptions``, it also records a delivery for each message and matching subscription. Both lookups are
    called for every micro-batch. Delivered updates are written to ``statuses``, the source of the job's change stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        topics: Callable[[], DataFrame],
        subscriptions: Callable[[], DataFrame] | None = None,
        *,
        statuses: StatusTable | None = None,
    ) -> None:
        super().__init__(spark, path)
        self.topics = topics
        self.subscriptions = subscriptions
        self.messages = BatchTable(
            spark, self.folder / "messages", partition_by=["topic_arn"]
        )
        self.deliveries = BatchTable(spark, self.folder / "deliveries")
        self.quarantine = BatchTable(spark, self.folder / "quarantine")
        self.statuses = statuses or StatusTable(spark, path)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        pending = stream_df.where(F.col("delivery_status") == PENDING)
        return _add_readable_flag(
            pending.select("sequence_no", "created_at", "id", "customers", "payload")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        topic = (
            self.topics()
            .where(F.col("event_type") == TRACKING_EVENT_TYPE)
            .select("full_payload_topic_arn")
        )
        routing_cols = {
            "event_type": F.lit(TRACKING_EVENT_TYPE),
            "sns_flag": F.lit(FULL),
            "topic_arn": topic.scalar(),
        }
        reason = first_matching_label(
            {
                "unreadable_payload": ~F.col("readable"),
                "no_topic": F.isnull("topic_arn"),
            }
        )
        records = batch_df.withColumns(routing_cols).withColumn("reason", reason)
        messages = self.messages.append(
            _build_messages(records.where(F.isnull("reason"))), batch_id
        )
        if self.subscriptions is not None:
            hot_customers = find_hot_customers(messages, row_id="sequence_no")
            self.deliveries.append(
                fan_out_to_subscriptions(messages, self.subscriptions(), hot_customers),
                batch_id,
            )
        # Derive updates from the stored batch, which is atomic: it holds all of a record's messages or none.
        self.statuses.mark_delivered(messages, batch_id)
        self.quarantine.append(
            _build_quarantine_rows(records.where(F.isnotnull("reason"))), batch_id
        )


class StatusKeeper(PendingEvents):
    """Replicates an external status table from its full change stream and publishes the Pending changes."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.statuses.changes.merge(batch_df, batch_id)
        super().process(
            _add_readable_flag(batch_df.where(F.col("delivery_status") == PENDING)),
            batch_id,
        )


def _add_readable_flag(records: DataFrame) -> DataFrame:
    parsed = with_json_object(records, "payload", members="", name="readable")
    return parsed.withColumn("readable", F.isnotnull("readable"))


def _build_messages(records: DataFrame) -> DataFrame:
    exploded_customers = F.posexplode("customers").alias("piece_no", "customer_id")
    message = F.col("payload").alias("message")
    return records.select(
        "sequence_no",
        "id",
        exploded_customers,
        "event_type",
        "sns_flag",
        "topic_arn",
        message,
    )


def _build_quarantine_rows(records: DataFrame) -> DataFrame:
    notification = F.format_string(
        "Status row %s (change %s) was not published: %s", "id", "sequence_no", "reason"
    )
    return records.select(
        "sequence_no",
        "id",
        "customers",
        "payload",
        "reason",
        notification.alias("notification"),
    )
