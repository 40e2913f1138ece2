"""Milestone tracking: record filtering, payloads, both streaming stages, the status table and service reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwire.milestones import reports
from haulwire.milestones.event_status import CompactedStatus
from haulwire.milestones.orders import OrderLookups, get_housebill_customers
from haulwire.milestones.payloads import (
    DEFAULT_RETAILER,
    validate_records,
    find_hot_orders,
    build_valid_payloads,
)
from haulwire.milestones.records import (
    get_processable_records,
    flatten_changes,
    with_processing_decision,
)
from haulwire.sources.batch_tables import BatchTable
from haulwire.sources.storage import create_temp_folder
from haulwire.sources.tables import read_table, stream_table
from haulwire.streaming.milestone_updates import MilestoneStates, MilestoneUpdates
from haulwire.streaming.pending_events import (
    PendingEvents,
    StatusKeeper,
    split_customer_lists,
)


def milestone_status_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each change record's decoded status and its processing decision or skip reason.

    Deletes, unknown status codes, placeholder timestamps and records that are already being processed are skipped.
    Redelivered records are deduplicated.
    """
    records = with_processing_decision(
        flatten_changes(read_table(spark, tables_dir, "milestone_changes"))
    )
    output_cols = [
        "sequence_no",
        "fk_order_no",
        "status_code",
        "description",
        "stop_sequence",
        "verdict",
    ]
    return records.select(*output_cols).distinct()


def milestone_payloads(
    spark: SparkSession, tables_dir: str, *, retailer: str = DEFAULT_RETAILER
) -> DataFrame:
    """Build the retailer's shipment tracking payload for each milestone that can populate all 21 fields.

    The origin is the order's first stored shipper and the destination is its first stored consignee. The status
    determines which of the two is the event location.
    """
    records = get_processable_records(
        read_table(spark, tables_dir, "milestone_changes")
    )
    return build_valid_payloads(
        records.distinct(),
        OrderLookups.read(spark, tables_dir),
        retailer,
        find_hot_orders(records),
    )


def milestone_error_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine milestones that cannot be published and return their failure reason and invalid payload fields.

    The reason is the first check that fails: order lookup, header lookup, mandatory data, payload fields or customer
    entitlement.
    """
    records = get_processable_records(
        read_table(spark, tables_dir, "milestone_changes")
    )
    orders = OrderLookups.read(spark, tables_dir).entitled_orders()
    validated = validate_records(
        records.distinct(), orders, busy=find_hot_orders(records)
    )
    failed = validated.where(F.isnotnull("reason"))
    errors = failed.select(
        "sequence_no", "fk_order_no", "reason", "invalid_fields"
    ).fillna("", ["fk_order_no"])
    return BatchTable(spark, create_temp_folder(spark, "quarantine")).append_missing(
        errors, ["sequence_no"]
    )


def milestone_updates_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream milestone changes into the event status table and return its Pending and Error rows.

    Valid milestones are upserted by id as Pending, with the customers entitled to their housebill. Each failure
    produces an Error row that retains the order number.
    """
    output_cols = [
        "sequence_no",
        "id",
        "fk_order_no",
        "tracking_no",
        "customer_id",
        "delivery_status",
        "inserted_time_stamp",
    ]
    return (
        _run_milestone_updates(spark, tables_dir).statuses.read().select(*output_cols)
    )


def milestone_process_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream milestone changes and return the final processing state and attempt count per order and status.

    The record with the highest sequence number determines the state (Processed or Error), regardless of arrival order.
    """
    job = MilestoneStates(
        spark,
        create_temp_folder(spark, "states"),
        partial(OrderLookups.read, spark, tables_dir),
    )
    job.run(stream_table(spark, tables_dir, "milestone_changes"))
    return job.process_states.current()


def pending_events_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream status changes, publish the Pending ones and return one message per listed customer.

    A row is marked Delivered only after all its messages are stored. Rows whose payload is not a JSON object are
    quarantined instead.
    """
    job = PendingEvents(
        spark,
        create_temp_folder(spark, "pending"),
        partial(read_table, spark, tables_dir, "event_topics"),
    )
    job.run(
        split_customer_lists(stream_table(spark, tables_dir, "event_status_changes"))
    )
    return job.messages.read().select(
        "sequence_no", "piece_no", "id", "customer_id", "topic_arn", "message"
    )


def event_status_after_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply and publish status changes, then return the status table with both delivered and undelivered rows.

    A row is Delivered only if its latest change was published, so a row rewritten as Pending with a malformed payload
    stays Pending. The message count covers all of a row's changes.
    """
    job = StatusKeeper(
        spark,
        create_temp_folder(spark, "statuses"),
        partial(read_table, spark, tables_dir, "event_topics"),
    )
    job.run(
        split_customer_lists(stream_table(spark, tables_dir, "event_status_changes"))
    )
    output_cols = [
        "id",
        "sequence_no",
        "tracking_no",
        "customer_id",
        "delivery_status",
        "message_count",
    ]
    return job.statuses.read().select(*output_cols)


def milestone_webhook_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run both streaming stages in sequence and count the deliveries per milestone and subscriber.

    A milestone is published once per entitlement of its housebill, so duplicate entitlements produce multiple copies.
    Every published row ends up marked Delivered in the status table.
    """
    read_topics, read_subscriptions = (
        partial(read_table, spark, tables_dir, name)
        for name in ("event_topics", "subscriptions")
    )
    statuses = _run_milestone_updates(spark, tables_dir).statuses
    publisher = PendingEvents(
        spark,
        create_temp_folder(spark, "pending"),
        read_topics,
        read_subscriptions,
        statuses=statuses,
    )
    publisher.run(statuses.changes.stream())
    message_fields = F.json_tuple("message", "trackingNo", "statusCode").alias(
        "tracking_no", "status_code"
    )
    deliveries = publisher.deliveries.read().select(
        "sequence_no", "customer_id", "id", message_fields, "topic_arn", "endpoint"
    )
    return deliveries.groupBy(*deliveries.columns).agg(F.count("*").alias("copies"))


def event_status_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the status change log into a current snapshot with a version count per row.

    The change with the highest sequence number replaces the entire row, including nulls, or drops it if it is a delete.
    """
    table = CompactedStatus(spark, create_temp_folder(spark, "event-status"))
    table.merge(read_table(spark, tables_dir, "event_status_changes"))
    table.compact()
    value_cols = [
        "fk_order_no",
        "tracking_no",
        "customer_id",
        "payload",
        "delivery_status",
    ]
    return table.read().select(
        "id", "sequence_no", *value_cols, "versions", "first_created_at"
    )


def pending_backlog_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the status rows waiting to be published at the end of each hour."""
    return reports.pending_backlog(
        read_table(spark, tables_dir, "event_status_changes")
    )


def housebill_customer_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each housebill's entitled customers, both comma-separated (as in status rows) and as a distinct array."""
    return get_housebill_customers(
        read_table(spark, tables_dir, "entitlements")
    ).select(
        "house_bill_number",
        F.array_join("customers", ",").alias("customer_list"),
        F.size("customers").cast("bigint").alias("row_count"),
        F.array_remove(F.array_distinct("customers"), "").alias("distinct_customers"),
    )


def semi_anti_open_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the orders that were picked up but neither delivered nor cancelled."""
    return reports.open_orders(*_read_headers_and_changes(spark, tables_dir)).select(
        "pk_order_no", "housebill", "bill_to_nbr"
    )


def lane_on_time_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the median transit time and on-time rate per lane and delivery month."""
    return reports.lane_performance(*_read_headers_and_changes(spark, tables_dir))


def status_transition_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the frequency and dwell time in hours of each shipment status transition."""
    return reports.status_transitions(
        read_table(spark, tables_dir, "milestone_changes")
    )


def _read_headers_and_changes(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "shipment_header"), read_table(
        spark, tables_dir, "milestone_changes"
    )


def _run_milestone_updates(spark: SparkSession, tables_dir: str) -> MilestoneUpdates:
    job = MilestoneUpdates(
        spark,
        create_temp_folder(spark, "milestones"),
        partial(OrderLookups.read, spark, tables_dir),
    )
    job.run(stream_table(spark, tables_dir, "milestone_changes"))
    return job
