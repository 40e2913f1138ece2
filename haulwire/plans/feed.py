"""Diff feed jobs, from warehouse snapshots to subscriber deliveries.

Jobs that write tables run in a new temporary directory and return the data they wrote; ``python -m haulwire`` runs the
same jobs against a persistent directory.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwire.feed import events, reports, snapshots
from haulwire.feed.changes import pair_with_previous_rows, explode_field_changes
from haulwire.feed.current_state import CurrentStateTable
from haulwire.feed.model import (
    CUSTOMER_INVOICES,
    EVENT_TYPES,
    FEED_FIELDS,
    MILESTONE,
    NEW,
    OLD,
    SHIPMENT_UPDATES,
)
from haulwire.feed.outbox import (
    QUARANTINED,
    FeedLookups,
    Outbox,
    build_deliveries,
    publish_extracts,
)
from haulwire.feed.prepare import prepare_feed, reconcile_record_counts
from haulwire.milestones.statuses import STATUSES
from haulwire.operators.domains import AllowedValues, Required, with_validation_errors
from haulwire.operators.hot_keys import HotKeys
from haulwire.operators.selection import ColumnSelector
from haulwire.operators.sets import stack_tables
from haulwire.operators.sizing import materialize_if_large
from haulwire.sources.batch_tables import BatchTable
from haulwire.sources.sql_scripts import ScriptFolder, ScriptTable
from haulwire.sources.storage import create_temp_folder
from haulwire.sources.tables import read_table
from haulwire.streaming.extract_publisher import ExtractPublisher, FeedTableSource

DIFF_SCRIPT = resources.files("haulwire.feed") / "scripts" / "latest_diff.sql"
NIGHTLY_SCRIPTS = ("diff/shipment.sql", "diff/invoice.sql", "diff/milestone.sql")
FEED_RULES = (
    Required(ColumnSelector(pattern="_nbr$")),
    AllowedValues(ColumnSelector(["record_type"]), (OLD, NEW)),
    AllowedValues(ColumnSelector(["source_system"]), ("TA", "TB", "TC", "EE")),
    AllowedValues(ColumnSelector(["order_status"]), (*STATUSES, None)),
)

_EVENT_KEY = ["input_seq", "sns_flag"]


def snapshot_diff_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the diffs between consecutive warehouse snapshots as CSV extracts and return their OLD and NEW rows.

    Records are compared on all columns because the warehouse enforces no key: an update produces an OLD and a NEW row,
    an insert a NEW row and a delete an OLD row. Duplicates within a snapshot count once.
    """
    snapshots_df = read_table(spark, tables_dir, "warehouse_snapshots")
    return snapshots.extract_snapshot_diffs(
        snapshots_df,
        snapshots.list_snapshot_pairs(snapshots_df),
        create_temp_folder(spark, "extracts"),
    )


def stored_sql_script_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stored diff script per subject and return the OLD and NEW rows between its two latest snapshots.

    The warehouse team keeps its extraction logic in SQL files so that it can change without a release of the jobs.
    """
    tables = {
        "warehouse_snapshots": read_table(spark, tables_dir, "warehouse_snapshots")
    }
    with resources.as_file(DIFF_SCRIPT) as script_path:
        script_store = ScriptFolder(spark, f"file:{script_path.parent}")
        results = [
            script_store.run(script_path.name, tables, {"subject": subject})
            for subject in EVENT_TYPES
        ]
    return reduce(DataFrame.unionByName, results)


def nightly_diff_scripts(
    spark: SparkSession, tables_dir: str, *, keys: Sequence[str] = NIGHTLY_SCRIPTS
) -> DataFrame:
    """Run the nightly diff scripts from the script table and return their OLD and NEW rows by ``script_key``."""
    script_store = ScriptTable(read_table(spark, tables_dir, "sql_scripts"))
    tables = {
        "warehouse_snapshots": read_table(spark, tables_dir, "warehouse_snapshots")
    }
    return stack_tables(
        {key: script_store.run(key, tables) for key in keys}, "script_key"
    )


def snapshot_webhook_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch pipeline end to end and count deliveries per subscriber, snapshot date and event type.

    The extracts are written to storage and read back, so this exercises the same files that a daily run produces.
    """
    snapshots_df = read_table(spark, tables_dir, "warehouse_snapshots")
    lookups = FeedLookups.read(spark, tables_dir)
    path = create_temp_folder(spark, "chain")
    outbox = snapshots.deliver_snapshot_diffs(
        snapshots_df, snapshots.list_snapshot_pairs(snapshots_df), lookups, path
    )
    snapshot_date = snapshots.parse_snapshot_date("object_key").alias("snapshot_date")
    grouped_deliveries = outbox.deliveries.read().groupBy(
        snapshot_date, "event_type", "customer_id", "sns_flag"
    )
    return grouped_deliveries.agg(
        F.count("*").alias("deliveries"), F.count_distinct("file_nbr").alias("files")
    )


def shipment_invoice_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish shipment and invoice extracts and return each stored event with its topic and changed fields.

    Every NEW record produces a FULL event. A shipment file with both OLD and NEW records also produces a DIFF event,
    which reports only the last change. Customers without a shared secret for the event type receive no events.
    """
    messages = _publish_feed(
        spark, tables_dir, SHIPMENT_UPDATES, CUSTOMER_INVOICES
    ).messages.read()
    output_columns = [
        "object_key",
        "event_type",
        "id",
        "file_nbr",
        "customer_id",
        "changed_fields",
        "topic_arn",
    ]
    return messages.select(*_EVENT_KEY, *output_columns)


def milestone_feed_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish milestone extracts and return each stored event with its topic, X12 code and status path.

    Unlike shipments, a file's milestones form a history: records are not deduplicated, and the DIFF event contains one
    change set per NEW record.
    """
    messages = _publish_feed(spark, tables_dir, MILESTONE).messages.read()
    return messages.select(
        *_EVENT_KEY,
        "object_key",
        "id",
        "file_nbr",
        "customer_id",
        "x12.*",
        "status_path",
        "topic_arn",
    )


def diff_feed_stream_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each extract as it arrives and return the FULL and DIFF events per page of 20.

    FULL events are paginated before DIFF events. An extract without events still gets an empty first page to mark it
    as processed.
    """
    source = FeedTableSource(spark, tables_dir)
    publisher = ExtractPublisher(
        spark,
        create_temp_folder(spark, "publisher"),
        source,
        lambda: FeedLookups.read(spark, tables_dir),
    )
    publisher.run(source.arrivals())
    return publisher.pages.read()


def feed_prepared_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the filtered, null-filled and deduplicated OLD and NEW rows with their customer and X12 code.

    Rows without an account or a customer cannot be routed and are dropped. Null fields become "NA". If an extract
    contains duplicate shipment or invoice records, the last one is kept.
    """
    prepared_df = _prepared(spark, tables_dir)
    return prepared_df.select(
        "input_seq", "object_key", "event_type", *FEED_FIELDS, "x12.*", "customer_id"
    )


def feed_field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the old and new value of every field reported in a DIFF event.

    Step 0 compares a file's last OLD record with its first NEW record; later steps compare consecutive NEW records,
    ordered by event date. Milestones report every step, the other feeds only the last.
    """
    return explode_field_changes(
        pair_with_previous_rows(materialize_if_large(_prepared(spark, tables_dir)))
    )


def feed_event_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each event's exact JSON body and the HMAC-SHA256 signature its subscriber uses to verify it.

    The signature is computed over bytes, so the JSON is canonical: fixed key order, fixed escaping and no whitespace.
    """
    signed_events, _ = _build_signed_events(spark, tables_dir)
    return signed_events.select(
        *_EVENT_KEY, "event_type", "customer_id", "body", "signature"
    )


def feed_signature_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the feed, verify each stored message as its subscriber would, and count total and verified messages.

    The ``audit`` command runs the same check on a persistent outbox to detect corrupted messages and rotated secrets.
    """
    return _publish_feed(spark, tables_dir, *EVENT_TYPES.values()).audit(
        read_table(spark, tables_dir, "subscriptions")
    )


def feed_subscriber_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver each signed event to its customer's matching subscription, if there is one.

    A subscription is for either FULL or DIFF events, so no subscriber receives both for the same record.
    """
    outbox = Outbox(spark, create_temp_folder(spark, "outbox"))
    signed_events, hot_customers = _build_signed_events(spark, tables_dir)
    outbox.deliveries.append(
        build_deliveries(
            signed_events, read_table(spark, tables_dir, "subscriptions"), hot_customers
        )
    )
    output_columns = [
        "event_type",
        "file_nbr",
        "customer_id",
        "endpoint",
        "subscription_arn",
    ]
    return outbox.deliveries.read().select(*_EVENT_KEY, *output_columns)


def feed_domain_check(
    spark: SparkSession,
    tables_dir: str,
    *,
    rules: Sequence[Required | AllowedValues] = FEED_RULES,
    path: str | None = None,
) -> DataFrame:
    """Write each feed record to ``path`` as clean or quarantined and return every invalid cell with its error.

    Trailing whitespace is reported separately from unknown values because the source can fix it automatically.
    """
    validated_df = with_validation_errors(
        read_table(spark, tables_dir, "diff_feed"), rules
    )
    disposition = F.when(F.size("problems") > 0, QUARANTINED).otherwise("clean")
    table = BatchTable(
        spark,
        path or create_temp_folder(spark, "checked-feed"),
        partition_by=["disposition"],
    )
    stored_df = table.append_missing(
        validated_df.withColumn("disposition", disposition), ["input_seq"]
    )
    quarantined_df = stored_df.where(F.col("disposition") == QUARANTINED)
    return quarantined_df.select(
        "input_seq", F.inline("problems"), F.size("problems").alias("row_problems")
    )


def feed_row_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each extract's records by outcome: the drop reason, or the record types (OLD, NEW) of their shipment file.

    Each record has exactly one outcome, so an extract's counts sum to its row count.
    """
    return reconcile_record_counts(
        read_table(spark, tables_dir, "diff_feed"),
        read_table(spark, tables_dir, "api_token"),
    )


def feed_delivery_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each customer's delivered events and report why their subscription excludes the rest."""
    tables = (
        read_table(spark, tables_dir, name)
        for name in ("diff_feed", "api_token", "subscriptions")
    )
    return reports.delivery_coverage(*tables)


def extract_arrival_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the time between consecutive extracts of each type, flagging gaps over twice the typical length."""
    return reports.arrival_gaps(read_table(spark, tables_dir, "diff_feed"))


def snapshot_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every version of each warehouse record with its valid-from and exclusive valid-to snapshots."""
    return reports.record_history(read_table(spark, tables_dir, "warehouse_snapshots"))


def feed_current_state_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all extracts as upserts and deletes and return the current shipments, invoices and milestones.

    The latest extract containing a record determines its state: the last NEW row becomes the current version, and a
    record with only OLD rows is deleted.
    """
    state_table = CurrentStateTable(spark, create_temp_folder(spark, "current-state"))
    state_table.apply(read_table(spark, tables_dir, "diff_feed"))
    output_columns = [
        "file_nbr",
        "bill_to_nbr",
        "event_date",
        "order_status",
        "weight_kg",
        "total_charges",
    ]
    return state_table.read().select("event_type", "id", "input_seq", *output_columns)


def _prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed, tokens, x12_codes = (
        read_table(spark, tables_dir, name)
        for name in ("diff_feed", "api_token", "x12_cross_ref")
    )
    return prepare_feed(feed, tokens, x12_codes)


def _build_signed_events(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, HotKeys]:
    """Return the signed events and the hot keys (the customers with the most events)."""
    prepared_df = materialize_if_large(_prepared(spark, tables_dir))
    hot_customers = events.find_hot_customers(prepared_df)
    return (
        events.sign(
            events.build_events(prepared_df),
            read_table(spark, tables_dir, "subscriptions"),
            hot_customers,
        ),
        hot_customers,
    )


def _publish_feed(spark: SparkSession, tables_dir: str, *event_types: str) -> Outbox:
    feed = read_table(spark, tables_dir, "diff_feed")
    outbox = Outbox(spark, create_temp_folder(spark, "outbox"))
    publish_extracts(
        feed, FeedLookups.read(spark, tables_dir), outbox, event_types=event_types
    )
    return outbox
