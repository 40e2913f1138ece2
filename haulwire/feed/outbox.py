"""Outbox tables for publishing feed events."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwire.feed.events import (
    build_events,
    find_hot_customers,
    fan_out_to_subscriptions,
    route_to_topics,
    sign,
    verify_signatures,
)
from haulwire.feed.ledger import LandingLedger, summarize_landings, select_new_records
from haulwire.feed.model import ALL_EVENT_TYPES, DIFF, FULL, has_event_type
from haulwire.feed.prepare import prepare_feed
from haulwire.functions.clock import floor_div
from haulwire.functions.columns import first_matching_label
from haulwire.operators.hot_keys import HotKeys
from haulwire.operators.lookups import join_lookup
from haulwire.operators.measures import count_rows
from haulwire.operators.series import Series
from haulwire.operators.sizing import broadcast_if_tiny, materialize_if_large
from haulwire.sources.batch_tables import BatchTable
from haulwire.sources.tables import read_table

PAGE_SIZE = 20
PUBLISHED = "published"
QUARANTINED = "quarantined"
UNCHANGED = "unchanged"

# The signed ``message`` already contains both columns, so they are dropped before writes and shuffles.
_MESSAGE_PART_COLUMNS = ("body", "signature")


@dataclass(frozen=True)
class FeedLookups:
    """Lookup tables used to build routed, signed events from extract records."""

    tokens: DataFrame
    x12_codes: DataFrame
    subscriptions: DataFrame
    topics: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> FeedLookups:
        """Read the lookup tables from ``tables_dir``."""
        table_names = ("api_token", "x12_cross_ref", "subscriptions", "event_topics")
        return cls(*(read_table(spark, tables_dir, name) for name in table_names))


def build_signed_events(
    feed: DataFrame,
    lookups: FeedLookups,
    event_types: Collection[str] = ALL_EVENT_TYPES,
) -> DataFrame:
    """Build events for subscribed customers, each with a signed ``message`` and its topic."""
    prepared_df = materialize_if_large(
        prepare_feed(feed, lookups.tokens, lookups.x12_codes, event_types)
    )
    signed_df = sign(
        build_events(prepared_df),
        lookups.subscriptions,
        find_hot_customers(prepared_df),
    )
    return route_to_topics(signed_df, lookups.topics)


def paginate(events: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Add ``page_no`` within each extract, ordering FULL events before DIFF and then by input order."""
    messages = materialize_if_large(events.drop(*_MESSAGE_PART_COLUMNS))
    series = Series(messages, ["object_key"], [F.col("sns_flag") == DIFF, "input_seq"])
    numbered_df = series.with_columns(page_no=count_rows())
    return numbered_df.withColumn("page_no", floor_div(F.col("page_no") - 1, page_size))


def build_deliveries(
    messages: DataFrame, subscriptions: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Build delivery rows by joining each message to the endpoint of its matching subscription."""
    id_columns = [
        "object_key",
        "input_seq",
        "sns_flag",
        "event_type",
        "file_nbr",
        "customer_id",
    ]
    return fan_out_to_subscriptions(
        messages.select(*id_columns, "message"), subscriptions, hot_keys
    )


class Outbox:
    """Storage for signed messages, their deliveries and the landing ledger. No table contains secrets.

    Messages are partitioned by topic and deliveries by event type. Messages without a topic are written to
    ``disposition=quarantined`` in the same atomic batch as published ones, so events are computed and written once.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.messages = BatchTable(
            spark, f"{path}/messages", partition_by=["disposition", "topic_arn"]
        )
        self.deliveries = BatchTable(
            spark, f"{path}/deliveries", partition_by=["event_type"]
        )
        sns_flag = F.col("sns_flag")
        event_counts = {
            "full_events": F.count_if(sns_flag == FULL),
            "diff_events": F.count_if(sns_flag == DIFF),
        }
        self.ledger = LandingLedger(self.messages, f"{path}/ledger", event_counts)

    def judge(self, landings: DataFrame, topics: DataFrame) -> DataFrame:
        """Flag the landings to publish: those that changed or whose topic is newly registered."""
        routable_types = broadcast_if_tiny(
            topics.select("event_type", F.lit(True).alias("routable"))
        )
        return self.ledger.judge(
            join_lookup(landings, routable_types, ["event_type"]).fillna(
                False, ["routable"]
            )
        )

    def publish(
        self, landings: DataFrame, events: DataFrame, batch_id: int | None = None
    ) -> DataFrame:
        """Commit the messages in ``events`` with their source ``landings`` and return the messages.

        ``landings`` is the output of :meth:`judge`. Streaming callers pass ``batch_id`` to make replays idempotent.
        """
        disposition = F.when(F.isnull("topic_arn"), QUARANTINED).otherwise(PUBLISHED)
        messages = events.drop(*_MESSAGE_PART_COLUMNS).withColumn(
            "disposition", disposition
        )
        return self.ledger.commit(landings, messages, batch_id)

    def landings(self) -> DataFrame:
        """Return the ledger with each landing's ``outcome``: unchanged, published or quarantined (no event type)."""
        outcomes = {QUARANTINED: F.isnull("event_type"), PUBLISHED: F.col("is_new")}
        return self.ledger.read().withColumn(
            "outcome", first_matching_label(outcomes, UNCHANGED)
        )

    def published(self) -> DataFrame:
        """Return the stored messages that have a topic."""
        return self.messages.read().where(F.col("disposition") == PUBLISHED)

    def quarantined(self) -> DataFrame:
        """Return the stored messages whose event type had no topic at publish time."""
        return self.messages.read().where(F.col("disposition") == QUARANTINED)

    def deliver(self, subscriptions: DataFrame) -> None:
        """Deliver each unprocessed batch of stored messages to subscribers.

        Each batch is processed once, so runs are incremental and new subscriptions are not backfilled.
        """
        for batch_id in self.messages.batch_ids_after(self.deliveries.last_batch_id()):
            messages = self.messages.read([batch_id]).where(
                F.col("disposition") == PUBLISHED
            )
            self.deliveries.append(
                build_deliveries(messages, subscriptions, find_hot_customers(messages)),
                batch_id,
            )

    def audit(self, subscriptions: DataFrame) -> DataFrame:
        """Count stored messages and those with a currently valid signature, by event type and ``sns_flag``."""
        messages = self.messages.read()
        grouped = verify_signatures(
            messages, subscriptions, find_hot_customers(messages)
        ).groupBy("event_type", "sns_flag")
        return grouped.agg(
            F.count("*").alias("messages"), F.count_if("authentic").alias("authentic")
        )


def publish_extracts(
    feed: DataFrame,
    lookups: FeedLookups,
    outbox: Outbox,
    *,
    event_types: Collection[str] = ALL_EVENT_TYPES,
    object_keys: Collection[str] | None = None,
) -> None:
    """Publish the new or changed extracts of a stored ``feed``, optionally limited to ``object_keys``."""
    if object_keys is not None:
        feed = feed.where(F.col("object_key").isin(list(object_keys)))
    landings = outbox.judge(
        summarize_landings(feed.where(has_event_type("object_key", event_types))),
        lookups.topics,
    )
    pending_df = (
        select_new_records(feed, landings) if outbox.messages.exists() else feed
    )
    outbox.publish(landings, build_signed_events(pending_df, lookups, event_types))
