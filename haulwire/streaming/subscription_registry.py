"""Streaming job that maintains the subscription registry from subscribe and unsubscribe requests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwire.operators.hot_keys import find_hot_keys
from haulwire.operators.lookups import join_lookup, first_per_key
from haulwire.registry.requests import (
    SUBSCRIBE,
    SUBSCRIPTION_KEY,
    UNSUBSCRIBE,
    parse_requests,
    flag_known_event_types,
)
from haulwire.registry.stores import subscription_arn
from haulwire.sources.batch_tables import BatchTable, KeyedTable
from haulwire.streaming.job import StreamJob

_COLUMNS = [
    *SUBSCRIPTION_KEY,
    "subscription_preference",
    "endpoint",
    "shared_secret",
    "subscription_arn",
]
# Registry batch 0 is the initial snapshot; micro-batch n is written as batch n + 1.
_INITIAL_BATCH = 0


class SubscriptionRegistry(StreamJob):
    """Applies requests in ``request_seq`` order, regardless of arrival order.

    A subscribe never overwrites and an unsubscribe always deletes, so a key's active row is the first subscribe after
    its last unsubscribe. The ``received`` and ``subscriptions`` tables contain secrets; ``quarantine`` does not.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        initial: DataFrame,
        topics: Callable[[], DataFrame],
    ) -> None:
        super().__init__(spark, path)
        self.topics = topics
        self.registry = KeyedTable(
            spark, self.folder / "subscriptions", _drop_superseded_requests
        )
        self.quarantine = BatchTable(spark, self.folder / "quarantine")
        snapshot = initial.selectExpr(
            *_COLUMNS, f"'{SUBSCRIBE}' AS op", "CAST(NULL AS bigint) AS request_seq"
        )
        self.registry.append(snapshot, _INITIAL_BATCH)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parse_requests(stream_df, SUBSCRIBE, UNSUBSCRIBE)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        event_type_error = F.when(
            (F.col("op") == SUBSCRIBE) & F.isnull("known"), "unknown_event_type"
        )
        requests = flag_known_event_types(batch_df, self.topics()).withColumn(
            "rejection", F.coalesce("rejection", event_type_error)
        )
        valid = requests.where(F.isnull("rejection")).withColumn(
            "subscription_arn", subscription_arn("request_seq")
        )
        self.registry.merge(
            valid.select(*_COLUMNS, "op", "request_seq"), _INITIAL_BATCH + 1 + batch_id
        )
        rejected = requests.where(F.isnotnull("rejection")).select(
            "request_seq", *SUBSCRIPTION_KEY, "op", "rejection"
        )
        self.quarantine.append(rejected, batch_id)

    def subscriptions(self) -> DataFrame:
        """Return the active subscriptions. See :func:`read_streamed_subscriptions`."""
        return read_streamed_subscriptions(self.spark, self.folder.path)


def read_streamed_subscriptions(spark: SparkSession, path: str) -> DataFrame:
    """Read the active subscriptions at ``path``. ``added_by`` is the source ``request_seq``, null for initial rows."""
    requests = KeyedTable(
        spark, f"{path}/subscriptions", _drop_superseded_requests
    ).current()
    # Wrap request_seq in a struct so that an initial row's null sorts first instead of being ignored.
    active = first_per_key(
        requests.where(F.col("op") == SUBSCRIBE),
        SUBSCRIPTION_KEY,
        F.struct("request_seq"),
    )
    return active.select(*_COLUMNS, F.col("request_seq").alias("added_by"))


def _drop_superseded_requests(requests: DataFrame) -> DataFrame:
    """Drop the requests that precede each key's last unsubscribe.

    All later subscribes are kept, because a late-arriving unsubscribe may supersede the active one.
    """
    unsubscribes = requests.where(F.col("op") == UNSUBSCRIBE)
    last_unsubscribes = unsubscribes.groupBy(*SUBSCRIPTION_KEY).agg(
        F.max("request_seq").alias("cleared_at")
    )
    is_current = F.isnull("cleared_at") | (F.col("request_seq") >= F.col("cleared_at"))
    hot_keys = find_hot_keys(requests, SUBSCRIPTION_KEY, spread_by="request_seq")
    return (
        join_lookup(requests, last_unsubscribes, SUBSCRIPTION_KEY, hot=hot_keys)
        .where(is_current)
        .drop("cleared_at")
    )
