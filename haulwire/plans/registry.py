"""Event type and subscription registries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from haulwire.registry import history
from haulwire.registry.stores import EventTypes, Subscriptions
from haulwire.sources.storage import create_temp_folder
from haulwire.sources.tables import read_table, stream_table
from haulwire.streaming.subscription_registry import SubscriptionRegistry


def subscription_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply pending subscribe requests and return the response to each.

    A request requires a known event type, an HTTPS endpoint, a secret and a preference. Existing subscriptions are
    never overwritten.
    """
    requests, subscriptions, topics = _read_registry_tables(spark, tables_dir)
    return Subscriptions(
        create_temp_folder(spark, "subscriptions"), subscriptions
    ).subscribe(requests, topics)


def subscription_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply pending unsubscribe requests and return each response with the subscription it deleted.

    If several valid requests target the same subscription, the first deletes it and the rest get a not-found response.
    """
    requests, subscriptions, _ = _read_registry_tables(spark, tables_dir)
    return Subscriptions(
        create_temp_folder(spark, "subscriptions"), subscriptions
    ).unsubscribe(requests)


def event_types_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply pending event type registration requests and return each response with the two topics it created.

    Only the administrator may register an event type, and names must be unique.
    """
    requests, _, topics = _read_registry_tables(spark, tables_dir)
    return EventTypes(create_temp_folder(spark, "event-types"), topics).register(
        requests
    )


def event_types_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the event types that customers can subscribe to."""
    return read_table(spark, tables_dir, "event_topics").select("event_type")


def subscription_registry_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream interleaved subscribe and unsubscribe requests into the registry and return it without secrets.

    Requests are applied in sequence number order, even if they arrive out of order.
    """
    load_table = partial(read_table, spark, tables_dir)
    path = create_temp_folder(spark, "registry")
    job = SubscriptionRegistry(
        spark, path, load_table("subscriptions"), partial(load_table, "event_topics")
    )
    job.run(stream_table(spark, tables_dir, "registry_requests"))
    return job.subscriptions().drop("shared_secret", "subscription_arn")


def registry_request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay subscribe and unsubscribe requests together in request order and return the response to each."""
    return history.compute_request_outcomes(*_read_registry_tables(spark, tables_dir))


def subscription_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all past and current subscriptions with the requests that created and deleted them."""
    return history.build_subscription_periods(*_read_registry_tables(spark, tables_dir))


def _read_registry_tables(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, tables_dir, name)
        for name in ("registry_requests", "subscriptions", "event_topics")
    ]
