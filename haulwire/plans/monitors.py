"""Streaming monitors, each run over all available input."""

from __future__ import annotations

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from haulwire.operators.sets import stack_tables
from haulwire.sources.storage import create_temp_folder
from haulwire.sources.tables import stream_table
from haulwire.streaming import monitors
from haulwire.streaming.job import StreamJob

Monitor = TypeVar("Monitor", bound=StreamJob)


def stream_milestone_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the milestone stream so that redelivered, re-emitted and resent events appear exactly once.

    Events are keyed by order, status and event time, so a corrected timestamp counts as a new event.
    """
    return _run(monitors.DistinctMilestones, spark, tables_dir).events()


def stream_order_current_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each order's latest known status by event time, regardless of arrival order."""
    return _run(monitors.OrderStatuses, spark, tables_dir).statuses()


def stream_status_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count milestones per status in 1-hour tumbling windows and in 24-hour windows sliding every 6 hours.

    Windows use event time, and late records are still counted in the windows they belong to.
    """
    job = _run(monitors.StatusCounts, spark, tables_dir)
    return stack_tables(
        {
            "tumbling": job.counts(hours=1),
            "sliding": job.counts(hours=24, every_hours=6),
        },
        "window_kind",
    )


def stream_order_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionize each order's milestones, starting a new session after more than 12 hours of inactivity.

    A late record may extend a session or merge two sessions.
    """
    return _run(monitors.OrderSessions, spark, tables_dir).sessions()


def stream_late_and_poison_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count on-time, late, invalid and redelivered records per capture date.

    A record is late if it was captured more than a day after its event time. Records missing an order, a status or a
    parseable timestamp are quarantined without blocking other records.
    """
    return _run(monitors.StreamHealth, spark, tables_dir).daily_counts()


def stream_delivery_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the delivery latency of each Pending status row, or null if not marked Delivered within an hour."""
    return _run(
        monitors.DeliveryLatency, spark, tables_dir, "event_status_changes"
    ).latencies()


def _run(
    monitor_cls: type[Monitor],
    spark: SparkSession,
    tables_dir: str,
    table_name: str = "milestone_changes",
) -> Monitor:
    job = monitor_cls(spark, create_temp_folder(spark, "monitor"))
    job.run(stream_table(spark, tables_dir, table_name))
    return job
