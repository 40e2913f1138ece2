"""Service reports from the milestone log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulwire.functions.clock import (
    DAY,
    HOUR,
    micros_between,
    parse_nullable_timestamp,
    utc_date,
)
from haulwire.functions.columns import is_null_or_empty
from haulwire.milestones.event_status import PENDING
from haulwire.milestones.records import is_known_status, flatten_changes
from haulwire.operators.measures import Sum, shifted
from haulwire.operators.quantiles import median, cumulative_value_counts
from haulwire.operators.resample import Frequency, downsample
from haulwire.operators.series import Series
from haulwire.operators.sizing import materialize_if_large
from haulwire.sources.storage import materialize

PICKED_UP = "PUP"
DELIVERED = "DEL"
CANCELLED = "CAN"


def open_orders(headers: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the headers of orders that were picked up but neither delivered nor cancelled.

    A single aggregation of the log checks both conditions and also removes skew from hot orders before the join.
    """
    status = F.col("status_code")
    open_order_keys = (
        flatten_changes(changes)
        .where(status.isin(PICKED_UP, DELIVERED, CANCELLED))
        .groupBy(F.col("fk_order_no").alias("pk_order_no"))
        .agg(F.bool_and(status == PICKED_UP).alias("only_picked_up"))
        .where("only_picked_up")
    )
    return headers.join(open_order_keys, "pk_order_no", "left_semi")


def lane_performance(headers: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute transit times and on-time rates by lane and delivery month from orders' latest pickup and delivery."""

    def latest_event_time(code: str) -> Column:
        return F.max_by(
            "event_time", F.when(F.col("status_code") == code, F.col("sequence_no"))
        )

    trips = (
        flatten_changes(changes)
        .where(
            F.col("status_code").isin(PICKED_UP, DELIVERED) & F.isnotnull("event_time")
        )
        .groupBy(F.col("fk_order_no").alias("pk_order_no"))
        .agg(
            latest_event_time(PICKED_UP).alias("pickup"),
            latest_event_time(DELIVERED).alias("delivery"),
        )
        .where(F.col("delivery") >= F.col("pickup"))
    )
    lane_keys = ["origin_station", "dest_station"]
    shipments = trips.join(headers.dropna(subset=lane_keys), "pk_order_no").select(
        *lane_keys,
        F.trunc(utc_date("delivery"), "month").alias("delivery_month"),
        micros_between("pickup", "delivery").alias("transit"),
        (F.col("delivery") <= parse_nullable_timestamp("eta_date_time")).alias(
            "on_time"
        ),
    )
    keys = [*lane_keys, "delivery_month"]
    on_time_aggs = {"promised": F.count("on_time"), "kept": F.count_if("on_time")}
    transit_counts = cumulative_value_counts(
        shipments, keys, "transit", tallies=on_time_aggs
    )
    return transit_counts.groupBy(*keys).agg(
        F.sum("copies").alias("shipments"),
        (median("transit") / HOUR).alias("median_hours"),
        F.sum(F.when(F.col("transit") > 3 * DAY, F.col("copies")).otherwise(0)).alias(
            "over_three_days"
        ),
        F.sum("promised").alias("promised"),
        F.try_divide(F.sum("kept"), F.sum("promised")).alias("on_time_share"),
    )


def status_transitions(changes: DataFrame) -> DataFrame:
    """Compute the frequency, distinct order count and elapsed time of each status transition."""
    events = _order_events(changes).with_columns(
        from_status=shifted("status_code", 1), since=shifted("event_time", 1)
    )
    transition_keys = ["from_status", "to_status"]
    elapsed_hours = micros_between("since", "event_time") / HOUR
    totals = (
        events.where(F.isnotnull("from_status"))
        .withColumnRenamed("status_code", "to_status")
        .groupBy(*transition_keys)
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("fk_order_no").alias("order_count"),
            F.avg(elapsed_hours).alias("mean_hours"),
            F.max(elapsed_hours).alias("max_hours"),
        )
    )
    # Each window partition has at most one row per known status.
    return totals.withColumn(
        "share",
        F.col("transitions")
        / F.sum("transitions").over(Window.partitionBy("from_status")),
    )


def status_periods(changes: DataFrame) -> DataFrame:
    """Return each order's status intervals as ``since`` and ``until``; ``until`` is null for the current status."""
    periods = _order_events(changes).with_columns(until=shifted("event_time", -1))
    return periods.withColumnRenamed("event_time", "since")


def pending_backlog(status_changes: DataFrame) -> DataFrame:
    """Count the status rows entering and leaving Pending per capture hour, with the running ``backlog``."""
    is_pending = (F.col("event_name") != "REMOVE") & F.col(
        "delivery_status"
    ).eqNullSafe(PENDING)
    changes = status_changes.select(
        "id", "sequence_no", "created_at", is_pending.alias("pending")
    ).distinct()
    transitions = Series(
        materialize_if_large(changes), ["id"], ["sequence_no"]
    ).with_columns(was_pending=shifted("pending", 1, False))
    pending = F.col("pending")
    was_pending = F.col("was_pending")
    counts = {
        "opened": F.count_if(pending & ~was_pending),
        "closed": F.count_if(was_pending & ~pending),
    }
    hourly_counts = downsample(
        transitions,
        [],
        "created_at",
        {"hourly": Frequency.fixed(timedelta(hours=1))},
        **counts,
    )
    timeline = materialize(
        hourly_counts.select(F.col("bucket_label").alias("hour"), *counts).fillna(0)
    )
    return Series(timeline, [], ["hour"]).with_columns(
        backlog=Sum(F.col("opened") - F.col("closed"))
    )


def _order_events(changes: DataFrame) -> Series:
    is_valid = (
        ~is_null_or_empty("fk_order_no") & is_known_status() & F.isnotnull("event_time")
    )
    events = (
        flatten_changes(changes)
        .where(is_valid)
        .select("fk_order_no", "event_time", "status_code")
        .distinct()
    )
    return Series(
        materialize_if_large(events), ["fk_order_no"], ["event_time", "status_code"]
    )
