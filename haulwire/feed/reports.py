"""Feed health reports: delivery coverage, late extracts and record change history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulwire.feed.events import SNS_FLAG_BY_PREFERENCE, build_events
from haulwire.feed.model import parse_event_type
from haulwire.feed.prepare import prepare_feed
from haulwire.functions.clock import HOUR, micros_between
from haulwire.functions.columns import first_matching_label, recode
from haulwire.operators.hot_keys import find_hot_keys
from haulwire.operators.lookups import join_lookup
from haulwire.operators.measures import shifted
from haulwire.operators.quantiles import median, cumulative_value_counts
from haulwire.operators.series import Series
from haulwire.operators.sizing import broadcast_if_tiny, materialize_if_large
from haulwire.registry.requests import SUBSCRIPTION_KEY
from haulwire.sources.storage import materialize

_SNAPSHOT_KEY_COLUMNS = ["subject", "snapshot_date"]


def delivery_coverage(
    feed: DataFrame, tokens: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Count each customer's events by outcome (``fate``): delivered, or the subscription issue blocking delivery.

    Complements :func:`~haulwire.feed.prepare.reconcile_record_counts`, which covers the steps before events are built.
    """
    required_columns = [
        "id",
        "file_nbr",
        "bill_to_nbr",
        "source_system",
        "record_type",
        "event_date",
        "order_status",
    ]
    prepared_df = materialize_if_large(
        prepare_feed(feed.select("input_seq", "object_key", *required_columns), tokens)
    )
    event_counts = (
        build_events(prepared_df)
        .groupBy(*SUBSCRIPTION_KEY, "sns_flag")
        .agg(F.count("*").alias("events"))
    )
    subscribers = subscriptions.select(
        *SUBSCRIPTION_KEY,
        F.isnotnull("shared_secret").alias("has_secret"),
        F.isnotnull("endpoint").alias("has_endpoint"),
        recode("subscription_preference", SNS_FLAG_BY_PREFERENCE).alias("wanted"),
    )
    skip_reasons = {
        "not_subscribed": F.isnull("has_secret"),
        "no_secret": ~F.col("has_secret"),
        "unknown_preference": F.isnull("wanted"),
        "prefers_other_kind": F.col("wanted") != F.col("sns_flag"),
        "no_endpoint": ~F.col("has_endpoint"),
    }
    outcome = first_matching_label(skip_reasons, otherwise="delivered").alias("fate")
    return event_counts.join(subscribers, SUBSCRIPTION_KEY, "left").select(
        *SUBSCRIPTION_KEY, "sns_flag", outcome, "events"
    )


def arrival_gaps(feed: DataFrame, overdue_factor: float = 2.0) -> DataFrame:
    """Compute the hours between consecutive extracts of each event type.

    An extract is ``overdue`` if its gap exceeds ``overdue_factor`` times the median gap for its type.
    """
    arrivals = feed.groupBy("object_key").agg(
        F.min("arrived_at").alias("arrived_at"), F.count("*").alias("records")
    )
    extracts = materialize(
        arrivals.withColumn("event_type", parse_event_type("object_key"))
    ).dropna()
    gaps = (
        Series(extracts, ["event_type"], ["arrived_at", "object_key"])
        .with_columns(previous=shifted("arrived_at", 1))
        .withColumn("gap", micros_between("previous", "arrived_at"))
    )
    median_gaps = (
        cumulative_value_counts(gaps, ["event_type"], "gap")
        .groupBy("event_type")
        .agg(median("gap").alias("usual"))
    )
    hot_keys = find_hot_keys(extracts, ["event_type"], spread_by="object_key")
    return join_lookup(gaps, median_gaps, ["event_type"], hot=hot_keys).select(
        *extracts.columns,
        (F.col("gap") / HOUR).alias("gap_hours"),
        (F.col("usual") / HOUR).alias("usual_gap_hours"),
        (F.col("gap") > F.col("usual") * overdue_factor).alias("overdue"),
    )


def record_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per record version and run of consecutive snapshots containing it.

    ``valid_from`` is the run's first snapshot date. ``valid_until`` is the first one after the run, or null if none.
    """
    record_columns = [
        name for name in snapshots.columns if name not in _SNAPSHOT_KEY_COLUMNS
    ]
    # Each window partition stays small, with one row per day. The same bound applies to collect_set below.
    next_date = F.lead("snapshot_date").over(
        Window.partitionBy("subject").orderBy("snapshot_date")
    )
    dates_df = materialize(
        snapshots.select(*_SNAPSHOT_KEY_COLUMNS)
        .distinct()
        .withColumn("following", next_date)
    )
    seen_dates = F.sort_array(
        F.collect_set(F.struct("snapshot_date", "following"))
    ).alias("seen")
    versions = (
        snapshots.join(broadcast_if_tiny(dates_df), _SNAPSHOT_KEY_COLUMNS)
        .groupBy("subject", *record_columns)
        .agg(seen_dates)
    )

    def select_dates_except(include_field: str, exclude_field: str) -> Column:
        return F.array_except(
            F.col("seen")[include_field], F.col("seen")[exclude_field]
        )

    starts = select_dates_except("snapshot_date", "following")
    ends = select_dates_except("following", "snapshot_date")
    validity_intervals = F.arrays_zip(
        starts.alias("valid_from"), ends.alias("valid_until")
    )
    return versions.select("subject", F.inline(validity_intervals), *record_columns)
