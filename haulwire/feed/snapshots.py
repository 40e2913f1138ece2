"""Build diff extracts from daily warehouse snapshots and deliver the resulting events to subscribers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.feed.extracts import build_extract_key, read_extracts, unload_extracts
from haulwire.feed.model import EVENT_TYPES, NEW, OLD
from haulwire.feed.outbox import FeedLookups, Outbox, publish_extracts
from haulwire.functions.clock import parse_time_text
from haulwire.operators.sizing import broadcast_if_tiny
from haulwire.sources.storage import materialize
from haulwire.sources.tables import create_literal_df

_SNAPSHOT_KEY_COLUMNS = ["subject", "snapshot_date"]


@dataclass(frozen=True)
class SnapshotPair:
    """A snapshot and the previous snapshot of the same subject."""

    subject: str
    earlier_date: date
    snapshot_date: date


def list_snapshot_pairs(
    snapshots: DataFrame, subject: str | None = None, snapshot_date: date | None = None
) -> list[SnapshotPair]:
    """List the consecutive snapshot pairs to diff, one per table and day, optionally filtered by subject or date."""
    if subject is not None:
        snapshots = snapshots.where(F.col("subject") == subject)
    snapshot_keys = sorted(
        snapshots.select(*_SNAPSHOT_KEY_COLUMNS).distinct().collect()
    )
    return [
        SnapshotPair(subject_name, earlier.snapshot_date, later.snapshot_date)
        for subject_name, subject_snapshots in groupby(
            snapshot_keys, key=lambda snapshot: snapshot.subject
        )
        for earlier, later in pairwise(subject_snapshots)
        if snapshot_date in (None, later.snapshot_date)
    ]


def diff_snapshots(snapshots: DataFrame, pairs: list[SnapshotPair]) -> DataFrame:
    """Return the distinct records found in only one snapshot of each pair: OLD for the earlier, NEW for the later.

    Both snapshots are compared in one aggregation over all record columns, so duplicate or null IDs cannot cause skew.
    """
    record_columns = [
        name for name in snapshots.columns if name not in _SNAPSHOT_KEY_COLUMNS
    ]
    sides = [
        (pair.subject, pair.earlier_date, pair.snapshot_date, False) for pair in pairs
    ]
    sides += [
        (pair.subject, pair.snapshot_date, pair.snapshot_date, True) for pair in pairs
    ]
    sides_df = create_literal_df(
        snapshots.sparkSession,
        sides,
        "subject string, snapshot_date date, due date, later boolean",
    )
    filtered_df = snapshots.where(
        F.col("snapshot_date").isin(sorted({side[1] for side in sides}))
    )
    presence_df = (
        filtered_df.join(broadcast_if_tiny(sides_df), _SNAPSHOT_KEY_COLUMNS)
        .groupBy("subject", F.col("due").alias("snapshot_date"), *record_columns)
        .agg(
            F.bool_or("later").alias("in_later"),
            F.bool_or(~F.col("later")).alias("in_earlier"),
        )
    )
    record_type = F.when(F.col("in_later"), NEW).otherwise(OLD).alias("record_type")
    return presence_df.where(F.col("in_later") != F.col("in_earlier")).select(
        *_SNAPSHOT_KEY_COLUMNS, record_type, *record_columns
    )


def extract_snapshot_diffs(
    snapshots: DataFrame, pairs: list[SnapshotPair], landing_dir: str
) -> DataFrame:
    """Write one extract per snapshot pair to ``landing_dir``, overwriting any existing one, and return the diff."""
    diff_df = materialize(diff_snapshots(snapshots, pairs))
    unload_extracts(
        diff_df, landing_dir, [(pair.subject, pair.snapshot_date) for pair in pairs]
    )
    return diff_df


def deliver_snapshot_diffs(
    snapshots: DataFrame, pairs: list[SnapshotPair], lookups: FeedLookups, path: str
) -> Outbox:
    """Run the snapshot pipeline end to end, writing extracts, messages and deliveries under ``path``.

    An interrupted run is safe to retry: extracts are overwritten and later stages skip data already processed.
    """
    spark = snapshots.sparkSession
    landing_dir = f"{path}/extracts"
    extract_snapshot_diffs(snapshots, pairs, landing_dir)
    object_keys = [
        build_extract_key(pair.subject, pair.snapshot_date)
        for pair in pairs
        if pair.subject in EVENT_TYPES
    ]
    feed = read_extracts(spark, landing_dir, within=object_keys)
    # Warehouse timestamps have microsecond precision, unlike extracts from other sources.
    feed = feed.withColumn(
        "event_time", parse_time_text("event_date", microseconds=True)
    )
    outbox = Outbox(spark, path)
    publish_extracts(materialize(feed), lookups, outbox)
    outbox.deliver(lookups.subscriptions)
    return outbox


def parse_snapshot_date(object_key: str) -> Column:
    """Parse the snapshot date from an extract's object key."""
    return F.regexp_extract(object_key, "snapshot_date=([^/]+)/", 1).try_cast("date")
