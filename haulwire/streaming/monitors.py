"""Monitoring jobs for the two change streams. All handle late data and are independent of micro-batch boundaries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwire.functions.clock import (
    NULL_TIMESTAMP_SENTINEL,
    SECOND,
    floor_div,
    to_micros,
    micros_between,
    utc_date,
)
from haulwire.functions.columns import first_matching_label, is_null_or_empty
from haulwire.milestones.event_status import DELIVERED, PENDING
from haulwire.milestones.records import is_known_status, flatten_changes
from haulwire.operators.followers import with_first_follower
from haulwire.operators.intervals import merge_intervals
from haulwire.operators.lookups import first_per_key, last_per_key, filter_by_keys
from haulwire.sources.batch_tables import BatchTable, KeyedTable
from haulwire.streaming.job import SequenceDedupJob, SightingJob, StreamJob


def _get_timestamped_inserts(changes: DataFrame, key_col: str) -> DataFrame:
    is_valid = (
        (F.col("event_name") == "INSERT")
        & ~is_null_or_empty(key_col)
        & F.isnotnull("event_time")
    )
    return (
        flatten_changes(changes)
        .where(is_valid)
        .select("sequence_no", "created_at", key_col, "event_time")
    )


class DistinctMilestones(SightingJob):
    """Deduplicates milestones by order, status and event time."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_valid = (
            ~is_null_or_empty("fk_order_no")
            & ~is_null_or_empty("status_code")
            & F.isnotnull("event_time")
        )
        dedup_keys = ["fk_order_no", "status_code", "event_time"]
        events = self.sightings(
            flatten_changes(stream_df).where(is_valid),
            dedup_keys,
            "event_time",
            sequence_no=F.min("sequence_no"),
        )
        return events.where("is_new").drop("is_new")

    def events(self) -> DataFrame:
        """Return all distinct events so far, each with the ``sequence_no`` of one of its source records."""
        return self.received.read()


class OrderStatuses(StreamJob):
    """Tracks each order's latest known status by event time, so a late record never overwrites a newer status."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.received = KeyedTable(spark, self.folder / "order_statuses", self._latest)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_valid = (
            ~is_null_or_empty("fk_order_no")
            & is_known_status()
            & F.isnotnull("event_time")
        )
        return self._latest(
            flatten_changes(stream_df)
            .where(is_valid)
            .select("fk_order_no", "status_code", "event_time", "sequence_no")
        )

    def statuses(self) -> DataFrame:
        """Return the latest status record for each order."""
        return self.received.current()

    @staticmethod
    def _latest(records: DataFrame) -> DataFrame:
        return last_per_key(
            records, ["fk_order_no"], F.struct("event_time", "sequence_no")
        )


class StatusCounts(SequenceDedupJob):
    """Counts inserted milestones per status in hourly event-time windows.

    Longer and sliding windows are rolled up from the hourly counts, so they need no extra pass over the records.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.hourly = KeyedTable(spark, self.folder / "hourly_counts", self._sum_hours)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return _get_timestamped_inserts(stream_df, "status_code")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        hour = F.window("event_time", "1 hour")["start"].alias("hour")
        self.hourly.merge(
            batch_df.select(hour, "status_code", F.lit(1).alias("record_count")),
            batch_id,
        )

    def counts(self, hours: int = 1, every_hours: int | None = None) -> DataFrame:
        """Return counts in windows of ``hours``, tumbling or sliding by ``every_hours``, aligned to midnight UTC."""
        window = F.window("hour", f"{hours} hours", f"{every_hours or hours} hours")
        totals = (
            self.hourly.current()
            .groupBy(window, "status_code")
            .agg(F.sum("record_count").alias("record_count"))
        )
        return totals.selectExpr(
            "window.start AS window_start",
            "status_code",
            "window.end AS window_end",
            "record_count",
        )

    @staticmethod
    def _sum_hours(counts: DataFrame) -> DataFrame:
        return counts.groupBy("hour", "status_code").agg(
            F.sum("record_count").alias("record_count")
        )


class OrderSessions(SequenceDedupJob):
    """Sessionizes each order's milestones, starting a new session after more than ``gap`` of inactivity.

    Spark's session windows are finalized at the watermark. This job instead merges each micro-batch into a table of
    session intervals, so an arbitrarily late record can still extend a session or merge two sessions.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = timedelta(hours=12)
    ) -> None:
        super().__init__(spark, path)
        self.gap = gap
        self.bursts = KeyedTable(spark, self.folder / "sessions", self._unite)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return _get_timestamped_inserts(stream_df, "fk_order_no")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        session_exprs = [
            "event_time AS first_time",
            "event_time AS last_time",
            "1L AS record_count",
        ]
        self.bursts.merge(batch_df.selectExpr("fk_order_no", *session_exprs), batch_id)

    def sessions(self) -> DataFrame:
        """Return each order's sessions so far, with their ``first_time``, ``last_time`` and ``record_count``."""
        return self.bursts.current()

    def _unite(self, sessions: DataFrame) -> DataFrame:
        aggs = {"record_count": F.sum("record_count")}
        return merge_intervals(
            sessions,
            ["fk_order_no"],
            "first_time",
            "last_time",
            gap=self.gap,
            totals=aggs,
        )


class StreamHealth(SightingJob):
    """Counts late, redelivered and invalid milestone records per day, and quarantines the invalid ones."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        late_after: timedelta = timedelta(hours=24),
        *,
        redelivery_horizon: str | None = None,
    ) -> None:
        super().__init__(spark, path, redelivery_horizon=redelivery_horizon)
        self.late_after = late_after
        self.quarantine = BatchTable(spark, self.folder / "quarantine")
        self.records = KeyedTable(spark, self.folder / "daily_records", self._sum_days)
        self.redelivered = KeyedTable(
            spark, self.folder / "redelivered", self._latest_copies
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_sentinel_time = F.col("event_date_time").eqNullSafe(NULL_TIMESTAMP_SENTINEL)
        quarantine_rules = {
            "missing_order_no": is_null_or_empty("fk_order_no"),
            "missing_status": is_null_or_empty("status_code"),
            "invalid_time": F.isnull("event_time") & ~is_sentinel_time,
        }
        category_rules = {
            "no_image": ~F.col("has_image"),
            "poison": F.isnotnull("reason"),
            "no_time": is_sentinel_time,
            "late": micros_between("event_time", "created_at")
            > to_micros(self.late_after),
        }
        image_json = F.to_json(
            F.struct(
                "fk_order_no", "status_code", "event_date_time", "process_state", "uuid"
            )
        )
        classified = (
            flatten_changes(stream_df)
            .withColumn(
                "reason",
                F.when(F.col("has_image"), first_matching_label(quarantine_rules)),
            )
            .select(
                "sequence_no",
                "created_at",
                utc_date("created_at").alias("created_day"),
                first_matching_label(category_rules, otherwise="on_time").alias(
                    "category"
                ),
                "reason",
                F.when(F.isnotnull("reason"), image_json).alias("image"),
            )
        )
        return self.sightings(
            classified, classified.columns, "created_at", copies=F.count("*")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_records = batch_df.where("is_new")
        invalid_records = new_records.where(F.isnotnull("reason")).select(
            "sequence_no", "created_day", "reason", "image"
        )
        self.quarantine.append(invalid_records, batch_id)
        self.records.merge(new_records.withColumn("record_count", F.lit(1)), batch_id)
        duplicates = batch_df.where(F.col("copies") > 1).select(
            "sequence_no", "created_day", "category", "copies"
        )
        self.redelivered.merge(duplicates, batch_id)

    def daily_counts(self) -> DataFrame:
        """Return counts of distinct records and of duplicates (``redeliveries``) per capture date and category."""
        records = self.records.current().withColumn("redeliveries", F.lit(0))
        redeliveries = self.redelivered.current().selectExpr(
            "created_day", "category", "0 AS record_count", "copies - 1 AS redeliveries"
        )
        grouped = records.unionByName(redeliveries).groupBy("created_day", "category")
        return grouped.agg(
            F.sum("record_count").alias("record_count"),
            F.sum("redeliveries").alias("redeliveries"),
        )

    @staticmethod
    def _sum_days(counts: DataFrame) -> DataFrame:
        return counts.groupBy("created_day", "category").agg(
            F.sum("record_count").alias("record_count")
        )

    @staticmethod
    def _latest_copies(records: DataFrame) -> DataFrame:
        return last_per_key(records, ["sequence_no"], "copies")


class DeliveryLatency(SequenceDedupJob):
    """Matches each Pending status change to the next Delivered change with the same id within ``limit``.

    A stream-stream outer join only emits an unmatched row once the watermark has passed it. This job instead writes
    each Pending change immediately, even if unmatched, and upserts it when a better match arrives in any batch.
    """

    def __init__(
        self, spark: SparkSession, path: str, limit: timedelta = timedelta(hours=1)
    ) -> None:
        super().__init__(spark, path)
        self.limit = limit
        self.matches = KeyedTable(spark, self.folder / "matches", self._best_match)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        changes = stream_df.where(F.col("delivery_status").isin(PENDING, DELIVERED))
        return changes.select("sequence_no", "created_at", "id", "delivery_status")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = (
            batch_df.unionByName(self._earlier_partners(batch_df, batch_id))
            if batch_id
            else batch_df
        )
        pending, delivered = (
            changes.where(F.col("delivery_status") == status)
            for status in (PENDING, DELIVERED)
        )
        joined = with_first_follower(
            pending,
            delivered,
            ["id"],
            "sequence_no",
            "created_at",
            self.limit,
            name="mark",
        )
        matches = joined.select(
            "sequence_no",
            "id",
            F.col("created_at").alias("pending_at"),
            F.col("mark.sequence_no").alias("delivered_sequence_no"),
            floor_div(micros_between("created_at", "mark.created_at"), SECOND).alias(
                "latency_seconds"
            ),
        )
        self.matches.merge(matches, batch_id)

    def latencies(self) -> DataFrame:
        """Return one row per Pending change so far, with nulls until a Delivered change matches within ``limit``."""
        return self.matches.current()

    def _earlier_partners(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return join candidates from earlier batches, reading only those within ``limit`` of this one's time range."""
        created_micros = F.unix_micros("created_at")
        bounds = batch_df.agg(
            F.min(created_micros) - to_micros(self.limit),
            F.max(created_micros) + to_micros(self.limit),
        ).first()
        candidates = self.earlier(
            batch_id,
            "created_at",
            *(F.timestamp_micros(F.lit(bound).cast("bigint")) for bound in bounds),
        )
        return filter_by_keys(
            candidates, "id", batch_df.select("id"), spread_by="sequence_no"
        )

    @staticmethod
    def _best_match(matches: DataFrame) -> DataFrame:
        nulls_last_order = F.struct(
            F.isnull("delivered_sequence_no"), "delivered_sequence_no"
        )
        return first_per_key(matches, ["sequence_no"], nulls_last_order)
