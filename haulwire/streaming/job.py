"""Base classes for streaming jobs: exactly-once output, deduplication and error notifications."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulwire.sources.batch_tables import BatchTable, KeyedTable
from haulwire.sources.storage import Folder, materialize, work_scope

_NOTIFICATION_SCHEMA = "job string, batch_id bigint, raised_at timestamp, error string"
_PROGRESS_SCHEMA = """
    batch_id bigint, started_at timestamp, seconds double,
    input_rows bigint, state_rows bigint, beyond_horizon bigint"""
_PROGRESS_POLL_SECONDS = 30
_RANGE_COLUMNS = ("sequence_no", "created_at")


class StreamJob:
    """A streaming query whose checkpoint and tables are stored under ``path``.

    :meth:`transform` defines the streaming plan. Each micro-batch is written to :attr:`received` and then passed to
    :meth:`process`, which writes the job's other tables under the same batch id. Writes are idempotent per batch id,
    so a batch replayed after a restart only writes the missing outputs.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.received = BatchTable(spark, self.folder / "received")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the outputs derived from a persisted micro-batch. Optional if :attr:`received` is the only output."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``, or with ``availableNow`` if none is given."""
        if self.received.exists() and not self.folder.exists("checkpoint"):
            # Batch ids would restart at 0, so new batches would be mistaken for ones already written.
            raise RuntimeError(
                f"{self.folder.path} holds tables but no checkpoint; restore it or use a new folder"
            )
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._handle)
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            writer.option("checkpointLocation", self.folder / "checkpoint")
            .trigger(**trigger)
            .start()
        )

    def run(self, stream_df: DataFrame, every: str | None = None) -> None:
        """Like :meth:`start`, but block until the query terminates, logging its :meth:`progress` as it runs."""
        query = self.start(stream_df, every)
        last_logged_batch_id = -1
        terminated = False
        while not terminated:
            try:
                terminated = query.awaitTermination(_PROGRESS_POLL_SECONDS)
            finally:
                last_logged_batch_id = self._log_progress(query, last_logged_batch_id)

    def progress(self) -> DataFrame:
        """Return metrics per completed micro-batch. ``beyond_horizon`` counts the rows dropped by the watermark."""
        return self._read_log("progress", _PROGRESS_SCHEMA)

    def notifications(self) -> DataFrame:
        """Return one row per micro-batch failure."""
        return self._read_log("notifications", _NOTIFICATION_SCHEMA)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        try:
            with work_scope():
                # The persisted batch is read back in the job's own session, where AQE handles skewed joins.
                self.process(self._store(batch_df, batch_id), batch_id)
        except Exception as error:
            self._notify(batch_id, error)
            raise

    def _store(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        if self.received.has_batch(batch_id):
            # Stateful operators only commit their state once the micro-batch has been fully consumed.
            batch_df.write.format("noop").mode("append").save()
        return self.received.append(batch_df, batch_id)

    def _notify(self, batch_id: int, error: Exception) -> None:
        summary = f"{type(error).__name__}: {error}".splitlines()[0]
        raised_at = datetime.now(timezone.utc).isoformat()
        notification = {
            "job": type(self).__name__,
            "batch_id": batch_id,
            "raised_at": raised_at,
            "error": summary,
        }
        self.folder.write_text(
            f"notifications/{batch_id}-{uuid.uuid4().hex}.json",
            json.dumps(notification),
        )

    def _log_progress(self, query: StreamingQuery, last_logged_batch_id: int) -> int:
        """Store the figures of the micro-batches after ``logged_through``, and return the last one's id."""
        # Skip idle triggers, for which Spark also reports progress.
        reports = [
            r
            for r in query.recentProgress
            if r.batchId > last_logged_batch_id and "addBatch" in r.durationMs
        ]
        entries = (
            {
                "batch_id": report.batchId,
                "started_at": report.timestamp,
                "seconds": report.batchDuration / 1000,
                "input_rows": report.numInputRows,
                "state_rows": sum(
                    state.numRowsTotal for state in report.stateOperators
                ),
                "beyond_horizon": sum(
                    state.numRowsDroppedByWatermark for state in report.stateOperators
                ),
            }
            for report in reports
        )
        if not reports:
            return last_logged_batch_id
        self.folder.write_text(
            f"progress/{reports[-1].batchId}.json", "\n".join(map(json.dumps, entries))
        )
        return reports[-1].batchId

    def _read_log(self, log_dir: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).json(
            [self.folder / f"{log_dir}/{name}" for name in self.folder.names(log_dir)]
        )


class SequenceDedupJob(StreamJob):
    """Deduplicates on ``sequence_no`` without streaming state, no matter how late a record is redelivered.

    :attr:`spans` holds the min/max ``sequence_no`` and ``created_at`` of each stored batch for data skipping. A new
    batch is only checked against batches with an overlapping range: the last few, if the stream is roughly ordered.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.spans = KeyedTable(spark, self.folder / "spans", lambda df: df.coalesce(1))

    def earlier(
        self, batch_id: int, column: str, low: Column, high: Column
    ) -> DataFrame:
        """Return records from earlier batches with ``column`` (``sequence_no`` or ``created_at``) in [low, high]."""
        overlaps = (
            (F.col("batch_id") < batch_id)
            & (F.col(column)["high"] >= low)
            & (F.col(column)["low"] <= high)
        )
        batch_ids = [
            row.batch_id
            for row in self.spans.current().where(overlaps).select("batch_id").collect()
        ]
        return self.received.read(batch_ids).where(F.col(column).between(low, high))

    def _store(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        # Partial aggregation removes duplicates before the shuffle, so a heavily duplicated record causes no skew.
        deduped = batch_df.dropDuplicates(["sequence_no"])
        if self.spans.exists() and not self.received.has_batch(batch_id):
            deduped = materialize(deduped)
            bounds = map(
                F.lit, deduped.agg(F.min("sequence_no"), F.max("sequence_no")).first()
            )
            existing = self.earlier(batch_id, "sequence_no", *bounds)
            deduped = deduped.join(existing, "sequence_no", "left_anti").select(
                *batch_df.columns
            )
        stored = self.received.append(deduped, batch_id)
        ranges = (
            F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
            for name in _RANGE_COLUMNS
        )
        self.spans.append(
            stored.agg(F.lit(batch_id).cast("bigint").alias("batch_id"), *ranges),
            batch_id,
        )
        return stored


class SightingJob(StreamJob):
    """Detects duplicate keys using Spark's state store, which by default retains every key indefinitely.

    A ``redelivery_horizon`` such as ``"30 days"`` sets a watermark delay, which bounds the state and drops records
    older than the watermark.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, path: str, *, redelivery_horizon: str | None = None
    ) -> None:
        super().__init__(spark, path)
        self.redelivery_horizon = redelivery_horizon

    def sightings(
        self,
        stream_df: DataFrame,
        keys: Sequence[str],
        time_col: str | None = None,
        **aggs: Column,
    ) -> DataFrame:
        """Return each key updated by a micro-batch, with its running aggregates ``aggs`` and an ``is_new`` flag.

        Unlike streaming ``dropDuplicates``, this aggregates partially before the shuffle, so hot keys cause no skew.
        The watermark is set on ``time_col``, which must be one of ``keys``.
        """
        if self.redelivery_horizon is not None:
            stream_df = stream_df.withWatermark(time_col, self.redelivery_horizon)
        # In a streaming query, current_timestamp() is the micro-batch timestamp, which is stable across replays.
        grouped = stream_df.withColumn("_batch_time", F.current_timestamp()).groupBy(
            *keys
        )
        is_new = F.min("_batch_time") == F.max("_batch_time")
        return grouped.agg(
            is_new.alias("is_new"), *(agg.alias(name) for name, agg in aggs.items())
        )
