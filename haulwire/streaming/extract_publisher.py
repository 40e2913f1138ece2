"""Streaming job that publishes diff extracts as they arrive."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwire.feed.extracts import EXTRACT_FILE_PATTERN, object_key_of, read_extracts
from haulwire.feed.ledger import LandingLedger, summarize_landings, select_new_records
from haulwire.feed.model import DIFF, FULL
from haulwire.feed.outbox import (
    PAGE_SIZE,
    FeedLookups,
    Outbox,
    paginate,
    build_signed_events,
)
from haulwire.sources.batch_tables import BatchTable
from haulwire.sources.storage import Folder, materialize
from haulwire.sources.tables import create_literal_df, stream_table
from haulwire.streaming.job import StreamJob


class ExtractBatch(NamedTuple):
    """A materialized feed of extract records, with optional hashes of their file metadata (``stamps``)."""

    feed: DataFrame
    stamps: DataFrame | None = None


class ExtractSource(Protocol):
    """A source of extracts. Each must appear atomically, as with an object store upload or a folder rename."""

    def arrivals(self) -> DataFrame:
        """Return the streaming DataFrame that drives the job."""

    def extracts(
        self, batch_df: DataFrame, ledger: LandingLedger
    ) -> ExtractBatch | None:
        """Return the extracts for a persisted micro-batch of :meth:`arrivals`, or None if nothing has landed."""


@dataclass(frozen=True)
class LandingFolderSource:
    """Reads CSV extracts from a landing folder in which new versions overwrite old ones.

    Spark's file source never reprocesses a path, so a rate stream is used to poll instead. Each trigger compares a
    hash of the file names, sizes and modification times with the ledger's ``stamp``. A version is missed only if it
    is overwritten before any poll has seen it.
    """

    spark: SparkSession
    path: str

    def arrivals(self) -> DataFrame:
        return (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )

    def extracts(
        self, batch_df: DataFrame, ledger: LandingLedger
    ) -> ExtractBatch | None:
        files = (
            self.spark.read.format("binaryFile")
            .load(self.path, recursiveFileLookup=True)
            .select("_metadata.*")
        )
        object_key = object_key_of(Folder(self.spark, self.path), "file_path").alias(
            "object_key"
        )
        metadata_hash = F.bit_xor(
            F.xxhash64("file_name", "file_size", "file_modification_time")
        ).alias("stamp")
        versions = (
            files.where(F.col("file_path").rlike(EXTRACT_FILE_PATTERN))
            .groupBy(object_key)
            .agg(metadata_hash)
        )
        if (known_versions := ledger.latest()) is not None:
            versions = versions.join(
                known_versions, ["object_key", "stamp"], "left_anti"
            )
        # Safe to collect: the driver already holds the full file listing, which is larger.
        new_versions = versions.collect()
        if not new_versions:
            return None
        feed = read_extracts(
            self.spark, self.path, within=[row.object_key for row in new_versions]
        )
        return ExtractBatch(
            materialize(feed),
            create_literal_df(
                self.spark, new_versions, "object_key string, stamp bigint"
            ),
        )


@dataclass(frozen=True)
class FeedTableSource:
    """Reads extracts from the ``diff_feed`` table. Later rows with an existing key count as a new landing.

    Each micro-batch reads exactly the new files, so it never splits a load and its cost depends only on the new data.
    """

    spark: SparkSession
    tables_dir: str

    def arrivals(self) -> DataFrame:
        return stream_table(
            self.spark, self.tables_dir, "diff_feed", bytes_per_batch=None
        )

    def extracts(self, batch_df: DataFrame, ledger: LandingLedger) -> ExtractBatch:
        return ExtractBatch(batch_df)


class ExtractPublisher(StreamJob):
    """Publishes each extract version once and records its landing, its pages and, if ``deliver`` is set, deliveries.

    With ``by_file_name``, extracts that share a file name are versions of the same extract, regardless of folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        source: ExtractSource,
        lookups: Callable[[], FeedLookups],
        page_size: int = PAGE_SIZE,
        *,
        deliver: bool = False,
        by_file_name: bool = False,
    ) -> None:
        super().__init__(spark, path)
        self.source = source
        self.lookups = lookups
        self.page_size = page_size
        self.deliver = deliver
        self.by_file_name = by_file_name
        self.outbox = Outbox(spark, path)
        self.pages = BatchTable(spark, self.folder / "pages")
        self.quarantine = BatchTable(spark, self.folder / "quarantine")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        outbox, lookups = self.outbox, self.lookups()
        if outbox.messages.has_batch(batch_id):
            outbox.ledger.catch_up()
        elif extract_batch := self.source.extracts(batch_df, outbox.ledger):
            self._publish(extract_batch, lookups, batch_id)
        else:
            return
        new_extracts = (
            outbox.ledger.read(batch_id)
            .where("is_new")
            .select("object_key", "event_type")
        )
        self.pages.append(
            _count_messages_per_page(
                outbox.messages.read([batch_id]),
                new_extracts.where(F.isnotnull("event_type")),
            ),
            batch_id,
        )
        if self.deliver:
            outbox.deliver(lookups.subscriptions)
        self.quarantine.append(
            new_extracts.where(F.isnull("event_type")).select("object_key"), batch_id
        )

    def _publish(
        self, extract_batch: ExtractBatch, lookups: FeedLookups, batch_id: int
    ) -> None:
        landings = summarize_landings(*extract_batch)
        if self.by_file_name:
            landings = landings.withColumn(
                "fixed_key", F.substring_index("object_key", "/", -1)
            )
        landings = self.outbox.judge(landings, lookups.topics)
        events = paginate(
            build_signed_events(
                select_new_records(extract_batch.feed, landings), lookups
            ),
            self.page_size,
        )
        self.outbox.publish(landings, events, batch_id)


def _count_messages_per_page(messages: DataFrame, extracts: DataFrame) -> DataFrame:
    """Count full and diff messages per page. Every extract gets a page 0 as a completion marker, even if empty."""
    page_keys = ["object_key", "page_no", "event_type"]
    first_pages = extracts.withColumn("page_no", F.lit(0))
    page_rows = messages.select(*page_keys, "sns_flag").unionByName(
        first_pages, allowMissingColumns=True
    )
    return page_rows.groupBy(*page_keys).agg(
        F.count_if(F.col("sns_flag") == FULL).alias("full_events"),
        F.count_if(F.col("sns_flag") == DIFF).alias("diff_events"),
    )
