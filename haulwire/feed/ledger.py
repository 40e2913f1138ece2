"""Track extract versions and detect duplicate arrivals.

The warehouse repeatedly unloads to the same keys, so a key alone does not identify the content. Each arrival of an
extract is a *landing*. A landing is new unless it has the same records, in the same order, as the key's previous one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.feed.model import parse_event_type, get_record_fields
from haulwire.operators.hot_keys import find_hot_keys
from haulwire.operators.lookups import join_lookup, last_per_key
from haulwire.operators.measures import count_rows, shifted
from haulwire.operators.series import Series
from haulwire.operators.sizing import broadcast_if_tiny
from haulwire.sources.batch_tables import BatchTable, KeyedTable
from haulwire.sources.storage import materialize

_LANDINGS_NAME = "landings"


def summarize_landings(
    feed: DataFrame, file_stamps: DataFrame | None = None
) -> DataFrame:
    """Return one row per ``object_key`` with its ``event_type``, ``record_count`` and content ``digest``.

    The digest hashes each record with its position, so it depends on record order but not on the ``input_seq`` values.
    ``file_stamps`` optionally supplies a ``stamp`` for each extract's files, and may include extracts with no records.
    Versions are compared by ``fixed_key``, which defaults to ``object_key``; override it if each version lands in a
    separate directory.
    """
    fields = [F.col(f"`{name}`") for name in get_record_fields(feed)]
    record_hashes = feed.select(
        "object_key",
        "input_seq",
        F.xxhash64(*fields, *map(F.isnull, fields)).alias("content"),
    )
    numbered_hashes = Series(record_hashes, ["object_key"], ["input_seq"]).with_columns(
        position=count_rows()
    )
    landings = numbered_hashes.groupBy("object_key").agg(
        F.min("input_seq").alias("first_seq"),
        F.count("*").alias("record_count"),
        F.bit_xor(F.xxhash64("position", "content")).alias("digest"),
    )
    if file_stamps is None:
        landings = landings.withColumn("stamp", F.lit(None).cast("bigint"))
    else:
        landings = landings.join(file_stamps, "object_key", "right").fillna(
            0, ["record_count", "digest"]
        )
    return landings.withColumns(
        {"fixed_key": F.col("object_key"), "event_type": parse_event_type("object_key")}
    )


def select_new_records(feed: DataFrame, landings: DataFrame) -> DataFrame:
    """Return the records of the ``landings`` flagged ``is_new``, each with its ``landing_no``."""
    new_landings = broadcast_if_tiny(
        landings.where("is_new").select("object_key", "landing_no")
    )
    return join_lookup(
        feed,
        new_landings,
        ["object_key"],
        "inner",
        hot=find_hot_keys(feed, ["object_key"], spread_by="input_seq"),
    )


class LandingLedger:
    """A log of every landing processed for ``table``, with ``counts`` of the rows written for each.

    Landings are committed atomically with the table's batch and then merged into the ledger. If the job stops between
    the two writes, the ledger recovers the missing entries on next use, so it stays consistent with the table.
    """

    def __init__(
        self, table: BatchTable, path: str, counts: Mapping[str, Column] | None = None
    ) -> None:
        self.table = table
        self.counts = dict(counts or {})
        self.entries = KeyedTable(
            table.spark, path, _get_latest_entries, log_every_change=True
        )

    def judge(self, landings: DataFrame) -> DataFrame:
        """Add ``landing_no``, starting at 1 for each ``fixed_key``, and the ``is_new`` flag.

        An unchanged landing still counts as new if it is ``routable`` and the previous one was not.
        """
        if "routable" not in landings.columns:
            landings = landings.withColumn("routable", F.lit(True))
        state = F.struct("digest", "record_count", "routable")
        series = Series(landings, ["fixed_key"], ["first_seq", "object_key"])
        numbered_landings = series.with_columns(
            landing_no=count_rows(), previous=shifted(state, 1)
        )
        if (latest := self.latest()) is not None:
            stored_state = latest.select(
                "fixed_key", F.col("landing_no").alias("earlier"), state.alias("stored")
            )
            column_updates = {
                "landing_no": F.col("landing_no") + F.zeroifnull("earlier"),
                "previous": F.coalesce("previous", "stored"),
            }
            numbered_landings = join_lookup(
                numbered_landings, stored_state, ["fixed_key"]
            ).withColumns(column_updates)
        is_unchanged = F.expr(
            "previous.digest <=> digest AND previous.record_count <=> record_count"
        )
        is_new = ~is_unchanged | (F.col("routable") & ~F.col("previous.routable"))
        return materialize(
            numbered_landings.select(
                *landings.columns, "landing_no", is_new.alias("is_new")
            )
        )

    def commit(
        self, landings: DataFrame, rows: DataFrame, batch_id: int | None = None
    ) -> DataFrame:
        """Append ``rows`` to the table with their source ``landings`` from :meth:`judge`, and return the batch."""
        committed_batch = self.table.append(
            rows, batch_id, notes={_LANDINGS_NAME: landings}
        )
        self.catch_up()
        return committed_batch

    def latest(self) -> DataFrame | None:
        """Return the latest landing for each key, or None if no batch has been committed."""
        self.catch_up()
        return self.entries.current() if self.entries.exists() else None

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Return the landings of one batch, or all batches by default. Unlike the other methods, this is read-only."""
        return self.entries.read(None if batch_id is None else [batch_id])

    def catch_up(self) -> None:
        """Backfill the landings of batches that are committed to the table but missing from the ledger."""
        for batch_id in self.table.batch_ids_after(self.entries.last_batch_id()):
            landings = self.table.read_note(batch_id, _LANDINGS_NAME).withColumn(
                "batch_id", F.lit(batch_id).cast("bigint")
            )
            if self.counts:
                count_exprs = (expr.alias(name) for name, expr in self.counts.items())
                row_counts = (
                    self.table.read([batch_id]).groupBy("object_key").agg(*count_exprs)
                )
                landings = landings.join(row_counts, "object_key", "left").fillna(
                    0, list(self.counts)
                )
            self.entries.merge(landings, batch_id)


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    return last_per_key(entries, ["fixed_key"], "landing_no")
