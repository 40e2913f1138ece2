"""Parquet output tables written incrementally in numbered batches.

Each batch is written to a hidden staging directory and then renamed, so commits are atomic and retrying a committed
batch is a no-op. Like Spark's streaming checkpoints, this requires a file system with atomic renames and a single
writer per table. Appends avoid directory listings, so their cost does not grow with the number of batches.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulwire.operators.lookups import join_lookup
from haulwire.sources.storage import SCHEMA_FILE, Folder
from haulwire.sources.tables import MAX_BYTES_PER_TRIGGER

_log = logging.getLogger(__name__)

_BATCH_PREFIX = "batch="
_COMPACTION_MARKER_PREFIX = "_compacted-through-"


class SchemaMismatch(ValueError):
    """Raised when a DataFrame's columns or types do not match the table schema."""


class BatchTable:
    """An append-only table, laid out as ``<path>/batch=<n>/<partition folders>``."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partition_by = list(partition_by)

    @cached_property
    def schema(self) -> StructType:
        """The table schema, set by the first batch."""
        if not self.folder.exists(SCHEMA_FILE):
            raise FileNotFoundError(
                f"{self.folder.path} holds no table yet; run the job that writes it first"
            )
        return self.folder.read_schema()

    def last_batch_id(self) -> int:
        """Return the highest committed batch ID, or -1 if there is none."""
        return self._last(_BATCH_PREFIX)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self.folder.exists(f"{_BATCH_PREFIX}{batch_id}")

    def batch_ids_after(self, batch_id: int) -> list[int]:
        """Return the committed batch IDs greater than ``batch_id``, in ascending order."""
        return list(
            filter(self.has_batch, range(batch_id + 1, self.last_batch_id() + 1))
        )

    def exists(self) -> bool:
        """Return whether any batch has been committed, even an empty one."""
        return self.last_batch_id() >= 0

    def check_schema(self, df: DataFrame) -> None:
        """Raise ``SchemaMismatch`` unless ``df`` matches the table's column names, types and order."""
        if df.schema.simpleString() != self.schema.simpleString():
            raise SchemaMismatch(
                f"{self.folder.path} holds {self.schema.simpleString()}, got {df.schema.simpleString()}"
            )

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        *,
        notes: Mapping[str, DataFrame] | None = None,
    ) -> DataFrame:
        """Write ``df`` as batch ``batch_id`` (default: the next ID) unless it exists, and return the stored batch.

        ``notes`` are sidecar tables that are committed with the batch but hidden from regular reads.
        """
        last_id = self.last_batch_id()
        if last_id >= 0:
            self.check_schema(df)
        else:
            self.schema = df.schema
            self.folder.write_schema(df.schema)
        if batch_id is None:
            batch_id = last_id + 1
        if self.has_batch(batch_id):
            _log.info("%s already holds batch %d", self.folder.path, batch_id)
        else:
            self._publish(df, _BATCH_PREFIX, batch_id, notes=notes)
        self._appended(batch_id)
        return self.read([batch_id])

    def append_missing(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Append only the rows whose ``key_cols`` values are not already in the table."""
        return self.append(self.without_stored(df, key_cols))

    def without_stored(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` that are not in the table, using a null-safe anti join on ``key_cols``."""
        if not self.exists():
            return df
        return join_lookup(
            df,
            self.read().select(*key_cols).distinct(),
            key_cols,
            "left_anti",
            match_nulls=True,
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        if batch_ids is None:
            batch_ids = ["*"] if self.exists() else []
        paths = [self.folder / f"{_BATCH_PREFIX}{batch_id}" for batch_id in batch_ids]
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).select(*self.schema.names)

    def read_note(self, batch_id: int, name: str) -> DataFrame:
        """Read the named sidecar table of a batch."""
        return self.spark.read.parquet(
            self.folder / f"{_BATCH_PREFIX}{batch_id}/_notes/{name}"
        )

    def stream(self) -> DataFrame:
        """Read committed batches as a streaming DataFrame."""
        reader = self.spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER
        )
        return reader.parquet(self.folder / f"{_BATCH_PREFIX}*").select(
            *self.schema.names
        )

    def _appended(self, batch_id: int) -> None:
        """Hook for subclasses to run maintenance after each append."""

    def _last(self, prefix: str) -> int:
        """Return the highest committed ID for ``prefix``, or -1 if there is none.

        A marker file written before the rename records the last and pending IDs. If there is no valid marker, fall
        back to listing the directory.
        """
        marker_name = _get_marker_name(prefix)
        if match := re.fullmatch(
            r"(-?\d+) (\d+)\n", self.folder.read_hint(marker_name)
        ):
            last_id, pending_id = map(int, match.groups())
            return (
                pending_id if self.folder.exists(f"{prefix}{pending_id}") else last_id
            )
        return max(
            (
                int(name[len(prefix) :])
                for name in self.folder.names()
                if name.startswith(prefix)
            ),
            default=-1,
        )

    def _publish(
        self,
        df: DataFrame,
        prefix: str,
        batch_id: int,
        inside: str = "",
        notes: Mapping[str, DataFrame] | None = None,
    ) -> None:
        staging_dir = f"_staged-{uuid.uuid4().hex}"
        df.write.parquet(
            self.folder / f"{staging_dir}/{inside}",
            partitionBy=self.partition_by or None,
        )
        for name, sidecar_df in (notes or {}).items():
            sidecar_df.write.parquet(self.folder / f"{staging_dir}/_notes/{name}")
        if batch_id > (last_id := self._last(prefix)):
            self.folder.write_text(_get_marker_name(prefix), f"{last_id} {batch_id}\n")
        self.folder.publish(staging_dir, f"{prefix}{batch_id}")
        _log.info("stored %s", self.folder / f"{prefix}{batch_id}")


class KeyedTable(BatchTable):
    """A merge-on-read table whose upsert and delete cost scales with the size of the change, not of the table.

    Changes are appended, and ``fold`` reduces them to the current rows at read time. ``fold`` must preserve the schema
    and give the same result when part of its input is already folded, so deletes are retained as tombstones. The table
    is compacted into a snapshot every ``compact_after`` batches, so reads never replay a long history.

    Each batch is folded before it is written, unless ``log_every_change`` retains all changes for streaming readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fold: Callable[[DataFrame], DataFrame],
        compact_after: int = 64,
        *,
        log_every_change: bool = False,
    ) -> None:
        super().__init__(spark, path)
        self.fold = fold
        self.compact_after = compact_after
        self.log_every_change = log_every_change

    def merge(self, changes_df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Apply ``changes_df`` atomically, once per ``batch_id``, and return the stored batch."""
        return self.append(
            changes_df if self.log_every_change else self.fold(changes_df), batch_id
        )

    def current(self) -> DataFrame:
        """Return the current table state by merging the latest snapshot, if any, with subsequent batches."""
        snapshot_id = self._last(_COMPACTION_MARKER_PREFIX)
        uncompacted_ids = self.batch_ids_after(snapshot_id)
        dfs = [self.read(uncompacted_ids)] if uncompacted_ids or snapshot_id < 0 else []
        if snapshot_id >= 0:
            dfs.append(
                self.spark.read.schema(self.schema).parquet(
                    self.folder / f"{_COMPACTION_MARKER_PREFIX}{snapshot_id}/rows"
                )
            )
        combined_df = reduce(DataFrame.unionByName, dfs)
        is_single_folded_batch = (
            snapshot_id < 0 and len(uncompacted_ids) == 1 and not self.log_every_change
        )
        return (
            combined_df
            if is_single_folded_batch or not uncompacted_ids
            else self.fold(combined_df)
        )

    def compact(self) -> None:
        """Write a snapshot of the current state. Older files are retained for readers that are still using them."""
        if (last_id := self.last_batch_id()) > self._last(_COMPACTION_MARKER_PREFIX):
            self._publish(
                self.current().select(*self.schema.names),
                _COMPACTION_MARKER_PREFIX,
                last_id,
                inside="rows",
            )

    def _appended(self, batch_id: int) -> None:
        if (
            batch_id + 1 >= self.compact_after
            and batch_id - self._last(_COMPACTION_MARKER_PREFIX) >= self.compact_after
        ):
            self.compact()


def _get_marker_name(prefix: str) -> str:
    return f"_last-{prefix.strip('_=-')}"
