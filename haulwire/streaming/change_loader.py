"""Ingest raw change records into the tables consumed by downstream streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulwire.sources.batch_tables import BatchTable
from haulwire.sources.change_records import (
    as_milestone_changes,
    as_status_changes,
    get_malformed_lines,
    parse_change_records,
)
from haulwire.sources.tables import MAX_BYTES_PER_TRIGGER
from haulwire.streaming.job import StreamJob

# Maps each change table to the function that converts parsed records into its rows.
CHANGE_TABLES = {
    "milestone_changes": as_milestone_changes,
    "event_status_changes": as_status_changes,
}


def stream_landing_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream raw lines from a folder of JSON Lines files."""
    return spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER).text(
        landing_dir, recursiveFileLookup=True
    )


def open_loaded_changes(spark: SparkSession, path: str) -> BatchTable:
    """Return the output table of the change loader at ``path``."""
    return BatchTable(spark, f"{path}/changes")


class ChangeLoader(StreamJob):
    """Loads JSON change records into one of the ``CHANGE_TABLES``, quarantining malformed lines instead of failing."""

    def __init__(self, spark: SparkSession, path: str, table: str) -> None:
        super().__init__(spark, path)
        self.as_rows = CHANGE_TABLES[table]
        self.changes = open_loaded_changes(spark, path)
        self.quarantine = BatchTable(spark, self.folder / "quarantine")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parse_change_records(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.changes.append(self.as_rows(batch_df), batch_id)
        self.quarantine.append(get_malformed_lines(batch_df), batch_id)
