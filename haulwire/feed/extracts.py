"""Read, ingest and write CSV diff extracts in a landing directory.

An extract is either a file whose name ends in ``.csv000`` or a directory with that suffix containing part files
written in parallel. Its object key is its path relative to the landing directory.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from datetime import date
from functools import partial
from urllib.parse import quote, unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwire.feed.ledger import LandingLedger, summarize_landings, select_new_records
from haulwire.feed.model import EXTRACT_SUFFIX, FEED_FIELDS, parse_event_type
from haulwire.functions.clock import format_timestamp_compact
from haulwire.functions.columns import ColumnOrName, recode
from haulwire.sources.batch_tables import BatchTable
from haulwire.sources.csv_records import WRITE_OPTIONS, parse_numbered_records
from haulwire.sources.storage import Folder, materialize

EXTRACT_FILE_PATTERN = rf"{re.escape(EXTRACT_SUFFIX)}(/part-[^/]*\.csv)?\z"
ACCEPTED, QUARANTINED = "accepted", "quarantined"


def read_extracts(
    spark: SparkSession,
    landing: str,
    *,
    within: Sequence[str] = ("",),
    fields: Sequence[str] = FEED_FIELDS,
) -> DataFrame:
    """Read the extracts at or under the keys in ``within`` as a feed. ``input_seq`` starts at 1 in each extract.

    All fields are read as strings and matched by header name. Missing values are null; quoted empty values stay empty.
    """
    landing_dir = Folder(spark, landing)
    paths = [landing_dir / re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", key) for key in within]
    all_lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    extract_lines = all_lines.where(
        F.col("_metadata.file_path").rlike(EXTRACT_FILE_PATTERN)
    )
    records = parse_numbered_records(
        extract_lines, fields, partial(object_key_of, landing_dir), _parse_part_number
    )
    return records.withColumnsRenamed({"unit": "object_key", "record_no": "input_seq"})


def _parse_part_number(address: Column) -> Column:
    return F.regexp_extract(address, r"/part-([0-9]+)[^/]*\.csv\z", 1).try_cast(
        "bigint"
    )


def object_key_of(landing: Folder, address: ColumnOrName) -> Column:
    """Derive an extract's object key from the percent-encoded URI of one of its files."""
    encoded_path = F.regexp_replace(
        address, r"\A[^:/]+:(//[^/]*)?|/part-[^/]*\.csv\z", ""
    )
    decoded_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    landing_path = unquote(urlsplit(landing.uri()).path).rstrip("/")
    return F.substr(decoded_path, F.lit(len(landing_path) + 2))


def ingest_extracts(
    spark: SparkSession, landing: str, path: str, fields: Sequence[str] = FEED_FIELDS
) -> DataFrame:
    """Append new or changed extracts to the table at ``path`` and return the full table.

    Earlier versions are retained and identified by ``landing_no``. The table is partitioned by disposition and event
    type; records with no event type go to ``disposition=quarantined``. Missing fields are stored as empty strings.
    """
    table = BatchTable(spark, path, partition_by=["disposition", "event_type"])
    ledger = LandingLedger(table, f"{path}/_ledger")
    event_type = parse_event_type("object_key")
    records = materialize(
        read_extracts(spark, landing, fields=fields).fillna("", list(fields))
    )
    landings = ledger.judge(summarize_landings(records))
    new_records = select_new_records(records, landings).select(
        "object_key",
        "landing_no",
        F.col("input_seq").alias("record_no"),
        event_type.alias("event_type"),
        *fields,
        F.when(event_type.isNull(), QUARANTINED)
        .otherwise(ACCEPTED)
        .alias("disposition"),
    )
    ledger.commit(landings, new_records)
    return table.read()


def build_extract_name(subject: str) -> str:
    """Build a subject's extract name from characters that need no escaping in file system or partition paths."""
    return f"{quote(subject, safe='').replace('%', '~')}-diff{EXTRACT_SUFFIX}"


def build_extract_key(subject: str, snapshot_date: date) -> str:
    """Build the extract path for a subject and snapshot date, relative to the landing directory."""
    return f"snapshot_date={snapshot_date.isoformat()}/extract={build_extract_name(subject)}"


def unload_extracts(
    diff: DataFrame, landing: str, extracts: Collection[tuple[str, date]]
) -> None:
    """Write the typed ``diff`` rows as CSV for each (subject, date) in ``extracts``, overwriting only those partitions.

    Rows are sorted ascending by the record columns across part files. A day with no changes gets a header-only extract.
    """
    if not extracts:
        return
    sort_columns = [name for name in FEED_FIELDS if name != "record_type"]
    extract_names = {subject: build_extract_name(subject) for subject, _ in extracts}
    sorted_rows = (
        diff.select(
            "snapshot_date",
            recode("subject", extract_names).alias("extract"),
            *FEED_FIELDS,
        )
        .orderBy("snapshot_date", "extract", *sort_columns)
        .withColumn("event_date", format_timestamp_compact("event_date"))
    )
    writer = sorted_rows.write.partitionBy("snapshot_date", "extract").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.options(**WRITE_OPTIONS).csv(landing, mode="overwrite")

    written_extracts = {
        tuple(row)
        for row in diff.select("subject", "snapshot_date").distinct().collect()
    }
    for subject, snapshot_date in set(extracts) - written_extracts:
        header_writer = (
            sorted_rows.select(*FEED_FIELDS).limit(0).write.options(**WRITE_OPTIONS)
        )
        header_writer.csv(
            f"{landing}/{build_extract_key(subject, snapshot_date)}", mode="overwrite"
        )
