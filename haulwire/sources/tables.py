"""Schemas and readers for the input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulwire.sources.storage import Folder

MAX_BYTES_PER_TRIGGER = 32 * 1024**3

SCHEMAS = {
    "diff_feed": """
        input_seq bigint, object_key string, arrived_at timestamp, id string, file_nbr string, bill_to_nbr string,
        source_system string, record_type string, event_date string, order_status string, house_bill_nbr string,
        weight_kg string, total_charges string, remarks string""",
    "warehouse_snapshots": """
        id string, subject string, snapshot_date date, file_nbr string, bill_to_nbr string, source_system string,
        event_date timestamp, order_status string, house_bill_nbr string, weight_kg decimal(10,1),
        total_charges decimal(12,2), remarks string""",
    "milestone_changes": """
        sequence_no bigint, event_name string, created_at timestamp,
        new_image struct<fk_order_no: struct<s: string>, fk_order_status_id: struct<s: string>,
                         event_date_time: struct<s: string>, process_state: struct<s: string>,
                         uuid: struct<s: string>>""",
    "event_status_changes": """
        sequence_no bigint, event_name string, created_at timestamp, id string, fk_order_no string,
        tracking_no string, customer_id string, inserted_time_stamp string, payload string, delivery_status string""",
    "shipment_header": """
        pk_order_no string, housebill string, eta_date_time string, bill_to_nbr string, service_level string,
        origin_station string, dest_station string, ordered_at timestamp, delivered_at timestamp, pieces int,
        weight_kg double, volume_m3 double, charges decimal(12,2), insured boolean, hazardous boolean,
        piece_weights array<double>, accessorials string, ready_text string, delivery_window string,
        extra_refs string, pickup_rule string, rate_html string, instructions string""",
    "shipment_addresses": """
        address_seq bigint, address_type string, fk_order_no string, company_name string, city string,
        state_cd string, zip string, country_cd string""",
    "entitlements": "house_bill_number string, customer_id string",
    "api_token": "token_seq bigint, id string, cust_nbr string, source_system string",
    "subscriptions": """
        customer_id string, event_type string, subscription_preference string, endpoint string,
        shared_secret string, subscription_arn string""",
    "registry_requests": """
        request_seq bigint, received_at timestamp, customer_id string, op string, request_body string""",
    "event_topics": """
        event_type string, event_payload_topic_arn string, event_payload_topic_name string,
        full_payload_topic_arn string, full_payload_topic_name string""",
    "x12_cross_ref": "ref_seq bigint, x12_cd string, x12_event_desc string, status_cd string",
    "sql_scripts": "script_key string, script_text string",
    "ready_notes": "note_seq bigint, fk_order_no string, note_text string",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema from its files if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{tables_dir}/{name}.parquet")


def tables_version(spark: SparkSession, tables_dir: str, *names: str) -> int:
    """Return a fingerprint that changes when a table file is added, removed or rewritten. Reads only file metadata."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([f"{tables_dir}/{name}.parquet" for name in names])
    return files_df.agg(
        F.zeroifnull(F.bit_xor(F.xxhash64("path", "modificationTime", "length")))
    ).first()[0]


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    bytes_per_batch: int | None = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Follow a table as a stream of its files, by default in micro-batches of bounded size."""
    folder = Folder(spark, tables_dir)
    entry = f"{name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # The file stream source requires a folder or a glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(folder / (f"{{{entry}}}" if folder.is_file(entry) else entry))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation in the plan, so Spark knows its size and runs no job for it."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
