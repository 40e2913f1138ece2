"""Generate dirty copies of the sample tables with nulls in nullable columns, duplicate rows, ties and skewed keys."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from haulwire.sources.tables import SCHEMAS

NON_NULLABLE_COLUMNS = {
    "diff_feed": {"input_seq", "object_key", "arrived_at"},
    "warehouse_snapshots": {"subject", "snapshot_date"},
    "milestone_changes": {"sequence_no", "event_name", "created_at"},
    "event_status_changes": {"sequence_no", "event_name", "created_at", "id"},
    "shipment_header": {"pk_order_no"},
    "shipment_addresses": {"address_seq", "address_type", "fk_order_no"},
    "entitlements": {"house_bill_number"},
    "api_token": {"token_seq"},
    "subscriptions": {"customer_id", "event_type"},
    "registry_requests": {"request_seq", "received_at", "customer_id", "op"},
    "x12_cross_ref": {"ref_seq"},
    "ready_notes": {"note_seq"},
    "lineitem": {"l_orderkey"},
    "orders": {"o_orderkey"},
    "embeddings": {"vec_id"},
}
TABLES_ALLOWING_DUPLICATES = {
    "warehouse_snapshots",
    "milestone_changes",
    "event_status_changes",
    "entitlements",
    "lineitem",
}

# Columns skewed by assigning their most common value to a third of all rows.
SKEWED_COLUMNS = {
    "diff_feed": ["file_nbr", "bill_to_nbr"],
    "event_status_changes": ["id"],
    "shipment_header": ["bill_to_nbr", "ordered_at", "charges", "origin_station"],
    "registry_requests": ["customer_id"],
}

# Synthetic edge cases that replace a small fraction of the original values.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "NA",
    'a,"b"\r\n\\c',
    "\x0b\x1f\\u001F",
    "Ünï 😀 ß",
    "x:null",
    "\tpad ",
]
EDGE_CASE_VALUES = {
    "remarks": EDGE_CASE_TEXTS,
    "house_bill_nbr": EDGE_CASE_TEXTS,
    "instructions": [
        *EDGE_CASE_TEXTS,
        "😀 dock PO-007/A\tdock 12 34 56",
        "call " + "w" * 50,
    ],
    "pieces": [-3, 0, 20, 21, 45],
    "volume_m3": [float("nan"), float("inf"), 0.0, -8.0],
}


def write_dirty_tables(source: Path, target: Path) -> None:
    rng = random.Random(7)
    for table_name in sorted({*SCHEMAS, *NON_NULLABLE_COLUMNS}):
        table = pq.read_table(source / f"{table_name}.parquet")
        rows = table.to_pylist()
        if "sequence_no" in table.column_names:
            rows = list({row["sequence_no"]: row for row in rows}.values())
        if table_name in NON_NULLABLE_COLUMNS:
            _inject_dirty_data(table_name, rows, rng)
        if table_name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{table_name}.parquet"
        )


def write_null_filled_tables(source: Path, target: Path, num_rows: int) -> None:
    """Copy the first ``num_rows`` rows of each table, setting every nullable column to null."""
    for table_name in {*SCHEMAS, *NON_NULLABLE_COLUMNS}:
        table = pq.read_table(source / f"{table_name}.parquet")[:num_rows]
        non_nullable = table.select(
            sorted(NON_NULLABLE_COLUMNS.get(table_name, table.column_names))
        )
        pq.write_table(
            pa.Table.from_pylist(non_nullable.to_pylist(), table.schema),
            target / f"{table_name}.parquet",
        )


def _inject_dirty_data(table_name: str, rows: list[dict], rng: random.Random) -> None:
    hot_values = {
        column: Counter(
            row[column] for row in rows if row[column] is not None
        ).most_common(1)[0][0]
        for column in SKEWED_COLUMNS.get(table_name, [])
    }
    for row in rows:
        for column in row:
            if column in hot_values and rng.random() < 1 / 3:
                row[column] = hot_values[column]
            elif column in EDGE_CASE_VALUES and rng.random() < 0.1:
                row[column] = rng.choice(EDGE_CASE_VALUES[column])
            elif column not in NON_NULLABLE_COLUMNS[table_name] and rng.random() < 0.03:
                row[column] = None
