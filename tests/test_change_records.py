"""Tests for raw change data capture (CDC) records. All records are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import json

from pyspark.sql.types import StructType

from haulwire.cli import main
from haulwire.milestones.event_status import StatusTable
from haulwire.sources.change_records import as_status_changes, parse_change_records
from haulwire.sources.tables import SCHEMAS, create_literal_df
from haulwire.streaming.change_loader import CHANGE_TABLES, ChangeLoader
from haulwire.streaming.monitors import DeliveryLatency, OrderStatuses
from tests.support import assert_same_rows, parse_utc


def record(sequence_no: object, event_name: str = "INSERT", **sections: dict) -> str:
    typed_sections = {
        section: {name: {"S": value} for name, value in attributes.items()}
        for section, attributes in sections.items()
    }
    change = {
        "SequenceNumber": str(sequence_no),
        "ApproximateCreationDateTime": 1709280000.000001,
        **typed_sections,
    }
    return json.dumps({"eventName": event_name, "dynamodb": change})


def make_milestone_record(sequence_no: int, status: str, day: int) -> str:
    image = {
        "FK_OrderNo": "7",
        "FK_OrderStatusId": status,
        "EventDateTime": f"2024-03-0{day} 08:00:00",
    }
    return record(sequence_no, NewImage=image)


def parsed(spark, *lines: str):
    return parse_change_records(
        create_literal_df(spark, [(line,) for line in lines], "value string")
    )


def test_parsed_records_match_table_schema(spark):
    for table_name, transform in CHANGE_TABLES.items():
        expected = StructType.fromDDL(
            SCHEMAS[table_name].replace("sequence_no bigint", "sequence_no string")
        )
        assert transform(parsed(spark)).schema.simpleString() == expected.simpleString()


def test_sequence_numbers_of_any_length_sort_numerically(spark):
    sequence_numbers = [0, 9, 10, 10**20 + 1, 10**39, 10**40 - 1, 10**40, 10**41]
    changes_df = as_status_changes(
        parsed(
            spark, *(record(n, Keys={"id": str(n)}) for n in reversed(sequence_numbers))
        )
    )
    assert [
        int(row.id) for row in changes_df.orderBy("sequence_no").collect()
    ] == sequence_numbers


def test_jobs_order_and_deduplicate_by_long_sequence_numbers(
    spark, data_root, tmp_path
):
    def make_status_record(sequence_no: int, status: str) -> str:
        return record(
            sequence_no,
            NewImage={
                "id": "a",
                "customerId": "1",
                "payload": "{}",
                "deliveryStatus": status,
            },
        )

    landing_dir, loader_dir, status_dir, monitor_dir = (
        tmp_path / name for name in ("landing", "loader", "keeper", "monitor")
    )
    landing_dir.mkdir()
    (landing_dir / "0.json").write_text(
        "\n".join(
            [
                make_status_record(10**28, "Delivered"),
                *[make_status_record(10**28 - 1, "Pending")] * 2,
            ]
        )
    )
    main(
        f"stream-changes event_status_changes {landing_dir} --state {loader_dir}".split()
    )
    source_args = f"--tables {data_root / 'sf0.001'} --changes {loader_dir}"
    main(f"stream-pending {source_args} --state {status_dir}".split())
    main(f"stream-monitor delivery-latency {source_args} --state {monitor_dir}".split())
    latest_sequence_no = str(10**28).zfill(40)
    assert_same_rows(
        StatusTable(spark, str(status_dir))
        .read()
        .select("sequence_no", "message_count"),
        [(latest_sequence_no, 1)],
    )
    assert_same_rows(
        DeliveryLatency(spark, str(monitor_dir))
        .latencies()
        .select("delivered_sequence_no"),
        [(latest_sequence_no,)],
    )


def test_remove_event_keeps_key_and_unsupported_attribute_types_are_null(spark):
    insert_record = record(
        1, NewImage={"id": "a", "customerId": "1, 2", "trackingNo": "?"}
    )
    insert_record = insert_record.replace('{"S": "?"}', '{"NULL": true}')
    changes_df = as_status_changes(
        parsed(spark, insert_record, record(2, "REMOVE", Keys={"id": "a"}))
    )
    created_at = parse_utc("2024-03-01 08:00:00.000001")
    expected = [
        ("1".zfill(40), created_at, "a", "1, 2", None),
        ("2".zfill(40), created_at, "a", None, None),
    ]
    assert_same_rows(
        changes_df.select(
            "sequence_no", "created_at", "id", "customer_id", "tracking_no"
        ),
        expected,
    )


def test_malformed_lines_are_quarantined_and_monitor_consumes_valid_records(
    spark, tmp_path
):
    malformed_lines = {
        make_milestone_record(3, "CAN", 9)[:-1]: "not_json",
        record("9e30"): "no_sequence_no",
        "[]": "not_json",
    }
    batches = [
        [make_milestone_record(2, "DEL", 5), "", *malformed_lines],
        [make_milestone_record(4, "PUP", 1)],
    ]
    landing_dir, loader_dir, monitor_dir = (
        tmp_path / name for name in ("landing", "loader", "monitor")
    )
    landing_dir.mkdir()
    for batch_id, lines in enumerate(batches):
        (landing_dir / f"{batch_id}.json").write_text("\n".join(lines))
        main(
            f"stream-changes milestone_changes {landing_dir} --state {loader_dir}".split()
        )
        main(
            f"stream-monitor order-statuses --tables {tmp_path} --changes {loader_dir} --state {monitor_dir}".split()
        )

    quarantined_df = ChangeLoader(
        spark, str(loader_dir), "milestone_changes"
    ).quarantine.read()
    assert_same_rows(quarantined_df.select("line", "defect"), malformed_lines.items())
    statuses_df = OrderStatuses(spark, str(monitor_dir)).statuses()
    assert_same_rows(
        statuses_df, [("7", "DEL", parse_utc("2024-03-05 08:00"), "2".zfill(40))]
    )
