"""Tests for the batch feed pipeline. All secrets and endpoints are dummy test values."""

from __future__ import annotations

import hashlib
import hmac
import json
from collections import defaultdict
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from haulwire.feed import events, snapshots
from haulwire.feed.current_state import CurrentStateTable
from haulwire.feed.extracts import build_extract_key, ingest_extracts, read_extracts
from haulwire.feed.model import FEED_FIELDS, X12_FIELDS
from haulwire.feed.outbox import (
    FeedLookups,
    Outbox,
    publish_extracts,
    build_signed_events,
)
from haulwire.plans.equivalent_sql import load_equivalent_sql
from haulwire.plans.feed import feed_event_signatures
from haulwire.sources.tables import read_table
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_same_rows,
    records,
    run_sql,
    settings,
    make_table,
    collect_tuples,
    parse_utc,
)

SHIPMENTS = "a/shipment-info-diff.csv000"
MILESTONES = "a/shipment-milestone-diff.csv000"
SECRET = "made-up-secret"


def signature(secret: str, body: str) -> str:
    return hmac.new(secret.encode(), body.encode(), hashlib.sha256).hexdigest()


def make_feed(spark, *rows: dict):
    defaults = {
        "object_key": SHIPMENTS,
        "file_nbr": "F",
        "bill_to_nbr": "1",
        "source_system": "TA",
        "record_type": "NEW",
    }
    return make_table(
        spark,
        "diff_feed",
        *(
            {"input_seq": n, "id": f"r{n}", **defaults, **row}
            for n, row in enumerate(rows)
        ),
    )


@pytest.fixture
def lookups(spark) -> FeedLookups:
    event_types = ("ShipmentUpdates", "Milestone")
    subscription = {
        "customer_id": "C",
        "shared_secret": SECRET,
        "subscription_preference": "Change",
    }
    topics = [
        {
            "event_type": event_type,
            "full_payload_topic_arn": f"{event_type}:full",
            "event_payload_topic_arn": f"{event_type}:change",
        }
        for event_type in event_types
    ]
    return FeedLookups(
        make_table(
            spark,
            "api_token",
            {"token_seq": 1, "id": "C", "cust_nbr": "1", "source_system": "TA"},
        ),
        make_table(
            spark, "x12_cross_ref", {"ref_seq": 1, "x12_cd": "D1", "status_cd": "DEL"}
        ),
        make_table(
            spark,
            "subscriptions",
            *({**subscription, "event_type": event_type} for event_type in event_types),
        ),
        make_table(spark, "event_topics", *topics),
    )


def build_expected_bodies(tables_dir):
    """Yield each expected event's source row, flag and payload, computed row by row from the prepared records."""
    sorted_feed = run_sql(
        "FROM {{prepared_feed}} ORDER BY {{time event_date}} NULLS LAST, input_seq",
        tables_dir,
    )
    records_by_file = defaultdict(lambda: {"OLD": [], "NEW": []})
    for row in records(sorted_feed):
        payload = {
            name: row[name]
            for name in (
                *FEED_FIELDS,
                *(X12_FIELDS if row["has_x12"] else ()),
                "customer_id",
            )
        }
        records_by_file[row["object_key"], row["file_nbr"]][row["record_type"]].append(
            (row, payload)
        )
        if row["record_type"] == "NEW":
            yield row, "FULL", payload
    for records_by_type in records_by_file.values():
        if records_by_type["OLD"] and records_by_type["NEW"]:
            states = [
                payload
                for _, payload in records_by_type["OLD"][-1:] + records_by_type["NEW"]
            ]
            change_sets = [
                {
                    name: (
                        {"old": old[name], "new": value}
                        if name in old
                        else {"new": value}
                    )
                    for name, value in new.items()
                    if name not in old or old[name] != value
                }
                for old, new in zip(states, states[1:])
            ]
            row = records_by_type["NEW"][-1][0]
            changes = (
                change_sets if row["event_type"] == "Milestone" else change_sets[-1]
            )
            yield row, "DIFF", {
                **{name: row[name] for name in ("id", "file_nbr", "customer_id")},
                "changes": changes,
            }


def test_bodies_and_signatures_match_standard_library(spark, rough_tables, either_size):
    subscriptions = records(
        run_sql("FROM subscriptions WHERE shared_secret IS NOT NULL", rough_tables)
    )
    secrets = {
        (row["customer_id"], row["event_type"]): row["shared_secret"]
        for row in subscriptions
    }
    expected = []
    for row, flag, payload in build_expected_bodies(rough_tables):
        secret = secrets.get((row["customer_id"], row["event_type"]))
        if secret is not None:
            body = json.dumps(
                {**payload, "SNS_FLAG": flag, "published": False},
                ensure_ascii=False,
                separators=",:",
            )
            expected.append(
                (
                    row["input_seq"],
                    flag,
                    row["event_type"],
                    row["customer_id"],
                    body,
                    signature(secret, body),
                )
            )
    assert any("\\u001f" in event[4] for event in expected)
    assert_same_rows(feed_event_signatures(spark, str(rough_tables)), expected)


def test_milestone_message_has_change_set_per_step_and_trailing_signature(
    spark, lookups
):
    steps = [
        {"record_type": "OLD", "order_status": "PUP"},
        {"order_status": "DEL"},
        {"order_status": "DEL"},
    ]
    feed_df = make_feed(
        spark, *({"object_key": MILESTONES, "id": "m", **step} for step in steps)
    )
    event = build_signed_events(feed_df, lookups).where("sns_flag = 'DIFF'").first()
    assert event.body == (
        '{"id":"m","file_nbr":"F","customer_id":"C","changes":[{"record_type":{"old":"OLD","new":"NEW"},'
        '"order_status":{"old":"PUP","new":"DEL"},"x12_cd":{"new":"D1"},"x12_event_desc":{"new":null}},{}],'
        '"SNS_FLAG":"DIFF","published":false}'
    )
    assert (
        event.message
        == f'{event.body[:-1]},"Signature":"{signature(SECRET, event.body)}"}}'
    )
    assert (event.status_path, event.topic_arn) == (
        ["PUP", "DEL", "DEL"],
        "Milestone:change",
    )


def test_diff_includes_extra_extract_columns(spark, lookups):
    feed_df = make_feed(spark, {"record_type": "OLD"}, {}).withColumn(
        "dock door", F.col("input_seq").cast("string")
    )
    body = json.loads(
        build_signed_events(feed_df, lookups).where("sns_flag = 'DIFF'").first().body
    )
    assert body["changes"]["dock door"] == {"old": "0", "new": "1"}


def test_signature_verification_rejects_tampered_message_and_unknown_customer(
    spark, lookups
):
    valid_df = build_signed_events(make_feed(spark, {}), lookups).select(
        "customer_id", "event_type", "message"
    )
    tampered_df = valid_df.withColumn(
        "message", F.replace("message", F.lit("r0"), F.lit("r1"))
    )
    unknown_customer_df = valid_df.withColumn("customer_id", F.lit("other"))
    results = [
        events.verify_signatures(df, lookups.subscriptions).first().authentic
        for df in (valid_df, tampered_df, unknown_customer_df)
    ]
    assert results == [True, False, False]


def test_publish_and_deliver_are_idempotent_and_do_not_store_secrets(
    spark, lookups, tmp_path
):
    feed_df = make_feed(spark, {"record_type": "OLD"}, {}, {"object_key": MILESTONES})
    outbox = Outbox(spark, str(tmp_path))
    for keys, expected_count in (([SHIPMENTS], 2), (None, 3), (None, 3)):
        publish_extracts(feed_df, lookups, outbox, object_keys=keys)
        outbox.deliver(lookups.subscriptions)
        assert outbox.published().count() == expected_count
    assert collect_tuples(outbox.deliveries.read().select("input_seq", "sns_flag")) == [
        (1, "DIFF")
    ]
    assert SECRET not in str(
        collect_tuples(outbox.messages.read())
        + collect_tuples(outbox.deliveries.read())
    )


def test_new_subscription_does_not_receive_earlier_messages(spark, lookups, tmp_path):
    outbox = Outbox(spark, str(tmp_path))
    publish_extracts(make_feed(spark, {}), lookups, outbox)
    outbox.deliver(lookups.subscriptions)
    outbox.deliver(
        lookups.subscriptions.withColumn(
            "subscription_preference", F.lit("fullPayload")
        )
    )
    assert outbox.deliveries.read().count() == 0


def test_quarantines_events_until_topic_exists(spark, lookups, tmp_path):
    feed_df = make_feed(spark, {})
    outbox = Outbox(spark, str(tmp_path))
    publish_extracts(feed_df, replace(lookups, topics=lookups.topics.limit(0)), outbox)
    assert (outbox.quarantined().count(), outbox.published().count()) == (1, 0)
    publish_extracts(feed_df, lookups, outbox)
    assert outbox.published().count() == 1


def test_publish_succeeds_for_extract_without_events(spark, lookups, tmp_path):
    outbox = Outbox(spark, str(tmp_path))
    publish_extracts(make_feed(spark, {"bill_to_nbr": ""}), lookups, outbox)
    assert outbox.messages.read().count() == 0


def test_current_state_merge_handles_out_of_order_and_replayed_batches(
    spark, rough_tables, tmp_path
):
    feed_df = read_table(spark, str(rough_tables), "diff_feed")
    state = CurrentStateTable(spark, str(tmp_path))
    for bucket in (2, 0, 1, 0):
        state.apply(feed_df.where(F.pmod(F.hash("object_key"), F.lit(3)) == bucket))
        state.table.compact()
    expected = run_sql(load_equivalent_sql()["feed_current_state_merge"], rough_tables)
    assert_same_rows(state.read().select(*expected.column_names), expected)


@pytest.mark.parametrize("split", [False, True])
def test_read_extracts_preserves_text_and_record_order(spark, tmp_path, split):
    remarks = {
        '"a,""b"""': 'a,"b"',
        '"1\n\n""2\r\n3"': '1\n\n"2\r\n3',
        '""': "",
        "": None,
        " NA\\ ": " NA\\ ",
    }
    lines = [
        ",".join(FEED_FIELDS),
        *(f"#{n}{',' * 10}{text}" for n in range(40) for text in remarks),
    ]
    extract_dir = tmp_path / "odd [name] 100%+"
    extract_dir.mkdir()
    (extract_dir / "shipment-info.csv000").write_bytes("\r\n".join(lines).encode())
    (extract_dir / "shipment-info.csv000.tmp").write_bytes("\n".join(lines).encode())

    small_split_settings = {
        **LARGE_INPUT_SETTINGS,
        "spark.sql.files.maxPartitionBytes": "301",
    }
    with settings(spark, small_split_settings if split else {}):
        actual_df = read_extracts(spark, str(tmp_path)).select(
            "object_key", "input_seq", "id", "remarks"
        )
        expected_values = [
            (f"#{n}", text) for n in range(40) for text in remarks.values()
        ]
        assert_same_rows(
            actual_df,
            [
                (f"{extract_dir.name}/shipment-info.csv000", n, *row)
                for n, row in enumerate(expected_values, 1)
            ],
        )


def test_read_extracts_resolves_fields_from_each_file_header(spark, tmp_path):
    (tmp_path / "a.csv000").write_text("\ufeffid,remarks\n1,dry\n\n2,wet\n")
    (tmp_path / "b.csv000").write_text('\n"door, side",,"remarks",id\n7,,cold,3\n')
    (tmp_path / "c.csv000").write_text("id\n4\n")
    (tmp_path / "d.csv000").write_text("")
    actual_df = read_extracts(spark, str(tmp_path), fields=["id", "remarks"])
    expected = [
        ("a", 1, "1", "dry"),
        ("a", 2, "2", "wet"),
        ("b", 1, "3", "cold"),
        ("c", 1, "4", None),
    ]
    assert_same_rows(
        actual_df, [(f"{name}.csv000", *record) for name, *record in expected]
    )


def test_multiline_value_can_span_multiple_input_splits(spark, tmp_path):
    remarks = "\n".join(["x,y"] * 60)
    (tmp_path / "a.csv000").write_text(f'id,remarks\n1,"{remarks}"\n2,end\n')
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "23"}):
        actual_df = read_extracts(spark, str(tmp_path), fields=["id", "remarks"]).drop(
            "object_key"
        )
        assert_same_rows(actual_df, [(1, "1", remarks), (2, "2", "end")])


def test_unescaped_quote_raises_instead_of_dropping_records(spark, tmp_path):
    # This extract is deliberately malformed for the test.
    (tmp_path / "shipment-info.csv000").write_text(
        'id,remarks\n1,12" pipe\n2,dry\n3,9" pipe\n'
    )
    with pytest.raises(
        Exception, match="record 1 of shipment-info.csv000 has a stray quote"
    ):
        read_extracts(spark, str(tmp_path), fields=["id", "remarks"]).collect()


def test_ingest_quarantines_unknown_subjects_and_loads_each_extract_once(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name in ("customer-invoices.csv000", "yard-checks.csv000"):
        (landing_dir / name).write_text(",".join(FEED_FIELDS) + "\nx" + "," * 10 + "\n")
        ingested_df = ingest_extracts(
            spark, str(landing_dir), str(tmp_path / "records")
        )
    expected = [("CustomerInvoices", "accepted", ""), (None, "quarantined", "")]
    assert_same_rows(
        ingested_df.select("event_type", "disposition", "remarks"), expected
    )


def make_snapshots(spark, *rows: tuple[int, dict]):
    defaults = {
        "subject": "shipment-info",
        "id": "a",
        "file_nbr": "F",
        "bill_to_nbr": "1",
        "source_system": "TA",
    }
    snapshot_rows = (
        {**defaults, "snapshot_date": date(2024, 1, day), **row} for day, row in rows
    )
    return make_table(spark, "warehouse_snapshots", *snapshot_rows)


def test_rerun_overwrites_only_target_date_extract(spark, tmp_path):
    original_df = make_snapshots(
        spark, (1, {}), (2, {"remarks": ""}), (5, {"remarks": "x"})
    )
    snapshots.extract_snapshot_diffs(
        original_df, snapshots.list_snapshot_pairs(original_df), str(tmp_path)
    )
    corrected_df = make_snapshots(spark, (1, {}), (2, {}), (5, {}))
    rerun_pairs = snapshots.list_snapshot_pairs(
        corrected_df, "shipment-info", date(2024, 1, 5)
    )
    snapshots.extract_snapshot_diffs(corrected_df, rerun_pairs, str(tmp_path))

    key = build_extract_key("shipment-info", date(2024, 1, 2))
    actual_df = read_extracts(spark, str(tmp_path)).select(
        "object_key", "input_seq", "record_type", "remarks"
    )
    assert_same_rows(actual_df, [(key, 1, "OLD", None), (key, 2, "NEW", "")])


def test_pipeline_orders_by_microseconds_and_delivers_once(spark, lookups, tmp_path):
    later, earlier = (
        {"event_date": parse_utc(f"2024-01-01 00:00:00.00000{microsecond}")}
        for microsecond in (2, 1)
    )
    snapshots_df = make_snapshots(
        spark, (1, {}), (2, {"id": "b", **later}), (2, {"id": "c", **earlier})
    )
    for _ in range(2):
        outbox = snapshots.deliver_snapshot_diffs(
            snapshots_df,
            snapshots.list_snapshot_pairs(snapshots_df),
            lookups,
            str(tmp_path),
        )
    assert [
        json.loads(row.message)["id"] for row in outbox.deliveries.read().collect()
    ] == ["b"]


def test_single_snapshot_produces_no_deliveries(spark, lookups, tmp_path):
    snapshots_df = make_snapshots(spark, (1, {}))
    outbox = snapshots.deliver_snapshot_diffs(
        snapshots_df,
        snapshots.list_snapshot_pairs(snapshots_df),
        lookups,
        str(tmp_path),
    )
    assert outbox.deliveries.read().count() == 0
