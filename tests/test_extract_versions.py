"""Batch and streaming tests for new extract versions under an existing object key. All records are synthetic."""

from __future__ import annotations

import os
from unittest.mock import patch

import pytest

from haulwire.feed.extracts import ingest_extracts
from haulwire.feed.outbox import Outbox, publish_extracts
from haulwire.sources.batch_tables import KeyedTable
from haulwire.sources.storage import Folder
from haulwire.streaming.extract_publisher import (
    ExtractPublisher,
    FeedTableSource,
    LandingFolderSource,
)
from tests.support import collect_tuples
from tests.test_feed import SHIPMENTS, make_feed, lookups
from tests.test_streaming import crash_before_commit

__all__ = ["lookups"]


def get_landing_history(outbox: Outbox) -> list[tuple]:
    return collect_tuples(
        outbox.landings()
        .orderBy("fixed_key", "landing_no")
        .select("outcome", "record_count", "full_events")
    )


def write_extract_file(path, mtime: int, *ids: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "id,file_nbr,bill_to_nbr,source_system,record_type\n"
        + "".join(f"{record_id},F,1,TA,NEW\n" for record_id in ids)
    )
    os.utime(path, (mtime, mtime))


def test_skips_publishing_only_when_extract_matches_latest_version(
    spark, lookups, tmp_path
):
    a = {"id": "a"}
    b = {"id": "b"}
    outbox = Outbox(spark, str(tmp_path))
    renumbered = [{**a, "input_seq": 70}, {**b, "input_seq": 90}]
    for version in ([a, b], renumbered, [b, a], [a, b], [a, {**b, "remarks": ""}]):
        publish_extracts(make_feed(spark, *version), lookups, outbox)
    assert get_landing_history(outbox) == [
        ("published", 2, 2),
        ("unchanged", 2, 0),
        *[("published", 2, 2)] * 3,
    ]
    assert outbox.published().count() == 8


def test_crash_between_message_and_ledger_writes_creates_no_duplicates(
    spark, lookups, tmp_path
):
    outbox = Outbox(spark, str(tmp_path))
    with patch.object(
        outbox.ledger.entries, "merge", side_effect=OSError("disk full")
    ), pytest.raises(OSError):
        publish_extracts(make_feed(spark, {}), lookups, outbox)
    publish_extracts(make_feed(spark, {}), lookups, Outbox(spark, str(tmp_path)))
    assert get_landing_history(outbox) == [("published", 1, 1), ("unchanged", 1, 0)]


def test_stream_detects_overwritten_file(spark, lookups, tmp_path):
    source = LandingFolderSource(spark, str(tmp_path / "landing"))
    extract_path = tmp_path / "landing" / SHIPMENTS
    job = ExtractPublisher(spark, str(tmp_path / "state"), source, lambda: lookups)
    write_extract_file(extract_path, 1, "a")
    crash_before_commit(job, source.arrivals())
    for mtime, ids in ((2, "b"), (2, "b"), (3, "b"), (4, "")):
        write_extract_file(extract_path, mtime, *ids)
        job.run(source.arrivals())
    assert get_landing_history(job.outbox) == [
        ("published", 1, 1),
        ("published", 1, 1),
        ("unchanged", 1, 0),
        ("published", 0, 0),
    ]
    assert sorted(collect_tuples(job.outbox.published().select("id"))) == [
        ("a",),
        ("b",),
    ]


def test_table_source_versions_are_compared_within_and_across_batches(
    spark, lookups, tmp_path, either_size
):
    source = FeedTableSource(spark, str(tmp_path))
    job = ExtractPublisher(
        spark, str(tmp_path / "state"), source, lambda: lookups, by_file_name=True
    )
    for batch in ([("3", "a"), ("2", "a"), ("1", "b")], [("4", "b"), ("3", "a")]):
        rows = (
            {"object_key": f"{prefix}/{SHIPMENTS}", "id": record_id}
            for prefix, record_id in batch
        )
        make_feed(spark, *rows).write.parquet(
            str(tmp_path / "diff_feed.parquet"), mode="append"
        )
        job.run(source.arrivals())
    assert [full_events for *_, full_events in get_landing_history(job.outbox)] == [
        1,
        0,
        1,
        0,
        1,
    ]


def test_ingest_retains_version_history(spark, tmp_path):
    for ids in ("a", "a", "bc"):
        write_extract_file(tmp_path / "landing" / SHIPMENTS, 1, *ids)
        ingested_df = ingest_extracts(
            spark, str(tmp_path / "landing"), str(tmp_path / "records")
        )
    assert sorted(collect_tuples(ingested_df.select("landing_no", "id"))) == [
        (1, "a"),
        (3, "b"),
        (3, "c"),
    ]


def test_audit_detects_corrupted_message_and_rotated_secret(spark, lookups, tmp_path):
    outbox = Outbox(spark, str(tmp_path))
    publish_extracts(make_feed(spark, {}), lookups, outbox)
    messages_df = outbox.messages.read()
    outbox.messages.append(
        messages_df.replace(
            messages_df.first().message, messages_df.first().message.replace("r0", "r1")
        )
    )
    assert collect_tuples(
        outbox.audit(lookups.subscriptions).select("messages", "authentic")
    ) == [(2, 1)]
    rotated_df = lookups.subscriptions.replace(
        "made-up-secret", "another-made-up-secret"
    )
    assert collect_tuples(outbox.audit(rotated_df).select("authentic")) == [(0,)]


def test_keyed_table_avoids_directory_listing_and_tolerates_truncated_batch_marker(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), lambda df: df.distinct(), compact_after=2)
    table.merge(spark.range(1))
    table.merge(spark.range(2))
    with patch.object(Folder, "names", side_effect=AssertionError("listed the table")):
        for size in (3, 4, 5):
            table.merge(spark.range(size))
        assert table.current().count() == 5
    (tmp_path / "_last-batch").write_text("3 ")
    assert table.last_batch_id() == 4
