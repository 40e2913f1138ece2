"""Test streaming jobs on out-of-order input delivered in chunks, with restarts between chunks and one injected crash.

Each job's output tables must still match the equivalent SQL run over the full input.
"""

from __future__ import annotations

import json
import re
from functools import cache, partial
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from haulwire.feed.model import FEED_FIELDS
from haulwire.feed.outbox import FeedLookups
from haulwire.milestones.event_status import CompactedStatus, StatusTable
from haulwire.milestones.orders import OrderLookups
from haulwire.plans.equivalent_sql import load_equivalent_sql
from haulwire.sources.storage import Folder, get_shared_root
from haulwire.sources.tables import read_table, stream_table
from haulwire.streaming import monitors
from haulwire.streaming.extract_publisher import ExtractPublisher, LandingFolderSource
from haulwire.streaming.job import SequenceDedupJob
from haulwire.streaming.milestone_updates import MilestoneStates, MilestoneUpdates
from haulwire.streaming.pending_events import (
    PendingEvents,
    StatusKeeper,
    split_customer_lists,
)
from haulwire.streaming.subscription_registry import SubscriptionRegistry
from tests.support import assert_same_rows, records, run_sql, make_table, collect_tuples


class StreamHarness:
    """Feeds the ``rough_tables`` test data to a streaming job in chunks."""

    def __init__(self, spark, tables_dir, folder) -> None:
        self.spark = spark
        self.tables_dir = tables_dir
        self.folder = folder
        self.state = str(folder / "state")
        self.table = partial(read_table, spark, str(tables_dir))

    def instalments(self, table_name: str):
        """Write the table to the source directory in two halves, yielding the stream after each."""
        source = pq.read_table(self.tables_dir / f"{table_name}.parquet")
        (self.folder / f"{table_name}.parquet").mkdir()
        for index, chunk in enumerate(
            [source[: len(source) // 2], source[len(source) // 2 :]]
        ):
            pq.write_table(chunk, self.folder / "unfinished")
            (self.folder / "unfinished").rename(
                self.folder / f"{table_name}.parquet" / f"{index}.parquet"
            )
            yield stream_table(self.spark, str(self.folder), table_name)

    def run(self, make_job, table_name: str, transform=lambda stream: stream):
        for index, stream in enumerate(self.instalments(table_name)):
            if index == 1:
                crash_before_commit(make_job(), transform(stream))
            job = make_job()
            job.run(transform(stream))
        return job

    def check(self, actual, job_name: str) -> None:
        expected = run_sql(load_equivalent_sql()[job_name], self.tables_dir)
        assert expected.num_rows
        assert_same_rows(actual.select(*expected.column_names), expected)

    def stage_one(self) -> MilestoneUpdates:
        return MilestoneUpdates(
            self.spark,
            self.state,
            partial(OrderLookups.read, self.spark, str(self.tables_dir)),
        )


def crash_before_commit(job, stream) -> None:
    """Fail a micro-batch after it writes all its output, so that it is replayed on restart."""
    original_process = job.process

    def process_and_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise OSError("stopped for the test")

    with patch.object(job, "process", process_and_fail), pytest.raises(
        StreamingQueryException, match="for the test"
    ):
        job.run(stream)


@pytest.fixture
def rehearsal(spark, rough_tables, tmp_path) -> StreamHarness:
    return StreamHarness(spark, rough_tables, tmp_path)


@pytest.mark.parametrize("keeps_its_orders", [False, True])
def test_milestone_updates(rehearsal, rough_tables, as_if_large, keeps_its_orders):
    job = rehearsal.run(
        cache(rehearsal.stage_one) if keeps_its_orders else rehearsal.stage_one,
        "milestone_changes",
    )
    rehearsal.check(job.process_states.current(), "milestone_process_state")

    rows = records(job.statuses.read())
    expected = run_sql("FROM {{event_status_rows}}", rough_tables)
    normalized_rows = [{**row, "id": None} if row["reason"] else row for row in rows]
    assert_same_rows(
        [tuple(row[name] for name in expected.column_names) for row in normalized_rows],
        expected,
    )
    assert len({row["id"] for row in rows}) == len(rows)
    assert all(
        re.fullmatch(r"\d{4}:\d\d:\d\d \d\d:\d\d:\d\d", row["inserted_time_stamp"])
        for row in rows
    )

    expected_payloads = {
        row.pop("sequence_no"): row
        for row in records(
            run_sql(load_equivalent_sql()["milestone_payloads"], rough_tables)
        )
    }
    for row in rows:
        payload = json.loads(row["payload"])
        if row["reason"]:
            assert (payload["FK_OrderNo"], payload["errorMessage"]["code"]) == (
                row["fk_order_no"],
                row["reason"],
            )
        else:
            assert payload == expected_payloads[row["sequence_no"]]


def test_failed_status_write_skips_state_update_and_records_notification(rehearsal):
    job = rehearsal.stage_one()
    stream = next(rehearsal.instalments("milestone_changes"))
    failing_merge = patch.object(
        job.statuses.changes, "merge", side_effect=OSError("disk full")
    )
    with failing_merge, pytest.raises(StreamingQueryException):
        job.run(stream)
    assert not job.process_states.exists()
    assert collect_tuples(job.notifications().select("batch_id", "error")) == [
        (0, "OSError: disk full")
    ]


def test_pending_events(spark, rehearsal, rough_tables):
    make_job = partial(
        PendingEvents, spark, rehearsal.state, partial(rehearsal.table, "event_topics")
    )
    job = rehearsal.run(make_job, "event_status_changes", split_customer_lists)
    rehearsal.check(job.messages.read(), "pending_events_publish")
    assert_same_rows(
        job.statuses.marks.current().select("id"),
        collect_tuples(job.messages.read().select("id").distinct()),
    )
    malformed_sql = """SELECT DISTINCT sequence_no FROM event_status_changes
                    WHERE delivery_status = 'Pending' AND {{json_object payload}} IS NULL"""
    assert_same_rows(
        job.quarantine.read().select("sequence_no"),
        run_sql(malformed_sql, rough_tables),
    )


def test_status_replicator(spark, rehearsal):
    make_job = partial(
        StatusKeeper, spark, rehearsal.state, partial(rehearsal.table, "event_topics")
    )
    rehearsal.run(make_job, "event_status_changes", split_customer_lists)
    rehearsal.check(
        StatusTable(spark, rehearsal.state).read(), "event_status_after_delivery"
    )


def test_two_stage_pipeline_marks_status_rows_delivered(spark, rehearsal):
    lookups = [
        partial(rehearsal.table, name) for name in ("event_topics", "subscriptions")
    ]
    for stream in rehearsal.instalments("milestone_changes"):
        stage_one = rehearsal.stage_one()
        stage_two = PendingEvents(
            spark, f"{rehearsal.state}-two", *lookups, statuses=stage_one.statuses
        )
        stage_one.run(stream)
        stage_two.run(stage_one.statuses.changes.stream())
    message_fields = F.json_tuple("message", "trackingNo", "statusCode").alias(
        "tracking_no", "status_code"
    )
    deliveries_df = (
        stage_two.deliveries.read().select("*", message_fields).drop("piece_no")
    )
    rehearsal.check(
        deliveries_df.groupBy(*deliveries_df.columns).agg(F.count("*").alias("copies")),
        "milestone_webhook_delivery",
    )
    statuses_df = StatusTable(spark, rehearsal.state).read()
    assert set(collect_tuples(statuses_df.select("delivery_status"))) == {
        ("Delivered",),
        ("Error",),
    }


def test_extract_publisher_ingests_landing_folder_incrementally(
    spark, rehearsal, rough_tables, tmp_path
):
    def quote(value):
        return "" if value is None else '"' + value.replace('"', '""') + '"'

    def make_job():
        load_lookups = partial(FeedLookups.read, spark, str(rough_tables))
        return ExtractPublisher(
            spark, rehearsal.state, source, load_lookups, deliver=True
        )

    feed = records(run_sql("FROM diff_feed ORDER BY input_seq", rough_tables))
    keys = sorted({row["object_key"] for row in feed})
    source = LandingFolderSource(spark, str(tmp_path / "landing"))
    for chunk_keys in (keys[::2], keys[1::2]):
        for key in chunk_keys:
            lines = (
                ",".join(quote(row[name]) for name in FEED_FIELDS)
                for row in feed
                if row["object_key"] == key
            )
            path = tmp_path / "landing" / key
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes("\n".join([",".join(FEED_FIELDS), *lines]).encode())
        if keys[0] in chunk_keys:
            crash_before_commit(make_job(), source.arrivals())
        job = make_job()
        job.run(source.arrivals())
    rehearsal.check(job.pages.read(), "diff_feed_stream_publish")
    expected = run_sql(
        load_equivalent_sql()["feed_subscriber_fan_out"], rough_tables
    ).drop_columns("input_seq")
    assert_same_rows(
        job.outbox.deliveries.read().select(*expected.column_names), expected
    )
    assert_same_rows(
        job.quarantine.read(), [(key,) for key in keys if "yard-checks" in key]
    )


def test_subscription_registry(spark, rehearsal):
    load_topics = partial(rehearsal.table, "event_topics")
    make_job = partial(
        SubscriptionRegistry,
        spark,
        rehearsal.state,
        rehearsal.table("subscriptions"),
        load_topics,
    )
    job = rehearsal.run(make_job, "registry_requests")
    job.registry.compact()
    rehearsal.check(job.subscriptions(), "subscription_registry_stream")
    assert (
        job.subscriptions()
        .where("added_by IS NOT NULL AND shared_secret IS NULL")
        .isEmpty()
    )
    quarantined_rows = collect_tuples(job.quarantine.read())
    assert quarantined_rows and "made-up" not in str(quarantined_rows)


def test_distinct_milestones(spark, rehearsal, rough_tables):
    actual = collect_tuples(
        rehearsal.run(
            partial(monitors.DistinctMilestones, spark, rehearsal.state),
            "milestone_changes",
        ).events()
    )
    expected = collect_tuples(
        run_sql(load_equivalent_sql()["stream_milestone_dedup"], rough_tables)
    )
    assert_same_rows([row[:3] for row in actual], [row[:3] for row in expected])
    source_records_sql = "SELECT fk_order_no, status_code, event_time, sequence_no FROM {{milestone_records}}"
    assert set(actual) <= set(collect_tuples(run_sql(source_records_sql, rough_tables)))


def test_deduplicating_old_redelivery_reads_only_its_original_batch(spark, tmp_path):
    job = SequenceDedupJob(spark, str(tmp_path / "state"))
    table = "event_status_changes"
    for sequence_nos in ([1, 3], [4, 6], [7, 9], [2, 3, 3]):
        changes_df = make_table(
            spark,
            table,
            *({"sequence_no": sequence_no} for sequence_no in sequence_nos),
        )
        changes_df.write.parquet(str(tmp_path / f"{table}.parquet"), mode="append")
        with patch.object(job.received, "read", wraps=job.received.read) as read_spy:
            job.run(stream_table(spark, str(tmp_path), table))
    assert [call.args for call in read_spy.call_args_list] == [([0],), ([3],)]
    assert sorted(row.sequence_no for row in job.received.read().collect()) == [
        1,
        2,
        3,
        4,
        6,
        7,
        9,
    ]


def test_order_statuses(spark, rehearsal):
    job = rehearsal.run(
        partial(monitors.OrderStatuses, spark, rehearsal.state), "milestone_changes"
    )
    rehearsal.check(job.statuses(), "stream_order_current_status")


@pytest.mark.parametrize(("horizon", "gives_up"), [(None, False), ("1 day", True)])
def test_progress_log_counts_input_rows_and_dropped_late_rows(
    spark, rehearsal, horizon, gives_up
):
    for stream in rehearsal.instalments("milestone_changes"):
        job = monitors.StreamHealth(spark, rehearsal.state, redelivery_horizon=horizon)
        job.run(stream)
    input_rows, dropped_rows = (
        job.progress().agg(F.sum("input_rows"), F.sum("beyond_horizon")).first()
    )
    assert input_rows == rehearsal.table("milestone_changes").count()
    assert (dropped_rows > 0) == gives_up


def test_micro_batch_cleans_up_intermediate_tables(spark, rehearsal, as_if_large):
    shared_root = Folder(spark, get_shared_root(spark))
    names_before = set(shared_root.names())
    monitors.OrderSessions(spark, rehearsal.state).run(
        next(rehearsal.instalments("milestone_changes"))
    )
    assert set(shared_root.names()) == names_before


def test_job_rejects_existing_tables_without_checkpoint(spark, rehearsal):
    job = monitors.DistinctMilestones(spark, rehearsal.state)
    job.received.append(spark.range(1))
    with pytest.raises(RuntimeError, match="no checkpoint"):
        job.run(next(rehearsal.instalments("milestone_changes")))


def test_milestone_states_without_status_table(
    spark, rehearsal, rough_tables, either_size
):
    load_lookups = partial(OrderLookups.read, spark, str(rough_tables))
    job = rehearsal.run(
        cache(partial(MilestoneStates, spark, rehearsal.state, load_lookups)),
        "milestone_changes",
    )
    rehearsal.check(job.process_states.current(), "milestone_process_state")


def test_job_with_trigger_interval_processes_new_files_until_stopped(spark, rehearsal):
    job = monitors.OrderStatuses(spark, rehearsal.state)
    chunks = rehearsal.instalments("milestone_changes")
    query = job.start(next(chunks), every="1 second")
    try:
        query.processAllAvailable()
        next(chunks)
        query.processAllAvailable()
    finally:
        query.stop()
    rehearsal.check(job.statuses(), "stream_order_current_status")


def test_order_sessions(spark, rehearsal):
    job = rehearsal.run(
        partial(monitors.OrderSessions, spark, rehearsal.state), "milestone_changes"
    )
    rehearsal.check(job.sessions(), "stream_order_sessions")


@pytest.mark.parametrize("horizon", [None, "1000 days"])
def test_stream_health(spark, rehearsal, horizon):
    job = rehearsal.run(
        partial(
            monitors.StreamHealth, spark, rehearsal.state, redelivery_horizon=horizon
        ),
        "milestone_changes",
    )
    rehearsal.check(job.daily_counts(), "stream_late_and_poison_records")
    poison_count = (
        job.daily_counts()
        .where("category = 'poison'")
        .agg(F.sum("record_count"))
        .first()[0]
    )
    quarantined_sequence_nos = [
        row["sequence_no"] for row in records(job.quarantine.read())
    ]
    assert (
        len(quarantined_sequence_nos)
        == len(set(quarantined_sequence_nos))
        == poison_count
    )


def test_delivery_latency(spark, rehearsal):
    job = rehearsal.run(
        partial(monitors.DeliveryLatency, spark, rehearsal.state),
        "event_status_changes",
    )
    rehearsal.check(job.latencies(), "stream_delivery_latency")


def test_compaction_with_overlapping_batches(spark, rehearsal):
    changes_df = rehearsal.table("event_status_changes")
    table = CompactedStatus(spark, rehearsal.state)
    bucket = F.pmod(F.hash("sequence_no"), F.lit(3))
    table.merge(changes_df.where(bucket != 0))
    table.compact()
    table.merge(changes_df.where(bucket != 2))
    rehearsal.check(table.read(), "event_status_compaction")
