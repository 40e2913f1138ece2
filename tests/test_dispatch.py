"""Tests for dispatching deliveries. The fake transports only write files, and all messages are synthetic."""

from __future__ import annotations

import json
import uuid
from pathlib import Path

import pytest

from haulwire.cli import main
from haulwire.feed.dispatch import Dispatcher
from haulwire.sources.batch_tables import BatchTable
from tests.support import assert_same_rows


@pytest.fixture
def tables(spark, tmp_path) -> tuple[BatchTable, BatchTable]:
    deliveries, receipts = (
        BatchTable(spark, str(tmp_path / name)) for name in ("deliveries", "receipts")
    )
    deliveries.append(
        spark.range(45, numPartitions=1).selectExpr("id", "concat('m', id) AS message")
    )
    return deliveries, receipts


def make_recording_transport(
    log_dir: Path, should_reject=lambda page, call_count: False
):
    """Return a transport that records every call and can reject a page based on its IDs and the prior call count."""

    def transport(page: list[dict]) -> None:
        ids = [delivery["id"] for delivery in page]
        is_rejected = should_reject(ids, len(list(log_dir.glob("*.call"))))
        (log_dir / f"{uuid.uuid4()}.call").write_text(
            json.dumps([] if is_rejected else ids)
        )
        if is_rejected:
            raise ConnectionError("too large")

    return transport


def read_accepted_pages(log_dir: Path) -> list[list[int]]:
    return sorted(
        filter(
            None,
            (json.loads(call_file.read_text()) for call_file in log_dir.glob("*.call")),
        )
    )


def test_sends_deliveries_in_pages_without_duplicates(tables, tmp_path):
    for _ in range(2):
        Dispatcher(make_recording_transport(tmp_path)).send_new(*tables)
    assert read_accepted_pages(tmp_path) == [
        list(range(20)),
        list(range(20, 40)),
        list(range(40, 45)),
    ]
    assert_same_rows(tables[1].read(), [(n, None, None) for n in range(45)])


def test_retries_entire_rejected_page(tables, tmp_path):
    Dispatcher(
        make_recording_transport(tmp_path, lambda page, call_count: call_count < 3),
        first_pause_seconds=0,
    ).send_new(*tables)
    assert [len(page) for page in read_accepted_pages(tmp_path)] == [20, 20, 5]


def test_poison_message_does_not_block_rest_of_page(tables, tmp_path):
    transport = make_recording_transport(
        tmp_path, lambda page, call_count: bool({7, 44} & set(page))
    )
    Dispatcher(transport, first_pause_seconds=0).send_new(*tables)
    assert sum(read_accepted_pages(tmp_path), []) == [
        n for n in range(45) if n not in (7, 44)
    ]
    assert_same_rows(
        tables[1].read().dropna(), [(7, "m7", "too large"), (44, "m44", "too large")]
    )


def test_broken_transport_writes_no_receipts(tables, tmp_path):
    with pytest.raises(Exception, match="TypeError"):
        main(["send", "math:sqrt", "--state", str(tmp_path)])
    assert not tables[1].exists()
    main(["send", "builtins:len", "--state", str(tmp_path)])
    assert tables[1].read().count() == 45
