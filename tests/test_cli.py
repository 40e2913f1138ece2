"""Tests that the CLI runs each job and writes its tables to the requested paths."""

from __future__ import annotations

import re

import pytest

from haulwire.cli import main
from haulwire.plans.catalog import discover_jobs
from tests.support import collect_tuples


@pytest.fixture
def haulwire(spark, data_root):
    return lambda *args: main([*map(str, args), "--tables", str(data_root / "sf0.001")])


def test_list_describes_every_job(capsys):
    main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == sorted(discover_jobs())


def test_unknown_job_raises_usage_error(haulwire):
    with pytest.raises(SystemExit):
        haulwire("run", "no_such_job")


def test_run_writes_report_as_parquet(haulwire, spark, tmp_path):
    haulwire("run", "event_types_list", "--output", tmp_path / "types")
    assert spark.read.parquet(str(tmp_path / "types")).columns == ["event_type"]


def test_extracts_and_publishes_single_subject_and_date(haulwire, spark, tmp_path):
    landing_dir = tmp_path / "landing"
    haulwire(
        "extract-diffs",
        landing_dir,
        "--subject",
        "shipment-info",
        "--date",
        "2024-12-31",
    )
    assert [str(path.relative_to(landing_dir)) for path in landing_dir.glob("*/*")] == [
        "snapshot_date=2024-12-31/extract=shipment-info-diff.csv000"
    ]
    haulwire("publish", "--landing", landing_dir, "--state", tmp_path / "outbox")
    assert spark.read.parquet(str(tmp_path / "outbox" / "messages")).count() > 0


@pytest.mark.parametrize("command", ["apply-requests unsubscribe", "stream-registry"])
def test_publish_uses_stored_registry(haulwire, spark, data_root, tmp_path, command):
    haulwire(*command.split(), "--state", tmp_path / "registry")
    haulwire(
        "publish", "--state", tmp_path / "outbox", "--registry", tmp_path / "registry"
    )

    key_cols = ["customer_id", "event_type"]
    jobs = discover_jobs()
    tables_dir = str(data_root / "sf0.001")
    initial_keys = set(
        collect_tuples(
            jobs["feed_event_signatures"](spark, tables_dir).select(*key_cols)
        )
    )
    if command == "stream-registry":
        removed_keys = initial_keys - set(
            collect_tuples(
                jobs["subscription_registry_stream"](spark, tables_dir).select(
                    *key_cols
                )
            )
        )
    else:
        responses_df = jobs["subscription_delete"](spark, tables_dir)
        removed_keys = initial_keys & set(
            collect_tuples(responses_df.where("outcome = 'removed'").select(*key_cols))
        )
    published_keys = set(
        collect_tuples(
            spark.read.parquet(str(tmp_path / "outbox" / "messages")).select(*key_cols)
        )
    )
    assert removed_keys and published_keys & initial_keys == initial_keys - removed_keys


def test_pending_stream_consumes_milestone_stream_output(haulwire, spark, tmp_path):
    haulwire("stream-milestones", "--state", tmp_path / "one")
    haulwire(
        "stream-pending", "--state", tmp_path / "two", "--follow", tmp_path / "one"
    )
    main(
        [
            "statuses",
            "--state",
            str(tmp_path / "one"),
            "--output",
            str(tmp_path / "statuses"),
        ]
    )
    statuses_df = spark.read.parquet(str(tmp_path / "statuses")).select(
        "delivery_status"
    )
    assert set(collect_tuples(statuses_df)) == {("Delivered",), ("Error",)}
    assert spark.read.parquet(str(tmp_path / "two" / "deliveries")).count() > 0


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("merge-current", ""),
        ("compact-status", ""),
        ("apply-requests register", "event_types/rows"),
        ("stream-registry", "subscriptions"),
        ("stream-monitor distinct-milestones", "received"),
    ],
)
def test_job_writes_table_to_state_directory(haulwire, spark, tmp_path, command, table):
    haulwire(*command.split(), "--state", tmp_path)
    assert spark.read.parquet(str(tmp_path / table)).count() > 0
