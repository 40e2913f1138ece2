"""Tests for batch processing of registry requests. All secrets and endpoints are dummy values."""

from __future__ import annotations

import json

import pytest

from haulwire.registry.requests import parse_requests
from haulwire.registry.stores import EventTypes, Subscriptions
from tests.support import assert_same_rows, make_table, collect_tuples

VALID_REQUEST_BODY = {
    "EventType": "Milestone",
    "Endpoint": "https://a.example/in",
    "SharedSecret": "made-up",
    "Preference": "Change",
}


def make_requests(spark, op: str, *requests: tuple[str, dict | str | None]):
    rows = (
        {
            "request_seq": n,
            "op": op,
            "customer_id": customer_id,
            "request_body": json.dumps(body) if isinstance(body, dict) else body,
        }
        for n, (customer_id, body) in enumerate(requests)
    )
    return make_table(spark, "registry_requests", *rows)


def collect_outcomes(responses_df) -> list[str]:
    return [row.outcome for row in responses_df.orderBy("request_seq").collect()]


def test_request_body_must_be_single_json_object_with_string_fields(spark):
    valid_json = json.dumps(VALID_REQUEST_BODY)
    cases = {
        f" {valid_json}\n": None,
        '{"EventType":1,' + valid_json[1:]: None,
        json.dumps(
            {**VALID_REQUEST_BODY, "SharedSecret": "", "Extra": [{"deep": None}]}
        ): None,
        valid_json + " trailing": "invalid_body",
        f"{valid_json},{valid_json}": "invalid_body",
        f"[{valid_json}]": "invalid_body",
        valid_json[:-1]: "invalid_body",
        valid_json[:-1] + ",}": "invalid_body",
        valid_json.replace('"', "'"): "invalid_body",
        valid_json.replace("EventType", "eventType"): "invalid_body",
        json.dumps({**VALID_REQUEST_BODY, "SharedSecret": 17}): "invalid_body",
        json.dumps({**VALID_REQUEST_BODY, "Extra": float("nan")}): "invalid_body",
        None: "invalid_body",
        json.dumps(
            {**VALID_REQUEST_BODY, "Endpoint": "https://a.example\n"}
        ): "invalid_endpoint",
        json.dumps(
            {**VALID_REQUEST_BODY, "Endpoint": "https://localhost"}
        ): "invalid_endpoint",
    }
    parsed_df = parse_requests(
        make_requests(spark, "subscribe", *(("c", body) for body in cases)), "subscribe"
    )
    assert [
        row.rejection for row in parsed_df.orderBy("request_seq").collect()
    ] == list(cases.values())


def test_subscribe_is_idempotent(spark, tmp_path):
    registry_df = make_table(
        spark, "subscriptions", {"customer_id": "old", "event_type": "Milestone"}
    )
    topics_df = make_table(spark, "event_topics", {"event_type": "Milestone"})
    unknown_event_body = {**VALID_REQUEST_BODY, "EventType": "Other"}
    requests = [
        ("old", VALID_REQUEST_BODY),
        ("new", VALID_REQUEST_BODY),
        ("new", {**VALID_REQUEST_BODY, "SharedSecret": "made-up-2"}),
        ("new", unknown_event_body),
        ("new", unknown_event_body),
    ]
    snapshots = []
    for _ in range(2):
        subscriptions = Subscriptions(str(tmp_path), registry_df)
        responses_df = subscriptions.subscribe(
            make_requests(spark, "subscribe", *requests), topics_df
        )
        snapshots.append(sorted(collect_tuples(subscriptions.read())))
    assert collect_outcomes(responses_df) == [
        "already_exists",
        "added",
        "already_exists",
        *["unknown_event_type"] * 2,
    ]
    assert "made-up" not in str(
        collect_tuples(spark.read.parquet(f"{tmp_path}/answers/subscribe"))
    )
    assert snapshots[0] == snapshots[1] and len(snapshots[0]) == 2
    assert (
        snapshots[0][0][:5]
        == ("new", "Milestone", "Change", VALID_REQUEST_BODY["Endpoint"], "made-up")
        and snapshots[0][0][5]
    )


def test_unsubscribe_removes_subscription_only_once(spark, tmp_path):
    registry_df = make_table(
        spark,
        "subscriptions",
        *(
            {"customer_id": customer_id, "event_type": "Milestone"}
            for customer_id in "ab"
        ),
    )
    requests_df = make_requests(
        spark,
        "unsubscribe",
        ("b", {"EventType": "Milestone"}),
        ("a", VALID_REQUEST_BODY),
        ("a", VALID_REQUEST_BODY),
    )
    subscriptions = Subscriptions(str(tmp_path), registry_df)
    responses_df = subscriptions.unsubscribe(requests_df)
    assert collect_outcomes(responses_df) == ["invalid_body", "removed", "not_found"]
    assert collect_tuples(subscriptions.read().select("customer_id")) == [("b",)]


def test_register_creates_two_topics(spark, tmp_path):
    body = {"EventType": "Claims"}
    requests_df = make_requests(
        spark, "register", ("guest", body), ("admin", body), ("admin", body)
    )
    event_types = EventTypes(str(tmp_path), make_table(spark, "event_topics"))
    responses_df = event_types.register(requests_df)
    assert collect_outcomes(responses_df) == ["denied", "created", "already_exists"]
    topic_fields = [
        field
        for name in ("Claims_change", "Claims_fullPayload")
        for field in (f"arn:haulwire:topic:{name}", name)
    ]
    assert_same_rows(event_types.read(), [("Claims", *topic_fields)])


def test_subscribe_and_unsubscribe_batches_share_state(spark, tmp_path):
    subscriptions = Subscriptions(str(tmp_path), make_table(spark, "subscriptions"))
    topics_df = make_table(spark, "event_topics", {"event_type": "Milestone"})

    def make_batch(op: str, first_seq: int, customer_ids: str):
        requests_df = make_requests(
            spark,
            op,
            *((customer_id, VALID_REQUEST_BODY) for customer_id in customer_ids),
        )
        return requests_df.withColumn(
            "request_seq", requests_df.request_seq + first_seq
        )

    subscriptions.subscribe(make_batch("subscribe", 0, "abc"), topics_df)
    assert collect_outcomes(
        subscriptions.unsubscribe(make_batch("unsubscribe", 10, "abd"))
    ) == ["removed", "removed", "not_found"]
    assert collect_outcomes(
        subscriptions.subscribe(make_batch("subscribe", 20, "ac"), topics_df)
    )[3:] == ["added", "already_exists"]
    assert_same_rows(subscriptions.read().select("customer_id"), [("a",), ("c",)])


def test_retry_after_post_merge_crash_returns_same_responses(
    spark, tmp_path, monkeypatch
):
    existing_subscription = {
        "customer_id": "a",
        "event_type": "Milestone",
        "subscription_arn": "first",
    }
    subscriptions = Subscriptions(
        str(tmp_path), make_table(spark, "subscriptions", existing_subscription)
    )
    requests_df = make_requests(
        spark, "unsubscribe", ("a", VALID_REQUEST_BODY), ("a", VALID_REQUEST_BODY)
    )
    original_merge = subscriptions.versions.merge

    def merge_then_crash(*args):
        original_merge(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(subscriptions.versions, "merge", merge_then_crash)
        subscriptions.unsubscribe(requests_df)
    responses_df = subscriptions.unsubscribe(requests_df).select(
        "request_seq", "outcome", "subscription_arn"
    )
    assert_same_rows(responses_df, [(0, "removed", "first"), (1, "not_found", None)])
