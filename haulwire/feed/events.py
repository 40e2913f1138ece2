"""Build and sign FULL and DIFF events, and route them to topics and subscribers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.feed.changes import (
    FILE_KEY_COLUMNS,
    build_change_set_json,
    pair_with_previous_rows,
    changed_fields,
)
from haulwire.feed.model import (
    DIFF,
    FULL,
    MILESTONE,
    NEW,
    X12_FIELDS,
    get_record_fields,
)
from haulwire.functions.columns import recode
from haulwire.functions.json_text import (
    append_json_member,
    lowercase_unicode_escapes,
    to_json_object,
)
from haulwire.functions.signing import hmac_sha256, signing_key
from haulwire.operators.hot_keys import NO_HOT_KEYS, HotKeys, find_hot_keys
from haulwire.operators.lookups import join_lookup
from haulwire.operators.sizing import broadcast_if_tiny
from haulwire.registry.requests import CHANGES_ONLY, FULL_PAYLOAD, SUBSCRIPTION_KEY

# Maps each subscription preference to the kind of event it receives.
SNS_FLAG_BY_PREFERENCE = {FULL_PAYLOAD: FULL, CHANGES_ONLY: DIFF}

_SIGNATURE_SUFFIX_TEMPLATE = ',"Signature":"%s"}'
_SIGNATURE_SUFFIX_LENGTH = len(_SIGNATURE_SUFFIX_TEMPLATE % ("0" * 64))

_EVENT_COLUMNS = ["input_seq", "event_type", "id", "customer_id", "x12"]


def build_events(prepared_feed: DataFrame) -> DataFrame:
    """Build a FULL event per NEW row and a DIFF event per shipment file that has both OLD and NEW rows.

    Each event has a JSON ``body``. A DIFF event is based on its file's last NEW row: ``changed_fields`` lists the
    fields changed in the last step, and ``status_path`` lists the statuses across its steps, in order.
    ``prepared_feed`` is read several times, so it should be materialized.
    """
    events = _build_full_events(prepared_feed).unionByName(
        _build_diff_events(pair_with_previous_rows(prepared_feed)),
        allowMissingColumns=True,
    )
    return events.withColumn("body", lowercase_unicode_escapes("body"))


def find_hot_customers(
    materialized_df: DataFrame, row_id: str = "input_seq"
) -> HotKeys:
    """Find the skewed customer ids that need salting when joined with subscriptions."""
    return find_hot_keys(materialized_df, ["customer_id"], spread_by=row_id)


def sign(
    events: DataFrame, subscriptions: DataFrame, hot_keys: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Add ``signature`` and the signed ``message``, dropping events whose customer has no secret for the event type."""
    with_signing_key = join_lookup(
        events,
        _derive_signing_keys(subscriptions),
        SUBSCRIPTION_KEY,
        "inner",
        hot=hot_keys,
    )
    signed = with_signing_key.withColumn(
        "signature", hmac_sha256("signing_key", "body")
    ).drop("signing_key")
    return signed.withColumn(
        "message", append_json_member("body", "Signature", "signature")
    )


def verify_signatures(
    messages: DataFrame, subscriptions: DataFrame, hot_keys: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Add ``authentic``, which is true if the signature in ``message`` is valid for the registered secret."""
    actual_suffix = F.right("message", F.lit(_SIGNATURE_SUFFIX_LENGTH))
    body = F.concat(
        F.left("message", F.length("message") - _SIGNATURE_SUFFIX_LENGTH), F.lit("}")
    )
    expected_suffix = F.format_string(
        _SIGNATURE_SUFFIX_TEMPLATE, hmac_sha256("signing_key", body)
    )
    with_signing_key = join_lookup(
        messages, _derive_signing_keys(subscriptions), SUBSCRIPTION_KEY, hot=hot_keys
    )
    return with_signing_key.withColumn(
        "authentic",
        F.isnotnull("signing_key") & actual_suffix.eqNullSafe(expected_suffix),
    ).drop("signing_key")


def route_to_topics(events: DataFrame, topics: DataFrame) -> DataFrame:
    """Add ``topic_arn``: the event type's full-payload topic for FULL, change topic for DIFF, null if unregistered."""
    arns = F.stack(
        F.lit(2),
        F.lit(FULL),
        "full_payload_topic_arn",
        F.lit(DIFF),
        "event_payload_topic_arn",
    )
    routes = topics.select("event_type", arns.alias("sns_flag", "topic_arn"))
    return join_lookup(events, broadcast_if_tiny(routes), ["event_type", "sns_flag"])


def fan_out_to_subscriptions(
    events: DataFrame, subscriptions: DataFrame, hot_keys: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Return one row per event and matching subscription, adding ``endpoint`` and ``subscription_arn``."""
    sns_flag = recode("subscription_preference", SNS_FLAG_BY_PREFERENCE).alias(
        "sns_flag"
    )
    subscribers = subscriptions.select(
        *SUBSCRIPTION_KEY, sns_flag, "endpoint", "subscription_arn"
    )
    return join_lookup(
        events, subscribers, [*SUBSCRIPTION_KEY, "sns_flag"], "inner", hot=hot_keys
    )


def _derive_signing_keys(subscriptions: DataFrame) -> DataFrame:
    with_secret = subscriptions.where(F.isnotnull("shared_secret"))
    return with_secret.select(
        *SUBSCRIPTION_KEY, signing_key("shared_secret").alias("signing_key")
    )


def _build_flag_columns(sns_flag: str) -> list[Column]:
    return [F.lit(sns_flag).alias("SNS_FLAG"), F.lit(False).alias("published")]


def _build_full_events(prepared_feed: DataFrame) -> DataFrame:
    fields = get_record_fields(prepared_feed)
    trailing_fields = ["customer_id", *_build_flag_columns(FULL)]
    body_with_x12 = to_json_object(
        *fields,
        *(F.col("x12")[name].alias(name) for name in X12_FIELDS),
        *trailing_fields,
    )
    body = F.when(F.isnotnull("x12"), body_with_x12).otherwise(
        to_json_object(*fields, *trailing_fields)
    )
    new_rows = prepared_feed.where(F.col("record_type") == NEW)
    return new_rows.select(
        *FILE_KEY_COLUMNS,
        *_EVENT_COLUMNS,
        F.lit(FULL).alias("sns_flag"),
        body.alias("body"),
    )


def _build_diff_events(paired_rows: DataFrame) -> DataFrame:
    """Build a DIFF event per shipment file. Steps are diffed and serialized in parallel before being aggregated."""
    fragment = F.struct(
        "step",
        build_change_set_json(paired_rows).alias("changes"),
        "order_status",
        F.col("previous.order_status").alias("previous_status"),
    )
    event_struct = F.struct(
        *_EVENT_COLUMNS, changed_fields(paired_rows).alias("changed_fields")
    )
    file_diffs = (
        paired_rows.select(
            *FILE_KEY_COLUMNS,
            "step",
            fragment.alias("piece"),
            event_struct.alias("row"),
        )
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(
            F.max_by("row", "step").alias("row"),
            F.sort_array(F.collect_list("piece")).alias("pieces"),
        )
        .select(*FILE_KEY_COLUMNS, "row.*", "pieces")
    )
    joined_changes = F.array_join("pieces.changes", ",")
    changes_json = F.when(
        F.col("event_type") == MILESTONE,
        F.concat(F.lit("["), joined_changes, F.lit("]")),
    ).otherwise(joined_changes)
    body_prefix = F.regexp_replace(
        to_json_object("id", "file_nbr", "customer_id"), r"\}\z", ',"changes":'
    )
    body_suffix = F.regexp_replace(
        to_json_object(*_build_flag_columns(DIFF)), r"\A\{", ","
    )
    return file_diffs.select(
        *FILE_KEY_COLUMNS,
        *_EVENT_COLUMNS,
        F.lit(DIFF).alias("sns_flag"),
        F.concat(body_prefix, changes_json, body_suffix).alias("body"),
        "changed_fields",
        F.concat(F.slice("pieces.previous_status", 1, 1), "pieces.order_status").alias(
            "status_path"
        ),
    )
