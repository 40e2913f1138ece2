"""Parsing and validation of registry requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.functions.columns import any_of, first_matching_label
from haulwire.functions.json_text import with_string_members
from haulwire.operators.lookups import join_lookup
from haulwire.operators.sizing import broadcast_if_tiny

SUBSCRIBE = "subscribe"
UNSUBSCRIBE = "unsubscribe"
REGISTER = "register"
FULL_PAYLOAD = "fullPayload"
CHANGES_ONLY = "Change"
ADMINISTRATOR = "admin"

# Primary key of the subscription registry.
SUBSCRIPTION_KEY = ["customer_id", "event_type"]

_HTTPS_ENDPOINT_PATTERN = (
    r"\Ahttps://[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++(?::[0-9]++)?(?:[/?#][!-~]*+)?\z"
)

# Maps JSON request body fields to output column names.
_BODY_FIELD_TO_COLUMN = {
    "EventType": "event_type",
    "Endpoint": "endpoint",
    "SharedSecret": "shared_secret",
    "Preference": "subscription_preference",
}


def parse_requests(requests_df: DataFrame, *ops: str) -> DataFrame:
    """Filter requests to ``ops``, parse their bodies into columns and add a ``rejection`` reason (null if valid)."""
    fields_df = with_string_members(
        requests_df.where(F.col("op").isin(*ops)),
        "request_body",
        list(_BODY_FIELD_TO_COLUMN),
    )
    parsed_df = fields_df.select(
        "request_seq",
        "customer_id",
        "op",
        *(F.col(field).alias(name) for field, name in _BODY_FIELD_TO_COLUMN.items()),
    )
    return parsed_df.withColumn("rejection", _get_rejection_reason())


def flag_known_event_types(parsed_df: DataFrame, topics_df: DataFrame) -> DataFrame:
    """Add a ``known`` column that is true if the request's event type is registered and null otherwise."""
    known_types_df = topics_df.select("event_type", F.lit(True).alias("known"))
    return join_lookup(parsed_df, broadcast_if_tiny(known_types_df), ["event_type"])


def _get_rejection_reason() -> Column:
    op = F.col("op")
    is_valid_preference = F.coalesce(
        F.col("subscription_preference").isin(FULL_PAYLOAD, CHANGES_ONLY), F.lit(False)
    )
    invalid_body_conditions = [
        F.isnull("event_type"),
        (op != REGISTER) & F.isnull("endpoint"),
        (op == SUBSCRIBE) & (F.isnull("shared_secret") | ~is_valid_preference),
    ]
    return first_matching_label(
        {
            "denied": (op == REGISTER) & (F.col("customer_id") != ADMINISTRATOR),
            "invalid_body": any_of(invalid_body_conditions),
            "invalid_endpoint": (op != REGISTER)
            & ~F.col("endpoint").rlike(_HTTPS_ENDPOINT_PATTERN),
        }
    )
