"""Subscription history derived from interleaved subscribe and unsubscribe requests.

A subscription is active after a valid subscribe and inactive after a valid unsubscribe, regardless of its prior state.
A request therefore changes state if and only if the previous valid request for its key was the opposite operation,
so no sequential replay is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwire.functions.columns import first_matching_label, recode
from haulwire.operators.measures import Extent, Nearest, shifted
from haulwire.operators.series import Series
from haulwire.operators.sizing import materialize_if_large
from haulwire.registry.requests import (
    SUBSCRIBE,
    SUBSCRIPTION_KEY,
    UNSUBSCRIBE,
    parse_requests,
    flag_known_event_types,
)
from haulwire.registry.stores import BAD_REQUEST, NOT_FOUND, OK

ADDED, REMOVED = "added", "removed"

_SUBSCRIPTION_ATTRIBUTES = ["subscription_preference", "endpoint"]


def compute_request_outcomes(
    requests_df: DataFrame, initial_df: DataFrame, topics_df: DataFrame
) -> DataFrame:
    """Return the outcome and HTTP status of each subscribe and unsubscribe request, applied in ``request_seq`` order."""
    http_status = F.coalesce(
        recode("outcome", {ADDED: OK, REMOVED: OK, "not_found": NOT_FOUND}),
        F.lit(BAD_REQUEST),
    )
    outcomes_df = _replay_requests(requests_df, initial_df, topics_df).where(
        F.isnotnull("request_seq")
    )
    return outcomes_df.select(
        "request_seq",
        "op",
        *SUBSCRIPTION_KEY,
        "outcome",
        http_status.alias("http_status"),
    )


def build_subscription_periods(
    requests_df: DataFrame, initial_df: DataFrame, topics_df: DataFrame
) -> DataFrame:
    """Return one row per subscription period, with the requests that started and ended it.

    ``added_by`` is null for an initial subscription, and ``removed_by`` is null for one that is still active.
    """
    changes_df = _replay_requests(requests_df, initial_df, topics_df).where(
        F.col("outcome").isin(ADDED, REMOVED)
    )
    change_series = Series(
        materialize_if_large(changes_df), SUBSCRIPTION_KEY, ["request_seq"]
    )
    periods_df = change_series.with_columns(removed_by=shifted("request_seq", -1))
    added_by = F.col("request_seq").alias("added_by")
    return periods_df.where(F.col("outcome") == ADDED).select(
        *SUBSCRIPTION_KEY, *_SUBSCRIPTION_ATTRIBUTES, added_by, "removed_by"
    )


def _replay_requests(
    requests_df: DataFrame, initial_df: DataFrame, topics_df: DataFrame
) -> DataFrame:
    """Add an ``outcome`` to each request, treating initial rows as earlier subscribes with a null ``request_seq``."""
    parsed_df = flag_known_event_types(
        parse_requests(requests_df, SUBSCRIBE, UNSUBSCRIBE).drop("shared_secret"),
        topics_df,
    )
    seed_df = initial_df.select(
        *SUBSCRIPTION_KEY,
        *_SUBSCRIPTION_ATTRIBUTES,
        F.lit(SUBSCRIBE).alias("op"),
        F.lit(True).alias("known"),
    )
    is_subscribe = F.col("op") == SUBSCRIBE
    is_active_after = F.when(
        F.isnull("rejection") & (~is_subscribe | F.col("known")), is_subscribe
    )
    request_series = Series(
        materialize_if_large(parsed_df.unionByName(seed_df, allowMissingColumns=True)),
        SUBSCRIPTION_KEY,
        ["request_seq"],
    )
    was_active = F.col("was_held")
    outcome_conditions = {
        "already_exists": is_subscribe & was_active,
        REMOVED: was_active,
        "not_found": ~is_subscribe,
        ADDED: F.col("known"),
    }
    outcome = F.coalesce(
        "rejection",
        first_matching_label(outcome_conditions, otherwise="unknown_event_type"),
    )
    return request_series.with_columns(
        was_held=Nearest(is_active_after, Extent.BEFORE)
    ).withColumn("outcome", outcome)
