"""Persistent subscription and event type registries, and the batch jobs that update them.

In a batch with a single operation type, only the first valid request per key can change state, so all responses are
computed with one aggregation and one join instead of a sequential replay.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.functions.columns import ColumnOrName, first_matching_label, recode
from haulwire.functions.signing import stable_uuid
from haulwire.operators.hot_keys import find_hot_keys
from haulwire.operators.lookups import join_lookup, last_per_key
from haulwire.operators.sizing import materialize_if_large
from haulwire.registry.requests import (
    REGISTER,
    SUBSCRIBE,
    SUBSCRIPTION_KEY,
    UNSUBSCRIBE,
    parse_requests,
    flag_known_event_types,
)
from haulwire.sources.batch_tables import BatchTable, KeyedTable
from haulwire.sources.storage import materialize

ARN_PREFIX = "arn:haulwire"
OK = 200
BAD_REQUEST = 400
FORBIDDEN = 403
NOT_FOUND = 404
CONFLICT = 409

# Suffixes appended to an event type to build its two topic names.
_TOPIC_SUFFIXES = {
    "full_payload_topic": "_fullPayload",
    "event_payload_topic": "_change",
}


def subscription_arn(request_seq: ColumnOrName) -> Column:
    """Build a deterministic ARN for the subscription created by a request."""
    return F.concat(
        F.lit(f"{ARN_PREFIX}:subscription:"), stable_uuid("subscription", request_seq)
    )


class Registry:
    """A keyed table under ``path``, seeded from ``initial``, with a log of responses to its requests.

    Each request gets exactly one response. Changes are committed before responses and record the request that caused
    them, so retrying a run that failed between the two writes gives the same responses. Responses never contain secrets.
    """

    def __init__(self, path: str, initial: DataFrame, key: Sequence[str]) -> None:
        self.spark = initial.sparkSession
        self.path = path
        self.key = list(key)
        self.columns = initial.columns
        self.versions = KeyedTable(
            self.spark, f"{path}/rows", lambda df: last_per_key(df, key, "version")
        )
        self.versions.append(
            self._as_version(
                initial.withColumn("request_seq", F.lit(None)), 0, held=True
            ),
            0,
        )

    def read(self) -> DataFrame:
        """Return the registry's current active records."""
        return self.versions.current().where("held").select(*self.columns)

    def answers(self, op: str) -> BatchTable:
        """Return the response table for ``op``, with rejected requests in the ``rejected=true`` partition."""
        return BatchTable(
            self.spark, f"{self.path}/answers/{op}", partition_by=["rejected"]
        )

    def _waiting(self, requests_df: DataFrame, op: str) -> DataFrame:
        """Return pending requests joined to the ``stored`` record for their key.

        ``take_effect`` flags the requests that change the registry, provided they are valid.
        """
        parsed_df = materialize_if_large(
            parse_requests(
                self.answers(op).without_stored(requests_df, ["request_seq"]), op
            )
        )
        first_seq_df = (
            parsed_df.where(F.isnull("rejection"))
            .groupBy(*self.key)
            .agg(F.min("request_seq").alias("first_seq"))
        )
        stored_df = self.versions.current().select(
            *self.key, F.struct("*").alias("stored")
        )
        hot_keys = find_hot_keys(parsed_df, self.key, spread_by="request_seq")
        joined_df = join_lookup(
            parsed_df,
            first_seq_df.join(stored_df, self.key, "left"),
            self.key,
            hot=hot_keys,
        )
        is_first = F.col("request_seq") == F.col("first_seq")
        changes_state = F.col("stored.held").eqNullSafe(True) == (op == UNSUBSCRIBE)
        already_applied = F.col("stored.changed_by").eqNullSafe(F.col("request_seq"))
        return joined_df.withColumn(
            "take_effect", already_applied | (is_first & changes_state)
        )

    def _apply(
        self, op: str, outcomes_df: DataFrame, *response_cols: ColumnOrName
    ) -> DataFrame:
        """Commit accepted changes, then write responses with ``response_cols``. Return all responses for ``op``."""
        outcomes_df = materialize(outcomes_df.drop("stored"))
        is_accepted = F.col("http_status") == OK
        version = self.versions.last_batch_id() + 1
        self.versions.merge(
            self._as_version(
                outcomes_df.where(is_accepted), version, held=op != UNSUBSCRIBE
            ),
            version,
        )
        response_table = self.answers(op)
        response_table.append(
            outcomes_df.select(
                "request_seq", *response_cols, (~is_accepted).alias("rejected")
            )
        )
        return response_table.read().drop("rejected")

    def _as_version(self, df: DataFrame, version: int, held: bool) -> DataFrame:
        changed_by = F.col("request_seq").cast("bigint").alias("changed_by")
        return df.select(
            *self.columns,
            changed_by,
            F.lit(version).alias("version"),
            F.lit(held).alias("held"),
        )


class Subscriptions(Registry):
    """Registry of subscriptions by customer and event type, with payload preference, endpoint and shared secret."""

    def __init__(self, path: str, initial: DataFrame) -> None:
        super().__init__(path, initial, SUBSCRIPTION_KEY)

    def subscribe(self, requests_df: DataFrame, topics_df: DataFrame) -> DataFrame:
        """Add subscriptions for valid subscribe requests unless already active, and return all responses."""
        pending_df = flag_known_event_types(
            self._waiting(requests_df, SUBSCRIBE), topics_df
        )
        outcome_conditions = {
            "added": F.col("known") & F.col("take_effect"),
            "already_exists": F.col("known") | F.col("stored.held"),
        }
        outcomes_df = _add_outcome_and_status(
            pending_df,
            first_matching_label(outcome_conditions, otherwise="unknown_event_type"),
            {"added": OK},
        )
        with_arns_df = outcomes_df.withColumn(
            "subscription_arn", subscription_arn("request_seq")
        )
        event_type = _mask_event_type("invalid_body")
        return self._apply(
            SUBSCRIBE, with_arns_df, "customer_id", event_type, "outcome", "http_status"
        )

    def unsubscribe(self, requests_df: DataFrame) -> DataFrame:
        """Remove subscriptions for valid unsubscribe requests, and return all responses."""
        outcome = first_matching_label(
            {"removed": F.col("take_effect")}, otherwise="not_found"
        )
        outcomes_df = _add_outcome_and_status(
            self._waiting(requests_df, UNSUBSCRIBE),
            outcome,
            {"removed": OK, "not_found": NOT_FOUND},
        )
        removed_arn = F.when(
            F.col("http_status") == OK, F.col("stored.subscription_arn")
        )
        response_cols = [
            "customer_id",
            _mask_event_type("invalid_body"),
            "outcome",
            "http_status",
            "subscription_arn",
        ]
        return self._apply(
            UNSUBSCRIBE,
            outcomes_df.withColumn("subscription_arn", removed_arn),
            *response_cols,
        )


class EventTypes(Registry):
    """Registry of event types available for subscription, each with a full-payload topic and a change topic."""

    def __init__(self, path: str, initial: DataFrame) -> None:
        super().__init__(path, initial, ["event_type"])

    def register(self, requests_df: DataFrame) -> DataFrame:
        """Create the new event types requested by the administrator, and return all responses."""
        outcome = first_matching_label(
            {"created": F.col("take_effect")}, otherwise="already_exists"
        )
        status_by_outcome = {
            "created": OK,
            "denied": FORBIDDEN,
            "already_exists": CONFLICT,
        }
        topic_names = {
            f"{topic}_name": F.when(
                F.col("http_status") == OK, F.concat("event_type", F.lit(suffix))
            )
            for topic, suffix in _TOPIC_SUFFIXES.items()
        }
        topic_arns = {
            f"{topic}_arn": F.concat(F.lit(f"{ARN_PREFIX}:topic:"), f"{topic}_name")
            for topic in _TOPIC_SUFFIXES
        }
        outcomes_df = (
            _add_outcome_and_status(
                self._waiting(requests_df, REGISTER), outcome, status_by_outcome
            )
            .withColumns(topic_names)
            .withColumns(topic_arns)
        )
        event_type = _mask_event_type("denied", "invalid_body")
        return self._apply(
            REGISTER, outcomes_df, event_type, "outcome", "http_status", *topic_names
        )


def _add_outcome_and_status(
    df: DataFrame, outcome_if_valid: Column, status_by_outcome: Mapping[str, int]
) -> DataFrame:
    outcomes_df = df.withColumn("outcome", F.coalesce("rejection", outcome_if_valid))
    return outcomes_df.withColumn(
        "http_status",
        F.coalesce(recode("outcome", status_by_outcome), F.lit(BAD_REQUEST)),
    )


def _mask_event_type(*outcomes: str) -> Column:
    return F.when(~F.col("outcome").isin(*outcomes), F.col("event_type")).alias(
        "event_type"
    )
