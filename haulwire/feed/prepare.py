"""Transform raw extract records into the OLD and NEW rows used to build events."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwire.feed.model import (
    ALL_EVENT_TYPES,
    MILESTONE,
    NEW,
    OLD,
    X12_FIELDS,
    parse_event_type,
    has_event_type,
    get_record_fields,
)
from haulwire.functions.clock import parse_time_text
from haulwire.functions.columns import first_matching_label, is_null_or_empty
from haulwire.operators.hot_keys import HotKeys, find_hot_keys
from haulwire.operators.lookups import join_lookup, first_per_key, last_per_key
from haulwire.operators.sizing import broadcast_if_tiny

MISSING_PLACEHOLDER = "NA"
# Milestones from this source system are not published.
EXCLUDED_SYSTEM = "EE"
# Sentinel token IDs that mean "no customer".
_MISSING_CUSTOMER_IDS = ("", "0")

_ACCOUNT_KEY_COLUMNS = ["bill_to_nbr", "source_system"]
_RECORD_KEY_COLUMNS = ["id", "record_type", "object_key"]
_X12_TYPE = "struct<x12_cd: string, x12_event_desc: string>"


def prepare_feed(
    feed: DataFrame,
    tokens: DataFrame,
    x12_codes: DataFrame | None = None,
    event_types: Collection[str] = ALL_EVENT_TYPES,
) -> DataFrame:
    """Validate records, join them to customers, and deduplicate shipments and invoices, keeping the latest.

    Adds ``event_type``, ``customer_id``, ``event_time`` (unless already present) and ``x12``, a struct with a
    milestone's X12 code and description. The struct is null when ``x12_codes`` has no row for the status.
    """
    customers = map_accounts_to_customers(tokens)
    hot_keys = _find_hot_accounts(feed)

    def get_valid_records(types: Collection[str]) -> DataFrame:
        validated_df = _validate_records(
            feed.where(has_event_type("object_key", types))
        )
        return join_lookup(
            validated_df.where(F.isnull("rejection")).drop("rejection"),
            customers,
            _ACCOUNT_KEY_COLUMNS,
            "inner",
            hot=hot_keys,
        )

    dfs, null_x12 = [], F.lit(None).cast(_X12_TYPE)
    if other_types := set(event_types) - {MILESTONE}:
        dfs.append(
            last_per_key(
                get_valid_records(other_types), _RECORD_KEY_COLUMNS, "input_seq"
            ).withColumn("x12", null_x12)
        )
    if MILESTONE in event_types and x12_codes is None:
        dfs.append(get_valid_records([MILESTONE]).withColumn("x12", null_x12))
    elif MILESTONE in event_types:
        dfs.append(
            join_lookup(
                get_valid_records([MILESTONE]),
                _build_x12_lookup(x12_codes),
                ["order_status"],
            )
        )
    prepared_df = reduce(DataFrame.unionByName, dfs)
    if "event_time" in prepared_df.columns:
        return prepared_df
    return prepared_df.withColumn("event_time", parse_time_text("event_date"))


def reconcile_record_counts(feed: DataFrame, tokens: DataFrame) -> DataFrame:
    """Count each extract's records by outcome, so that every input record is accounted for.

    ``fate`` is either the reason a record was dropped or the record types (OLD, NEW or both) left in its shipment file.
    """
    joined_df = join_lookup(
        _validate_records(feed),
        map_accounts_to_customers(tokens),
        _ACCOUNT_KEY_COLUMNS,
        hot=_find_hot_accounts(feed),
    )
    rejection = F.coalesce("rejection", F.when(F.isnull("customer_id"), "no_customer"))
    is_valid = rejection.isNull()
    is_milestone = F.col("event_type") == MILESTONE
    # Shipments and invoices are deduplicated by ID. Milestones are not deduplicated, so group them by file.
    group_key = F.when(
        is_valid, F.when(is_milestone, F.col("file_nbr")).otherwise(F.col("id"))
    )
    record_counts = joined_df.groupBy(
        "object_key",
        rejection.alias("rejection"),
        (is_valid & ~is_milestone).alias("keeps_one"),
        F.when(is_valid, F.col("record_type")).alias("side"),
        group_key.alias("rivals"),
    ).agg(
        F.count("*").alias("rows"),
        F.max_by(F.when(is_valid, F.col("file_nbr")), "input_seq").alias("file_nbr"),
    )

    superseded_count = F.when(F.col("keeps_one"), F.col("rows") - 1).otherwise(0)
    has_old = F.bool_or(F.col("side") == OLD)
    has_new = F.bool_or(F.col("side") == NEW)
    file_counts = record_counts.groupBy("object_key", "rejection", "file_nbr").agg(
        first_matching_label(
            {"paired": has_old & has_new, "old_only": has_old}, "new_only"
        ).alias("sides"),
        F.sum(F.col("rows") - superseded_count).alias("rows"),
        F.sum(superseded_count).alias("superseded"),
    )
    outcomes = F.stack(
        F.lit(2),
        F.coalesce("rejection", "sides"),
        "rows",
        F.lit("superseded"),
        "superseded",
    )
    return (
        file_counts.select("object_key", outcomes.alias("fate", "rows"))
        .where(F.col("rows") > 0)
        .groupBy("object_key", "fate")
        .agg(F.sum("rows").alias("row_count"))
    )


def map_accounts_to_customers(tokens: DataFrame) -> DataFrame:
    """Map each account and source system to a customer using its first stored token.

    If that token has no customer ID, the account is dropped even if a later token has one.
    """
    renamed_df = tokens.selectExpr(
        "cust_nbr AS bill_to_nbr", "source_system", "id AS customer_id", "token_seq"
    )
    first_tokens = first_per_key(renamed_df, _ACCOUNT_KEY_COLUMNS, "token_seq").drop(
        "token_seq"
    )
    return first_tokens.where(~F.col("customer_id").isin(*_MISSING_CUSTOMER_IDS))


def _find_hot_accounts(feed: DataFrame) -> HotKeys:
    return find_hot_keys(
        feed.fillna(MISSING_PLACEHOLDER, _ACCOUNT_KEY_COLUMNS),
        _ACCOUNT_KEY_COLUMNS,
        spread_by="input_seq",
    )


def _build_x12_lookup(x12_codes: DataFrame) -> DataFrame:
    by_status = x12_codes.groupBy(F.col("status_cd").alias("order_status"))
    return broadcast_if_tiny(
        by_status.agg(F.min_by(F.struct(*X12_FIELDS), "ref_seq").alias("x12"))
    )


def _validate_records(feed: DataFrame) -> DataFrame:
    """Add ``event_type`` and ``rejection`` (the first failed check that needs no lookup), then fill null fields."""
    event_type = F.col("event_type")
    rejection = first_matching_label(
        {
            "no_event_type": event_type.isNull(),
            "no_bill_to": is_null_or_empty("bill_to_nbr"),
            "excluded_system": (event_type == MILESTONE)
            & (F.col("source_system") == EXCLUDED_SYSTEM),
            "other_record_type": F.isnull("record_type")
            | ~F.col("record_type").isin(OLD, NEW),
        }
    )
    with_event_type = feed.drop("arrived_at").withColumn(
        "event_type", parse_event_type("object_key")
    )
    return with_event_type.withColumn("rejection", rejection).fillna(
        MISSING_PLACEHOLDER, get_record_fields(feed)
    )
