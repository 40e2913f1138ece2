"""Build and validate the 21-field milestone tracking payload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.functions.clock import NULL_TIMESTAMP_SENTINEL
from haulwire.functions.columns import first_matching_label, is_null_or_empty
from haulwire.milestones.orders import OrderLookups
from haulwire.milestones.statuses import SHIPPER_STOP
from haulwire.operators.hot_keys import NO_HOT_KEYS, HotKeys, find_hot_keys
from haulwire.operators.lookups import join_lookup

DEFAULT_RETAILER = "dell"
LOCATIONS = ("origin", "dest", "event")

# Maps the suffix of each payload location field to its source address column.
LOCATION_FIELDS = {
    "City": "city",
    "State": "state_cd",
    "Zip": "zip",
    "CountryCode": "country_cd",
}


def find_hot_orders(records: DataFrame) -> HotKeys:
    """Find the hot order keys that would skew the join between ``records`` and the order lookups."""
    return find_hot_keys(records, ["fk_order_no"], spread_by="sequence_no")


def build_valid_payloads(
    records: DataFrame,
    lookups: OrderLookups,
    retailer: str = DEFAULT_RETAILER,
    busy: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Return ``sequence_no`` and the payload fields for each processable record with a fully populated payload."""
    enriched = _with_payload(
        join_lookup(records, lookups.orders(), ["fk_order_no"], "inner", hot=busy),
        retailer,
    )
    return enriched.where(F.isnull("reason")).select("sequence_no", "payload.*")


def validate_records(
    records: DataFrame,
    entitled_orders: DataFrame,
    retailer: str = DEFAULT_RETAILER,
    busy: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Add ``payload``, ``customers``, failure ``reason`` (if any) and ``invalid_fields`` to each processable record."""
    enriched = _with_payload(
        join_lookup(records, entitled_orders, ["fk_order_no"], hot=busy), retailer
    )
    reason = F.coalesce("reason", F.when(F.isnull("is_entitled"), "no_customer"))
    invalid_fields = F.when(
        F.col("reason") == "invalid_payload", F.col("blank_fields")
    ).otherwise(F.array())
    return enriched.select(
        *records.columns,
        "payload",
        "customers",
        reason.alias("reason"),
        invalid_fields.alias("invalid_fields"),
    )


def _with_payload(records_with_orders: DataFrame, retailer: str) -> DataFrame:
    fields = _payload_fields(retailer)
    blank_fields_sql = ", ".join(
        f"IF(payload.{name} <> '', NULL, '{name}')" for name in sorted(fields)
    )
    # The event location copies the origin or destination, so it is never the only blank location.
    all_populated_sql = " AND ".join(
        f"payload.{name} <> ''" for name in fields if not name.startswith("event")
    )
    reason = first_matching_label(
        {
            "missing_order_no": is_null_or_empty("fk_order_no"),
            "missing_header": F.isnull("has_header"),
            "missing_mandatory": (
                is_null_or_empty("event_date_time")
                | is_null_or_empty("housebill")
                | F.isnull("shipper")
                | F.isnull("consignee")
            ),
            "invalid_payload": F.expr(f"({all_populated_sql}) IS NOT TRUE"),
        }
    )
    return (
        records_with_orders.withColumn(
            "payload", F.struct(*(value.alias(name) for name, value in fields.items()))
        )
        .withColumn("blank_fields", F.expr(f"array_compact(array({blank_fields_sql}))"))
        .withColumn("reason", reason)
    )


def _payload_fields(retailer: str) -> dict[str, Column]:
    shipper = F.col("shipper")
    consignee = F.col("consignee")
    eta = F.col("eta_date_time")
    stop = F.when(F.col("stop_sequence") == SHIPPER_STOP, shipper).otherwise(consignee)
    return {
        "id": F.col("uuid"),
        "trackingNo": F.col("housebill"),
        "carrier": shipper["company_name"],
        "statusCode": F.col("status_code"),
        "lastUpdateDate": F.col("event_date_time"),
        "estimatedDeliveryDate": F.when(eta == NULL_TIMESTAMP_SENTINEL, "NA").otherwise(
            eta
        ),
        "identifier": F.lit("NA"),
        "statusDescription": F.col("description"),
        "retailerMoniker": F.lit(retailer),
        **{
            f"origin{suffix}": shipper[name] for suffix, name in LOCATION_FIELDS.items()
        },
        **{
            f"dest{suffix}": consignee[name] for suffix, name in LOCATION_FIELDS.items()
        },
        **{
            f"event{suffix}": F.coalesce(stop[name], F.lit("Unknown"))
            for suffix, name in LOCATION_FIELDS.items()
        },
    }
