"""Reshaping, binning, cleaning and filtering."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwire.functions.json_text import with_string_members
from haulwire.functions.numbers import clip, finite, nan_to_null
from haulwire.milestones.orders import SIDES, get_order_addresses
from haulwire.milestones.payloads import LOCATION_FIELDS, LOCATIONS
from haulwire.milestones.records import flatten_changes
from haulwire.operators import reshape, selection
from haulwire.operators.binning import DataBins, cut
from haulwire.operators.sets import stack_tables
from haulwire.plans.orders import (
    MEASURES,
    ORDER_KEY,
    ORDERED_AT,
    SERVICE_LEVELS,
    read_orders,
)
from haulwire.sources.tables import read_table

ACCESSORIALS = ("LIFTGATE", "INSIDE", "RESIDENTIAL", "APPOINTMENT")
CHARGE_BANDS = (0, 50, 100, 250, 500, 1000)

AUDIT_CONDITIONS = (
    "charges BETWEEN :least AND :most",
    "service_level IS NULL OR service_level IN (:fast, :usual)",
    "time_of_day >= :evening OR time_of_day <= :noon",
    "before_last < :recent",
)
AUDIT_VALUES = MappingProxyType(
    {
        "least": 50,
        "most": 2000,
        "fast": "EXPRESS",
        "usual": "STANDARD",
        "evening": timedelta(hours=20),
        "noon": timedelta(hours=12),
        "recent": timedelta(days=180),
    }
)
AUDIT_COLUMNS = MappingProxyType(
    {
        "per_piece": "try_divide(double(charges), pieces)",
        "both_flags": "insured AND hazardous",
        "either_flag": "insured OR hazardous",
        "one_flag": "insured <> hazardous",
    }
)


def union_by_name_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union feed records, milestone changes and status changes into a single timeline."""
    change_exprs = [
        "sequence_no AS source_seq",
        "created_at AS seen_at",
        "fk_order_no AS order_no",
    ]
    feed_exprs = [
        "input_seq AS source_seq",
        "arrived_at AS seen_at",
        "file_nbr AS order_no",
        "order_status AS status_code",
    ]
    feed, milestones, statuses = (
        read_table(spark, tables_dir, name)
        for name in ("diff_feed", "milestone_changes", "event_status_changes")
    )
    sources = {
        "diff_feed": feed.selectExpr(*feed_exprs, "record_type"),
        "milestone_changes": flatten_changes(milestones).selectExpr(
            *change_exprs, "status_code"
        ),
        "event_status_changes": statuses.selectExpr(*change_exprs, "delivery_status"),
    }
    return stack_tables(sources, "source_table")


def melt_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivot the four order measures to long format, dropping null and NaN values."""
    id_cols = [ORDER_KEY, "service_level"]
    value_cols = {name: nan_to_null(name) for name in MEASURES}
    melted = reshape.melt(
        read_orders(spark, tables_dir, *id_cols, *MEASURES),
        id_cols,
        value_cols,
        "measure_name",
        "measure_value",
    )
    return melted.select(ORDER_KEY, "measure_name", "service_level", "measure_value")


def wide_to_long_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivot each stored payload into one row per location: origin, destination and event."""
    id_cols = ["sequence_no", "id"]
    records = (
        read_table(spark, tables_dir, "event_status_changes")
        .select(*id_cols, "payload")
        .distinct()
    )
    wide = with_string_members(
        records,
        "payload",
        [location + suffix for location in LOCATIONS for suffix in LOCATION_FIELDS],
    )
    locations = reshape.wide_to_long(wide, id_cols, LOCATIONS, LOCATION_FIELDS, "place")
    return locations.select("sequence_no", "place", "id", *LOCATION_FIELDS.values())


def unstack_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pivot shipper and consignee addresses to one row per order, flagging orders with multiple entries for either."""
    fields_by_suffix = {"name": "company_name", "city": "city", "zip": "zip"}
    address_exprs = (
        f"{side}.{field} AS {side}_{suffix}"
        for side in SIDES
        for suffix, field in fields_by_suffix.items()
    )
    addresses = get_order_addresses(read_table(spark, tables_dir, "shipment_addresses"))
    return addresses.selectExpr("fk_order_no", *address_exprs, "ambiguous")


def indicator_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot encode each order's service level and multi-hot encode its accessorials for use as model features."""
    level_cols = reshape.multi_hot_encode(
        F.array("service_level"),
        {f"level_{name.lower()}": name for name in SERVICE_LEVELS},
    )
    accessorial_cols = reshape.multi_hot_encode(
        F.split("accessorials", r"\|"),
        {f"has_{name.lower()}": name for name in ACCESSORIALS},
    )
    columns = {
        **level_cols,
        "level_missing": 1 - sum(level_cols.values()),
        **accessorial_cols,
    }
    return read_orders(
        spark,
        tables_dir,
        ORDER_KEY,
        *(column.alias(name) for name, column in columns.items()),
    )


def explode_piece_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explode orders into one row per weighed piece and one row per declared piece."""
    orders = read_orders(
        spark, tables_dir, ORDER_KEY, "housebill", "piece_weights", "pieces"
    )
    expansions = {
        "weighed": reshape.explode_array(
            orders, "piece_weights", "piece_no", "piece_kg"
        ),
        "declared": reshape.repeat_rows(orders, "pieces", "piece_no"),
    }
    return stack_tables(expansions, "expansion").select(
        ORDER_KEY, "expansion", "piece_no", "housebill", "piece_kg"
    )


def value_binning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bin each order's charges into tariff bands, ten equal-width bins and deciles."""
    orders = read_orders(spark, tables_dir, ORDER_KEY, "charges")
    bins = DataBins.fit(orders, "charges", 10)
    return orders.select(
        ORDER_KEY,
        cut("charges", CHARGE_BANDS).alias("band"),
        bins.equal_width().alias("width_bin"),
        bins.equal_count().alias("decile_bin"),
    )


def missing_value_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep orders with at least three non-null measures, then fill missing values and replace implausible ones."""
    non_null_measures = selection.non_null_values(
        [nan_to_null(name) for name in MEASURES]
    ).alias("present")
    orders = read_orders(
        spark, tables_dir, ORDER_KEY, "service_level", *MEASURES, non_null_measures
    ).where(F.size("present") >= 3)
    return orders.replace(
        {"express": "EXPRESS", "CHARTER": "OVERNIGHT"}, subset=["service_level"]
    ).select(
        ORDER_KEY,
        F.size("present").alias("present_count"),
        F.array_max("present").alias("row_max"),
        F.coalesce(F.nullifzero("pieces"), F.lit(1)).alias("clean_pieces"),
        clip(nan_to_null("weight_kg"), 1, 5000).alias("clean_weight"),
        F.zeroifnull(finite("volume_m3")).alias("clean_volume"),
        F.when(F.col("charges") >= 0, F.col("charges")).alias("clean_charges"),
        F.coalesce("service_level", F.lit("NA")).alias("clean_level"),
    )


def expression_filter(
    spark: SparkSession,
    tables_dir: str,
    *,
    conditions: Sequence[str] = AUDIT_CONDITIONS,
    columns: Mapping[str, str] = AUDIT_COLUMNS,
    values: Mapping[str, object] = AUDIT_VALUES,
) -> DataFrame:
    """Filter orders by SQL conditions and compute derived columns. The defaults select recent off-peak orders.

    In addition to the order columns, expressions can reference ``time_of_day``, ``after_first`` (time since the
    earliest order) and ``before_last`` (time until the latest order).
    """
    orders = selection.with_time_offsets(
        read_table(spark, tables_dir, "shipment_header"), ORDERED_AT
    )
    return selection.apply_sql_expressions(orders, conditions, columns, values).select(
        ORDER_KEY, *columns
    )
