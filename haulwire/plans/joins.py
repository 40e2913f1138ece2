"""Merges, as-of and interval joins, alignment and set operations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwire.functions.clock import parse_time_text, parse_nullable_timestamp, utc_date
from haulwire.functions.numbers import finite, nan_to_null
from haulwire.milestones.records import flatten_changes
from haulwire.milestones.reports import status_periods
from haulwire.operators import intervals, merges
from haulwire.operators.asof import (
    AsofMatch,
    AsofPosition,
    asof_join,
    interval_lookup,
    interpolate_curve,
)
from haulwire.operators.sets import compare_tables, set_operations, stack_tables
from haulwire.operators.sizing import materialize_if_large
from haulwire.plans.orders import ACCOUNT_KEY, ORDER_KEY, ORDERED_AT, read_orders
from haulwire.sources.tables import read_table


def null_safe_outer_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outer-join feed accounts to the token table to show which accounts have tokens and which tokens are unused."""
    join_keys = [ACCOUNT_KEY, "source_system"]
    accounts = (
        read_table(spark, tables_dir, "diff_feed")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("feed_rows"))
    )
    tokens = read_table(spark, tables_dir, "api_token").withColumnsRenamed(
        {"cust_nbr": ACCOUNT_KEY, "id": "customer_id"}
    )
    return merges.merge(
        materialize_if_large(accounts),
        tokens,
        join_keys,
        "outer",
        indicator="merge_side",
    )


def join_cardinality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each lookup relation is one-to-one or has duplicate keys, and the row count of its join."""

    def read_join_keys(table: str, *columns: str) -> DataFrame:
        return read_table(spark, tables_dir, table).select(*columns)

    relations = {
        "header_address": (
            read_join_keys("shipment_header", ORDER_KEY),
            read_join_keys("shipment_addresses", "fk_order_no"),
        ),
        "header_entitlement": (
            read_join_keys("shipment_header", "housebill"),
            read_join_keys("entitlements", "house_bill_number"),
        ),
        "feed_token": (
            read_join_keys("diff_feed", ACCOUNT_KEY, "source_system"),
            read_join_keys("api_token", "cust_nbr", "source_system"),
        ),
        "subscription_topic": (
            read_join_keys("subscriptions", "event_type"),
            read_join_keys("event_topics", "event_type"),
        ),
    }
    return stack_tables(
        {
            name: merges.profile_join_cardinality(*sides)
            for name, sides in relations.items()
        },
        "relation",
    )


def account_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return total charges and order, feed record and token counts for every account in any of the three tables."""
    orders, feed, tokens = (
        read_table(spark, tables_dir, name)
        for name in ("shipment_header", "diff_feed", "api_token")
    )
    totals = [
        orders.groupBy(ACCOUNT_KEY).agg(
            F.count("*").alias("orders"), F.sum("charges").alias("charges")
        ),
        feed.groupBy(ACCOUNT_KEY).agg(F.count("*").alias("feed_records")),
        tokens.groupBy(F.col("cust_nbr").alias(ACCOUNT_KEY)).agg(
            F.count("*").alias("tokens")
        ),
    ]
    return merges.outer_join_all(totals, [ACCOUNT_KEY])


def order_milestone_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count change records for each order in the header table, with 0 for orders absent from the change stream."""
    changes_by_order = flatten_changes(
        read_table(spark, tables_dir, "milestone_changes")
    ).groupBy(F.col("fk_order_no").alias(ORDER_KEY))
    counts = changes_by_order.agg(
        F.count_distinct("sequence_no").alias("records"),
        F.max("event_time").alias("latest_event"),
    )
    return merges.reindex(counts, read_orders(spark, tables_dir, ORDER_KEY), records=0)


def ordered_merge_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each account's daily order and delivery counts by date, forward-filling the gaps."""
    orders = read_orders(spark, tables_dir, ACCOUNT_KEY, ORDERED_AT, "delivered_at")

    def count_by_day(time_column: str, output_column: str) -> DataFrame:
        activity_df = orders.select(
            ACCOUNT_KEY, utc_date(time_column).alias("activity_day")
        ).dropna()
        return activity_df.groupBy(ACCOUNT_KEY, "activity_day").agg(
            F.count("*").alias(output_column)
        )

    daily_counts = count_by_day(ORDERED_AT, "ordered_count"), count_by_day(
        "delivered_at", "delivered_count"
    )
    return merges.merge_ordered(*daily_counts, [ACCOUNT_KEY], "activity_day")


def asof_join_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As-of join each feed record to its account's previous, next and nearest order, with a one-week tolerance."""
    tolerance = timedelta(days=7)
    lookups = {
        "backward_order": AsofMatch("backward", tolerance=tolerance),
        "strict_backward_order": AsofMatch(
            "backward", exact=False, tolerance=tolerance
        ),
        "forward_order": AsofMatch("forward", tolerance=tolerance),
        "nearest_order": AsofMatch("nearest", tolerance=tolerance),
    }
    feed = read_table(spark, tables_dir, "diff_feed")
    records = feed.select(
        "input_seq", ACCOUNT_KEY, parse_time_text("event_date").alias("at")
    ).dropna(subset=["at"])
    orders = read_orders(spark, tables_dir, ORDER_KEY, ACCOUNT_KEY, ORDERED_AT)
    joined_df = asof_join(
        records,
        orders,
        "at",
        ORDERED_AT,
        lookups,
        by=[ACCOUNT_KEY],
        tie_break=ORDER_KEY,
    )
    return joined_df.select(
        "input_seq", *(F.col(name)[ORDER_KEY].alias(name) for name in lookups)
    )


def asof_lookup_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the cumulative order count and the last known order weight as of each milestone change."""
    lookups = {
        "orders_before": AsofPosition(),
        "orders_through": AsofPosition(exact=True),
        "last": AsofMatch(where=nan_to_null("weight_kg").isNotNull()),
    }
    changes = (
        read_table(spark, tables_dir, "milestone_changes")
        .select("sequence_no", "created_at")
        .distinct()
    )
    orders = read_orders(spark, tables_dir, ORDER_KEY, ORDERED_AT, "weight_kg")
    return asof_join(
        changes, orders, "created_at", ORDERED_AT, lookups, tie_break=ORDER_KEY
    ).select(
        "sequence_no",
        "orders_before",
        "orders_through",
        F.col("last")[ORDER_KEY].alias("last_order_no"),
        F.col("last.weight_kg").alias("last_weight_kg"),
    )


def status_at_promised_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each order's status at its ETA and that status's validity period; null before the first status."""
    order_etas = read_orders(
        spark,
        tables_dir,
        ORDER_KEY,
        parse_nullable_timestamp("eta_date_time").alias("promised_at"),
    ).dropna()
    periods = status_periods(
        read_table(spark, tables_dir, "milestone_changes")
    ).withColumnRenamed("fk_order_no", ORDER_KEY)
    joined_df = interval_lookup(
        order_etas, "promised_at", periods, "since", "until", "period", by=[ORDER_KEY]
    )
    return joined_df.select(
        ORDER_KEY, "promised_at", "period.status_code", "period.since", "period.until"
    )


def tariff_curve_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interpolate expected charges for each order's weight from its service level's means per 50 kg band."""
    columns = (
        "service_level",
        finite("weight_kg").alias("weight"),
        F.col("charges").cast("double"),
    )
    orders = read_orders(spark, tables_dir, ORDER_KEY, *columns).dropna(
        subset=["service_level", "weight"]
    )
    weight_bands = orders.dropna().groupBy(
        "service_level", F.floor(F.col("weight") / 50).alias("band")
    )
    curve = materialize_if_large(
        weight_bands.agg(F.avg("weight").alias("x"), F.avg("charges").alias("y"))
    )
    interpolated_df = interpolate_curve(
        orders.drop("charges"),
        "weight",
        curve,
        "x",
        "y",
        "usual_charges",
        by=["service_level"],
    )
    return interpolated_df.drop("weight")


def snapshot_equality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the first and last snapshots for equality per subject and count the rows found in only one of them."""
    snapshots = _get_first_and_last_snapshots(
        read_table(spark, tables_dir, "warehouse_snapshots")
    )
    return compare_tables(*snapshots, ["subject"]).withColumnRenamed(
        "only_in_second", "only_in_last"
    )


def snapshot_align_combine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align charges from the first and last snapshots and return the patched, updated, difference and max values."""
    snapshots_df = read_table(spark, tables_dir, "warehouse_snapshots")
    join_keys = ["subject", "id"]
    first_df, last_df = (
        snapshot.dropna(subset=["id"])
        .groupBy(*join_keys)
        .agg(F.max("total_charges").alias("value"))
        for snapshot in _get_first_and_last_snapshots(snapshots_df)
    )
    first_value, last_value = merges.fill_one_sided_null(
        "left.value", "right.value", F.lit(0)
    )
    return merges.align(first_df, last_df, join_keys).select(
        *join_keys,
        F.col("left.value").alias("a_value"),
        F.col("right.value").alias("b_value"),
        merges.patched("value").alias("patched"),
        merges.updated("value").alias("updated"),
        (last_value - first_value).alias("difference"),
        F.greatest("left.value", "right.value").alias("larger"),
    )


def snapshot_cell_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every cell that differs between the two latest snapshots."""
    snapshots_df = read_table(spark, tables_dir, "warehouse_snapshots")
    latest_date_rows = (
        snapshots_df.select("snapshot_date")
        .distinct()
        .orderBy(F.desc("snapshot_date"))
        .take(2)
    )
    latest_dates = [row.snapshot_date for row in latest_date_rows]
    new_df, old_df = (
        snapshots_df.where(F.col("snapshot_date").isin(dates) & F.isnotnull("id")).drop(
            "snapshot_date"
        )
        for dates in (latest_dates[:1], latest_dates[1:])
    )
    return merges.compare_cells(old_df, new_df, ["subject", "id"])


def interval_point_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the count, total charges and oldest order of the shipments in transit at each extract's arrival time."""
    arrivals = read_table(spark, tables_dir, "diff_feed")
    orders = read_orders(
        spark, tables_dir, ORDER_KEY, ORDERED_AT, "delivered_at", "charges"
    )
    in_transit_df = intervals.intervals_at_points(
        arrivals, "arrived_at", orders, ORDERED_AT, "delivered_at", ORDER_KEY, "charges"
    )
    return in_transit_df.toDF(
        "arrived_at", "in_transit", "charges_in_transit", "oldest_order"
    )


def interval_overlap_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each shipment, count the account's other shipments with an overlapping transit interval."""
    orders = read_orders(
        spark, tables_dir, ORDER_KEY, ACCOUNT_KEY, ORDERED_AT, "delivered_at"
    ).dropna()
    return intervals.overlap_counts(
        orders, [ACCOUNT_KEY], ORDERED_AT, "delivered_at", ORDER_KEY
    )


def key_set_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the union, intersection and both set differences of the housebills in orders and entitlements."""
    entitled_housebills = read_table(spark, tables_dir, "entitlements").select(
        "house_bill_number"
    )
    return set_operations(
        read_orders(spark, tables_dir, "housebill"), entitled_housebills
    )


def _get_first_and_last_snapshots(snapshots_df: DataFrame) -> list[DataFrame]:
    date_bounds = snapshots_df.agg(
        F.min("snapshot_date"), F.max("snapshot_date")
    ).first()
    return [
        snapshots_df.where(F.col("snapshot_date") == snapshot_date).drop(
            "snapshot_date"
        )
        for snapshot_date in date_bounds
    ]
