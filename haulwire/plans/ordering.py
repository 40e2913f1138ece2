"""Ranking, row numbering, factorization, top-k reports and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwire.feed.model import FEED_FIELDS
from haulwire.functions.columns import all_matching_labels, all_of, nulls_last
from haulwire.operators import positions, ranks, sets
from haulwire.operators.measures import Min
from haulwire.operators.ranks import RankSpec
from haulwire.operators.reshape import category_code
from haulwire.operators.series import Series
from haulwire.operators.sizing import materialize_if_large
from haulwire.plans.orders import (
    ACCOUNT_KEY,
    ORDER_KEY,
    ORDERED_AT,
    SERVICE_LEVELS,
    read_account_orders,
    read_orders,
)
from haulwire.sources.tables import read_table


def rank_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank orders by charges within each service level, using every tie-breaking and null-ordering method."""
    rank_specs = {
        **{
            f"rank_{tie_method}": RankSpec(tie_method)
            for tie_method in ("min", "max", "average", "first", "dense")
        },
        "rank_pct": RankSpec(share=True),
        "rank_nulls_bottom": RankSpec(nulls="bottom"),
        "rank_nulls_top": RankSpec(nulls="top"),
    }
    orders = read_orders(
        spark, tables_dir, ORDER_KEY, "service_level", "charges"
    ).dropna(subset=["service_level"])
    return ranks.rank(orders, ["service_level"], "charges", ORDER_KEY, rank_specs).drop(
        "charges"
    )


def global_sort_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number all orders by fastest service level, then highest charges, and split them into 16 equal chunks."""
    service_code = category_code("service_level", SERVICE_LEVELS[::-1]).alias(
        "service_code"
    )
    orders = read_orders(spark, tables_dir, ORDER_KEY, service_code, "charges")
    sort_keys = [
        F.col("service_code") < 0,
        "service_code",
        *nulls_last(-F.col("charges")),
        ORDER_KEY,
    ]
    return (
        positions.number_rows(orders, sort_keys)
        .drop("charges")
        .withColumn("chunk_no", positions.chunk_index(16))
    )


def account_order_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each order's row number within its account and the slices, such as "last_two", that include it."""
    selections = {
        "first_two": slice(2),
        "last_two": slice(-2, None),
        "inner": slice(1, -1),
        "alternate_from_end": slice(None, None, -2),
        "third_or_third_last": [2, -3],
    }
    numbered = positions.number_rows(
        read_account_orders(spark, tables_dir), [ORDERED_AT, ORDER_KEY], [ACCOUNT_KEY]
    )
    matching_labels = all_matching_labels(
        {name: positions.at_positions(indexer) for name, indexer in selections.items()}
    )
    return numbered.select(
        ORDER_KEY, ACCOUNT_KEY, "row_no", matching_labels.alias("selections")
    )


def delivery_order_overtaking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair each account's n-th order with its n-th delivery to detect out-of-order deliveries."""

    def build_series(time_col: str) -> Series:
        return Series(
            read_orders(spark, tables_dir, ACCOUNT_KEY, time_col, ORDER_KEY).dropna(),
            [ACCOUNT_KEY],
            [time_col, ORDER_KEY],
        )

    placed = F.col("left")[ORDER_KEY]
    delivered = F.col("right")[ORDER_KEY]
    return positions.zip_by_position(
        build_series(ORDERED_AT), build_series("delivered_at")
    ).select(
        ACCOUNT_KEY,
        "row_no",
        placed.alias("placed"),
        delivered.alias("delivered"),
        (placed == delivered).alias("in_turn"),
    )


def top_k_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 100 orders by charges, including ties at the cutoff, and each account's top and bottom three."""
    orders = read_orders(spark, tables_dir, ORDER_KEY, ACCOUNT_KEY, "charges")
    selections = {
        "largest_overall": ranks.top_with_ties(orders, 100, "charges"),
        "largest_per_account": ranks.top_k_per_key(
            orders.dropna(), [ACCOUNT_KEY], 3, [F.desc("charges"), F.asc(ORDER_KEY)]
        ),
        "smallest_per_account": ranks.top_k_per_key(
            orders.dropna(), [ACCOUNT_KEY], 3, [F.asc("charges"), F.desc(ORDER_KEY)]
        ),
    }
    return sets.stack_tables(selections, "selection")


def factorize_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode shipment file numbers as dense integer codes, by first appearance and in sorted order."""
    feed = read_table(spark, tables_dir, "diff_feed").select("input_seq", "file_nbr")
    return ranks.factorize(feed, "file_nbr", "input_seq")


def lane_group_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each order a dense lane number, sorted by origin and destination, or -1 if either station is null."""
    station_cols = ["origin_station", "dest_station"]
    lane = F.when(
        all_of(map(F.isnotnull, station_cols)), F.struct(*station_cols)
    ).alias("lane")
    numbered = ranks.factorize(
        read_orders(spark, tables_dir, ORDER_KEY, *station_cols, lane),
        "lane",
        ORDER_KEY,
    )
    return numbered.selectExpr(
        ORDER_KEY, *station_cols, "sorted_code AS lane_no", "occurrences AS lane_orders"
    )


def duplicate_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag feed records that have an earlier duplicate, a later one or either, by id, record type and event date."""
    subset = ["id", "record_type", "event_date"]
    feed = read_table(spark, tables_dir, "diff_feed").select("input_seq", *subset)
    return sets.mark_duplicates(feed, subset, "input_seq").drop(*subset)


def duplicate_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate feed records with each keep policy (first, last and none) and union the results."""
    subset = ["id", "record_type", "event_date"]
    feed = read_table(spark, tables_dir, "diff_feed").select("input_seq", *subset)
    deduplicated = {
        keep: sets.drop_duplicates(feed, subset, "input_seq", keep)
        for keep in ("first", "last", "none")
    }
    return sets.stack_tables(deduplicated, "keep")


def row_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a 64-bit content hash for each feed record and find the first record with the same content."""
    feed = read_table(spark, tables_dir, "diff_feed")
    hashed = feed.select(
        "input_seq",
        sets.fingerprint(FEED_FIELDS).alias("fingerprint"),
        sets.content_key(FEED_FIELDS).alias("content"),
    )
    content_series = Series(materialize_if_large(hashed), ["content"], ["input_seq"])
    return content_series.with_columns(first_seq=Min("input_seq")).drop("content")
