"""Shared constants and helpers for reports on the order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulwire.functions.columns import ColumnOrName
from haulwire.operators.hot_keys import HotKeys, find_hot_keys
from haulwire.operators.series import Series
from haulwire.sources.tables import read_table

ORDER_KEY = "pk_order_no"
ACCOUNT_KEY = "bill_to_nbr"
ORDERED_AT = "ordered_at"

SERVICE_LEVELS = ("ECONOMY", "STANDARD", "EXPRESS", "OVERNIGHT")
MEASURES = ("pieces", "weight_kg", "volume_m3", "charges")


def read_orders(
    spark: SparkSession, tables_dir: str, *columns: ColumnOrName
) -> DataFrame:
    """Read the given columns from the order table."""
    return read_table(spark, tables_dir, "shipment_header").select(*columns)


def read_account_orders(
    spark: SparkSession, tables_dir: str, *columns: ColumnOrName
) -> DataFrame:
    """Read the order key, account, order time and given columns, dropping rows with a null account or order time."""
    return read_orders(
        spark, tables_dir, ORDER_KEY, ACCOUNT_KEY, ORDERED_AT, *columns
    ).dropna(subset=[ACCOUNT_KEY, ORDERED_AT])


def build_account_series(orders: DataFrame) -> Series:
    """Build a series of orders partitioned by account and sorted by order time, then order key."""
    return Series(orders, [ACCOUNT_KEY], [ORDERED_AT, ORDER_KEY])


def find_hot_accounts(orders: DataFrame) -> HotKeys:
    """Find the hot account keys that need skew handling when account-level aggregates are joined to orders."""
    return find_hot_keys(orders, [ACCOUNT_KEY], spread_by=ORDER_KEY)
