"""Order lookups: shipment headers, shipper and consignee addresses, and customer entitlements."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwire.operators.hot_keys import find_hot_keys
from haulwire.operators.lookups import join_lookup, filter_by_keys
from haulwire.operators.reshape import collect_sorted_lists, unstack
from haulwire.operators.sizing import (
    estimate_input_bytes,
    is_small,
    materialize_if_large,
)
from haulwire.sources.storage import MaterializedTable
from haulwire.sources.tables import read_table, tables_version

SIDES = ("shipper", "consignee")
ADDRESS_FIELDS = ("company_name", "city", "state_cd", "zip", "country_cd")

_HEADER = ("pk_order_no", "housebill", "eta_date_time")


def get_order_addresses(addresses: DataFrame) -> DataFrame:
    """Return each order's first ``shipper`` and ``consignee`` address as structs, with an ``ambiguous`` flag."""
    return unstack(
        addresses,
        ["fk_order_no"],
        "address_type",
        SIDES,
        F.struct(*ADDRESS_FIELDS),
        order="address_seq",
    )


def get_housebill_customers(entitlements: DataFrame) -> DataFrame:
    """Return a sorted ``customers`` array per housebill, one entry per entitlement. Null IDs become empty strings."""
    customers = entitlements.select(
        "house_bill_number", F.coalesce("customer_id", F.lit("")).alias("customers")
    )
    return collect_sorted_lists(customers, ["house_bill_number"], "customers")


@dataclass(frozen=True)
class OrderLookups:
    """Lookup tables for a milestone's payload and entitled customers, with an optional ``version`` callback."""

    headers: DataFrame
    addresses: DataFrame
    entitlements: DataFrame
    version: Callable[[], int] | None = None

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> OrderLookups:
        """Read the lookup tables from ``tables_dir``."""
        table_names = ("shipment_header", "shipment_addresses", "entitlements")
        get_version = partial(tables_version, spark, tables_dir, *table_names)
        return cls(
            *(read_table(spark, tables_dir, name) for name in table_names), get_version
        )

    def narrowed_to(self, records: DataFrame) -> OrderLookups:
        """Filter the lookups to rows that ``records`` can match, so a micro-batch avoids processing the full tables."""
        order_keys = records.select("fk_order_no")
        headers = materialize_if_large(
            filter_by_keys(
                self.headers.select(*_HEADER), "pk_order_no", order_keys, spread_by=None
            )
        )
        return OrderLookups(
            headers,
            filter_by_keys(
                self.addresses, "fk_order_no", order_keys, spread_by="address_seq"
            ),
            filter_by_keys(
                self.entitlements,
                "house_bill_number",
                headers.select("housebill"),
                spread_by="customer_id",
            ),
        )

    def orders(self) -> DataFrame:
        """Return one row per header with its addresses, pre-joined so the skewed records need only one join."""
        headers = self.headers.selectExpr(
            "pk_order_no AS fk_order_no",
            "housebill",
            "eta_date_time",
            "true AS has_header",
        )
        return headers.join(
            get_order_addresses(self.addresses).drop("ambiguous"), "fk_order_no", "left"
        )

    def entitled_orders(self) -> DataFrame:
        """Return :meth:`orders` with ``is_entitled`` and the housebill's ``customers``, both null if not entitled.

        The customer arrays are only computed if they are used downstream.
        """
        customers = get_housebill_customers(self.entitlements).selectExpr(
            "house_bill_number AS housebill", "true AS is_entitled", "customers"
        )
        hot_housebills = find_hot_keys(
            self.headers, ["housebill"], spread_by="fk_order_no"
        )
        return join_lookup(self.orders(), customers, ["housebill"], hot=hot_housebills)


class OrderLookupCache:
    """Provides each micro-batch with up-to-date rows from :meth:`OrderLookups.entitled_orders`.

    When large tables are unchanged between consecutive micro-batches, they are joined, sorted by key and
    materialized, and later batches just filter that result. Tables that keep changing are filtered to each batch's
    keys instead, since the materialized join would never be reused.
    """

    def __init__(
        self, load_lookups: Callable[[], OrderLookups], *, with_customers: bool = True
    ) -> None:
        self._lookups = load_lookups
        self._with_customers = with_customers
        self._table = MaterializedTable()
        self._version: int | None = None
        self._prepared: DataFrame | None = None

    def orders_of(self, records: DataFrame) -> DataFrame:
        """Return at least the orders referenced by ``records``. The result is valid until the next call."""
        lookups = self._lookups()
        if self._stood_still(lookups):
            if self._prepared is None:
                self._prepared = self._table.replace(
                    materialize_if_large(self._joined(lookups)).orderBy("fk_order_no")
                )
            return filter_by_keys(
                self._prepared,
                "fk_order_no",
                records.select("fk_order_no"),
                spread_by=None,
            )
        self._prepared = None
        should_prefilter = estimate_input_bytes(records) < estimate_input_bytes(
            lookups.addresses
        )
        return self._joined(
            lookups.narrowed_to(records) if should_prefilter else lookups
        )

    def _stood_still(self, lookups: OrderLookups) -> bool:
        """Check if large tables are unchanged. Equal versions before and after listing confirm the version read."""
        if lookups.version is None or all(
            map(is_small, (lookups.headers, lookups.addresses, lookups.entitlements))
        ):
            return False
        previous_version, self._version = self._version, lookups.version()
        return previous_version == self._version

    def _joined(self, lookups: OrderLookups) -> DataFrame:
        orders = lookups.entitled_orders()
        return (
            orders
            if self._with_customers
            else orders.withColumn("customers", F.lit(None).cast("array<string>"))
        )
