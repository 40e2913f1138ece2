"""Tests for cached order lookups in micro-batches: the rows returned and the files read."""

from __future__ import annotations

from functools import partial

import pytest

from haulwire.milestones.orders import OrderLookupCache, OrderLookups
from haulwire.operators import lookups
from haulwire.sources.storage import (
    Folder,
    MaterializedTable,
    get_shared_root,
    work_scope,
)
from haulwire.sources.tables import create_literal_df, tables_version
from tests.support import make_table, collect_tuples


@pytest.mark.parametrize("listed_keys", [lookups.MAX_LISTED_KEYS, 1])
def test_cache_is_reused_until_source_tables_change(
    spark, tmp_path, as_if_large, monkeypatch, listed_keys
):
    def append_rows(table_name, *rows):
        make_table(spark, table_name, *rows).coalesce(1).write.parquet(
            f"{tmp_path}/{table_name}.parquet", mode="append"
        )

    def run_micro_batch():
        with work_scope():
            orders_df = cache.orders_of(
                create_literal_df(
                    spark, [("1",), ("2",), ("9",), (None,)], "fk_order_no string"
                )
            )
            return sorted(
                collect_tuples(
                    orders_df.select("fk_order_no", "shipper.city", "customers")
                )
            ), set(orders_df.inputFiles())

    monkeypatch.setattr(lookups, "MAX_LISTED_KEYS", listed_keys)
    append_rows(
        "shipment_header",
        *({"pk_order_no": order_no, "housebill": f"H{order_no}"} for order_no in "123"),
    )
    append_rows(
        "shipment_addresses",
        {
            "address_seq": 1,
            "address_type": "shipper",
            "fk_order_no": "1",
            "city": "Austin",
        },
    )
    append_rows("entitlements", {"house_bill_number": "H1", "customer_id": "a"})
    cache = OrderLookupCache(partial(OrderLookups.read, spark, str(tmp_path)))

    (first_rows, _), (second_rows, cached_files), (third_rows, reread_files) = (
        run_micro_batch(),
        run_micro_batch(),
        run_micro_batch(),
    )
    assert (
        first_rows
        == second_rows
        == third_rows
        == [("1", "Austin", ["a"]), ("2", None, None)]
    )
    assert cached_files and reread_files == cached_files
    assert not any(str(tmp_path) in file for file in cached_files)

    append_rows("entitlements", {"house_bill_number": "H2", "customer_id": "b"})
    assert (
        run_micro_batch()[0]
        == run_micro_batch()[0]
        == [("1", "Austin", ["a"]), ("2", None, ["b"])]
    )


def test_overwriting_file_in_place_changes_table_version(spark, tmp_path):
    get_version = partial(tables_version, spark, str(tmp_path), "entitlements")
    (tmp_path / "entitlements.parquet").write_bytes(b"old")
    initial_version = get_version()
    assert get_version() == initial_version
    (tmp_path / "entitlements.parquet").write_bytes(b"newer")
    assert get_version() != initial_version


def test_materialized_table_outlives_work_scope_and_is_deleted_on_replace(spark):
    shared_dir = Folder(spark, get_shared_root(spark))
    table = MaterializedTable()
    initial_names = set(shared_dir.names())
    for size in (1, 2):
        with work_scope():
            materialized_df = table.replace(spark.range(size))
        assert materialized_df.count() == size
    assert len(set(shared_dir.names()) - initial_names) == 1
