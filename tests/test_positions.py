"""Tests comparing positional selection, sampling and alignment with plain Python results."""

from __future__ import annotations

from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from haulwire.operators.merges import reindex, outer_join_all
from haulwire.operators.positions import at_positions, number_rows
from haulwire.operators.sampling import stratified_sample
from haulwire.plans.groups import stratified_order_sample
from haulwire.sources.tables import create_literal_df
from tests.support import assert_same_rows, run_sql, collect_tuples


def test_positional_slices_match_python_slicing(spark):
    slices = [
        slice(*args)
        for args in product(
            [None, -9, -2, 0, 3, 9], [None, -9, -1, 0, 4, 9], [None, 2, -1, -3]
        )
    ]
    df = create_literal_df(
        spark, [(size, n) for size in (1, 4, 7) for n in range(size)], "size int, n int"
    )
    result_df = number_rows(df, ["n"], ["size"]).select(
        "size", "n", F.array(*map(at_positions, slices))
    )
    assert_same_rows(
        result_df,
        [
            (size, n, [n in range(size)[s] for s in slices])
            for size, n in collect_tuples(df)
        ],
    )


def test_stratified_sample_is_exact_nested_and_independent_of_partitioning(
    spark, either_size
):
    df = spark.range(1000).selectExpr(
        "id", "CASE WHEN id < 5 THEN 'rare' WHEN id < 700 THEN 'common' END AS kind"
    )

    def draw_sample(fraction: float, seed: int = 1, source=df) -> set[tuple]:
        return set(
            collect_tuples(stratified_sample(source, ["kind"], fraction, "id", seed))
        )

    half_sample = draw_sample(0.5)
    assert Counter(row[1:] for row in half_sample) == {
        ("rare", 5): 2,
        ("common", 695): 348,
        (None, 300): 150,
    }
    assert (
        draw_sample(0.1)
        < half_sample
        == draw_sample(0.5, source=df.repartition(7))
        != draw_sample(0.5, seed=2)
    )
    assert 220 < sum(row[0] % 2 for row in half_sample) < 280


def test_order_sample_takes_ten_percent_of_each_service_level(spark, rough_tables):
    sample_counts_df = (
        stratified_order_sample(spark, str(rough_tables))
        .groupBy("service_level", "population")
        .count()
    )
    level_counts = collect_tuples(
        run_sql(
            "SELECT service_level, count(*) FROM shipment_header GROUP BY ALL",
            rough_tables,
        )
    )
    assert_same_rows(
        sample_counts_df,
        [(level, n, round(n * 0.1)) for level, n in level_counts if round(n * 0.1)],
    )


def test_reindex_fills_missing_rows_but_not_null_values(spark):
    df = create_literal_df(
        spark, [("a", None), (None, 2), ("unwanted", 3)], "key string, n int"
    )
    index_df = create_literal_df(
        spark, [("a",), (None,), ("new",), ("new",)], "key string"
    )
    assert_same_rows(
        reindex(df, index_df, n=0), [("a", None), (None, 2), ("new", 0), ("new", 0)]
    )


def test_outer_join_all_rejects_overlapping_value_columns(spark):
    df = spark.range(1).withColumn("n", F.lit(1))
    with pytest.raises(ValueError, match="share no column"):
        outer_join_all([df, df], ["id"])
