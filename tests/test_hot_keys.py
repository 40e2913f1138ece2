"""Tests that salting distributes a hot join key across tasks without changing the result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from haulwire.operators.hot_keys import find_hot_keys
from haulwire.operators.lookups import MAX_LISTED_KEYS, join_lookup, filter_by_keys
from haulwire.operators.merges import merge
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_same_rows,
    settings,
    collect_tuples,
)

SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows share one key, a third have a null key, the rest are unique."""
    return spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key"
    )


@pytest.fixture
def lookup(spark):
    rows = [("hot", 1), ("hot", 2), (None, 3), ("4", 4), ("unused", 5)]
    return spark.createDataFrame(rows, "key string, value int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_join_matches_unsalted_join(
    skewed, lookup, as_if_large, how, match_nulls
):
    hot_keys = find_hot_keys(skewed, ["key"], spread_by="id")
    assert sum(map(len, hot_keys.hashes_by_pieces.values())) == 2
    expected = collect_tuples(
        join_lookup(skewed, lookup, ["key"], how, match_nulls=match_nulls)
    )
    assert_same_rows(
        join_lookup(
            skewed, lookup, ["key"], how, match_nulls=match_nulls, hot=hot_keys
        ),
        expected,
    )


def test_salting_splits_hot_key_across_partitions(spark, skewed, lookup, as_if_large):
    def get_max_partition_size(**join_kwargs) -> int:
        joined_df = join_lookup(
            skewed, lookup.dropDuplicates(["key"]), ["key"], **join_kwargs
        )
        partitions_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("rows"), F.max("value")
        )
        return max(partition.rows for partition in partitions_df.collect())

    with settings(spark, SHUFFLE_JOIN_SETTINGS):
        assert get_max_partition_size() >= 3000
        assert (
            get_max_partition_size(hot=find_hot_keys(skewed, ["key"], spread_by="id"))
            < 1800
        )


def test_uniform_empty_and_small_tables_have_no_hot_keys(spark, skewed):
    assert not find_hot_keys(skewed, ["key"], spread_by="id")
    with settings(spark, {"spark.haulwire.smallInputBytes": "0"}):
        assert not find_hot_keys(skewed, ["id"], spread_by="id")
        assert not find_hot_keys(skewed.where("id < 0"), ["key"], spread_by="id")


def test_salted_join_rejects_mismatched_key_types(spark, as_if_large):
    df = spark.range(100).selectExpr("id", "1L AS key")
    with pytest.raises(TypeError, match="same types"):
        join_lookup(
            df,
            df.selectExpr("int(key) AS key"),
            ["key"],
            hot=find_hot_keys(df, ["key"], spread_by="id"),
        )


@pytest.mark.parametrize("how", ["inner", "left", "right", "outer"])
def test_salted_merge_matches_unsalted_with_hot_keys_on_both_sides(spark, how):
    key_sql = "CASE id % 5 WHEN 0 THEN 'both' WHEN 1 THEN '{0}' WHEN 2 THEN string(id + {1}) WHEN 3 THEN '{2}' END AS key"
    left_df = spark.range(60).selectExpr(
        "id", key_sql.format("left only", 0, "mostly left")
    )
    right_df = spark.range(60).selectExpr("id", key_sql.format("right only", 30, "2"))
    expected = collect_tuples(merge(left_df, right_df, ["key"], how, indicator="side"))
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert_same_rows(
            merge(left_df, right_df, ["key"], how, indicator="side"), expected
        )


@pytest.mark.parametrize(
    ("count", "is_filter"),
    [(0, True), (MAX_LISTED_KEYS, True), (MAX_LISTED_KEYS + 1, False)],
)
def test_filter_by_keys_uses_join_only_above_key_limit(
    spark, as_if_large, count, is_filter
):
    result_df = filter_by_keys(
        spark.range(9000),
        "id",
        spark.range(0, 2 * count, 2).toDF("wanted"),
        spread_by="id",
    )
    assert_same_rows(result_df, [(n,) for n in range(0, 2 * count, 2)])
    assert (
        "Join" not in result_df._jdf.queryExecution().analyzed().toString()
    ) == is_filter
