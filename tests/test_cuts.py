"""Tests for finding the split points of a large table in a single pass."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from haulwire.operators.blocks import (
    BLOCK,
    MIN_BLOCK_ROWS_SETTING,
    UNSPLIT,
    find_split_points,
)
from haulwire.operators.sizing import SMALL_INPUT_SETTING
from tests.support import settings, collect_tuples


@pytest.fixture(autouse=True)
def blocks_of_a_thousand(spark):
    with settings(spark, {SMALL_INPUT_SETTING: "0", MIN_BLOCK_ROWS_SETTING: "1000"}):
        yield


def test_splits_hot_key_into_balanced_contiguous_blocks_in_one_pass(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(60_000).selectExpr("IF(id % 3 = 0, -1, id) AS key", "id")
    split_points = find_split_points(
        df.mapInArrow(count_rows, df.schema), ["key"], ["id"]
    )
    assert rows_read.value == 60_000

    split_df = split_points.assign(df).where(F.col(BLOCK) != UNSPLIT)
    _, min_ids, max_ids, sizes = zip(
        *sorted(
            collect_tuples(
                split_df.groupBy(BLOCK).agg(F.min("id"), F.max("id"), F.count("*"))
            )
        )
    )
    assert sum(sizes) == 20_000 and max(sizes) < 5000
    assert all(
        max_id + 3 == next_min_id for max_id, next_min_id in zip(max_ids, min_ids[1:])
    )


@pytest.mark.parametrize("size", [0, 1, 30, 300])
def test_preserves_row_order_with_fewer_samples_than_tasks(spark, size):
    df = spark.range(size)
    assignments = collect_tuples(
        find_split_points(df, [], ["id"]).assign(df).select(BLOCK, "id")
    )
    assert [row_id for _, row_id in sorted(assignments)] == list(range(size))
