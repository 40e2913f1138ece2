"""Series results must not depend on block boundaries, and block sizes must stay bounded under key skew."""

from __future__ import annotations

import random
import statistics
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulwire.operators import measures
from haulwire.operators.blocks import BLOCK, SPLIT_GROUP
from haulwire.operators.lookups import with_group_aggregates
from haulwire.operators.measures import Extent, over_rows, shifted
from haulwire.operators.scans import (
    FiniteStateCounter,
    prefix_combine,
    scan,
    run_state_machine,
)
from haulwire.operators.series import Series
from haulwire.sources.tables import create_literal_df
from tests.support import assert_same_rows, settings, collect_tuples


@pytest.fixture(scope="module")
def groups() -> list[list[tuple]]:
    """Return two large groups (one with a null key) and many small ones, with long runs of null values."""
    rng = random.Random(1)
    keys = ["hot"] * 150 + [None] * 60 + [f"k{index // 3}" for index in range(45)]
    rows = [
        (key, at, None if at % 50 < 20 else rng.randint(-9, 9))
        for at, key in enumerate(keys)
    ]
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


@pytest.fixture
def series(spark, groups, either_size) -> Series:
    df = create_literal_df(
        spark,
        [row for group in groups for row in group],
        "key string, at int, value bigint",
    )
    return Series(df, ["key"], ["at"])


def present(rows: list[tuple]) -> list[int]:
    return [value for *_, value in rows if value is not None]


@pytest.mark.parametrize("extent", Extent)
def test_running_measures(series, groups, extent):
    measure_classes = {
        name: getattr(measures, name)
        for name in ("Count", "Sum", "Min", "Max", "Nearest", "Spread")
    }
    actual = series.with_columns(
        **{name: cls("value", extent) for name, cls in measure_classes.items()}
    )

    expected = []
    for group in groups:
        for index, row in enumerate(group):
            frames = {
                Extent.THROUGH: group[: index + 1],
                Extent.BEFORE: group[:index],
                Extent.ONWARD: group[index:][::-1],
                Extent.AFTER: group[index + 1 :][::-1],
                Extent.ALL: group,
            }
            values = present(frames[extent])
            if values:
                sum_sq_dev = float(statistics.pvariance(values) * len(values))
                expected.append(
                    (
                        row[1],
                        len(values),
                        sum(values),
                        min(values),
                        max(values),
                        values[-1],
                        sum_sq_dev,
                    )
                )
            else:
                expected.append((row[1], 0, *[None] * 5))
    assert_same_rows(
        actual.select("at", "Count", "Sum", "Min", "Max", "Nearest", "Spread.squares"),
        expected,
    )


def test_window_frames_can_exceed_block_size(series, groups):
    actual = series.with_columns(
        near=over_rows(F.sum("value"), -30, 17),
        back=shifted("at", 25),
        on=shifted("at", -1, 0),
    )
    expected = [
        (
            *row,
            (
                sum(values)
                if (values := present(group[max(index - 30, 0) : index + 18]))
                else None
            ),
            group[index - 25][1] if index >= 25 else None,
            group[index + 1][1] if index + 1 < len(group) else 0,
        )
        for group in groups
        for index, row in enumerate(group)
    ]
    assert_same_rows(actual, expected)


def test_scan_computes_linear_recurrence(spark, series, groups):
    def compose(earlier, later):
        return np.column_stack(
            [earlier[:, 0] * later[:, 0], earlier[:, 1] * later[:, 0] + later[:, 1]]
        )

    actual = scan(series, "state", F.array(F.lit(0.5), "at"), compose).select(
        "at", F.col("state")[1]
    )
    expected = [
        (row[1], state)
        for group in groups
        for row, state in zip(
            group,
            accumulate((float(at) for _, at, _ in group), lambda acc, x: acc / 2 + x),
        )
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(actual, expected)


def test_state_machine_handles_non_converging_states(series, groups):
    def transition(state, value):
        return (state + (value or 0)) % 5, state

    expected = []
    for group in groups:
        state = total = 0
        for row in group:
            state, increment = transition(state, row[2])
            total += increment
            expected.append((*row, total))
    assert_same_rows(
        run_state_machine(
            series, "total", F.col("value"), FiniteStateCounter(transition, 5)
        ),
        expected,
    )


@pytest.mark.parametrize("size", range(1, 20))
def test_prefix_combine_resets_at_each_segment(size):
    segment_starts = np.arange(size) % 7 == 0
    counts = prefix_combine(np.ones((size, 1)), segment_starts, np.add)
    assert counts.ravel().tolist() == [index % 7 + 1 for index in range(size)]


def test_only_hot_key_is_split_and_blocks_are_balanced(spark, as_if_large):
    df = spark.range(90_000).select(
        "id",
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000).alias("key"),
    )
    blocks = collect_tuples(
        Series(df, ["key"], ["id"]).rows.groupBy("key", SPLIT_GROUP, BLOCK).count()
    )
    assert {key for key, split_group, _, _ in blocks if split_group is not None} == {-1}
    assert max(size for *_, size in blocks) < 90_000 / 10


def test_series_without_keys_is_always_split_into_blocks(spark):
    assert (
        Series(spark.range(1000), [], ["id"]).rows.select(BLOCK).distinct().count() >= 6
    )


def test_block_boundaries_distinguish_edge_case_values(spark, as_if_large):
    keys = [float("nan"), float("inf"), 0.1 + 0.2, 0.3, None]
    df = create_literal_df(
        spark,
        [(key, f'"{n:02}\\😀') for key in keys for n in range(30)],
        "key double, at string",
    )
    numbered_df = Series(df, ["key"], ["at"]).with_columns(place=measures.count_rows())
    assert all(
        int(at[1:3]) + 1 == row_number
        for _, at, row_number in collect_tuples(numbered_df)
    )


def test_empty_series_returns_no_rows(spark, either_size):
    assert (
        Series(spark.range(0), [], ["id"])
        .with_columns(total=measures.Sum("id"))
        .count()
        == 0
    )


def test_group_aggregates_support_aqe_skew_join(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    df = spark.range(50_000).select(
        "id", F.when(F.col("id") % 4 > 0, -1).otherwise(F.col("id")).alias("key")
    )
    with settings(spark, skew_join_conf):
        joined_df = with_group_aggregates(
            df, ["key"], spread_by="id", first=F.min("id")
        )
        assert len(joined_df.collect()) == 50_000
        assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
