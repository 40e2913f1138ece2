"""Test expanding statistics and non-uniform gradients against NumPy, with groups unsplit and split into blocks."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from haulwire.operators.blocks import MIN_BLOCK_ROWS_SETTING
from haulwire.operators.expanding import (
    _carry_in_values,
    expanding_quantile,
    expanding_shape,
    kth_smallest,
)
from haulwire.operators.rolling import convolution
from haulwire.operators.sequences import slope
from haulwire.operators.series import Series
from haulwire.sources.tables import create_literal_df
from tests.support import LARGE_INPUT_SETTINGS, assert_same_rows, settings


def make_series(spark, groups: dict) -> Series:
    rows = [
        (key, index, value)
        for key, values in groups.items()
        for index, value in enumerate(values)
    ]
    return Series(
        create_literal_df(spark, rows, "key string, at int, x double"), ["key"], ["at"]
    )


@given(
    st.lists(st.tuples(st.integers(-5, 5), st.integers(1, 3)), min_size=1), st.data()
)
def test_kth_smallest_of_any_range(items, data):
    start = data.draw(st.integers(0, len(items) - 1))
    end = data.draw(st.integers(start + 1, len(items)))
    expected = sorted(value for value, count in items[start:end] for _ in range(count))
    values, counts = np.array(items).T
    actual = kth_smallest(
        values, counts, np.array([start]), np.array([end]), np.arange(len(expected))
    )
    assert actual.tolist() == expected


@pytest.mark.parametrize(
    ("share", "method"),
    [
        ("1/2", "linear"),
        ("7/8", "nearest"),
        ("1/4", "higher"),
        ("0", "lower"),
        ("1", "midpoint"),
    ],
)
def test_expanding_quantile_matches_numpy(spark, either_size, share, method):
    rng = random.Random(3)
    groups = {
        "noisy": [rng.choice([None, 7.0, rng.gauss(0, 9)]) for _ in range(500)],
        "rising, then silent, then falling": [
            *range(200),
            *[None] * 150,
            *range(0, -200, -1),
        ],
        None: [None, 2.0],
    }
    expected = []
    for key, values in groups.items():
        for index in range(len(values)):
            non_null = [value for value in values[: index + 1] if value is not None]
            expected.append(
                (
                    key,
                    index,
                    (
                        float(
                            np.quantile(non_null, float(Fraction(share)), method=method)
                        )
                        if non_null
                        else None
                    ),
                )
            )
    actual_df = expanding_quantile(
        make_series(spark, groups), F.col("x"), Fraction(share), "quantile", method
    )
    assert_same_rows(actual_df.drop("x"), expected)


def test_carry_in_values_do_not_replicate_full_history_per_block(spark):
    df = spark.range(40_000).selectExpr("'hot' AS key", "id", "double(hash(id)) AS x")
    with settings(
        spark, {MIN_BLOCK_ROWS_SETTING: "2", "spark.sql.shuffle.partitions": "32"}
    ):
        with settings(spark, LARGE_INPUT_SETTINGS):
            series = Series(df, ["key"], ["id"])
        weighted_df = series.cut_rows.withColumns(
            {"_value": F.col("x"), "_copies": F.lit(1)}
        )
        assert (
            _carry_in_values(weighted_df, series.keys, [Fraction(1, 2)]).count()
            < 4 * 40_000
        )


def test_skewness_and_kurtosis_are_null_for_constants_and_stable_for_large_mean(
    spark, either_size
):
    groups = {
        "flat": [0.1] * 40,
        "low": [None, *[0.0, 0.0, 0.0, 4.0] * 10],
        "high": [None, *[1e6, 1e6, 1e6, 1e6 + 4] * 10],
    }
    stats_df = expanding_shape(make_series(spark, groups), F.col("x")).drop("x")
    constant_df, low_mean_df, high_mean_df = (
        stats_df.where(F.col("key") == key).drop("key") for key in groups
    )
    assert_same_rows(
        constant_df, [(index, index + 1, None, None) for index in range(40)]
    )
    assert_same_rows(
        low_mean_df.where("at <= 4 AND n <> 3"),
        [(0, 0, None, None), (1, 1, None, None), (2, 2, None, None), (4, 4, 2.0, 4.0)],
    )
    assert_same_rows(high_mean_df, low_mean_df.toArrow())


@pytest.mark.parametrize(
    "kernel", [[1.0], [1.0, -2.0], [0.5, 0.3, 0.2], [1.0, 2.0, 3.0, 4.0]]
)
def test_centered_convolution_and_non_uniform_gradient_match_numpy(
    spark, as_if_large, kernel
):
    values = [float(n * n % 11) for n in range(30)]
    coordinates = [n * n for n in range(30)]
    actual_df = make_series(spark, {"a": values}).with_columns(
        convolved=convolution("x", kernel), slope=slope(F.col("x"), F.col("at") ** 2)
    )
    expected = zip(
        range(30),
        np.convolve(values, kernel, "same").tolist(),
        np.gradient(values, coordinates).tolist(),
    )
    assert_same_rows(actual_df.drop("key", "x"), expected)
