"""Tests comparing splines, matrix factorizations and least-squares fits with dense NumPy solutions."""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulwire.operators import matrices, regression
from haulwire.operators.gaps import GAP_CHUNK_SIZE, interpolate_gaps_spline
from haulwire.operators.series import Series
from haulwire.plans import numerics, windows
from haulwire.plans.orders import SERVICE_LEVELS
from haulwire.sources.tables import create_literal_df
from tests.support import assert_same_rows, records, run_sql, collect_tuples


def solve_dense_spline(values: list[float | None]) -> dict[int, float]:
    """Interpolate interior gaps with a cubic spline, solving a dense system for the second derivatives."""
    x = np.array([index for index, value in enumerate(values) if value is not None])
    if len(x) < 4:
        return {}
    y = np.array([values[index] for index in x])
    h = np.diff(x)
    n = len(x)
    system = np.zeros((n, n))
    rhs = np.pad(6 * np.diff(np.diff(y) / h), 1)
    for knot in range(1, n - 1):
        system[knot, knot - 1 : knot + 2] = (
            h[knot - 1],
            2 * (h[knot - 1] + h[knot]),
            h[knot],
        )
    system[0, :3], system[-1, -3:] = (h[1], -h[0] - h[1], h[0]), (
        h[-1],
        -h[-2] - h[-1],
        h[-2],
    )
    second_derivatives = np.linalg.solve(system, rhs)
    filled = {}
    for knot in range(n - 1):
        for index in range(x[knot] + 1, x[knot + 1]):
            weights = np.array([x[knot + 1] - index, index - x[knot]]) / h[knot]
            filled[index] = float(
                weights @ y[knot : knot + 2]
                + (weights**3 - weights)
                @ second_derivatives[knot : knot + 2]
                * h[knot] ** 2
                / 6
            )
    return filled


def test_blockwise_spline_matches_dense_solution(spark, either_size):
    rng = np.random.default_rng(8)
    values = [
        None if rng.random() < 0.4 else float(rng.normal(0, 100)) for _ in range(1500)
    ]
    df = create_literal_df(
        spark,
        [(0, index, value) for index, value in enumerate(values)],
        "key int, at int, y double",
    )
    filled_df = interpolate_gaps_spline(
        Series(df, ["key"], ["at"]), F.col("y"), "filled"
    )
    assert_same_rows(
        filled_df.select("at", "filled"), solve_dense_spline(values).items()
    )


def test_spline_reproduces_cubic_polynomial(spark):
    df = spark.range(12).withColumn(
        "y", F.when(F.col("id").isin(1, 2, 6, 10), F.expr("id * id * id - 9.0 * id"))
    )
    filled_df = interpolate_gaps_spline(
        Series(df, [], ["id"]), F.col("y"), "filled"
    ).select("id", "filled")
    assert_same_rows(filled_df, [(x, x**3 - 9.0 * x) for x in (3, 4, 5, 7, 8, 9)])


def test_spline_fills_gap_spanning_multiple_chunks(spark, either_size):
    length = 3 * GAP_CHUNK_SIZE + 7
    df = spark.range(length).selectExpr(
        "0 AS key", "id", f"IF(id BETWEEN 3 AND {length - 4}, NULL, 2d * id) AS y"
    )
    filled_df = interpolate_gaps_spline(
        Series(df, ["key"], ["id"]), F.col("y"), "filled"
    ).select("id", "filled")
    assert_same_rows(filled_df, [(n, 2.0 * n) for n in range(3, length - 3)])


def test_account_splines(spark, data_root):
    query = """SELECT bill_to_nbr, list(pk_order_no ORDER BY place), list(weight ORDER BY place)
                   FROM {{account_series}} GROUP BY 1"""
    expected = [
        (orders[index], account, value)
        for account, orders, weights in collect_tuples(
            run_sql(query, data_root / "sf0.01")
        )
        for index, value in solve_dense_spline(weights).items()
    ]
    assert expected
    assert_same_rows(
        windows.spline_gap_fill(spark, str(data_root / "sf0.01")), expected
    )


def test_singular_vectors(spark, rough_tables, either_size):
    query = "SELECT embedding FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = 64"
    matrix = np.array([row[0] for row in collect_tuples(run_sql(query, rough_tables))])
    actual = sorted(
        records(numerics.top_singular_vectors(spark, str(rough_tables))),
        key=itemgetter("component"),
    )
    singular_values = np.linalg.svd(matrix, compute_uv=False)[:5]
    directions = np.array([row["direction"] for row in actual])
    assert [row["singular_value"] for row in actual] == pytest.approx(singular_values)
    assert [row["energy_share"] for row in actual] == pytest.approx(
        singular_values**2 / (matrix**2).sum()
    )
    assert np.linalg.norm(matrix @ directions.T, axis=0) == pytest.approx(
        singular_values
    )
    assert directions @ directions.T == pytest.approx(np.eye(5))


def test_matrix_without_valid_rows_is_treated_as_zero(spark):
    invalid_rows = [([1.0],), ([1.0, None],), ([1.0, float("nan")],), (None,)]
    matrix = matrices.dense_rows(
        create_literal_df(spark, invalid_rows, "v array<float>"), "v", 2
    )
    assert_same_rows(
        matrices.gram_triangle(matrix, 2), [(0, 0, 0.0), (0, 1, 0.0), (1, 1, 0.0)]
    )
    assert collect_tuples(
        matrices.singular_vectors(matrix, 2, 1).drop("direction")
    ) == [(1, 0.0, None)]


def test_charge_polynomial_fit_matches_numpy(spark, rough_tables, either_size):
    query = """SELECT service_level, pk_order_no, weight_kg, charges::DOUBLE FROM shipment_header
                   WHERE service_level IS NOT NULL AND isfinite(weight_kg) ORDER BY 1"""
    expected = []
    for level, group in groupby(
        collect_tuples(run_sql(query, rough_tables)), key=itemgetter(0)
    ):
        orders = list(group)
        training = np.array([row[2:] for row in orders if row[3] is not None]).reshape(
            -1, 2
        )
        if len(set(training[:, 0])) >= 3:
            polynomial = np.polynomial.Polynomial.fit(*training.T, deg=2)
            expected += [
                (order, level, float(polynomial(weight)), len(training))
                for _, order, weight, _ in orders
            ]
    assert_same_rows(numerics.charge_polynomial_fit(spark, str(rough_tables)), expected)


def test_polynomial_fit_is_stable_with_large_x_offset(spark):
    df = spark.range(50).selectExpr(
        "0 AS key", "1e9 + id AS x", "3d * id * id - id AS y"
    )
    fitted_df = df.join(regression.fit_polynomials(df, ["key"], "x", "y", 2), "key")
    residuals = regression.evaluate_polynomial(F.col("polynomial"), F.col("x")) - F.col(
        "y"
    )
    assert fitted_df.agg(F.max(F.abs(residuals))).first()[0] < 1e-8


def test_collinear_features_get_minimum_norm_coefficients(spark):
    feature = F.col("id")
    assert regression.fit_linear(
        spark.range(100), [feature, feature, F.lit(0)], feature * 4
    ) == pytest.approx([2, 2, 0])


def test_transit_model_matches_least_squares_and_beats_mean_baseline_on_holdout(
    spark, data_root
):
    query = """SELECT *, epoch(delivered_at - ordered_at) / 3600 AS span, if(span > 0, span, NULL) AS hours,
                          hours IS NOT NULL AND ordered_at < DATE '2024-10-01' AS training
                   FROM {{headers}} WHERE ordered_at IS NOT NULL AND pieces IS NOT NULL AND isfinite(weight_kg)"""
    orders = [
        row
        for row in records(run_sql(query, data_root / "sf0.01"))
        if row["service_level"] in SERVICE_LEVELS
    ]
    features = np.array(
        [
            [
                o["pieces"],
                o["weight_kg"],
                *(o["service_level"] == s for s in SERVICE_LEVELS),
            ]
            for o in orders
        ]
    )
    hours = np.array([o["hours"] for o in orders], dtype=float)
    train_mask = np.array([o["training"] for o in orders])
    predicted = features @ np.linalg.lstsq(features[train_mask], hours[train_mask])[0]
    expected = [
        (o["pk_order_no"], o["training"], o["hours"], prediction)
        for o, prediction in zip(orders, predicted.tolist())
    ]
    assert_same_rows(
        numerics.transit_time_regression(spark, str(data_root / "sf0.01")), expected
    )
    assert np.nanmean((predicted - hours)[~train_mask] ** 2) < np.nanmean(
        (hours[train_mask].mean() - hours[~train_mask]) ** 2
    )
