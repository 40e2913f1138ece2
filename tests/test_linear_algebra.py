"""Tests comparing einsum and per-group matrix operations with NumPy."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from haulwire.operators.matrices import einsum, from_coordinates, to_coordinates
from haulwire.operators.multivariate import correlation_factors
from haulwire.plans.numerics import station_measure_factors, unusual_order_scores
from haulwire.plans.orders import MEASURES
from haulwire.sources.tables import create_literal_df
from tests.support import assert_same_rows, run_sql, collect_tuples


def to_sparse_entries(tensor: np.ndarray) -> list[tuple]:
    return [(*index, int(value)) for index, value in np.ndenumerate(tensor) if value]


@pytest.mark.parametrize(
    "notation",
    ["ij,jk->ik", "ii->", "ii->i", "ij->ji", "ij,ij->", "ij,j->i", "bij,bjk,kl->bl"],
)
def test_einsum(spark, either_size, notation):
    rng = np.random.default_rng(5)
    operands = notation.split("->")[0].split(",")
    tensors = [rng.integers(-2, 4, (3,) * len(indices)) for indices in operands]
    schemas = (
        ", ".join(f"c{axis} int" for axis in range(tensor.ndim + 1))
        for tensor in tensors
    )
    tensor_dfs = [
        create_literal_df(spark, to_sparse_entries(tensor), schema)
        for tensor, schema in zip(tensors, schemas)
    ]
    assert_same_rows(
        einsum(notation, *tensor_dfs), to_sparse_entries(np.einsum(notation, *tensors))
    )


def test_einsum_rejects_outer_product(spark):
    vector_df = create_literal_df(spark, [(0, 1)], "place int, amount int")
    with pytest.raises(ValueError, match="shares no index"):
        einsum("i,j->ij", vector_df, vector_df)


def test_dense_rows_round_trip_through_coordinate_format(spark):
    dense_df = create_literal_df(
        spark,
        [("a", [0.0, 1.5, 0.0]), ("b", [-2.0, 0.0, 3.0])],
        "label string, row array<double>",
    )
    sparse_df = to_coordinates(dense_df, "label", "row")
    assert sparse_df.count() == 3
    assert_same_rows(from_coordinates(sparse_df, 3, "row"), collect_tuples(dense_df))


def test_correlation_factors_report_rank_deficiency_and_constant_columns(spark):
    points = (
        [("line", x, 2 * x + 1) for x in range(5)]
        + [("flat", x, 3) for x in range(5)]
        + [("lone", 1, 1)]
    )
    factors_df = correlation_factors(
        create_literal_df(spark, points, "key string, x int, y int"),
        ["key"],
        ["x", "y"],
    )
    expected = [
        ("line", 5, 1, 0.0, [2.0, 0.0], [0.25] * 4, []),
        ("flat", 5, 1, 1.0, [1.0], [1.0, 0.0, 0.0, 0.0], ["y"]),
        ("lone", 1, 0, 1.0, [], [0.0] * 4, ["x", "y"]),
    ]
    assert_same_rows(factors_df.drop("means", "deviations"), expected)


def test_station_factors_and_mahalanobis_distances(spark, data_root, either_size):
    data_dir = data_root / "sf0.01"
    orders_by_station = defaultdict(dict)
    columns = ", ".join(f"{{{{finite {name}}}}}" for name in MEASURES)
    for order, station, *point in collect_tuples(
        run_sql(
            f"SELECT pk_order_no, origin_station, {columns} FROM shipment_header",
            data_dir,
        )
    ):
        if station is not None and None not in point:
            orders_by_station[station][order] = point

    factors, distances = [], {}
    for station, orders in orders_by_station.items():
        points = np.array(list(orders.values()))
        correlations = np.corrcoef(points.T)
        centred = points - points.mean(axis=0)
        eigenvalues = np.linalg.svd(correlations, compute_uv=False).tolist()
        factors.append(
            (
                station,
                len(points),
                4,
                float(np.linalg.det(correlations)),
                eigenvalues,
                [],
            )
        )
        distances.update(
            zip(
                orders,
                np.sqrt(
                    (centred * np.linalg.solve(np.cov(points.T), centred.T).T).sum(
                        axis=1
                    )
                ),
            )
        )
    assert_same_rows(station_measure_factors(spark, str(data_dir)), factors)
    scores_df = (
        unusual_order_scores(spark, str(data_dir)).drop("origin_station").dropna()
    )
    assert dict(collect_tuples(scores_df)) == pytest.approx(distances, rel=1e-7)
