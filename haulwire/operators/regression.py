"""Linear and polynomial least-squares regression."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.functions.vectors import from_matrix, to_matrix
from haulwire.operators.hot_keys import NO_HOT_KEYS, find_hot_keys
from haulwire.operators.lookups import join_lookup
from haulwire.operators.matrices import triangular_factor, triangular_factors
from haulwire.sources.storage import materialize

# Singular values below this fraction of the largest are treated as rounding error from collinear features.
RANK_TOLERANCE = 1e-12


def fit_linear(
    df: DataFrame, features: Sequence[Column], target: Column
) -> list[float]:
    """Return the minimum-norm least-squares coefficients. Features and target must not contain nulls."""
    vector = F.array(*(column.cast("double") for column in (*features, target)))
    factor = triangular_factor(df.select(vector.alias("vector")), len(features) + 1)
    return np.linalg.lstsq(factor[:, :-1], factor[:, -1], rcond=RANK_TOLERANCE)[
        0
    ].tolist()


def predict_linear(features: Sequence[Column], coefficients: Sequence[float]) -> Column:
    """Return the prediction of a model fitted by :func:`fit_linear` on the same features."""
    return sum(
        column.cast("double") * weight
        for column, weight in zip(features, coefficients, strict=True)
    )


def fit_polynomials(
    df: DataFrame, keys: Sequence[str], x: str, y: str, degree: int
) -> DataFrame:
    """Fit a ``polynomial`` and count ``training_rows`` for each key with more than ``degree`` distinct ``x`` values.

    ``x`` is centred and scaled per key before taking powers, which keeps the fit well conditioned for any range.
    The centre is an approximate median, because one outlier would pull the mean far away from all other points.
    """
    xy_columns = F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    training_df = df.select(
        *keys, *xy_columns, F.hash(*df.columns).alias("_row")
    ).dropna(subset=["x", "y"])
    scaling_df = training_df.groupBy(*keys).agg(
        F.count("*").alias("training_rows"),
        F.percentile_approx("x", 0.5, 100).alias("centre"),
        F.stddev_pop("x").alias("scale"),
        F.count_distinct("x").alias("points"),
    )
    # Materialize so that fitting and evaluation use the same floating-point values for the centre and scale.
    scaling_df = materialize(scaling_df.where(F.col("points") > max(degree, 1)))
    scaled_x = (F.col("x") - F.col("centre")) / F.col("scale")
    vector = F.array(
        *(scaled_x**power for power in reversed(range(degree + 1))), "y"
    ).alias("vector")
    hot_keys = (
        find_hot_keys(training_df, keys, spread_by="_row") if keys else NO_HOT_KEYS
    )
    design_df = join_lookup(
        training_df, scaling_df, keys, "inner", match_nulls=True, hot=hot_keys
    ).select(*keys, vector)

    @F.arrow_udf("array<double>")
    def solve(factors: pa.Array) -> pa.Array:
        return from_matrix(
            _back_substitute(to_matrix(factors).reshape(-1, degree + 2, degree + 2))
        )

    factors_df = triangular_factors(design_df, keys, degree + 2)
    polynomial = F.struct(
        "centre", "scale", solve("factor").alias("coefficients")
    ).alias("polynomial")
    return join_lookup(factors_df, scaling_df, keys, "inner", match_nulls=True).select(
        *keys, "training_rows", polynomial
    )


def _back_substitute(factors: np.ndarray) -> np.ndarray:
    """Solve triangular systems whose last column is the target. A feature with a zero pivot gets coefficient 0."""
    coefficients = np.zeros((len(factors), factors.shape[1] - 1))
    for row in reversed(range(coefficients.shape[1])):
        residuals = factors[:, row, -1] - (factors[:, row, :-1] * coefficients).sum(
            axis=1
        )
        pivots = factors[:, row, row]
        np.divide(residuals, pivots, out=coefficients[:, row], where=pivots != 0)
    return coefficients


def evaluate_polynomial(polynomial: Column, x: Column) -> Column:
    """Evaluate a fitted polynomial at ``x`` using Horner's rule."""
    scaled_x = (x - polynomial["centre"]) / polynomial["scale"]
    return F.aggregate(
        polynomial["coefficients"],
        F.lit(0.0),
        lambda acc, coefficient: acc * scaled_x + coefficient,
    )
