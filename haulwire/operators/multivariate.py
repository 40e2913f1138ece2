"""Dense linear algebra per group: Spark reduces each group to a small matrix, and NumPy factors these in batches."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.functions.arrays import dot_product
from haulwire.functions.columns import all_of, let
from haulwire.functions.numbers import is_finite
from haulwire.functions.statistics import is_non_constant
from haulwire.functions.vectors import from_matrix, to_matrix

# Eigenvalues below this fraction of the largest are treated as rounding error from collinear columns.
RANK_TOLERANCE = 1e-10

_FACTORS = "struct<rank: int, determinant: double, eigenvalues: array<double>, inverse: array<double>>"


def correlation_factors(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``means``, standard ``deviations`` and a decomposition of the correlation matrix for each key.

    Only the ``n`` rows that are finite in all ``columns`` are used. The decomposition consists of the ``rank``,
    ``determinant``, descending ``eigenvalues`` and flattened pseudo-``inverse``. Zero-variance columns are listed in
    ``constant``; they have zeros in the matrix and are excluded from the determinant and the eigenvalues.
    """
    num_columns = len(columns)

    @F.arrow_udf(_FACTORS)
    def decompose(covariances: pa.Array) -> pa.Array:
        matrices = to_matrix(covariances).reshape(-1, num_columns, num_columns)
        variances = np.einsum("kii->ki", matrices)
        scales = np.sqrt(np.where(variances > 0, variances, 1.0))
        num_non_constant = np.count_nonzero(variances, axis=1)
        eigenvalues, eigenvectors = np.linalg.eigh(
            matrices / scales[:, :, None] / scales[:, None, :]
        )
        eigenvalues = np.where(
            eigenvalues > RANK_TOLERANCE * eigenvalues[:, -1:], eigenvalues, 0.0
        )
        reciprocals = np.divide(
            1, eigenvalues, out=np.zeros_like(eigenvalues), where=eigenvalues > 0
        )
        inverses = np.einsum(
            "kie,ke,kje->kij", eigenvectors, reciprocals, eigenvectors
        ).reshape(-1, num_columns * num_columns)
        mask = np.arange(num_columns) < num_non_constant[:, None]
        fields = {
            "rank": pa.array(np.count_nonzero(eigenvalues, axis=1), pa.int32()),
            "determinant": pa.array(eigenvalues[:, ::-1].prod(axis=1, where=mask)),
            "eigenvalues": pa.ListArray.from_arrays(
                np.append(0, np.cumsum(num_non_constant)), eigenvalues[:, ::-1][mask]
            ),
            "inverse": from_matrix(inverses),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def compute_covariance(x: str, y: str) -> Column:
        return F.when(
            is_non_constant(x) & is_non_constant(y), F.covar_samp(x, y)
        ).otherwise(0.0)

    numeric_df = df.select(*keys, *(F.col(name).cast("double") for name in columns))
    grouped = numeric_df.where(all_of(map(is_finite, columns))).groupBy(*keys)
    moments_df = grouped.agg(
        F.count("*").alias("n"),
        F.array(*map(F.avg, columns)).alias("means"),
        F.array(*map(F.stddev_samp, columns)).alias("deviations"),
        F.array(
            *(compute_covariance(*sorted(pair)) for pair in product(columns, repeat=2))
        ).alias("covariances"),
        F.array_compact(
            F.array(*(F.when(~is_non_constant(name), name) for name in columns))
        ).alias("constant"),
    )
    factors_df = moments_df.withColumn("factors", decompose("covariances"))
    return factors_df.select(*keys, "n", "means", "deviations", "factors.*", "constant")


def mahalanobis(columns: Sequence[str]) -> Column:
    """Return the Mahalanobis distance from the group mean, for rows joined with their :func:`correlation_factors`."""
    offsets = (F.col(name) - F.col("means")[i] for i, name in enumerate(columns))
    z_scores = F.array(
        *(
            F.zeroifnull(F.try_divide(offset, F.col("deviations")[i]))
            for i, offset in enumerate(offsets)
        )
    )

    def compute_outer_product(vector: Column) -> Column:
        return F.array(
            *(vector[i] * vector[j] for i, j in product(range(len(columns)), repeat=2))
        )

    return F.when(
        all_of(map(is_finite, columns)),
        F.sqrt(F.abs(dot_product("inverse", let(z_scores, compute_outer_product)))),
    )
