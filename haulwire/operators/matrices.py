"""Linear algebra on sparse matrices in coordinate (COO) format and tall matrices stored as one array per row."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwire.functions.columns import all_of
from haulwire.functions.numbers import is_finite
from haulwire.functions.statistics import total
from haulwire.functions.vectors import from_matrix, to_matrix
from haulwire.operators.hot_keys import find_hot_keys
from haulwire.operators.lookups import join_lookup
from haulwire.operators.sizing import (
    is_small,
    materialize_if_large,
    get_shuffle_partitions,
)
from haulwire.sources.tables import create_literal_df


def einsum(subscripts: str, *tensors: DataFrame) -> DataFrame:
    """Evaluate an Einstein summation, such as ``"ij,jk->ik"``, ``"ii->"`` (the trace) or ``"ij->ji"``.

    Each tensor has one label column per index followed by a value column. The result has one column per output index
    plus ``value``, with zeros omitted. Each operand must share an index with an earlier one to avoid a cross join.
    """
    inputs, output = subscripts.split("->")
    input_indices = inputs.split(",")
    result_df, *other_dfs = (
        _label_indices(tensor_df, indices)
        for tensor_df, indices in zip(tensors, input_indices, strict=True)
    )
    for i, tensor_df in enumerate(other_dfs, start=1):
        join_keys = [
            index for index in tensor_df.columns[:-1] if index in result_df.columns
        ]
        if not join_keys:
            raise ValueError(
                f"operand {i} of {subscripts!r} shares no index with those before it"
            )
        result_df = materialize_if_large(
            _sum_out_indices(result_df, "".join(input_indices[i:]) + output)
        ).withColumn("_cell", F.hash("*"))
        hot_keys = find_hot_keys(result_df, join_keys, spread_by="_cell")
        joined_df = join_lookup(
            result_df,
            tensor_df.withColumnRenamed("value", "_factor"),
            join_keys,
            "inner",
            hot=hot_keys,
        )
        result_df = joined_df.withColumn(
            "value", F.col("value") * F.col("_factor")
        ).drop("_cell", "_factor")
    return (
        result_df.groupBy(*output)
        .agg(F.sum("value").alias("value"))
        .where(F.col("value") != 0)
    )


def _label_indices(tensor_df: DataFrame, indices: str) -> DataFrame:
    """Return the non-zero entries with columns renamed to ``indices``. A repeated index selects the diagonal."""
    *axes, value = map(F.col, tensor_df.columns)
    first_axis = {index: axes[indices.index(index)] for index in indices}
    on_diagonal = all_of(
        axis == first_axis[index] for axis, index in zip(axes, indices, strict=True)
    )
    entries_df = tensor_df.where(on_diagonal & (value != 0))
    return entries_df.select(
        *(axis.alias(index) for index, axis in first_axis.items()), value.alias("value")
    )


def _sum_out_indices(entries_df: DataFrame, required_indices: str) -> DataFrame:
    indices = [name for name in entries_df.columns if name != "value"]
    group_keys = [index for index in indices if index in required_indices]
    return (
        entries_df
        if group_keys == indices
        else entries_df.groupBy(*group_keys).agg(F.sum("value").alias("value"))
    )


def sparse_product(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Multiply sparse matrices, keeping the left input's row index and value names and the right's column index name."""
    return einsum("ij,jk->ik", left_df, right_df).toDF(
        left_df.columns[0], right_df.columns[1], left_df.columns[2]
    )


def to_coordinates(df: DataFrame, label_col: str, vector_col: str) -> DataFrame:
    """Convert dense row arrays to their non-zero COO entries: ``label_col``, zero-based ``position`` and ``value``."""
    return df.select(
        label_col, F.posexplode(vector_col).alias("position", "value")
    ).where(F.col("value") != 0)


def from_coordinates(
    entries_df: DataFrame, num_cols: int, output_col: str
) -> DataFrame:
    """Sum (label, position, value) entries into one array of length ``num_cols`` per label, with 0 for missing entries."""
    label_col, position_col, value_col = entries_df.columns
    sums = (
        total(F.when(F.col(position_col) == i, F.col(value_col)))
        for i in range(num_cols)
    )
    return entries_df.groupBy(label_col).agg(F.array(*sums).alias(output_col))


def dense_rows(df: DataFrame, vector_col: str, num_cols: int) -> DataFrame:
    """Select the arrays with exactly ``num_cols`` elements, all finite, as a column named ``vector``."""
    valid_df = df.where(
        (F.size(vector_col) == num_cols) & F.forall(vector_col, is_finite)
    )
    return valid_df.select(F.col(vector_col).alias("vector"))


def gram_triangle(matrix_df: DataFrame, num_cols: int) -> DataFrame:
    """Compute the upper triangle of the Gram matrix ``A.T @ A``. Each task shuffles one triangle of partial sums."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((num_cols, num_cols))
        for batch in filter(len, batches):
            block = to_matrix(batch["vector"])
            gram += block.T @ block
        i, j = np.triu_indices(num_cols)
        yield pa.record_batch(
            {"i": i.astype(np.int32), "j": j.astype(np.int32), "cell_value": gram[i, j]}
        )

    # A row of zeros leaves the sums unchanged and ensures at least one task runs even if the input has no files.
    zeros_df = matrix_df.sparkSession.range(1, numPartitions=1).select(
        F.array_repeat(F.lit(0), num_cols)
    )
    padded_df = matrix_df.union(
        zeros_df.select(zeros_df[0].cast(matrix_df.dtypes[0][1]))
    )
    partial_sums_df = padded_df.mapInArrow(
        compute_partial_gram, "i int, j int, cell_value double"
    )
    return partial_sums_df.groupBy("i", "j").agg(
        F.sum("cell_value").alias("cell_value")
    )


def triangular_factors(
    matrix_df: DataFrame, keys: Sequence[str], num_cols: int
) -> DataFrame:
    """Compute the square R factor of the QR decomposition of each key's ``vector`` rows, flattened into ``factor``.

    R preserves the singular values and least-squares solutions of the tall matrix without squaring its condition number
    as the normal equations do. Each task factors its own rows, then the stacked factors are factored again (TSQR).
    """
    schema = matrix_df.select(
        *keys, F.lit(None).cast("array<double>").alias("factor")
    ).schema

    def factor_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = to_matrix(batch["vector"])
            indexed_keys = pa.table(
                {**{key: batch[key] for key in keys}, "_row": np.arange(len(batch))}
            )
            if keys:
                groups = indexed_keys.group_by(list(keys), use_threads=False).aggregate(
                    [("_row", "list")]
                )
                group_indices = groups["_row_list"].to_pylist()
            else:
                groups, group_indices = indexed_keys, [slice(None)]
            factors = np.array(
                [
                    _square_factor(vectors[row_indices]).ravel()
                    for row_indices in group_indices
                ]
            )
            yield from pa.table(
                {**{key: groups[key] for key in keys}, "factor": from_matrix(factors)}
            ).to_batches()

    def merge_factors(partial_factors: pa.Table) -> pa.Table:
        merged = _square_factor(
            to_matrix(partial_factors["factor"]).reshape(-1, num_cols)
        )
        return pa.table(
            {
                **{key: partial_factors[key][:1] for key in keys},
                "factor": from_matrix(merged.reshape(1, -1)),
            }
        )

    factors_df = matrix_df.select(*keys, "vector").mapInArrow(factor_batches, schema)
    if not is_small(matrix_df):
        # Tree-reduce through two intermediate levels so that no single task receives all factors of a hot key.
        for num_buckets in (
            get_shuffle_partitions(matrix_df),
            math.isqrt(get_shuffle_partitions(matrix_df)),
        ):
            salted_df = factors_df.withColumn(
                "_salt", F.pmod(F.xxhash64("factor"), F.lit(num_buckets))
            )
            factors_df = salted_df.groupBy(*keys, "_salt").applyInArrow(
                merge_factors, schema
            )
    return factors_df.groupBy(*keys).applyInArrow(merge_factors, schema)


def triangular_factor(matrix_df: DataFrame, num_cols: int) -> np.ndarray:
    """Return the square R factor of the whole matrix, or a zero matrix if it has no rows."""
    rows = triangular_factors(matrix_df, [], num_cols).collect()
    return (
        np.reshape(rows[0].factor, (num_cols, num_cols))
        if rows
        else np.zeros((num_cols, num_cols))
    )


def _square_factor(matrix: np.ndarray) -> np.ndarray:
    factor = np.linalg.qr(matrix, mode="r")
    return np.pad(factor, ((0, factor.shape[1] - factor.shape[0]), (0, 0)))


def singular_vectors(matrix_df: DataFrame, num_cols: int, count: int) -> DataFrame:
    """Return the top ``count`` singular values, their shares of the squared Frobenius norm and right singular vectors."""
    _, singular_values, right_vectors = np.linalg.svd(
        triangular_factor(matrix_df, num_cols)
    )
    total_energy = float(singular_values @ singular_values)
    components = [
        (
            i + 1,
            value,
            value * value / total_energy if total_energy else None,
            right_vectors[i].tolist(),
        )
        for i, value in enumerate(singular_values[:count].tolist())
    ]
    schema = "component int, singular_value double, energy_share double, direction array<double>"
    return create_literal_df(matrix_df.sparkSession, components, schema)
