"""Deterministic sampling. Randomness is derived from row IDs and a seed, so row order and retries have no effect."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.functions.clock import floor_div
from haulwire.operators.positions import number_rows
from haulwire.operators.ranks import top_k_per_key

BOOTSTRAP_BUCKET_ROWS = 4096


def weighted_sample(
    df: DataFrame, keys: Sequence[str], k: int, weight_col: str, id_col: str, seed: int
) -> DataFrame:
    """Sample ``k`` rows per key without replacement, weighted by ``weight_col``. Only positive weights are eligible.

    Uses the Efraimidis-Spirakis algorithm: each row gets an exponentially distributed sort key with its weight as the
    rate, and the rows with the smallest sort keys are selected.
    """
    sort_key = -F.ln(_uniform(id_col, seed)) / F.col(weight_col).cast("double")
    candidates_df = df.where(F.col(weight_col) > 0).withColumn("_wait", sort_key)
    return top_k_per_key(
        candidates_df, keys, k, [F.col("_wait"), F.col(id_col)], place="draw_no"
    ).drop("_wait")


def stratified_sample(
    df: DataFrame, keys: Sequence[str], fraction: float, id_col: str, seed: int
) -> DataFrame:
    """Sample exactly ``fraction`` of each key's ``population``, rounded half to even; ``sampleBy`` is only approximate.

    For a given seed, a larger sample is a superset of a smaller one.
    """
    ranked_df = number_rows(df, [_uniform(id_col, seed), id_col], keys)
    counted_df = ranked_df.withColumn(
        "population", F.col("row_no") + F.col("rows_after") + 1
    )
    return counted_df.where(
        F.col("row_no") < F.bround(F.col("population") * fraction)
    ).select(*df.columns, "population")


def bootstrap_totals(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    id_col: str,
    num_resamples: int,
    seed: int,
) -> DataFrame:
    """Resample each key's n rows with replacement ``num_resamples`` times, without materializing the n draws.

    Returns one row per key and ``resample_no`` (from 1) with ``draws``, ``distinct_rows`` and the ``total`` of
    ``value_col`` over the draws. Rows are ordered by ``id_col`` and split into buckets. Each bucket computes its draw
    counts independently (see :func:`_bucket_draw_counts`) and emits only one partial aggregate per resample.
    """
    bucketed_df = number_rows(
        df.select(*keys, id_col, value_col), [id_col], keys
    ).select(
        *keys,
        "row_no",
        F.col(value_col).cast("double").alias("value"),
        (F.col("row_no") + F.col("rows_after") + 1).alias("population"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("bigint"), *keys), 1).alias(
            "entropy"
        ),
        floor_div(F.col("row_no"), BOOTSTRAP_BUCKET_ROWS).alias("urn"),
    )

    def resample_bucket(bucket: pa.Table) -> pa.Table:
        values = bucket.sort_by("row_no")["value"].to_numpy()
        entropy, population, bucket_id = (
            bucket[name][0].as_py() for name in ("entropy", "population", "urn")
        )
        draws = _bucket_draw_counts(entropy, population, bucket_id, num_resamples)
        rng = np.random.default_rng([entropy, bucket_id, bucket_id + 1])
        counts = rng.multinomial(draws, np.full(len(values), 1 / len(values)))
        key_arrays = {
            key: bucket[key].take(np.zeros(num_resamples, int)) for key in keys
        }
        sums = {
            "draws": draws,
            "rows": np.count_nonzero(counts, axis=1),
            "total": (counts * values).sum(axis=1),
        }
        return pa.table(
            {
                **key_arrays,
                "resample_no": np.arange(1, num_resamples + 1, dtype=np.int32),
                **sums,
            }
        )

    schema = f"{bucketed_df.select(*keys).schema.toDDL()}, resample_no int, draws bigint, rows bigint, total double"
    # Sum the bucket totals as decimals so the result does not depend on aggregation order.
    total = F.sum(F.col("total").cast("decimal(38,10)")).cast("double")
    by_resample = (
        bucketed_df.groupBy(*keys, "urn")
        .applyInArrow(resample_bucket, schema)
        .groupBy(*keys, "resample_no")
    )
    return by_resample.agg(
        F.sum("draws").alias("draws"),
        F.sum("rows").alias("distinct_rows"),
        total.alias("total"),
    )


def _bucket_draw_counts(
    entropy: int, population: int, bucket_id: int, num_resamples: int
) -> np.ndarray:
    """Return a bucket's draw count per resample by repeatedly bisecting the bucket range with binomial splits.

    Each split is seeded by its range, so all buckets compute the same splits without coordination and their counts
    sum to ``population``.
    """
    draws = np.full(num_resamples, population)
    low = 0
    high = -(-population // BOOTSTRAP_BUCKET_ROWS)
    while high - low > 1:
        mid = (low + high) // 2
        left_fraction = (
            (mid - low)
            * BOOTSTRAP_BUCKET_ROWS
            / (
                min(high * BOOTSTRAP_BUCKET_ROWS, population)
                - low * BOOTSTRAP_BUCKET_ROWS
            )
        )
        left_draws = np.random.default_rng([entropy, low, high]).binomial(
            draws, left_fraction
        )
        draws, low, high = (
            (left_draws, low, mid)
            if bucket_id < mid
            else (draws - left_draws, mid, high)
        )
    return draws


def _uniform(id_col: str, seed: int) -> Column:
    """Hash ``id_col`` and ``seed`` to a uniform value in the open interval (0, 1)."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("bigint"), id_col), 12) + 0.5
    ) / 2.0**52
