"""Size checks that let operators skip their extra passes when the whole input fits in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwire.sources.storage import materialize

SMALL_INPUT_SETTING = "spark.haulwire.smallInputBytes"
SMALL_INPUT_BYTES = 8 * 1024**2
TINY_TABLE_BYTES = 1024**2
PER_BLOCK_TABLE_BYTES = 32 * 1024**2


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the on-disk size of the largest source table without running a job. Unknown sizes count as very large."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Whether every table behind ``rows`` is smaller than ``spark.haulwire.smallInputBytes``."""
    return estimate_input_bytes(rows) < int(
        rows.sparkSession.conf.get(SMALL_INPUT_SETTING, str(SMALL_INPUT_BYTES))
    )


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to avoid recomputation if the input is large; otherwise leave the DataFrame lazy."""
    return rows if is_small(rows) else materialize(rows)


def broadcast_if_tiny(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table under ``TINY_TABLE_BYTES`` on disk; return a larger one unchanged.

    Such a table has so few join keys that a shuffle join would leave most tasks idle. ``lookup_df`` must be a selection
    or an aggregation of a single table, not a join.
    """
    return (
        F.broadcast(lookup_df)
        if estimate_input_bytes(lookup_df) < TINY_TABLE_BYTES
        else lookup_df
    )


def broadcast_per_block(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a table with one row per block.

    A table with variable-length columns is materialized first and broadcast only if under ``PER_BLOCK_TABLE_BYTES``.
    """
    if not any(
        type_name in df.schema.simpleString()
        for type_name in ("string", "binary", "array<", "map<", "variant")
    ):
        return F.broadcast(df)
    materialized_df = materialize(df)
    return (
        F.broadcast(materialized_df)
        if estimate_input_bytes(materialized_df) < PER_BLOCK_TABLE_BYTES
        else materialized_df
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, preferring the AQE initial partition count if set."""
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
