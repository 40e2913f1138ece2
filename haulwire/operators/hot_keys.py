"""Hot key detection and salting for skewed joins.

Adaptive query execution (AQE) splits a skewed join only above its size thresholds, and never when the next step relies
on the join's partitioning. Salting has neither limitation. Only hot keys are salted, so just a few lookup rows are
replicated rather than the whole table.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.operators.sizing import (
    estimate_input_bytes,
    is_small,
    get_shuffle_partitions,
)

_log = logging.getLogger(__name__)

SALT = "_salt"

_SAMPLE_BYTES_PER_TASK = 256 * 1024
_SALT_BUCKETS_PER_TASK = 16


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot values of ``keys``, grouped by their number of salt buckets.

    A row's salt is a hash of its ``spread_by`` column, so it is deterministic across task retries. Join results never
    depend on which keys are listed here.
    """

    keys: Sequence[str] = ()
    spread_by: str = ""
    hashes_by_pieces: Mapping[int, Sequence[int]] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.hashes_by_pieces)

    def salt(self, df: DataFrame, lookup_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Add ``SALT`` to both join sides: assign each ``df`` row one bucket and replicate lookup rows per bucket."""
        if df.select(*self.keys).dtypes != lookup_df.select(*self.keys).dtypes:
            raise TypeError(
                f"both sides of a salted join need the same types in {list(self.keys)}"
            )
        num_buckets = self._pieces()
        return (
            df.withColumn(SALT, F.pmod(F.hash(self.spread_by), num_buckets)),
            lookup_df.withColumn(
                SALT, F.explode(F.sequence(F.lit(0), num_buckets - 1))
            ),
        )

    def _pieces(self) -> Column:
        key_hash = F.xxhash64(*self.keys)
        cases = (
            F.when(key_hash.isin(list(hashes)), num_buckets)
            for num_buckets, hashes in self.hashes_by_pieces.items()
        )
        return F.coalesce(*cases, F.lit(1))


NO_HOT_KEYS = HotKeys()


def find_hot_keys(df: DataFrame, keys: Sequence[str], spread_by: str) -> HotKeys:
    """Sample the key columns to find keys that would fill more than half of an average shuffle partition.

    This scans ``df`` once, so pass the stored source table of the join input rather than an expensive plan.
    ``spread_by`` names a column of the join input that varies within a key, such as the row id.
    """
    if is_small(df):
        return NO_HOT_KEYS
    num_partitions = get_shuffle_partitions(df)
    fraction = min(
        1.0, num_partitions * _SAMPLE_BYTES_PER_TASK / max(estimate_input_bytes(df), 1)
    )
    sample_df = df.sample(fraction=fraction, seed=0).select(
        F.xxhash64(*keys).alias("key")
    )
    # Fewer than 2 * num_partitions keys can exceed half a partition; the rollup adds one row for the grand total.
    top_keys_df = (
        sample_df.rollup("key")
        .count()
        .orderBy(F.desc("count"), "key")
        .limit(2 * num_partitions + 1)
    )
    counts = dict(top_keys_df.collect())
    total = counts.pop(None, 0)
    hashes_by_bucket_count = defaultdict(list)
    for key_hash, count in counts.items():
        partitions_filled = num_partitions * count / total
        if partitions_filled > 0.5:
            hashes_by_bucket_count[
                2 ** math.ceil(math.log2(partitions_filled * _SALT_BUCKETS_PER_TASK))
            ].append(key_hash)
    _log.info(
        "salting %d hot values of %s",
        sum(map(len, hashes_by_bucket_count.values())),
        list(keys),
    )
    return HotKeys(tuple(keys), spread_by, dict(hashes_by_bucket_count))
