"""Range-partition large ordered groups into consecutive blocks.

Split points are sampled and then embedded in the query plan as literals. Block assignment is therefore a pure
function of the row, consistent across passes and task retries. Results do not depend on the choice of split points.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType

from haulwire.functions.columns import with_columns_once
from haulwire.operators.sizing import is_small, get_shuffle_partitions
from haulwire.sources.storage import materialize

_log = logging.getLogger(__name__)

# Block ID, increasing within a group and unique across groups; UNSPLIT for groups that are not split.
BLOCK = "_block"
# Index of the row's group among the split groups; null for groups that are not split.
SPLIT_GROUP = "_cut_group"
UNSPLIT = -1

MIN_BLOCK_ROWS_SETTING = "spark.haulwire.minBlockRows"
MIN_BLOCK_ROWS = 20_000
MAX_BLOCK_ROWS = 4_000_000
MAX_SPLIT_POINTS = 50_000
SAMPLES_PER_BLOCK = 20
ROWS_PER_GRID_CELL = 16
# Up to this many blocks, the grid size is negligible.
_SMALL_BLOCK_COUNT = 256

_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class SplitPoint(NamedTuple):
    """The inclusive lower bound of a block, as JSON-encoded group key and ordering values."""

    key: str
    at: str


@dataclass(frozen=True)
class SplitPoints:
    """Sorted split points, limited to ``MAX_SPLIT_POINTS`` or one per ``MAX_BLOCK_ROWS`` rows, whichever is greater."""

    keys: Sequence[str]
    order: Sequence[str]
    points: Sequence[SplitPoint] = ()

    def __bool__(self) -> bool:
        return bool(self.points)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``BLOCK`` and ``SPLIT_GROUP`` using a binary search over the split points.

        The search is unrolled into one projection per step so Spark can use codegen; a loop would be interpreted.
        """
        if not self:
            return df.selectExpr(
                "*", f"{UNSPLIT} AS {BLOCK}", f"CAST(NULL AS int) AS {SPLIT_GROUP}"
            )
        sort_key_type = (
            df.select(_place(self.keys, self.order)).schema[0].dataType.toNullable()
        )
        sort_key = F.col("_place")
        position = F.col("_passed")
        search_df = df.withColumns(
            {
                "_place": _place(self.keys, self.order).cast(sort_key_type),
                "_passed": F.lit(0),
            }
        )
        for bit in reversed(range(len(self.points).bit_length())):
            stride = 1 << bit
            pivots = (
                f'{{"key":{key},"at":{at}}}'
                for key, at in self.points[stride - 1 :: 2 * stride]
            )
            pivot = F.get(
                _constant_array(pivots, sort_key_type), F.shiftright(position, bit + 1)
            )
            search_df = search_df.withColumn(
                "_passed",
                F.when(pivot <= sort_key, position + stride).otherwise(position),
            )

        group_ids = {
            key: index
            for index, key in enumerate(
                dict.fromkeys(point.key for point in self.points)
            )
        }
        group_keys = _constant_array(group_ids, sort_key_type["key"].dataType)
        point_group_ids = _constant_array(
            (str(group_ids[point.key]) for point in self.points), IntegerType()
        )
        adjacent_ids = F.get(point_group_ids, position - 1), F.get(
            point_group_ids, position
        )
        group_id = F.coalesce(
            *(
                F.when(F.get(group_keys, index) == sort_key["key"], index)
                for index in adjacent_ids
            )
        )
        block_cols = {
            BLOCK: F.coalesce(position + F.col("_group"), F.lit(UNSPLIT)),
            SPLIT_GROUP: F.col("_group"),
        }
        return with_columns_once(
            search_df.withColumn("_group", group_id), block_cols
        ).drop("_place", "_passed", "_group")


def _constant_array(elements_as_json: Iterable[str], element_type: DataType) -> Column:
    """Build an array from JSON elements. The optimizer constant-folds it into a single literal regardless of size."""
    return F.from_json(
        F.lit(f"[{','.join(elements_as_json)}]"),
        ArrayType(element_type),
        _LOSSLESS_JSON_OPTIONS,
    )


def find_split_points(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SplitPoints:
    """Choose split points for groups larger than one block. Smaller groups are not split."""
    sort_keys, fraction = _sample_sort_keys(
        df.select(_place(keys, order).alias("place"))
    )
    sort_key_count = sort_keys.count()
    row_count = round(sort_key_count / fraction)
    num_blocks = min(_block_count(df, row_count, keyed=bool(keys)), sort_key_count)
    if num_blocks < 2:
        return SplitPoints(keys, order)
    sample_size = min(sort_key_count, num_blocks * SAMPLES_PER_BLOCK)
    stride = sample_size // num_blocks
    sample = F.col("sample")

    def is_block_boundary(sort_key: Column, index: Column) -> Column:
        return (index % stride == 0) & (
            F.get(sample, index - stride)["key"] == sort_key["key"]
        )

    points_df = (
        sort_keys.sample(fraction=sample_size / sort_key_count, seed=0)
        .agg(F.sort_array(F.collect_list("place")).alias("sample"))
        .select(F.inline(F.filter(sample, is_block_boundary)))
        .select(
            F.to_json("key", _LOSSLESS_JSON_OPTIONS),
            F.to_json("at", _LOSSLESS_JSON_OPTIONS),
        )
    )
    split_points = SplitPoints(
        keys, order, [SplitPoint(*point) for point in points_df.collect()]
    )
    _log.info(
        "cutting about %d rows grouped by %s at %d points",
        row_count,
        list(keys),
        len(split_points.points),
    )
    return split_points


def _sample_sort_keys(sort_keys: DataFrame) -> tuple[DataFrame, float]:
    """Return a sample of ``sort_keys`` dense enough for the minimum block size, and the sampling fraction.

    For large tables the sample is materialized, so a single scan provides both the size estimate and the sample.
    """
    fraction = SAMPLES_PER_BLOCK / _get_min_block_rows(sort_keys)
    if fraction >= 1 or is_small(sort_keys):
        return sort_keys, 1.0
    return materialize(sort_keys.sample(fraction=fraction, seed=1)), fraction


def _get_min_block_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(MIN_BLOCK_ROWS_SETTING, str(MIN_BLOCK_ROWS)))


def _block_count(df: DataFrame, row_count: int, keyed: bool) -> int:
    """Target a few blocks per shuffle partition, within the block size limits. Tables without keys are always split."""
    num_partitions = get_shuffle_partitions(df)
    target_blocks = max(
        min(4 * num_partitions, row_count // _get_min_block_rows(df)),
        0 if keyed else num_partitions,
    )
    block_limit = min(
        max(math.isqrt(row_count // ROWS_PER_GRID_CELL), _SMALL_BLOCK_COUNT),
        MAX_SPLIT_POINTS,
    )
    return min(
        max(min(target_blocks, block_limit), row_count // MAX_BLOCK_ROWS), row_count
    )


def _place(keys: Sequence[str], order: Sequence[str]) -> Column:
    """Build a composite sort key from the group keys followed by the ordering columns."""

    def to_struct(names: Sequence[str]) -> Column:
        columns = [F.col(name) for name in names] or [F.lit(0)]
        return F.struct(
            *(column.alias(f"c{index}") for index, column in enumerate(columns))
        )

    return F.struct(to_struct(keys).alias("key"), to_struct(order).alias("at"))


def complete_grid(
    cells: DataFrame, keys: Sequence[str], row: str, column: str, *value_cols: str
) -> DataFrame:
    """Zero-fill each key's 2D grid of block IDs so that prefix sums can be computed along both axes.

    Each existing ``row`` gets every ``column`` from the key's minimum to its maximum. The block count is limited so
    that a large table's grid has at most one cell per ``ROWS_PER_GRID_CELL`` rows.
    """
    key_window = Window.partitionBy(*keys)
    row_bounds = cells.groupBy(*keys, row).agg(
        F.min(column).alias("_first"), F.max(column).alias("_last")
    )
    grid_bounds = row_bounds.withColumns(
        {
            "_first": F.min("_first").over(key_window),
            "_last": F.max("_last").over(key_window),
        }
    )
    # Repartition explicitly: AQE cannot anticipate the explode and would coalesce these few rows into one partition.
    repartitioned = grid_bounds.repartition(get_shuffle_partitions(cells), *keys, row)
    empty_cells = repartitioned.select(
        *keys, row, F.explode(F.sequence("_first", "_last")).alias(column)
    )
    totals = (
        F.zeroifnull(F.sum(value_col)).alias(value_col) for value_col in value_cols
    )
    return (
        cells.unionByName(empty_cells, allowMissingColumns=True)
        .groupBy(*keys, row, column)
        .agg(*totals)
    )
