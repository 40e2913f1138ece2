"""Prefix filtering for large groups of similar texts. Prunes pairs without enumerating them, with no false negatives.

The shingles of a group are ordered by ascending document frequency. The overlap of two texts is contained in their
*suffixes* starting at the first common shingle, so these suffixes bound their similarity. A text's *prefix* consists of
the shingles whose suffix weight is at least the threshold. Similar texts therefore share a prefix shingle at which the
suffix bound reaches the threshold (a weighted variant of Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008).

A group is identified by its ``main`` component. Only pairs from different ``component``s are candidates, and these can
match only on a *shared* shingle, one that occurs in several components. All other shingles sort first and are never
emitted, so a text with enough of them has an empty prefix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from haulwire.llm import ragged
from haulwire.llm.corpus import stored
from haulwire.llm.prob_minhash import Shingles
from haulwire.operators.hot_keys import find_hot_keys
from haulwire.operators.lookups import join_lookup
from haulwire.operators.sizing import get_shuffle_partitions

_ROUNDING_TOLERANCE = 1e-6
_SHINGLE_KEY_COLUMNS = ["main", "shingle"]
_MEMBER_COLUMNS = ["main", "node", "component", "load"]
_SHINGLE_STATS_SCHEMA = (
    "main bigint, block int, shard bigint, "
    "shingle array<bigint>, holders array<bigint>, least array<bigint>, greatest array<bigint>"
)
_MERGE_UFUNCS = {"holders": np.add, "least": np.minimum, "greatest": np.maximum}
_SHARED_SHINGLES_SCHEMA = "main bigint, block int, shingle bigint, holders bigint"
_PREFIX_ENTRY_SCHEMA = "main bigint, node bigint, component bigint, load bigint, shingle bigint, weight double, length bigint, unit double"
# Any n of a suffix's ``length`` shingles weigh at most ``surplus + n * unit``; ``unit`` is the text's minimum weight.
_SUFFIX_COLUMNS = ["weight", "length", "unit", "surplus"]


@dataclass(frozen=True)
class PrefixFilter:
    """Finds the members of a group whose similarity to a member of another component may reach ``threshold``."""

    threshold: float
    shingle_words: int

    def prefixes(self, blocks: GroupedData) -> DataFrame:
        """Return one row per member and prefix ``shingle`` that may produce a match, with its suffix statistics.

        ``blocks`` contains the members grouped by ``main`` and ``block``. Each row has the member's ``text`` and the
        number of ``shards`` used to count its group's shingles.
        """
        surplus = F.col("weight") - F.col("length") * F.col("unit")
        is_non_main = F.col("component") != F.col("main")
        entries = self._listed_prefixes(blocks, self._contested_shingles(blocks))
        prefixes = stored(
            entries.withColumns({"surplus": surplus, "is_stray": is_non_main})
        )
        with_bounds = _filter_shared_shingles(
            prefixes,
            of_all=_upper_bound_suffix(F.lit(True)),
            of_strays=_upper_bound_suffix(is_non_main),
        )
        other_suffix = F.when(is_non_main, F.col("of_all")).otherwise(
            F.col("of_strays")
        )
        return stored(
            with_bounds.where(self._may_reach(other_suffix)).drop("of_all", "of_strays")
        )

    def partners(self, prefixes: DataFrame) -> DataFrame:
        """Join the rows of :meth:`prefixes`, tagged with their ``own`` block, to each candidate ``partner`` block.

        Members outside the main component (``is_stray``) must not share a block with it. The result is symmetric: two
        similar members are each paired with the other's block.
        """
        block_stats = prefixes.groupBy(
            *_SHINGLE_KEY_COLUMNS, "is_stray", F.col("own").alias("partner")
        ).agg(_upper_bound_suffix(F.lit(True)).alias("best"), *_component_min_max())
        # Non-main members join to every block; main members join only to non-main blocks.
        block_lookup = block_stats.withColumn(
            "is_stray",
            F.explode(F.array_distinct(F.array(F.lit(True), ~F.col("is_stray")))),
        )
        join_keys = [*_SHINGLE_KEY_COLUMNS, "is_stray"]
        joined = join_lookup(
            prefixes,
            block_lookup,
            join_keys,
            "inner",
            hot=find_hot_keys(prefixes, join_keys, "node"),
        )
        candidates = joined.where("component != least OR component != greatest").where(
            self._may_reach(F.col("best"))
        )
        return candidates.select(*_MEMBER_COLUMNS, "own", "partner")

    def _contested_shingles(self, blocks: GroupedData) -> DataFrame:
        """Return each block's shared shingles with their document frequency (``holders``) across the whole group.

        Each block pre-aggregates its statistics per distinct shingle, then splits them by shard for the final merge.
        """
        shingle_words = self.shingle_words

        def aggregate_block(rows: pa.Table) -> pa.Table:
            shingles = Shingles.of(rows["text"].combine_chunks(), shingle_words)
            components = rows["component"].to_numpy()[
                ragged.offsets_to_segment_ids(shingles.offsets)
            ]
            hashes = shingles.hashes.view(np.int64)
            stats = _merged(
                hashes,
                holders=np.ones_like(hashes),
                least=components,
                greatest=components,
            )
            shards = stats["shingle"] % rows["shards"][0].as_py()
            order = np.argsort(shards)
            offsets = ragged.runs(shards[order])
            block_keys = _take_block_keys(rows, np.zeros_like(offsets[1:]))
            shard_stats = {
                name: ragged.to_list_array(values[order], offsets)
                for name, values in stats.items()
            }
            return pa.table(
                {**block_keys, "shard": shards[order[offsets[:-1]]], **shard_stats}
            )

        partial_stats = blocks.applyInArrow(aggregate_block, _SHINGLE_STATS_SCHEMA)
        by_shard = partial_stats.repartition(
            get_shuffle_partitions(partial_stats), "main", "shard"
        ).groupBy("main", "shard")
        return stored(
            by_shard.applyInArrow(
                _find_shared_shingles_in_shard, _SHARED_SHINGLES_SCHEMA
            )
        )

    def _listed_prefixes(
        self, blocks: GroupedData, shared_shingles: DataFrame
    ) -> DataFrame:
        """Return the shared shingles in each text's prefix, with suffix statistics. Tasks emit no other shingles."""
        shingle_words = self.shingle_words
        threshold = self.threshold

        def build_prefix_entries(rows: pa.Table, shingle_counts: pa.Table) -> pa.Table:
            shingles = Shingles.of(rows["text"].combine_chunks(), shingle_words)
            hashes = shingles.hashes.view(np.int64)
            text_ids = ragged.offsets_to_segment_ids(shingles.offsets)
            indices = (
                pc.index_in(hashes, shingle_counts["shingle"].combine_chunks())
                .fill_null(-1)
                .to_numpy()
            )
            doc_freqs = np.append(shingle_counts["holders"].to_numpy(), 0)[indices]
            order = np.lexsort((doc_freqs, text_ids))
            weights = shingles.shares[order]
            last_indices = shingles.offsets[text_ids + 1] - 1
            columns = {
                "shingle": hashes[order],
                "weight": _segmented_suffix_sums(last_indices, weights),
                "length": last_indices - np.arange(len(last_indices)) + 1,
                "unit": np.minimum.reduceat(weights, shingles.offsets[:-1])[text_ids],
            }
            members = {
                name: rows[name].to_numpy()[text_ids] for name in _MEMBER_COLUMNS
            }
            in_prefix = columns["weight"] >= threshold - _ROUNDING_TOLERANCE
            return pa.table(members | columns).filter(
                in_prefix & (doc_freqs[order] > 0)
            )

        return blocks.cogroup(shared_shingles.groupBy("main", "block")).applyInArrow(
            build_prefix_entries, _PREFIX_ENTRY_SCHEMA
        )

    def _may_reach(self, other_suffix: Column) -> Column:
        """Return whether the row's suffix and ``other_suffix`` reach the threshold, assuming maximum overlap."""
        overlap = F.least(
            "weight", F.col("surplus") + other_suffix["length"] * F.col("unit")
        )
        other_overlap = F.least(
            other_suffix["weight"],
            other_suffix["surplus"] + F.col("length") * other_suffix["unit"],
        )
        return overlap * other_overlap >= (self.threshold - _ROUNDING_TOLERANCE) * (
            overlap + other_overlap - overlap * other_overlap
        )


def _find_shared_shingles_in_shard(rows: pa.Table) -> pa.Table:
    partial_stats = {
        name: pc.list_flatten(rows[name]).to_numpy()
        for name in ["shingle", *_MERGE_UFUNCS]
    }
    totals = _merged(**partial_stats)
    indices = np.searchsorted(totals["shingle"], partial_stats["shingle"])
    block_keys = _take_block_keys(
        rows,
        np.repeat(
            np.arange(len(rows)), pc.list_value_length(rows["shingle"]).to_numpy()
        ),
    )
    shingle_counts = pa.table(
        {
            **block_keys,
            "shingle": partial_stats["shingle"],
            "holders": totals["holders"][indices],
        }
    )
    return shingle_counts.filter((totals["least"] != totals["greatest"])[indices])


def _merged(shingle: np.ndarray, **tallies: np.ndarray) -> dict[str, np.ndarray]:
    """Aggregate ``tallies`` by shingle using ``_MERGE_UFUNCS``, in ascending shingle order."""
    order = np.argsort(shingle)
    starts = ragged.runs(shingle[order])[:-1]
    totals = {
        name: ufunc.reduceat(tallies[name][order], starts)
        for name, ufunc in _MERGE_UFUNCS.items()
    }
    return {"shingle": shingle[order[starts]], **totals}


def _take_block_keys(rows: pa.Table, indices: np.ndarray) -> dict[str, np.ndarray]:
    return {name: rows[name].to_numpy()[indices] for name in ["main", "block"]}


def _filter_shared_shingles(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Keep the rows whose shingle occurs in more than one component, and add the per-shingle ``aggregates``."""
    shingle_stats = rows.groupBy(*_SHINGLE_KEY_COLUMNS).agg(
        *_component_min_max(), *(expr.alias(name) for name, expr in aggregates.items())
    )
    shared = shingle_stats.where("least != greatest").drop("least", "greatest")
    return join_lookup(
        rows,
        shared,
        _SHINGLE_KEY_COLUMNS,
        "inner",
        hot=find_hot_keys(rows, _SHINGLE_KEY_COLUMNS, "node"),
    )


def _component_min_max() -> list[Column]:
    return [F.min("component").alias("least"), F.max("component").alias("greatest")]


def _upper_bound_suffix(condition: Column) -> Column:
    """Return an upper bound on the suffixes of the rows matching ``condition``: the maximum of each statistic."""
    return F.struct(
        *(F.max(F.when(condition, F.col(name))).alias(name) for name in _SUFFIX_COLUMNS)
    )


def _segmented_suffix_sums(last_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    cumulative = np.cumsum(values)
    return cumulative[last_indices] - cumulative + values
