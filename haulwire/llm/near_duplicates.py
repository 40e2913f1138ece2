"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

1. Each document is sketched without a shuffle. Documents with identical shingles collapse into one *node*.
2. Nodes that match on a band share a bucket. Buckets are grouped into neighbourhoods around their most central node,
   the *hub*, so that a text is shuffled once rather than once per band.
3. Each neighbourhood is verified in blocks of bounded size, with the hub replicated to every block. A block emits one
   edge per node rather than every matching pair.
4. If a neighbourhood spans several blocks, the nodes outside its largest class are compared, block by block, with all
   its other nodes that an exact prefix filter cannot prune. Bucket sizes are not capped, so no candidate is dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from haulwire.llm import ragged
from haulwire.llm.chunks import apply_in_chunks
from haulwire.llm.components import connected_components, relabel
from haulwire.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    select_keyed_texts,
    stored,
    generate_temp_column_names,
)
from haulwire.llm.prefix_filter import PrefixFilter
from haulwire.llm.prob_minhash import Shingles
from haulwire.llm.words import hash_ngrams, salt_hashes
from haulwire.operators.hot_keys import find_hot_keys
from haulwire.operators.lookups import join_lookup, with_group_aggregates
from haulwire.operators.sizing import get_shuffle_partitions

_SKETCH_SCHEMA = "digest bigint, load bigint, buckets array<bigint>"


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose shingle counts have a probability Jaccard similarity of at least ``threshold``.

    A class is a connected component of linked documents. Case and whitespace are ignored, texts shorter than a shingle
    match only exact duplicates, and all null, empty and blank texts form one class. LSH misses a pair of similarity s
    with probability ``(1 - s ** band_size) ** bands``, which is 5 in a million at 0.8. A block holds up to
    ``block_texts`` texts, or fewer if their total shingle count exceeds ``block_shingles``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_size: int = 6
    block_texts: int = 512
    block_shingles: int = 400_000

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``class_id``, ``class_size`` and ``is_duplicate`` per row; other columns are ignored.

        The class id is the minimum ``doc_id`` in the class, or null if it has none. All other documents in the class
        are duplicates. Repeated input rows are preserved and count towards the size. Empty input gives empty output.
        """
        members = with_group_aggregates(
            stored(self._components(docs)),
            ["component"],
            spread_by="row",
            class_id=F.min("doc_id"),
            class_size=F.count("*"),
            original=F.min(F.struct(*DOCUMENT_KEY_COLUMNS)),
        )
        is_duplicate = F.struct(*DOCUMENT_KEY_COLUMNS) != F.col("original")
        return members.select(
            "doc_id", "class_id", "class_size", is_duplicate.alias("is_duplicate")
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to exactly one full row per class, keeping the lowest ``doc_id`` (nulls last)."""
        *key_cols, row_number_col = generate_temp_column_names(
            docs, *DOCUMENT_KEY_COLUMNS, "copy"
        )
        canonical_keys = (
            self._components(docs)
            .groupBy("component")
            .agg(F.min(F.struct(*DOCUMENT_KEY_COLUMNS)).alias("original"))
        )
        dedup_window = Window.partitionBy(*key_cols).orderBy(
            F.hash(F.struct("*").cast("string"))
        )
        ranked = docs.withColumns(dict(zip(key_cols, document_key()))).withColumn(
            row_number_col, F.row_number().over(dedup_window)
        )
        deduplicated = ranked.where(F.col(row_number_col) == 1).join(
            canonical_keys.select("original.*").toDF(*key_cols), key_cols, "left_semi"
        )
        return deduplicated.drop(*key_cols, row_number_col)

    def _components(self, docs: DataFrame) -> DataFrame:
        keyed_texts = select_keyed_texts(docs)
        compute_sketches = partial(
            _sketch, self.shingle_words, self.bands, self.band_size
        )
        clamped_load = F.least(
            F.greatest("load", F.lit(self.block_shingles // self.block_texts)),
            F.lit(self.block_shingles),
        )
        sketches = stored(
            keyed_texts.withColumn(
                "sketch",
                apply_in_chunks(compute_sketches, F.col("text"), _SKETCH_SCHEMA),
            )
            .select(
                *DOCUMENT_KEY_COLUMNS,
                "doc_id",
                F.monotonically_increasing_id().alias("row"),
                "sketch.*",
            )
            .withColumns({"load": clamped_load, "first_bucket": F.col("buckets")[0]})
        )
        # Use a composite key, since a 64-bit digest alone would collide across billions of texts.
        content_key = ["digest", "first_bucket"]
        rows = with_group_aggregates(
            sketches.drop("buckets"), content_key, spread_by="row", node=F.min("row")
        )
        rows = stored(rows.select(*DOCUMENT_KEY_COLUMNS, "doc_id", "row", "node"))
        nodes = sketches.groupBy(*content_key).agg(
            F.min("row").alias("node"),
            F.first("load").alias("load"),
            F.first("buckets").alias("buckets"),
        )
        members = self._neighbourhoods(nodes, sketches)
        candidate_keys = (
            rows.where("row = node")
            .join(members, "node", "left_semi")
            .select(*DOCUMENT_KEY_COLUMNS, "node")
        )
        texts = stored(
            join_lookup(keyed_texts, candidate_keys, DOCUMENT_KEY_COLUMNS, "inner")
            .select("node", "text")
            .distinct()
        )
        labels = self._verified_components(members, texts)
        return relabel(
            rows.withColumnRenamed("node", "component"), labels, component="row"
        )

    def _neighbourhoods(self, nodes: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return rows of ``hub``, ``node`` and ``load``. Any two nodes in the same bucket share a hub."""
        node_buckets = nodes.select(
            "node", "load", F.explode("buckets").alias("bucket")
        )
        bucket_stats = node_buckets.groupBy("bucket").agg(
            F.min("node").alias("least"), F.count("*").alias("size")
        )
        hot_keys = find_hot_keys(
            sketches.select(F.explode("buckets").alias("bucket")), ["bucket"], "node"
        )
        candidates = stored(
            join_lookup(
                node_buckets,
                bucket_stats.where("size > 1"),
                ["bucket"],
                "inner",
                hot=hot_keys,
            )
            .groupBy("node", "load")
            .agg(
                F.collect_set("least").alias("leasts"),
                F.sum("size").alias("centrality"),
            )
        )
        exploded_candidates = candidates.select(
            "node", "load", "centrality", F.explode("leasts").alias("least")
        )
        hub = F.max_by("node", F.struct("centrality", -F.col("node")))
        members = with_group_aggregates(
            exploded_candidates, ["least"], spread_by="node", hub=hub
        )
        return stored(members.select("hub", "node", "load").distinct())

    def _verified_components(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        # Each non-hub node goes to one block regardless of the block count, so use small blocks to balance the load.
        with_block_counts = with_group_aggregates(
            members, ["hub"], spread_by="node", blocks=self._blocks(4 * F.col("load"))
        )
        all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
        hashed_block = F.array(_hash_node_to_block("blocks"))
        blocks = F.when(F.col("node") == F.col("hub"), all_blocks).otherwise(
            hashed_block
        )
        assignments = stored(
            with_block_counts.withColumn("block", F.explode(blocks)).withColumn(
                "component", F.col("node")
            )
        )
        labels = connected_components(self._links(assignments, ["hub", "block"], texts))

        multi_block_members = assignments.where("blocks > 1")
        if multi_block_members.isEmpty():
            return labels
        tiles = self._remaining_tiles(
            stored(relabel(multi_block_members, labels, component="block")), texts
        )
        merges = connected_components(
            self._links(tiles, ["main", "stray_block", "block"], texts)
        )
        if merges.isEmpty():
            return labels
        newly_linked = merges.join(labels, "node", "left_anti")
        return stored(
            relabel(labels, merges, component="node").unionByName(newly_linked)
        )

    def _remaining_tiles(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Assign nodes to tiles (block pairs) so that each unmatched node is compared with its candidate matches.

        A node is unmatched (``is_stray``) if it is outside its neighbourhood's largest class (``main``). Unmatched
        nodes fill the first blocks and the largest class fills the rest. A tile pairs a block of unmatched nodes with
        itself or a later block, so nodes in the largest class are never compared with each other again. A node is only
        assigned to tiles where it still has a candidate match after prefix filtering.
        """
        component_loads = members.groupBy("hub", "component").agg(
            F.sum("load").alias("load")
        )
        largest_components = component_loads.groupBy("hub").agg(
            F.max_by("component", F.struct("load", "component")).alias("main"),
            F.count("*").alias("classes"),
        )
        hot_keys = find_hot_keys(members, ["hub"], "node")
        unresolved = join_lookup(
            members,
            largest_components.where("classes > 1"),
            ["hub"],
            "inner",
            hot=hot_keys,
        )
        unresolved = stored(
            unresolved.select("main", "node", "component", "load").distinct()
        )
        prefix_filter = PrefixFilter(self.threshold, self.shingle_words)
        count_exprs = {
            "shards": self._blocks(F.col("load")),
            "blocks": self._blocks(4 * F.col("load")),
        }
        with_counts = with_group_aggregates(
            unresolved, ["main"], spread_by="node", **count_exprs
        )
        assignments = stored(
            with_counts.withColumn("block", _hash_node_to_block("blocks"))
        )
        prefixes = prefix_filter.prefixes(
            _group_texts_by_tile(
                assignments, ["main", "block"], texts, "node", "load", "shards"
            )
        )

        is_unmatched = F.col("is_stray")
        num_unmatched_blocks = F.col("strays")
        candidates = prefixes.select("main", "node", "is_stray", "load").distinct()
        block_counts = candidates.groupBy("main").agg(
            self._blocks(F.when(is_unmatched, F.col("load")).otherwise(0)).alias(
                "strays"
            ),
            self._blocks(F.when(~is_unmatched, F.col("load")).otherwise(0)).alias(
                "others"
            ),
        )
        prefixes_with_counts = join_lookup(
            prefixes,
            block_counts,
            ["main"],
            "inner",
            hot=find_hot_keys(prefixes, ["main"], "node"),
        )
        hashed_block = F.when(is_unmatched, _hash_node_to_block("strays")).otherwise(
            num_unmatched_blocks + _hash_node_to_block("others")
        )
        tile_coords = {
            "stray_block": F.least("own", "partner"),
            "block": F.greatest("own", "partner"),
        }
        tiles = prefix_filter.partners(
            stored(prefixes_with_counts.withColumn("own", hashed_block))
        ).withColumns(tile_coords)
        return stored(
            tiles.select("main", *tile_coords, "node", "component").distinct()
        )

    def _links(
        self, assignments: DataFrame, tile_cols: Sequence[str], texts: DataFrame
    ) -> DataFrame:
        """Return edges between components that exact verification within a tile assigns to the same class."""
        shingle_words = self.shingle_words
        threshold = self.threshold

        def verify_tile(rows: pa.Table) -> pa.Table:
            old_labels = rows["component"].to_numpy()
            new_labels = Shingles.of(
                rows["text"].combine_chunks(), shingle_words
            ).classes(threshold, old_labels)
            return pa.table(
                {
                    "a": new_labels[new_labels != old_labels],
                    "b": old_labels[new_labels != old_labels],
                }
            )

        return _group_texts_by_tile(assignments, tile_cols, texts).applyInArrow(
            verify_tile, "a bigint, b bigint"
        )

    def _blocks(self, load: Column) -> Column:
        return F.ceil(F.sum(load) / self.block_shingles).cast("int")


def _group_texts_by_tile(
    assignments: DataFrame, tile_cols: Sequence[str], texts: DataFrame, *extra_cols: str
) -> GroupedData:
    with_texts = join_lookup(
        assignments,
        texts,
        ["node"],
        "inner",
        hot=find_hot_keys(assignments, ["node"], "block"),
    )
    return (
        with_texts.select(*tile_cols, *extra_cols, "component", "text")
        .repartition(get_shuffle_partitions(assignments), *tile_cols)
        .groupBy(*tile_cols)
    )


def _hash_node_to_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(block_count_col)).cast("int")


def _sketch(
    shingle_words: int, bands: int, band_size: int, texts: pa.Array
) -> pa.Array:
    shingles = Shingles.of(texts, shingle_words)
    banded_signatures = shingles.signatures(bands * band_size).reshape(
        len(texts), bands, band_size
    )
    buckets = salt_hashes(
        hash_ngrams(banded_signatures, band_size)[..., 0], np.arange(bands)
    )
    return ragged.to_struct_array(
        digest=shingles.digests().view(np.int64),
        load=np.diff(shingles.offsets),
        buckets=ragged.to_list_array(
            buckets.ravel().view(np.int64), np.arange(len(texts) + 1) * bands
        ),
    )
