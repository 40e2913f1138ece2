"""Connected components by iterative graph contraction, using only min aggregations and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwire.llm.corpus import stored
from haulwire.operators.hot_keys import find_hot_keys
from haulwire.operators.lookups import join_lookup


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every non-isolated ``node``, given edges with numeric columns ``a`` and ``b``.

    A component's id is one of its node ids. Each iteration contracts the nodes that share the same minimum neighbour.
    Ordering by node id collapses stars and cliques immediately. Every third iteration orders by hash instead, which
    shortens any path by a constant factor, so the number of iterations is logarithmic. Each iteration is materialized
    to shared storage.
    """
    mappings = []
    edges = _materialize_edges(input_edges)
    while not edges.isEmpty():
        priority = (
            F.xxhash64("near", F.lit(len(mappings)))
            if len(mappings) % 3 == 2
            else F.col("near")
        )
        endpoints = F.explode(F.array("a", "b"))
        neighbours = edges.withColumn("node", endpoints).select(
            "node", endpoints.alias("near")
        )
        assignments = stored(
            neighbours.groupBy("node").agg(
                F.min_by("near", priority).alias("component")
            )
        )
        mappings.append(assignments)
        edges = _materialize_edges(relabel(edges, assignments, a="b", b="a"))
    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = stored(relabel(mapping, labels, component="node"))
    return labels


def relabel(df: DataFrame, labels: DataFrame, **salt_columns: str) -> DataFrame:
    """Replace node ids with their component ids, leaving unlabelled nodes unchanged.

    Each keyword argument maps a node id column to the column used to salt its hot keys.
    """
    relabelled = df
    for node_column, salt_column in salt_columns.items():
        lookup = labels.select(
            F.col("node").alias(node_column), F.col("component").alias("_label")
        )
        joined = join_lookup(
            relabelled,
            lookup,
            [node_column],
            hot=find_hot_keys(df, [node_column], salt_column),
        )
        relabelled = joined.withColumn(
            node_column, F.coalesce("_label", node_column)
        ).drop("_label")
    return relabelled


def _materialize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.where("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return stored(canonical_edges.distinct())
