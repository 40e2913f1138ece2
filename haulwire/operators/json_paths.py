"""Flatten JSON with an unknown schema, one nesting level at a time and entirely within the JVM."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwire.functions.columns import recode
from haulwire.functions.json_text import with_json_object
from haulwire.sources.storage import materialize

_KINDS_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"


def extract_json_leaves(
    df: DataFrame, id_cols: Sequence[str], json_col: str
) -> DataFrame:
    """Return ``id_cols`` with the ``path``, ``kind`` and ``value`` of every leaf in arbitrarily nested JSON objects.

    Paths join object keys with dots and use ``[]`` for all array elements. Numbers are serialized without trailing
    zeros. Duplicate keys keep the last value. Inputs that are not JSON objects produce no rows. Each level is parsed
    once and materialized, so the result does not depend on the session config at read time.
    """
    path, node = F.col("path"), F.col("node")

    def build_child(child_path: Column, value: Column) -> Column:
        return F.struct(
            child_path.alias("path"),
            value.alias("node"),
            F.to_json(value).alias("spelled"),
        )

    entries = F.map_entries(node.try_cast("map<string, variant>"))
    children = F.coalesce(
        F.transform(
            entries,
            lambda entry: build_child(
                F.concat_ws(".", path, entry["key"]), entry["value"]
            ),
        ),
        F.transform(
            node.try_cast("array<variant>"),
            lambda element: build_child(F.concat(path, F.lit("[]")), element),
        ),
    )
    kind = F.coalesce(
        recode(F.left("spelled", F.lit(1)), _KINDS_BY_FIRST_CHAR), F.lit("number")
    )
    has_children = kind.isin("object", "array") & (F.octet_length("spelled") > 2)
    value = F.when(kind == "string", node.cast("string")).otherwise(F.col("spelled"))

    documents_df = with_json_object(
        df.select(*id_cols, json_col), json_col, "", "_object"
    ).where(F.isnotnull("_object"))
    level_df = documents_df.select(
        *id_cols,
        F.lit(None).cast("string").alias("path"),
        F.col(json_col).alias("value"),
    )
    node_cols = (
        "path",
        kind.alias("kind"),
        value.alias("value"),
        has_children.alias("_has_children"),
    )
    leaf_dfs = []
    with _allow_duplicate_json_keys(df.sparkSession):
        while not leaf_dfs or not level_df.isEmpty():
            parsed_df = level_df.withColumn("node", F.try_parse_json("value")).select(
                *id_cols, F.inline(children)
            )
            nodes_df = materialize(parsed_df.select(*id_cols, *node_cols))
            leaf_dfs.append(nodes_df.where("NOT _has_children").drop("_has_children"))
            level_df = nodes_df.where("_has_children")
    return reduce(DataFrame.unionByName, leaf_dfs)


@contextmanager
def _allow_duplicate_json_keys(spark: SparkSession) -> Iterator[None]:
    original_value = spark.conf.get(_ALLOW_DUPLICATE_KEYS_SETTING)
    spark.conf.set(_ALLOW_DUPLICATE_KEYS_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_ALLOW_DUPLICATE_KEYS_SETTING, original_value)
