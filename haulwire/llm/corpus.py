"""Shared helpers for document tables: document keys, materialization and size-limited sampling."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from haulwire.functions.columns import ColumnOrName
from haulwire.operators.lookups import first_per_key
from haulwire.sources.storage import create_temp_folder
from haulwire.sources.tables import create_literal_df

# Composite key that identifies a document even if doc_id is null or duplicated. Sorts by doc_id with nulls last.
DOCUMENT_KEY_COLUMNS = ["id", "version"]
DOCUMENT_KEY_SCHEMA = "id bigint, version bigint"

_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(text, F.lit(""))


def document_key() -> list[Column]:
    """Return the expressions for ``DOCUMENT_KEY_COLUMNS``. Rows with the same ``doc_id`` and ``text`` share a key."""
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID)),
        F.xxhash64(text_or_empty()),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY_COLUMNS``, ``doc_id`` and the full ``text`` of each row."""
    key_columns = (
        expr.alias(name) for name, expr in zip(DOCUMENT_KEY_COLUMNS, document_key())
    )
    return docs.select(*key_columns, "doc_id", text_or_empty().alias("text"))


def generate_temp_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of ``df``."""
    prefix = "_"
    while any(column.startswith(prefix) for column in df.columns):
        prefix += "_"
    return [prefix + name for name in names]


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Expand an expensive struct into columns, evaluating it once per row. Columns with the same names are replaced."""
    (temp_column,) = generate_temp_column_names(df, "result")
    computed = df.select("*", F.explode(F.array(struct_column)).alias(temp_column))
    fields = computed.schema[temp_column].dataType.names
    return computed.withColumns(
        {field: F.col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage so it survives executor loss, and clean up its upstream shuffle files."""
    spark = df.sparkSession
    path = f"{create_temp_folder(spark, 'corpus')}/rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class SampleLimit:
    """The maximum row count and total text size in bytes of a training sample."""

    rows: int
    text_bytes: int

    def pick(self, candidates: DataFrame) -> list[Row]:
        """Sample the candidates with the lowest hashes (``ticket``), skipping texts that exceed the remaining budget.

        ``candidates`` must have the columns from :func:`sample_columns` and a ``target``. Duplicate texts count once,
        with their mean target. The sample is independent of partitioning.
        """
        distinct_texts = candidates.groupBy("ticket", "size").agg(
            F.round(F.avg("target"), 6).alias("target")
        )
        sample, remaining_bytes = [], self.text_bytes
        for candidate in distinct_texts.orderBy("ticket").take(self.rows):
            if candidate.size <= remaining_bytes:
                sample.append(candidate)
                remaining_bytes -= candidate.size
        return sample

    def draw(self, df: DataFrame) -> DataFrame:
        """Return a sample of rows deduplicated by ``text``, with the sampling hash in ``ticket``."""
        sample = self.pick(df.select(*sample_columns(), F.lit(0.0).alias("target")))
        return select_sampled_texts(df, sample, *df.drop("text").columns).drop("target")

    def pick_both_classes(self, candidates: DataFrame) -> list[Row]:
        """Stratify the sample on ``target >= 0.5``, giving each class half the limit so a rare class is represented."""
        class_limit = SampleLimit(self.rows // 2, self.text_bytes // 2)
        return class_limit.pick(candidates.where("target >= 0.5")) + class_limit.pick(
            candidates.where("target < 0.5")
        )


def sample_columns() -> list[Column]:
    """Return the sampling hash (``ticket``) and byte length (``size``) of ``text``."""
    return [
        F.xxhash64(text_or_empty()).alias("ticket"),
        F.octet_length(text_or_empty()).alias("size"),
    ]


def select_sampled_texts(df: DataFrame, sample: list[Row], *columns: str) -> DataFrame:
    """Select ``ticket``, ``target``, the full ``text`` and ``columns`` for rows sampled by a :class:`SampleLimit`."""
    lookup = create_literal_df(
        df.sparkSession,
        [(row.ticket, row.target) for row in sample],
        "ticket long, target double",
    )
    texts = df.select(
        sample_columns()[0], text_or_empty().alias("text"), *columns
    ).join(F.broadcast(lookup), "ticket")
    return first_per_key(texts, ["ticket", "target"], F.hash("text", *columns))
