"""Convert raw documents into packed training sequences in five stages, each writing its output as Parquet.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the last
preserve the input columns. Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwire.llm.corpus import stored
from haulwire.llm.jobs import document_pieces, train_toxicity_classifier
from haulwire.llm.near_duplicates import NearDuplicateDetector
from haulwire.llm.packing import assemble_sequences, pack_pieces
from haulwire.llm.quality_classifier import fit_quality_classifier
from haulwire.llm.repeated_passages import PassageDeduplicator
from haulwire.session import build_session
from haulwire.sources.tables import read_table

_log = logging.getLogger(__name__)


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank and low-quality documents, using a quality classifier fitted on ``docs``."""
    return _filter_by_classifier(docs, fit_quality_classifier(docs).classify, "kept")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. The classifier trains on the documents in ``sf_dir``, since the labels refer to those."""
    return _filter_by_classifier(
        docs, train_toxicity_classifier(spark, sf_dir).classify, "predicted = 0"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest ``doc_id`` in each cluster."""
    return NearDuplicateDetector().drop(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of long passages and update ``n_chars``. Drop a row only if this empties its text."""
    deduplicated = (
        PassageDeduplicator()
        .remove(_wrap_rows_in_struct(docs))
        .where("removed_words = 0 OR text != ''")
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return deduplicated.select(
        F.when(F.col("removed_words") > 0, row).otherwise(F.col("row")).alias("row")
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's token ids into chunks, each with a checksum and a position in a 2048-token sequence."""
    return pack_pieces(document_pieces(docs)).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", drop_junk),
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``, materializing each result in the session's shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
        _log.info("%s left %d rows", name, docs.count())
    return docs


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Wrap each row in a struct so that columns added by an operator cannot overwrite the caller's columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _filter_by_classifier(
    docs: DataFrame, classify: Callable[[DataFrame], DataFrame], condition: str
) -> DataFrame:
    return classify(_wrap_rows_in_struct(docs)).where(condition).select("row.*")


def main() -> None:
    """Run the stages and write the padded sequences."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack documents into training sequences."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    logging.basicConfig(level=logging.INFO)
    assemble_sequences(
        run(build_session("corpus-pipeline"), args.tables)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
