"""Named corpus jobs. Each takes a Spark session and the directory containing the input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwire.llm.byte_bpe import ByteBpe
from haulwire.llm.fingerprints import IMatch
from haulwire.llm.main_text import fit_extractor, build_training_pages
from haulwire.llm.near_duplicates import NearDuplicateDetector
from haulwire.llm.packing import split_into_pieces, pack_pieces
from haulwire.llm.quality_classifier import fit_quality_classifier
from haulwire.llm.quality_rules import LikelihoodRatio
from haulwire.llm.repeated_passages import PassageDeduplicator
from haulwire.llm.token_counts import WordPieceCounter
from haulwire.llm.tokenizing import ID_BYTES, token_ids, resolve_vocabulary_file
from haulwire.llm.toxicity import ToxicityClassifier, fit_toxicity_classifier
from haulwire.sources.tables import read_table

END_OF_DOCUMENT_ID = 1


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents with the end-of-word BPE vocabulary and split them into pieces that fit a training sequence."""
    return split_into_pieces(
        docs,
        token_ids("text", resolve_vocabulary_file("word_bpe_49k.json", tokenizer_dir)),
        END_OF_DOCUMENT_ID,
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% evaluation split, whose labels must never be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_toxicity_classifier(
    spark: SparkSession, tables_dir: str
) -> ToxicityClassifier:
    """Train the toxicity classifier on all documents, using only the labels that are not held out."""
    labels = read_table(spark, tables_dir, "labels").where(~is_held_out())
    return fit_toxicity_classifier(read_table(spark, tables_dir, "documents"), labels)


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, adverts, comments and markup."""
    pages = read_table(spark, tables_dir, "pages")
    return (
        fit_extractor(build_training_pages(pages))
        .extract(pages)
        .select("page_id", "url", "text", "n_chars")
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint using a lexicon built from the whole corpus."""
    docs = read_table(spark, tables_dir, "documents")
    i_match = IMatch()
    return i_match.fingerprints(docs, i_match.lexicon(docs))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", is_held_out().alias("held_out"), "text"
    )
    return train_toxicity_classifier(spark, tables_dir).classify(docs).drop("text")


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it resembles those labelled as good."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = LikelihoodRatio.fit(
        docs, read_table(spark, tables_dir, "labels").where("quality = 1")
    ).judge(docs)
    return scored.select(*scored.drop("text", "log_ratio").columns, "log_ratio")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's probability of being good quality, from a model trained on heuristics without labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return fit_quality_classifier(docs).classify(docs).drop("text")


def packed_pieces(
    spark: SparkSession, tables_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return their positions, with checksums instead of token ids."""
    pieces = document_pieces(read_table(spark, tables_dir, "documents"), tokenizer_dir)
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def byte_bpe_round_trip(
    spark: SparkSession, tables_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with the multilingual byte-level vocabulary, returning digests of both results."""
    tokenizer = ByteBpe.from_file(
        resolve_vocabulary_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    encoded = read_table(spark, tables_dir, "documents").select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.expr(f"length(ids) div {ID_BYTES}").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur earlier in the corpus, and report the removals per document."""
    return PassageDeduplicator().remove(
        read_table(spark, tables_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class, using a similarity threshold of 0.8 over five-word shingles."""
    return NearDuplicateDetector().classes(read_table(spark, tables_dir, "documents"))


def word_piece_counts(
    spark: SparkSession, tables_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words and greedily matched word pieces, using a 32,000-token vocabulary."""
    counter = WordPieceCounter.from_sentencepiece(
        resolve_vocabulary_file("piece_bpe_32k.model", tokenizer_dir)
    )
    return counter.count(
        read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ).drop("text")
