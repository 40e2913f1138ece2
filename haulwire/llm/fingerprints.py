"""I-Match fingerprints with randomized lexicons (Chowdhury et al., 2002; Kolcz et al., 2004), using the DataFrame API.

Very common terms are uninformative and very rare ones are often noise, so a fingerprint hashes only the sorted,
distinct mid-frequency terms. Since changing a single term changes that hash, additional hashes each cover a random
subset of the lexicon. An edit then only affects the hashes whose subsets contain a changed term.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.functions.columns import ColumnOrName, let
from haulwire.llm.corpus import stored, text_or_empty
from haulwire.operators.lookups import join_lookup

MAX_BROADCAST_TERMS = 2_000_000

_TERM_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
_HASH_SEPARATOR = "-"
# Below this lexicon coverage, a text may have so many near-duplicates that only their edits remain in the IDF range.
_CROWDED_OUT_SHARE = 0.25


@dataclass(frozen=True)
class IMatch:
    """I-Match fingerprinting over a lexicon of the terms with an IDF between ``min_idf`` and ``max_idf``.

    IDF is ``ln(document count / document frequency)``. For each n in ``thinnings``, a random 1/n of the lexicon is
    split into ``subsets`` subsets. Large subsets distinguish near-duplicates from heavier edits, while small ones still
    match long texts that only partially overlap.
    """

    min_idf: float = 3.0
    max_idf: float = 9.0
    thinnings: Sequence[int] = (1, 4, 16)
    subsets: int = 16
    min_terms: int = 3

    def lexicon(self, docs: DataFrame) -> DataFrame:
        """Return the hashes of the lowercased terms in the IDF range, as ``term``. Identical term lists count once.

        A large cluster of near-duplicates would push its own terms out of the IDF range. To compensate, all texts with
        low lexicon coverage after the first pass are counted together as a single document.

        Regardless of corpus size, the lexicon has at most ``exp(max_idf)`` times as many terms as an average document.
        It gets a broadcast hint if it has no more than ``MAX_BROADCAST_TERMS`` terms.
        """
        texts = _hash_texts(docs)
        doc_freqs = stored(_count_document_frequencies(texts))
        lexicon = self._band(doc_freqs)
        words = _join_lexicon(texts, lexicon).where("word != ''")
        coverage = words.groupBy("text_hash").agg(
            (F.count("term") / F.count("*")).alias("share")
        )
        low_coverage_hashes = stored(
            coverage.where(F.col("share") < _CROWDED_OUT_SHARE).select("text_hash")
        )
        if low_coverage_hashes.isEmpty():
            return lexicon
        low_coverage_texts = join_lookup(
            texts, low_coverage_hashes, ["text_hash"], "left_semi"
        )
        corrections = _count_document_frequencies(low_coverage_texts).withColumn(
            "count", 1 - F.col("count")
        )
        return self._band(
            stored(
                doc_freqs.unionByName(corrections)
                .groupBy("term")
                .agg(F.sum("count").alias("count"))
            )
        )

    def fingerprints(self, docs: DataFrame, lexicon: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text_hash`` and ``fingerprint`` for each distinct document. Empty input yields no rows.

        A fingerprint has one hash for the full lexicon and one per subset, left empty if the text has no terms in that
        subset. A text with fewer than ``min_terms`` lexicon terms falls back to all of its terms, and omits the subset
        hashes if it still has too few. A text with no terms, such as a null or empty one, uses only its text hash.
        Other input columns are ignored.
        """
        word_hash = F.shiftright(F.xxhash64("word"), 32).cast("int")
        in_lexicon = F.isnotnull("term")
        words_by_doc = _join_lexicon(_hash_texts(docs, "doc_id"), lexicon).groupBy(
            "doc_id", "text_hash"
        )
        word_hashes = words_by_doc.agg(
            F.array_distinct(F.collect_list(F.when(in_lexicon, word_hash))).alias(
                "inside"
            ),
            F.collect_list(
                F.when(~in_lexicon & (F.col("word") != ""), word_hash)
            ).alias("outside"),
        )
        terms = F.when(F.size("inside") >= self.min_terms, F.col("inside")).otherwise(
            F.array_union("inside", "outside")
        )
        doc_terms = word_hashes.select(
            "doc_id", "text_hash", F.sort_array(terms).alias("terms")
        )
        full_hash = F.hex(F.xxhash64("terms"))
        hashes = F.concat_ws(
            _HASH_SEPARATOR, full_hash, *map(self._subset_hashes, self.thinnings)
        )
        size = F.size("terms")
        fingerprint = (
            F.when(size >= self.min_terms, hashes)
            .when(size > 0, full_hash)
            .otherwise(F.hex("text_hash"))
        )
        return doc_terms.select(
            "doc_id", "text_hash", F.lower(fingerprint).alias("fingerprint")
        )

    def _band(self, doc_freqs: DataFrame) -> DataFrame:
        is_empty_word = F.col("term") == F.xxhash64(F.lit(""))
        (doc_count,) = (
            doc_freqs.where(is_empty_word).agg(F.zeroifnull(F.sum("count"))).first()
        )
        idf = F.log(F.lit(doc_count) / F.col("count"))
        lexicon = stored(
            doc_freqs.where(
                ~is_empty_word & idf.between(self.min_idf, self.max_idf)
            ).select("term")
        )
        return (
            F.broadcast(lexicon) if lexicon.count() <= MAX_BROADCAST_TERMS else lexicon
        )

    def _subset_hashes(self, downsample_factor: int) -> Column:
        def get_bucket(term: Column) -> Column:
            return F.pmod(
                F.hash(term, F.lit(downsample_factor)), downsample_factor * self.subsets
            )

        def hash_terms(terms: Column) -> Column:
            return F.when(
                F.size(terms) > 0, F.hex(F.shiftrightunsigned(F.xxhash64(terms), 32))
            ).otherwise("")

        def bucketize(sampled_terms: Column) -> Column:
            buckets = F.sequence(F.lit(0), F.lit(self.subsets - 1))
            return F.transform(
                buckets,
                lambda bucket: F.filter(
                    sampled_terms, lambda term: get_bucket(term) == bucket
                ),
            )

        return F.transform(
            let(
                F.filter("terms", lambda term: get_bucket(term) < self.subsets),
                bucketize,
            ),
            hash_terms,
        )


def fingerprint_similarity(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the fraction of matching hashes, ignoring those empty in both: 1 for duplicates, near 0 if unrelated."""
    hashes = F.split(first, _HASH_SEPARATOR), F.split(second, _HASH_SEPARATOR)
    match_flags = F.array_compact(
        F.zip_with(*hashes, lambda a, b: F.when((a != "") | (b != ""), a == b))
    )
    return let(
        match_flags,
        lambda flags: F.array_size(F.array_remove(flags, False)) / F.array_size(flags),
    )


def _hash_texts(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(
        *columns,
        text_or_empty().alias("text"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def _count_document_frequencies(texts: DataFrame) -> DataFrame:
    distinct_texts = texts.select(
        F.array_join(_words(F.col("text")), " ").alias("words")
    ).distinct()
    words = distinct_texts.select(F.explode(F.split("words", " ")).alias("word"))
    return words.groupBy(F.xxhash64("word").alias("term")).count()


def _join_lexicon(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    words = texts.withColumn("word", F.explode(_words(F.col("text")))).drop("text")
    return words.join(lexicon, F.xxhash64("word") == F.col("term"), "left")


def _words(text: Column) -> Column:
    """Return the distinct lowercased words, preceded by an empty-string sentinel.

    The sentinel provides the document count and ensures that texts without words still produce a row when exploded.
    """
    return F.array_distinct(
        F.split(F.concat(F.lit(" "), F.lower(text)), _TERM_SEPARATOR_PATTERN)
    )
