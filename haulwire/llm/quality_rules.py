"""Quality filtering with count-based rules and a likelihood ratio against trusted text (based on Xie et al., 2023).

Words are split on ASCII whitespace. Both steps are row-wise and use built-in DataFrame functions; the only shuffle is
for the bucket counts, which are pre-aggregated in each task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.functions.columns import let
from haulwire.llm.corpus import stored, text_or_empty, with_struct_fields
from haulwire.operators.lookups import join_lookup

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_BROADCAST_IDS = 4_000_000

_WINDOW_WORDS = 8
_WHITESPACE = r"\x20\x09-\x0D"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Weights are fixed-point integers (thousandths), so that scores do not depend on summation order.
_WEIGHT_SCALE = 1000


@dataclass(frozen=True)
class LikelihoodRatio:
    """The log-likelihood ratio of trusted to raw text for each n-gram hash bucket.

    The n-gram features of a text are its unigrams, its bigrams, and the last two characters of each word.
    """

    weights: Sequence[int]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted: DataFrame,
        buckets: int = 2**15,
        smoothing: float = 20.0,
    ) -> LikelihoodRatio:
        """Fit the raw multinomial on all ``docs`` and the target on those whose ``doc_id`` is in ``trusted``.

        The raw counts are scaled to the target's total, and ``smoothing`` is added to both to shrink the weights of
        sparse buckets toward 0. If there are no trusted words, all weights are 0.
        """
        trusted_ids = stored(
            trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
        )
        lookup = (
            F.broadcast(trusted_ids)
            if trusted_ids.count() <= MAX_BROADCAST_IDS
            else trusted_ids
        )
        labeled_docs = join_lookup(docs.select("doc_id", "text"), lookup, ["doc_id"])
        ngrams = labeled_docs.select(
            "trusted", F.explode(_apply_to_words(_ngram_features)).alias("gram")
        )
        counts = (
            ngrams.groupBy(F.pmod("gram", buckets))
            .agg(F.count("*"), F.count("trusted"))
            .collect()
        )
        scale = sum(target for _, _, target in counts) / max(
            sum(raw for _, raw, _ in counts), 1
        )
        weights = [0] * buckets
        for bucket, raw, target in counts:
            weights[bucket] = round(
                _WEIGHT_SCALE
                * math.log((target + smoothing) / (raw * scale + smoothing))
            )
        return cls(weights)

    def judge(self, docs: DataFrame, min_log_ratio: float = -0.25) -> DataFrame:
        """Add five count columns, ``log_ratio``, ``base_failed`` and ``kept`` to every row.

        The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank
        lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by an 8-gram that occurs more than
        once in the text).

        A text fails the base rules if it has fewer than ``MIN_WORDS`` words, or over ``MAX_REPEAT_PERCENT`` percent of
        them are repeated. Otherwise it is kept if its mean n-gram weight is at least ``min_log_ratio``. Null and empty
        texts have zero counts, score 0 and fail. A row's result depends only on its own text.
        """
        # The optimizer constant-folds this into one array; individual literals would each require a Py4J call.
        weight_array = F.split(F.lit(",".join(map(str, self.weights))), ",").cast(
            "array<bigint>"
        )

        def compute_mean_weight(ngrams: Column) -> Column:
            def add_weight(acc: Column, ngram: Column) -> Column:
                return acc + F.get(
                    weight_array,
                    F.pmod(ngram, F.lit(len(self.weights)).cast("bigint")).cast("int"),
                )

            return (
                F.aggregate(ngrams, F.lit(0).cast("bigint"), add_weight)
                / F.greatest(F.size(ngrams), F.lit(1))
                / _WEIGHT_SCALE
            )

        def compute_metrics(words: Column, hashes: Column, pairs: Column) -> Column:
            log_ratio = let(_ngram_features(words, hashes, pairs), compute_mean_weight)
            return F.struct(
                *_quality_count_columns(text_or_empty(), words, pairs),
                log_ratio.alias("log_ratio"),
            )

        n_words = F.col("n_words")
        base_failed = (n_words < MIN_WORDS) | (
            100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
        )
        flag_columns = {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("log_ratio") >= min_log_ratio),
        }
        return with_struct_fields(docs, _apply_to_words(compute_metrics)).withColumns(
            flag_columns
        )


def _quality_count_columns(text: Column, words: Column, pairs: Column) -> list[Column]:
    windows = let(
        _double_ngram_size(pairs, 2),
        lambda four_grams: _double_ngram_size(four_grams, 4),
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]"))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": let(
            lines,
            lambda non_blank: F.size(non_blank) - F.size(F.array_distinct(non_blank)),
        ),
        "n_repeat_words": let(windows, _count_words_in_repeated_windows),
    }
    return [count.cast("bigint").alias(name) for name, count in counts.items()]


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Sorting makes duplicates adjacent, so the cost is O(n log n). Most texts have no duplicates and skip the sort.
    """

    def find_duplicate_positions(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_entries, index - 1)["window"],
                F.get(sorted_entries, index + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_entries, has_duplicate)["place"])

    def count_covered_words(positions: Column) -> Column:
        new_word_counts = F.transform(
            positions,
            lambda pos, i: F.least(pos - F.get(positions, i - 1), F.lit(_WINDOW_WORDS)),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, count: acc + count)

    entries = F.transform(
        windows,
        lambda window, pos: F.struct(window.alias("window"), pos.alias("place")),
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        let(let(F.sort_array(entries), find_duplicate_positions), count_covered_words)
    )


def _apply_to_words(func: Callable[[Column, Column, Column], Column]) -> Column:
    """Apply ``func`` to the text's words, their 64-bit hashes and their bigram hashes, computing each only once."""

    def with_words(words: Column) -> Column:
        word_hashes = F.transform(words, lambda word: F.xxhash64(word))
        return let(
            word_hashes,
            lambda hashes: let(
                _double_ngram_size(hashes, 1), partial(func, words, hashes)
            ),
        )

    return let(
        F.array_remove(F.split(text_or_empty(), f"[{_WHITESPACE}]"), ""), with_words
    )


def _ngram_features(words: Column, hashes: Column, pairs: Column) -> Column:
    return F.concat(
        hashes,
        pairs,
        F.transform(
            words, lambda word: F.hash(F.substring(word, -2, 2)).cast("bigint")
        ),
    )


def _double_ngram_size(ngrams: Column, size: int) -> Column:
    """Combine the hashes of all n-grams of ``size`` words into the hashes of all n-grams of ``2 * size`` words."""
    count = F.greatest(F.size(ngrams) - size, F.lit(0))
    return F.zip_with(
        F.slice(ngrams, 1, count), F.slice(ngrams, size + 1, count), _joined
    )


def _joined(first: Column, second: Column) -> Column:
    return F.xxhash64(first).bitwiseXOR(second)
