"""A weakly supervised quality classifier: overlapping heuristics label the corpus to train a linear scorer."""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from haulwire.llm import ragged
from haulwire.llm.chunks import apply_in_chunks
from haulwire.llm.corpus import SampleLimit, text_or_empty, with_struct_fields
from haulwire.llm.label_model import ABSTAIN, NO, YES, LabelModel
from haulwire.llm.linear import SparseFeatures, LinearScorer, dense_to_sparse_features
from haulwire.llm.weak_supervision import TrainingConfig, fit_weak_supervision
from haulwire.llm.words import (
    Words,
    make_byte_mask,
    count_keys_per_text,
    hash_ngrams,
    salt_hashes,
)


class LabelingFunction(NamedTuple):
    """Thresholds for labeling a text by its ratio of flagged words.

    Votes high quality at or below ``sound_up_to`` and low quality at or above ``junk_from``. Abstains in between, and
    on texts shorter than ``min_words``.
    """

    sound_up_to: float
    junk_from: float
    min_words: int


# Each labeling function is named after the kind of word it counts.
LABELING_FUNCTIONS = {
    "with_symbols": LabelingFunction(0.1, 0.25, 4),
    "without_letters": LabelingFunction(0.15, 0.35, 8),
    "in_capitals": LabelingFunction(0.2, 0.5, 4),
    "with_doubled_marks": LabelingFunction(0.05, 0.25, 4),
    "not_plain": LabelingFunction(0.2, 0.4, 4),
    "ending_in_marks": LabelingFunction(0.35, 0.75, 12),
    "stuttered": LabelingFunction(0.1, 0.35, 6),
    "long_and_echoed": LabelingFunction(0.05, 0.2, 6),
    "echoed": LabelingFunction(0.2, 0.4, 6),
    "in_repeated_phrases": LabelingFunction(0.4, 0.8, 20),
    "repeating_the_commonest": LabelingFunction(0.18, 0.3, 20),
}
TRAINING_SAMPLE = SampleLimit(rows=10_000, text_bytes=32 * 1024**2)

_REPEAT_LOOKBACK_WORDS = 3
# Added to the word count so that a single word cannot dominate the score of a very short text.
_SMOOTHING_WORDS = 5
_IS_UPPERCASE = make_byte_mask(string.ascii_uppercase)
_IS_LETTER = make_byte_mask(string.ascii_letters) | (np.arange(256) >= 128)
_IS_SYMBOL = make_byte_mask("#*$%&|<>{}[]^~\\=_")
_IS_PUNCTUATION = make_byte_mask(string.punctuation)
# Maps letters to a or A and digits to 0; all other bytes are unchanged.
_WORD_SHAPE_TABLE = np.select(
    [_IS_UPPERCASE, _IS_LETTER, make_byte_mask(string.digits)],
    list(b"Aa0"),
    np.arange(256),
).astype(np.uint8)


@dataclass(frozen=True)
class QualityClassifier:
    """A scorer for low-quality text, and the label model it was trained from.

    The label model holds the estimated accuracy of each of ``LABELING_FUNCTIONS``.
    """

    labels: LabelModel
    scorer: LinearScorer

    def classify(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Add ``score``, the probability that the text is high quality, and ``kept`` to every row, without a shuffle.

        Null, empty and blank texts score 0. Short texts are not penalized. A row's result depends only on its own
        text.
        """
        scorer = self.scorer

        def score_texts(texts: pa.Array) -> pa.Array:
            has_words = pc.binary_length(pc.ascii_trim_whitespace(texts)).to_numpy() > 0
            scores = np.where(has_words, 1 - scorer.probabilities(describe(texts)), 0.0)
            return ragged.to_struct_array(score=scores, kept=scores >= min_score)

        return with_struct_fields(
            docs,
            apply_in_chunks(score_texts, text_or_empty(), "score double, kept boolean"),
        )


def fit_quality_classifier(
    docs: DataFrame, sample: SampleLimit = TRAINING_SAMPLE
) -> QualityClassifier:
    """Estimate labeling function accuracies on all ``docs``, and train the scorer on the posteriors of a ``sample``."""
    return QualityClassifier(
        *fit_weak_supervision(
            docs, vote, TrainingConfig(describe, sample, rate=2.0, sparsity=2e-5)
        )
    )


def vote(texts: pa.Array) -> np.ndarray:
    """Apply ``LABELING_FUNCTIONS`` to each text and return the label matrix, where ``YES`` means low quality."""
    words = Words.of(texts)
    ratios = {
        **_suspect_word_ratios(words),
        **_repetition_ratios(words, words.hashes()),
    }
    votes = []
    for name, (
        lower_threshold,
        upper_threshold,
        min_words,
    ) in LABELING_FUNCTIONS.items():
        conditions = [
            words.counts < min_words,
            ratios[name] >= upper_threshold,
            ratios[name] <= lower_threshold,
        ]
        votes.append(np.select(conditions, [ABSTAIN, YES, NO], ABSTAIN))
    return np.column_stack(votes)


def describe(texts: pa.Array) -> SparseFeatures:
    """Extract features: square-root relative frequencies of words, word shapes and shape bigrams, and repetition ratios."""
    words = Words.of(texts)
    text_ids = words.owners()
    hashes = words.hashes()
    bigram_starts = words.windows(2)
    shapes = _WORD_SHAPE_TABLE[_affix_bytes(words)].view(np.uint32).ravel()

    def compute_term_frequencies(
        key_text_ids: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        first_indices, counts = count_keys_per_text(key_text_ids, keys)
        return (
            key_text_ids[first_indices],
            keys[first_indices],
            np.sqrt(
                counts / (words.counts[key_text_ids[first_indices]] + _SMOOTHING_WORDS)
            ),
        )

    return SparseFeatures.of(
        len(texts),
        compute_term_frequencies(text_ids, hashes),
        compute_term_frequencies(text_ids, shapes),
        compute_term_frequencies(
            text_ids[bigram_starts], hash_ngrams(shapes, 2)[bigram_starts]
        ),
        dense_to_sparse_features(
            np.column_stack(list(_repetition_ratios(words, hashes).values()))
        ),
    )


def _suspect_word_ratios(words: Words) -> dict[str, np.ndarray]:
    def count_per_word(byte_mask: np.ndarray) -> np.ndarray:
        return ragged.segment_sums(
            byte_mask.take(words.data), np.append(words.starts, len(words.data))
        )

    lengths = words.ends - words.starts
    letter_counts = count_per_word(_IS_LETTER)
    uppercase_counts = count_per_word(_IS_UPPERCASE)
    second_last_byte, last_byte = _affix_bytes(words)[:, 2:].T
    return _flag_ratios(
        words,
        with_symbols=count_per_word(_IS_SYMBOL) > 0,
        without_letters=letter_counts == 0,
        in_capitals=(uppercase_counts > 1) & (2 * uppercase_counts >= letter_counts),
        with_doubled_marks=(lengths > 1)
        & _IS_PUNCTUATION[last_byte]
        & (last_byte == second_last_byte),
        not_plain=(letter_counts == 0)
        | (lengths - letter_counts > 1)
        | (uppercase_counts > 1),
        ending_in_marks=_IS_PUNCTUATION[last_byte],
    )


def _repetition_ratios(words: Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    text_ids = words.owners()
    salted_hashes = salt_hashes(hashes, text_ids)
    trigram_starts = words.windows(3)
    lag_matches = np.zeros((_REPEAT_LOOKBACK_WORDS, len(salted_hashes)), bool)
    in_repeated_phrases = np.zeros(len(salted_hashes), bool)
    for lag, matches in enumerate(lag_matches, 1):
        matches[lag:] = salted_hashes[lag:] == salted_hashes[:-lag]
    in_repeated_phrases[trigram_starts] = ragged.is_duplicate(
        hash_ngrams(salted_hashes, 3)[trigram_starts]
    )
    first_indices, counts = count_keys_per_text(text_ids, hashes)
    top_word_ratios = np.zeros(len(words.counts))
    np.maximum.at(
        top_word_ratios,
        text_ids[first_indices],
        (counts - 1) / words.counts[text_ids[first_indices]],
    )
    flags = {
        "stuttered": lag_matches[0],
        "long_and_echoed": lag_matches.any(axis=0) & (words.ends - words.starts > 3),
        "echoed": lag_matches.any(axis=0),
        "in_repeated_phrases": in_repeated_phrases,
    }
    return {**_flag_ratios(words, **flags), "repeating_the_commonest": top_word_ratios}


def _affix_bytes(words: Words) -> np.ndarray:
    """Return the first two and the last two bytes of each word."""
    first, last = words.starts, words.ends - 1
    return words.data[
        np.column_stack(
            [first, np.minimum(first + 1, last), np.maximum(last - 1, first), last]
        )
    ]


def _flag_ratios(words: Words, **flags: np.ndarray) -> dict[str, np.ndarray]:
    return {
        name: ragged.segment_sums(mask, words.offsets) / np.maximum(words.counts, 1)
        for name, mask in flags.items()
    }
