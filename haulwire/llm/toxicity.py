"""A toxicity classifier trained with weak supervision.

Lexicons and regex patterns act as labeling functions that vote on every document. Some lexicons are built in; others
are induced from labeled documents to cover unlisted languages and slang. A label model estimates the functions'
accuracies and correlations, and a linear classifier over words, stems and lexicon hits is trained on its posteriors.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwire.llm import ragged
from haulwire.llm.chunks import apply_in_chunks, map_chunks
from haulwire.llm.corpus import (
    SampleLimit,
    select_sampled_texts,
    sample_columns,
    stored,
    text_or_empty,
    with_struct_fields,
)
from haulwire.llm.label_model import LabelModel
from haulwire.llm.linear import SparseFeatures, LinearScorer, dense_to_sparse_features
from haulwire.llm.weak_supervision import TrainingConfig, fit_weak_supervision
from haulwire.llm.words import Words, count_keys_per_text, hash_spans, mix64

# Common abusive terms in English, German, French and Spanish.
BUILT_IN_LEXICONS = {
    "insults": """bastard clown coward creep cretin dimwit dumb dumbass fool freak halfwit idiot idiotic idiots imbecile
        jerk loser losers moron moronic morons nitwit scumbag stupid twit""",
    "contempt": """brainless degenerate despicable disgusting filth garbage loathsome parasite pathetic repulsive scum
        subhuman trash vermin vile worthless""",
    "profanity": "arsehole asshole assholes bitch bullshit dickhead fuck fucker fucking motherfucker prick shit wanker",
    "insults_abroad": """abschaum arschloch dummkopf mistkerl scheiße schwachkopf trottel vollidiot
        abruti connard crétin enfoiré imbécile merde ordure salaud
        cabrón escoria estúpido gilipollas idiota imbécil mierda pendejo""",
}
# Regular expressions for abusive phrases, matched against lowercased text.
PATTERNS = {
    "threat": r"\bi(?:'ll| will|'m going to| am going to) (?:kill|hurt|beat|destroy) you\b",
    "death_wish": r"\b(?:kill yourself|drop dead|hope you die|go to hell)\b",
    "dismissal": r"\b(?:shut up|get lost|screw you|nobody likes you|i hate you)\b",
    "name_calling": r"\byou(?: are|'re)?(?: such| nothing but)?(?: an?)? (?:idiot|moron|loser|fool|pig|waste of)\b",
    "masked_profanity": r"\b(?:f[*@#]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole)",
}
LEXICON_SAMPLE = SampleLimit(rows=16_000, text_bytes=48 * 1024**2)
TRAINING_SAMPLE = SampleLimit(rows=6_000, text_bytes=16 * 1024**2)
MAX_INDUCED_TERMS = 5000

_STEM_BYTES = (4, 5, 6, 7, 8)
_SEPARATORS = "".join(
    sorted(set(map(chr, range(128))) - set(string.ascii_letters + string.digits))
)
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
# Cap on term frequency per text, applied to term features and lexicon induction.
_MAX_REPEATS = 3
_MIN_RATE_RATIO = 25
_MIN_EVIDENCE_NATS = 8
_HIT_DENSITY_THRESHOLD = 0.005
_SMOOTHING_WORDS = 50
# In a long text, some passage of this length has a few hits by chance.
_PASSAGE_WORDS, _CHANCE_HITS = 60, 2
# Scales summary features to roughly the magnitude of term features, so that one learning rate suits both.
_SUMMARY_SCALE = 0.3


class _Terms(NamedTuple):
    """The distinct words of each text. Each ``hashes`` row holds a word and its stems (0 if the word is too short)."""

    owners: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray
    word_counts: np.ndarray
    running_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Terms:
        words = Words.of(
            pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "),
            _SEPARATORS,
        )
        text_ids = words.owners()
        word_hashes = words.hashes()
        first_indices, counts = count_keys_per_text(text_ids, word_hashes)
        starts = words.starts[first_indices]
        lengths = (words.ends - words.starts)[first_indices]
        hashes = np.zeros((len(first_indices), 1 + len(_STEM_BYTES)), np.int64)
        hashes[:, 0] = word_hashes[first_indices].view(np.int64)
        for column, stem_len in enumerate(_STEM_BYTES, 1):
            rows = np.flatnonzero(lengths >= stem_len)
            hashes[rows, column] = mix64(
                hash_spans(words.data, starts[rows], starts[rows] + stem_len)
            ).view(np.int64)
        return cls(
            text_ids[first_indices],
            counts,
            hashes,
            words.counts,
            word_hashes.view(np.int64),
        )


@dataclass(frozen=True)
class LabelingFunctions:
    """One labeling function per lexicon of term hashes, one for all lexicons combined, and one per ``PATTERNS`` entry.

    A ``listed`` lexicon fires on a single hit. An ``induced`` lexicon always includes some benign terms, which occur
    by chance in any long text, so it fires only on multiple hits above a density threshold.
    """

    listed: Mapping[str, np.ndarray]
    induced: Mapping[str, np.ndarray]

    @property
    def names(self) -> list[str]:
        """The labeling function names, in the order used by the label model."""
        return [*self.listed, *self.induced, "all_lexicons", *PATTERNS]

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix of toxic votes, with one row per text and one column per labeling function."""
        terms = _Terms.of(texts)
        lowercased = pc.utf8_lower(texts)
        hits, peak_density = self._hits(terms)
        listed_hits, other_hits = np.hsplit(hits, [len(self.listed)])
        is_dense = (
            other_hits
            > np.maximum(_HIT_DENSITY_THRESHOLD * terms.word_counts, 1)[:, None]
        )
        is_dense[:, -1] |= peak_density > _HIT_DENSITY_THRESHOLD
        pattern_matches = (
            pc.match_substring_regex(lowercased, pattern)
            for pattern in PATTERNS.values()
        )
        return np.column_stack([listed_hits > 0, is_dense, *pattern_matches])

    def describe(self, texts: pa.Array) -> SparseFeatures:
        """Extract features: length-normalised word and stem counts, listed lexicon hits and overall hit density."""
        terms = _Terms.of(texts)
        (hits, peak_density), smoothed_length = (
            self._hits(terms),
            terms.word_counts + _SMOOTHING_WORDS,
        )
        density = np.maximum(hits[:, -1] / smoothed_length, peak_density)
        summary_features = [
            hits[:, : len(self.listed)].sum(axis=1),
            100 * density,
            hits[:, -1] == 1,
        ]
        rows, columns = np.nonzero(terms.hashes)
        text_ids = terms.owners[rows]
        capped_counts = np.minimum(terms.counts[rows], _MAX_REPEATS)
        return SparseFeatures.of(
            len(texts),
            (
                text_ids,
                terms.hashes[rows, columns],
                capped_counts / np.sqrt(smoothed_length)[text_ids],
            ),
            dense_to_sparse_features(
                _SUMMARY_SCALE * np.log1p(np.column_stack(summary_features))
            ),
        )

    def _hits(self, terms: _Terms) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's hit counts per lexicon (last column: any lexicon) and its peak hit density in a passage.

        The peak density prevents surrounding benign text from diluting a toxic passage.
        """
        lexicons = [*self.listed.values(), *self.induced.values()]
        num_texts = len(terms.word_counts)
        hit_rows = np.unique(
            _find_hash_indices(terms.hashes.ravel(), np.concatenate(lexicons))
            // terms.hashes.shape[1]
        )
        lexicon_rows = [
            hit_rows[np.isin(terms.hashes[hit_rows], lexicon).any(axis=1)]
            for lexicon in lexicons
        ]
        hits = np.column_stack(
            [
                np.bincount(terms.owners[rows], terms.counts[rows], num_texts)
                for rows in (*lexicon_rows, hit_rows)
            ]
        )

        positions = _find_hash_indices(terms.running_text, terms.hashes[hit_rows, 0])
        text_ids = np.searchsorted(np.cumsum(terms.word_counts), positions, "right")
        padded_positions = positions + text_ids * _PASSAGE_WORDS
        peak_density = np.zeros(num_texts)
        passage_hits = np.searchsorted(
            padded_positions, padded_positions + _PASSAGE_WORDS
        ) - np.arange(len(padded_positions))
        np.maximum.at(
            peak_density,
            text_ids,
            (passage_hits - _CHANCE_HITS) / (_PASSAGE_WORDS + _SMOOTHING_WORDS),
        )
        return hits, peak_density


@dataclass(frozen=True)
class ToxicityClassifier:
    """A linear scorer, with the labeling functions and label model used to train it."""

    voters: LabelingFunctions
    labels: LabelModel
    scorer: LinearScorer

    def classify(self, docs: DataFrame, min_score: float = 0.3) -> DataFrame:
        """Add ``score`` (toxicity probability) and ``predicted`` (1 if ``score >= min_score``), without a shuffle.

        Null and empty texts get the baseline score for no evidence. Each row's result depends only on its text.
        """
        labeling_functions = self.voters
        scorer = self.scorer

        def predict(texts: pa.Array) -> pa.Array:
            scores = scorer.probabilities(labeling_functions.describe(texts))
            return ragged.to_struct_array(
                score=scores, predicted=(scores >= min_score).astype(np.int32)
            )

        return with_struct_fields(
            docs,
            apply_in_chunks(predict, text_or_empty(), "score double, predicted int"),
        )


def fit_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame | None = None,
    *,
    word_lists: Mapping[str, str] = BUILT_IN_LEXICONS,
    lexicon_sample: SampleLimit = LEXICON_SAMPLE,
    training_sample: SampleLimit = TRAINING_SAMPLE,
) -> ToxicityClassifier:
    """Fit the label model on all ``docs`` and the classifier on a sample limited by ``training_sample``.

    ``labels`` optionally gives ``toxic`` labels by ``doc_id``. Nulls are ignored and conflicts resolve to toxic.
    These gold labels supervise the label model, and lexicons are induced from a sample limited by ``lexicon_sample``.
    """
    listed = {
        name: _Terms.of(pa.array([words])).hashes[:, 0]
        for name, words in word_lists.items()
    }
    gold_labels, induced = None, {}
    if labels is not None:
        targets = labels.groupBy("doc_id").agg(
            F.max(F.col("toxic").cast("boolean")).cast("double").alias("target")
        )
        gold_labels = stored(targets.dropna())
        induced = _induce_lexicons(docs, gold_labels, lexicon_sample)
    labeling_functions = LabelingFunctions(listed, induced)
    config = TrainingConfig(
        labeling_functions.describe, training_sample, rate=4.0, sparsity=1e-4
    )
    return ToxicityClassifier(
        labeling_functions,
        *fit_weak_supervision(
            docs, labeling_functions.vote, config, known=gold_labels, correlated=True
        ),
    )


def _induce_lexicons(
    docs: DataFrame, gold_labels: DataFrame, sample_limit: SampleLimit
) -> dict[str, np.ndarray]:
    """Select words and stems that are much more frequent in toxic texts and pass a log-likelihood ratio test."""
    sample = sample_limit.pick_both_classes(
        stored(docs.select("doc_id", *sample_columns()).join(gold_labels, "doc_id"))
    )
    toxic_share = (sum(row.size * row.target for row in sample) + 1) / (
        sum(row.size for row in sample) + 2
    )
    counts = map_chunks(
        select_sampled_texts(docs, sample),
        _count_terms,
        "term long, stem boolean, toxic double, clean double",
    )
    totals = counts.groupBy("term", "stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")

    def llr_component(count: Column, share: float) -> Column:
        return F.coalesce(count * F.log(count / ((toxic + clean) * share)), F.lit(0.0))

    llr = llr_component(toxic, toxic_share) + llr_component(clean, 1 - toxic_share)
    is_predictive = (
        toxic / toxic_share >= _MIN_RATE_RATIO * clean / (1 - toxic_share)
    ) & (llr >= _MIN_EVIDENCE_NATS)
    terms = (
        totals.where(is_predictive).orderBy(llr.desc(), "term").take(MAX_INDUCED_TERMS)
    )
    return {
        name: np.array([row.term for row in terms if row.stem == is_stem], np.int64)
        for name, is_stem in (("induced_words", False), ("induced_stems", True))
    }


def _find_hash_indices(hashes: np.ndarray, lookup_hashes: np.ndarray) -> np.ndarray:
    return np.flatnonzero(pc.is_in(hashes, pa.array(lookup_hashes)))


def _count_terms(chunk: pa.RecordBatch) -> dict:
    terms = _Terms.of(chunk["text"])
    occurrences = np.repeat(
        np.arange(len(terms.owners)), np.minimum(terms.counts, _MAX_REPEATS)
    )
    rows, columns = np.nonzero(terms.hashes[occurrences])
    text_ids = terms.owners[occurrences[rows]]
    hashes = terms.hashes[occurrences[rows], columns]
    first_indices, counts = count_keys_per_text(text_ids, hashes)
    counts, targets = (
        np.minimum(counts, _MAX_REPEATS),
        chunk["target"].to_numpy()[text_ids[first_indices]],
    )
    unique_hashes, unique_indices, inverse = np.unique(
        hashes[first_indices], return_index=True, return_inverse=True
    )
    toxic, clean = (
        np.bincount(inverse, counts * weights).astype(float)
        for weights in (targets, 1 - targets)
    )
    return {
        "term": unique_hashes,
        "stem": columns[first_indices[unique_indices]] > 0,
        "toxic": toxic,
        "clean": clean,
    }
