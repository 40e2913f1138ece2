"""Weighted word shingles, their ProbMinHash signatures and their exact probability Jaccard similarity.

The probability Jaccard similarity of weights x and y is the sum, over their common shingles i, of
``1 / sum_j max(x_j / x_i, y_j / y_i)`` (Moulton and Jiang, 2018). If no shingle repeats, it equals the standard Jaccard
index. Two signatures collide in a register with exactly this probability (Ertl, "ProbMinHash", 2020).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulwire.llm import ragged
from haulwire.llm.words import Words, hash_ngrams, mix64, salt_hashes

_FLOAT64_TOLERANCE = 1e-9
_FLOAT32_TOLERANCE = 1e-3
_COLUMN_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of each text in a chunk, sorted by hash. A text's weights (``shares``) sum to 1."""

    hashes: np.ndarray
    shares: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> Shingles:
        """Build weighted shingles of ``size`` lowercased words. A shorter or empty text yields a single shingle."""
        words = Words.of(pc.utf8_lower(texts))
        lengths = np.maximum(words.counts, size)
        starts = ragged.lengths_to_offsets(lengths)[:-1]
        padded = np.zeros(lengths.sum(), np.uint64)
        padded[ragged.concat_ranges(starts, words.counts)] = words.hashes()
        ngram_counts = lengths - size + 1
        ngrams = hash_ngrams(padded, size)[ragged.concat_ranges(starts, ngram_counts)]
        offsets = ragged.lengths_to_offsets(ngram_counts)
        for text_ngrams in np.split(ngrams, offsets[1:-1]):
            text_ngrams.sort()
        text_ids = ragged.offsets_to_segment_ids(offsets)
        run_offsets = ragged.runs(text_ids, ngrams)
        return cls(
            ngrams[run_offsets[:-1]],
            np.diff(run_offsets) / ngram_counts[text_ids[run_offsets[:-1]]],
            np.searchsorted(run_offsets, offsets),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def digests(self) -> np.ndarray:
        """Return one hash per text. Texts with identical shingles and weights get the same hash."""
        return ragged.segment_sums(
            mix64(self.hashes ^ self.shares.view(np.uint64)), self.offsets
        )

    def signatures(self, num_registers: int) -> np.ndarray:
        """Compute each text's ProbMinHash signature: the shingle with the earliest arrival time in each register.

        Each shingle generates arrivals at random registers as a Poisson process, with its weight as the rate and its
        hash as the only seed. It stops once its arrival time exceeds that of every register of its text, since no later
        arrival could update one. A text of n shingles thus costs about ``n + m * log(m)`` draws for m registers.
        """
        min_arrivals = np.full(len(self) * num_registers, np.inf)
        registers = np.zeros(len(min_arrivals), np.uint64)
        hashes = self.hashes
        rates = self.shares
        text_ids = ragged.offsets_to_segment_ids(self.offsets)
        last_arrivals = np.zeros(len(hashes))
        num_draws = 0
        while len(hashes):
            batch_size = max(num_draws // 2, 1)
            draws = salt_hashes(
                hashes, np.arange(num_draws + 1, num_draws + batch_size + 1)[:, None]
            )
            intervals = -np.log(((draws >> np.uint64(24)).view(np.int64) + 0.5) / 2**40)
            arrivals = last_arrivals + np.cumsum(intervals, axis=0) / rates
            slots = text_ids * num_registers + (
                (draws.view(np.int64) & 0xFFFFFF) * num_registers >> 24
            )
            np.minimum.at(min_arrivals, slots.ravel(), arrivals.ravel())
            min_indices = np.flatnonzero(min_arrivals[slots] == arrivals)
            registers[slots.ravel()[min_indices]] = hashes[min_indices % len(hashes)]
            active = np.flatnonzero(
                arrivals[-1]
                < min_arrivals.reshape(-1, num_registers).max(axis=1)[text_ids]
            )
            hashes = hashes[active]
            rates = rates[active]
            text_ids = text_ids[active]
            last_arrivals = arrivals[-1, active]
            num_draws += batch_size
        return registers.reshape(-1, num_registers)

    def similarity(self, left_id: int, right_id: int) -> float:
        """Compute the exact probability Jaccard similarity of two texts.

        Once the common shingles are sorted by x / y, the maximum in the formula takes y before i and x from i on.
        """
        left, right = (
            slice(*self.offsets[text_id : text_id + 2])
            for text_id in (left_id, right_id)
        )
        right_hashes = self.hashes[right]
        indices = np.minimum(
            np.searchsorted(right_hashes, self.hashes[left]), len(right_hashes) - 1
        )
        is_common = right_hashes[indices] == self.hashes[left]
        x = self.shares[left][is_common]
        y = self.shares[right][indices[is_common]]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_from = 1 - np.cumsum(x) + x
        y_before = 1 - y.sum() + np.cumsum(y) - y
        return float(np.sum(1 / (x_from / x + y_before / y)))

    def classes(self, threshold: float, initial_labels: np.ndarray) -> np.ndarray:
        """Merge the clusters in ``initial_labels`` wherever two texts reach ``threshold``, keeping the smallest label.

        Only pairs that pass an upper-bound check and are still in different clusters are compared exactly, so n
        near-duplicates take about n comparisons.
        """
        labels = initial_labels.copy()
        is_candidate = np.triu(
            self._upper_bounds() >= threshold - _FLOAT32_TOLERANCE, 1
        )
        for text_id in np.flatnonzero(is_candidate.any(axis=1)):
            for other_id in np.flatnonzero(
                is_candidate[text_id] & (labels != labels[text_id])
            ):
                min_label, max_label = sorted((labels[text_id], labels[other_id]))
                if (
                    min_label != max_label
                    and self.similarity(text_id, other_id)
                    >= threshold - _FLOAT64_TOLERANCE
                ):
                    labels[labels == max_label] = min_label
        return labels

    def _upper_bounds(self) -> np.ndarray:
        """Bound each pair's similarity by merging its common shingles into one, which never lowers the similarity."""
        order = np.argsort(self.hashes)
        posting_offsets = ragged.runs(self.hashes[order])
        text_ids = ragged.offsets_to_segment_ids(self.offsets)[order]
        doc_freqs = np.diff(posting_offsets)
        # Shingles with the same posting list, such as those of one passage, share a column of the matrices below.
        posting_hashes = ragged.segment_sums(mix64(text_ids + 1), posting_offsets)[
            doc_freqs > 1
        ]
        columns = np.repeat(
            np.unique(posting_hashes, return_inverse=True)[1], doc_freqs[doc_freqs > 1]
        )
        is_shared = np.repeat(doc_freqs > 1, doc_freqs)
        text_ids = text_ids[is_shared]
        shingle_weights = self.shares[order[is_shared]]
        column_count = columns.max(initial=-1) + 1
        overlap = np.zeros((len(self), len(self)), np.float32)
        for batch_start in range(0, column_count, _COLUMN_BATCH_SIZE):
            width = min(_COLUMN_BATCH_SIZE, column_count - batch_start)
            in_batch = (columns >= batch_start) & (columns < batch_start + width)
            flat_indices = text_ids[in_batch] * width + columns[in_batch] - batch_start
            weights = (
                np.bincount(flat_indices, shingle_weights[in_batch], len(self) * width)
                .reshape(-1, width)
                .astype(np.float32)
            )
            overlap += weights @ np.sign(weights).T
        with np.errstate(divide="ignore"):
            return 1 / (1 / overlap + 1 / overlap.T - 1)
