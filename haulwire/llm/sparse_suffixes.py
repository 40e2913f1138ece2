"""Sample text suffixes at minimisers and detect duplicate windows in a sparse suffix array.

A *window* is a word n-gram of the minimum duplicate length, and a *seed* is a shorter n-gram. A window's *anchor* is
the position of its minimiser (the seed with the smallest hash), so identical windows have the same anchor offset.
Adjacent windows usually share an anchor; the words they cover form its *span*. Only suffixes at anchors are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from haulwire.llm import ragged
from haulwire.llm.words import Words, hash_ngrams, hash_spans, salt_hashes

_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class Anchors:
    """Anchors for a chunk of texts. Positions are word offsets into the chunk, and ``codes`` holds the word hashes."""

    codes: np.ndarray
    texts: np.ndarray
    text_starts: np.ndarray
    seeds: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, window_words: int, seed_words: int) -> Anchors:
        """Find each window's anchor using a sliding minimum with width doubling. Ties resolve to the leftmost seed."""
        words = Words.of(texts)
        hashes = words.hashes()
        seeds = hash_ngrams(hashes, seed_words)
        minima = seeds & ~_POSITION_MASK | np.arange(len(seeds), dtype=np.uint64)
        width = 1
        full_width = window_words - seed_words + 1
        while width < full_width:
            step = min(width, full_width - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width += step
        windows = words.windows(window_words)
        window_anchors = (minima[windows] & _POSITION_MASK).view(np.int64)
        run_offsets = ragged.runs(window_anchors)
        positions = window_anchors[run_offsets[:-1]]
        text_ids = np.searchsorted(words.offsets, positions, "right") - 1
        starts = windows[run_offsets[:-1]]
        ends = windows[run_offsets[1:] - 1] + window_words
        codes = hashes.astype(np.uint32)
        return cls(
            codes,
            text_ids,
            words.offsets[text_ids],
            seeds[positions].view(np.int64),
            positions,
            starts,
            ends,
        )

    def echoes(self) -> np.ndarray:
        """Return a mask of spans that duplicate an earlier span in the same text. In periodic text, nearly all do."""
        keys = salt_hashes(self.seeds, self.texts)
        candidates = np.flatnonzero(np.isin(keys, keys[ragged.is_duplicate(keys)]))
        itemsize = self.codes.itemsize
        span_hashes = np.zeros(len(candidates), np.uint64)
        for batch in np.array_split(
            np.arange(len(candidates)), len(candidates) // 10_000 + 1
        ):
            starts = self.starts[candidates[batch]]
            ends = self.ends[candidates[batch]]
            span_hashes[batch] = hash_spans(
                self.codes.view(np.uint8), itemsize * starts, itemsize * ends
            )
        is_duplicate = np.zeros(len(keys), bool)
        is_duplicate[candidates] = ragged.is_duplicate(
            salt_hashes(span_hashes, self.texts[candidates])
        )
        return is_duplicate

    def contexts(self, selection: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Return each selected span's word hashes as a left context (reversed) and a right one (from the anchor)."""
        positions = self.places[selection]
        left_lengths = positions - self.starts[selection]
        right_lengths = self.ends[selection] - positions
        before = ragged.pack_binary(
            self.codes[-ragged.concat_ranges(1 - positions, left_lengths)],
            ragged.lengths_to_offsets(left_lengths),
        )
        return before, ragged.pack_binary(
            self.codes[ragged.concat_ranges(positions, right_lengths)],
            ragged.lengths_to_offsets(right_lengths),
        )


class SortedSuffixes:
    """A slice of the sparse suffix array. Column d of its matrices is the window starting d words before the anchor."""

    def __init__(
        self, before: pa.Array, after: pa.Array, window_words: int, seed_words: int
    ) -> None:
        self._window_words = window_words
        self._before, left_lengths = _pad_contexts(before, window_words - seed_words)
        self._after, right_lengths = _pad_contexts(after, window_words)
        distances = np.arange(window_words - seed_words + 1)
        self.windows = (distances <= left_lengths[:, None]) & (
            window_words - distances <= right_lengths[:, None]
        )

    def repeats(self, oldest_first: np.ndarray) -> np.ndarray:
        """Return a mask of the ``windows`` that duplicate a window of an older suffix.

        The longest common prefix (LCP) of adjacent suffixes gives the match length to the right of the anchor. Sorting
        by left context gives the match length to the left. Suffixes with a long enough match on one side form a run in
        that side's sort order, and those in the same run on both sides have identical windows.
        """
        num_suffixes, max_distance = self._before.shape
        left_order = np.argsort(
            self._before.view(f"V{max_distance * self._before.itemsize}").ravel()
        )
        right_lcp = _adjacent_lcp_lengths(self._after)
        left_lcp = _adjacent_lcp_lengths(self._before[left_order])
        left_run_ids = np.empty(num_suffixes, np.int64)
        is_duplicate = np.zeros_like(self.windows)
        for distance in range(max_distance + 1):
            right_run_ids = np.cumsum(right_lcp < self._window_words - distance)
            left_run_ids[left_order] = np.cumsum(left_lcp < distance)
            rows = oldest_first[self.windows[oldest_first, distance]]
            is_duplicate[rows, distance] = ragged.is_duplicate(
                right_run_ids[rows] * (num_suffixes + 1) + left_run_ids[rows]
            )
        return is_duplicate

    def window_hashes(self, rows: np.ndarray) -> np.ndarray:
        """Hash every window of the suffixes at ``rows``."""
        spans = np.hstack([self._before[rows, ::-1], self._after[rows]])
        return hash_ngrams(spans, self._window_words).view(np.int64)[:, ::-1]


def _pad_contexts(contexts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    codes, offsets = ragged.unpack_binary(contexts, np.uint32)
    lengths = np.diff(offsets)
    padded = np.zeros((len(lengths), width), np.uint32)
    padded[np.arange(width) < lengths[:, None]] = codes
    return padded, lengths


def _adjacent_lcp_lengths(contexts: np.ndarray) -> np.ndarray:
    """Return the length, in words, of the longest common prefix of each row and the previous row."""
    return np.concatenate(
        [
            [0],
            np.logical_and.accumulate(contexts[1:] == contexts[:-1], axis=1).sum(
                axis=1
            ),
        ]
    )
