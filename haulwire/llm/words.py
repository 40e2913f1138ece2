"""Vectorised word splitting and hashing over the UTF-8 bytes of a chunk of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulwire.llm import ragged

WHITESPACE = " \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, which maps integers one-to-one to pseudorandom 64-bit values."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def salt_hashes(hashes: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
    """Rehash each hash with a small integer salt."""
    return mix64(
        hashes.astype(np.uint64, copy=False)
        + np.atleast_1d(salts).astype(np.uint64) * GOLDEN_GAMMA
    )


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` consecutive hashes along the last axis."""
    num_ngrams = max(hashes.shape[-1] - size + 1, 0)
    ngrams = hashes[..., :num_ngrams].astype(np.uint64)
    for shift in range(1, size):
        ngrams *= GOLDEN_GAMMA
        ngrams += hashes[..., shift : shift + num_ngrams]
    return mix64(ngrams)


def count_keys_per_text(
    text_ids: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and the count of each distinct (text, key) pair, in order of first occurrence."""
    pair_ids = (
        pa.array(salt_hashes(keys, text_ids)).dictionary_encode().indices.to_numpy()
    )
    return np.flatnonzero(
        np.diff(np.maximum.accumulate(pair_ids), prepend=-1)
    ), np.bincount(pair_ids)


def make_byte_mask(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = salt_hashes(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths
    )
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    block_offsets = 8 * ragged.concat_ranges(1, extra_blocks)
    remaining = np.repeat(lengths[long_spans], extra_blocks) - block_offsets
    blocks = (
        uint64_view[np.repeat(starts[long_spans], extra_blocks) + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    hashes[long_spans] = mix64(
        hashes[long_spans]
        + ragged.segment_sums(
            salt_hashes(blocks, remaining), ragged.lengths_to_offsets(extra_blocks)
        )
    )
    return hashes


@dataclass(frozen=True)
class Words:
    """The words in a chunk of texts, stored as byte spans of ``data``, where every text is followed by a space."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: str = WHITESPACE) -> Words:
        """Split texts on runs of ``separators``, which must be ASCII and include the space character."""
        data, text_offsets = ragged.unpack_binary(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        boundaries = np.flatnonzero(
            np.diff(make_byte_mask(separators).take(data), prepend=True)
        )
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return ragged.offsets_to_segment_ids(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def windows(self, size: int) -> np.ndarray:
        """Return the starting word index of every window of ``size`` words that fits within a single text."""
        return ragged.concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - size + 1, 0)
        )
