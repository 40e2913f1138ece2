"""Byte-level BPE encoding, vectorized over a table of distinct words.

Each task collects the uncached words from a few megabytes of text and encodes them as a batch, so a merge is one
vectorized step regardless of how many words it affects. The word table is local to each task, because a corpus-wide
table would require shuffling every word.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from haulwire.functions.columns import ColumnOrName
from haulwire.llm import ragged
from haulwire.llm.chunks import WordEncodingCache, apply_in_chunks
from haulwire.llm.corpus import text_or_empty
from haulwire.llm.tokenizing import ID_TYPE

# Pre-tokenization pattern. Contractions, words, numbers, punctuation and whitespace are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
REPLAY_BYTES = 4 * 1024**2

# Letters and digits added after Unicode 16. The vocabularies' reference encoder treats them as symbols.
_POST_UNICODE_16_ALPHANUMERICS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_NO_MERGE = np.iinfo(np.int32).max


class ByteBpe:
    """A byte-level BPE tokenizer in which each token's id is also its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs = np.array(
            [pair for pair, _ in merges] + [np.iinfo(np.int64).max], np.int64
        )
        self._merged = np.array([rank for _, rank in merges] + [_NO_MERGE], np.int32)
        # Tokens that are inputs to a merge with a lower rank than their own.
        self.overtaken = {
            token_id
            for pair, rank in merges
            for token_id in divmod(pair, 2**32)
            if token_id > rank
        }

    @classmethod
    def from_file(cls, path: Path | str) -> ByteBpe:
        """Load a vocabulary file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, text: ColumnOrName, replay_bytes: int = REPLAY_BYTES) -> Column:
        """Encode the full text as ``ID_TYPE`` token ids, without special tokens. Null and empty texts yield no ids.

        Each row's result depends only on its text. Uncached words are encoded in chunks of ``replay_bytes`` of text,
        and memory usage is about twenty times the chunk size.
        """
        return apply_in_chunks(
            self.encoder(), text_or_empty(text), "binary", replay_bytes
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode ``ID_TYPE`` token ids to bytes. Null yields empty bytes; an out-of-vocabulary id raises an error."""
        return apply_in_chunks(self.decode_ids, F.coalesce(ids, F.lit(b"")), "binary")

    def encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that encodes chunks of texts, caching word encodings across calls."""
        word_cache = WordEncodingCache(self._encode_words)
        segment_cache = WordEncodingCache(
            lambda segments: word_cache.join_codes(_pretokenize_segments(segments))
        )
        return lambda texts: segment_cache.join_codes(_split_segments(texts))

    def decode_ids(self, ids: pa.Array) -> pa.Array:
        """Decode a chunk of token id sequences."""
        flat_ids, offsets = ragged.unpack_binary(ids, ID_TYPE)
        tokens = self.tokens.take(flat_ids)
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        data, token_offsets = ragged.unpack_binary(tokens)
        return ragged.pack_binary(data, token_offsets[offsets])

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or a sentinel above all ranks if the pair has no merge."""
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NO_MERGE)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_ids = pc.index_in(words, self.tokens)
        single_tokens = ragged.pack_binary(
            word_ids.fill_null(0).to_numpy().astype(ID_TYPE), np.arange(len(words) + 1)
        )
        return pc.if_else(
            word_ids.is_valid(), single_tokens, _MergeState(self, words).run()
        )


class _MergeState:
    """A linked list of the tokens of all words, with an index from merge rank to candidate pair positions."""

    _GAP = -1

    def __init__(self, vocabulary: ByteBpe, words: pa.Array) -> None:
        self._vocabulary = vocabulary
        data, offsets = ragged.unpack_binary(words)
        self._tokens = np.insert(vocabulary.byte_ids[data], offsets, self._GAP)
        self._word_starts = offsets + np.arange(len(offsets))
        positions = np.arange(len(self._tokens), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._rank_at = np.full(len(positions), _NO_MERGE, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []
        for batch in np.array_split(positions[:-1], len(positions) // 500_000 + 1):
            self._look_up_pairs(batch)

    def run(self) -> pa.Array:
        """Apply the merges in rank order and return each word's token ids."""
        while self._due:
            rank = heapq.heappop(self._due)
            candidates = np.concatenate(self._index.pop(rank))
            positions = np.sort(candidates[self._rank_at[candidates] == rank])
            if len(positions):
                self._merge(
                    rank, self._in_turn(rank, self._without_overlaps(positions))
                )
        is_token = self._tokens != self._GAP
        lengths = ragged.segment_sums(is_token, self._word_starts)
        return ragged.pack_binary(
            self._tokens[is_token].astype(ID_TYPE), ragged.lengths_to_offsets(lengths)
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Resolve overlapping pairs, as in a repeated letter, by keeping every other pair from left to right."""
        overlaps = self._next[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_starts) % 2 == 0]

    def _in_turn(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Preserve rank order: if a merge enables a lower-rank one, defer the remaining merges in that word."""
        if rank not in self._vocabulary.overtaken:
            return positions
        next_pos = self._next[self._next[positions]]
        merged_ids = np.full(len(positions), rank)
        left = np.where(
            np.append(False, next_pos[:-1] == positions[1:]),
            rank,
            self._tokens[self._previous[positions]],
        )
        merge_ranks = self._vocabulary.merge_ranks
        enables_lower = (
            np.minimum(
                merge_ranks(left, merged_ids),
                merge_ranks(merged_ids, self._tokens[next_pos]),
            )
            < rank
        )
        if not enables_lower.any():
            return positions
        word_idx = np.searchsorted(self._word_starts, positions)
        is_deferred = np.append(
            False,
            np.maximum.accumulate(np.where(enables_lower, word_idx, 0))[:-1]
            == word_idx[1:],
        )
        self._post(rank, positions[is_deferred])
        self._post(rank, self._next[positions[is_deferred]])
        return positions[~is_deferred]

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_pos = self._next[positions]
        next_pos = self._next[right_pos]
        self._tokens[positions] = rank
        self._tokens[right_pos] = self._GAP
        self._rank_at[right_pos] = _NO_MERGE
        self._next[positions] = next_pos
        self._previous[next_pos] = positions
        prev_pos = self._previous[positions]
        self._look_up_pairs(
            np.concatenate(
                [positions, prev_pos[:1], prev_pos[1:][prev_pos[1:] != positions[:-1]]]
            )
        )

    def _look_up_pairs(self, positions: np.ndarray) -> None:
        ranks = self._vocabulary.merge_ranks(
            self._tokens[positions], self._tokens[self._next[positions]]
        )
        self._rank_at[positions] = ranks
        order = np.argsort(ranks)[: np.count_nonzero(ranks != _NO_MERGE)]
        ranks, positions = ranks[order], positions[order]
        run_offsets = ragged.runs(ranks)
        for rank, (start, end) in zip(
            ranks[run_offsets[:-1]].tolist(), pairwise(run_offsets.tolist())
        ):
            self._post(rank, positions[start:end])

    def _post(self, rank: int, positions: np.ndarray) -> None:
        if rank in self._index:
            self._index[rank].append(positions)
        else:
            self._index[rank] = [positions]
            heapq.heappush(self._due, rank)


def _split_segments(texts: pa.Array) -> pa.Array:
    """Split before each space known to precede non-whitespace, where a ``SPLIT_PATTERN`` match always starts."""
    data, offsets = ragged.unpack_binary(texts)
    is_non_whitespace = np.arange(256) > ord(" ")
    is_non_whitespace[list(_MULTIBYTE_SPACE_LEAD_BYTES)] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(data[1:])] = (data[:-1] == ord(" ")) & is_non_whitespace[data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return ragged.to_list_array(
        ragged.pack_binary(data, boundaries), np.searchsorted(boundaries, offsets)
    )


def _select_split_pattern(segments: pa.Array) -> regex.Pattern:
    """Compile ``SPLIT_PATTERN`` for Unicode 16. Restricting its character classes is slow, so only do so if needed."""

    def build_char_class(template: str) -> str:
        escaped = regex.sub(
            r"\w+",
            lambda match: template % int(match[0], 16),
            _POST_UNICODE_16_ALPHANUMERICS,
        )
        return f"[{''.join(escaped.split())}]"

    if not pc.any(
        pc.match_substring_regex(
            segments.cast(pa.string()), build_char_class(r"\x{%X}")
        )
    ).as_py():
        return regex.compile(SPLIT_PATTERN)
    excluded = build_char_class(r"\U%08X")
    return regex.compile(
        regex.sub(
            r"\\p\{[LN]\}", lambda match: f"[{match[0]}--{excluded}]", SPLIT_PATTERN
        ),
        regex.V1,
    )


def _pretokenize_segments(segments: pa.Array) -> pa.Array:
    find_all = _select_split_pattern(segments).findall
    batches = [
        pa.array(
            map(
                find_all, segments[start : start + 10_000].cast(pa.string()).to_pylist()
            ),
            pa.list_(pa.binary()),
        )
        for start in range(0, len(segments) + 1, 10_000)
    ]
    return pa.concat_arrays(batches)
