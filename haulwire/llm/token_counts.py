"""Count greedy WordPiece tokens in linear time (Song et al., "Fast WordPiece Tokenization", 2021)."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from haulwire.llm import ragged
from haulwire.llm.chunks import apply_in_chunks
from haulwire.llm.corpus import text_or_empty, with_struct_fields

_WORD_CACHE_BYTES = 16 * 1024**2
_WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_WORD_START, _INSIDE_WORD = 0, 1


class WordPieceCounter:
    """Counts longest-match-first tokens without materialising them or backtracking.

    The vocabulary is a trie with one root for word-initial pieces and one for continuation pieces. When the next
    character has no edge, the node's failure link gives the number of pieces to emit and the node that represents
    the remaining suffix.
    """

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ) -> None:
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(_WORD_START, piece) for piece in initial_pieces if piece
        }
        terminal_nodes |= {
            self._insert(_INSIDE_WORD, piece) for piece in continuation_pieces if piece
        }
        self._failure: list[int | None] = [None] * len(self._edges)
        self._popped = [0] * len(self._edges)
        bfs_queue = deque([_WORD_START, _INSIDE_WORD])
        while bfs_queue:
            parent = bfs_queue.popleft()
            for char, node in self._edges[parent].items():
                bfs_queue.append(node)
                link = (
                    (_INSIDE_WORD, 1)
                    if node in terminal_nodes
                    else self._inherited_link(parent, char)
                )
                self._failure[node], self._popped[node] = link

    @classmethod
    def from_sentencepiece(cls, path: Path | str) -> WordPieceCounter:
        """Load the non-special pieces of a SentencePiece model. Those with the boundary marker are word-initial."""
        model = SentencePieceProcessor(model_file=str(path))
        special_checks = model.is_control, model.is_unknown, model.is_byte
        pieces = [
            model.id_to_piece(i)
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        continuations = [
            piece for piece in pieces if not piece.startswith(_WORD_BOUNDARY_MARKER)
        ]
        # SentencePiece can start a word with any known character by emitting a standalone boundary marker.
        chars = [piece for piece in continuations if len(piece) == 1]
        return cls(
            [piece[1:] for piece in pieces if piece.startswith(_WORD_BOUNDARY_MARKER)]
            + chars,
            continuations,
        )

    def count(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_tokens`` and ``n_unknown`` to every row, without a shuffle.

        Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized is unknown and
        counts as one token. Null and empty texts have counts of 0. Each row's result depends only on its text.
        """
        result_type = "n_words bigint, n_tokens bigint, n_unknown bigint"
        return with_struct_fields(
            docs,
            apply_in_chunks(
                self._count_texts, text_or_empty(), result_type, _WORD_CACHE_BYTES
            ),
        )

    def pieces_in(self, word: str) -> int:
        """Return the number of pieces in ``word``, or 0 if it cannot be tokenized."""
        edges = self._edges
        failure_links = self._failure
        pop_counts = self._popped
        node, count = _WORD_START, 0
        for char in word:
            while char not in edges[node]:
                count += pop_counts[node]
                node = failure_links[node]
                if node is None:
                    return 0
            node = edges[node][char]
        while node != _INSIDE_WORD:
            count += pop_counts[node]
            node = failure_links[node]
            if node is None:
                return 0
        return count

    def _count_texts(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        offsets = ragged.lengths_to_offsets(words.value_lengths().to_numpy())
        encoded = words.flatten().dictionary_encode()
        piece_counts = np.fromiter(
            map(self.pieces_in, encoded.dictionary.to_pylist()), np.int64
        )
        is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
        is_unknown = is_word & (piece_counts == 0)
        per_word = {
            "n_words": is_word,
            "n_tokens": piece_counts + is_unknown,
            "n_unknown": is_unknown,
        }
        indices = encoded.indices.to_numpy()
        return ragged.to_struct_array(
            **{
                name: ragged.segment_sums(values[indices], offsets)
                for name, values in per_word.items()
            }
        )

    def _insert(self, node: int, piece: str) -> int:
        for char in piece:
            if char not in self._edges[node]:
                self._edges[node][char] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][char]
        return node

    def _inherited_link(self, parent: int, char: str) -> tuple[int | None, int]:
        node = self._failure[parent]
        pop_count = self._popped[parent]
        while node is not None and char not in self._edges[node]:
            node, pop_count = self._failure[node], pop_count + self._popped[node]
        return (None, 0) if node is None else (self._edges[node][char], pop_count)
