"""Token ids from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from haulwire.functions.columns import ColumnOrName
from haulwire.llm import ragged
from haulwire.llm.chunks import WordEncodingCache, apply_in_chunks
from haulwire.llm.corpus import text_or_empty

# Ids travel as binary values of little-endian unsigned 32-bit integers, which ``numpy.frombuffer`` reads as they are.
ID_TYPE = "<u4"
ID_BYTES = 4

_CHUNK_BYTES = 2 * 1024**2
_WORDS_PER_CALL = 128
_TRAILING_PUNCTUATION_PATTERN = r"^(\pL*\p{Ll})([[:punct:]]+)$"
_PROBE_TEXT = "One word, another  WORD.\tIt's 42%!\nÇa va?"


def resolve_vocabulary_file(name: str, folder: str | None = None) -> Path:
    """A file in ``folder``, by default in the one that the environment variable ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


def token_ids(text: ColumnOrName, tokenizer_file: Path | str) -> Column:
    """The ids of a whole text, without added special tokens, as ``ID_TYPE``. Null and empty texts have none.

    The file is read where the job starts and travels with it. If the tokenizer drops white space and marks the ends of
    words instead, a task encodes each of its distinct words only once, which is several times faster.
    """
    encoder = _LazyEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    return apply_in_chunks(
        lambda texts: encoder.encode(texts), text_or_empty(text), "binary", _CHUNK_BYTES
    )


@dataclass
class _LazyEncoder:
    """Loads the tokenizer at its first use, which is in a task."""

    definition: str

    @cached_property
    def encode(self) -> Callable[[pa.Array], pa.Array]:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if getattr(tokenizer.model, "end_of_word_suffix", None):
            by_word = _make_word_encoder(tokenizer)
            if by_word(pa.array([_PROBE_TEXT])).equals(
                _encode_texts(tokenizer, [_PROBE_TEXT])
            ):
                return by_word
        return lambda texts: _encode_texts(tokenizer, texts.to_pylist())


def _make_word_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.Array]:
    """Look words up as they are written, and new ones again without their closing punctuation."""
    suffix = tokenizer.model.end_of_word_suffix
    is_end = np.array(
        [
            tokenizer.id_to_token(n).endswith(suffix)
            for n in range(tokenizer.get_vocab_size())
        ]
    )
    parts = WordEncodingCache(partial(_encode_words, tokenizer, is_end))

    def by_parts(words: pa.Array) -> pa.Array:
        spaced = pc.replace_substring_regex(
            words, _TRAILING_PUNCTUATION_PATTERN, r"\1 \2"
        )
        return parts.join_codes(pc.ascii_split_whitespace(spaced))

    written = WordEncodingCache(by_parts)
    return lambda texts: written.join_codes(pc.ascii_split_whitespace(texts))


def _encode(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID_TYPE
    )


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> pa.Array:
    return pa.array([_encode(tokenizer, text).tobytes() for text in texts], pa.binary())


def _encode_words(
    tokenizer: Tokenizer, is_end: np.ndarray, words: pa.Array
) -> pa.Array:
    """Encode words of letters many to a call, since their end marks tell them apart, and all others one by one.

    Lower-case ASCII words need no normalising and no splitting, which is half the work, so they go to the bare model.
    """
    bare = Tokenizer(tokenizer.model)
    bare.pre_tokenizer = WhitespaceSplit()
    is_bare = pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words))
    kinds = np.array(pc.utf8_is_alpha(words), int) + np.array(is_bare, int)
    parts = [_encode_texts(tokenizer, words.filter(kinds == 0).to_pylist())]
    for kind, encoder in enumerate((tokenizer, bare), 1):
        plain = words.filter(kinds == kind)
        calls = ragged.to_list_array(
            plain, np.append(np.arange(0, len(plain), _WORDS_PER_CALL), len(plain))
        )
        for some, text in zip(
            calls, pc.binary_join(calls, pa.scalar(" ", plain.type)).to_pylist()
        ):
            ids = _encode(encoder, text)
            ends = np.flatnonzero(is_end[ids]) + 1
            if len(ends) == len(some):
                parts.append(ragged.pack_binary(ids, np.append(0, ends)))
            else:
                parts.append(_encode_texts(tokenizer, some.as_py()))
    return pa.concat_arrays(parts).take(np.argsort(np.argsort(kinds, kind="stable")))
