"""Tests for byte-level BPE, WordPiece counts and token IDs against their reference libraries."""

from __future__ import annotations

import random
import sys
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from haulwire.llm import chunks
from haulwire.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from haulwire.llm.token_counts import WordPieceCounter
from haulwire.llm.tokenizing import ID_TYPE, token_ids, resolve_vocabulary_file
from tests.llm.corpus_support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import collect_tuples

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_prose(random.Random(seed), 200) for seed in range(20)),
]


def as_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, ID_TYPE).tolist()


def build_tiktoken_encoder(vocabulary: ByteBpe):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary() -> ByteBpe:
    return ByteBpe.from_file(resolve_vocabulary_file("byte_bpe_multi_50k.tiktoken"))


@pytest.mark.parametrize("replay_bytes", [4096, 2**24])
def test_bpe_matches_tiktoken_and_round_trips(spark, vocabulary, replay_bytes):
    encoded_df = documents(spark, enumerate(TEXTS)).withColumn(
        "ids", vocabulary.encode("text", replay_bytes)
    )
    rows = collect_tuples(encoded_df.select("text", "ids", vocabulary.decode("ids")))
    reference_encode = build_tiktoken_encoder(vocabulary)
    assert len(rows) == len(TEXTS)
    assert all(
        as_ids(ids) == reference_encode(text or "") and decoded == (text or "").encode()
        for text, ids, decoded in rows
    )


def test_bpe_matches_tiktoken_on_mixed_whitespace_letters_and_symbols(vocabulary):
    rng = random.Random(4)
    alphabet = [*"   \n\t'stlle0é.\x00\x1f\x85 ©  ’　あ", "\U0001f600"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(5000)]
    actual = vocabulary.encoder()(pa.array(texts)).to_pylist()
    assert list(map(as_ids, actual)) == list(
        map(build_tiktoken_encoder(vocabulary), texts)
    )


def test_pretokenization_matches_tiktoken_for_every_character(vocabulary):
    all_characters = "".join(map(chr, range(sys.maxunicode + 1)))
    # After a letter or digit the contraction is one token; after a symbol, the apostrophe is grouped with the symbol.
    texts = [
        f"{character}'s"
        for character in regex.findall(r"[^\p{Cn}\p{Co}\p{Cs}]", all_characters)
    ]
    actual = vocabulary.encoder()(pa.array(texts)).to_pylist()
    reference_encode = build_tiktoken_encoder(vocabulary)
    assert (
        sum(as_ids(ids) != reference_encode(text) for text, ids in zip(texts, actual))
        == 0
    )


@pytest.mark.parametrize("seed", range(30))
def test_bpe_matches_tiktoken_when_merges_enable_lower_rank_merges(seed):
    rng = random.Random(seed)
    merged_tokens = rng.sample(
        [bytes(token) for size in range(2, 6) for token in product(b"ab", repeat=size)],
        40,
    )
    shuffled_bpe = ByteBpe(
        {
            token: rank
            for rank, token in enumerate(
                [bytes([byte]) for byte in range(256)] + merged_tokens
            )
        }
    )
    texts = ["".join(rng.choices("aaab", k=rng.randrange(40))) for _ in range(200)]
    actual = shuffled_bpe.encoder()(pa.array(texts)).to_pylist()
    assert list(map(as_ids, actual)) == list(
        map(build_tiktoken_encoder(shuffled_bpe), texts)
    )


def test_word_cache_eviction_does_not_change_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(chunks, "WORD_TABLE_BYTES", 5000)
    encode = vocabulary.encoder()
    reference_encode = build_tiktoken_encoder(vocabulary)
    assert all(
        as_ids(encode(pa.array([text]))[0].as_py()) == reference_encode(text)
        for text in TEXTS[1:] * 2
    )


def test_decoding_unknown_token_id_raises(vocabulary):
    with pytest.raises(IndexError):
        vocabulary.decode_ids(pa.array([np.array([60_000], ID_TYPE).tobytes()]))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_full_text_encoding(spark, name):
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_file(name)))
    rows = collect_tuples(
        documents(spark, enumerate(TEXTS)).select(
            "text", token_ids("text", resolve_vocabulary_file(name))
        )
    )
    assert [as_ids(ids) for _, ids in rows] == [
        tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS
    ]


pieces = st.sets(st.text("abc", min_size=1, max_size=5), max_size=25)


@settings(max_examples=300, deadline=None)
@given(pieces, pieces, st.lists(st.text("abc", min_size=1, max_size=14), max_size=30))
def test_automaton_counts_match_greedy_wordpiece(
    initial_pieces, continuation_pieces, words
):
    tokens = ["?", *initial_pieces, *(f"##{piece}" for piece in continuation_pieces)]
    reference = WordPiece(
        {token: token_id for token_id, token in enumerate(tokens)}, unk_token="?"
    )
    counter = WordPieceCounter(initial_pieces, continuation_pieces)
    assert [counter.pieces_in(w) for w in words] == [
        sum(t.value != "?" for t in reference.tokenize(w)) for w in words
    ]


def test_counts_words_and_tokens_per_document(spark):
    counter = WordPieceCounter(["un", "a", "unaffable"], ["aff", "able", "a"])
    rows = [
        (1, " unaff\tunaffable\nunknown a "),
        (None, None),
        (2, ""),
        (3, "a" * 100_000),
        (3, "a" * 100_000),
    ]
    counts_df = counter.count(add_conflicting_columns(documents(spark, rows)))
    expected = [(4, 5, 1), (0, 0, 0), (0, 0, 0), (1, 100_000, 0), (1, 100_000, 0)]
    assert (
        collect_tuples(counts_df.select("n_words", "n_tokens", "n_unknown")) == expected
    )
    assert counter.count(documents(spark, [])).isEmpty()


def test_sentencepiece_vocabulary_covers_common_words():
    counter = WordPieceCounter.from_sentencepiece(
        resolve_vocabulary_file("piece_bpe_32k.model")
    )
    assert [counter.pieces_in(word) for word in ("the", "house.", "\U0010fffd")] == [
        1,
        2,
        0,
    ]
