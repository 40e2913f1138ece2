from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from haulwire.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_packing_patterns,
)
from haulwire.llm.tokenizing import ID_TYPE
from haulwire.sources.tables import create_literal_df
from tests.support import records, collect_tuples


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), max_size=80))
def test_histogram_plan_matches_worst_fit_decreasing(lengths):
    pack_lengths = []
    for length in sorted(lengths, reverse=True):
        pack_lengths.sort()
        if pack_lengths and pack_lengths[0] + length <= 16:
            pack_lengths[0] += length
        else:
            pack_lengths.append(length)
    patterns = plan_packing_patterns(Counter(lengths), 16)
    assert sorted(p.filled for p in patterns for _ in range(p.count)) == sorted(
        pack_lengths
    )
    assert sorted(
        n for p in patterns for n, repeats in p.runs for _ in range(repeats * p.count)
    ) == sorted(lengths)


def test_plan_size_is_bounded_for_trillions_of_pieces():
    patterns = plan_packing_patterns(
        {length: 10**12 // length for length in range(1, 2049)}
    )
    assert len(patterns) <= 3 * 2048


def test_sequences_contain_every_token_exactly_once(spark):
    rng = random.Random(6)
    lengths = [
        0,
        0,
        31,
        32,
        63,
        5000,
        *(rng.randrange(70) for _ in range(300)),
        *[7] * 150,
    ]
    ids_by_doc = {
        doc_id: [rng.randrange(2, 2**32) for _ in range(length)]
        for doc_id, length in enumerate(lengths)
    }
    rows = [
        (doc_id, np.array(token_ids, ID_TYPE).tobytes())
        for doc_id, token_ids in ids_by_doc.items()
    ]
    pieces_df = split_into_pieces(
        create_literal_df(spark, rows, "doc_id long, ids binary"), F.col("ids"), 1, 32
    )
    sequences = records(
        assemble_sequences(pack_pieces(pieces_df, 32), sequence_tokens=32)
    )

    rebuilt = {doc_id: {} for doc_id in ids_by_doc}
    for sequence in sequences:
        tokens = np.frombuffer(sequence["ids"], ID_TYPE).tolist()
        offset = 0
        for piece in sequence["pieces"]:
            assert (
                piece["offset"] == offset
                and piece["start"] not in rebuilt[piece["doc_id"]]
            )
            rebuilt[piece["doc_id"]][piece["start"]] = tokens[
                offset : offset + piece["length"]
            ]
            offset += piece["length"]
        assert tokens[offset:] == [0] * (32 - offset) and len(tokens) == 32
    assert all(
        [n for _, part in sorted(rebuilt[doc_id].items()) for n in part]
        == [*ids_by_doc[doc_id], 1]
        for doc_id in ids_by_doc
    )
    assert sorted(sequence["sequence_id"] for sequence in sequences) == list(
        range(len(sequences))
    )
    assert 32 * len(sequences) < 1.03 * (sum(lengths) + len(lengths))


def test_null_and_duplicate_ids_get_distinct_positions(spark):
    rows = [
        (None, 0, 3, "a", "b"),
        (None, 0, 3, "a", "b"),
        (1, 0, 3, "a", "b"),
        (1, 0, 3, "a", "b"),
    ]
    packed_df = pack_pieces(
        create_literal_df(
            spark,
            rows,
            "doc_id long, start long, length long, offset string, _rank string",
        ),
        6,
    )
    positions = sorted(
        collect_tuples(packed_df.select("sequence_id", "offset", "_rank"))
    )
    assert positions == [(0, 0, "b"), (0, 3, "b"), (1, 0, "b"), (1, 3, "b")]


def test_accepts_empty_input_and_rejects_oversized_pieces(spark):
    schema = "doc_id long, start long, length long"
    assert pack_pieces(create_literal_df(spark, [], schema)).isEmpty()
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(create_literal_df(spark, [(1, 0, 9)], schema), 8)
