from __future__ import annotations

import random
from collections import Counter

import pytest

from haulwire.llm.repeated_passages import PassageDeduplicator
from tests.llm.corpus_support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    add_conflicting_columns,
)
from tests.support import records, collect_tuples


def get_expected_remaining_words(
    texts: list[str | None], window_size: int
) -> list[list[bytes]]:
    seen, results = set(), []
    for text in texts:
        words, removed_positions = (text or "").encode().split(), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(window)
        results.append(
            [word for pos, word in enumerate(words) if pos not in removed_positions]
        )
    return results


def assert_matches_brute_force(
    spark, deduplicator: PassageDeduplicator, texts: list[str | None]
) -> None:
    actual = records(
        deduplicator.remove(documents(spark, enumerate(texts))).orderBy("doc_id")
    )
    assert [
        (row["text"] or "").encode().split() for row in actual
    ] == get_expected_remaining_words(texts, deduplicator.min_words)
    for text, row in zip(texts, actual):
        assert row["removed_words"] == len((text or "").encode().split()) - len(
            (row["text"] or "").encode().split()
        )
        for span in reversed(row["removed_spans"]):
            text = text[: span["start"]] + text[span["end"] :]
        assert text == row["text"]


@pytest.mark.parametrize("part_rows", [2000, 3])
def test_removes_overlapping_passages_at_exact_word_boundaries(
    spark, part_rows, either_size
):
    rng = random.Random(3)
    source = generate_words(rng, 400)
    texts = []
    for _ in range(60):
        start = rng.randrange(300)
        length = rng.choice([20, 49, 50, 51, 100])
        words = (
            generate_words(rng, rng.randrange(30))
            + source[start : start + length]
            + generate_words(rng, 10)
        )
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", "  "]) for word in words)
        )
    assert_matches_brute_force(
        spark,
        PassageDeduplicator(part_rows=part_rows),
        texts + EDGE_CASE_TEXTS + texts[:9] + EDGE_CASE_TEXTS,
    )


@pytest.mark.parametrize(
    ("min_words", "seed_words", "part_rows"), [(9, 2, 2000), (8, 3, 5), (7, 6, 50)]
)
def test_two_word_vocabulary_with_many_ties(spark, min_words, seed_words, part_rows):
    rng = random.Random(min_words)
    texts = [" ".join(rng.choices(["a", "é"], k=rng.randrange(25))) for _ in range(80)]
    assert_matches_brute_force(
        spark, PassageDeduplicator(min_words, seed_words, part_rows), texts
    )


def test_handles_null_and_duplicate_ids_and_preserves_extra_columns(spark):
    rows = [
        (2, "a b c d"),
        (2, "a b c d"),
        (None, "x a b c y"),
        (3, "z\nb c d "),
        (None, None),
        (4, "a b c"),
    ]
    deduplicated_df = PassageDeduplicator(3, 1).remove(
        add_conflicting_columns(documents(spark, rows))
    )
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "removed_words",
        "removed_spans",
    ]
    expected = [
        (2, "a b c d"),
        (2, "a b c d"),
        (None, "x y"),
        (3, "z"),
        (None, None),
        (4, ""),
    ]
    assert Counter(row[:2] for row in collect_tuples(deduplicated_df)) == Counter(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert PassageDeduplicator().remove(documents(spark, [])).isEmpty()
