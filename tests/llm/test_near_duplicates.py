from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from haulwire.llm.components import connected_components
from haulwire.llm.corpus import stored
from haulwire.llm.near_duplicates import NearDuplicateDetector
from haulwire.llm.prob_minhash import Shingles
from haulwire.llm.words import salt_hashes
from haulwire.sources.tables import create_literal_df
from tests.llm.corpus_support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    add_conflicting_columns,
)
from tests.support import collect_tuples


def count_shingles(text: str | None, size: int = 5) -> Counter:
    words = (text or "").lower().encode().split()
    return Counter(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    )


def probability_jaccard(x: Counter, y: Counter) -> Fraction:
    weight_pairs = Counter((x[j], y[j]) for j in x | y)
    return sum(
        Fraction(
            count * xi * yi,
            sum(n * max(xj * yi, yj * xi) for (xj, yj), n in weight_pairs.items()),
        )
        for (xi, yi), count in weight_pairs.items()
        if xi and yi
    )


def label_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = [min_label if label == max_label else label for label in labels]
    return labels


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited_words = list(words)
    for pos in rng.sample(range(len(edited_words)), num_edits):
        edited_words[pos] = f"edit{rng.random()}"
    return edited_words


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Build star and chain clusters of edits above and below the threshold, templated texts and exact duplicates."""
    rng = random.Random(5)
    word_lists = []
    for _ in range(3):
        base = generate_words(rng, 120)
        word_lists += [
            apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(25)
        ]
        for _ in range(12):
            word_lists.append(base := apply_random_edits(rng, base, 2))
    template = generate_words(rng, 60)
    word_lists += [
        template + generate_words(rng, rng.randint(3, 30)) for _ in range(40)
    ]
    word_lists += [["ha"] * count + ["ho"] * 20 for count in (20, 22, 200)]
    rng.shuffle(word_lists)
    return [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        "A  short\nText",
        "a short text",
        "a short one",
    ]


def test_exact_similarity_matches_probability_jaccard():
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("abcdefg", [9, 5, 3, 1, 1, 1, 1], k=rng.randint(0, 40)))
        for _ in range(20)
    ]
    shingles = Shingles.of(pa.array(texts), 2)
    for a, b in combinations(range(len(texts)), 2):
        expected = probability_jaccard(
            count_shingles(texts[a], 2), count_shingles(texts[b], 2)
        )
        assert shingles.similarity(a, b) == pytest.approx(float(expected))


def test_signatures_estimate_weighted_similarity():
    shingles = Shingles.of(
        pa.array(["a " * 30 + "b c d", "a b c d", "a b c d e f", "x"]), 1
    )
    signatures = shingles.signatures(4096)
    for a, b in combinations(range(4), 2):
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            shingles.similarity(a, b), abs=0.03
        )


def test_early_stopping_does_not_change_signature():
    shingles = Shingles.of(pa.array(["a a a b c c d e f g"]), 1)
    draws = salt_hashes(shingles.hashes, np.arange(1, 2001)[:, None])
    arrival_times = (
        np.cumsum(-np.log(((draws >> np.uint64(24)) + 0.5) / 2**40), axis=0)
        / shingles.shares
    )
    registers = (draws % 2**24) * 16 // 2**24
    min_indices = [
        np.where(registers == register, arrival_times, np.inf).min(axis=0).argmin()
        for register in range(16)
    ]
    assert shingles.signatures(16)[0].tolist() == shingles.hashes[min_indices].tolist()


@pytest.mark.parametrize("block_texts", [512, 4])
def test_clusters_match_all_pairs_comparison(spark, texts, block_texts, either_size):
    shingle_counts = [count_shingles(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if probability_jaccard(shingle_counts[a], shingle_counts[b]) >= Fraction(4, 5)
    ]
    labels = label_connected_components(len(texts), edges)
    clusters_df = NearDuplicateDetector(block_texts=block_texts).classes(
        documents(spark, enumerate(texts))
    )
    assert sorted(collect_tuples(clusters_df)) == [
        (n, label, labels.count(label), n != label) for n, label in enumerate(labels)
    ]


def test_verification_count_scales_linearly_with_group_size(spark, monkeypatch):
    verified_counts = Counter()
    original_links = NearDuplicateDetector._links

    def links_spy(self, candidates_df, tile, texts):
        verified_counts[size] += candidates_df.count()
        return original_links(self, candidates_df, tile, texts)

    monkeypatch.setattr(NearDuplicateDetector, "_links", links_spy)
    for size in (200, 800):
        # Synthetic copies: one edit still matches the original; four spaced edits narrowly miss it and match no others.
        rng = random.Random(3)
        base = generate_words(rng, 140)
        edit_positions = [
            [],
            *(rng.sample(range(5, 135, 5), 4 if n % 2 else 1) for n in range(1, size)),
        ]
        copies = [
            [f"edit{n}" if pos in edits else word for pos, word in enumerate(base)]
            for n, edits in enumerate(edit_positions)
        ]
        clusters_df = NearDuplicateDetector(block_texts=32).classes(
            documents(spark, enumerate(map(" ".join, copies)))
        )
        assert sorted(row[:2] for row in collect_tuples(clusters_df)) == [
            (n, n if n % 2 else 0) for n in range(size)
        ]
    assert verified_counts[800] < 5 * verified_counts[200]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_similar_cross_cluster_pairs_share_a_tile(spark, threshold):
    # Synthetic copies of varying length with repeated shingles and recurring edits, plus a group with no overlap.
    rng = random.Random(4)
    base = generate_words(rng, 30) + ["ha"] * 8
    copies = [
        [word if rng.random() > 0.05 else rng.choice("ab") for word in base]
        for _ in range(120)
    ]
    texts = [
        " ".join(copy[rng.randint(0, 12) :] + ["ha"] * rng.choice([0, 0, 3, 20]))
        for copy in copies
    ]
    components = [0 if n < 30 else n // 2 for n in range(120)]
    rows = [(0, n, components[n], 20_000, text) for n, text in enumerate(texts)]
    rows += [(200, 200, 200, 20_000, "one"), (200, 201, 201, 20_000, "")]
    members_df = create_literal_df(
        spark,
        rows,
        "hub bigint, node bigint, component bigint, load bigint, text string",
    )
    detector = NearDuplicateDetector(threshold=float(threshold), shingle_words=2)
    tiles = collect_tuples(
        detector._remaining_tiles(
            members_df.drop("text"), members_df.select("node", "text")
        )
    )
    tiles_by_node = [{row[:3] for row in tiles if row[3] == n} for n in range(120)]
    shingle_counts = [count_shingles(text, 2) for text in texts]
    cross_cluster_pairs = [
        (a, b) for a, b in combinations(range(120), 2) if components[a] != components[b]
    ]
    similar_pairs = [
        (a, b)
        for a, b in cross_cluster_pairs
        if probability_jaccard(shingle_counts[a], shingle_counts[b]) >= threshold
    ]
    assert len(similar_pairs) > 50
    assert all(tiles_by_node[a] & tiles_by_node[b] for a, b in similar_pairs)
    assert {row[0] for row in tiles} == {0}


def test_shingles_unique_to_one_cluster_are_not_materialized(spark, monkeypatch):
    materialized_counts = Counter()

    def stored_spy(df):
        materialized_df = stored(df)
        materialized_counts[num_unique_words] += materialized_df.count()
        return materialized_df

    monkeypatch.setattr("haulwire.llm.prefix_filter.stored", stored_spy)
    for num_unique_words in (30, 300):
        # Synthetic pages sharing one template. Only the first two, which add a single word to it, are similar.
        template = generate_words(random.Random(6), 60)
        pages = [
            template
            + [f"own{n}-{pos}" for pos in range(1 if n < 2 else num_unique_words)]
            for n in range(50)
        ]
        rows = [(0, n, n, 20_000, " ".join(page)) for n, page in enumerate(pages)]
        members_df = create_literal_df(
            spark,
            rows,
            "hub bigint, node bigint, component bigint, load bigint, text string",
        )
        tiles_df = NearDuplicateDetector()._remaining_tiles(
            members_df.drop("text"), members_df.select("node", "text")
        )
        first_row, second_row = sorted(collect_tuples(tiles_df))
        assert (first_row[:3], first_row[3], second_row[3]) == (second_row[:3], 0, 1)
    assert materialized_counts[300] == materialized_counts[30] > 0


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    rows = [
        (7, "one two"),
        (7, "one two"),
        (None, "One two"),
        (None, "other"),
        (None, "third"),
        (7, "4th"),
        (3, None),
    ]
    docs_df = add_conflicting_columns(documents(spark, [*rows, (5, "")]))
    deduplicated_df = NearDuplicateDetector().drop(docs_df)
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert Counter(row[:2] for row in collect_tuples(deduplicated_df)) == Counter(
        [rows[0], *rows[3:]]
    )
    assert (
        Counter(collect_tuples(NearDuplicateDetector().classes(docs_df)))[
            7, 7, 3, False
        ]
        == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert NearDuplicateDetector().classes(documents(spark, [])).isEmpty()
    assert NearDuplicateDetector().drop(documents(spark, [])).isEmpty()


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = (
        [(n, n + 1) for n in range(30)] + [(99, n) for n in range(40, 99)] + [(35, 35)]
    )
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    actual = dict(
        collect_tuples(
            connected_components(create_literal_df(spark, edges, "a bigint, b bigint"))
        )
    )
    expected = label_connected_components(200, edges)
    assert actual.keys() == {node for a, b in edges if a != b for node in (a, b)}
    assert all(
        (actual[a] == actual[b]) == (expected[a] == expected[b])
        for a, b in combinations(actual, 2)
    )
