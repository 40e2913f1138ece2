from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import pytest
import regex

from haulwire.llm import fingerprints
from haulwire.llm.fingerprints import IMatch, fingerprint_similarity
from haulwire.sources.tables import create_literal_df
from tests.llm.corpus_support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    add_conflicting_columns,
)
from tests.support import collect_tuples


def compute_fingerprints(
    spark, i_match: IMatch, texts: list[str | None]
) -> dict[int, str]:
    docs = add_conflicting_columns(documents(spark, enumerate(texts)))
    return dict(
        collect_tuples(
            i_match.fingerprints(docs, i_match.lexicon(docs)).drop("text_hash")
        )
    )


def compute_similarities(spark, reference: str, candidates: list[str]) -> list[float]:
    pairs = create_literal_df(
        spark,
        [(reference, candidate) for candidate in candidates],
        "a string, b string",
    )
    return [
        score
        for (score,) in collect_tuples(pairs.select(fingerprint_similarity("a", "b")))
    ]


def test_fingerprints_match_iff_terms_in_idf_range_match(spark, monkeypatch):
    rng = random.Random(11)
    texts = [
        f"The rare{n}, "
        + "! ".join(rng.choices(["ab", "AB", "cé", "d1", "e", "f"], k=5))
        for n in range(120)
    ]
    term_sets = [set(regex.findall(r"\w+", text.lower())) for text in texts]
    doc_freqs = Counter(term for terms in term_sets for term in terms)
    lexicon_terms = [
        {term for term in terms if 0.05 <= math.log(120 / doc_freqs[term]) <= 3}
        for terms in term_sets
    ]
    i_match = IMatch(min_idf=0.05, max_idf=3, min_terms=1)
    actual = compute_fingerprints(spark, i_match, texts)
    assert all(
        (actual[a] == actual[b]) == (lexicon_terms[a] == lexicon_terms[b])
        for a, b in combinations(range(120), 2)
    )
    monkeypatch.setattr(fingerprints, "MAX_BROADCAST_TERMS", 0)
    assert compute_fingerprints(spark, i_match, texts) == actual


def test_similarity_decreases_as_more_words_are_replaced(spark):
    rng = random.Random(12)
    base = generate_words(rng, 400)
    variants = [
        base[: 400 - count] + generate_words(rng, count)
        for count in (0, 0, 4, 40, 200, 400)
    ]
    actual = compute_fingerprints(
        spark,
        IMatch(),
        list(map(" ".join, variants + [generate_words(rng, 50) for _ in range(300)])),
    )
    pairs = create_literal_df(
        spark, [(actual[0], actual[n]) for n in range(1, 6)], "a string, b string"
    )
    exact_dup, near_dup, edited, half_overlap, unrelated = (
        score
        for (score,) in collect_tuples(pairs.select(fingerprint_similarity("a", "b")))
    )
    assert (
        1 == exact_dup > near_dup > edited > half_overlap > unrelated
        and near_dup > 0.7
        and unrelated < 0.05
    )


@pytest.mark.parametrize("replaced", [0, 1, 6])
def test_near_duplicates_stay_similar_when_cluster_is_a_third_of_corpus(
    spark, replaced
):
    rng = random.Random(13)
    vocabulary = [f"w{n}" for n in range(20_000)]
    base = rng.sample(vocabulary, 300)
    cluster = [base[replaced:] + rng.sample(vocabulary, replaced) for _ in range(100)]
    random_docs = [rng.sample(vocabulary, 150) for _ in range(198)]
    texts = list(
        map(" ".join, [base, base[:150] + random_docs[0], *random_docs, *cluster])
    )
    actual = compute_fingerprints(spark, IMatch(), texts)
    half_overlap, unrelated, *near_dups = compute_similarities(
        spark, actual[0], [actual[n] for n in (1, 2, *range(200, 300))]
    )
    assert min(near_dups) > 0.5 > half_overlap > unrelated
    assert compute_fingerprints(spark, IMatch(), texts[:200]).items() <= actual.items()


def test_falls_back_to_all_terms_when_none_are_in_idf_range(spark):
    base, other = ([f"{letter}{n}" for n in range(200)] for letter in "ab")
    texts = [
        " ".join(base),
        "\n ".join(base).upper(),
        " ".join([*base[1:], "new"]),
        " ".join(other),
        "a b",
        "A,  b",
    ]
    actual = compute_fingerprints(spark, IMatch(), texts)
    reformatted, near_dup, unrelated = compute_similarities(
        spark, actual[0], [actual[1], actual[2], actual[3]]
    )
    assert 1 == reformatted > near_dup > 0.8 and unrelated == 0
    assert actual[4] == actual[5]


def test_handles_edge_cases_and_empty_input(spark):
    actual = compute_fingerprints(spark, IMatch(), EDGE_CASE_TEXTS * 2)
    assert (
        actual[0] == actual[1] and len(set(actual.values())) == len(EDGE_CASE_TEXTS) - 1
    )
    docs = documents(spark, [(None, "a"), (None, "b"), (1, "a"), (1, "a")])
    lexicon = IMatch().lexicon(docs.limit(0))
    assert IMatch().fingerprints(docs, lexicon).count() == 3
    assert IMatch().fingerprints(docs.limit(0), lexicon).isEmpty()
