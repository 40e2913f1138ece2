from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from haulwire.llm import jobs
from haulwire.llm.corpus import SampleLimit
from haulwire.llm.toxicity import LabelingFunctions, _Terms, fit_toxicity_classifier
from haulwire.sources.tables import create_literal_df, read_table
from tests.llm.corpus_support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import records, collect_tuples

# Synthetic slang, so that it does not appear in any built-in lexicon.
SLANG = [f"zorg{suffix}" for suffix in ("ul", "ax", "ith", "ump", "eel", "o")]


def generate_toxic_text(rng: random.Random, insults: list[str]) -> str:
    return " ".join(
        f"{generate_prose(rng, rng.randint(5, 40))} {rng.choice(insults)}"
        for _ in range(3)
    )


def test_learns_slang_from_labels_and_detects_it_in_unseen_texts(spark):
    rng = random.Random(9)
    texts = [
        (
            generate_toxic_text(rng, SLANG)
            if n % 8 == 0
            else generate_prose(rng, rng.randint(10, 150))
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(200)] + [
        (None, 1),
        (201, None),
        (0, 0),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, enumerate(texts + EDGE_CASE_TEXTS))
    )
    classifier = fit_toxicity_classifier(
        docs_df, create_literal_df(spark, labels, "doc_id long, toxic int")
    )
    predictions = dict(
        collect_tuples(classifier.classify(docs_df).select("doc_id", "predicted"))
    )
    assert predictions == {
        n: int(n < 400 and n % 8 == 0) for n in range(400 + len(EDGE_CASE_TEXTS))
    }
    toxic_suffix_df = documents(
        spark,
        [(None, generate_prose(rng, 3000) + " “Zorgling!” Zorgnik, ZORGFACE." * 3)],
    )
    assert collect_tuples(classifier.classify(toxic_suffix_df).select("predicted")) == [
        (1,)
    ]


def test_built_in_labeling_functions_work_without_labels(spark):
    rng = random.Random(10)
    insults = ["idiot", "scum", "worthless", "moron"]
    docs_df = documents(
        spark,
        [
            (
                n,
                (
                    generate_toxic_text(rng, insults)
                    if n < 20
                    else generate_prose(rng, 80)
                ),
            )
            for n in range(200)
        ],
    )
    classifier = fit_toxicity_classifier(docs_df)
    assert dict(
        collect_tuples(classifier.classify(docs_df).select("doc_id", "predicted"))
    ) == {n: int(n < 20) for n in range(200)}
    # Synthetic example of abusive text.
    votes = classifier.voters.vote(pa.array(["Shut up, you idiot"]))[0]
    assert set(np.array(classifier.voters.names)[votes]) == {
        "insults",
        "dismissal",
        "name_calling",
    }


def test_counts_all_toxic_terms_spread_across_long_text():
    labeling_functions = LabelingFunctions(
        {}, {"slang": _Terms.of(pa.array(SLANG)).hashes[:, 0]}
    )
    # Synthetic texts with one insult per 100 words and one per 400 words.
    texts = [
        ("calm " * (interval - 1) + f"{SLANG[0]} ") * (8000 // interval)
        for interval in (100, 400)
    ]
    dense_matches, sparse_matches = (
        set(np.array(labeling_functions.names)[votes])
        for votes in labeling_functions.vote(pa.array(texts))
    )
    assert dense_matches == {"slang", "all_lexicons"} and not sparse_matches


def test_held_out_recall_and_precision(spark, data_root):
    tables_dir = str(data_root / "sf0.1")
    scores_df = jobs.toxicity_scores(spark, tables_dir).where("held_out")
    rows = records(scores_df.join(read_table(spark, tables_dir, "labels"), "doc_id"))
    assert np.mean([row["predicted"] for row in rows if row["toxic"]]) > 0.9
    assert np.mean([row["toxic"] for row in rows if row["predicted"]]) > 0.9


def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, data_root, tmp_path
):
    tables_dir = str(data_root / "sf0.001")
    flipped_label = F.when(jobs.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    read_table(spark, tables_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, tables_dir, "documents").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected, actual = (
        sorted(collect_tuples(jobs.toxicity_scores(spark, path)))
        for path in (tables_dir, str(tmp_path))
    )
    assert expected == actual


def test_sample_respects_row_and_byte_limits(spark):
    docs_df = documents(spark, [(n, f"{n % 40:02}" * 5) for n in range(400)])
    assert SampleLimit(rows=25, text_bytes=10_000).draw(docs_df).count() == 25
    assert SampleLimit(rows=25, text_bytes=75).draw(docs_df).count() == 7
