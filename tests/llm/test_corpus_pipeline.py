from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from haulwire.llm.corpus import stored
from haulwire.llm.tokenizing import ID_TYPE, resolve_vocabulary_file
from haulwire.sources.tables import create_literal_df
from tests.llm.corpus_support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> tuple[str, dict[int, str]]:
    """Write a synthetic corpus that exercises every stage, and return its directory and the expected output texts."""
    rng = random.Random(13)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    clean = {n: generate_prose(rng, rng.randint(150, 300)) for n in range(100)}
    low_quality = {
        n: "### ".join(generate_prose(rng, 80).upper().split()) for n in range(100, 115)
    }
    toxic = {
        n: generate_prose(rng, 80) + " You worthless idiot, you scum."
        for n in range(115, 130)
    }
    unique_text = generate_prose(rng, 200)
    duplicates = {
        130: clean[0],
        131: clean[1] + " One more.",
        132: f"{unique_text} {' '.join(clean[2].split()[20:90])}",
    }
    docs = documents(spark, (clean | low_quality | toxic | duplicates).items())
    docs.withColumn("n_chars", F.length("text").cast("bigint")).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [(n, int(n in toxic)) for n in range(0, 130, 2)]
    create_literal_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir), clean | {132: unique_text}


def test_pipeline_packs_exactly_the_clean_text(spark, planted):
    corpus_dir, expected = planted
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_file("word_bpe_49k.json")))
    packed_rows = collect_tuples(
        corpus_pipeline.run(spark, corpus_dir).select("doc_id", "ids")
    )
    actual = {
        doc_id: np.frombuffer(ids, ID_TYPE).tolist() for doc_id, ids in packed_rows
    }
    assert actual == {
        n: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for n, text in expected.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, planted, name, stage):
    corpus_dir, clean = planted
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, clean[3]),
        (50, clean[4]),
        (50, clean[4]),
        (51, f"{clean[5]} {clean[4]}"),
    ]
    docs = stored(
        add_conflicting_columns(documents(spark, rows)).withColumn(
            "n_chars", F.length("text")
        )
    )
    result = stored(stage(spark, docs, corpus_dir))
    assert {None, 50, 51} <= {
        doc_id for (doc_id,) in collect_tuples(result.select("doc_id"))
    }
    if name != "packing":
        assert result.dtypes == docs.dtypes
        assert result.where("NOT n_chars <=> length(text) OR score != kept").isEmpty()
    assert stage(spark, docs.limit(0), corpus_dir).isEmpty()
