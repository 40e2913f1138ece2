"""Tests for the quality rules, the quality classifier and its label model."""

from __future__ import annotations

import random
from importlib.resources import files

import numpy as np
import pytest

from haulwire.llm import jobs
from haulwire.llm.label_model import ABSTAIN, fit_label_model
from haulwire.llm.quality_classifier import fit_quality_classifier
from haulwire.llm.quality_rules import LikelihoodRatio
from haulwire.sources.tables import read_table
from tests.llm.corpus_support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, records, run_sql, collect_tuples

COUNTS_SQL = files("haulwire.llm").joinpath("word_and_repeat_counts.sql").read_text()


def test_job_matches_reference_sql(spark, data_root):
    expected = run_sql(COUNTS_SQL, data_root / "sf0.001")
    verdicts_df = jobs.quality_rule_verdicts(spark, str(data_root / "sf0.001"))
    assert_same_rows(verdicts_df.select(*expected.column_names), expected)


def test_counts_match_reference_sql_without_python_udfs(spark, tmp_path):
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        "a #b\n \n \na #b\na #b\r\n<|>",
        *("".join(rng.choices("ab   \n", k=900)) for _ in range(5)),
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(60)]
    docs_df = documents(spark, enumerate(texts))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    verdicts_df = LikelihoodRatio.fit(docs_df, docs_df).judge(
        add_conflicting_columns(docs_df)
    )
    expected = run_sql(COUNTS_SQL, tmp_path)
    assert_same_rows(verdicts_df.select(*expected.column_names), expected)
    assert "Python" not in verdicts_df._jdf.queryExecution().executedPlan().toString()


def test_log_ratio_is_mean_multinomial_log_likelihood_ratio(spark):
    docs_df = documents(
        spark, [(1, "good " * 30), (None, "junk " * 30), (None, "junk " * 30)]
    )
    verdicts = records(
        LikelihoodRatio.fit(docs_df, docs_df, smoothing=1).judge(docs_df)
    )
    good_ratio = (60 * np.log(31 / (30 / 3 + 1)) + 29 * np.log(30 / (29 / 3 + 1))) / 89
    junk_ratio = (60 * np.log(1 / (60 / 3 + 1)) + 29 * np.log(1 / (58 / 3 + 1))) / 89
    assert [row["log_ratio"] for row in verdicts] == pytest.approx(
        [good_ratio, junk_ratio, junk_ratio], abs=1e-3
    )


def test_falls_back_to_base_rules_without_trusted_text(spark):
    docs_df = documents(
        spark,
        [
            (1, generate_prose(random.Random(1), 20)),
            (2, generate_prose(random.Random(2), 19)),
        ],
    )
    assert collect_tuples(
        LikelihoodRatio.fit(docs_df, docs_df.limit(0)).judge(docs_df).select("kept")
    ) == [(True,), (False,)]
    assert (
        LikelihoodRatio.fit(docs_df.limit(0), docs_df).judge(docs_df.limit(0)).isEmpty()
    )


def test_rules_match_held_out_labels(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, str(data_root / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    verdicts_df = LikelihoodRatio.fit(
        docs_df, labels_df.where(~jobs.is_held_out()).where("quality = 1")
    ).judge(docs_df)
    held_out = records(
        verdicts_df.where("NOT base_failed").join(
            labels_df.where(jobs.is_held_out()), "doc_id"
        )
    )
    assert np.mean([row["kept"] == row["quality"] for row in held_out]) > 0.98


def test_classifier_matches_unseen_labels(spark, data_root):
    tables_dir = str(data_root / "sf0.01")
    rows = records(
        jobs.quality_scores(spark, tables_dir).join(
            read_table(spark, tables_dir, "labels"), "doc_id"
        )
    )
    assert np.mean([row["kept"] for row in rows if row["quality"]]) > 0.99
    assert np.mean([row["kept"] for row in rows if not row["quality"]]) < 0.03


def test_classifier_keeps_clean_corpus_and_scores_edge_cases(spark):
    rng = random.Random(8)
    clean_df = documents(
        spark,
        [
            (n % 50 or None, generate_prose(rng, rng.choice([1, 3, 8, 30, 400])))
            for n in range(200)
        ],
    )
    classifier = fit_quality_classifier(add_conflicting_columns(clean_df))
    assert classifier.classify(clean_df).where("kept").count() == 200
    edge_cases = records(
        classifier.classify(
            add_conflicting_columns(documents(spark, enumerate(EDGE_CASE_TEXTS * 2)))
        )
    )
    assert [(row["score"], row["kept"]) for row in edge_cases[:3]] == [(0.0, False)] * 3
    assert all(0 <= row["score"] <= 1 for row in edge_cases)
    assert [row["score"] for row in edge_cases[: len(EDGE_CASE_TEXTS)]] == [
        row["score"] for row in edge_cases[len(EDGE_CASE_TEXTS) :]
    ]


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    y_true = rng.random(100_000) < 0.3
    votes = np.where(
        rng.random((len(y_true), 5)) < accuracies, y_true[:, None], ~y_true[:, None]
    ).astype(int)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.flagged_share == pytest.approx(0.3, abs=0.02)


def test_correlated_labeling_functions_are_not_double_counted():
    rng = np.random.default_rng(1)
    y_true = rng.random(100_000) < 0.3
    votes = np.where(
        rng.random((len(y_true), 6)) < 0.85, y_true[:, None], ~y_true[:, None]
    ).astype(int)
    votes[:, 5] = votes[:, 4]
    model = fit_label_model(
        *np.unique(votes, axis=0, return_counts=True), correlated=True
    )
    assert model.correlations[4, 5] > 0.95 and abs(model.correlations[0, 1]) < 0.05
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[1, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0]])
    )
    assert correlated_posterior == pytest.approx(independent_posterior, abs=0.03)
