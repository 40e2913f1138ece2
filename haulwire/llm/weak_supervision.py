"""Apply labeling functions to all documents, fit a label model and train a classifier on a sample of its posteriors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwire.llm import ragged
from haulwire.llm.chunks import apply_in_chunks
from haulwire.llm.corpus import (
    SampleLimit,
    select_sampled_texts,
    sample_columns,
    stored,
    text_or_empty,
)
from haulwire.llm.label_model import LabelModel, fit_label_model
from haulwire.llm.linear import (
    SPARSE_FEATURES_TYPE,
    SparseFeatures,
    LinearScorer,
    fit_linear_scorer,
)
from haulwire.operators.lookups import join_lookup

# Start with a negative bias so that texts are not flagged without training evidence.
_INITIAL_BIAS = -3.0


@dataclass(frozen=True)
class TrainingConfig:
    """Scorer settings: the feature extractor (``describe``), ``sample`` limit, learning ``rate`` and ``sparsity``."""

    describe: Callable[[pa.Array], SparseFeatures]
    sample: SampleLimit
    rate: float
    sparsity: float


def fit_weak_supervision(
    docs: DataFrame,
    vote_fn: Callable[[pa.Array], np.ndarray],
    config: TrainingConfig,
    *,
    known: DataFrame | None = None,
    correlated: bool = False,
) -> tuple[LabelModel, LinearScorer]:
    """Fit a label model and a linear scorer. ``vote_fn`` returns one row of votes per text in a chunk.

    The label model is fitted on vote pattern counts over all documents; v labeling functions give at most 3 ** v
    patterns. ``known`` supplies a gold ``target`` (0 or 1) for some documents and must be unique by ``doc_id``.
    """
    num_functions = vote_fn(pa.array([""])).shape[1]

    def compute_packed_votes(texts: pa.Array) -> pa.Array:
        return ragged.pack_binary(
            vote_fn(texts).astype(np.uint8).ravel(),
            np.arange(len(texts) + 1) * num_functions,
        )

    def unpack_votes(votes: pa.Array) -> np.ndarray:
        return ragged.unpack_binary(votes)[0].reshape(-1, num_functions)

    votes = apply_in_chunks(compute_packed_votes, text_or_empty(), "binary")
    doc_votes = docs.select("doc_id", *sample_columns(), votes.alias("votes"))
    unlabeled = doc_votes.withColumn("target", F.lit(None).cast("double"))
    doc_votes = stored(
        unlabeled if known is None else join_lookup(doc_votes, known, ["doc_id"])
    )
    patterns = sorted(doc_votes.groupBy("votes", "target").count().collect(), key=repr)
    model = fit_label_model(
        unpack_votes(pa.array([bytes(row["votes"]) for row in patterns], pa.binary())),
        np.array([row["count"] for row in patterns], float),
        np.array([row["target"] for row in patterns], float),
        correlated,
    )

    posterior = apply_in_chunks(
        lambda chunk: pa.array(model.posterior(unpack_votes(chunk))),
        F.col("votes"),
        "double",
    )
    sample = config.sample.pick_both_classes(
        doc_votes.withColumn("target", F.coalesce("target", posterior))
    )
    scorer = _fit_scorer(select_sampled_texts(docs, sample), config)
    # Flagged texts are oversampled relative to the corpus, so apply a prior correction to the bias.
    sample_prior = (sum(row.target for row in sample) + 1) / (len(sample) + 2)
    corpus_prior = model.flagged_share
    return model, replace(
        scorer,
        bias=scorer.bias
        + float(
            np.log(
                corpus_prior / (1 - corpus_prior) * (1 - sample_prior) / sample_prior
            )
        ),
    )


def _fit_scorer(texts: DataFrame, config: TrainingConfig) -> LinearScorer:
    """Extract features in parallel and fit in a single task, so that only the weights are collected to the driver."""
    featurize = config.describe
    learning_rate = config.rate
    sparsity = config.sparsity

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered_batches := list(batches):
            rows = pa.concat_batches(buffered_batches)
            buffered_batches.clear()
            targets = rows["target"].to_numpy()
            scorer = fit_linear_scorer(
                rows["features"],
                targets,
                rate=learning_rate,
                sparsity=sparsity,
                bias=_INITIAL_BIAS,
            )
            yield pa.record_batch(
                {
                    "buckets": [scorer.buckets],
                    "weights": [scorer.weights],
                    "bias": [scorer.bias],
                }
            )

    features = apply_in_chunks(
        lambda chunk: featurize(chunk).as_lists(), F.col("text"), SPARSE_FEATURES_TYPE
    )
    examples = texts.select("ticket", "target", features.alias("features"))
    sorted_examples = examples.repartition(1).sortWithinPartitions("ticket", "target")
    results = sorted_examples.mapInArrow(
        fit_partition, "buckets array<int>, weights array<float>, bias double"
    ).collect()
    buckets, weights, bias = results[0] if results else ([], [], _INITIAL_BIAS)
    return LinearScorer(
        np.array(buckets, np.int32), np.array(weights, np.float32), bias
    )
