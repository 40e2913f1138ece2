"""Logistic regression over hashed features, with probabilities as targets."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulwire.llm import ragged
from haulwire.llm.words import salt_hashes

SPARSE_FEATURES_TYPE = "array<struct<bucket: int, value: float>>"

_TRAINING_STEPS = 600
_BATCH_SIZE = 128
_MOMENTUM = 0.9


class SparseFeatures(NamedTuple):
    """A sparse COO matrix with ``text_count`` rows, indexed by ``owners``, and one column per 32-bit hash bucket."""

    text_count: int
    owners: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, text_count: int, *feature_groups: tuple[np.ndarray, np.ndarray, np.ndarray]
    ) -> SparseFeatures:
        """Hash groups of (row indices, keys, values), salting each group so that equal keys differ across groups."""
        row_indices, keys, values = zip(*feature_groups)
        buckets = np.concatenate(
            [salt_hashes(group_keys, i + 1) for i, group_keys in enumerate(keys)]
        ).astype(np.int32)
        return cls(
            text_count,
            np.concatenate(row_indices),
            buckets,
            np.concatenate(values, dtype=np.float32),
        )

    def as_lists(self) -> pa.Array:
        """Convert to an Arrow array with one ``SPARSE_FEATURES_TYPE`` value per text."""
        order = np.argsort(self.owners, kind="stable")
        entries = ragged.to_struct_array(
            bucket=self.buckets[order], value=self.values[order]
        )
        return ragged.to_list_array(
            entries,
            ragged.lengths_to_offsets(
                np.bincount(self.owners, minlength=self.text_count)
            ),
        )


def dense_to_sparse_features(
    matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a dense matrix with one row per text to a feature group of (row indices, keys, values)."""
    row_indices, column_indices = np.nonzero(matrix)
    return row_indices, column_indices, matrix[row_indices, column_indices]


@dataclass(frozen=True)
class LinearScorer:
    """A sparse linear model with one weight per listed bucket. All other buckets have zero weight."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        """Predict the positive-class probability for each text."""
        weight_indices = (
            pc.index_in(features.buckets, pa.array(self.buckets))
            .fill_null(-1)
            .to_numpy()
        )
        products = np.append(self.weights, 0)[weight_indices] * features.values
        return _sigmoid(
            self.bias + np.bincount(features.owners, products, features.text_count)
        )


def fit_linear_scorer(
    examples: pa.ListArray,
    targets: np.ndarray,
    *,
    rate: float,
    sparsity: float,
    bias: float = 0.0,
) -> LinearScorer:
    """Minimise cross-entropy with an L1 penalty of strength ``sparsity``, using ``bias`` as the initial intercept.

    Uses proximal gradient descent with momentum. Mini-batches are sampled with a fixed seed, so training is
    deterministic. With no examples, the model contains only the bias.
    """
    entries = examples.flatten()
    encoded_buckets = entries.field("bucket").dictionary_encode()
    columns = encoded_buckets.indices.to_numpy()
    values = entries.field("value").to_numpy()
    lengths = examples.value_lengths().to_numpy()
    starts = ragged.lengths_to_offsets(lengths)[:-1]
    weights = np.zeros(len(encoded_buckets.dictionary), np.float32)
    velocity = np.float32(0)
    bias_velocity = 0.0
    rng = np.random.default_rng(0)
    for step in range(_TRAINING_STEPS if len(targets) else 0):
        rows = rng.integers(len(targets), size=_BATCH_SIZE)
        indices = ragged.concat_ranges(starts[rows], lengths[rows])
        logits = bias + ragged.segment_sums(
            weights[columns[indices]] * values[indices],
            ragged.lengths_to_offsets(lengths[rows]),
        )
        errors = (_sigmoid(logits) - targets[rows]) / len(rows)
        gradient = np.bincount(
            columns[indices],
            np.repeat(errors, lengths[rows]) * values[indices],
            len(weights),
        )
        velocity = _MOMENTUM * velocity + gradient.astype(np.float32)
        bias_velocity = _MOMENTUM * bias_velocity + errors.sum()
        step_size = rate * (1 - step / _TRAINING_STEPS)
        weights -= step_size * velocity
        shrinkage = step_size * sparsity / (1 - _MOMENTUM)
        weights -= np.clip(weights, -shrinkage, shrinkage)
        bias -= step_size * bias_velocity
    return LinearScorer(
        encoded_buckets.dictionary.to_numpy()[weights != 0],
        weights[weights != 0],
        float(bias),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
