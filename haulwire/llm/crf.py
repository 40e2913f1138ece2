"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from haulwire.llm import ragged

_TRAINING_STEPS = 120
_LEARNING_RATE = 0.2


@dataclass(frozen=True)
class Crf:
    """Scores a label sequence as the sum of the feature ``weights`` of items labelled 1 and one transition per item.

    The transition score is ``transitions[link][previous label][label]``, where ``link`` is the type of relationship
    between an item and its predecessor. Sequences start from label 0. Unknown features have zero weight.
    """

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[Sequence[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], links: Sequence[int]
    ) -> list[bool]:
        """Return the highest-scoring label sequence using the Viterbi algorithm. Ties resolve to label 0."""
        best, backpointers = (0.0, -math.inf), []
        for item_features, link in zip(features, links):
            emission_score = math.fsum(
                [self.weights.get(name, 0.0) for name in item_features]
            )
            from_0, from_1 = self.transitions[link]
            to_0 = (best[0] + from_0[0], best[1] + from_1[0])
            to_1 = (best[0] + from_0[1], best[1] + from_1[1])
            backpointers.append((to_0[1] > to_0[0], to_1[1] > to_1[0]))
            best = max(to_0), max(to_1) + emission_score
        labels = [best[1] > best[0]]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[-2::-1]


def fit_crf(
    features: Sequence[Sequence[str]],
    links: np.ndarray,
    labels: np.ndarray,
    sequence_lengths: np.ndarray,
    link_kinds: int,
    l2_penalty: float = 0.5,
) -> Crf:
    """Fit a CRF with Adam, maximizing the log-likelihood minus ``l2_penalty / 2`` times the sum of squared weights.

    ``features``, ``links`` and ``labels`` hold the items of all sequences, concatenated in order.
    """
    names = sorted({name for item_features in features for name in item_features})
    id_by_name = {name: feature_id for feature_id, name in enumerate(names)}
    feature_ids = np.array(
        [
            id_by_name[name]
            for item_features in features
            for name in sorted(item_features)
        ],
        np.int64,
    )
    offsets = ragged.lengths_to_offsets(
        [len(item_features) for item_features in features]
    )
    item_ids = ragged.offsets_to_segment_ids(offsets)
    starts = ragged.lengths_to_offsets(sequence_lengths)[:-1]
    indices_by_position = [
        starts[sequence_lengths > pos] + pos
        for pos in range(sequence_lengths.max(initial=1))
    ]
    previous_labels = np.roll(labels, 1)
    previous_labels[indices_by_position[0]] = 0
    observed = np.eye(4)[2 * previous_labels + labels]

    params, moment1, moment2 = np.zeros((3, len(names) + 4 * link_kinds))
    weights = params[: len(names)]
    transitions = params[len(names) :].reshape(link_kinds, 2, 2)
    for step in range(1, _TRAINING_STEPS + 1):
        scores = transitions[links] + ragged.segment_sums(
            weights[feature_ids], offsets
        )[:, None, None] * [0, 1]
        residuals = (
            compute_pairwise_marginals(scores, indices_by_position).reshape(-1, 4)
            - observed
        )
        feature_gradient = np.bincount(
            feature_ids, (residuals[:, 1] + residuals[:, 3])[item_ids], len(names)
        )
        gradient = (
            np.append(feature_gradient, np.eye(link_kinds)[links].T @ residuals)
            + l2_penalty * params
        )
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.1 * (gradient**2 - moment2)
        params -= (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * moment1
            / (np.sqrt(moment2 * (1 - 0.9**step)) + 1e-9)
        )
    return Crf(dict(zip(names, weights.tolist())), transitions.tolist())


def compute_pairwise_marginals(
    scores: np.ndarray, indices_by_position: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute each item's (previous label, label) marginal probabilities using the forward-backward algorithm.

    ``indices_by_position[t]`` holds the indices of the items at position ``t``, so all sequences run as one batch.
    """
    forward, backward = np.zeros((2, len(scores), 2))
    forward[indices_by_position[0], 1] = -np.inf
    for indices in indices_by_position[1:]:
        path_scores = forward[indices - 1, :, None] + scores[indices - 1]
        forward[indices] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
    for indices in indices_by_position[:0:-1]:
        path_scores = scores[indices] + backward[indices, None, :]
        backward[indices - 1] = np.logaddexp(path_scores[:, :, 0], path_scores[:, :, 1])
    log_joint = forward[:, :, None] + scores + backward[:, None, :]
    unnormalized = np.exp(log_joint - log_joint.max(axis=(1, 2), keepdims=True))
    return unnormalized / unnormalized.sum(axis=(1, 2), keepdims=True)
