"""Estimate the reliability of noisy voters from their agreement (Dawid and Skene, 1979; Ratner et al., 2016).

Each text has a latent class, flagged or unflagged. Each voter votes yes with a probability conditioned on that class
and, if correlations are modelled, on one other voter's vote. Abstentions are treated as uninformative. The model only
needs the count of each vote pattern, so it can be fitted to a whole corpus from a small aggregate table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NO, YES, ABSTAIN = 0, 1, 2
NO_PARENT = -1

# Prior: voters rarely vote yes on unflagged texts, and vote yes on half of flagged texts. It is weighted as a fixed
# fraction of the corpus, so that the classes keep their meaning at any corpus size, even if one class is absent.
_PRIOR_POSITIVE_RATES = np.array([0.005, 0.5])
_PRIOR_WEIGHT_FRACTION = 0.002
_MIN_MUTUAL_INFORMATION_NATS = 0.001
_MAX_EM_ITERATIONS = 200


@dataclass(frozen=True)
class LabelModel:
    """A fitted model with ``yes_rates[voter, parent vote, class]``, plus accuracies and correlations for reporting.

    Accuracy is the expected fraction of a voter's votes that are correct. Correlations are conditional on the class.
    """

    flagged_share: float
    parents: np.ndarray
    yes_rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the flagged class for each row of votes."""
        rates = self.yes_rates[
            np.arange(votes.shape[1]), _get_parent_votes(votes, self.parents)
        ]
        log_likelihoods = (
            np.log(np.where((votes == YES)[..., None], rates, 1 - rates))
            * (votes != ABSTAIN)[..., None]
        )
        log_joint = log_likelihoods.sum(axis=1) + np.log(
            [1 - self.flagged_share, self.flagged_share]
        )
        return np.exp(log_joint[:, 1] - np.logaddexp(log_joint[:, 0], log_joint[:, 1]))


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    known_labels: np.ndarray | None = None,
    correlated: bool = False,
) -> LabelModel:
    """Run expectation-maximisation over the patterns in ``votes``, weighted by ``counts``.

    ``known_labels`` fixes the class of the patterns where it is not NaN. With ``correlated``, each iteration also
    selects the dependency forest that maximises the class-conditional mutual information between voters (Chow and Liu,
    1968), so that correlated voters are not double-counted.
    """
    known_labels = np.full(len(votes), np.nan) if known_labels is None else known_labels
    posteriors = np.where(
        np.isnan(known_labels),
        np.clip((votes == YES).sum(axis=1) / 3, 0.01, 0.99),
        known_labels,
    )
    parents = np.full(votes.shape[1], NO_PARENT)
    for _ in range(_MAX_EM_ITERATIONS):
        weights = counts[:, None] * np.column_stack([1 - posteriors, posteriors])
        if correlated:
            parents = _build_maximum_spanning_forest(
                _conditional_mutual_information(votes, weights)
            )
        model = _run_m_step(votes, weights, parents)
        prev_posteriors = posteriors
        posteriors = np.where(
            np.isnan(known_labels), model.posterior(votes), known_labels
        )
        if np.allclose(posteriors, prev_posteriors, rtol=0, atol=1e-6):
            break
    return model


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents == NO_PARENT, ABSTAIN, votes[:, parents])


def _run_m_step(
    votes: np.ndarray, weights: np.ndarray, parents: np.ndarray
) -> LabelModel:
    is_yes = (votes == YES).astype(float)
    has_voted = (votes != ABSTAIN).astype(float)
    prior_weight = 2 + _PRIOR_WEIGHT_FRACTION * weights.sum()
    base_rates = (is_yes.T @ weights + prior_weight * _PRIOR_POSITIVE_RATES) / (
        has_voted.T @ weights + prior_weight
    )
    parent_votes = _get_parent_votes(votes, parents)
    conditional_rates = [
        ((is_yes * (parent_votes == vote)).T @ weights + prior_weight * base_rates)
        / ((has_voted * (parent_votes == vote)).T @ weights + prior_weight)
        for vote in (NO, YES)
    ]
    expected_correct = (has_voted - is_yes).T @ weights[:, 0] + is_yes.T @ weights[:, 1]
    residuals = [(is_yes - base_rates[:, label]) * has_voted for label in (0, 1)]
    covariance = sum(
        (residual.T * weights[:, label]) @ residual
        for label, residual in enumerate(residuals)
    )
    std_devs = np.sqrt(np.diag(covariance) + 1)
    return LabelModel(
        flagged_share=(weights[:, 1].sum() + 1) / (weights.sum() + 2),
        parents=parents,
        yes_rates=np.stack([*conditional_rates, base_rates], axis=1),
        accuracies=(expected_correct + 1) / (has_voted.T @ weights.sum(axis=1) + 2),
        correlations=covariance / np.outer(std_devs, std_devs),
    )


def _conditional_mutual_information(
    votes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the mutual information of each pair of voters, conditioned on the class."""
    one_hot = np.eye(3)[votes]
    joint = (
        np.einsum("pc,pia,pjb->ijcab", weights, one_hot, one_hot, optimize=True)
        / max(weights.sum(), 1)
        + 1e-15
    )
    independent_joint = (
        joint.sum(axis=4, keepdims=True)
        * joint.sum(axis=3, keepdims=True)
        / joint.sum(axis=(3, 4), keepdims=True)
    )
    return np.sum(joint * np.log(joint / independent_joint), axis=(2, 3, 4))


def _build_maximum_spanning_forest(mutual_information: np.ndarray) -> np.ndarray:
    """Return each voter's parent in a maximum spanning tree, pruning edges with low mutual information."""
    parents = np.full(len(mutual_information), NO_PARENT)
    in_tree = np.arange(len(mutual_information)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), mutual_information, -np.inf)
        parent, voter = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        in_tree[voter] = True
        if mutual_information[parent, voter] >= _MIN_MUTUAL_INFORMATION_NATS:
            parents[voter] = parent
    return parents
