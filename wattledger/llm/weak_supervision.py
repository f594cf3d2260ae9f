"""Weak supervision: train a classifier from the votes of noisy labeling functions, without ground truth.

See Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the EM Algorithm" (1979),
and Ratner et al., "Data Programming" (NeurIPS 2016). Votes and features are discrete, so Spark aggregates any
number of candidates into counts of a few distinct patterns, and the model is fitted without sampling.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from wattledger.llm.boosting import sigmoid

_EM_STEPS, _NEWTON_STEPS = 100, 25
# Weight of a labeler's prior accuracy: this many pseudo-votes, plus this fraction of its actual votes.
_PRIOR_VOTES, _PRIOR_SHARE = 10, 0.1
_RIDGE_PENALTY = 1.0


@dataclass(frozen=True)
class LabelingFunction:
    """A labeler defined by two SQL conditions. It votes yes if `yes` holds, else no if `no` holds, else abstains.

    `accuracy` is the prior estimate of how often its votes are correct, and is used as is if it never votes.
    """

    name: str
    accuracy: float
    yes: str = "false"
    no: str = "false"

    @property
    def vote(self) -> str:
        """The SQL expression for the vote: 1 (yes), -1 (no) or 0 (abstain)."""
        return f"CASE WHEN {self.yes} THEN 1 WHEN {self.no} THEN -1 ELSE 0 END"


@dataclass(frozen=True)
class WeakSupervisionModel:
    """Each labeler's estimated reliability, and the logistic regression weight for each vote and feature."""

    reliabilities: dict[str, float]
    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the positive-class probability for a row produced by `add_signals`."""
        terms = " + ".join(
            f"{weight!r}D * signals.{name}" for name, weight in self.weights.items()
        )
        return expr(f"1 / (1 + exp(-({terms})))")


def add_signals(
    candidates: DataFrame,
    labelers: Sequence[LabelingFunction],
    features: Mapping[str, str],
) -> DataFrame:
    """Add a `signals` struct with the labelers' votes and a 0/1 flag for each feature's SQL condition."""
    votes = {labeler.name: labeler.vote for labeler in labelers}
    flags = {name: f"IF({condition}, 1, 0)" for name, condition in features.items()}
    fields = [
        expr(signal).cast("byte").alias(name)
        for name, signal in (votes | flags).items()
    ]
    return candidates.withColumn("signals", struct(*fields))


def fit_weak_model(
    signals_df: DataFrame, labelers: Sequence[LabelingFunction]
) -> WeakSupervisionModel:
    """Estimate labeler reliabilities and train the classifier on the resulting soft labels.

    The classifier is regularized towards the weighted vote, so that it generalizes to signal patterns that
    are rare in the training data. Candidates on which all labelers abstain are excluded.
    """
    names = signals_df.schema["signals"].dataType.names
    pattern_counts = sorted(
        (*signals, count)
        for signals, count in signals_df.groupBy("signals").count().collect()
    )
    matrix = np.array(pattern_counts, float).reshape(-1, len(names) + 1)
    matrix = matrix[matrix[:, : len(labelers)].any(axis=1)]
    signals = matrix[:, :-1]
    votes = matrix[:, : len(labelers)]
    counts = matrix[:, -1]
    reliabilities = estimate_reliabilities(
        votes, counts, np.array([labeler.accuracy for labeler in labelers])
    )
    vote_weights = np.append(
        _log_odds(reliabilities), np.zeros(len(names) - len(labelers))
    )
    weights = fit_logistic(
        signals, sigmoid(signals @ vote_weights), counts, vote_weights / 2
    )
    return WeakSupervisionModel(
        dict(zip(names, reliabilities.tolist())), dict(zip(names, weights.tolist()))
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior_accuracies: np.ndarray
) -> np.ndarray:
    """Estimate labeler reliabilities by expectation-maximisation, alternately updating labels and reliabilities."""
    vote_counts = counts @ np.abs(votes)
    prior_weight = _PRIOR_VOTES + _PRIOR_SHARE * vote_counts
    reliabilities = prior_accuracies
    for _ in range(_EM_STEPS):
        probabilities = sigmoid(votes @ _log_odds(reliabilities))[:, None]
        expected_correct = counts @ (
            (votes > 0) * probabilities + (votes < 0) * (1 - probabilities)
        )
        reliabilities = (expected_correct + prior_weight * prior_accuracies) / (
            vote_counts + prior_weight
        )
    return reliabilities


def fit_logistic(
    features: np.ndarray,
    soft_labels: np.ndarray,
    counts: np.ndarray,
    prior_mean: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression weights by Newton's method, with a ridge penalty centred on `prior_mean`."""
    weights = prior_mean
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (
            counts * (probabilities - soft_labels)
        ) + _RIDGE_PENALTY * (weights - prior_mean)
        hessian = (
            features.T * (counts * probabilities * (1 - probabilities))
        ) @ features + _RIDGE_PENALTY * np.eye(len(prior_mean))
        weights = weights - np.linalg.solve(hessian, gradient)
    return weights


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
