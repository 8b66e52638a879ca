"""Weak supervision label model, fitted on the frequency of each vote pattern from noisy labelers.

A vote is 1 (PII), -1 (not PII) or 0 (abstain). This is the Dawid-Skene model (1979) with one
reliability (accuracy) per labeler and one class prior (share of PII spans) per candidate group.
"""

from dataclasses import dataclass

import numpy as np

from nodeprop.llm.logistic import logit, sigmoid

# Prior means and their weight in pseudo-observations. They stabilize the estimates on a small
# corpus.
PRIOR_RELIABILITY = 0.85
PRIOR_SHARE = 0.3
PRIOR_STRENGTH = 20.0
# Keep spans without positive votes below probability 0.5, and every labeler better than random.
MAX_SHARE = 0.4
RELIABILITY_RANGE = (0.55, 0.99)


@dataclass(frozen=True)
class LabelModel:
    reliabilities: np.ndarray
    shares: np.ndarray

    def posterior(self, groups: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each span is PII, given its group and row of votes."""
        return sigmoid(logit(self.shares)[groups] + votes @ logit(self.reliabilities))

    @classmethod
    def fit(
        cls, groups: np.ndarray, votes: np.ndarray, counts: np.ndarray, n_groups: int
    ) -> "LabelModel":
        """Run expectation-maximization until the reliabilities and shares converge."""
        model = cls(
            np.full(votes.shape[1], PRIOR_RELIABILITY), np.full(n_groups, PRIOR_SHARE)
        )
        for _ in range(1000):
            pii_counts = counts * model.posterior(groups, votes)
            n_correct = pii_counts @ (votes > 0) + (counts - pii_counts) @ (votes < 0)
            reliabilities = _smoothed_rate(
                n_correct, counts @ (votes != 0), PRIOR_RELIABILITY
            )
            group_totals = (
                np.bincount(groups, weights, n_groups)
                for weights in (pii_counts, counts)
            )
            shares = _smoothed_rate(*group_totals, PRIOR_SHARE)
            prev_params = np.append(model.reliabilities, model.shares)
            model = cls(
                reliabilities.clip(*RELIABILITY_RANGE), shares.clip(0, MAX_SHARE)
            )
            if np.allclose(prev_params, np.append(model.reliabilities, model.shares)):
                break
        return model


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior: float
) -> np.ndarray:
    return (successes + PRIOR_STRENGTH * prior) / (trials + PRIOR_STRENGTH)
