"""A sparse rule ensemble (Friedman and Popescu, 2008) that scores as a Spark column expression.

Boosted trees generate candidate rules: each path from a root to a node is a conjunction of
comparisons. A lasso logistic regression then selects a sparse subset and fits their weights.
"""

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, exp, lit, when

from nodeprop.llm.logistic import fit_lasso, logit, sigmoid


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on features indexed by name: a struct column or dict of arrays."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _evaluate_rule(rule: Rule, features):
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. The lasso penalty on the summed loss is `sparsity * sqrt(n_rows)`."""

    n_trees: int = 60
    depth: int = 3
    rows_per_tree: int = 4096
    min_leaf_rows: int = 2
    learning_rate: float = 0.3
    sparsity: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        features: dict[str, np.ndarray],
        labels: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ) -> "RuleEnsemble":
        """Fit on 0/1 labels. Unless both classes occur, the score is the smoothed positive rate."""
        base_log_odds = float(logit((labels.sum() + 0.5) / (len(labels) + 1)))
        if len(np.unique(labels)) < 2:
            return cls(base_log_odds, {})
        # Deduplicate rules that cover the same rows, keeping the shortest.
        candidates = set(
            _generate_boosted_rules(features, labels, base_log_odds, config)
        )
        longest_first = sorted(candidates, key=lambda rule: (-len(rule), rule))
        rules = list(
            {
                np.packbits(_evaluate_rule(r, features)).tobytes(): r
                for r in longest_first
            }.values()
        )
        indicators = [
            np.ones(len(labels), bool),
            *(_evaluate_rule(rule, features) for rule in rules),
        ]
        penalty = config.sparsity * math.sqrt(len(labels))
        intercept, *weights = fit_lasso(
            np.column_stack(indicators), labels, penalty
        ).tolist()
        return cls(
            intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
        )

    def score(self, features: Column) -> Column:
        """Return the probability of label 1, given a struct column of features."""
        terms = [
            when(_evaluate_rule(r, features), w).otherwise(0.0)
            for r, w in self.weights.items()
        ]
        log_odds = aggregate(
            array(lit(self.intercept), *terms), lit(0.0), lambda acc, x: acc + x
        )
        return 1 / (1 + exp(-log_odds))

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def _generate_boosted_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    base_log_odds: float,
    config: TrainingConfig,
) -> Iterator[Rule]:
    """Yield the path to each node of gradient-boosted trees fit on sampled rows and features."""
    rng = np.random.default_rng(config.seed)
    log_odds = np.full(len(labels), base_log_odds)
    for _ in range(config.n_trees):
        probabilities = sigmoid(log_odds)
        residuals = labels - probabilities
        sample_mask = rng.random(len(labels)) < min(
            0.8, config.rows_per_tree / len(labels)
        )
        feature_names = rng.permutation(list(features))[
            : (len(features) + 1) // 2
        ].tolist()
        nodes = [((), np.ones(len(labels), bool))]
        while nodes:
            path, node_mask = nodes.pop()
            rows = np.flatnonzero(node_mask & sample_mask)
            can_split = len(path) < config.depth
            splits = (
                _find_best_split(features, feature_names, rows, residuals, config)
                if can_split
                else ()
            )
            for condition in splits:
                yield (*path, condition)
                nodes.append(
                    ((*path, condition), node_mask & condition.holds(features))
                )
            if not splits:
                hessian = (probabilities[rows] * (1 - probabilities[rows])).sum() + 1
                log_odds[node_mask] += (
                    config.learning_rate * residuals[rows].sum() / hessian
                )


def _find_best_split(
    features: dict[str, np.ndarray],
    feature_names: Sequence[str],
    rows: np.ndarray,
    residuals: np.ndarray,
    config: TrainingConfig,
) -> tuple[Condition, ...]:
    """Return both conditions of the split that most reduces residual variance, or () if none does."""
    if len(rows) < 2 * config.min_leaf_rows:
        return ()
    values = np.stack([features[name][rows] for name in feature_names])
    order = np.argsort(values, axis=1)
    values = np.take_along_axis(values, order, axis=1)
    left_sums = (residuals[rows] - residuals[rows].mean())[order].cumsum(axis=1)[:, :-1]
    n_left = np.arange(1, len(rows))
    n_right = len(rows) - n_left
    meets_min_leaf = np.minimum(n_left, n_right) >= config.min_leaf_rows
    is_valid_split = meets_min_leaf & (values[:, 1:] > values[:, :-1])
    gains = np.where(is_valid_split, left_sums**2 * len(rows) / (n_left * n_right), 0)
    feature_idx, split_idx = np.unravel_index(np.argmax(gains), gains.shape)
    if gains[feature_idx, split_idx] < 1e-9:
        return ()
    threshold = float(values[feature_idx, split_idx : split_idx + 2].mean())
    return tuple(
        Condition(feature_names[feature_idx], above, threshold)
        for above in (False, True)
    )
