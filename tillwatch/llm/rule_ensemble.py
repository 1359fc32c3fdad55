"""Sparse rule ensembles, based on Friedman and Popescu, "Predictive learning via rule ensembles".

Shallow boosted trees generate one candidate rule for the path to each node. A lasso then reweights
the rules and drops most of them, leaving an interpretable model that Spark can evaluate natively.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, exp, lit, when

from tillwatch.functions.columns import all_of

_BINS = 128
_LEARNING_RATE = 0.3
_MIN_LEAF = 2
_LASSO_STEPS = 600


class Condition(NamedTuple):
    """A threshold predicate: ``column > limit`` if ``is_above``, otherwise ``column <= limit``."""

    column: str
    is_above: bool
    limit: float

    def __str__(self) -> str:
        return f"{self.column} {'>' if self.is_above else '<='} {self.limit:.4g}"

    def holds(self, values):
        """Evaluate the condition on an array of values or a Spark column."""
        return values > self.limit if self.is_above else values <= self.limit


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A classifier whose log odds are ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def __str__(self) -> str:
        ordered = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        rules = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ordered
        )
        return "\n".join([f"{self.intercept:+.2f} always", *rules])

    def probability(self) -> Column:
        """Return the predicted probability as a Spark expression over the feature columns."""
        terms = (
            when(
                all_of(cond.holds(col(cond.column)) for cond in rule), weight
            ).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int = 30,
    max_depth: int = 3,
    penalty: float = 3e-4,
) -> RuleEnsemble:
    """Fit a rule ensemble to binary (0/1) labels.

    A higher ``penalty`` keeps fewer rules. With only one class, the model is intercept-only.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior, {})
    # Deduplicate rules that match the same examples, keeping the shortest.
    candidates = sorted(
        _boosted_paths(features, labels, prior, num_trees, max_depth),
        key=lambda p: -len(p[0]),
    )
    rules = {mask.tobytes(): rule for rule, mask in candidates}
    if not rules:
        return RuleEnsemble(prior, {})
    design_matrix = np.array([np.frombuffer(mask, bool) for mask in rules]).T
    intercept, weights = _fit_lasso_logistic(design_matrix, labels, penalty)
    return RuleEnsemble(
        intercept, {r: w for r, w in zip(rules.values(), weights.tolist()) if w}
    )


def _boosted_paths(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    num_trees: int,
    max_depth: int,
) -> Iterator[tuple[Rule, np.ndarray]]:
    """Grow gradient-boosted trees and yield the rule and example mask of each non-root node."""
    thresholds = {
        name: _candidate_thresholds(values) for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(thresholds[name], values)
        for name, values in features.items()
    }
    rng = np.random.default_rng(0)
    log_odds = np.full(len(labels), prior)
    for _ in range(num_trees):
        predicted = _sigmoid(log_odds)
        residual = labels - predicted
        hessian = predicted * (1 - predicted)
        feature_subset = rng.permutation(list(features))[
            : len(features) // 2 + 1
        ].tolist()
        nodes = [((), np.ones(len(labels), bool))]
        while nodes:
            rule, mask = nodes.pop()
            node_bins = {
                name: bins[name][mask]
                for name in feature_subset
                if len(rule) < max_depth
            }
            if not (
                split := _find_best_split(node_bins, residual[mask], hessian[mask])
            ):
                newton_step = residual[mask].sum() / (hessian[mask].sum() + 1)
                log_odds[mask] += _LEARNING_RATE * newton_step
                continue
            name, left_mask = split
            values = features[name][mask]
            threshold = float(values[left_mask].max() + values[~left_mask].min()) / 2
            for is_above in (False, True):
                condition = Condition(name, is_above, threshold)
                nodes.append(
                    ((*rule, condition), mask & condition.holds(features[name]))
                )
                yield nodes[-1]


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Combine quantiles for dense regions with uniform steps for the gaps between clusters."""
    steps = np.linspace(0, 1, _BINS)
    return np.unique(
        [np.quantile(values, steps), values.min() + np.ptp(values) * steps]
    )


def _find_best_split(
    bins: dict[str, np.ndarray], residual: np.ndarray, hessian: np.ndarray
) -> tuple[str, np.ndarray] | None:
    """Return the feature and left-child mask of the split that most reduces the loss, if any."""
    best_split = None
    best_gain = residual.sum() ** 2 / (hessian.sum() + 1) + 1e-9
    for name, binned in bins.items():
        count, left_sum, weight = (
            np.cumsum(np.bincount(binned, w)) for w in (None, residual, hessian)
        )
        gain = left_sum**2 / (weight + 1) + (left_sum[-1] - left_sum) ** 2 / (
            weight[-1] - weight + 1
        )
        gain[np.minimum(count, len(binned) - count) < _MIN_LEAF] = 0
        if gain.max() > best_gain:
            best_split = (name, binned <= gain.argmax())
            best_gain = gain.max()
    return best_split


def _fit_lasso_logistic(
    design_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit L1-regularized logistic regression by accelerated proximal gradient descent (FISTA).

    Identical rows of the design matrix are collapsed into a single weighted row.
    """
    packed = np.ascontiguousarray(np.packbits(design_matrix, axis=1))
    _, indices, inverse = np.unique(
        packed.view(f"V{packed.shape[1]}").ravel(), True, True
    )
    row_weight = np.bincount(inverse) / len(labels)
    positive_weight = np.bincount(inverse, labels) / len(labels)
    means = design_matrix.mean(axis=0)
    centred = np.column_stack(
        [np.ones(len(indices)), design_matrix[indices] - means]
    ).astype(np.float32)

    step_size = 4 / np.linalg.eigvalsh(centred.T * row_weight @ centred)[-1]
    shrinkage = np.append(0, np.full(len(means), step_size * penalty))
    weights = lookahead = np.zeros(centred.shape[1])
    for iteration in range(_LASSO_STEPS):
        error = (
            row_weight * _sigmoid(centred @ lookahead.astype(np.float32))
            - positive_weight
        )
        updated = lookahead - step_size * (error.astype(np.float32) @ centred)
        updated -= np.clip(updated, -shrinkage, shrinkage)
        weights, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - weights
        )
    return float(weights[0] - means @ weights[1:]), weights[1:]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
