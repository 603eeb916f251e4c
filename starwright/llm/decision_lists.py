"""Decision lists over numeric features, learned by sequential covering (Cohen, 1995).

Each rule is grown on two thirds of the uncovered examples, adding one threshold at a time by
information gain, then pruned to the prefix that scores best on the remaining third.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Values = TypeVar("Values", Column, np.ndarray)


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


class Rule(NamedTuple):
    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping[str, Values]) -> Values:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null."""
    case_expr = F.when(F.lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    *,
    min_precision: float = 0.8,
) -> list[Rule]:
    """Learn rules that cover the positive examples. The input should be in random order.

    Each of three folds serves as the pruning set in turn, and the best resulting rule is kept.
    Stops when no candidate has a positive score and meets ``min_precision`` on both sets.
    """
    rules: list[Rule] = []
    uncovered = np.ones(len(labels), bool)
    while True:
        candidates = []
        for grow_mask, prune_mask in _make_grow_prune_splits(labels, uncovered):
            if conditions := _grow_rule(features, labels, grow_mask):
                rule = _prune_rule(conditions, features, labels, prune_mask)
                covered_labels = [
                    labels[rule.holds(features) & mask]
                    for mask in (grow_mask, prune_mask)
                ]
                meets_precision = all(
                    subset.sum() >= min_precision * len(subset)
                    for subset in covered_labels
                )
                if (
                    meets_precision
                    and _score_rule(rule, features, labels, uncovered) > 0
                ):
                    candidates.append(rule)
        if not candidates:
            return rules
        rules.append(
            max(
                candidates,
                key=lambda rule: _score_rule(rule, features, labels, uncovered),
            )
        )
        uncovered &= ~rules[-1].holds(features)


def _make_grow_prune_splits(
    labels: np.ndarray, mask: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (grow, prune) masks for a stratified three-fold split of the examples in ``mask``."""
    for fold in range(3):
        prune_mask = np.zeros(len(labels), bool)
        for class_mask in (labels, ~labels):
            prune_mask[np.flatnonzero(mask & class_mask)[fold::3]] = True
        yield mask & ~prune_mask, prune_mask


def _grow_rule(
    features: Mapping[str, np.ndarray], labels: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add conditions until no negative example is covered or no split has any gain."""
    conditions: list[Condition] = []
    while 0 < labels[covered].sum() < covered.sum():
        candidates = [
            candidate
            for name, values in features.items()
            for candidate in _find_best_thresholds(
                name, values[covered], labels[covered]
            )
        ]
        if not candidates:
            break
        conditions.append(max(candidates)[-1])
        covered = covered & conditions[-1].holds(features)
    return conditions


def _find_best_thresholds(
    feature: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the best (gain, relative margin, condition) for each direction with positive gain.

    Ties go to the wider margin around the threshold, which generalises better to unseen examples.
    """
    distinct, inverse = np.unique(values, return_inverse=True)
    positives_below = np.cumsum(np.bincount(inverse, labels))[:-1]
    total_below = np.cumsum(np.bincount(inverse))[:-1]
    counts_by_direction = {
        False: (positives_below, total_below),
        True: (labels.sum() - positives_below, len(values) - total_below),
    }
    candidates = []
    for above, (positives, total) in counts_by_direction.items():
        gains = positives * np.log2(np.maximum(positives, 1) / total / labels.mean())
        if len(gains) and gains.max() > 1e-9:
            low, high = distinct[gains.argmax() :][:2]
            condition = Condition(feature, above, float(low + (high - low) / 2))
            candidates.append(
                (round(float(gains.max()), 9), (high - low) / values.std(), condition)
            )
    return candidates


def _prune_rule(
    conditions: list[Condition],
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    prune_mask: np.ndarray,
) -> Rule:
    """Return the best-scoring prefix on the pruning set, keeping only the tightest bounds."""
    prefixes = (
        Rule(
            tuple(
                {condition[:2]: condition for condition in conditions[:length]}.values()
            )
        )
        for length in range(1, len(conditions) + 1)
    )
    return max(
        prefixes, key=lambda rule: _score_rule(rule, features, labels, prune_mask)
    )


def _score_rule(
    rule: Rule, features: Mapping[str, np.ndarray], labels: np.ndarray, mask: np.ndarray
) -> int:
    """Return true positives minus false positives, with a penalty of one per condition.

    A condition must therefore remove more than one false positive to improve the score.
    """
    covered_labels = labels[rule.holds(features) & mask]
    return int(covered_labels.sum() - (~covered_labels).sum()) - len(rule.conditions)
