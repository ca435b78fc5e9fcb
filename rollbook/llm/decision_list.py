"""Decision lists learned by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995).

A rule is grown on two thirds of the examples, one threshold at a time, and pruned on the held-out third. The examples
it covers are then removed, and the next rule is learned from the rest.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

FOLDS = 3

# Significance threshold for a rule: the 99.9% critical value of chi-squared with one degree of freedom.
MIN_LIKELIHOOD_RATIO = 10.83

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Examples | Mapping[str, Column]) -> np.ndarray | Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules for the positive class. Examples that match no rule are classified as negative."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a single ``CASE`` expression that returns the text of the first matching rule, or null."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(_covers(rule, features), _format_rule(rule))
        return case_expr

    def to_json(self) -> str:
        return json.dumps(
            [[asdict(condition) for condition in rule] for rule in self.rules]
        )

    @classmethod
    def from_json(cls, text: str) -> "DecisionList":
        return cls(
            tuple(
                tuple(Condition(**condition) for condition in rule)
                for rule in json.loads(text)
            )
        )

    def __str__(self) -> str:
        return "\n".join(
            f"{number}. {_format_rule(rule)}"
            for number, rule in enumerate(self.rules, 1)
        )


def learn_decision_list(
    examples: Examples, labels: np.ndarray, min_precision: float = 0.8
) -> DecisionList:
    """Learn a decision list, adding rules until none meets the precision and significance thresholds.

    Feature values must be finite, and the examples must be in random order.
    """
    rules = []
    while rule := _learn_next_rule(examples, labels, min_precision):
        rules.append(rule)
        uncovered = ~_covers(rule, examples)
        examples = _subset(examples, uncovered)
        labels = labels[uncovered]
    return DecisionList(tuple(rules))


def _learn_next_rule(
    examples: Examples, labels: np.ndarray, min_precision: float
) -> Rule:
    """Try each stratified fold as the pruning set and return the first acceptable rule, or an empty rule if none is."""
    folds = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % FOLDS
    for holdout_mask in (folds == fold for fold in range(FOLDS)):
        if unpruned_rule := _grow_rule(
            _subset(examples, ~holdout_mask), labels[~holdout_mask]
        ):
            rule = _prune_rule(
                unpruned_rule, _subset(examples, holdout_mask), labels[holdout_mask]
            )
            covered_labels = labels[_covers(rule, examples)]
            if (
                covered_labels.mean() >= min_precision
                and _likelihood_ratio(covered_labels, labels.mean())
                >= MIN_LIKELIHOOD_RATIO
            ):
                return rule
    return ()


def _grow_rule(examples: Examples, labels: np.ndarray) -> Rule:
    """Greedily add the highest-gain condition until the rule covers no negatives or no split has positive gain."""
    rule = []
    while labels.any() and not labels.all():
        candidates = [
            split
            for name, values in examples.items()
            for split in _find_best_splits(name, values, labels)
        ]
        if not candidates:
            break
        rule.append(max(candidates, key=lambda candidate: candidate[0])[1])
        covered = rule[-1].holds(examples)
        examples, labels = _subset(examples, covered), labels[covered]
    return tuple(rule)


def _find_best_splits(
    feature: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[tuple[float, float], Condition]]:
    """Return the best upper and lower bound on a feature, each scored by FOIL gain, then by normalised margin."""
    unique_values, value_idx = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    rows_below = np.cumsum(np.bincount(value_idx))[:-1]
    positives_below = np.cumsum(np.bincount(value_idx, labels))[:-1]
    sides = {
        False: (rows_below, positives_below),
        True: (len(values) - rows_below, labels.sum() - positives_below),
    }
    splits = []
    for above, (row_counts, positive_counts) in sides.items():
        gains = positive_counts * np.log2(
            np.maximum(positive_counts, 1) / row_counts / labels.mean()
        )
        if gains[best := gains.argmax()] > 0:
            low, high = unique_values[best : best + 2]
            threshold = min((low + high) / 2, np.nextafter(high, low))
            splits.append(
                (
                    (gains[best], (high - low) / values.std()),
                    Condition(feature, above, float(threshold)),
                )
            )
    return splits


def _prune_rule(rule: Rule, examples: Examples, labels: np.ndarray) -> Rule:
    """Return the rule prefix that scores best on the held-out examples, preferring the shortest on ties."""

    def score_prefix(prefix: Rule) -> int:
        covered_labels = labels[_covers(prefix, examples)]
        return covered_labels.sum() - (~covered_labels).sum()

    return max((rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix)


def _likelihood_ratio(covered_labels: np.ndarray, prior: float) -> float:
    observed = ((covered_labels.sum(), prior), ((~covered_labels).sum(), 1 - prior))
    return 2 * sum(
        count * math.log(count / (len(covered_labels) * prob))
        for count, prob in observed
        if count
    )


def _covers(
    rule: Sequence[Condition], features: Examples | Mapping[str, Column]
) -> np.ndarray | Column:
    return reduce(and_, (condition.holds(features) for condition in rule))


def _subset(examples: Examples, mask: np.ndarray) -> Examples:
    return {name: values[mask] for name, values in examples.items()}


def _format_rule(rule: Rule) -> str:
    return " AND ".join(map(str, rule))
