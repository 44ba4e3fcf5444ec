"""Ordered threshold rules, learned by sequential covering with pruning (Cohen, 1995)."""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Hold out every third example of each class as the pruning set.
PRUNE_EVERY = 3

# A rule must cover at least this many more positive examples than negative ones.
MIN_SUPPORT = 3

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on features given as NumPy arrays or Spark columns."""
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. Each is a conjunction that classifies an example as positive."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE expression that returns the text of the first matching rule, or null."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(_covers(rule, features), _format_rule(rule))
        return case_expr

    def __str__(self) -> str:
        return "\n".join(map(_format_rule, self.rules))


def learn_decision_list(examples: Examples, positive: np.ndarray) -> DecisionList:
    """Grow and prune rules, removing covered examples, until the next rule has too little gain.

    Returns an empty decision list unless both classes are present.
    """
    rules = []
    uncovered = np.ones(len(positive), bool)
    while True:
        prune_mask = np.zeros_like(uncovered)
        for class_mask in (positive, ~positive):
            prune_mask[
                np.flatnonzero(uncovered & class_mask)[PRUNE_EVERY - 1 :: PRUNE_EVERY]
            ] = True
        rule = _grow_rule(examples, positive, uncovered & ~prune_mask)
        if not rule:
            break
        rule = _prune_rule(rule, examples, positive, prune_mask)
        covered = _covers(rule, examples) & uncovered
        if (
            _net_gain(covered, positive) < MIN_SUPPORT
            or _net_gain(covered & prune_mask, positive) < 0
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return DecisionList(tuple(rules))


def _covers(rule: Sequence[Condition], features):
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _format_rule(rule: Rule) -> str:
    return " and ".join(map(str, rule))


def _net_gain(covered: np.ndarray, positive: np.ndarray) -> int:
    return int(np.sum(covered & positive) - np.sum(covered & ~positive))


def _grow_rule(examples: Examples, positive: np.ndarray, covered: np.ndarray) -> Rule:
    """Greedily add the highest-gain condition until no negatives are covered or no gain remains."""
    rule = []
    while 0 < np.sum(covered & positive) < np.sum(covered):
        candidates = [
            _find_best_threshold(name, above, values[covered], positive[covered])
            for name, values in examples.items()
            for above in (True, False)
        ]
        gain, condition = max(candidates, key=operator.itemgetter(0))
        if gain <= 0:
            break
        rule.append(condition)
        covered = covered & condition.holds(examples)
    return tuple(rule)


def _find_best_threshold(
    feature: str, above: bool, values: np.ndarray, positive: np.ndarray
) -> tuple[float, Condition | None]:
    """Find the split between adjacent values with the highest FOIL gain."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    true_positives = np.cumsum(positive[order])
    is_boundary = ~np.isclose(values[:-1], values[1:], rtol=1e-12, atol=0)
    splits = np.flatnonzero(is_boundary & (true_positives[:-1] > 0))
    if not len(splits):
        return 0.0, None
    gains = true_positives[splits] * (
        np.log(true_positives[splits] / (splits + 1)) - math.log(positive.mean())
    )
    best_split = splits[gains.argmax()]
    return gains.max(), Condition(
        feature, above, float(values[best_split] + values[best_split + 1]) / 2
    )


def _prune_rule(
    rule: Rule, examples: Examples, positive: np.ndarray, prune_mask: np.ndarray
) -> Rule:
    """Return the shortest prefix of `rule` that maximizes net gain on the pruning set."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    return max(
        prefixes,
        key=lambda prefix: _net_gain(_covers(prefix, examples) & prune_mask, positive),
    )
