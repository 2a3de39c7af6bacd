"""Decision lists of threshold rules, learned by sequential covering with pruning (Cohen, 1995).

Each rule is grown on two thirds of the examples not covered by earlier rules, one condition at a time, until it
covers only bad examples. The remaining third is held out to prune it. Examples that the pruned rule covers are
removed before the next rule is learned.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """A threshold predicate on one statistic: `>` if `is_above`, otherwise `<=`."""

    statistic: str
    is_above: bool
    threshold: float

    def holds(self, value: np.ndarray | Column) -> np.ndarray | Column:
        """Return whether each value of the statistic satisfies the condition."""
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules. The first rule whose conditions all hold rejects a row; unmatched rows are kept."""

    rules: tuple[tuple[Condition, ...], ...] = ()

    def rejected_by(self, statistics: Mapping[str, Column]) -> Column:
        """Build a CASE expression that returns the first matching rule as a string, or null if none matches."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            matches = reduce(
                operator.and_,
                [
                    condition.holds(statistics[condition.statistic])
                    for condition in rule
                ],
            )
            case_expr = case_expr.when(matches, " AND ".join(map(str, rule)))
        return case_expr


def learn_decision_list(
    examples: Examples,
    is_bad: np.ndarray,
    min_support: int = 2,
    min_precision: float = 0.8,
    seed: int = 0,
) -> DecisionList:
    """Learn rules until the next one covers fewer than `min_support` bad examples or falls below `min_precision`."""
    rng = np.random.default_rng(seed)
    uncovered = np.ones(len(is_bad), bool)
    rules = []
    while True:
        prune_mask = np.zeros(len(is_bad), bool)
        for class_mask in (is_bad, ~is_bad):
            prune_mask[
                rng.permutation(np.flatnonzero(uncovered & class_mask))[2::3]
            ] = True
        rule = _prune_rule(
            _grow_rule(examples, is_bad, uncovered & ~prune_mask),
            examples,
            is_bad,
            prune_mask,
        )
        covered = _coverage_mask(rule, examples, uncovered)
        is_precise = all(
            is_bad[mask].sum() >= min_precision * mask.sum()
            for mask in (covered, covered & prune_mask)
        )
        if not rule or is_bad[covered].sum() < min_support or not is_precise:
            return DecisionList(tuple(rules))
        rules.append(tuple(rule))
        uncovered &= ~covered


def _coverage_mask(
    rule: Sequence[Condition], examples: Examples, mask: np.ndarray
) -> np.ndarray:
    return reduce(
        operator.and_,
        [condition.holds(examples[condition.statistic]) for condition in rule],
        mask,
    )


def _grow_rule(
    examples: Examples, is_bad: np.ndarray, mask: np.ndarray
) -> list[Condition]:
    rule = []
    while 0 < is_bad[mask].sum() < mask.sum():
        splits = [
            split
            for name, values in examples.items()
            for split in _find_best_splits(name, values[mask], is_bad[mask])
        ]
        gain, _, condition = max(splits, default=(0, 0, None))
        if gain <= 0:
            break
        rule.append(condition)
        mask = _coverage_mask([condition], examples, mask)
    return rule


def _find_best_splits(
    name: str, values: np.ndarray, is_bad: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return (information gain, normalized margin, condition) for the highest-gain split in each direction."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    bad_below = np.cumsum(np.bincount(inverse, is_bad))[:-1]
    total_below = np.cumsum(np.bincount(inverse))[:-1]
    counts_by_side = {
        False: (bad_below, total_below),
        True: (is_bad.sum() - bad_below, len(values) - total_below),
    }
    splits = []
    for is_above, (n_bad, n_covered) in counts_by_side.items():
        gains = n_bad * np.log2(np.maximum(n_bad, 1) / n_covered / is_bad.mean())
        low, high = unique_values[gains.argmax() :][:2]
        splits.append(
            (
                gains.max(),
                (high - low) / values.std(),
                Condition(name, is_above, float(low + high) / 2),
            )
        )
    return splits


def _prune_rule(
    rule: list[Condition], examples: Examples, is_bad: np.ndarray, mask: np.ndarray
) -> list[Condition]:
    """Return the shortest prefix of the rule that minimizes errors on the examples selected by `mask`."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    return min(
        prefixes,
        key=lambda prefix: (_coverage_mask(prefix, examples, mask) != is_bad)[
            mask
        ].sum(),
        default=[],
    )
