"""Learn an ordered list of threshold rules by sequential covering, based on IREP (Fürnkranz and Widmer, 1994).

Each rule is grown on two thirds of the examples, one threshold at a time, until it covers no
negatives. Its trailing thresholds are then pruned against the held-out third. The covered examples
are removed, and the next rule is learned from the remainder.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when


@dataclass(frozen=True)
class Threshold:
    """A predicate that compares one statistic with a threshold value."""

    statistic: str
    above: bool
    value: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<'} {self.value}"

    def holds(self, values: pd.Series | Column) -> pd.Series | Column:
        """Evaluate the predicate on a pandas Series or a Spark Column."""
        return values > self.value if self.above else values < self.value


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds, with true and false positive counts on the examples reaching it."""

    thresholds: tuple[Threshold, ...]
    n_right: int = 0
    n_wrong: int = 0

    def __str__(self) -> str:
        return " AND ".join(map(str, self.thresholds))

    def covers(self, examples: pd.DataFrame) -> np.ndarray:
        """Return a boolean mask of the examples that satisfy all thresholds."""
        return np.all(
            [
                threshold.holds(examples[threshold.statistic])
                for threshold in self.thresholds
            ],
            axis=0,
        )

    def condition(self) -> Column:
        """Return the rule as a Spark expression over columns named after the statistics."""
        return reduce(
            Column.__and__,
            [
                threshold.holds(col(threshold.statistic))
                for threshold in self.thresholds
            ],
        )

    def tried_on(self, examples: pd.DataFrame, target: str) -> "Rule":
        """Return a copy of the rule with its true and false positive counts on `examples`."""
        covered_labels = examples[target][self.covers(examples)]
        return Rule(
            self.thresholds, int(covered_labels.sum()), int((~covered_labels).sum())
        )


def first_match(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression that returns the first matching rule's text, or null if none match."""
    empty_case = when(lit(False), lit(""))
    return reduce(
        lambda acc, rule: acc.when(rule.condition(), str(rule)), rules, empty_case
    )


def learn_rules(
    examples: pd.DataFrame,
    target: str,
    max_rules: int = 20,
    max_thresholds: int = 4,
    min_precision: float = 0.8,
) -> list[Rule]:
    """Learn rules that predict when `target` is true, using all other columns as features.

    Examples must be in random order. A rule is accepted if its precision reaches `min_precision`
    with one extra false positive added, which avoids overfitting to a few noisy labels. Learning
    stops when none of the three pruning folds yields such a rule.
    """
    rules: list[Rule] = []
    while len(rules) < max_rules:
        folds = np.arange(len(examples)) % 3
        candidates = (
            _prune_rule(
                _grow_rule(examples[folds != fold], target, max_thresholds),
                examples[folds == fold],
                target,
            )
            for fold in range(3)
        )
        evaluated = [
            rule.tried_on(examples, target) for rule in candidates if rule.thresholds
        ]
        accepted = [
            r
            for r in evaluated
            if r.n_right >= min_precision * (r.n_right + r.n_wrong + 1)
        ]
        if not accepted:
            break
        rules.append(max(accepted, key=_score_rule))
        examples = examples[~rules[-1].covers(examples)]
    return rules


def _grow_rule(examples: pd.DataFrame, target: str, max_thresholds: int) -> Rule:
    thresholds = []
    while len(thresholds) < max_thresholds and examples[target].nunique() == 2:
        labels = examples[target].to_numpy()
        candidates = [
            candidate
            for statistic in examples.columns.drop(target)
            for candidate in _find_best_thresholds(
                statistic, examples[statistic].to_numpy(float), labels
            )
        ]
        if not candidates:
            break
        *_, best = max(candidates, key=lambda candidate: candidate[:2])
        thresholds.append(best)
        examples = examples[best.holds(examples[best.statistic])]
    return Rule(tuple(thresholds))


def _find_best_thresholds(
    statistic: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, float, Threshold]]:
    """Return (FOIL gain, normalised gap width, threshold) for the best split in each direction."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    splits = np.flatnonzero(np.diff(values))
    counts = {
        False: (cum_positives[splits], splits + 1),
        True: (cum_positives[-1] - cum_positives[splits], len(values) - splits - 1),
    }
    candidates = []
    for above, (n_positive, n_covered) in counts.items():
        gain = n_positive * np.log(
            np.maximum(n_positive, 1) / n_covered / labels.mean()
        )
        if gain.max(initial=0) > 0:
            low, high = values[splits[gain.argmax()] :][:2].tolist()
            threshold = Threshold(statistic, above, _round_midpoint(low, high))
            candidates.append((gain.max(), (high - low) / values.std(), threshold))
    return candidates


def _round_midpoint(low: float, high: float) -> float:
    """Round an interval's midpoint to the fewest significant digits within 1/8 of its width."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(value for value in rounded if abs(value - midpoint) <= (high - low) / 8)


def _prune_rule(rule: Rule, examples: pd.DataFrame, target: str) -> Rule:
    prefixes = [Rule(rule.thresholds[: n + 1]) for n in range(len(rule.thresholds))]
    return max(
        (prefix.tried_on(examples, target) for prefix in prefixes),
        key=_score_rule,
        default=rule,
    )


def _score_rule(rule: Rule) -> tuple[int, int]:
    """Score a rule, breaking ties in favour of shorter rules.

    False positives count double because no later rule can correct them.
    """
    return rule.n_right - 2 * rule.n_wrong, -len(rule.thresholds)
