"""Decision lists learned by sequential covering (Cohen, "Fast effective rule induction", 1995).

Each rule is grown one threshold at a time on two thirds of the rows not covered by earlier rules,
then pruned to the prefix that performs best on the held-out third. Learning stops when a new
rule's precision is not significantly above 50%.
"""

import json
import math
import operator
from collections.abc import Mapping
from dataclasses import astuple, dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

_COMPARISONS = {">": operator.gt, "<=": operator.le}
_Z_95_ONE_SIDED = 1.645
_MAX_ATTEMPTS = 3

Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    """A predicate on a single feature, such as ``symbol_share > 0.1``."""

    feature: str
    comparison: str
    limit: float

    def holds(self, features):
        """Evaluate the predicate on NumPy arrays or Spark columns keyed by feature name."""
        return _COMPARISONS[self.comparison](features[self.feature], self.limit)

    def __str__(self) -> str:
        return f"{self.feature} {self.comparison} {self.limit!r}"


Conjunction = tuple[Threshold, ...]


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. A row is flagged by the first rule whose thresholds all hold, if any."""

    rules: tuple[Conjunction, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a single CASE expression that returns the text of the first matching rule, or null."""
        case_expr = F
        for rule in self.rules:
            case_expr = case_expr.when(
                _coverage_mask(rule, features), " and ".join(map(str, rule))
            )
        return case_expr if self.rules else lit(None).cast("string")

    def to_json(self) -> str:
        """Serialize the rules to JSON that can be reviewed and edited by hand."""
        return json.dumps(
            [[astuple(threshold) for threshold in rule] for rule in self.rules]
        )

    @classmethod
    def from_json(cls, text: str) -> "DecisionList":
        """Deserialize a decision list produced by :meth:`to_json`."""
        return cls(
            tuple(
                tuple(Threshold(*threshold) for threshold in rule)
                for rule in json.loads(text)
            )
        )


def learn_decision_list(
    features: Features, labels: np.ndarray, seed: int = 0
) -> DecisionList:
    """Learn rules that predict the boolean ``labels``. The list is empty if there is not enough evidence."""
    rng = np.random.default_rng(seed)
    rules = []
    while labels.any():
        # Retry so that one unlucky split of a small sample does not stop learning early.
        candidates = (_learn_rule(features, labels, rng) for _ in range(_MAX_ATTEMPTS))
        rule = next(
            (
                rule
                for rule in candidates
                if rule and _precision_lower_bound(rule, features, labels) > 0.5
            ),
            None,
        )
        if rule is None:
            break
        rules.append(rule)
        features, labels = _select_rows(
            features, labels, ~_coverage_mask(rule, features)
        )
    return DecisionList(tuple(rules))


def _coverage_mask(rule: Conjunction, features):
    return reduce(operator.and_, (threshold.holds(features) for threshold in rule))


def _select_rows(
    features: Features, labels: np.ndarray, mask: np.ndarray
) -> tuple[Features, np.ndarray]:
    return {name: values[mask] for name, values in features.items()}, labels[mask]


def _learn_rule(
    features: Features, labels: np.ndarray, rng: np.random.Generator
) -> Conjunction:
    grow_mask = rng.random(len(labels)) < 2 / 3
    return _prune_rule(
        _grow_rule(*_select_rows(features, labels, grow_mask)),
        *_select_rows(features, labels, ~grow_mask),
    )


def _grow_rule(features: Features, labels: np.ndarray) -> Conjunction:
    """Greedily add the threshold with the highest information gain until only positive rows are covered."""
    rule = []
    while labels.any() and not labels.all():
        candidates = (
            candidate
            for name, values in features.items()
            for candidate in _best_thresholds(name, values, labels)
        )
        gain, _, best_threshold = max(
            candidates, key=operator.itemgetter(0, 1), default=(0, 0, None)
        )
        if gain <= 0:
            break
        rule.append(best_threshold)
        features, labels = _select_rows(
            features, labels, best_threshold.holds(features)
        )
    return tuple(rule)


def _best_thresholds(
    name: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, float, Threshold]]:
    """Return the FOIL gain, relative gap and threshold of the best split for each comparison operator."""
    distinct, inverse = np.unique(values, return_inverse=True)
    if len(distinct) < 2:
        return []
    counts_below = np.cumsum(np.bincount(inverse))[:-1]
    positives_below = np.cumsum(np.bincount(inverse, labels))[:-1]
    split_counts = {
        "<=": (counts_below, positives_below),
        ">": (len(values) - counts_below, labels.sum() - positives_below),
    }
    candidates = []
    for comparison, (counts, positives) in split_counts.items():
        gains = positives * np.log2(np.maximum(positives, 1) / counts / labels.mean())
        low, high = distinct[gains.argmax() :][:2].tolist()
        gap = (high - low) / (abs(high) + abs(low))
        candidates.append(
            (
                gains.max(),
                gap,
                Threshold(name, comparison, _simplest_number_between(low, high)),
            )
        )
    return candidates


def _simplest_number_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            number
            for number in candidates
            if abs(number - midpoint) <= (high - low) / 4 and number < high
        ),
        low,
    )


def _prune_rule(
    rule: Conjunction, features: Features, labels: np.ndarray
) -> Conjunction:
    """Return the shortest rule prefix with the highest accuracy on the held-out rows."""

    def score_prefix(prefix: Conjunction) -> int:
        covered_labels = labels[_coverage_mask(prefix, features)]
        return 2 * int(covered_labels.sum()) - len(covered_labels)

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=score_prefix,
        default=(),
    )


def _precision_lower_bound(
    rule: Conjunction, features: Features, labels: np.ndarray
) -> float:
    """Return the lower bound of the Wilson score interval for a rule's precision."""
    covered_labels = labels[_coverage_mask(rule, features)]
    n = len(covered_labels)
    positives = int(covered_labels.sum())
    z = _Z_95_ONE_SIDED
    return (
        positives
        + z * z / 2
        - z * math.sqrt(positives * (n - positives) / n + z * z / 4)
    ) / (n + z * z)
