"""Ordered threshold rules, learned by sequential covering (Cohen, "Fast Effective Rule Induction", 1995)."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Sample = dict[str, np.ndarray]

_N_INITIAL_CONDITIONS = 3


@dataclass(frozen=True)
class Condition:
    """The predicate ``feature > threshold`` if ``above`` is true, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Column | Sample) -> Column | np.ndarray:
        """Evaluate the condition on a struct column of features or an in-memory sample."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Conjunctive rules evaluated in order. Rows that match no rule are classified as negative."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Column) -> Column:
        """Build one ``CASE`` expression that returns the description of the first matching rule, or null."""
        case_expr = F.when(F.lit(False), F.lit(""))
        for rule in self.rules:
            case_expr = case_expr.when(
                _covers(rule, features), " and ".join(map(str, rule))
            )
        return case_expr


def learn_decision_list(
    sample: Sample, labels: np.ndarray, min_precision: float = 0.8
) -> DecisionList:
    """Learn a decision list by sequentially covering the positive rows.

    Candidate rules are grown on two thirds of the uncovered rows and pruned on the remaining third. Among those that
    reach ``min_precision``, the rule with the largest reduction in description length, minus a penalty for narrow
    margins, is selected. Training stops when every candidate costs more bits to encode than it saves.
    """
    rules, uncovered = [], np.ones(len(labels), bool)
    while (uncovered & labels).any():
        scores = {}
        for rule in _generate_candidate_rules(sample, labels, uncovered):
            covered = uncovered & _covers(rule, sample)
            saved_bits = (
                _label_entropy_bits(labels[uncovered])
                - _label_entropy_bits(labels[covered])
                - _label_entropy_bits(labels[uncovered & ~covered])
            )
            rule_bits = len(rule) * math.log2(len(sample) * uncovered.sum())
            if labels[covered].mean() >= min_precision and saved_bits >= rule_bits:
                scores[rule] = (
                    saved_bits
                    - rule_bits
                    - _margin_penalty(rule, sample, covered, uncovered & ~labels)
                )
        if not scores:
            break
        rules.append(max(scores, key=scores.get))
        uncovered &= ~_covers(rules[-1], sample)
    return DecisionList(tuple(rules))


def _generate_candidate_rules(
    sample: Sample, labels: np.ndarray, row_mask: np.ndarray
) -> Iterator[Rule]:
    """Yield a pruned rule for each of the three holdout folds and each top-ranked initial condition.

    A single greedy search could pick a feature that merely correlates with the true cause on its training split.
    """
    for fold in range(3):
        holdout_mask = np.zeros(len(labels), bool)
        for class_mask in (labels, ~labels):
            holdout_mask[np.flatnonzero(row_mask & class_mask)[fold::3]] = True
        train_mask = row_mask & ~holdout_mask
        for initial_condition in _rank_conditions(sample, labels, train_mask)[
            :_N_INITIAL_CONDITIONS
        ]:
            rule = _prune_rule(
                _grow_rule(initial_condition, sample, labels, train_mask),
                sample,
                labels,
                holdout_mask,
            )
            yield _refit_thresholds(rule, sample, labels, row_mask)


def _covers(
    rule: Sequence[Condition], features: Column | Sample
) -> Column | np.ndarray:
    return reduce(and_, (condition.holds(features) for condition in rule))


def _label_entropy_bits(labels: np.ndarray) -> float:
    """Return the number of bits needed to encode which rows are positive."""
    n_rows, n_pos = len(labels), int(labels.sum())
    return (
        math.lgamma(n_rows + 1)
        - math.lgamma(n_pos + 1)
        - math.lgamma(n_rows - n_pos + 1)
    ) / math.log(2)


def _margin_penalty(
    rule: Rule, sample: Sample, covered: np.ndarray, negative_mask: np.ndarray
) -> float:
    """Return a penalty in bits for thresholds near negative rows, using Cantelli's bound on new false positives."""
    bits = 0.0
    for condition in rule:
        values = sample[condition.feature][negative_mask & ~condition.holds(sample)]
        variance = values.var() if len(values) else 0.0
        tail_bound = variance and variance / (
            variance + (condition.threshold - values.mean()) ** 2
        )
        bits += math.log2(1 + tail_bound * len(values) * covered.sum())
    return bits


def _grow_rule(
    initial_condition: Condition,
    sample: Sample,
    labels: np.ndarray,
    row_mask: np.ndarray,
) -> Rule:
    """Greedily add the highest-gain condition until no negative row is covered or no condition has positive gain."""
    rule = (initial_condition,)
    while candidates := _rank_conditions(
        sample, labels, row_mask & _covers(rule, sample)
    ):
        rule += (candidates[0],)
    return rule


def _refit_thresholds(
    rule: Rule, sample: Sample, labels: np.ndarray, row_mask: np.ndarray
) -> Rule:
    """Refit each threshold of a rule on both the training and holdout rows."""
    conditions = list(rule)
    for i, old in enumerate(rule):
        covered = reduce(
            and_,
            (other.holds(sample) for other in conditions[:i] + conditions[i + 1 :]),
            row_mask,
        )
        splits = _find_best_splits(
            old.feature, sample[old.feature][covered], labels[covered]
        )
        conditions[i] = next((new for _, new in splits if new.above == old.above), old)
    return tuple(conditions)


def _rank_conditions(
    sample: Sample, labels: np.ndarray, row_mask: np.ndarray
) -> list[Condition]:
    splits = [
        split
        for name, values in sample.items()
        for split in _find_best_splits(name, values[row_mask], labels[row_mask])
    ]
    return [
        condition
        for _, condition in sorted(splits, key=lambda split: split[0], reverse=True)
    ]


def _find_best_splits(
    feature: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[tuple[float, float], Condition]]:
    """Return a feature's best split in each direction, scored by FOIL gain with the margin as a tiebreaker."""
    levels, level_idx = np.unique(values, return_inverse=True)
    if len(levels) < 2 or labels.all() or not labels.any():
        return []
    n_rows_below, n_pos_below = (
        np.cumsum(np.bincount(level_idx, weights))[:-1] for weights in (None, labels)
    )
    side_counts = {
        False: (n_rows_below, n_pos_below),
        True: (len(values) - n_rows_below, labels.sum() - n_pos_below),
    }
    splits = []
    for above, (n_rows, n_pos) in side_counts.items():
        gains = n_pos * np.log2(np.maximum(n_pos, 1) / n_rows / labels.mean())
        best = gains.argmax()
        if gains[best] > 0:
            margin = (levels[best + 1] - levels[best]) / values.std()
            splits.append(
                (
                    (gains[best], margin),
                    Condition(
                        feature, above, float(levels[best] + levels[best + 1]) / 2
                    ),
                )
            )
    return splits


def _prune_rule(
    rule: Rule, sample: Sample, labels: np.ndarray, holdout_mask: np.ndarray
) -> Rule:
    """Return the shortest prefix of a rule that maximizes holdout accuracy."""

    def score_prefix(length: int) -> int:
        covered_labels = labels[holdout_mask & _covers(rule[:length], sample)]
        return 2 * covered_labels.sum() - len(covered_labels)

    return rule[: max(range(1, len(rule) + 1), key=score_prefix)]
