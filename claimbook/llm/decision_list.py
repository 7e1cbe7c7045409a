"""Ordered threshold rules, learned by sequential covering and applied as one CASE expression.

Each rule is grown on two thirds of the remaining examples and pruned on the other third, as in
Cohen, "Fast Effective Rule Induction" (1995). The examples it covers are then removed.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


class Condition(NamedTuple):
    """A predicate of the form ``statistic > threshold`` or ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate on any object indexable by column name: a pandas DataFrame or a mapping of Spark columns."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


class Rule(NamedTuple):
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, statistics):
        """Evaluate whether all conditions hold. Accepts the same inputs as ``Condition.holds``."""
        return reduce(
            operator.and_,
            (condition.holds(statistics) for condition in self.conditions),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], statistics: Mapping[str, Column]
) -> Column:
    """Return the text of the first matching rule, or null if none matches."""
    case_expr = when(lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.holds(statistics), str(rule))
    return case_expr


def learn_rules(
    examples: pd.DataFrame, is_target: pd.Series, min_precision: float, min_support: int
) -> list[Rule]:
    """Learn rules that identify the target examples, and return them in the order learned.

    Learning stops at the first rule that covers fewer than ``min_support`` targets per condition, or
    whose precision does not reach ``min_precision`` both overall and on its holdout set.
    """
    rules = []
    while is_target.sum() >= max(min_support, 1):
        is_holdout = is_target.groupby(is_target).cumcount() % 3 == 2
        conditions = _grow_rule(examples[~is_holdout], is_target[~is_holdout])
        if not conditions:
            break
        rule = _prune_rule(conditions, examples[is_holdout], is_target[is_holdout])
        covered = rule.holds(examples)
        is_precise = all(
            is_target[mask].mean() >= min_precision
            for mask in (covered, covered & is_holdout)
        )
        if not is_precise or is_target[covered].sum() < min_support * len(
            rule.conditions
        ):
            break
        rules.append(rule)
        examples, is_target = examples[~covered], is_target[~covered]
    return rules


def _grow_rule(examples: pd.DataFrame, is_target: pd.Series) -> list[Condition]:
    """Greedily add the highest-gain condition until only targets are covered or no gain is positive."""
    conditions = []
    while not is_target.all():
        gain, _, condition = max(
            _find_best_threshold(examples[name], is_target, above)
            for name in examples
            for above in (True, False)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(examples)
        examples, is_target = examples[covered], is_target[covered]
    return conditions


def _find_best_threshold(
    values: pd.Series, is_target: pd.Series, above: bool
) -> tuple[float, float, Condition]:
    """Find the threshold with the highest FOIL gain among the midpoints of adjacent distinct values.

    Return (gain, relative gap between the two values, condition), so ties go to the wider margin.
    """
    levels, level_indices = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return 0.0, 0.0, Condition(values.name, above, 0.0)
    n_covered = np.bincount(level_indices).cumsum()[:-1]
    n_targets = np.bincount(level_indices, is_target).cumsum()[:-1]
    if above:
        n_covered = len(values) - n_covered
        n_targets = is_target.sum() - n_targets
    midpoints = (levels[:-1] + levels[1:]) / 2
    # The midpoint of adjacent floats may round up to the higher one, and then fails to separate them.
    gains = (
        n_targets
        * np.log2(np.maximum(n_targets, 1) / n_covered / is_target.mean())
        * (midpoints < levels[1:])
    )
    best = gains.argmax()
    low, high = levels[best : best + 2]
    return (
        gains[best],
        (high - low) / (abs(high) + abs(low)),
        Condition(values.name, above, float(midpoints[best])),
    )


def _prune_rule(
    conditions: list[Condition], examples: pd.DataFrame, is_target: pd.Series
) -> Rule:
    """Return the shortest prefix of the conditions with the fewest errors on the holdout set."""
    prefixes = (
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    )
    return min(prefixes, key=lambda rule: (rule.holds(examples) != is_target).sum())
