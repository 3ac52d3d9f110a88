"""Learn an ordered list of threshold rules by sequential covering (Fürnkranz and Widmer, 1994).

Each rule is grown on two thirds of the examples, one condition at a time, and pruned on the rest.
The examples it covers are removed before the next rule is grown. Spark aggregates the examples
without sampling; only per-feature histograms are collected to the driver.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import groupby, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    format_string,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from motionlake.functions.signal import all_of
from motionlake.llm.frames import materialize_table


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        value = col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def quantize_feature(value: Column) -> Column:
    """Round to two significant digits and at most four decimals to bound the histogram size."""
    return format_string("%.1e", F.round(value.cast("double"), 4)).cast("double")


def first_match(rules: Sequence[Rule]) -> Column:
    """Build a CASE WHEN expression that returns the first matching rule as text, or null."""
    base_case = when(lit(False), lit(""))
    return reduce(
        lambda acc, rule: acc.when(_rule_predicate(rule), " AND ".join(map(str, rule))),
        rules,
        base_case,
    )


def learn_rules(
    examples: DataFrame,
    features: Sequence[str],
    target: Column,
    min_precision: float = 0.8,
    min_support: int = 3,
    max_conditions: int = 4,
    max_rules: int = 16,
) -> list[Rule]:
    """Learn rules that predict a true ``target``. Features must come from ``quantize_feature``.

    Learning stops after ``max_rules``, or at the first rule with fewer than ``min_support`` true
    positives or precision below ``min_precision`` on the remaining examples. A rule has at most
    ``max_conditions`` conditions. Ties in gain are broken by the widest relative margin between
    values, then by higher coverage, then by the name that sorts last. Examples with a null target
    or feature are ignored. No rules are returned unless both classes are present.
    """
    in_pruning_set = pmod(xxhash64(*features), lit(3)) == 0
    labeled = examples.select(
        *features, target.alias("_target"), in_pruning_set.alias("_pruning")
    )
    remaining = materialize_table(labeled.dropna().hint("rebalance"), "examples")
    rules: list[Rule] = []
    while len(rules) < max_rules:
        unpruned_rule = _grow_rule(
            remaining.filter("NOT _pruning"), features, max_conditions
        )
        if not unpruned_rule:
            break
        rule, true_pos, false_pos = _prune_rule(remaining, unpruned_rule)
        if true_pos < min_support or true_pos < min_precision * (true_pos + false_pos):
            break
        rules.append(rule)
        remaining = remaining.filter(~_rule_predicate(rule))
    return rules


def _rule_predicate(rule: Rule) -> Column:
    return all_of(condition.holds() for condition in rule)


def _grow_rule(
    examples: DataFrame, features: Sequence[str], max_conditions: int
) -> Rule:
    """Greedily add conditions by information gain until the rule covers only positive examples."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        histogram = (
            examples.select(
                "_target", posexplode(array(*features)).alias("feature", "value")
            )
            .groupBy("feature", "value")
            .agg(count_if("_target"), count_if(~col("_target")))
            .collect()
        )
        candidates = [
            candidate
            for feature_idx, bins in groupby(
                sorted(map(tuple, histogram)), key=lambda row: row[0]
            )
            for candidate in _score_candidate_splits(
                features[feature_idx], [row[1:] for row in bins]
            )
        ]
        gain, _, false_pos, condition = max(candidates, default=(0, 0, 0, None))
        if gain <= 0:
            break
        rule += (condition,)
        if not false_pos:
            break
        examples = examples.filter(condition.holds())
    return rule


def _score_candidate_splits(
    feature: str, bins: list[tuple[float, int, int]]
) -> list[tuple]:
    """Return (gain, margin, false positives, condition) for each split between adjacent values."""
    total_pos = sum(row[1] for row in bins)
    total_neg = sum(row[2] for row in bins)
    candidates, left_pos, left_neg = [], 0, 0
    for (value, bin_pos, bin_neg), (next_value, _, _) in pairwise(bins):
        left_pos = left_pos + bin_pos
        left_neg = left_neg + bin_neg
        margin = (next_value - value) / (abs(next_value) + abs(value))
        threshold = float(f"{(value + next_value) / 2:.4g}")
        left = (left_pos, left_neg)
        right = (total_pos - left_pos, total_neg - left_neg)
        for above, (true_pos, false_pos) in [(False, left), (True, right)]:
            if true_pos:
                gain = true_pos * math.log2(
                    true_pos
                    / (true_pos + false_pos)
                    * (total_pos + total_neg)
                    / total_pos
                )
                candidates.append(
                    (gain, margin, false_pos, Condition(feature, above, threshold))
                )
    return candidates


def _prune_rule(examples: DataFrame, rule: Rule) -> tuple[Rule, int, int]:
    """Return the best rule prefix on the pruning set, with its overall true and false positives."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    target = col("_target")
    in_pruning_set = col("_pruning")
    subsets = [target, ~target, target & in_pruning_set, ~target & in_pruning_set]
    counts = examples.select(
        *[
            array(*[count_if(_rule_predicate(prefix) & subset) for subset in subsets])
            for prefix in prefixes
        ]
    ).first()
    best_idx = max(
        range(len(prefixes)), key=lambda i: (counts[i][2] - counts[i][3], -i)
    )
    return prefixes[best_idx], counts[best_idx][0], counts[best_idx][1]
