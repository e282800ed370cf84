"""Decision lists, learned by sequential covering with Spark aggregations.

The algorithm is incremental reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen, "Fast Effective Rule
Induction", 1995). Each rule is grown one condition at a time on two thirds of the examples, then pruned to
the length that scores best on the held-out third. The examples it covers are removed, and the next rule is
learned from the rest. Only feature histograms are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytolake.functions.predicates import all_of

# Histogram bins are logarithmic, so features need no scaling. Values below the minimum share one bin.
BINS_PER_DOUBLING = 8
MIN_BINNED_VALUE = 2.0**-20


@dataclass(frozen=True)
class Condition:
    """A threshold test: ``feature > threshold`` if ``above`` is true, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Column) -> Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules, each a conjunction of conditions that classifies a row as bad."""

    rules: tuple[Rule, ...] = ()

    @property
    def features(self) -> list[str]:
        return sorted({condition.feature for rule in self.rules for condition in rule})

    def first_match(self, features: Column) -> Column:
        """Build a ``CASE`` expression returning the text of the first rule the ``features`` struct matches, or null."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(
                _rule_predicate(rule, features), " and ".join(map(str, rule))
            )
        return case_expr


class _LabelCounts(NamedTuple):
    """Example counts by label, for the growing set and the held-out pruning set."""

    bad: int
    good: int
    held_bad: int
    held_good: int


def learn_decision_list(
    examples: DataFrame, *, min_precision: float = 0.8, min_support: int = 5
) -> DecisionList:
    """Learn a decision list from rows of ``features`` (a struct of non-negative numbers), ``bad`` and ``held_out``.

    Training stops at the first rule that covers fewer than ``min_support`` bad examples, or whose precision is
    below ``min_precision`` on either the growing or the held-out set. The list is empty if either class is missing.
    """
    rules: list[Rule] = []
    while steps := _grow_rule(examples):
        length, counts = _prune_rule([counts for _, counts in steps], min_precision)
        meets_precision = (
            min(
                _coverage_score(counts.bad, counts.good, min_precision),
                _coverage_score(*counts[2:], min_precision),
            )
            >= 0
        )
        if counts.bad + counts.held_bad < min_support or not meets_precision:
            break
        rules.append(tuple(condition for condition, _ in steps[:length]))
        examples = examples.filter(~_rule_predicate(rules[-1], F.col("features")))
    return DecisionList(tuple(rules))


def _rule_predicate(rule: Rule, features: Column) -> Column:
    return all_of(condition.holds(features) for condition in rule)


def _coverage_score(num_bad: int, num_good: int, min_precision: float) -> float:
    """Score a rule by the examples it covers. A rule whose precision equals ``min_precision`` scores zero."""
    return num_bad - min_precision * (num_bad + num_good)


def _grow_rule(examples: DataFrame) -> list[tuple[Condition, _LabelCounts]]:
    """Greedily add the highest-gain condition until no good example is covered or no split has positive gain.

    Return each condition with the label counts of the examples that the rule covers up to that step.
    """
    steps: list[tuple[Condition, _LabelCounts]] = []
    while not steps or steps[-1][1].good:
        best_split = max(
            _candidate_splits(examples), key=lambda split: split[0], default=None
        )
        if best_split is None or best_split[0][0] <= 0:
            break
        steps.append(best_split[1:])
        examples = examples.filter(best_split[1].holds(F.col("features")))
    return steps


def _prune_rule(
    step_counts: Sequence[_LabelCounts], min_precision: float
) -> tuple[int, _LabelCounts]:
    """Return the rule length with the best held-out score, and its label counts. The growing set only breaks ties."""

    def score_step(step: tuple[int, _LabelCounts]) -> tuple[float, float]:
        counts = step[1]
        return _coverage_score(counts.held_bad, counts.held_good, min_precision), min(
            0, _coverage_score(*counts[:2], min_precision)
        )

    return max(enumerate(step_counts, 1), key=score_step)


def _candidate_splits(
    examples: DataFrame,
) -> Iterator[tuple[tuple[float, float], Condition, _LabelCounts]]:
    """Yield the splits between adjacent non-empty bins, scored by FOIL information gain, then by relative gap width."""
    for feature, rows in groupby(
        _collect_histograms(examples), key=lambda row: row["feature"]
    ):
        bins = list(rows)
        total_counts = _LabelCounts(
            *(sum(row[field] for row in bins) for field in _LabelCounts._fields)
        )
        counts_below = _LabelCounts(0, 0, 0, 0)
        for lower, upper in pairwise(bins):
            counts_below = _LabelCounts(
                *(
                    count + lower[field]
                    for field, count in counts_below._asdict().items()
                )
            )
            counts_above = _LabelCounts(
                *(
                    total - below
                    for total, below in zip(total_counts, counts_below, strict=True)
                )
            )
            gap = 1 - lower["highest"] / upper["lowest"]
            threshold = _pick_round_threshold(lower["highest"], upper["lowest"])
            for above, counts in ((True, counts_above), (False, counts_below)):
                if counts.bad:
                    gain = counts.bad * math.log2(
                        _precision(counts) / _precision(total_counts)
                    )
                    yield (gain, gap), Condition(feature, above, threshold), counts


def _collect_histograms(examples: DataFrame) -> list:
    """Collect one row per feature and non-empty bin, in sorted order. Each feature has at most a few hundred bins."""
    feature_names = examples.schema["features"].dataType.names
    unpivoted_df = examples.select("features.*", "bad", "held_out").unpivot(
        ["bad", "held_out"], feature_names, "feature", "value"
    )
    bin_index = F.floor(
        F.log2(F.greatest("value", F.lit(MIN_BINNED_VALUE))) * BINS_PER_DOUBLING
    )
    is_bad = F.col("bad")
    is_held_out = F.col("held_out")
    predicates = (
        is_bad & ~is_held_out,
        ~is_bad & ~is_held_out,
        is_bad & is_held_out,
        ~is_bad & is_held_out,
    )
    bins_df = unpivoted_df.groupBy("feature", bin_index.alias("bin")).agg(
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        *(
            F.count_if(predicate).alias(field)
            for predicate, field in zip(predicates, _LabelCounts._fields, strict=True)
        ),
    )
    return sorted(
        bins_df.collect(),
        key=lambda row: (feature_names.index(row["feature"]), row["bin"]),
    )


def _precision(counts: _LabelCounts) -> float:
    return counts.bad / (counts.bad + counts.good)


def _pick_round_threshold(low: float, high: float) -> float:
    """Pick a threshold with few significant digits from the middle half of the interval, falling back to ``low``."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )
