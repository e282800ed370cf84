"""Comparative statistics for population percentages: healthy reference ranges, within-study scores and correlations."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cytolake.functions.reshape import stack
from cytolake.operators.distributions import (
    build_histogram,
    filter_outside_limits,
    build_percentage_histogram,
    compute_quantiles,
    with_cumulative_counts,
)
from cytolake.operators.frequencies import (
    counts_to_hundredths,
    unpivot_hundredths,
    unpivot_populations,
    filter_usable_samples,
)
from cytolake.operators.hierarchy import filter_samples_by_subjects
from cytolake.operators.joins import join_lookup
from cytolake.operators.longitudinal import get_lowest_id_samples
from cytolake.schema import POPULATIONS
from cytolake.sources.scratch import stage
from cytolake.study import HEALTHY

CENTRAL_95_QUANTILES = {"low": Fraction(1, 40), "high": Fraction(39, 40)}


def compute_healthy_ranges(samples: DataFrame, subjects: DataFrame) -> DataFrame:
    """Compute the central 95% of healthy donors' percentages, in hundredths, per sample type and population.

    Each donor counts once per sample type; otherwise the control donor would dominate the range.
    """
    keys = ["sample_type", "population"]
    donors = subjects.filter(F.col("condition") == HEALTHY)
    donor_samples = get_lowest_id_samples(samples, ["subject_id", "sample_type"]).join(
        donors, "subject_id"
    )
    return compute_quantiles(
        build_percentage_histogram(donor_samples, keys), keys, CENTRAL_95_QUANTILES
    )


def find_outside_healthy_ranges(samples: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return sample percentages strictly outside ``compute_healthy_ranges``, for subjects not labeled healthy."""
    patients = subjects.filter(~F.col("condition").eqNullSafe(HEALTHY))
    values = unpivot_hundredths(
        filter_samples_by_subjects(samples, patients), ["sample_id", "sample_type"]
    )
    ranges = stage(compute_healthy_ranges(samples, subjects))
    out_of_range = filter_outside_limits(
        join_lookup(
            values, ranges, ["sample_type", "population"], spread_by="sample_id"
        )
    )
    return out_of_range.selectExpr(
        *("sample_id", "population", "sample_type", "percentage"),
        *("low / 100 as range_low", "high / 100 as range_high", "side"),
    )


def standardize(samples: DataFrame, peer_keys: Sequence[str]) -> DataFrame:
    """Compute each percentage's z-score and percentile among the usable samples with the same ``peer_keys``.

    Both are computed once per distinct value and joined back to the samples. Null keys form their own group.
    """
    keys = [*peer_keys, "population"]
    group_window = Window.partitionBy(keys)
    profiles = stage(
        counts_to_hundredths(
            filter_usable_samples(samples).select("sample_id", *peer_keys, *POPULATIONS)
        )
    )
    values = unpivot_populations(profiles, ["sample_id", *peer_keys], "hundredths")
    bins = with_cumulative_counts(build_histogram(values, keys), keys)
    bins = bins.withColumn(
        "deviation",
        F.col("value") - F.expr("sum(value * weight)").over(group_window) / F.col("n"),
    )
    scores = bins.withColumn(
        "squares", F.expr("sum(deviation * deviation * weight)").over(group_window)
    ).selectExpr(
        *keys,
        "value as hundredths",
        "if(weight < n, deviation / sqrt(squares / (n - 1)), null) as z_score",
        "at_most / n as percentile",
    )
    scored = join_lookup(
        values,
        stage(scores),
        [*keys, "hundredths"],
        spread_by="sample_id",
        nulls_match=True,
    )
    return scored.selectExpr(
        "sample_id",
        "population",
        *peer_keys,
        "hundredths / 100 as percentage",
        "z_score",
        "percentile",
    )


def compute_correlations(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute Pearson and Spearman correlations over usable samples, per ``keys`` and pair of populations."""
    group_keys = [*keys, "population"]
    profiles = stage(
        counts_to_hundredths(samples.select("sample_id", *keys, *POPULATIONS))
    )
    values = unpivot_populations(profiles, ["sample_id", *keys], "hundredths")
    # Center and double the ranks so they stay integers: 2 * (average rank of ties - group mean rank).
    ranks = with_cumulative_counts(
        build_histogram(values, group_keys), group_keys
    ).selectExpr(
        *group_keys, "value as hundredths", "double(2 * at_most - weight - n) as rank"
    )
    ranked = join_lookup(
        values,
        stage(ranks),
        [*group_keys, "hundredths"],
        spread_by="sample_id",
        nulls_match=True,
    )
    wide = ranked.groupBy("sample_id", *keys).agg(
        *(
            F.expr(
                f"max(if(population = '{name}', {measure}, null)) as {measure}_{name}"
            )
            for name in POPULATIONS
            for measure in ("hundredths", "rank")
        )
    )
    pairs = [
        f"'{a}', '{b}', hundredths_{a}, hundredths_{b}, rank_{a}, rank_{b}"
        for a, b in combinations(sorted(POPULATIONS), 2)
    ]
    paired = wide.select(
        *keys,
        stack(pairs, "population_a", "population_b", "a", "b", "rank_a", "rank_b"),
    )
    return paired.groupBy(*keys, "population_a", "population_b").agg(
        F.count("*").alias("n"),
        F.expr(_correlation_sql("a", "b")).alias("pearson"),
        F.expr(_correlation_sql("rank_a", "rank_b")).alias("spearman"),
    )


def _correlation_sql(x: str, y: str) -> str:
    """Build SQL for a correlation that is null for a constant column, where ``corr`` fails under ANSI mode."""

    def scaled_covariance_sql(a: str, b: str) -> str:
        return f"(count(*) * sum({a} * {b}) - sum({a}) * sum({b}))"

    ratio = f"try_divide({scaled_covariance_sql(x, y)}, sqrt({scaled_covariance_sql(x, x)} * {scaled_covariance_sql(y, y)}))"
    return f"if(min({x}) < max({x}) and min({y}) < max({y}), {ratio}, null)"
