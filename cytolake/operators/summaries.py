"""Summary statistics of counts and percentages per population."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytolake.functions.percentages import (
    hundredths,
    round2,
    percent_of_total,
    total_count,
)
from cytolake.functions.statistics import sample_std
from cytolake.operators.frequencies import unpivot_populations

# Moment name -> (aggregate expression over samples, aggregate function that merges partial results).
_MOMENT_AGGREGATES = {
    "sample_count": ("count(*)", "sum"),
    "count_n": ("count(count)", "sum"),
    "count_sum": ("sum(count)", "sum"),
    "pct_n": ("count(hundredths)", "sum"),
    "pct_sum": ("sum(hundredths)", "sum"),
    "pct_squares": ("sum(hundredths * hundredths)", "sum"),
    "pct_min": ("min(hundredths)", "min"),
    "pct_max": ("max(hundredths)", "max"),
}
STATISTIC_COLUMNS = ("avg_count", "mean_pct", "std_pct", "min_pct", "max_pct")


def compute_population_moments(
    samples: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the mergeable aggregates that ``with_statistics`` needs, per ``keys`` and population."""
    counts = unpivot_populations(
        samples.withColumn("total_count", total_count()),
        [*keys, "total_count"],
        "count",
    )
    percentages = counts.withColumn(
        "hundredths", hundredths(percent_of_total(F.col("count"), F.col("total_count")))
    )
    aggregates = (
        F.expr(f"{agg_expr} as {name}")
        for name, (agg_expr, _) in _MOMENT_AGGREGATES.items()
    )
    return percentages.groupBy(*keys, "population").agg(*aggregates)


def merge_moments(moments: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge the ``compute_population_moments`` results of disjoint sets of samples."""
    aggregates = (
        F.expr(f"{merge_fn}({name}) as {name}")
        for name, (_, merge_fn) in _MOMENT_AGGREGATES.items()
    )
    return moments.groupBy(*keys, "population").agg(*aggregates)


def with_statistics(moments: DataFrame, *, rounded: bool) -> DataFrame:
    """Add the ``STATISTIC_COLUMNS`` to a table of moments, to two decimals if ``rounded``."""

    def to_percent(value: Column) -> Column:
        return (F.rint(value) if rounded else value) / 100

    avg_count = F.try_divide("count_sum", "count_n")
    stddev = sample_std(F.col("pct_n"), F.col("pct_sum"), F.col("pct_squares"))
    return moments.withColumns(
        {
            "avg_count": round2(avg_count) if rounded else avg_count,
            "mean_pct": to_percent(F.try_divide("pct_sum", "pct_n")),
            "std_pct": to_percent(
                F.when(F.expr("pct_n > 1 and pct_min = pct_max"), 0.0).otherwise(stddev)
            ),
            "min_pct": to_percent(F.col("pct_min")),
            "max_pct": to_percent(F.col("pct_max")),
        }
    )


def summarize_moments(moments: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return only the grouping columns and rounded ``STATISTIC_COLUMNS`` for a table of moments."""
    return with_statistics(moments, rounded=True).select(
        *keys, "population", *STATISTIC_COLUMNS
    )


def summarize_populations(samples: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build the dashboard summary: each population's mean count and percentage mean, standard deviation and range.

    Samples are weighted equally. A sample without percentages still contributes to ``avg_count``.
    """
    return summarize_moments(compute_population_moments(samples, keys), keys)


def compute_subset_mean(samples: DataFrame, population: str) -> DataFrame:
    """Return one row with the sample count, subject count and a population's mean count to two decimals."""
    return samples.agg(
        F.count("*").alias("sample_count"),
        F.count_distinct("subject_id").alias("subject_count"),
        round2(F.avg(population)).alias(f"avg_{population}"),
    )
