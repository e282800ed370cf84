"""Convert each sample's cell counts to relative frequencies per population.

A *wide* table has one column per population and a *long* table has one row per population. Joins and
shuffles use the wide format where possible, since it has a fifth of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.functions.percentages import (
    hundredths,
    round2,
    percent_of_total,
    total_count,
)
from cytolake.operators.tuning import partition_by_range
from cytolake.schema import POPULATIONS

FREQUENCY_COLUMNS = ("sample", "total_count", "population", "count", "percentage")


def select_wide_counts(
    samples: DataFrame, carry: Sequence[str] = (), panel: Sequence[str] = POPULATIONS
) -> DataFrame:
    """Select the ``carry`` columns, the sample id as ``sample``, and the panel's total and per-population counts."""
    return samples.select(
        *carry,
        F.col("sample_id").alias("sample"),
        total_count(panel).alias("total_count"),
        *panel,
    )


def unpivot_populations(
    wide_df: DataFrame,
    carry: Sequence[str],
    value_column: str,
    panel: Sequence[str] = POPULATIONS,
) -> DataFrame:
    """Unpivot to one row per population, with its name in ``population`` and value in ``value_column``. Keeps nulls."""
    return wide_df.unpivot(list(carry), list(panel), "population", value_column)


def compute_frequencies(
    samples: DataFrame, carry: Sequence[str] = (), panel: Sequence[str] = POPULATIONS
) -> DataFrame:
    """Compute the frequency table: the count and its percentage of the total, per sample and population.

    If any count is null or the total is zero, all of the sample's percentages are null. Percentages are
    rounded independently, so they may not sum to 100.
    """
    counts = unpivot_populations(
        select_wide_counts(samples, carry, panel),
        [*carry, "sample", "total_count"],
        "count",
        panel,
    )
    return counts.withColumn(
        "percentage", round2(percent_of_total(F.col("count"), F.col("total_count")))
    )


def compute_sorted_frequencies(
    samples: DataFrame, sort_keys: Sequence[str] = (), estimated_rows: int = 0
) -> DataFrame:
    """Compute the frequency table, globally sorted by ``sort_keys``, sample id and population name.

    ``estimated_rows``, the approximate number of samples, is used to size partitions so they sort without spilling.
    """
    partitioned = partition_by_range(
        samples.select(*sort_keys, "sample_id", *POPULATIONS),
        estimated_rows,
        *sort_keys,
        "sample_id",
    )
    return compute_frequencies(partitioned, sort_keys).sortWithinPartitions(
        *sort_keys, "sample", "population"
    )


def filter_usable_samples(samples: DataFrame) -> DataFrame:
    """Keep samples whose percentages are defined: those with no null counts and a non-zero total."""
    return samples.filter(total_count() != 0)


def counts_to_percentages(samples: DataFrame) -> DataFrame:
    """Replace each population count with its unrounded percentage."""
    percentages = {
        name: percent_of_total(F.col(name), F.col("_total")) for name in POPULATIONS
    }
    return (
        samples.withColumn("_total", total_count())
        .withColumns(percentages)
        .drop("_total")
    )


def counts_to_hundredths(samples: DataFrame) -> DataFrame:
    """Replace each population count with its percentage, rounded to whole hundredths of a percent."""
    return counts_to_percentages(samples).withColumns(
        {name: hundredths(F.col(name)) for name in POPULATIONS}
    )


def unpivot_hundredths(samples: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Return the ``carry`` columns and the percentage as ``hundredths``, per usable sample and population."""
    return unpivot_populations(
        counts_to_hundredths(filter_usable_samples(samples)), carry, "hundredths"
    )
