"""Exact quantiles and box plots for very large groups.

Reports have few groups and each may contain billions of samples, so rows are counted per distinct
value rather than sorted or collected per group. There are only 10,001 rounded percentages from 0 to
100, each task pre-aggregates its rows before the shuffle, and the window functions run over the
resulting histogram, whose size doesn't depend on the number of samples.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cytolake.operators.frequencies import unpivot_hundredths, filter_usable_samples
from cytolake.operators.joins import join_lookup
from cytolake.schema import POPULATIONS
from cytolake.sources.scratch import stage

# Hyndman and Fan's types 5 and 7. Box plots use the first, Spark's `percentile` the second.
QuantileMethod = Literal["hazen", "linear"]

MEDIAN = Fraction(1, 2)
QUARTILES = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
# Tukey's fences: 1.5 times the interquartile range below Q1 and above Q3.
FENCES = {"low": "q1 - 1.5D * (q3 - q1)", "high": "q3 + 1.5D * (q3 - q1)"}


def build_histogram(
    df: DataFrame, keys: Sequence[str], value_column: str = "hundredths"
) -> DataFrame:
    """Count the rows per group and distinct value of ``value_column``, as ``weight``."""
    return df.groupBy(*keys, F.col(value_column).alias("value")).agg(
        F.count("*").alias("weight")
    )


def build_percentage_histogram(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a histogram of percentages, in hundredths, grouped by ``keys``, which must include ``population``.

    Samples with a null key can't be plotted and are dropped.
    """
    sample_keys = [key for key in keys if key != "population"]
    return build_histogram(
        unpivot_hundredths(samples.dropna(subset=sample_keys), sample_keys), keys
    )


def merge_bins(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up a finer-grained histogram to ``keys``."""
    return bins.groupBy(*keys, "value").agg(F.sum("weight").alias("weight"))


def with_cumulative_counts(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the group size ``n`` and the cumulative row count ``at_most`` to each histogram bin."""
    window = Window.partitionBy(*keys)
    weight_sum = F.sum("weight")
    return bins.withColumns(
        {
            "at_most": weight_sum.over(window.orderBy("value")),
            "n": weight_sum.over(window),
        }
    )


def quantile_expr(
    p: Fraction, method: QuantileMethod = "hazen", over: WindowSpec | None = None
) -> Column:
    """Return an aggregate for quantile ``p`` of ``with_cumulative_counts`` output, per group or ``over`` a window.

    Treat the sorted rows as consecutive unit intervals. Interpolating at a fractional rank then equals
    averaging over the unit interval ending at that rank, with each bin weighted by its overlap with
    that interval. Ranks are scaled to integers, so rounding only occurs in the final division.
    """
    scale = 2 * p.denominator
    rank_exprs = {
        "hazen": f"n * {2 * p.numerator} + {p.denominator}",
        "linear": f"(n - 1) * {2 * p.numerator} + {scale}",
    }
    if method not in rank_exprs:
        raise ValueError(
            f"method must be one of {', '.join(rank_exprs)}, not {method!r}"
        )
    end = f"least(greatest({rank_exprs[method]}, {scale}), n * {scale})"
    overlap = f"(least({end}, at_most * {scale}) - greatest({end} - {scale}, (at_most - weight) * {scale}))"
    weighted_sum = F.expr(f"sum(if({overlap} > 0, double(value) * {overlap}, null))")
    return (weighted_sum if over is None else weighted_sum.over(over)) / scale


def compute_quantiles(
    bins: DataFrame,
    keys: Sequence[str],
    wanted: Mapping[str, Fraction],
    method: QuantileMethod = "hazen",
) -> DataFrame:
    """Compute the size ``n`` and the ``wanted`` quantiles of each histogram group, in the histogram's unit."""
    columns = [quantile_expr(p, method).alias(name) for name, p in wanted.items()]
    return (
        with_cumulative_counts(bins, keys)
        .groupBy(*keys)
        .agg(F.sum("weight").alias("n"), *columns)
    )


def compute_box_statistics(
    bins: DataFrame, keys: Sequence[str], method: QuantileMethod = "hazen"
) -> DataFrame:
    """Compute box plot statistics, in percent, from the output of ``build_percentage_histogram``.

    Each whisker ends at the most extreme value within its fence, but never inside the box.
    """
    window = Window.partitionBy(*keys)
    with_quartiles = with_cumulative_counts(bins, keys).withColumns(
        {name: quantile_expr(p, method, window) for name, p in QUARTILES.items()}
    )
    stats = {
        "min_pct": F.min("value"),
        "q1": F.min("q1"),
        "median": quantile_expr(MEDIAN, method),
        "q3": F.min("q3"),
        "max_pct": F.max("value"),
        "lower_whisker": F.expr(
            f"min(if(value >= {FENCES['low']}, least(value, q1), q1))"
        ),
        "upper_whisker": F.expr(
            f"max(if(value <= {FENCES['high']}, greatest(value, q3), q3))"
        ),
    }
    return with_quartiles.groupBy(*keys).agg(
        F.sum("weight").alias("n"),
        *((stat / 100).alias(name) for name, stat in stats.items()),
        F.expr(
            f"sum(if(value between {FENCES['low']} and {FENCES['high']}, 0, weight))"
        ).alias("n_outliers"),
    )


def compute_box_plot(
    samples: DataFrame, keys: Sequence[str], method: QuantileMethod = "hazen"
) -> DataFrame:
    """Compute box plot statistics of sample percentages, grouped by ``keys``, which must include ``population``."""
    return compute_box_statistics(
        build_percentage_histogram(samples, keys), keys, method
    )


def fences(
    samples: DataFrame, keys: Sequence[str], method: QuantileMethod = "hazen"
) -> DataFrame:
    """Compute the quartiles ``q1`` and ``q3`` and Tukey's fences ``low`` and ``high`` per ``keys``, in hundredths."""
    quartiles = compute_quantiles(
        build_percentage_histogram(samples, keys), keys, QUARTILES, method
    ).drop("n")
    return quartiles.withColumns(
        {side: F.expr(fence) for side, fence in FENCES.items()}
    )


def filter_outside_limits(df: DataFrame) -> DataFrame:
    """Keep rows whose ``hundredths`` is below ``low`` or above ``high``, adding ``percentage`` and ``side``."""
    outliers = df.filter("hundredths < low or hundredths > high")
    return outliers.selectExpr(
        "*",
        "hundredths / 100 as percentage",
        "if(hundredths < low, 'low', 'high') as side",
    )


def find_box_outliers(
    samples: DataFrame, keys: Sequence[str], method: QuantileMethod = "hazen"
) -> DataFrame:
    """Return the samples that lie beyond the whiskers of ``compute_box_plot`` for the same keys.

    This takes two passes, so the samples' counts and keys are staged to avoid recomputing upstream joins.
    """
    sample_keys = [key for key in keys if key != "population"]
    staged = stage(
        filter_usable_samples(samples)
        .dropna(subset=sample_keys)
        .select("sample_id", *sample_keys, *POPULATIONS)
    )
    values = unpivot_hundredths(staged, ["sample_id", *sample_keys])
    with_fences = join_lookup(
        values, stage(fences(staged, keys, method)), keys, spread_by="sample_id"
    )
    return filter_outside_limits(with_fences).select(
        F.col("sample_id").alias("sample"),
        "population",
        *sample_keys,
        "percentage",
        "side",
    )
