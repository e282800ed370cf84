"""Median percentages over time, and time axis ordering for charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytolake.functions.predicates import custom_sort_keys
from cytolake.operators.distributions import (
    MEDIAN,
    compute_box_plot,
    build_percentage_histogram,
    compute_quantiles,
)
from cytolake.schema import TIME
from cytolake.study import (
    BASELINE_TIME,
    FINAL_TIME,
    NON_RESPONDER,
    RESPONDER,
    TIME_AXIS,
)

SERIES = ("project_name", "population", "response")


def compute_medians(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n`` and the exact ``median`` for each group of a histogram, in the histogram's unit."""
    return compute_quantiles(histogram, keys, {"median": MEDIAN})


def compute_medians_over_time(
    samples: DataFrame, series_keys: Sequence[str] = SERIES
) -> DataFrame:
    """Compute the median percentage per series and time point, and its change from the previous and first points."""
    keys = [*series_keys, TIME]
    series_window = Window.partitionBy(*series_keys).orderBy(TIME)
    median = F.col("median")
    return compute_medians(build_percentage_histogram(samples, keys), keys).select(
        *keys,
        "n",
        (median / 100).alias("median_pct"),
        ((median - F.lag(median).over(series_window)) / 100).alias("step_delta"),
        ((median - F.first(median).over(series_window)) / 100).alias("total_delta"),
    )


def rank_trend_gaps(
    samples: DataFrame, start: int = BASELINE_TIME, end: int = FINAL_TIME
) -> DataFrame:
    """Rank studies and populations by the absolute gap between the response groups' changes in median over a period."""

    def median_at(response: str, time: int) -> Column:
        return F.max(
            F.when(
                (F.col("response") == response) & (F.col(TIME) == time), F.col("median")
            )
        )

    keys = [*SERIES, TIME]
    endpoint_samples = samples.filter(
        F.col(TIME).isin(start, end) & F.col("response").isin(RESPONDER, NON_RESPONDER)
    )
    deltas = (
        compute_medians(build_percentage_histogram(endpoint_samples, keys), keys)
        .groupBy("project_name", "population")
        .agg(
            (median_at(RESPONDER, end) - median_at(RESPONDER, start)).alias(
                "responder_delta"
            ),
            (median_at(NON_RESPONDER, end) - median_at(NON_RESPONDER, start)).alias(
                "non_responder_delta"
            ),
        )
        .withColumn("gap", F.expr("responder_delta - non_responder_delta"))
        .dropna(subset=["gap"])
    )
    # The window is unpartitioned, but its input is only one row per study and population.
    rank = F.rank().over(Window.orderBy(F.abs("gap").desc()))
    return deltas.withColumn("gap_rank", rank.cast("bigint")).withColumns(
        {
            name: F.col(name) / 100
            for name in ("responder_delta", "non_responder_delta", "gap")
        }
    )


def with_time_position(
    df: DataFrame, keys: Sequence[str] = (), axis: Sequence[int] = TIME_AXIS
) -> DataFrame:
    """Rank the time points of an aggregated ``df`` per ``keys``: those in ``axis`` first, the rest ascending."""
    position = F.dense_rank().over(
        Window.partitionBy(*keys).orderBy(*custom_sort_keys(TIME, axis))
    )
    return df.withColumn("time_position", position.cast("bigint"))


def compute_box_plots_over_time(
    samples: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the dashboard's box plot statistics per ``keys``, population, time point and response."""
    box_keys = [*keys, "population", TIME, "response"]
    box_stats = compute_box_plot(samples, box_keys)
    return with_time_position(box_stats, keys).select(
        *box_keys, "time_position", *box_stats.columns[len(box_keys) :]
    )
