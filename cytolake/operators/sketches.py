"""Approximate aggregations using mergeable sketches, which shuffle kilobytes per group instead of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cytolake.functions.dates import utc_week_start
from cytolake.schema import POPULATIONS


def estimate_quartiles(
    samples: DataFrame, keys: Sequence[str], accuracy: int = 500
) -> DataFrame:
    """Compute approximate quartiles and the exact n, min and max of raw counts per ``keys`` and population.

    A quartile's relative rank error is at most 1 / ``accuracy``. Raw counts are unbounded, so unlike
    percentages they don't fit in a small exact histogram.
    """
    summary_exprs = ", ".join(
        f"named_struct('population', '{name}', 'n', count({name}), 'min_count', min({name}), "
        f"'max_count', max({name}), 'quartiles', percentile_approx({name}, array(0.25, 0.5, 0.75), {accuracy}))"
        for name in POPULATIONS
    )
    group_summaries = samples.groupBy(*keys).agg(
        F.expr(f"array({summary_exprs}) as summaries")
    )
    return (
        group_summaries.selectExpr(*keys, "inline(summaries)")
        .filter("n > 0")
        .selectExpr(
            *(*keys, "population", "n", "min_count"),
            *(
                "quartiles[0] as q1",
                "quartiles[1] as median",
                "quartiles[2] as q3",
                "max_count",
            ),
        )
    )


def estimate_weekly_enrolment(
    loadable_df: DataFrame, log_sketch_size: int = 14
) -> DataFrame:
    """Count rows and estimate weekly and cumulative distinct subjects per project and week received.

    A theta sketch retains the smallest hashes, so after a union it is unaffected by row order or
    duplicates. It is exact up to 2^``log_sketch_size`` subjects. Beyond that, the default size has a
    standard error of 0.8%.
    """
    weekly_sketches = loadable_df.groupBy(
        "project_id", utc_week_start("received_at").alias("week_start")
    ).agg(
        F.count("*").alias("row_count"),
        F.theta_sketch_agg("subject_id", log_sketch_size).alias("sketch"),
    )
    cumulative_window = Window.partitionBy("project_id").orderBy("week_start")
    sketch_union = F.theta_union_agg("sketch", log_sketch_size)
    return weekly_sketches.select(
        *("project_id", "week_start", "row_count"),
        F.theta_sketch_estimate(
            sketch_union.over(cumulative_window.rowsBetween(0, 0))
        ).alias("subjects_in_week"),
        F.theta_sketch_estimate(sketch_union.over(cumulative_window)).alias(
            "subjects_to_date"
        ),
    )
