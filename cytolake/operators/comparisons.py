"""Compare responders with non-responders using rank tests, effect sizes and matched pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytolake.functions.predicates import equals
from cytolake.functions.statistics import two_sided_p
from cytolake.operators.distributions import with_cumulative_counts
from cytolake.operators.frequencies import (
    counts_to_hundredths,
    counts_to_percentages,
    unpivot_populations,
)
from cytolake.operators.numbering import order_randomly, with_row_numbers
from cytolake.schema import TIME
from cytolake.study import ALL_STUDIES, MELANOMA, NON_RESPONDER, RESPONDER


def filter_assessed_subjects(
    subjects: DataFrame, condition: str | None = MELANOMA, treatment: str | None = None
) -> DataFrame:
    """Filter to responders and non-responders with the given condition and treatment, adding a ``responded`` flag."""
    response = F.col("response")
    predicate = (
        equals("condition", condition)
        & equals("treatment", treatment)
        & response.isin(RESPONDER, NON_RESPONDER)
    )
    return subjects.filter(predicate).withColumn("responded", response == RESPONDER)


def build_response_histogram(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Build a histogram with each bin's ``weight`` split into responders (``yes``) and non-responders (``no``)."""
    bins = df.groupBy(*keys, F.col(value_column).alias("value")).agg(
        F.count("*").alias("weight"), F.count_if("responded").alias("yes")
    )
    return bins.withColumn("no", F.expr("weight - yes"))


def build_percentage_response_histogram(
    samples: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Build a response histogram of usable samples' percentages, in hundredths, per ``keys`` and population."""
    values = unpivot_populations(
        counts_to_hundredths(samples), [*keys, "responded"], "hundredths"
    )
    return build_response_histogram(values, [*keys, "population"], "hundredths")


def compute_mann_whitney(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the responders' U statistic and its z-score for each group from ``build_response_histogram``.

    The variance is corrected for ties. No continuity correction is applied.
    """
    cumulative_non_responders = F.sum("no").over(
        Window.partitionBy(*keys).orderBy("value")
    )
    group_stats = (
        bins.withColumn("no_so_far", cumulative_non_responders)
        .groupBy(*keys)
        .agg(
            F.sum("yes").alias("n_yes"),
            F.sum("no").alias("n_no"),
            F.expr("sum(yes * (no_so_far - no / 2))").alias("u_stat"),
            F.expr("sum(pow(weight, 3) - weight)").alias("ties"),
            F.expr("double(sum(weight))").alias("n"),
            F.count("*").alias("distinct_values"),
        )
    )
    variance = "double(n_yes) * n_no / 12 * (n + 1 - try_divide(ties, n * (n - 1)))"
    z_score = f"if(distinct_values = 1, 0, try_divide(u_stat - double(n_yes) * n_no / 2, sqrt({variance})))"
    return group_stats.selectExpr(
        *keys, "n_yes", "n_no", "u_stat", f"{z_score} as z_score"
    )


def with_q_values(tests: DataFrame) -> DataFrame:
    """Add ``q_value``, the Benjamini-Hochberg adjustment of ``p_value`` over all rows."""
    # Unpartitioned windows are safe here because there is only one row per test.
    ascending = Window.orderBy("p_value")
    descending = Window.orderBy(F.desc("p_value"))
    scaled = tests.withColumn(
        "q_value", F.col("p_value") / F.cume_dist().over(ascending)
    )
    return scaled.withColumn("q_value", F.min("q_value").over(descending))


def run_rank_tests(visits: DataFrame) -> DataFrame:
    """Run a Mann-Whitney test per time point and population on assessed subjects' visits, and add q-values."""
    tests = compute_mann_whitney(
        build_percentage_response_histogram(visits, [TIME]), [TIME, "population"]
    ).filter("n_yes > 0 and n_no > 0")
    return with_q_values(tests.withColumn("p_value", two_sided_p(F.col("z_score"))))


def compute_pooled_effects(baselines: DataFrame) -> DataFrame:
    """Compute the difference in mean percentage between response groups, per study and pooled by inverse variance."""

    def build_arm_aggregates(arm: str, predicate: str) -> list[Column]:
        value = f"if({predicate}, share, null)"
        return [
            F.expr(f"count({value}) as n_{arm}"),
            F.expr(f"avg({value}) as mean_{arm}"),
            F.expr(
                f"if(min({value}) < max({value}), var_samp({value}) / count({value}), null) as error_{arm}"
            ),
        ]

    study_effects = (
        unpivot_populations(
            counts_to_percentages(baselines), ["project_name", "responded"], "share"
        )
        .groupBy("project_name", "population")
        .agg(
            *build_arm_aggregates("yes", "responded"),
            *build_arm_aggregates("no", "not responded"),
        )
        .selectExpr(
            "*",
            "mean_yes - mean_no as effect",
            "try_divide(1, error_yes + error_no) as weight",
        )
        .dropna(subset="weight")
    )
    # Pooling a single study is a no-op, so one aggregation produces both the per-study and the pooled rows.
    pooled = study_effects.groupingSets(
        [["project_name", "population"], ["population"]], "project_name", "population"
    ).agg(
        F.sum("n_yes").alias("n_yes"),
        F.sum("n_no").alias("n_no"),
        F.expr("sum(effect * weight) / sum(weight)").alias("effect"),
        F.expr("1 / sqrt(sum(weight))").alias("std_error"),
    )
    return pooled.fillna({"project_name": ALL_STUDIES})


def compute_response_rates_by_quartile(baselines: DataFrame) -> DataFrame:
    """Compute the response rate per quartile of each population's percentage. Tied values share a quartile."""
    bins = with_cumulative_counts(
        build_percentage_response_histogram(baselines), ["population"]
    )
    return bins.groupBy(
        "population", F.expr("1 + 4 * (at_most - weight) div n").alias("quartile")
    ).agg(
        F.sum("weight").alias("subject_count"),
        F.sum("yes").alias("responders"),
        (F.sum("yes") / F.sum("weight")).alias("response_rate"),
        (F.min("value") / 100).alias("min_pct"),
        (F.max("value") / 100).alias("max_pct"),
    )


def match_pairs(
    subjects: DataFrame,
    on: Sequence[str] = ("project_id", "treatment", "sex", "age"),
    seed: int = 0,
) -> DataFrame:
    """Match assessed responders one-to-one with non-responders that have the same values in the ``on`` columns.

    Within each stratum, both groups are numbered in a seeded random order and paired by row number.
    """
    candidates = subjects.dropna(subset=list(on)).select(*on, "responded", "subject_id")
    numbered = with_row_numbers(
        candidates, [*on, "responded"], order_randomly("subject_id", seed)
    )
    pairs = numbered.groupBy(*on, F.col("row_no").alias("pair_no")).agg(
        F.expr("max(if(responded, subject_id, null))").alias("responder_id"),
        F.expr("max(if(responded, null, subject_id))").alias("non_responder_id"),
    )
    return pairs.dropna(subset=["responder_id", "non_responder_id"])
