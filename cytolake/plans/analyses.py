"""Trial statistics: arms, visits, changes over time, and responders versus non-responders."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.jobs.extracts import extract_subjects
from cytolake.operators import comparisons, longitudinal, norms, resampling
from cytolake.operators.comparisons import filter_assessed_subjects
from cytolake.operators.hierarchy import (
    build_sample_view,
    build_subject_view,
    join_projects,
)
from cytolake.operators.longitudinal import get_baseline_samples
from cytolake.operators.responders import describe_arms
from cytolake.schema import PROJECT, SAMPLE, SUBJECT, TIME
from cytolake.sources.scratch import generate_scratch_path
from cytolake.sources.store import Store
from cytolake.study import BASELINE_TIME, FINAL_TIME, STUDY_DRUG


def arm_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study arm's size, sex distribution, response rate and median age."""
    store = Store(spark, data_dir)
    return describe_arms(build_subject_view(store.read(SUBJECT), store.read(PROJECT)))


def visit_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per study, which planned visits subjects completed and who had repeated or extra samples."""
    return longitudinal.count_visit_patterns(Store(spark, data_dir).tables())


def change_from_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each follow-up sample's change in percentage points from its subject's baseline of the same type."""
    return longitudinal.compute_changes_from_baseline(
        Store(spark, data_dir).read(SAMPLE)
    )


def paired_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run paired t-tests on the change within melanoma patients, by treatment, response, time and population."""
    store = Store(spark, data_dir)
    changes = longitudinal.compute_visit_changes(
        store.read(SAMPLE), filter_assessed_subjects(store.read(SUBJECT))
    )
    return longitudinal.run_paired_t_tests(changes, ["treatment", "response"])


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten subjects with the largest change from first to last visit, per study and population."""
    return longitudinal.find_largest_changes(Store(spark, data_dir).tables())


def responder_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Mann-Whitney tests of the study drug's responders versus its non-responders, with q-values."""
    store = Store(spark, data_dir)
    treated_subjects = filter_assessed_subjects(
        store.read(SUBJECT), treatment=STUDY_DRUG
    )
    return comparisons.run_rank_tests(
        longitudinal.visits(store.read(SAMPLE)).join(treated_subjects, "subject_id")
    )


def pooled_responder_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline difference between melanoma responders and non-responders, per study and pooled."""
    tables = Store(spark, data_dir).tables()
    baselines = get_baseline_samples(
        tables.samples, filter_assessed_subjects(tables.subjects)
    )
    return comparisons.compute_pooled_effects(join_projects(baselines, tables.projects))


def matched_responder_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match melanoma responders with non-responders of the same study, treatment, sex and age."""
    return comparisons.match_pairs(
        filter_assessed_subjects(Store(spark, data_dir).read(SUBJECT))
    )


def response_rate_by_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the study drug's response rate in each quartile of each population's baseline percentage."""
    return comparisons.compute_response_rates_by_quartile(
        _read_treated_baselines(spark, data_dir)
    )


def bootstrap_median_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference in baseline medians between study drug responders and non-responders, with a 95% CI."""
    return resampling.bootstrap_median_gaps(_read_treated_baselines(spark, data_dir))


def responder_permutation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run permutation tests of the two-week change in responders versus non-responders, stratified by study."""
    store = Store(spark, data_dir)
    endpoint_samples = store.read(SAMPLE).filter(
        F.col(TIME).isin(BASELINE_TIME, FINAL_TIME)
    )
    return resampling.run_permutation_tests(
        longitudinal.compute_visit_changes(
            endpoint_samples, filter_assessed_subjects(store.read(SUBJECT))
        )
    )


def healthy_range_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient percentages outside the central 95% reference range of healthy donors."""
    store = Store(spark, data_dir)
    return norms.find_outside_healthy_ranges(store.read(SAMPLE), store.read(SUBJECT))


def project_standardized_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every percentage to a z-score and a percentile within its study and sample type."""
    return norms.standardize(
        build_sample_view(Store(spark, data_dir).tables()),
        ["project_name", "sample_type"],
    )


def population_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the populations' baseline percentages, per condition."""
    store = Store(spark, data_dir)
    return norms.compute_correlations(
        get_baseline_samples(store.read(SAMPLE), store.read(SUBJECT)), ["condition"]
    )


def stratified_subject_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a reproducible 10% sample of subjects, stratified by study and response, and list those sampled."""
    return extract_subjects(
        Store(spark, data_dir), generate_scratch_path(spark, "extract"), Fraction(1, 10)
    )


def _read_treated_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    store = Store(spark, data_dir)
    return get_baseline_samples(
        store.read(SAMPLE),
        filter_assessed_subjects(store.read(SUBJECT), treatment=STUDY_DRUG),
    )
