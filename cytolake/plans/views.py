"""Simple views of the store and of individual cohorts, for exploration and downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.functions.percentages import round2, percent_of_total
from cytolake.functions.predicates import MISSING, fill_nulls
from cytolake.operators.browsing import get_page, get_timepoints, with_page_bounds
from cytolake.operators.cohorts import MELANOMA_PATIENTS, Cohort
from cytolake.operators.frequencies import (
    compute_frequencies,
    compute_sorted_frequencies,
    unpivot_populations,
    select_wide_counts,
)
from cytolake.operators.hierarchy import filter_samples_by_subjects, build_subject_view
from cytolake.operators.responders import response_counts, with_totals
from cytolake.operators.trends import with_time_position
from cytolake.schema import PROJECT, SAMPLE, SUBJECT, TIME
from cytolake.sources.store import Store
from cytolake.study import (
    ALL_STUDIES,
    BASELINE_TIME,
    FEMALE,
    MELANOMA,
    NON_RESPONDER,
    PBMC,
    STUDY_DRUG,
)

FOUNDING_STUDIES = ("prj1", "prj2", "prj3")
# Cohort used to assess the study drug's effect on blood samples.
TREATED_MELANOMA = Cohort(condition=MELANOMA, treatment=STUDY_DRUG, sample_type=PBMC)


def sample_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored sample's five population counts and their total."""
    return select_wide_counts(Store(spark, data_dir).read(SAMPLE))


def long_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the stored counts to one row per sample and population."""
    return unpivot_populations(sample_totals(spark, data_dir), ["sample"], "count")


def sample_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unsorted frequency table of all samples with a stored subject."""
    return compute_frequencies(samples_with_subject(spark, data_dir))


def rounded_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unrounded percentage alongside its rounded, published value."""
    counts = unpivot_populations(
        sample_totals(spark, data_dir), ["sample", "total_count"], "count"
    )
    shares = counts.select(
        "sample",
        "population",
        percent_of_total(F.col("count"), F.col("total_count")).alias("share"),
    )
    return shares.withColumn("percentage", round2(F.col("share")))


def samples_with_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored samples, excluding orphans with no matching subject."""
    store = Store(spark, data_dir)
    return filter_samples_by_subjects(store.read(SAMPLE), store.read(SUBJECT))


def subjects_with_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored subjects with their study name."""
    store = Store(spark, data_dir)
    return build_subject_view(store.read(SUBJECT), store.read(PROJECT))


def response_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subjects per dashboard response label."""
    subjects = Store(spark, data_dir).read(SUBJECT)
    return subjects.groupBy(fill_nulls("response").alias("response_label")).agg(
        F.count("*").alias("subject_count")
    )


def melanoma_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples of melanoma patients of any age."""
    return MELANOMA_PATIENTS.samples(Store(spark, data_dir).tables())


def founding_study_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples from the first three studies."""
    return Cohort(projects=FOUNDING_STUDIES, age=None).samples(
        Store(spark, data_dir).tables()
    )


def unassessed_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples of subjects with no recorded response."""
    return Cohort(response=MISSING, age=None).samples(Store(spark, data_dir).tables())


def default_cohort_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples in the dashboard's default cohort: subjects aged 50 to 79."""
    return Cohort().samples(Store(spark, data_dir).tables())


def female_non_responder_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline samples of female melanoma non-responders to the study drug in the first three studies."""
    cohort = Cohort(
        FOUNDING_STUDIES,
        MELANOMA,
        STUDY_DRUG,
        NON_RESPONDER,
        PBMC,
        BASELINE_TIME,
        sex=FEMALE,
    )
    return cohort.samples(Store(spark, data_dir).tables())


def treated_melanoma_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the treated melanoma cohort's frequency table with the grouping columns used by charts."""
    samples = TREATED_MELANOMA.samples(Store(spark, data_dir).tables())
    return compute_frequencies(
        samples, ["project_name", "response", "condition", "sample_type", TIME]
    )


def treated_melanoma_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per subject in the treated melanoma cohort, regardless of how many samples match."""
    return TREATED_MELANOMA.subjects(Store(spark, data_dir).tables())


def treated_melanoma_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the treated melanoma cohort's subjects per study and response, with totals across studies."""
    counts = response_counts(treated_melanoma_subjects(spark, data_dir))
    return with_totals(counts).fillna({"project_name": ALL_STUDIES})


def melanoma_response_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count melanoma patients per study and response, including unassessed patients."""
    return response_counts(
        subjects_with_study(spark, data_dir).filter(MELANOMA_PATIENTS.accepts_subject())
    )


def melanoma_response_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count assessed melanoma patients per response across all studies."""
    totals = with_totals(melanoma_response_counts(spark, data_dir)).filter(
        F.isnull("project_name")
    )
    return totals.fillna({"project_name": ALL_STUDIES})


def default_cohort_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default cohort's frequency table, sorted by sample ID and population name."""
    return compute_sorted_frequencies(default_cohort_samples(spark, data_dir))


def opening_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of the default cohort's sorted frequency table."""
    return get_page(default_cohort_samples(spark, data_dir), page=1)


def opening_page_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pagination metadata for the default cohort's first page: row count, page count and row range."""
    cohort_size = default_cohort_samples(spark, data_dir).agg(
        F.count("*").alias("sample_count"), F.expr("1L as page")
    )
    return with_page_bounds(cohort_size).select(
        "row_count", "total_pages", "first_row", "last_row"
    )


def ordered_timepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sampling time points in ascending order, nulls first."""
    return get_timepoints(Store(spark, data_dir).read(SAMPLE))


def time_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-null sampling time points with their positions on the chart axis."""
    return with_time_position(
        Store(spark, data_dir).read(SAMPLE).select(TIME).dropna().distinct()
    )
