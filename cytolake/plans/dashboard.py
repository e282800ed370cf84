"""Dashboard queries for all saved cohorts, plus queries for selecting and comparing cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cytolake.jobs.dashboard import COHORT_KEYS, export_downloads, refresh_dashboard
from cytolake.operators.browsing import (
    get_facet_values,
    build_page_index,
    get_requested_pages,
)
from cytolake.operators.cohort_sizes import (
    compute_attrition,
    preview_filter_choices,
    compute_cohort_overlap,
    build_filter_cube,
)
from cytolake.operators.cohorts import Cohort, get_cohort_members, get_cohort_samples
from cytolake.operators.distributions import find_box_outliers
from cytolake.operators.frequencies import select_wide_counts
from cytolake.operators.responders import dashboard_panels, response_counts
from cytolake.operators.sketches import estimate_quartiles
from cytolake.operators.summaries import summarize_populations
from cytolake.operators.trends import compute_box_plots_over_time
from cytolake.schema import TIME
from cytolake.sources.inputs import read_cohorts
from cytolake.sources.scratch import generate_scratch_path
from cytolake.sources.store import Store, Tables


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard sections for every saved cohort and return each cohort's size and pagination."""
    return refresh_dashboard(
        Store(spark, data_dir),
        read_cohorts(spark, data_dir),
        generate_scratch_path(spark, "dashboard"),
    )


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available values for the seven drop-down filters."""
    return get_facet_values(Store(spark, data_dir).tables())


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of counts and percentages per saved cohort and population."""
    return summarize_populations(
        get_cohort_samples(*_read_inputs(spark, data_dir)), COHORT_KEYS
    )


def cohort_frequency_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each saved cohort's download as sorted CSV and read it back."""
    return export_downloads(
        *_read_inputs(spark, data_dir), generate_scratch_path(spark, "downloads")
    )


def cohort_wide_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved cohort's samples in wide format, with the total and five population counts."""
    return select_wide_counts(
        get_cohort_samples(*_read_inputs(spark, data_dir)), COHORT_KEYS
    )


def cohort_page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of each saved cohort's sorted frequency table."""
    tables, cohorts = _read_inputs(spark, data_dir)
    return get_requested_pages(
        get_cohort_samples(tables, cohorts), cohorts, COHORT_KEYS
    )


def cohort_box_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics over time per saved cohort and response, pooled across studies."""
    return compute_box_plots_over_time(
        get_cohort_samples(*_read_inputs(spark, data_dir)), COHORT_KEYS
    )


def cohort_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier samples beyond the whiskers of each saved cohort's box plots over time."""
    return find_box_outliers(
        get_cohort_samples(*_read_inputs(spark, data_dir)),
        [*COHORT_KEYS, "population", TIME, "response"],
    )


def cohort_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subjects with at least one matching sample in each saved cohort."""
    members = get_cohort_members(*_read_inputs(spark, data_dir))
    return members.select(
        "cohort_id", "subject_id", "project_name", "age", "sex", "response"
    )


def cohort_responder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subjects per saved cohort, study and response."""
    return response_counts(
        get_cohort_members(*_read_inputs(spark, data_dir)), COHORT_KEYS
    )


def cohort_responder_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved cohort's responder and non-responder counts, overall and then per study."""
    return dashboard_panels(cohort_responder_counts(spark, data_dir), COHORT_KEYS)


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples and subjects remaining after each filter of each saved cohort."""
    return compute_attrition(*_read_inputs(spark, data_dir))


def cohort_choice_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each saved cohort's size and page caption for every drop-down option, including empty results."""
    return preview_filter_choices(*_read_inputs(spark, data_dir))


def cohort_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the subjects shared by each pair of saved cohorts."""
    tables, cohorts = _read_inputs(spark, data_dir)
    return compute_cohort_overlap(get_cohort_members(tables, cohorts), cohorts)


def approx_cohort_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the raw counts per saved cohort and population."""
    return estimate_quartiles(
        get_cohort_samples(*_read_inputs(spark, data_dir)), COHORT_KEYS
    )


def filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort sizes and the mean B-cell count for every combination of the six single-select filters."""
    return build_filter_cube(Store(spark, data_dir).tables())


def frequency_page_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last row and sample of every page of the default cohort's frequency table."""
    return build_page_index(Cohort().samples(Store(spark, data_dir).tables()))


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[Tables, DataFrame]:
    return Store(spark, data_dir).tables(), read_cohorts(spark, data_dir)
