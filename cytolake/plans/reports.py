"""Queries for the batch job, its exports and the standard melanoma reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cytolake.jobs import batch
from cytolake.operators.cohorts import MALE_RESPONDERS_AT_BASELINE, MELANOMA_PATIENTS
from cytolake.operators.distributions import find_box_outliers, compute_box_plot
from cytolake.operators.frequencies import compute_frequencies
from cytolake.operators.hierarchy import (
    filter_samples_by_subjects,
    build_subject_roster,
    build_sample_view,
    union_tables,
)
from cytolake.operators.summaries import summarize_populations, compute_subset_mean
from cytolake.operators.trends import compute_medians_over_time, rank_trend_gaps
from cytolake.schema import PROJECT, SAMPLE, SUBJECT
from cytolake.sources.exports import write_parquet
from cytolake.sources.scratch import generate_scratch_path
from cytolake.sources.store import Store
from cytolake.study import LYMPHOCYTES


def batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch job on a copy of the store and return row and null counts for its seven outputs."""
    store = Store(spark, data_dir).working_copy()
    return batch.run_batch(
        spark,
        f"{data_dir}/cell_counts.parquet",
        store.root,
        generate_scratch_path(spark, "batch"),
    )


def export_store_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three tables as CSV, read them back and return their union."""
    return union_tables(
        batch.export_store(
            Store(spark, data_dir), generate_scratch_path(spark, "export")
        )
    )


def frequency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every sample's percentages as sorted CSV and read them back."""
    store = Store(spark, data_dir)
    return batch.export_frequencies(
        store.read(SAMPLE),
        store.read(SUBJECT),
        generate_scratch_path(spark, "frequencies"),
    )


def lymphocyte_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's percentages relative to its lymphocyte total."""
    store = Store(spark, data_dir)
    return compute_frequencies(
        filter_samples_by_subjects(store.read(SAMPLE), store.read(SUBJECT)),
        panel=LYMPHOCYTES,
    )


def denormalized_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the store as a single denormalized table and read it back."""
    return write_parquet(
        build_sample_view(Store(spark, data_dir).tables()),
        generate_scratch_path(spark, "wide"),
    )


def subject_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every enrolled subject with its study and sampling history."""
    return build_subject_roster(Store(spark, data_dir).tables())


def melanoma_box_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of melanoma percentages per study, population and response, pooled over time."""
    return compute_box_plot(_read_melanoma_samples(spark, data_dir), batch.BOX_KEYS)


def melanoma_box_by_project_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the melanoma box plot statistics over time, partitioned by study, and read them back."""
    box_stats = compute_box_plot(
        _read_melanoma_samples(spark, data_dir), batch.BOX_KEYS_OVER_TIME
    )
    return batch.write_by_study(box_stats, generate_scratch_path(spark, "boxes"))


def melanoma_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier samples beyond the whiskers of the melanoma box plots."""
    return find_box_outliers(_read_melanoma_samples(spark, data_dir), batch.BOX_KEYS)


def melanoma_time_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier samples beyond the whiskers of the melanoma box plots over time."""
    return find_box_outliers(
        _read_melanoma_samples(spark, data_dir), batch.BOX_KEYS_OVER_TIME
    )


def melanoma_frequencies_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the melanoma frequency table, partitioned by study, and read it back."""
    return batch.export_frequencies_by_study(
        _read_melanoma_samples(spark, data_dir),
        generate_scratch_path(spark, "melanoma"),
    )


def melanoma_responder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count melanoma patients per study and response, followed by the totals across studies."""
    store = Store(spark, data_dir)
    return batch.responder_report(store.read(SUBJECT), store.read(PROJECT))


def baseline_subset_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean baseline B-cell count in male melanoma patients who responded to the study drug."""
    return compute_subset_mean(
        MALE_RESPONDERS_AT_BASELINE.samples(Store(spark, data_dir).tables()), "b_cell"
    )


def baseline_subset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all populations at baseline in male melanoma patients who responded to the study drug."""
    return summarize_populations(
        MALE_RESPONDERS_AT_BASELINE.samples(Store(spark, data_dir).tables())
    )


def median_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median melanoma percentages and their changes over time, per study and response."""
    return compute_medians_over_time(_read_melanoma_samples(spark, data_dir))


def responder_trend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank trends by how far the medians of melanoma responders and non-responders diverge over two weeks."""
    return rank_trend_gaps(_read_melanoma_samples(spark, data_dir))


def _read_melanoma_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return MELANOMA_PATIENTS.samples(Store(spark, data_dir).tables())
