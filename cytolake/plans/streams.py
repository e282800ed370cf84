"""Streaming queries that replay a data directory's input in three batches, restarting before the last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cytolake.operators.hierarchy import join_subjects
from cytolake.operators.joins import join_lookup
from cytolake.schema import POPULATIONS, PROJECT, SAMPLE, SUBJECT, TIME
from cytolake.sources.inputs import read_cell_counts, read_uploads
from cytolake.sources.scratch import generate_scratch_path
from cytolake.sources.store import Store
from cytolake.streaming import jobs
from cytolake.streaming.inbox import replay


def stream_load_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the input into a copy of the store and return the newly inserted samples."""
    original_store = Store(spark, data_dir)
    store = original_store.working_copy()
    samples = _replay_lines(
        jobs.StoreLoader(store, generate_scratch_path(spark, "loader")), data_dir
    )
    new_samples = join_subjects(
        samples.join(original_store.read(SAMPLE), "sample_id", "left_anti"),
        store.read(SUBJECT),
    )
    enriched_df = join_lookup(
        new_samples, store.read(PROJECT), ["project_id"], "left", spread_by="sample_id"
    )
    return enriched_df.select(
        "sample_id",
        "subject_id",
        "sample_type",
        TIME,
        *POPULATIONS,
        "response",
        "project_name",
    )


def stream_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each uploaded sample's percentages when the first valid file containing it arrives."""
    return replay(
        jobs.FrequencyAppender(spark, generate_scratch_path(spark, "feed")),
        read_uploads(spark, data_dir),
        "file_id",
    )


def stream_population_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running summary statistics per study and population as samples arrive."""
    return _replay_lines(
        jobs.PopulationSummary(spark, generate_scratch_path(spark, "summary")), data_dir
    )


def stream_responder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of melanoma patients per study and response as rows arrive."""
    return _replay_lines(
        jobs.ResponderCounts(spark, generate_scratch_path(spark, "responders")),
        data_dir,
    )


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per study and measurement date, updating previously written dates when late data arrives."""
    return _replay_lines(
        jobs.DailyIngestMetrics(spark, generate_scratch_path(spark, "intake")), data_dir
    )


def stream_visit_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each series of three planned visits once, on completion, with its CD4 changes."""
    return _replay_lines(
        jobs.VisitCompletion(spark, generate_scratch_path(spark, "visits")), data_dir
    )


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for incoming percentages outside the box plot fences of the stored samples."""
    stored_samples = Store(spark, data_dir).read(SAMPLE)
    return _replay_lines(
        jobs.OutlierAlerts(stored_samples, generate_scratch_path(spark, "alerts")),
        data_dir,
    )


def _replay_lines(job: jobs.StreamJob, data_dir: str) -> DataFrame:
    return replay(job, read_cell_counts(job.spark, data_dir), "src_row")
