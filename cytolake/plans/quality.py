"""Data quality queries: input that a load would reject, merge or ignore, and anomalies in the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cytolake.jobs.load import set_aside
from cytolake.models.swaps import detect_swaps
from cytolake.operators import quality
from cytolake.operators.cleaning import clean_flat_input, get_loadable_rows
from cytolake.operators.constraints import audit_constraints
from cytolake.operators.graphs import find_mixup_groups
from cytolake.operators.longitudinal import detect_drift
from cytolake.operators.sketches import estimate_weekly_enrolment
from cytolake.schema import SAMPLE, SUBJECT
from cytolake.sources.inputs import read_cell_counts
from cytolake.sources.scratch import generate_scratch_path
from cytolake.sources.store import Store


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that cannot be loaded and list every invalid value that caused a rejection."""
    quarantined = set_aside(
        read_cell_counts(spark, data_dir), generate_scratch_path(spark, "quarantine")
    )
    return quality.find_invalid_cells(quarantined, carry=["delivery_id"])


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key and not-null constraint violations in the store and after an unvalidated append of the input."""
    return audit_constraints(
        Store(spark, data_dir).tables(),
        clean_flat_input(read_cell_counts(spark, data_dir)),
    )


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values and values set to null by cleaning, per study and input column."""
    return quality.profile_columns(read_cell_counts(spark, data_dir))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each delivery's rows as rejected, already stored, duplicate or inserted."""
    return quality.reconcile_deliveries(
        clean_flat_input(read_cell_counts(spark, data_dir)),
        Store(spark, data_dir).read(SAMPLE),
    )


def id_spelling_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find differently spelled project, subject and sample names that a load merges into one ID."""
    return quality.find_spelling_collisions(
        _read_loadable_rows(spark, data_dir), Store(spark, data_dir).tables()
    )


def ignored_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find input values that differ from the retained row but are ignored by a load."""
    store = Store(spark, data_dir)
    return quality.find_ignored_updates(
        _read_loadable_rows(spark, data_dir),
        {entity: store.read(entity) for entity in (SUBJECT, SAMPLE)},
    )


def duplicate_count_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored samples whose counts are identical to another sample's."""
    return quality.find_duplicate_profiles(Store(spark, data_dir).read(SAMPLE))


def repeat_sample_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each measurement of a frequently sampled subject with that subject's previous 20 to detect drift."""
    return detect_drift(_read_loadable_rows(spark, data_dir))


def subject_mixup_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of subjects linked by shared sample IDs."""
    return find_mixup_groups(
        _read_loadable_rows(spark, data_dir), Store(spark, data_dir).read(SAMPLE)
    )


def sample_swap_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples that match another subject's immune profile better than their own, with the likely true subject."""
    store = Store(spark, data_dir)
    return detect_swaps(store.read(SAMPLE), store.read(SUBJECT))


def approx_subject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct subject counts per study, by week of arrival."""
    return estimate_weekly_enrolment(_read_loadable_rows(spark, data_dir))


def _read_loadable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_loadable_rows(read_cell_counts(spark, data_dir))
