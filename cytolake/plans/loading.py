"""Queries that read, clean and load the input data."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.jobs.incremental import (
    PublishedMedians,
    compare_medians,
    refresh_frequencies,
)
from cytolake.jobs.load import backfill_responses, load, load_uploads, stop_after
from cytolake.operators.cleaning import (
    clean_flat_input,
    coerce_numbers,
    get_loadable_rows,
)
from cytolake.operators.frequencies import FREQUENCY_COLUMNS
from cytolake.operators.hierarchy import compute_project_totals
from cytolake.operators.normalize import (
    extract_entity_rows,
    mark_added,
    find_new_rows,
    get_subject_versions,
)
from cytolake.operators.uploads import find_upload_errors, parse_upload_records
from cytolake.schema import (
    ENTITIES,
    NUMERIC_COLUMNS,
    POPULATIONS,
    PROJECT,
    SAMPLE,
    SUBJECT,
    SUBJECT_TRAITS,
    TIME,
    Entity,
)
from cytolake.sources.inputs import read_cell_counts, read_uploads
from cytolake.sources.scratch import generate_scratch_path, stage, generate_unique_name
from cytolake.sources.store import Store


def read_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all readable uploads into one DataFrame of strings, using each file's own header."""
    return parse_upload_records(read_uploads(spark, data_dir))


def refuse_malformed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every CSV syntax or header error in each upload, with its line number."""
    return find_upload_errors(read_uploads(spark, data_dir))


def clean_flat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every input row with typed columns, invalid values set to null and a ``loadable`` flag."""
    keys = [entity.key for entity in ENTITIES]
    cleaned = clean_flat_input(read_cell_counts(spark, data_dir))
    return cleaned.select(
        "src_row", *keys, *SUBJECT_TRAITS, "sample_type", TIME, *POPULATIONS, "loadable"
    )


def numeric_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each input row's age, time and counts to numbers, with null for non-numeric values."""
    return coerce_numbers(read_cell_counts(spark, data_dir)).select(
        "src_row", *NUMERIC_COLUMNS
    )


def ids_of_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input row's project, subject and sample names with the IDs parsed from them."""
    name_and_id_columns = [
        column for entity in ENTITIES for column in (entity.label, entity.key)
    ]
    return clean_flat_input(read_cell_counts(spark, data_dir)).select(
        "src_row", *name_and_id_columns
    )


def distinct_subject_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct versions of each subject in the input. A load keeps only the first."""
    return get_subject_versions(get_loadable_rows(read_cell_counts(spark, data_dir)))


def input_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the projects table from the input alone, with each record's source row number."""
    return extract_entity_rows(
        get_loadable_rows(read_cell_counts(spark, data_dir)), PROJECT
    )


def input_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the subjects table from the input alone, with each record's source row number."""
    return extract_entity_rows(
        get_loadable_rows(read_cell_counts(spark, data_dir)), SUBJECT
    )


def input_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the samples table from the input alone, with each record's source row number."""
    return extract_entity_rows(
        get_loadable_rows(read_cell_counts(spark, data_dir)), SAMPLE
    )


def pending_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load, listing every ID it would insert into each table with its source row number."""
    store = Store(spark, data_dir)
    loadable_df = get_loadable_rows(read_cell_counts(spark, data_dir))
    inserts = (
        find_new_rows(loadable_df, store.read(entity), entity).selectExpr(
            f"'{entity.table}' as table_name",
            f"{entity.key} as row_id",
            f"{entity.label} as row_name",
            "src_row",
        )
        for entity in ENTITIES
    )
    return reduce(DataFrame.union, inserts)


def catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a copy of the store in the Spark catalog and query each table's row count and ID range."""
    database = generate_unique_name("store")
    Store(spark, data_dir).working_copy().register(database)
    table_stats = (
        spark.table(f"{database}.{entity.table}").selectExpr(
            f"'{entity.table}' as table_name",
            "count(*) as row_count",
            f"min({entity.key}) as min_id",
            f"max({entity.key}) as max_id",
        )
        for entity in ENTITIES
    )
    try:
        return stage(reduce(DataFrame.union, table_stats))
    finally:
        spark.sql("DROP DATABASE IDENTIFIER(:name) CASCADE", {"name": database})


def append_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projects table after a load, with new projects flagged as added."""
    return _build_table_after_load(spark, data_dir, PROJECT)


def append_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subjects table after a load, with new subjects flagged as added."""
    return _build_table_after_load(spark, data_dir, SUBJECT)


def append_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples table after a load, with new samples flagged as added."""
    return _build_table_after_load(spark, data_dir, SAMPLE)


def load_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each upload on an all-or-nothing basis and report the outcome per file."""
    return load_uploads(
        read_uploads(spark, data_dir), Store(spark, data_dir).working_copy()
    )


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: interrupt a load twice, complete it and return per-project totals.

    The first attempt is interrupted after the subjects are committed, and the second after half of
    the new samples. Each attempt resumes solely from the state persisted in the store.
    """
    raw_df = read_cell_counts(spark, data_dir)
    store = Store(spark, data_dir).working_copy()
    quarantine_path = generate_scratch_path(spark, "quarantine")
    for stop_entity in (SUBJECT, SAMPLE):
        with suppress(InterruptedError):
            load(
                raw_df,
                store,
                quarantine_path,
                sample_commits=2,
                on_commit=stop_after(stop_entity),
            )
    load(raw_df, store, quarantine_path)
    return compute_project_totals(store.tables())


def backfill_late_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subjects after an upsert that also backfills null responses with the first reported value."""
    store = Store(spark, data_dir).working_copy([SUBJECT])
    changes = backfill_responses(read_cell_counts(spark, data_dir), store)
    subjects = store.read(SUBJECT).select(
        "subject_id", "project_id", "treatment", "response"
    )
    return subjects.join(changes, "subject_id", "left").fillna({"added": False})


def incremental_frequency_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the frequency table, load the input and incrementally append only the missing rows."""
    entities = [SUBJECT, SAMPLE]
    store = Store(spark, data_dir).working_copy(entities)
    path = generate_scratch_path(spark, "frequencies")
    refresh_frequencies(store, path, "before load")
    load(
        read_cell_counts(spark, data_dir),
        store,
        generate_scratch_path(spark, "quarantine"),
        entities=entities,
    )
    frequencies = refresh_frequencies(store, path, "after load")
    return frequencies.select(
        *FREQUENCY_COLUMNS, (F.col("refresh") == "after load").alias("added")
    )


def incremental_median_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the melanoma medians, load the input, merge in the new rows and report each median's change."""
    store = Store(spark, data_dir).working_copy()
    medians = PublishedMedians(store, generate_scratch_path(spark, "medians"))
    previous_medians = medians.refresh()
    load(
        read_cell_counts(spark, data_dir),
        store,
        generate_scratch_path(spark, "quarantine"),
    )
    return compare_medians(previous_medians, medians.refresh())


def _build_table_after_load(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    raw_df = read_cell_counts(spark, data_dir)
    store = Store(spark, data_dir).working_copy([entity])
    new_ids = {}

    def stage_new_ids(new_rows: Mapping[Entity, DataFrame]) -> None:
        new_ids[entity] = stage(new_rows[entity].select(entity.key))

    load(
        raw_df,
        store,
        generate_scratch_path(spark, "quarantine"),
        entities=[entity],
        before_append=stage_new_ids,
    )
    return mark_added(store.read(entity), new_ids[entity], entity.key)
