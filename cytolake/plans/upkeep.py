"""Store maintenance queries: small-file compaction, delivery retraction and sample version history."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from cytolake.jobs.history import SampleHistory
from cytolake.jobs.load import load_by_day, stop_after
from cytolake.jobs.retraction import ROW_KEY, LineageLedger
from cytolake.operators.hierarchy import union_tables
from cytolake.schema import ENTITIES, LONG, SAMPLE, STRING, SUBJECT, build_schema
from cytolake.session import create_small_dataframe
from cytolake.sources.inputs import read_cell_counts
from cytolake.sources.scratch import generate_scratch_path
from cytolake.sources.store import TARGET_FILE_BYTES, Store
from cytolake.streaming.inbox import split_by_range

_FILE_STATS_SCHEMA = build_schema(
    table_name=STRING,
    files_before=LONG,
    bytes_before=LONG,
    files_after=LONG,
    largest_bytes=LONG,
)


def compact_store(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Load the input as daily files, compact them and return every stored row with its table's file statistics.

    To simulate failure recovery, the first compaction is interrupted after the subjects table and
    a second run completes it.
    """
    store = Store(spark, data_dir).working_copy()
    load_by_day(
        read_cell_counts(spark, data_dir),
        store,
        generate_scratch_path(spark, "quarantine"),
    )
    sizes_before = {entity: store.file_sizes(entity) for entity in ENTITIES}
    with suppress(InterruptedError):
        store.compact(target_bytes, on_commit=stop_after(SUBJECT))
    store.compact(target_bytes)
    store.remove_superseded()
    sizes_after = {entity: store.file_sizes(entity) for entity in ENTITIES}
    file_stats = [
        (
            entity.table,
            sizes_before[entity].files,
            sizes_before[entity].total,
            sizes_after[entity].files,
            sizes_after[entity].largest,
        )
        for entity in ENTITIES
    ]
    return union_tables(store.tables()).join(
        create_small_dataframe(spark, file_stats, _FILE_STATS_SCHEMA).hint("broadcast"),
        "table_name",
    )


def retract_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input, retract deliveries with an embedded header row and return the deleted or replaced rows."""
    raw_df = read_cell_counts(spark, data_dir)
    store = Store(spark, data_dir).working_copy()
    ledger = LineageLedger(store)
    ledger.load(raw_df, generate_scratch_path(spark, "quarantine"))
    changes = ledger.retract(raw_df, raw_df.filter("project = 'project'"))
    return changes.join(
        union_tables(store.tables()).select(*ROW_KEY, "row_name", "parent_id"),
        ROW_KEY,
        "left",
    )


def sample_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sample version with its source row and validity interval after three successive loads."""
    history = SampleHistory(Store(spark, data_dir).working_copy([SAMPLE]))
    for batch_df in split_by_range(read_cell_counts(spark, data_dir), "src_row", 3):
        history.update(batch_df)
    return history.read()
