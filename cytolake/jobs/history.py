"""Audit trail of sample recounts (SCD Type 2). The store keeps a sample's first row; the history keeps every version."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cytolake.operators.cleaning import get_loadable_rows
from cytolake.operators.versioning import (
    VERSION_SCHEMA,
    append_versions,
    create_initial_versions,
    with_valid_to,
)
from cytolake.schema import SAMPLE, TIMESTAMP
from cytolake.session import create_small_dataframe
from cytolake.sources.exports import write_outputs, write_parquet
from cytolake.sources.scratch import staging
from cytolake.sources.store import Store
from cytolake.sources.versions import VersionedTable

_SUPERSEDED_SCHEMA = StructType(list(VERSION_SCHEMA)).add("valid_to", TIMESTAMP)


class SampleHistory:
    """Version history of all samples, stored in ``sample_history`` alongside the store's tables.

    Each update commits two tables atomically: ``corrected`` (current versions) and ``superseded`` (versions it replaced).
    Later updates never read or rewrite superseded versions.
    """

    def __init__(self, store: Store):
        self.spark, self.store = store.spark, store
        self.updates = VersionedTable(store.spark, f"{store.root}/sample_history")

    def update(self, flat_df: DataFrame) -> None:
        """Record new sample versions from ``flat_df``. Call this before loading the same rows into the store.

        Batches must arrive in ``src_row`` order but may be split at any row. Replaying a batch adds no versions.
        """
        with staging(self.spark) as stage_fn:
            incoming_df = stage_fn(
                get_loadable_rows(flat_df).select(
                    "sample_id", *SAMPLE.attributes, "src_row", "received_at"
                )
            )
            # Force sort-merge joins: the planner underestimates the size of ids in compressed files and would broadcast them.
            incoming_ids_df = incoming_df.select("sample_id").distinct().hint("merge")
            tracked_df = self.corrected()
            untracked_df = self.store.read(SAMPLE).join(
                tracked_df.hint("merge"), "sample_id", "left_anti"
            )
            current_df = tracked_df.union(create_initial_versions(untracked_df))
            affected_df = current_df.join(incoming_ids_df, "sample_id", "left_semi")
            versions_df = with_valid_to(
                stage_fn(append_versions(affected_df, incoming_df, stage_fn))
            )
            unaffected_df = current_df.join(incoming_ids_df, "sample_id", "left_anti")
            outputs = {
                "corrected": unaffected_df.union(
                    versions_df.filter("is_current").select(VERSION_SCHEMA.names)
                ),
                "superseded": versions_df.filter("not is_current").select(
                    _SUPERSEDED_SCHEMA.names
                ),
            }
            table_version = self.updates.next_version()
            writers = {name: partial(write_parquet, df) for name, df in outputs.items()}
            write_outputs(self.spark, writers, self.updates.location(table_version))
            self.updates.commit(table_version)

    def corrected(self) -> DataFrame:
        """Return the current version of each sample, or an empty DataFrame before the first update."""
        latest_version = self.updates.latest()
        if latest_version is None:
            return create_small_dataframe(self.spark, [], VERSION_SCHEMA)
        return self.spark.read.schema(VERSION_SCHEMA).parquet(
            f"{self.updates.location(latest_version)}/corrected"
        )

    def read(self) -> DataFrame:
        """Return every sample version with its source row and validity interval."""
        superseded_df = self.updates.read_all(
            _SUPERSEDED_SCHEMA, "superseded"
        ).withColumn("is_current", F.lit(False))
        return superseded_df.unionByName(
            self.corrected().withColumn("is_current", F.lit(True)),
            allowMissingColumns=True,
        )
