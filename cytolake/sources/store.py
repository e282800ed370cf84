"""Parquet storage for the project, subject and sample tables under a single root directory."""

from __future__ import annotations

import logging
import math
import os
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cytolake.operators.tuning import partition_by_range, compute_task_count
from cytolake.schema import ENTITIES, Entity
from cytolake.session import run_concurrently
from cytolake.sources.exports import write_parquet
from cytolake.sources.folders import FileSizes, Folder, OwnedFolder, TemporaryFolder
from cytolake.sources.scratch import (
    HIGH_COMPRESSION_CODEC,
    staging,
    create_temporary_folder,
    generate_unique_name,
)
from cytolake.sources.versions import VersionedTable

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20


@dataclass(frozen=True)
class Tables:
    """A snapshot of the store's three tables."""

    projects: DataFrame
    subjects: DataFrame
    samples: DataFrame

    def __getitem__(self, entity: Entity) -> DataFrame:
        return getattr(self, entity.table)


class Store:
    """Reads and writes ``projects.parquet``, ``subjects.parquet`` and ``samples.parquet`` in ``root``.

    Loads only append. A job that has to change rows publishes a revision of the table beside the
    original, and the latest revision then takes its place. There must be one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str | os.PathLike[str]):
        self.spark = spark
        self.root = os.fspath(root).rstrip("/")
        self._made: dict[str, OwnedFolder] = {}

    def location(self, entity: Entity) -> str:
        """Return the path of the entity's current table."""
        revisions = self._revisions(entity)
        latest = revisions.latest()
        return self._original(entity) if latest is None else revisions.location(latest)

    def has(self, entity: Entity) -> bool:
        return Folder(self.spark, self.location(entity)).exists()

    def read(self, entity: Entity) -> DataFrame:
        return self.spark.read.schema(entity.schema).parquet(self.location(entity))

    def tables(self) -> Tables:
        return Tables(*map(self.read, ENTITIES))

    def create(self, entities: Sequence[Entity] = ENTITIES) -> None:
        """Create any missing tables with their schema and no rows. Existing tables are left unchanged."""
        empty_df = self.spark.range(0).select()
        missing = [entity for entity in entities if not self.has(entity)]
        run_concurrently(
            self.spark,
            {
                entity: partial(self.append, entity, empty_df.to(entity.schema))
                for entity in missing
            },
        )

    def append(self, entity: Entity, df: DataFrame) -> None:
        """Append ``df`` without deduplicating. The load job is responsible for key uniqueness."""
        df.select(entity.columns).to(entity.schema).write.mode("append").parquet(
            self._growing(entity).path
        )
        log.info("appended to %s in %s", entity.table, self.root)

    def append_apart(self, entity: Entity, df: DataFrame, partition_col: str) -> None:
        """Like ``append``, but write separate files for each value of ``partition_col``, a date or numeric column."""
        table_dir = self._growing(entity)
        pending_dir = TemporaryFolder(
            self.spark, f"{self.root}/_{generate_unique_name('pending')}"
        )
        try:
            df.select(*entity.columns, partition_col).hint(
                "rebalance", partition_col
            ).write.parquet(pending_dir.path, "append", partition_col)
            table_dir.create()
            for name in pending_dir.names():
                if name.startswith(f"{partition_col}="):
                    Folder(self.spark, f"{pending_dir.path}/{name}").move_files_to(
                        table_dir, name.partition("=")[2]
                    )
        finally:
            pending_dir.remove()

    def replace(self, entity: Entity, df: DataFrame) -> None:
        """Atomically replace the table with ``df``. If the write is interrupted, readers still see the old table."""
        self._draft(entity, df)
        self._commit_draft(entity)

    def file_sizes(self, entity: Entity) -> FileSizes:
        return Folder(self.spark, self.location(entity)).file_sizes()

    def compact(
        self,
        target_bytes: int = TARGET_FILE_BYTES,
        on_commit: Callable[[Entity], None] = lambda entity: None,
    ) -> None:
        """Compact the small files left by frequent loads into files of about ``target_bytes``.

        A table is skipped if its total size divided by (file count - 1) is at least half the target, so compaction
        is idempotent and resumable. Output files are range-partitioned by ID to enable data skipping, unless row
        sizes are too skewed for that. Readers of the old files are unaffected.
        """
        if target_bytes < 1:
            raise ValueError(
                f"the target file size must be positive, not {target_bytes}"
            )
        for entity in ENTITIES:
            # Tiny files are mostly metadata, so compaction can shrink a table enough to need a second pass.
            while (
                sizes := self.file_sizes(entity)
            ).files > 1 + 2 * sizes.total / target_bytes:
                self._draft_merged(
                    entity, math.ceil(sizes.total / target_bytes), 2 * target_bytes
                )
                self._commit_draft(entity)
                on_commit(entity)
                if self.file_sizes(entity).files >= sizes.files:
                    # The session caps the records per file, so another pass would not reduce the file count.
                    break

    def remove_superseded(self) -> list[str]:
        """Delete superseded table versions written by this instance. Call only when no reader still needs them.

        Versions written by earlier runs or other tools are never deleted; their paths are returned instead.
        """
        unowned_paths = []
        for entity in ENTITIES:
            revisions = self._revisions(entity)
            for path in [
                self._original(entity),
                *map(revisions.location, revisions.committed()),
            ][:-1]:
                if path in self._made:
                    self._made.pop(path).remove()
                elif Folder(self.spark, path).exists():
                    unowned_paths.append(path)
        return unowned_paths

    def working_copy(self, entities: Sequence[Entity] = ENTITIES) -> Store:
        """Copy the store to shared scratch space for testing changes. The copy is deleted on application exit."""
        copy = Store(self.spark, create_temporary_folder(self.spark, "store").path)
        run_concurrently(
            self.spark,
            {
                entity: partial(copy.append, entity, self.read(entity))
                for entity in entities
            },
        )
        return copy

    def register(self, database: str) -> None:
        """Register the tables in the Spark catalog as ``database.projects`` etc., creating any that are missing.

        The tables are external and the database has its own empty directory, so dropping either preserves
        the data files. Register again after each load.
        """
        self.create()
        catalog = self.spark.catalog
        sql_args = {"name": database, "path": f"{self.root}/_databases/{database}"}
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path", sql_args
        )
        for entity in ENTITIES:
            name = f"{database}.{entity.table}"
            path = self.location(entity)
            if catalog.tableExists(name):
                self.spark.sql(
                    "ALTER TABLE IDENTIFIER(:name) SET LOCATION :path",
                    {"name": name, "path": path},
                )
                catalog.refreshTable(name)
            else:
                catalog.createTable(name, path, "parquet", entity.schema)

    def _growing(self, entity: Entity) -> Folder:
        """Return the directory to append the entity's new files to."""
        if Folder(self.spark, self.location(entity)).is_file():
            # A single-file table written by another tool can't be appended to, so rewrite it as a directory first.
            self.replace(entity, self.read(entity))
        return self._claim(self.location(entity))

    def _draft(self, entity: Entity, df: DataFrame) -> Folder:
        """Write the next revision, which is invisible to readers until committed."""
        revisions = self._revisions(entity)
        draft_dir = self._claim(revisions.location(revisions.next_version()))
        write_parquet(df.select(entity.columns).to(entity.schema), draft_dir.path)
        return draft_dir

    def _draft_merged(
        self, entity: Entity, num_files: int, max_file_bytes: int
    ) -> None:
        """Write an uncommitted revision as ``num_files`` files, sorted by ID to enable Parquet page skipping.

        A file can hold far more rows than a task can sort in memory. In that case, smaller ranges are
        presorted and each file is assembled from these sorted runs.
        """
        df, key = self.read(entity), entity.key
        row_count = df.count()
        needs_presort = compute_task_count(df, row_count // num_files) > 1
        with staging(self.spark, HIGH_COMPRESSION_CODEC) as stage_fn:
            if needs_presort:
                df = stage_fn(
                    partition_by_range(df, row_count, key).sortWithinPartitions(key)
                )
            for repartition_fn in (df.repartitionByRange, df.repartition):
                partitioned_df = repartition_fn(num_files, key)
                draft_dir = self._draft(
                    entity,
                    (
                        partitioned_df
                        if needs_presort
                        else partitioned_df.sortWithinPartitions(key)
                    ),
                )
                if draft_dir.file_sizes().largest <= max_file_bytes:
                    break

    def _commit_draft(self, entity: Entity) -> None:
        revisions = self._revisions(entity)
        revisions.commit(revisions.next_version())

    def _claim(self, path: str) -> Folder:
        """Return the output directory at ``path``, recording it as owned by this instance if it doesn't exist yet."""
        with suppress(FileExistsError):
            self._made[path] = OwnedFolder(self.spark, path)
        return Folder(self.spark, path)

    def _original(self, entity: Entity) -> str:
        return f"{self.root}/{entity.table}.parquet"

    def _revisions(self, entity: Entity) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{entity.table}.revisions")
