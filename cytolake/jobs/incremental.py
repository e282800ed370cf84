"""Incrementally refresh published tables after a load, avoiding a full recompute."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.operators.distributions import build_percentage_histogram
from cytolake.operators.frequencies import compute_frequencies
from cytolake.operators.hierarchy import filter_samples_by_subjects
from cytolake.operators.joins import join_lookup
from cytolake.operators.pruning import near_ids
from cytolake.operators.trends import compute_medians
from cytolake.operators.tuning import broadcast_if_small
from cytolake.schema import (
    DOUBLE,
    LONG,
    POPULATIONS,
    SAMPLE,
    STRING,
    SUBJECT,
    TIME,
    build_schema,
)
from cytolake.session import create_small_dataframe
from cytolake.sources.exports import write_outputs, write_parquet
from cytolake.sources.folders import Folder
from cytolake.sources.scratch import StageFn, staging
from cytolake.sources.store import Store, Tables
from cytolake.sources.versions import VersionedTable
from cytolake.study import MELANOMA

FREQUENCY_TABLE_SCHEMA = build_schema(
    sample=LONG,
    total_count=DOUBLE,
    population=STRING,
    count=DOUBLE,
    percentage=DOUBLE,
    refresh=STRING,
)
# Up to this many new files, the scan is pruned by file name. Above it, a semi join produces the same result.
MAX_NAMED_FILES = 10_000


def refresh_frequencies(store: Store, path: str, label: str) -> DataFrame:
    """Append missing rows to the frequency table at ``path`` and return the full table.

    Missing rows belong to new samples, or to older samples whose subject arrived late.
    Their ``refresh`` column is set to ``label``. Existing files are never rewritten.
    """
    reader = store.spark.read.schema(FREQUENCY_TABLE_SCHEMA)
    samples_df = store.read(SAMPLE)
    with staging(store.spark) as stage_fn:
        if Folder(store.spark, path).exists():
            existing_ids_df = (
                reader.parquet(path)
                .filter(F.col("population") == POPULATIONS[0])
                .selectExpr("sample as sample_id")
            )
            # Shuffle only the ids to find missing samples, which are few after a routine load.
            missing_ids_df = stage_fn(
                samples_df.select("sample_id").join(
                    existing_ids_df, "sample_id", "left_anti"
                )
            )
            samples_df = samples_df.join(
                broadcast_if_small(missing_ids_df), "sample_id", "left_semi"
            )
        new_rows_df = compute_frequencies(
            filter_samples_by_subjects(samples_df, store.read(SUBJECT))
        ).withColumn("refresh", F.lit(label))
        # Disable the per-file row limit so a sample's five rows land in one file and are committed together.
        new_rows_df.write.mode("append").option("maxRecordsPerFile", 0).parquet(path)
    return reader.parquet(path)


class PublishedMedians:
    """Melanoma medians per study, population, response and time, refreshed incrementally from new sample files.

    Histograms are mergeable but medians are not, so each version stores the ``histogram`` alongside the
    ``medians``. It also tracks the processed sample ``files`` and the pending subjects (``waiting``) whose
    record, project or response has not been loaded yet. Their samples are buffered in the ``held`` table of
    the version that first read them, and are reread only when a pending subject is resolved. All five tables
    are committed atomically.
    """

    _GROUP = {
        "project_name": STRING,
        "population": STRING,
        "response": STRING,
        TIME: LONG,
    }
    KEYS = list(_GROUP)
    _PARTS = {
        "medians": build_schema(**_GROUP, n=LONG, median_pct=DOUBLE),
        "histogram": build_schema(**_GROUP, value=DOUBLE, weight=LONG),
        "waiting": build_schema(subject_id=LONG, held_in=LONG),
        "files": build_schema(file=STRING),
    }
    _HELD = build_schema(
        **{field.name: field.dataType for field in SAMPLE.schema}, held_in=LONG
    )
    _UNDECIDED = "project_name is null or response is null"

    def __init__(self, store: Store, path: str):
        self.spark, self.store = store.spark, store
        self.versions = VersionedTable(store.spark, path)

    def read(self) -> DataFrame:
        """Return the latest published medians, or an empty DataFrame before the first refresh."""
        return self._part("medians", self.versions.latest())

    def refresh(self) -> DataFrame:
        """Upsert the medians of groups with new samples and return the full table."""
        with staging(self.spark) as stage_fn:
            listing_df = self.spark.read.format("binaryFile").load(
                self.store.location(SAMPLE)
            )
            files_df = stage_fn(listing_df.selectExpr("_metadata.file_name as file"))
            tables = self.store.tables()
            base_version, new_files_df = self._starting_point(files_df, stage_fn)
            pending_df = _filter_melanoma_candidates(
                self._part("waiting", base_version), tables, "subject_id"
            )
            resolved_df = stage_fn(
                pending_df.filter(f"not ({self._UNDECIDED})").select(
                    "subject_id", "held_in"
                )
            )
            samples_df = _filter_by_files(tables.samples, new_files_df)
            if not resolved_df.isEmpty():
                buffered_df = near_ids(
                    self.versions.read_all(self._HELD, "held"),
                    resolved_df,
                    "subject_id",
                )
                resolved_samples_df = join_lookup(
                    buffered_df,
                    resolved_df,
                    resolved_df.columns,
                    "left_semi",
                    spread_by="sample_id",
                )
                samples_df = samples_df.union(
                    resolved_samples_df.select(SAMPLE.columns)
                )
            elif base_version is not None and new_files_df.isEmpty():
                return self.read()
            self._publish(
                base_version,
                _filter_melanoma_candidates(samples_df, tables, "sample_id"),
                pending_df.filter(self._UNDECIDED),
                files_df,
            )
        return self.read()

    def _starting_point(
        self, files: DataFrame, keep: StageFn
    ) -> tuple[int | None, DataFrame]:
        """Return the base version (``None`` for a full refresh) and the sample files it has not processed."""
        version = self.versions.latest()
        processed_files_df = self._part("files", version)
        if (
            version is None
            or not processed_files_df.join(files, "file", "left_anti").isEmpty()
        ):
            # After the samples are rewritten (e.g. by compaction), file names no longer identify new data.
            return None, files
        return version, keep(files.join(processed_files_df, "file", "left_anti"))

    def _publish(
        self,
        base_version: int | None,
        new_samples_df: DataFrame,
        waiting: DataFrame,
        files: DataFrame,
    ) -> None:
        """Commit a new version that adds ``new_samples_df`` to ``base_version``, recomputing only the affected medians."""
        version = self.versions.next_version()
        version_dir = self.versions.location(version)
        base_bins_df = self._part("histogram", base_version)
        new_bins_df = build_percentage_histogram(new_samples_df, self.KEYS)
        bins_df = base_bins_df.selectExpr("*", "false as new").union(
            new_bins_df.selectExpr("*", "true as new")
        )
        merged_df = bins_df.groupBy(*self.KEYS, "value").agg(
            F.sum("weight").alias("weight"), F.bool_or("new").alias("grew")
        )
        histogram_df = write_parquet(merged_df, f"{version_dir}/histogram")
        affected_keys_df = histogram_df.filter("grew").select(self.KEYS).distinct()
        updated_df = compute_medians(
            histogram_df.join(affected_keys_df, self.KEYS, "left_semi"), self.KEYS
        )
        unchanged_df = self._part("medians", base_version).join(
            affected_keys_df, self.KEYS, "left_anti"
        )
        pending_samples_df = new_samples_df.filter(self._UNDECIDED).withColumn(
            "held_in", F.lit(version)
        )
        buffered_df = write_parquet(
            pending_samples_df.to(self._HELD), f"{version_dir}/held"
        )
        pending_columns = self._PARTS["waiting"].names
        outputs = {
            "medians": unchanged_df.union(
                updated_df.withColumn("median", F.col("median") / 100)
            ),
            "waiting": waiting.select(pending_columns).union(
                buffered_df.select(pending_columns).distinct()
            ),
            "files": files,
        }
        write_outputs(
            self.spark,
            {name: partial(write_parquet, df) for name, df in outputs.items()},
            version_dir,
        )
        self.versions.commit(version)

    def _part(self, name: str, version: int | None) -> DataFrame:
        if version is None:
            return create_small_dataframe(self.spark, [], self._PARTS[name])
        return self.spark.read.schema(self._PARTS[name]).parquet(
            f"{self.versions.location(version)}/{name}"
        )


def compare_medians(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Join two ``PublishedMedians`` snapshots by group. New groups get ``n_before`` = 0 and a null ``median_before``."""
    keys = PublishedMedians.KEYS
    before_df = before_df.toDF(*keys, "n_before", "median_before")
    after_df = after_df.toDF(*keys, "n_after", "median_after")
    return before_df.join(after_df, keys, "right").fillna({"n_before": 0})


def _filter_by_files(samples: DataFrame, files: DataFrame) -> DataFrame:
    """Return the ``samples`` whose source file is listed in ``files``."""
    file_names = [row.file for row in files.take(MAX_NAMED_FILES + 1)]
    if len(file_names) <= MAX_NAMED_FILES:
        return samples.filter(F.col("_metadata.file_name").isin(file_names))
    samples_with_file_df = samples.withColumn("file", F.col("_metadata.file_name"))
    return join_lookup(
        samples_with_file_df, files, ["file"], "left_semi", spread_by="sample_id"
    ).select(samples.columns)


def _filter_melanoma_candidates(
    df: DataFrame, tables: Tables, spread_by: str
) -> DataFrame:
    """Keep rows whose subject has melanoma or is not loaded yet, enriched with any available subject and project columns."""
    enriched_df = join_lookup(
        df, tables.subjects, ["subject_id"], "left", spread_by=spread_by
    )
    candidates_df = enriched_df.filter(
        F.isnull("project_id") | (F.col("condition") == MELANOMA)
    )
    return join_lookup(
        candidates_df, tables.projects, ["project_id"], "left", spread_by=spread_by
    )
