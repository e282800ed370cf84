"""Streaming jobs. Each stores its checkpoint and output under a single directory.

The jobs reuse the batch operators, so a stream's final output matches the batch result regardless of
micro-batch boundaries. A job can be stopped or fail at any point and be restarted on the same directory.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cytolake.functions.dates import utc_date
from cytolake.jobs.load import load
from cytolake.operators.cleaning import clean_flat_input, get_loadable_rows
from cytolake.operators.distributions import fences, filter_outside_limits
from cytolake.operators.frequencies import (
    FREQUENCY_COLUMNS,
    counts_to_hundredths,
    compute_frequencies,
    unpivot_populations,
)
from cytolake.operators.normalize import (
    extract_entity_rows,
    deduplicate_keep_first,
    find_new_rows,
)
from cytolake.operators.pruning import near_ids
from cytolake.operators.responders import response_counts, with_totals
from cytolake.operators.summaries import (
    STATISTIC_COLUMNS,
    merge_moments,
    compute_population_moments,
    with_statistics,
)
from cytolake.operators.tuning import broadcast_if_small
from cytolake.operators.uploads import validate_uploads
from cytolake.schema import POPULATIONS, SAMPLE, TIME
from cytolake.sources.folders import Folder
from cytolake.sources.scratch import staging
from cytolake.sources.store import Store
from cytolake.sources.versions import VersionedTable
from cytolake.streaming.sinks import BatchAppendSink, IncrementalAggregateSink
from cytolake.streaming.state import deduplicate_stream
from cytolake.study import MELANOMA, PLANNED_TIMES

LATE_AFTER_HOURS = 168


class StreamJob(ABC):
    """Base class for a streaming query that maintains its output under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def has_output(self) -> bool:
        """Return whether any micro-batch has been committed, in this run or a previous one."""
        return bool(Folder(self.spark, f"{self.folder}/checkpoint/commits").names())

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output. Only valid once output has been written."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter: ...


class StoreLoader(StreamJob):
    """Loads each micro-batch of input rows into a store.

    The store is the only state. Loads skip existing IDs, so duplicate rows and retried batches add nothing.
    """

    def __init__(self, store: Store, folder: str):
        super().__init__(store.spark, folder)
        self.store = store
        self.quarantine = BatchAppendSink(store.spark, f"{folder}/quarantine")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._load)

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        load(batch_df, self.store, self.quarantine.location(batch_id))

    def read(self) -> DataFrame:
        return self.store.read(SAMPLE)


class FrequencyAppender(StreamJob):
    """Parses uploaded files and appends the percentages for each new sample. Invalid files are skipped."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = BatchAppendSink(spark, f"{folder}/frequencies")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._publish)

    def _publish(self, uploads_df: DataFrame, batch_id: int) -> None:
        with staging(self.spark) as stage_fn:
            _, valid_df = validate_uploads(uploads_df, stage_fn)
            new_df = (
                find_new_rows(valid_df, self._published_before(batch_id), SAMPLE)
                if batch_id
                else extract_entity_rows(valid_df, SAMPLE)
            )
            self.table.append(
                compute_frequencies(new_df.select("*", "src_row.file_id"), ["file_id"]),
                batch_id,
            )

    def _published_before(self, batch_id: int) -> DataFrame:
        """Return sample IDs from earlier batches. A failed attempt at this batch is ignored, as it gets overwritten."""
        published_df = self.table.read().filter(
            (F.col("batch") < batch_id) & (F.col("population") == POPULATIONS[0])
        )
        return published_df.select(F.col("sample").alias("sample_id"))

    def read(self) -> DataFrame:
        return self.table.read().select(*FREQUENCY_COLUMNS, "file_id")


class PopulationSummary(StreamJob):
    """Maintains summary statistics per project. Samples are deduplicated by ID, keeping the first row."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = IncrementalAggregateSink(spark, f"{folder}/summary", self._merge)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        samples = deduplicate_stream(
            get_loadable_rows(stream_df), "sample_id", ["project_id", *POPULATIONS]
        )
        return samples.writeStream.outputMode("update").foreachBatch(self._add)

    def _add(self, samples: DataFrame, batch_id: int) -> None:
        self.table.add(compute_population_moments(samples, ["project_id"]), batch_id)

    @staticmethod
    def _merge(moments_df: DataFrame) -> DataFrame:
        return with_statistics(merge_moments(moments_df, ["project_id"]), rounded=False)

    def read(self) -> DataFrame:
        return self.table.read().select(
            "project_id", "population", "sample_count", *STATISTIC_COLUMNS
        )


class ResponderCounts(StreamJob):
    """Maintains melanoma subject counts by project and response. Rows with a null project hold the totals."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = IncrementalAggregateSink(spark, f"{folder}/counts", self._merge)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        loadable_df = get_loadable_rows(stream_df).withColumn(
            "has_melanoma", F.col("condition") == MELANOMA
        )
        subjects = deduplicate_stream(
            loadable_df, "subject_id", ["project_id", "has_melanoma", "response"]
        )
        return (
            subjects.filter("has_melanoma")
            .writeStream.outputMode("update")
            .foreachBatch(self._add)
        )

    def _add(self, subjects: DataFrame, batch_id: int) -> None:
        self.table.add(response_counts(subjects, study="project_id"), batch_id)

    @staticmethod
    def _merge(counts_df: DataFrame) -> DataFrame:
        return with_totals(counts_df.dropna(subset="project_id"), study="project_id")

    def read(self) -> DataFrame:
        return self.table.read().select("project_id", "response", "subject_count")


class DailyIngestMetrics(StreamJob):
    """Counts total, rejected, incomplete and late rows per project and measurement day.

    State is only one row per project and day, so no watermark is needed and late-arriving rows
    always update their day's counts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = VersionedTable(spark, f"{folder}/intake")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        has_null_count = " or ".join(f"{name} is null" for name in POPULATIONS)
        delay_micros = F.unix_micros("received_at") - F.unix_micros("measured_at")
        daily_metrics_df = (
            clean_flat_input(stream_df)
            .groupBy(utc_date("measured_at").alias("measured_day"), "project_id")
            .agg(
                F.count("*").alias("row_count"),
                F.expr("count_if(not loadable)").alias("rejected_rows"),
                F.expr(f"count_if(loadable and ({has_null_count}))").alias(
                    "incomplete_rows"
                ),
                F.count_if(delay_micros > LATE_AFTER_HOURS * 3_600 * 10**6).alias(
                    "late_rows"
                ),
            )
        )
        return daily_metrics_df.writeStream.outputMode("complete").foreachBatch(
            lambda batch_df, _: self.table.publish(batch_df)
        )

    def read(self) -> DataFrame:
        return self.table.read()


class VisitCompletion(StreamJob):
    """Emits one row per subject and sample type, in the micro-batch that completes its planned visits."""

    SERIES = ["subject_id", "sample_type"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.visits = BatchAppendSink(spark, f"{folder}/visits")
        self.completed = BatchAppendSink(spark, f"{folder}/completed")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        loadable_df = counts_to_hundredths(
            get_loadable_rows(stream_df)
        ).withColumnRenamed("cd4_t_cell", "cd4")
        samples = deduplicate_stream(
            loadable_df, "sample_id", [*self.SERIES, TIME, "src_row", "cd4"]
        )
        planned_visits_df = samples.dropna().filter(F.col(TIME).isin(*PLANNED_TIMES))
        return planned_visits_df.writeStream.outputMode("update").foreachBatch(
            self._announce
        )

    def _announce(self, samples: DataFrame, batch_id: int) -> None:
        new_visits_df = self.visits.append(
            self._earliest(samples, "cd4").sortWithinPartitions("subject_id"), batch_id
        )
        history_df = near_ids(self.visits.read(), new_visits_df, "subject_id").join(
            new_visits_df, self.SERIES, "left_semi"
        )
        baseline, *follow_ups = (
            f"max(if({TIME} = {time}, cd4, null))" for time in PLANNED_TIMES
        )
        series_df = (
            self._earliest(history_df, "cd4", "batch")
            .groupBy(self.SERIES)
            .agg(
                F.expr(
                    f"count(*) = {len(PLANNED_TIMES)} and max(batch) = {batch_id}"
                ).alias("just_completed"),
                F.max("src_row").alias("completed_src_row"),
                F.expr(f"{baseline} / 100 as cd4_baseline"),
                *(
                    F.expr(f"({cd4} - {baseline}) / 100 as delta_{time}")
                    for time, cd4 in zip(PLANNED_TIMES[1:], follow_ups)
                ),
            )
        )
        self.completed.append(
            series_df.filter("just_completed").drop("just_completed"), batch_id
        )

    def _earliest(self, samples: DataFrame, *columns: str) -> DataFrame:
        return deduplicate_keep_first(
            samples.select(*self.SERIES, TIME, "src_row", *columns),
            [*self.SERIES, TIME],
        )

    def read(self) -> DataFrame:
        return self.completed.read().drop("batch")


class OutlierAlerts(StreamJob):
    """Appends an alert for each incoming percentage outside the box-plot fences of the stored ``samples``.

    The fences are computed and persisted on first start, so the same thresholds apply after a restart.
    """

    KEYS = ["sample_type", "population"]

    def __init__(self, samples: DataFrame, folder: str):
        super().__init__(samples.sparkSession, folder)
        self.samples = samples
        self.fences = VersionedTable(self.spark, f"{folder}/fences")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        if self.fences.latest() is None:
            self.fences.publish(fences(self.samples, self.KEYS))
        unpivoted_df = unpivot_populations(
            counts_to_hundredths(get_loadable_rows(stream_df)),
            ["src_row", "sample_id", "sample_type"],
            "hundredths",
        )
        alerts_df = filter_outside_limits(
            unpivoted_df.join(broadcast_if_small(self.fences.read()), self.KEYS)
        ).selectExpr(
            "src_row",
            "population",
            "sample_id",
            "percentage",
            "q1 / 100 as q1",
            "q3 / 100 as q3",
            "side",
        )
        return alerts_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/alerts"
        )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/alerts")
