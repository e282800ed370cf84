"""Idempotent sinks that stay correct when Spark retries a micro-batch after a failure."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.sources.exports import write_parquet
from cytolake.sources.versions import VersionedTable


class BatchAppendSink:
    """An append-only table partitioned by batch ID. A retried batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def location(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id}"

    def append(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return write_parquet(batch_df, self.location(batch_id))

    def read(self) -> DataFrame:
        """Read all rows, with the batch ID in the ``batch`` column."""
        return self.spark.read.parquet(self.root).withColumn(
            "batch", F.col("batch").cast("bigint")
        )


class IncrementalAggregateSink:
    """An aggregate table that merges each batch exactly once. Version N covers batches 0 through N."""

    def __init__(
        self, spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame]
    ):
        """``merge`` takes the union of the previous version and the new batch, and returns the next version."""
        self.versions = VersionedTable(spark, root)
        self.merge = merge

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        latest = self.versions.latest()
        if latest is not None and latest > batch_id:
            raise RuntimeError(
                f"{self.versions.root} is ahead of the stream's checkpoint"
            )
        if batch_id == 0:
            self.versions.publish(self.merge(batch_df), batch_id)
        elif batch_id == latest:
            # Already merged, but the batch must still be evaluated for Spark to commit its streaming state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.versions.publish(
                self.merge(batch_df.union(self.versions.read(batch_df.schema))),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self.versions.read()
