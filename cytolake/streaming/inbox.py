"""The landing zone for incoming deliveries, and helpers to replay an archived table through it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cytolake.session import run_concurrently
from cytolake.sources.folders import Folder
from cytolake.sources.scratch import create_temporary_folder
from cytolake.streaming.jobs import StreamJob


class LandingZone:
    """A directory with one subdirectory of Parquet files per delivery.

    Each delivery is written to a pending directory and moved in once complete. A micro-batch therefore never
    sees a delivery's later rows without its earlier ones, which the jobs rely on to determine row order.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.pending = f"{root}/pending"
        self.delivered = f"{root}/delivered"
        Folder(spark, self.delivered).create()

    def stream(self, schema: StructType) -> DataFrame:
        return (
            self.spark.readStream.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(self.delivered)
        )

    def prepare(self, name: str, df: DataFrame) -> None:
        """Write a delivery to the pending directory, where it is not yet visible to the stream."""
        df.write.parquet(f"{self.pending}/{name}")

    def release(self, name: str) -> None:
        """Atomically move a pending delivery into the stream's source directory."""
        Folder(self.spark, f"{self.pending}/{name}").move_to(
            Folder(self.spark, f"{self.delivered}/{name}")
        )

    def deliver(self, name: str, df: DataFrame) -> None:
        self.prepare(name, df)
        self.release(name)


def replay(
    job: StreamJob,
    df: DataFrame,
    order_col: str,
    batches_per_run: Sequence[int] = (2, 1),
) -> DataFrame:
    """Replay an archived table through ``job`` in ``order_col`` order, and return the job's output.

    Use this to backfill a new job. ``batches_per_run`` gives the number of micro-batches in each run.
    The query is stopped between runs and resumes from the job's checkpoint.
    """
    temp_dir = create_temporary_folder(df.sparkSession, "inbox")
    try:
        _run_micro_batches(
            job,
            LandingZone(df.sparkSession, temp_dir.path),
            split_by_range(df, order_col, sum(batches_per_run)),
            batches_per_run,
        )
    finally:
        temp_dir.remove()
    return job.read()


def _run_micro_batches(
    job: StreamJob,
    landing_zone: LandingZone,
    batch_dfs: Sequence[DataFrame],
    batches_per_run: Sequence[int],
) -> None:
    deliveries = {f"{i:05d}": df for i, df in enumerate(batch_dfs)}
    run_concurrently(
        landing_zone.spark,
        {
            name: partial(landing_zone.prepare, name, df)
            for name, df in deliveries.items()
        },
    )
    pending_names = iter(deliveries)
    for num_batches in batches_per_run:
        query = job.start(landing_zone.stream(batch_dfs[0].schema))
        try:
            for _ in range(num_batches):
                landing_zone.release(next(pending_names))
                query.processAllAvailable()
        finally:
            query.stop()


def split_by_range(df: DataFrame, order_col: str, num_splits: int) -> list[DataFrame]:
    """Split ``df`` into ``num_splits`` ranges of ``order_col`` with roughly equal row counts."""
    if num_splits == 1:
        return [df]
    (split_points,) = df.agg(
        F.percentile_approx(
            order_col, [i / num_splits for i in range(1, num_splits)], 100
        )
    ).first()
    bound_filters = [
        F.lit(False),
        *(
            F.col(order_col) <= point
            for point in split_points or [0] * (num_splits - 1)
        ),
        F.lit(True),
    ]
    return [
        df.filter(up_to_upper & ~up_to_lower)
        for up_to_lower, up_to_upper in pairwise(bound_filters)
    ]
