"""Helpers for tuning Spark execution plans. They never change query results."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tables of up to this many bytes are broadcast even when automatic broadcast joins are disabled.
TINY_TABLE_SETTING = "spark.cytolake.tinyTableBytes"
DEFAULT_TINY_TABLE_BYTES = 256 * 2**10
# Target rows per task for steps that hold their rows in memory and have a known row count.
ROWS_PER_TASK_SETTING = "spark.cytolake.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` in bytes. It is close for a scan and far too high for a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``table`` is tiny or within ``spark.sql.autoBroadcastJoinThreshold``, by the planner's size."""
    spark = df.sparkSession
    tiny_table_bytes = int(
        spark.conf.get(TINY_TABLE_SETTING, str(DEFAULT_TINY_TABLE_BYTES))
    )
    return estimate_size_bytes(df) <= max(
        tiny_table_bytes,
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold(),
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if it passes ``fits_broadcast``; otherwise leave it to a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df) else df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, which serves as a proxy for cluster size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(df: DataFrame, row_count: int) -> int:
    """Return the number of tasks needed to hold ``row_count`` rows in memory: either one, or at least one per core.

    Adaptive query execution sizes partitions by compressed bytes, a poor predictor of sort or aggregation memory.
    """
    spark = df.sparkSession
    min_tasks = math.ceil(
        row_count
        / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
    )
    return max(min_tasks, spark.sparkContext.defaultParallelism) if min_tasks > 1 else 1


def partition_by_range(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Range-partition ``df`` by ``keys`` into enough partitions for ``row_count`` rows."""
    num_tasks = compute_task_count(df, row_count)
    return (
        df.repartitionByRange(num_tasks, *keys)
        if num_tasks > 1
        else df.repartitionByRange(*keys)
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Return the same rows as ``df.where(condition)``, but prevent predicate pushdown.

    Catalyst pushes a filter below its upstream projections and inlines their expressions at every column
    reference. After a parsing step, that parses each cell several times, in a generated method too large
    for the JVM to compile. An explode that yields zero or one rows is not pushed down.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")
