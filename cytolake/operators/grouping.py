"""Aggregation over high-cardinality keys that may be skewed by a few hot keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.operators.joins import compute_hot_key_salts
from cytolake.operators.tuning import compute_task_count


def aggregate_in_partitions(
    df: DataFrame,
    estimated_rows: int,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute ``aggregate(df)`` in bounded memory. The aggregation must not combine rows with different ``keys``.

    Map-side aggregation of rare keys saves little and needs a hash table as large as the task's input, so those
    rows are first split into small partitions, sized from ``estimated_rows``. Only hot keys are aggregated before
    the shuffle, to avoid skewed partitions. ``df`` is scanned up to three times.
    """
    num_tasks = compute_task_count(df, estimated_rows)
    if num_tasks == 1:
        return aggregate(df)
    hot_key_hashes = list(compute_hot_key_salts(df, keys))
    if not hot_key_hashes:
        return aggregate(df.repartition(num_tasks, *keys))
    is_hot = F.xxhash64(*keys).isin(hot_key_hashes)
    return aggregate(df.filter(~is_hot).repartition(num_tasks, *keys)).union(
        aggregate(df.filter(is_hot))
    )
