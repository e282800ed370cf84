"""Stateful deduplication of a stream by key across micro-batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(
    stream: DataFrame, key: str, columns: Sequence[str], order_col: str = "src_row"
) -> DataFrame:
    """Emit each ``key`` once, with the ``columns`` of its first row, in the micro-batch where it first occurs.

    ``dropDuplicates`` would keep an arbitrary row from the batch. This aggregation, run in update
    mode, keeps the row with the lowest ``order_col``, and partial aggregation reduces hot keys before
    the shuffle. A key is new if all its rows have the same batch timestamp. Spark records that
    timestamp in the checkpoint, so a replayed batch emits the same rows.

    Duplicates can arrive at any time, so there is no watermark and the state holds one entry per key.
    """
    state_df = (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(key)
        .agg(
            F.min_by(F.struct(*columns), order_col).alias("first"),
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
        )
    )
    return state_df.filter("first_seen = last_seen").select(key, "first.*")
