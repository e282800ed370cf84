"""Distributed row numbering for groups that are too large for one task.

``row_number`` over a window sends each group to a single task. This module instead splits a group
into *slices*, which are contiguous ranges of its sort order. A running sum of the slice counts gives
each slice's row offset, so a window partition only ever holds the rows of one slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytolake.operators.joins import join_matching_nulls
from cytolake.operators.tuning import estimate_size_bytes
from cytolake.sources.scratch import stage

ID_BITS_PER_SLICE = 12
HASH_SLICE_BITS = 14
# A single task can sum a group's slice counts if there are at most 2^20 slices, or if all counts fit in WINDOW_BYTES.
WINDOW_BITS = 20
WINDOW_BYTES = 8 * 2**20


@dataclass(frozen=True)
class SlicedOrder:
    """A total ordering of rows, with a ``slice`` id of ``slice_bits`` bits that is non-decreasing in that order."""

    sort_keys: Sequence[Column]
    slice: Column
    slice_bits: int


def order_by_id(column: str) -> SlicedOrder:
    """Order by a unique integer column, ascending. A slice has at most 4,096 rows for any id distribution."""
    return SlicedOrder(
        [F.col(column)], F.shiftright(column, ID_BITS_PER_SLICE), 64 - ID_BITS_PER_SLICE
    )


def order_randomly(column: str, seed: int) -> SlicedOrder:
    """Order by a seeded hash of a unique column, giving a reproducible random order in 16,384 nearly equal slices."""
    seeded_hash = F.xxhash64(F.lit(seed), column)
    return SlicedOrder(
        [seeded_hash, F.col(column)],
        F.shiftright(seeded_hash, 64 - HASH_SLICE_BITS),
        HASH_SLICE_BITS,
    )


def compute_slice_offsets(
    df: DataFrame, keys: Sequence[str], order: SlicedOrder
) -> DataFrame:
    """Compute the size (``slice_rows``), offset (``rows_before``) and group size (``group_rows``) per group and slice."""
    slice_counts = df.groupBy(*keys, order.slice.alias("slice")).agg(
        F.count("*").alias("slice_rows")
    )
    return _with_slice_offsets(slice_counts, keys, order.slice_bits)


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: SlicedOrder,
    slice_offsets: DataFrame | None = None,
) -> DataFrame:
    """Add ``row_no``, the 1-based row number within each group in the given order.

    ``slice_offsets`` may be a subset of the output of ``compute_slice_offsets``. Only the rows in those slices
    are then sorted and returned, still numbered within their whole group, and with any extra slice columns.
    """
    slice_offsets = (
        compute_slice_offsets(df, keys, order)
        if slice_offsets is None
        else slice_offsets
    )
    with_offsets = join_matching_nulls(
        df.withColumn("slice", order.slice), slice_offsets, [*keys, "slice"]
    )
    row_no_in_slice = F.row_number().over(
        Window.partitionBy(*keys, "slice").orderBy(*order.sort_keys)
    )
    return with_offsets.withColumn(
        "row_no", F.col("rows_before") + row_no_in_slice
    ).drop("slice", "slice_rows", "rows_before")


def with_global_row_numbers(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``row_no``, the 1-based row number across all rows. ``order`` can be any columns but must have no ties.

    The slices are the range partitions of a distributed sort. Their boundaries come from a random
    sample, so the sorted rows are materialized before they are counted.
    """
    position_columns = {
        "slice": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    sorted_rows = stage(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(position_columns)
    )
    slice_counts = sorted_rows.groupBy("slice").agg(
        F.count("*").alias("slice_rows"), F.min("place").alias("first_place")
    )
    # Safe to broadcast: there is one small row per shuffle partition, regardless of table size.
    with_offsets = sorted_rows.join(
        F.broadcast(_with_running_sum(slice_counts, [])), "slice"
    )
    return with_offsets.select(
        *df.columns, F.expr("rows_before + place - first_place + 1").alias("row_no")
    )


def _with_slice_offsets(
    slice_counts: DataFrame, keys: Sequence[str], slice_bits: int
) -> DataFrame:
    """Add ``rows_before`` and ``group_rows`` to the slice counts.

    Sparse ids can produce one slice per row. If there are too many slices for one task, they are
    grouped into blocks and summed recursively.
    """
    if slice_bits <= WINDOW_BITS:
        return _with_running_sum(slice_counts, keys)
    slice_counts = stage(slice_counts)
    if estimate_size_bytes(slice_counts) <= WINDOW_BYTES:
        return _with_running_sum(slice_counts, keys)
    slice_counts = slice_counts.withColumn("block", F.shiftright("slice", WINDOW_BITS))
    blocks = slice_counts.groupBy(*keys, F.col("block").alias("slice")).agg(
        F.sum("slice_rows").alias("slice_rows")
    )
    blocks = _with_slice_offsets(blocks, keys, slice_bits - WINDOW_BITS)
    blocks = blocks.selectExpr(
        *keys, "slice as block", "rows_before as before_block", "group_rows"
    )
    with_offsets = join_matching_nulls(
        _with_running_sum(slice_counts, [*keys, "block"]).drop("group_rows"),
        blocks,
        [*keys, "block"],
    )
    return with_offsets.withColumn(
        "rows_before", F.expr("before_block + rows_before")
    ).drop("block", "before_block")


def _with_running_sum(slice_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    total = F.sum("slice_rows")
    return slice_counts.withColumns(
        {
            "rows_before": total.over(group_window.orderBy("slice"))
            - F.col("slice_rows"),
            "group_rows": total.over(group_window),
        }
    )
