"""Distributed blocked Bloom filters, represented as tables.

Each hash sets four bits of one 64-bit block, one in each 16-bit lane (Putze, Sanders and Singler, "Cache-,
Hash- and Space-Efficient Bloom Filters", 2007). A filter of any size is therefore a table with ``block`` and
``bits`` columns, which can be merged, stored and joined like any other table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.llm.arrays import (
    run_start_mask,
    to_list_array,
    concat_ranges,
    iter_text_chunks,
)

_LANE_SHIFTS = (0, 16, 32, 48)
# Number of blocks per page. Each page is merged by a single task.
PAGE_BLOCKS = 2**17
# A task merges its partial filters once it has buffered this many blocks.
MERGE_BLOCKS = 2**20


@dataclass(frozen=True)
class BloomShape:
    """The size of a filter, and the mapping from a hash to its block index and bit mask."""

    blocks: int

    def block(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 16).view(np.int64) % self.blocks

    @staticmethod
    def bits(hashes: np.ndarray) -> np.ndarray:
        signed = hashes.view(np.int64)
        return sum(
            np.int64(1) << (((signed >> (shift // 4)) & 15) + shift)
            for shift in _LANE_SHIFTS
        )


def build_dense_filter(df: DataFrame, hash_col: str, shape: BloomShape) -> np.ndarray:
    """Build a Bloom filter over ``hash_col`` as a dense array of ``shape.blocks`` integers, regardless of row count."""

    def locate_bits(column: pa.Array) -> pa.Array:
        hashes = column.to_numpy().view(np.uint64)
        return pa.record_batch(
            {"block": shape.block(hashes), "bits": shape.bits(hashes)}
        ).to_struct_array()

    positions_df = df.select(
        F.arrow_udf(locate_bits, "block bigint, bits bigint")(hash_col).alias("place")
    )
    sparse_filter = (
        positions_df.groupBy("place.block")
        .agg(F.bit_or("place.bits").alias("bits"))
        .toArrow()
    )
    blocks = np.zeros(shape.blocks, np.int64)
    blocks[sparse_filter["block"].to_numpy()] = sparse_filter["bits"].to_numpy()
    return blocks


class _FilterPair(NamedTuple):
    """Sparse blocks of two filters: the bits set at least ``once`` and the bits set at least ``twice``."""

    block: np.ndarray
    once: np.ndarray
    twice: np.ndarray


def build_duplicate_filter(
    docs: DataFrame, hash_fn: Callable[[pa.Array], np.ndarray], shape: BloomShape
) -> DataFrame:
    """Build a Bloom filter of the hashes that occur at least twice in ``hash_fn(text)`` across all documents.

    Each task builds a seen-once and a seen-twice filter from its own partition. The partial filters are merged
    page by page, so no machine ever holds a full filter, and only the seen-twice filter is returned.
    """

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk_hashes = (hash_fn(chunk["text"]) for chunk in iter_text_chunks(batches))
        partials = (
            _FilterPair(shape.block(h), shape.bits(h), np.zeros(len(h), np.int64))
            for h in chunk_hashes
        )
        for buffered in _batch_filter_pairs(partials):
            pair = _merge(buffered)
            pages, sizes = np.unique(pair.block // PAGE_BLOCKS, return_counts=True)
            yield pa.record_batch(
                [pages, *(to_list_array(sizes, field) for field in pair)],
                ["page", *_FilterPair._fields],
            )

    def merge_page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = (
            _FilterPair(
                *(batch[field].flatten().to_numpy() for field in _FilterPair._fields)
            )
            for batch in batches
        )
        page = _FilterPair(*np.zeros((3, 0), np.int64))
        for buffered in _batch_filter_pairs(partials):
            page = _merge([page, *buffered])
        can_match = np.all(
            [(page.twice >> shift) & 0xFFFF for shift in _LANE_SHIFTS], axis=0
        )
        yield pa.record_batch(
            {"block": page.block[can_match], "bits": page.twice[can_match]}
        )

    schema = "page bigint, block array<bigint>, once array<bigint>, twice array<bigint>"
    pages = docs.select("text").mapInArrow(build_partial_filters, schema)
    return pages.groupBy("page").applyInArrow(merge_page, "block bigint, bits bigint")


def _batch_filter_pairs(pairs: Iterable[_FilterPair]) -> Iterator[list[_FilterPair]]:
    buffered, num_blocks = [], 0
    for pair in pairs:
        buffered.append(pair)
        num_blocks += len(pair.block)
        if num_blocks >= MERGE_BLOCKS:
            yield buffered
            buffered, num_blocks = [], 0
    if num_blocks:
        yield buffered


def _merge(pairs: list[_FilterPair]) -> _FilterPair:
    """Merge partial filters by pairwise reduction, halving the number of entries per block on each pass.

    A bit counts as set twice if it was set twice in either entry, or once in both.
    """
    block, once, twice = (np.concatenate(field) for field in zip(*pairs, strict=True))
    order = np.argsort(block)
    block = block[order]
    once = once[order]
    twice = twice[order]
    while not (is_first := run_start_mask(block)).all():
        is_left = (
            concat_ranges(0, np.diff(np.flatnonzero(is_first), append=len(block))) % 2
            == 0
        )
        right_idx = np.flatnonzero(~is_left)
        twice[right_idx - 1] |= twice[right_idx] | (
            once[right_idx - 1] & once[right_idx]
        )
        once[right_idx - 1] |= once[right_idx]
        block = block[is_left]
        once = once[is_left]
        twice = twice[is_left]
    return _FilterPair(block, once, twice)
