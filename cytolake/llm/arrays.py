"""Vectorised building blocks for tasks: ragged arrays, 64-bit hashes and the words of Arrow texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = " \t\n\v\f\r"
# Tasks work on about this much text at a time, which bounds their memory and keeps arrays in the CPU's cache.
CHUNK_BYTES = 2**19

# The increment and the two multipliers of SplitMix64.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several consecutive groups starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count says, one range after the other."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """For each element of several consecutive groups, the number of its group."""
    return np.repeat(np.arange(len(counts)), counts)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first or differs from the one before."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def range_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each of ``size`` places lies in any of the ranges, which may overlap."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(depth[:size]) > 0


def to_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Consecutive groups of ``values`` as an Arrow list each."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def list_lengths(column: pa.Array) -> np.ndarray:
    """The length of each list; 0 for null."""
    return pc.list_value_length(column).fill_null(0).to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit numbers."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of each ordered pair of 64-bit numbers."""
    return mix64(left.view(np.uint64) * _GOLDEN_GAMMA + right.view(np.uint64))


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive values, built by doubling the width."""
    width = 1
    while width < length:
        step = min(width, length - width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        width += step
    return hashes


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of ``data``: the sum over its 8-byte blocks, each hashed with its distance to the end."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def block_hashes(places: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return combine_hashes(
            remaining, blocks[places] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )

    lengths = ends - starts
    hashes = block_hashes(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    span = np.repeat(long, further)
    skipped = 8 * concat_ranges(1, further)
    np.add.at(
        hashes, span, block_hashes(starts[span] + skipped, lengths[span] - skipped)
    )
    return hashes


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of all texts in a row, and the offsets that delimit them. Null counts as empty."""
    _, offsets, data = (plain := texts.cast(pa.large_binary()).fill_null(b"")).buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        plain.offset : plain.offset + len(plain) + 1
    ]
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def from_utf8_buffer(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``utf8``, without a copy."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


class TokenizedTexts(NamedTuple):
    """The words of several texts. Text ``i`` has the words from ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    byte_starts: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_words(texts: pa.Array, separators: str = WHITE_SPACE) -> TokenizedTexts:
    """The longest runs of characters other than the ASCII ``separators``. A null text has none."""
    data, bounds = to_utf8_buffer(texts)
    inside = np.frombuffer(
        data.translate(bytes(chr(code) not in separators for code in range(256))), bool
    )
    joined_to_last = np.zeros(len(data) + 1, bool)
    joined_to_last[1:-1] = inside[1:] & inside[:-1]
    joined_to_last[bounds] = False
    starts = np.flatnonzero(inside & ~joined_to_last[:-1])
    ends = np.flatnonzero(inside & ~joined_to_last[1:]) + 1
    return TokenizedTexts(
        np.searchsorted(starts, bounds), starts, span_hashes(data, starts, ends)
    )


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive rows with about ``chunk_bytes`` of text. A text is never cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    firsts = np.flatnonzero(
        run_start_mask(counts_to_offsets(sizes)[:-1] // chunk_bytes)
    )
    return (
        slice(start, end) for start, end in pairwise([*firsts.tolist(), len(texts)])
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in chunks, by the size of their ``text``."""
    return (
        batch[rows]
        for batch in batches
        for rows in chunk_slices(batch["text"], chunk_bytes)
    )


def apply_in_chunks(
    function: Callable[..., pa.Array],
    texts: pa.Array,
    *others: pa.Array,
    chunk_bytes: int = CHUNK_BYTES,
) -> pa.Array:
    """``function(texts, *others)``, computed a chunk of rows at a time."""
    columns = (texts, *others)
    parts = [
        function(*(column[rows] for column in columns))
        for rows in chunk_slices(texts, chunk_bytes)
    ]
    return pa.concat_arrays(parts)
