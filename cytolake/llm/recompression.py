"""Compute an *anchor* symbol for every sliding window of words using recompression.

Recompression (Jeż, "Recompression: A Simple and Powerful Technique for Word Equations", 2016) shortens a
sequence in rounds. Run compression replaces each run of a repeated symbol with a new symbol. Pair compression
partitions the symbols into left and right sets, and replaces each adjacent left-right pair with a new symbol.

Here a new symbol's ``name`` is a hash of the symbols it replaces, and one bit of that hash selects its side.
All tasks therefore produce the same hashes without a shared dictionary, and no shuffle is needed between rounds.

Whether a symbol is created depends only on a few surrounding words, its *context*. The symbols whose
contexts lie inside a window are therefore the same wherever that window occurs. The highest-ranked one is
the window's anchor: identical windows have identical anchors, and adjacent windows usually share one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cytolake.llm.arrays import run_start_mask, combine_hashes

PAIR_ROUNDS_PER_RUN_ROUND = 5
# Up to this fraction of the window size, longer symbols rank higher because they repeat less often by chance.
# Beyond it, narrower contexts rank higher because they fit in more windows.
TARGET_SYMBOL_LENGTH_RATIO = 0.2
# Approximate fraction of symbols remaining after a pair compression round.
_SHRINK_FACTOR = 0.75
# A symbol's rank is bit-packed, from high to low: length, window count, some hash bits and occurrence id.
_FIELD_BITS, _NUMBER_BITS = 10, 33
MAX_WINDOW = 2**_FIELD_BITS - 1


class _Symbols(NamedTuple):
    """Symbol hashes (``name``), their ``length`` in words, and the ``first`` and ``last`` word index of their context."""

    name: np.ndarray
    length: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def take(self, indices: np.ndarray) -> _Symbols:
        return _Symbols(*(field[indices] for field in self))


class Anchors(NamedTuple):
    """The anchor hash (``name``) and its occurrence id (``number``) for the window starting at each word."""

    name: np.ndarray
    number: np.ndarray


def compute_anchors(word_hashes: np.ndarray, window: int) -> Anchors:
    """Return the anchor of every window, falling back to its first word if no symbol's context fits inside it.

    ``word_hashes`` may concatenate several texts. Anchors of windows that cross a text boundary are meaningless.
    """
    rounds = [
        symbols.take(np.flatnonzero(symbols.last - symbols.first < window))
        for symbols in _iter_compression_rounds(word_hashes, window)
    ]
    candidates = _Symbols(*map(np.concatenate, zip(*rounds, strict=True)))
    rank = np.minimum(
        candidates.length, math.ceil(TARGET_SYMBOL_LENGTH_RATIO * window)
    ).astype(np.int64)
    rank = rank << _FIELD_BITS | window - (candidates.last - candidates.first)
    rank = rank << _FIELD_BITS | (candidates.name >> 64 - _FIELD_BITS).view(np.int64)
    rank = rank << _NUMBER_BITS | len(word_hashes) + np.arange(len(rank))
    best_rank = _max_over_ranges(
        len(word_hashes),
        np.maximum(candidates.last - window + 1, 0),
        candidates.first + 1,
        rank,
    )
    occurrence_ids = np.where(
        best_rank > 0, best_rank & (2**_NUMBER_BITS - 1), np.arange(len(word_hashes))
    )
    return Anchors(
        np.concatenate([word_hashes, candidates.name])[occurrence_ids], occurrence_ids
    )


def _iter_compression_rounds(
    word_hashes: np.ndarray, window: int
) -> Iterator[_Symbols]:
    """Yield the symbols created in each round, until a window is compressed to about four symbols."""
    # Pad both ends with sentinels positioned outside every window, so symbols that depend on them are never anchors.
    positions = np.arange(-1, len(word_hashes) + 1, dtype=np.int32)
    positions[[0, -1]] += [-window, window]
    symbols = _Symbols(
        np.pad(word_hashes, 1), np.ones_like(positions), positions, positions
    )
    for round_index in range(max(1, round(math.log(4 / window, _SHRINK_FACTOR)))):
        if round_index % PAIR_ROUNDS_PER_RUN_ROUND == 0:
            symbols, merged_indices = _compress_runs(symbols)
            yield symbols.take(merged_indices)
        symbols, merged_indices = _compress_pairs(symbols, side_bit=round_index)
        yield symbols.take(merged_indices)


def _compress_runs(symbols: _Symbols) -> tuple[_Symbols, np.ndarray]:
    """Merge runs of a repeated symbol. Both neighbours are added to a run's context, since they determine where it ends."""
    starts = np.flatnonzero(run_start_mask(symbols.name))
    run_lengths = np.diff(starts, append=len(symbols.name))
    merged_indices = np.flatnonzero(run_lengths > 1)
    hashes = symbols.name[starts]
    lengths = symbols.length[starts]
    hashes[merged_indices] = combine_hashes(
        run_lengths[merged_indices], hashes[merged_indices]
    )
    lengths[merged_indices] *= run_lengths[merged_indices]
    context_first = symbols.first.take(starts - 1, mode="clip")
    context_last = symbols.last.take(starts + run_lengths, mode="clip")
    return _Symbols(hashes, lengths, context_first, context_last), merged_indices


def _compress_pairs(symbols: _Symbols, side_bit: int) -> tuple[_Symbols, np.ndarray]:
    """Merge left-right pairs. A left symbol's context extends to the next symbol, and a right symbol's to the previous one."""
    is_left = symbols.name & np.uint64(1 << side_bit) != 0
    is_pair_end = np.zeros(len(is_left) + 1, bool)
    is_pair_end[1:-1] = is_left[:-1] & ~is_left[1:]
    starts = np.flatnonzero(~is_pair_end[:-1])
    merged_indices = np.flatnonzero(is_pair_end[1:][starts])
    hashes = symbols.name[starts]
    lengths = symbols.length[starts]
    looks_ahead = is_left[starts]
    right_indices = starts[merged_indices] + 1
    hashes[merged_indices] = combine_hashes(
        hashes[merged_indices], symbols.name[right_indices]
    )
    lengths[merged_indices] += symbols.length[right_indices]
    context_first = symbols.first.take(starts - ~looks_ahead, mode="clip")
    context_last = symbols.last.take(starts + looks_ahead, mode="clip")
    return _Symbols(hashes, lengths, context_first, context_last), merged_indices


def _max_over_ranges(
    size: int, starts: np.ndarray, ends: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """For each of ``size`` positions, return the maximum value of the ranges that cover it, or 0 if there are none.

    Uses a reverse sparse table: each range updates two overlapping power-of-two blocks, which are then pushed down.
    """
    levels = np.frexp(ends - starts)[1] - 1
    max_values = np.zeros(size, np.int64)
    for level in range(levels.max(initial=0), -1, -1):
        width = 2**level
        max_values[width:] = np.maximum(max_values[width:], max_values[:-width])
        range_indices = np.flatnonzero(levels == level)
        np.maximum.at(
            max_values, starts[range_indices].astype(np.int64), values[range_indices]
        )
        np.maximum.at(
            max_values,
            ends[range_indices].astype(np.int64) - width,
            values[range_indices],
        )
    return max_values
