"""Build word shingle sets and PartEnum signatures. Any two similar sets are guaranteed to share signatures.

Based on Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006). Similar sets have
similar sizes and differ in few shingles. The shingle hash space is partitioned into *parts*, and each
part into three *cells*. Each pair of cells in a part yields a signature: a hash of the set's shingles
in those cells. One differing shingle changes two of a part's signatures and a second is needed to change
the third, so with enough parts some signatures still match.

Three optimizations reduce the number of candidate pairs without introducing false negatives:

- Size filtering: sets are bucketed into power-of-two size *bands*, each with its own partitioning. A pair
  is matched in the band of its smaller set.
- Prefix filtering: all sets order signatures the same way, those covering two or more shingles first. A set
  emits only enough that changing them all would take more differences than a similar set can have. Nearly
  empty signatures, which collide across unrelated sets, are therefore rarely emitted.
- Count filtering: the prefix is extended slightly, so that a similar pair shares at least ``2 * quorum - 1``
  signatures, while pairs that only have a boilerplate phrase in common share fewer than ``quorum``.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cytolake.llm.arrays import (
    run_start_mask,
    combine_hashes,
    counts_to_group_ids,
    ngram_hashes,
    counts_to_offsets,
    concat_ranges,
    split_words,
)

CELLS_PER_PART = 3
# A band's quorum increases by one per this many shingles in its minimum set size.
SHINGLES_PER_VOTE = 32
# Fraction of extra parts beyond the minimum, which lets sets skip their nearly empty signatures.
EXTRA_PARTS_RATIO = 0.1


class ShingleSets(NamedTuple):
    """A batch of shingle hash sets, stored as a flat array with the size of each set."""

    sizes: np.ndarray
    shingles: np.ndarray


class Signatures(NamedTuple):
    """Signature hashes, each with the index of its set and the quorum (minimum shared signatures) of its band."""

    values: np.ndarray
    owners: np.ndarray
    quorums: np.ndarray


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Hash each text's distinct ``shingle_size``-word shingles. A shorter text yields one shingle, or none if it has no words."""
    words = split_words(texts)
    pad_counts = np.where(
        words.counts > 0, np.maximum(shingle_size - words.counts, 0), 0
    )
    padded_hashes = np.insert(words.hashes, np.repeat(words.offsets[1:], pad_counts), 0)
    shingle_counts = np.maximum(words.counts + pad_counts - shingle_size + 1, 0)
    shingles = ngram_hashes(padded_hashes, shingle_size)[
        concat_ranges(counts_to_offsets(words.counts + pad_counts)[:-1], shingle_counts)
    ]
    offsets = counts_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][shingle_counts > 0]] = True
    return ShingleSets(
        np.diff(counts_to_offsets(distinct_mask)[offsets]), shingles[distinct_mask]
    )


def compute_signatures(sets: ShingleSets, threshold: Fraction) -> Signatures:
    """Compute each set's signatures for every band in which it could match a set at Jaccard similarity ``threshold``."""
    set_ids, bands = _assign_size_bands(sets.sizes, threshold)
    sizes = sets.sizes[set_ids]
    band_max_sizes = 2 ** (bands + 1) - 1
    quorums = 1 + 2**bands // SHINGLES_PER_VOTE
    margins = 2 * quorums - 1
    part_counts = np.ceil(
        (_max_hamming_distance(band_max_sizes, threshold) + margins)
        * (1 + EXTRA_PARTS_RATIO)
        / 2
    ).astype(np.int64)

    shingles = sets.shingles[
        concat_ranges(counts_to_offsets(sets.sizes)[set_ids], sizes)
    ]
    hash_sums, shingle_counts = _leave_one_out_cell_sums(shingles, sizes, part_counts)
    prefix_indices = _select_signature_prefix(
        shingle_counts,
        part_counts,
        _max_hamming_distance(np.minimum(sizes, band_max_sizes), threshold) + margins,
    )
    set_band_ids = counts_to_group_ids(CELLS_PER_PART * part_counts)[prefix_indices]
    slot_ids = (
        (bands[set_band_ids] << 40)
        + prefix_indices
        - CELLS_PER_PART * counts_to_offsets(part_counts)[set_band_ids]
    )
    return Signatures(
        combine_hashes(slot_ids, hash_sums.ravel()[prefix_indices]),
        set_ids[set_band_ids],
        quorums[set_band_ids],
    )


def _assign_size_bands(
    sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each non-empty set's index with every band from that of its smallest possible match up to its own."""
    non_empty = np.flatnonzero(sizes)
    min_match_sizes = -(
        -sizes[non_empty] * threshold.numerator // threshold.denominator
    )
    min_bands, max_bands = (
        np.frexp(size)[1].astype(np.int64) - 1
        for size in (min_match_sizes, sizes[non_empty])
    )
    return np.repeat(non_empty, max_bands - min_bands + 1), concat_ranges(
        min_bands, max_bands - min_bands + 1
    )


def _max_hamming_distance(smaller_size: np.ndarray, threshold: Fraction) -> np.ndarray:
    return (
        smaller_size
        * (threshold.denominator - threshold.numerator)
        // threshold.numerator
    )


def _leave_one_out_cell_sums(
    shingles: np.ndarray, sizes: np.ndarray, part_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each cell of each part, return the hash sum and count of the shingles in the other two cells."""
    cell_counts = CELLS_PER_PART * part_counts
    cell_offsets = counts_to_offsets(cell_counts)
    cell_ids = (
        (shingles >> 33).view(np.int64) * np.repeat(cell_counts, sizes) >> 31
    ) + np.repeat(cell_offsets[:-1], sizes)
    sums = np.zeros(cell_offsets[-1], np.uint64)
    np.add.at(sums, cell_ids, shingles)
    sums = sums.reshape(-1, CELLS_PER_PART)
    counts = np.bincount(cell_ids, minlength=cell_offsets[-1]).reshape(
        -1, CELLS_PER_PART
    )
    return (
        sums[:, [1, 2, 0]] + sums[:, [2, 0, 1]],
        counts[:, [1, 2, 0]] + counts[:, [2, 0, 1]],
    )


def _select_signature_prefix(
    shingle_counts: np.ndarray, part_counts: np.ndarray, required_distance: np.ndarray
) -> np.ndarray:
    """Return the indices of each set's top-ranked signatures, enough that changing all takes ``required_distance`` differences.

    Of a part's three signatures, the first and last in rank each add one to that distance.
    """
    tiers = (2 - np.minimum(shingle_counts, 2)).astype(np.int8)
    a, b, c = tiers.T
    rank_in_part = np.stack(
        [(b < a) * 1 + (c < a), (a <= b) * 1 + (c < b), (a <= c) * 1 + (b <= c)], axis=1
    )
    set_band_ids = counts_to_group_ids(CELLS_PER_PART * part_counts)
    order = np.argsort(
        (3 * set_band_ids + tiers.ravel()).astype(
            np.min_scalar_type(3 * len(part_counts))
        ),
        kind="stable",
    )
    cumulative_distance = counts_to_offsets((rank_in_part != 1).ravel()[order])[:-1]
    return order[
        cumulative_distance
        < (2 * counts_to_offsets(part_counts)[:-1] + required_distance)[set_band_ids]
    ]
