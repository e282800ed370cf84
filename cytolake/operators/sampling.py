"""Reproducible random sampling of subjects."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from cytolake.operators.numbering import (
    order_randomly,
    compute_slice_offsets,
    with_row_numbers,
)


def draw_stratified_sample(
    subjects: DataFrame, strata: Sequence[str], fraction: Fraction, seed: int
) -> DataFrame:
    """Sample exactly ``fraction`` of each stratum, rounded up, adding ``draw_no`` and ``stratum_size``.

    The sample is the first rows of a seeded random ordering. It is independent of the physical row
    layout, and only the slices of that ordering that start within the quota are sorted.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    order = order_randomly("subject_id", seed)
    quota = f"(group_rows * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator}"
    slice_offsets = compute_slice_offsets(subjects, strata, order).filter(
        f"rows_before < {quota}"
    )
    sampled_df = with_row_numbers(subjects, strata, order, slice_offsets).filter(
        f"row_no <= {quota}"
    )
    return sampled_df.withColumnsRenamed(
        {"row_no": "draw_no", "group_rows": "stratum_size"}
    )
