"""Totals, percentages and rounding for cell counts.

Published percentages have two decimal places. Statistics are computed on integer *hundredths* stored as
doubles: sums, differences and quartiles of integers are exact, so ties are preserved and results
don't depend on partitioning. Values are divided by 100 only in the final step.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from cytolake.schema import POPULATIONS


def total_count(populations: Sequence[str] = POPULATIONS) -> Column:
    """Sum the population count columns, returning null if any of them is null."""
    return reduce(add, map(F.col, populations))


def percent_of_total(count: Column, total: Column) -> Column:
    """Return ``count`` as an unrounded percentage of ``total``, or null if the total is null or zero."""
    return F.try_divide(count * 100.0, total)


def hundredths(value: Column) -> Column:
    """Convert ``value`` to integer hundredths, rounding the scaled double half to even."""
    return F.rint(value * 100.0)


def round2(value: Column) -> Column:
    """Round ``value`` to two decimal places, matching NumPy: 0.125 becomes 0.12 and 0.545 becomes 0.55.

    Spark's ``round`` and ``bround`` use the decimal representation, and each differs on one of these examples.
    """
    return hundredths(value) / 100.0
