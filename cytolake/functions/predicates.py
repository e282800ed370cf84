"""Optional filter predicates, with related helpers for null labels and custom sort orders."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from enum import Enum
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from cytolake.study import NOT_ASSESSED


class Missing(Enum):
    """Type of the ``MISSING`` sentinel, which matches nulls in filters where ``None`` means "any value"."""

    MISSING = "missing"


MISSING = Missing.MISSING


def equals(column: str, wanted: str | int | Missing | None) -> Column:
    """Build an equality predicate. ``None`` matches every row and ``MISSING`` matches only nulls."""
    if wanted is None:
        return F.lit(True)
    return F.isnull(column) if wanted is MISSING else F.col(column) == wanted


def isin_or_all(column: str, wanted: Sequence[str]) -> Column:
    """Build an IN predicate. An empty list matches every row."""
    return F.col(column).isin(*wanted) if wanted else F.lit(True)


def in_range(column: str, bounds: tuple[int, int] | None) -> Column:
    """Build an inclusive range predicate that excludes nulls. ``None`` matches every row."""
    return F.col(column).between(*bounds) if bounds else F.lit(True)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def fill_nulls(column: str, label: str = NOT_ASSESSED) -> Column:
    """Replace nulls in the column with ``label``."""
    return F.coalesce(column, F.lit(label))


def custom_sort_keys(column: str, preferred_order: Sequence[str | int]) -> list[Column]:
    """Build sort keys that put the values in ``preferred_order`` first, in that order, then the rest ascending."""
    position = F.array_position(F.array(*map(F.lit, preferred_order)), F.col(column))
    return [F.nullif(position, F.lit(0)).asc_nulls_last(), F.asc_nulls_last(column)]
