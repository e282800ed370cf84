"""Parse raw text cells into nulls, numbers and ids."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers written by spreadsheets and statistics packages. Lowercase `none` is a valid value.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def null_if_missing(cell: Column) -> Column:
    """Return the cell's untrimmed text, or null if it is a missing-value marker."""
    return F.when(~cell.isin(*MISSING_MARKERS), cell)


def parse_number(cell: Column) -> Column:
    """Parse the cell as a finite decimal number, returning null if it is invalid.

    Spark's cast validates the order of sign, digits, decimal point and exponent. It also accepts
    ``7f``, ``inf`` and hexadecimal, so a regex restricts the allowed characters first.
    """
    number = F.when(cell.rlike(r"\A[0-9.eE+\- \t]++\z"), cell.try_cast("double"))
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def parse_id(name: Column, prefix: str) -> Column:
    """Remove every occurrence of ``prefix`` and parse the rest as a 64-bit integer, returning null if it is invalid."""
    matches_pattern = name.rlike(rf"\A(?:{re.escape(prefix)}|[0-9+\- \t]++)++\z")
    return F.when(matches_pattern, F.replace(name, F.lit(prefix)).try_cast("bigint"))


def is_integral(number: Column) -> Column:
    """Check whether a double can be cast losslessly to a 64-bit integer."""
    return (F.rint(number) == number) & (number >= -(2.0**63)) & (number < 2.0**63)
