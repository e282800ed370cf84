"""Parsing of raw text lines into typed rows, and validation of which rows can be loaded."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytolake.functions.cells import (
    is_integral,
    parse_id,
    parse_number,
    null_if_missing,
)
from cytolake.functions.predicates import all_of
from cytolake.operators.tuning import filter_without_pushdown
from cytolake.schema import (
    ENTITIES,
    FLAT_COLUMNS,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    INTEGER_COLUMNS,
)
from cytolake.sources.scratch import StageFn

# Columns that determine whether a line can be loaded.
_LOADABILITY_COLUMNS = (*(entity.key for entity in ENTITIES), *INTEGER_COLUMNS)


def nullify_missing_markers(
    flat_df: DataFrame, columns: Sequence[str] = FLAT_COLUMNS
) -> DataFrame:
    """Replace missing-value markers in ``columns`` with null, leaving all other text unchanged."""
    return flat_df.withColumns(
        {column: null_if_missing(F.col(column)) for column in columns}
    )


def coerce_numbers(
    flat_df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Parse ``columns`` as doubles. Non-numeric values become null, and no rows are dropped."""
    return flat_df.withColumns(
        {column: parse_number(F.col(column)) for column in columns}
    )


def clean_flat_input(flat_df: DataFrame) -> DataFrame:
    """Parse flat input into typed columns without dropping any rows.

    Each of ``project``, ``subject`` and ``sample`` is replaced by a ``_name`` and an ``_id`` column.
    Age, time and the counts become doubles. Other columns pass through, and a ``loadable`` flag is added.
    """
    typed_df = flat_df.withColumns(dict(_build_typed_columns())).drop(
        *(entity.name for entity in ENTITIES)
    )
    return typed_df.withColumn("loadable", _is_loadable(F.col))


def filter_loadable(cleaned_df: DataFrame) -> DataFrame:
    """Filter the output of ``clean_flat_input`` to loadable rows and cast them to the store's column types."""
    loadable_df = filter_without_pushdown(cleaned_df, F.col("loadable")).drop(
        "loadable"
    )
    return loadable_df.withColumns(
        {column: F.col(column).try_cast("bigint") for column in INTEGER_COLUMNS}
    )


def get_loadable_rows(flat_df: DataFrame) -> DataFrame:
    """Return the lines that pass validation as typed rows."""
    return filter_loadable(clean_flat_input(flat_df))


def get_rejected_lines(flat_df: DataFrame) -> DataFrame:
    """Return the lines that fail validation, with their raw values unchanged."""
    parsed_columns = {
        f"_parsed_{name}": _build_typed_columns()[name] for name in _LOADABILITY_COLUMNS
    }
    is_rejected = ~_is_loadable(lambda name: F.col(f"_parsed_{name}"))
    return filter_without_pushdown(
        flat_df.withColumns(parsed_columns), is_rejected
    ).drop(*parsed_columns)


def split_loadable_and_rejected(
    flat_df: DataFrame, columns: Sequence[str], stage_fn: StageFn
) -> tuple[DataFrame, DataFrame]:
    """Return ``columns`` of the loadable rows, and the raw rejected lines, from one pass materialised by ``stage_fn``."""
    cleaned_df = clean_flat_input(flat_df.withColumn("_line", F.struct("*")))
    selected_columns = dict.fromkeys(
        ["src_row", "loadable", *INTEGER_COLUMNS, *columns]
    )
    staged_df = stage_fn(
        cleaned_df.select(
            *selected_columns, F.when(~F.col("loadable"), F.col("_line")).alias("_line")
        )
    )
    return filter_loadable(staged_df.drop("_line")), staged_df.filter(
        "not loadable"
    ).select("_line.*")


def _is_loadable(get_column: Callable[[str], Column]) -> Column:
    """Check that all three ids are non-null and that age and time would not be truncated.

    ``get_column`` resolves a name to its parsed column.
    """
    id_checks = [get_column(entity.key).isNotNull() for entity in ENTITIES]
    integer_checks = [
        F.coalesce(is_integral(get_column(column)), F.lit(True))
        for column in INTEGER_COLUMNS
    ]
    return all_of(id_checks + integer_checks)


@cache
def _build_typed_columns() -> Mapping[str, Column]:
    """Build the parsing expression for each column. Cached so streaming loads don't rebuild them every micro-batch."""
    return {
        **{
            entity.key: parse_id(F.col(entity.name), entity.prefix)
            for entity in ENTITIES
        },
        **{entity.label: null_if_missing(F.col(entity.name)) for entity in ENTITIES},
        **{column: null_if_missing(F.col(column)) for column in TEXT_COLUMNS},
        **{column: parse_number(F.col(column)) for column in NUMERIC_COLUMNS},
    }
