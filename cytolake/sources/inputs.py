"""Readers for raw input data and the dashboard's saved cohorts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.functions import csv_text
from cytolake.operators.joins import join_lookup
from cytolake.schema import (
    CELL_COUNTS_SCHEMA,
    COHORTS_SCHEMA,
    COUNT_FILES_SCHEMA,
    FLAT_COLUMNS,
)
from cytolake.session import create_small_dataframe
from cytolake.sources.csv_records import read_records
from cytolake.sources.folders import Folder
from cytolake.sources.scratch import HIGH_COMPRESSION_CODEC, stage

# Maximum number of malformed records listed in an error message.
MAX_REPORTED_ERRORS = 10


class MalformedInputError(ValueError):
    """Raised when flat input can't be parsed without dropping or misaligning values. The whole input is rejected."""


def read_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw cell count rows from ``data_dir``, with values as unparsed strings."""
    return spark.read.schema(CELL_COUNTS_SCHEMA).parquet(
        f"{data_dir}/cell_counts.parquet"
    )


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded CSV files from ``data_dir``, one row per file."""
    return spark.read.schema(COUNT_FILES_SCHEMA).parquet(
        f"{data_dir}/count_files.parquet"
    )


def read_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved dashboard cohorts from ``data_dir``."""
    return spark.read.schema(COHORTS_SCHEMA).parquet(f"{data_dir}/cohorts.parquet")


def read_flat_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, as string columns plus ``src_row``.

    Columns are resolved by name, using the first occurrence of a duplicate name. ``src_row`` defines the
    row order: it is the input's own ``src_row`` column if present, otherwise a struct of file and line.

    The whole input is validated eagerly. A record with more fields than the header, an unclosed quote,
    a missing column or mismatched headers raises ``MalformedInputError``.
    Short records are padded with nulls. Large files are split across multiple tasks.
    """
    if hidden_files := _list_hidden_files(spark, path):
        raise MalformedInputError(
            f"Spark cannot read {hidden_files[0]}, as its name starts with a dot or an underscore"
        )
    records_df = read_records(
        spark, path, partial(stage, compression=HIGH_COMPRESSION_CODEC)
    )
    fields = csv_text.fields(F.col("record")).alias("fields")
    first_lines_df = stage(records_df.groupBy("file").agg(F.min("line").alias("line")))
    header_records_df = join_lookup(
        records_df, first_lines_df, ["file", "line"], "left_semi", spread_by="line"
    )
    headers_df = stage(
        header_records_df.select("file", F.struct("line", fields).alias("header"))
    )
    parsed_df = records_df.select("file", "line", "unclosed", fields)
    with_header_df = join_lookup(parsed_df, headers_df, ["file"], spread_by="line")
    _raise_on_malformed_records(with_header_df)
    column_names = _resolve_column_names(headers_df, path)

    field_exprs = [
        F.nullif(F.get("fields", i), F.lit("")) for i in range(len(column_names))
    ]
    columns = dict(zip(column_names, field_exprs))
    if "src_row" in columns:
        src_row_error = F.raise_error(
            f"{path} has a line whose src_row is not an integer"
        )
        columns["src_row"] = F.coalesce(
            columns["src_row"].try_cast("bigint"), src_row_error
        )
    columns.setdefault("src_row", F.struct("file", "line"))
    flat_df = with_header_df.filter("line > header.line").select(
        *(expr.alias(name) for name, expr in columns.items())
    )
    if "src_row" in column_names:
        flat_df.agg(F.max("src_row")).collect()
    return flat_df


def read_flat(spark: SparkSession, path: str) -> DataFrame:
    """Read flat input as Parquet if the path ends in ``.parquet``, otherwise as CSV."""
    if not path.rstrip("/").endswith(".parquet"):
        return read_flat_csv(spark, path)
    flat_df = spark.read.parquet(path)
    _require_columns(flat_df.columns, ("src_row", *FLAT_COLUMNS), path)
    return flat_df


def read_upload_files(spark: SparkSession, path: str) -> DataFrame:
    """Read uploads from a Parquet table if the path ends in ``.parquet``, otherwise from a directory of CSV files.

    Upload order is the sort order of the file paths. Spark can't read files whose names start with a dot
    or an underscore. These are returned with empty content so that the load reports them as unreadable.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(COUNT_FILES_SCHEMA).parquet(path)
    files_df = spark.read.text(path, wholetext=True).selectExpr(
        "input_file_name() as file_name", "value as content"
    )
    # Assign IDs from Spark's file listing, which needs no scan and includes the empty files a scan would skip.
    paths = sorted([*files_df.inputFiles(), *_list_hidden_files(spark, path)])
    listing_df = create_small_dataframe(
        spark, enumerate(paths, 1), COUNT_FILES_SCHEMA[:2]
    )
    return (
        listing_df.join(files_df, "file_name", "left")
        .fillna({"content": ""})
        .select(COUNT_FILES_SCHEMA.names)
    )


def _list_hidden_files(spark: SparkSession, path: str) -> list[str]:
    """Return the URIs of entries that Spark skips as hidden, excluding ``_SUCCESS`` markers and checksums."""
    folder = Folder(spark, path)
    hidden_names = (name for name in folder.names() if name.startswith(("_", ".")))
    return [
        folder.uri_of(name)
        for name in hidden_names
        if name != "_SUCCESS" and not name.endswith(".crc")
    ]


def _raise_on_malformed_records(records_df: DataFrame) -> None:
    reason_expr = (
        "if(unclosed, 'a quote is never closed', 'more fields than the header')"
    )
    malformed_df = records_df.filter(
        "unclosed or size(fields) > size(header.fields)"
    ).selectExpr("file", "line", reason_expr)
    if errors := malformed_df.orderBy("file", "line").take(MAX_REPORTED_ERRORS):
        raise MalformedInputError(
            "; ".join(f"{file}, line {line}: {reason}" for file, line, reason in errors)
        )


def _resolve_column_names(headers_df: DataFrame, path: str) -> list[str]:
    """Return the column names from the shared header, suffixing empty or ambiguous names with their position."""
    header, *other_headers = [
        row[0] for row in headers_df.select("header.fields").distinct().take(2)
    ] or [[]]
    if other_headers:
        raise MalformedInputError(
            f"a CSV header does not conform to the others in {path}; load such files as uploads"
        )
    _require_columns(header, FLAT_COLUMNS, path)
    known_indices = {
        header.index(name) for name in (*FLAT_COLUMNS, "src_row") if name in header
    }
    name_counts = Counter(["", "src_row", *map(str.lower, header)])
    return [
        (
            name
            if i in known_indices or name_counts[name.lower()] == 1
            else f"{name}_{i + 1}"
        )
        for i, name in enumerate(header)
    ]


def _require_columns(columns: Sequence[str], wanted: Sequence[str], path: str) -> None:
    missing = [column for column in wanted if column not in columns]
    if missing:
        raise MalformedInputError(f"{path} lacks the columns {', '.join(missing)}")
