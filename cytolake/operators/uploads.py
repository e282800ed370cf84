"""Parse uploaded CSV files, each with its own header, into one flat table.

Each file is one input row, so a single task splits it into records. The expensive part, field parsing and
type casting, stays in that task for an ordinary file. The records of a large file are repartitioned first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cytolake.functions import csv_text
from cytolake.operators.cleaning import (
    nullify_missing_markers,
    clean_flat_input,
    filter_loadable,
)
from cytolake.operators.joins import join_lookup
from cytolake.operators.tuning import filter_without_pushdown, get_shuffle_partitions
from cytolake.schema import FLAT_COLUMNS
from cytolake.sources.scratch import StageFn, stage

UNREADABLE = "unreadable"
REFUSED = "refused"
LOADED = "loaded"
LARGE_FILE_BYTES = 2**20


def parse_upload_records(uploads: DataFrame) -> DataFrame:
    """Parse the records of all readable files into string columns, with missing markers as null.

    A file is unreadable if its header lacks a flat column, a record has more fields than the header, or it
    ends inside a quoted field. ``record_no`` is the 1-based record number within the file.
    """
    return nullify_missing_markers(
        filter_without_pushdown(_parse_flat_lines(uploads), F.col("record_no") > 0)
    )


def validate_uploads(
    uploads: DataFrame, stage_fn: StageFn = stage
) -> tuple[DataFrame, DataFrame]:
    """Return each file's ``status`` and ``record_count``, and the typed rows of the loadable files.

    A single unloadable record rejects the whole file, so that the sender can correct it and upload it
    again. ``src_row`` is a struct of the file id and record number.
    """
    cleaned_df = stage_fn(clean_flat_input(_parse_flat_lines(uploads)))
    status = (
        F.when(F.max("record_no").isNull(), UNREADABLE)
        .when(F.expr("every(loadable or record_no = 0)"), LOADED)
        .otherwise(REFUSED)
    )
    file_statuses = stage_fn(
        cleaned_df.groupBy("file_id").agg(
            status.alias("status"), F.max("record_no").alias("record_count")
        )
    )
    refused_files = file_statuses.filter(F.col("status") == REFUSED).select("file_id")
    valid_df = join_lookup(
        filter_loadable(cleaned_df),
        refused_files,
        ["file_id"],
        "left_anti",
        spread_by="record_no",
    )
    return file_statuses, valid_df.withColumn(
        "src_row", F.struct("file_id", "record_no")
    )


def find_upload_errors(uploads: DataFrame) -> DataFrame:
    """List each file's CSV syntax errors with record and line numbers. All but duplicate columns are ``fatal``."""
    content = F.col("content")
    raw_record = F.col("passage")
    column_counts = F.transform(
        F.lit(list(FLAT_COLUMNS)),
        lambda name: F.size(F.filter("header", lambda field: field == name)),
    )
    files = uploads.withColumn(
        "header", csv_text.fields(csv_text.first_record(content))
    ).withColumn("uses", column_counts)
    is_valid = F.forall("uses", lambda count: count == 1) & csv_text.is_well_formed(
        content, F.size("header")
    )
    exploded_records = F.posexplode_outer(csv_text.passages(content)).alias(
        "record_no", "passage"
    )
    records_df = filter_without_pushdown(files, ~is_valid).select(
        "file_id", "uses", F.size("header").alias("width"), exploded_records
    )

    record = F.regexp_replace(raw_record, r"\A(?:\r?\n)++", "")
    has_extra_fields = F.size(csv_text.fields(record)) > F.col("width")
    record_error = F.when(csv_text.ends_in_quotes(record), "unclosed_quote").when(
        has_extra_fields, "long_record"
    )
    raw_newlines, record_newlines = (
        F.regexp_count(text, F.lit("\n")) for text in (raw_record, record)
    )
    validated_df = records_df.withColumns(
        {"fault": record_error, "feeds": raw_newlines, "own_feeds": record_newlines}
    ).fillna(0, "record_no")
    line_no = (
        1
        + F.sum("feeds").over(Window.partitionBy("file_id").orderBy("record_no"))
        - F.col("own_feeds")
    )

    header_errors = F.zip_with(
        "uses",
        F.lit(list(FLAT_COLUMNS)),
        lambda count, name: F.array(
            F.when(count == 0, "missing_column").when(count > 1, "repeated_column"),
            name,
        ),
    )
    is_parseable_header = F.expr("record_no = 0 and fault is null")
    errors = F.when(is_parseable_header, header_errors).otherwise(
        F.expr("array(array(fault, null))")
    )
    errors_df = (
        validated_df.withColumn("line_no", line_no)
        .withColumn("found", F.explode(errors))
        .filter("found[0] is not null")
    )
    return errors_df.selectExpr(
        *(
            "file_id",
            "bigint(record_no) as record_no",
            "found[0] as fault",
            "found[1] as column_name",
            "line_no",
        ),
        "found[0] != 'repeated_column' as fatal",
    )


def _parse_flat_lines(uploads: DataFrame) -> DataFrame:
    """Extract the flat columns of every record. The header is record 0; an unreadable file yields one row of nulls."""
    is_large = F.octet_length("content") > LARGE_FILE_BYTES
    large_file_records = _split_records(uploads.filter(is_large)).repartition(
        get_shuffle_partitions(uploads), "file_id", "record_no"
    )
    records_df = (
        _split_records(uploads.filter(~is_large))
        .union(large_file_records)
        .withColumn("fields", csv_text.fields(F.col("record")))
    )
    column_exprs = (
        f"get(fields, get(places, {i})) as {column}"
        for i, column in enumerate(FLAT_COLUMNS)
    )
    return records_df.selectExpr(
        "file_id", "bigint(record_no) as record_no", *column_exprs
    )


def _split_records(uploads: DataFrame) -> DataFrame:
    """Explode each file into records, with the 0-based header index of each flat column in ``places``."""
    content = F.col("content")
    header = F.col("header")
    column_indices = F.transform(
        F.lit(list(FLAT_COLUMNS)),
        lambda column: F.array_position(header, column).cast("int") - 1,
    )
    files = uploads.withColumn(
        "header", csv_text.fields(csv_text.first_record(content))
    ).withColumn("places", column_indices)
    is_readable = (F.array_min("places") >= 0) & csv_text.is_well_formed(
        content, F.size(header)
    )
    records = F.posexplode_outer(F.when(is_readable, csv_text.records(content)))
    return files.select("file_id", "places", records.alias("record_no", "record"))
