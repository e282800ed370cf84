"""Test data builders and result comparison helpers. All rows are synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import io
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from cytolake.plans.statements import prepend_shared_views
from cytolake.schema import (
    CELL_COUNTS_SCHEMA,
    COHORTS_SCHEMA,
    COUNT_FILES_SCHEMA,
    ENTITIES,
    FLAT_COLUMNS,
    POPULATIONS,
    TIME,
)

SCHEMAS = {
    "cell_counts": CELL_COUNTS_SCHEMA,
    "count_files": COUNT_FILES_SCHEMA,
    "cohorts": COHORTS_SCHEMA,
    **{entity.table: entity.schema for entity in ENTITIES},
}
COUNT_COLUMNS = list(POPULATIONS)
BASE_TIMESTAMP = dt.datetime(2025, 1, 6, tzinfo=dt.UTC)


def project(project_id):
    return {"project_id": project_id, "project_name": f"prj{project_id}"}


def subject(subject_id, **traits):
    defaults = {
        "condition": "melanoma",
        "age": 60,
        "sex": "M",
        "treatment": "miraclib",
        "response": "yes",
    }
    return {
        "subject_id": subject_id,
        "project_id": 1,
        "subject_name": f"sbj{subject_id}",
        **defaults,
        **traits,
    }


def sample(
    sample_id,
    subject_id=1,
    counts=(100, 200, 300, 150, 250),
    time=0,
    sample_type="PBMC",
):
    identifiers = {
        "sample_id": sample_id,
        "subject_id": subject_id,
        "sample_name": f"sample{sample_id}",
    }
    return {
        **identifiers,
        "sample_type": sample_type,
        TIME: time,
        **dict(zip(POPULATIONS, counts)),
    }


def cohort(cohort_id, **filters):
    default_filters = dict.fromkeys(
        ("condition", "treatment", "response", "sample_type", "sex"), "All"
    )
    return {
        "cohort_id": cohort_id,
        "project_names": [],
        **default_filters,
        "min_age": 50,
        "max_age": 79,
        "page": 1,
        **filters,
    }


def line(src_row, **cells):
    """Build a valid input row whose sample is named after ``src_row``, with ``cells`` overriding the defaults."""
    defaults = f"prj1,sbj1,melanoma,60,M,miraclib,yes,sample{src_row},PBMC,0,100,200,300,150,250".split(
        ","
    )
    ingest_metadata = {
        "src_row": src_row,
        "delivery_id": 1,
        "received_at": BASE_TIMESTAMP,
        "measured_at": BASE_TIMESTAMP,
    }
    return {**ingest_metadata, **dict(zip(FLAT_COLUMNS, defaults)), **cells}


def to_csv_text(rows, columns=FLAT_COLUMNS, **dialect):
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore", **dialect)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def upload(file_id, content):
    return {"file_id": file_id, "file_name": "counts.csv", "content": content}


def create_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def table(spark, name, rows):
    """Create a DataFrame from the dicts in ``rows`` using the schema of table ``name``."""
    return spark.createDataFrame(create_arrow_table(name, rows))


def write_data_folder(folder, **tables):
    """Write all six tables as Parquet and return the folder path. Omitted tables are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, ())), f"{folder}/{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir, sql) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def query_to_pandas(data_dir, sql) -> pd.DataFrame:
    """Run a DuckDB query with the shared SQL views available and return a pandas DataFrame."""
    return run_sql(data_dir, prepend_shared_views(sql)).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def collect_sorted_tuples(df: DataFrame, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def list_data_files(folder):
    """List the data files under a folder, sorted by path and excluding checksum and marker files."""
    return sorted(path for path in Path(folder).rglob("part-*"))


def assert_same_rows(actual: pa.Table, expected: pa.Table):
    """Assert equal column names, types and rows, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = _normalize_to_utc(actual), _normalize_to_utc(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-10,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), name


def _normalize_to_utc(arrow_table: pa.Table) -> pa.Table:
    """Cast timestamp columns to UTC, since each engine tags them with its own session time zone."""
    utc_type = pa.timestamp("us", "UTC")
    fields = (
        field.with_type(utc_type) if pa.types.is_timestamp(field.type) else field
        for field in arrow_table.schema
    )
    return arrow_table.cast(pa.schema(fields))
