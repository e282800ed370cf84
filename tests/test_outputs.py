"""Test job output on disk: layout, sort order, overwrites and incremental refreshes."""

from __future__ import annotations

import csv
from fractions import Fraction
from random import Random

import pyarrow.parquet as pq
import pytest

from cytolake import Store
from cytolake.jobs.dashboard import export_downloads
from cytolake.jobs.extracts import extract_subjects
from cytolake.jobs.incremental import PublishedMedians
from cytolake.operators.frequencies import FREQUENCY_COLUMNS
from cytolake.plans.statements import build_sql_statement
from cytolake.schema import DOUBLE, PROJECT, SAMPLE, STRING, SUBJECT, build_schema
from cytolake.session import create_small_dataframe
from cytolake.sources.exports import write_csv
from tests.support import (
    cohort,
    list_data_files,
    line,
    project,
    sample,
    subject,
    table,
    collect_sorted_tuples,
)


def read_csv_parts(directory):
    """Return the rows of each part file, parsed with Python's built-in CSV reader."""
    parts = []
    for path in list_data_files(directory):
        with path.open(newline="", encoding="utf-8") as csv_file:
            parts.append(list(csv.reader(csv_file, strict=True)))
    return parts


@pytest.fixture
def store(spark, tmp_path):
    """Create a store with an orphan sample (2), a subject without a project (3) and one with a null response (4)."""
    store = Store(spark, tmp_path / "the store")
    store.append(PROJECT, table(spark, "projects", [project(1)]))
    store.append(
        SUBJECT,
        table(
            spark,
            "subjects",
            [subject(1), subject(3, project_id=2), subject(4, response=None)],
        ),
    )
    store.append(
        SAMPLE,
        table(
            spark, "samples", [sample(n, n, (n, 10 - n, 0, 0, 0)) for n in range(1, 5)]
        ),
    )
    return store


def test_csv_round_trip_preserves_arbitrary_strings_and_doubles(spark, tmp_path):
    rng = Random(0)
    characters = "ab ,\"'\\#\t\r\n\0\x85\N{LINE SEPARATOR}\N{BYTE ORDER MARK}é😀"
    texts = [
        "".join(rng.choices(characters, k=rng.randint(1, 6))) for _ in range(4000)
    ] + ["x\n" * 10**6]
    rows = [
        (text, rng.uniform(-1, 1) * 10.0 ** rng.randint(-320, 308), text)
        for text in texts
    ]
    written_df = write_csv(
        create_small_dataframe(
            spark, rows, build_schema(first=STRING, number=DOUBLE, last=STRING)
        ),
        str(tmp_path),
    )
    assert set(collect_sorted_tuples(written_df)) ^ set(rows) == set()


def test_downloads_are_sorted_across_files_and_overwrite_previous_export(
    strained, awkward_dir, tmp_path
):
    tables = Store(strained, awkward_dir).tables()
    export_downloads(tables, table(strained, "cohorts", [cohort(99)]), str(tmp_path))
    cohorts = [cohort(1), cohort(2, sex="F"), cohort(3, sex="?")]
    export_downloads(tables, table(strained, "cohorts", cohorts), str(tmp_path))
    assert sorted(path.name for path in tmp_path.glob("cohort_id=*")) == [
        "cohort_id=1",
        "cohort_id=2",
    ]
    parts = read_csv_parts(tmp_path / "cohort_id=1")
    assert len(parts) > 1 and all(part[0] == list(FREQUENCY_COLUMNS) for part in parts)
    sort_keys = [(int(row[0]), row[2]) for part in parts for row in part[1:]]
    assert sort_keys == sorted(set(sort_keys))


def test_extract_contains_selected_subjects_and_all_their_samples(
    spark, awkward_dir, tmp_path
):
    source = Store(spark, awkward_dir)
    extract = Store(spark, tmp_path)
    selected_ids = {
        row.subject_id
        for row in extract_subjects(source, extract.root, Fraction(1, 3)).collect()
    }
    assert collect_sorted_tuples(extract.read(SUBJECT)) == [
        row
        for row in collect_sorted_tuples(source.read(SUBJECT))
        if row[0] in selected_ids
    ]
    assert collect_sorted_tuples(extract.read(SAMPLE)) == [
        row
        for row in collect_sorted_tuples(source.read(SAMPLE))
        if row[1] in selected_ids
    ]
