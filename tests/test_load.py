"""Tests for loads: stored data, idempotency and recovery from interruption."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException

from cytolake import Store
from cytolake.plans.loading import catalog_tables
from cytolake.schema import ENTITIES, FLAT_COLUMNS
from cytolake.sources.inputs import read_flat
from tests.support import (
    to_csv_text,
    line,
    sample,
    table,
    collect_sorted_tuples,
    write_data_folder,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


def sizes(store):
    return [store.read(entity).count() for entity in ENTITIES]


def test_reads_multiline_csv_across_input_splits(spark, tmp_path):
    session, rng = spark.newSession(), Random(0)
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    notes = [
        "x" + "".join(rng.choices(['"', ",", "\n", "\r\n", "a"], k=i % 9))
        for i in range(150)
    ]
    notes[70] = 'spans several splits, "really"\n\n' * 90
    content = to_csv_text(
        [line(i, note=note) for i, note in enumerate(notes)], ["note", *FLAT_COLUMNS]
    )
    (tmp_path / "input.csv").write_text(
        f'\N{BYTE ORDER MARK}{content}5" tube\n\n"a"b"c', newline=""
    )
    assert session.read.text(f"{tmp_path}/input.csv").rdd.getNumPartitions() > 10
    actual = collect_sorted_tuples(
        read_flat(session, f"{tmp_path}/input.csv"), "src_row", "note", "sample"
    )
    expected = [(note, f"sample{i}") for i, note in enumerate(notes)]
    assert [row[1:] for row in actual] == [*expected, ('5" tube', None), ('ab"c', None)]


def test_rejects_csv_missing_required_column(spark, tmp_path):
    (tmp_path / "input.csv").write_text(to_csv_text([line(1)], FLAT_COLUMNS[:-1]))
    with pytest.raises(ValueError, match="lacks the columns monocyte"):
        read_flat(spark, f"{tmp_path}/input.csv")


def test_rejects_csv_with_partially_populated_src_row(spark, tmp_path):
    (tmp_path / "input.csv").write_text(
        to_csv_text([line(1), line(None)], ["src_row", *FLAT_COLUMNS])
    )
    with pytest.raises(PySparkException, match="src_row is not an integer"):
        read_flat(spark, f"{tmp_path}/input.csv")


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(to_csv_text([line(1)]))
    (tmp_path / "b.csv").write_text(to_csv_text([line(2)], FLAT_COLUMNS[::-1]))
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_flat(spark, str(tmp_path))
