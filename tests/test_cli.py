"""Tests for each CLI command, run in the shared test SparkSession."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from cytolake.cli import main
from cytolake.plans.catalog import discover_queries
from cytolake.plans.statements import build_sql_statement
from cytolake.streaming.inbox import LandingZone
from tests.support import cohort, to_csv_text, line, table, write_data_folder

EQUIVALENT_SAVED_QUERIES = {
    "summary": "cohort_summary",
    "counts": "cohort_wide_counts",
    "download": "cohort_frequency_export",
    "page": "cohort_page_rows",
    "caption": "dashboard_refresh",
    "boxes": "cohort_box_by_time",
    "panels": "cohort_responder_panels",
}


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command):
        result_path = tmp_path / f"{command.split()[0]}.parquet"
        main([*command.split(), "--save", str(result_path)])
        return pq.read_table(result_path)

    return run_command


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [entry.split()[0] for entry in lines] == list(discover_queries()) and all(
        entry.endswith(".") for entry in lines
    )


def test_query_prints_result(spark, awkward_dir, capsys):
    main(["query", "melanoma_responder_report", "--data", awkward_dir])
    assert "All Studies" in capsys.readouterr().out


def test_save_does_not_overwrite_existing_path(spark, awkward_dir, tmp_path):
    with pytest.raises(SystemExit, match="exists already"):
        main(
            ["query", "filter_options", "--data", awkward_dir, "--save", str(tmp_path)]
        )


def test_end_to_end_from_upload_to_dashboard(run, awkward_dir, tmp_path):
    (tmp_path / "uploads").mkdir()
    (tmp_path / "uploads/site1.csv").write_text(
        to_csv_text([line(1, response="")]), newline=""
    )
    (tmp_path / "later.csv").write_text(
        to_csv_text([line(2, response="no")]), newline=""
    )
    store_arg = f"--store {tmp_path}/store"
    assert run(f"uploads {store_arg} --input {tmp_path}/uploads")[
        "samples_added"
    ].to_pylist() == [1]
    assert run(f"cohort counts {store_arg} --response N/A --any-age")[
        "sample"
    ].to_pylist() == [1]
    assert run(f"backfill {store_arg} --input {tmp_path}/later.csv")[
        "subject_id"
    ].to_pylist() == [1]
    outputs = run(
        f"batch {store_arg} --input {tmp_path}/later.csv --output {tmp_path}/reports --strict"
    )
    assert {
        "output_name": "samples",
        "row_count": 2,
        "null_cells": 0,
    } in outputs.to_pylist()
    assert set(run(f"compact {store_arg}")["violations"].to_pylist()) == {0}
    cohort_sizes = run(
        f"dashboard {store_arg} --cohorts {awkward_dir}/cohorts.parquet --output {tmp_path}/sections"
    )
    non_empty_cohorts = {
        row["cohort_id"]: row["sample_count"]
        for row in cohort_sizes.to_pylist()
        if row["sample_count"]
    }
    assert non_empty_cohorts == {1: 2, 2: 2, 4: 2, 6: 2}


def test_model_is_saved_to_output_path(run, awkward_dir, tmp_path):
    run(f"query profile_components --data {awkward_dir} --output {tmp_path}/axes")
    assert sorted(pq.read_table(tmp_path / "axes")["component"].to_pylist()) == [
        "pc1",
        "pc2",
    ]


def test_stream_processes_available_data_and_stops(spark, run, tmp_path):
    LandingZone(spark, f"{tmp_path}/inbox").deliver(
        "monday", table(spark, "cell_counts", [line(1), line(2)])
    )
    samples = run(
        f"stream load --inbox {tmp_path}/inbox --store {tmp_path}/store --output {tmp_path}/job"
    )
    assert sorted(samples["sample_id"].to_pylist()) == [1, 2]


def test_stream_reports_empty_landing_zone(run, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run(f"stream summary --inbox {tmp_path}/inbox --output {tmp_path}/job")
    assert not exc_info.value.code and "nothing has arrived" in capsys.readouterr().out


def test_loaded_delivery_can_be_retracted(spark, run, tmp_path):
    rows = [line(1), line(2, sample="sample1", b_cell="7", delivery_id=2)]
    folder = write_data_folder(tmp_path / "data", cell_counts=rows)
    path_args = f"--input {folder}/cell_counts.parquet --store {tmp_path}/store"
    assert sorted(run(f"history {path_args}")["b_cell"].to_pylist()) == [7, 100]
    assert run(f"load {path_args}")["sample_count"].to_pylist() == [1]
    assert run(f"retract 1 {path_args}")["new_src_row"].to_pylist() == [2, 2, 2]
