"""Tests that reading a flat CSV does not shuffle or stage more data than necessary."""

from __future__ import annotations

import pyarrow.parquet as pq
from cytolake.sources.inputs import read_flat_csv
from tests.support import to_csv_text, list_data_files, line, collect_sorted_tuples


def test_flat_csv_rows_are_staged_only_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "cytolake.sources.scratch.shared_folder", lambda spark: f"{tmp_path}/shared"
    )
    monkeypatch.setattr(
        "cytolake.sources.folders.TemporaryFolder.remove", lambda folder: None
    )
    (tmp_path / "flat.csv").write_text(to_csv_text(map(line, range(200))))
    assert collect_sorted_tuples(
        read_flat_csv(spark, f"{tmp_path}/flat.csv"), "sample"
    ) == sorted((f"sample{n}",) for n in range(200))
    assert (
        200
        < sum(
            pq.read_metadata(path).num_rows
            for path in list_data_files(tmp_path / "shared")
        )
        < 220
    )
