"""Tests for compaction, retraction and sample version history, including interruptions and replays."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cytolake import Store
from cytolake.jobs.history import SampleHistory
from cytolake.operators.hierarchy import union_tables
from cytolake.operators.versioning import BLOCK_BITS
from cytolake.plans.dashboard import cohort_choice_preview
from cytolake.plans.upkeep import compact_store
from cytolake.schema import ENTITIES, SAMPLE
from cytolake.sources import scratch
from tests.support import (
    BASE_TIMESTAMP,
    cohort,
    query_to_pandas,
    to_pandas,
    line,
    project,
    sample,
    subject,
    table,
    collect_sorted_tuples,
    write_data_folder,
)

THREE_DAY_LINES = [
    line(
        n,
        subject=f"sbj{n}",
        received_at=BASE_TIMESTAMP + dt.timedelta(hours=12 * (n - 10)),
    )
    for n in range(10, 16)
]


def create_small_store(spark, data_dir):
    return Store(
        spark,
        write_data_folder(
            data_dir, projects=[project(1)], subjects=[subject(1)], samples=[sample(1)]
        ),
    )


def collect_store_rows(store):
    return collect_sorted_tuples(union_tables(store.tables()))


def test_superseded_tables_from_earlier_runs_are_listed_but_not_deleted(
    spark, tmp_path
):
    store = create_small_store(spark, tmp_path / "store")
    store.replace(SAMPLE, store.read(SAMPLE))
    assert store.remove_superseded() == [f"{store.root}/samples.parquet"]
    assert (tmp_path / "store/samples.parquet").exists()


def test_compaction_with_small_target_bounds_file_count_and_size(spark, trial_dir):
    target_bytes = 64 * 2**10
    result = to_pandas(compact_store(spark, trial_dir, target_bytes))
    for table_name, key in ((entity.table, entity.key) for entity in ENTITIES):
        expected_ids = query_to_pandas(
            trial_dir, f"SELECT {key} FROM loaded_{table_name}"
        )[key]
        assert sorted(result[result.table_name == table_name].row_id) == sorted(
            expected_ids
        )
    assert result.files_after.between(
        1, result.files_before.clip(upper=1 + 2 * result.bytes_before // target_bytes)
    ).all()
    assert result.files_after.max() > 1
    assert result.largest_bytes.max() <= 2 * target_bytes


@pytest.mark.parametrize("spacing", [1, 2 ** (BLOCK_BITS - 1)])
def test_version_numbers_are_consecutive_across_blocks_loads_and_replays(
    spark, tmp_path, spacing
):
    counts = ["100", "1e2", "7", "7", "NA", "", "100", "0", "-0"]
    lines = [
        line(n * spacing, sample="sample1", b_cell=count)
        for n, count in enumerate(counts, 1)
    ]
    history = SampleHistory(create_small_store(spark, tmp_path / "store"))
    for batch in (lines[:4], lines[4:], lines):
        history.update(table(spark, "cell_counts", batch))
    assert collect_sorted_tuples(
        history.read(), "version_no", "b_cell", "src_row", "is_current"
    ) == [
        (1, 100, None, False),
        (2, 7, 3 * spacing, False),
        (3, None, 5 * spacing, False),
        (4, 100, 7 * spacing, False),
        (5, 0, 8 * spacing, True),
    ]
    assert collect_sorted_tuples(history.corrected(), "sample_id", "b_cell") == [(1, 0)]


def test_history_update_sorts_once_and_avoids_broadcast_semi_joins(
    spark, tmp_path, monkeypatch
):
    plans, original_write = [], scratch._write_into

    def spy_write(output_dir, df, *options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(output_dir, df, *options)

    monkeypatch.setattr(scratch, "_write_into", spy_write)
    SampleHistory(create_small_store(spark, tmp_path)).update(
        table(spark, "cell_counts", [line(1, b_cell="7")])
    )
    plan_nodes = "\n".join(plans).splitlines()
    assert sum("Window [row_number()" in node for node in plan_nodes) == 1
    assert not any("Broadcast" in node and "LeftSemi" in node for node in plan_nodes)
    assert not any("Window" in plan and "LeftSemi" in plan for plan in plans)


def test_preview_handles_values_that_collide_with_sentinel_labels(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        projects=[project(1)],
        subjects=[
            subject(1),
            subject(2, response=None),
            subject(3, response="N/A"),
            subject(4, response="All"),
        ],
        samples=[
            sample(1),
            sample(2),
            sample(3, 2),
            sample(4, 3),
            sample(5, 4),
            sample(6, sample_type="All"),
        ],
        cohorts=[cohort(1, response="yes", sample_type="PBMC")],
    )
    preview = cohort_choice_preview(spark, data_dir).where(
        "facet in ('response', 'sample_type')"
    )
    assert collect_sorted_tuples(
        preview, "facet", "value", "sample_count", "subject_count", "last_row"
    ) == [
        ("response", "All", 5, 4, 25),
        ("response", "N/A", 1, 1, 5),
        ("response", "yes", 2, 1, 10),
        ("sample_type", "All", 3, 1, 15),
        ("sample_type", "PBMC", 2, 1, 10),
    ]
