"""Test that small loads and incremental refreshes prune their scans regardless of history size."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from cytolake import Store
from cytolake.jobs import incremental
from cytolake.operators.normalize import find_new_rows
from cytolake.schema import SAMPLE
from tests.support import (
    create_arrow_table,
    list_data_files,
    project,
    sample,
    subject,
    table,
    collect_sorted_tuples,
    write_data_folder,
)


def count_scanned_rows(plan) -> int:
    """Return the total number of rows output by the Parquet scans in an executed plan."""
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan":
        return count_scanned_rows(plan.executedPlan())
    if node_name.endswith("QueryStage"):
        return count_scanned_rows(plan.plan())
    if node_name.startswith("Scan parquet"):
        return plan.metrics().apply("numOutputRows").value()
    return sum(
        count_scanned_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


@pytest.mark.parametrize("batches", [5, 50])
def test_small_load_scan_size_is_independent_of_batch_count(
    strained, tmp_path, batches
):
    (tmp_path / "samples.parquet").mkdir()
    for batch_id in range(batches):
        arrow_table = create_arrow_table(
            "samples", map(sample, range(1024 * batch_id, 1024 * (batch_id + 1)))
        )
        pq.write_table(
            arrow_table, tmp_path / f"samples.parquet/part-{batch_id}.parquet"
        )
    incoming_df = table(strained, "samples", [sample(7), sample(10**6)]).selectExpr(
        "*", "sample_id as src_row"
    )
    new_df = find_new_rows(incoming_df, Store(strained, tmp_path).read(SAMPLE), SAMPLE)
    assert [row.sample_id for row in new_df.collect()] == [10**6]
    assert count_scanned_rows(new_df._jdf.queryExecution().executedPlan()) == 1024


@pytest.mark.parametrize("named_files", [0, incremental.MAX_NAMED_FILES])
def test_median_refresh_counts_each_file_once(
    spark, tmp_path, monkeypatch, named_files
):
    monkeypatch.setattr(incremental, "MAX_NAMED_FILES", named_files)
    store = Store(
        spark,
        write_data_folder(
            tmp_path / "store", projects=[project(1)], subjects=[subject(1)]
        ),
    )
    store.append(SAMPLE, table(spark, "samples", [sample(1)]))
    medians = incremental.PublishedMedians(store, f"{tmp_path}/medians")
    medians.refresh()
    if named_files:
        # Deliberately corrupt the processed files so that reading any of them again fails.
        for path in list_data_files(store.location(SAMPLE)):
            path.write_bytes(b"not Parquet")
    store.append(
        SAMPLE, table(spark, "samples", [sample(2, counts=(300, 200, 100, 150, 250))])
    )
    assert collect_sorted_tuples(
        medians.refresh().filter("population = 'b_cell'"), "n", "median_pct"
    ) == [(2, 20.0)]
