"""Tests for streaming jobs across micro-batches, restarts and crashes."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from cytolake import Store
from cytolake.schema import CELL_COUNTS_SCHEMA, COUNT_FILES_SCHEMA, TIME
from cytolake.streaming import jobs
from cytolake.streaming.inbox import LandingZone
from tests.support import (
    BASE_TIMESTAMP,
    to_csv_text,
    line,
    sample,
    table,
    collect_sorted_tuples,
    upload,
)

FIRST_BATCH = [
    line(2, sample="sample1", b_cell="999"),
    line(1, cd4_t_cell="300"),
    line(3, cd4_t_cell="700", **{TIME: "14"}),
    line(4, subject="sbj2", response="NA"),
]
SECOND_BATCH = [
    line(5, sample="sample1", b_cell="888"),
    line(
        6,
        cd4_t_cell="100",
        received_at=BASE_TIMESTAMP + dt.timedelta(days=30),
        **{TIME: "7"},
    ),
    line(7, subject="sbj2", response="no", age="60.5"),
    line(8, subject="sbj3", project="prj2", nk_cell=""),
]
THIRD_BATCH = [
    line(9, subject="sbj2", response="no"),
    line(10, **{TIME: "7"}),
    line(11, sample="sample6"),
]

# Job name -> (job factory, output projection, expected rows after all three batches).
JOBS = {
    "loader": (
        lambda spark, job_dir: jobs.StoreLoader(
            Store(spark, f"{job_dir}/store"), job_dir
        ),
        lambda df: df.select("sample_id", "b_cell"),
        [(sample_id, 100.0) for sample_id in (1, 3, 4, 6, 8, 9, 10)],
    ),
    "summary": (
        jobs.PopulationSummary,
        lambda df: df.filter("population = 'b_cell'").select(
            "project_id", "sample_count", "avg_count", "max_pct"
        ),
        [(1, 6, 100.0, 12.5), (2, 1, 100.0, None)],
    ),
    "responders": (
        jobs.ResponderCounts,
        lambda df: df,
        [(None, "yes", 2), (1, None, 1), (1, "yes", 1), (2, "yes", 1)],
    ),
    "intake": (
        jobs.DailyIngestMetrics,
        lambda df: df.drop("measured_day"),
        [(1, 10, 1, 0, 1), (2, 1, 0, 1, 0)],
    ),
    "visits": (
        jobs.VisitCompletion,
        lambda df: df,
        [(1, "PBMC", 6, 30.0, -17.5, 20.0)],
    ),
    "alerts": (
        lambda spark, job_dir: jobs.OutlierAlerts(
            table(spark, "samples", [sample(1)]), job_dir
        ),
        lambda df: df.filter("population = 'b_cell'").select("src_row", "side"),
        [(2, "high"), (3, "low"), (5, "high"), (6, "high")],
    ),
}


def run_available_now(job, landing_zone, schema=CELL_COUNTS_SCHEMA):
    job.start(landing_zone.stream(schema), availableNow=True).awaitTermination()


def delete_checkpoint_commit(job_dir, batch_id):
    """Delete a batch's commit file to simulate a crash between writing its output and committing it."""
    for path in (job_dir / "checkpoint/commits").iterdir():
        if path.name in (f"{batch_id}", f".{batch_id}.crc"):
            path.unlink()


@pytest.mark.parametrize("name", JOBS)
def test_batch_replay_is_idempotent(spark, tmp_path, name):
    create_job, select_output, expected = JOBS[name]
    landing_zone = LandingZone(spark, f"{tmp_path}/inbox")
    job_dir = tmp_path / "job"
    for batch_id, lines in enumerate([FIRST_BATCH, SECOND_BATCH, THIRD_BATCH]):
        landing_zone.deliver(str(batch_id), table(spark, "cell_counts", lines))
        run_available_now(create_job(spark, str(job_dir)), landing_zone)
        if lines is SECOND_BATCH:
            delete_checkpoint_commit(job_dir, batch_id)
    assert (
        collect_sorted_tuples(select_output(create_job(spark, str(job_dir)).read()))
        == expected
    )


def test_uploaded_sample_is_published_exactly_once_in_its_first_batch(spark, tmp_path):
    landing_zone = LandingZone(spark, f"{tmp_path}/inbox")
    job = jobs.FrequencyAppender(spark, f"{tmp_path}/job")
    for batch_id, lines in enumerate(
        [FIRST_BATCH, SECOND_BATCH + THIRD_BATCH, FIRST_BATCH + THIRD_BATCH]
    ):
        landing_zone.deliver(
            str(batch_id),
            table(spark, "count_files", [upload(batch_id, to_csv_text(lines))]),
        )
        run_available_now(job, landing_zone, COUNT_FILES_SCHEMA)
        delete_checkpoint_commit(tmp_path / "job", batch_id)
    published = collect_sorted_tuples(
        job.table.read().filter("population = 'b_cell'"), "sample", "count", "batch"
    )
    assert published == [
        (1, 999, 0),
        (3, 100, 0),
        (4, 100, 0),
        (6, 100, 2),
        (9, 100, 2),
        (10, 100, 2),
    ]


def test_loader_quarantines_rejected_rows_from_every_batch(spark, tmp_path):
    landing_zone = LandingZone(spark, f"{tmp_path}/inbox")
    job = jobs.StoreLoader(Store(spark, tmp_path / "store"), f"{tmp_path}/job")
    for batch_id in range(2):
        landing_zone.deliver(
            str(batch_id), table(spark, "cell_counts", [line(batch_id, subject="?")])
        )
        run_available_now(job, landing_zone)
    assert collect_sorted_tuples(
        job.quarantine.read(), "src_row", "subject", "batch"
    ) == [(0, "?", 0), (1, "?", 1)]


def test_missing_checkpoint_raises_instead_of_double_counting(spark, tmp_path):
    landing_zone = LandingZone(spark, f"{tmp_path}/inbox")
    job = jobs.ResponderCounts(spark, f"{tmp_path}/job")
    for batch_id, lines in enumerate([FIRST_BATCH, SECOND_BATCH]):
        landing_zone.deliver(str(batch_id), table(spark, "cell_counts", lines))
        run_available_now(job, landing_zone)
    shutil.rmtree(tmp_path / "job/checkpoint")
    with pytest.raises(Exception, match="ahead of the stream's checkpoint"):
        run_available_now(job, landing_zone)
