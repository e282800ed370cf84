"""Test that operations repeated by a long-running application do not leak files in the shared scratch directory."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from cytolake.operators.browsing import get_page
from cytolake.sources.folders import Folder, TemporaryFolder
from cytolake.sources.scratch import shared_folder, staging
from cytolake.streaming.inbox import replay
from tests.support import line, sample, table


@pytest.fixture
def left_behind(spark):
    scratch_dir = Folder(spark, shared_folder(spark))
    initial_names = set(scratch_dir.names())
    return lambda: set(scratch_dir.names()) - initial_names


def test_staging_context_cleans_up_on_error(spark, left_behind):
    with pytest.raises(InterruptedError), staging(spark) as stage:
        assert stage(spark.range(3)).count() == 3 and left_behind()
        raise InterruptedError
    assert not left_behind()


def test_early_page_does_not_stage_data(spark, left_behind):
    page_df = get_page(table(spark, "samples", map(sample, range(30))), 2)
    assert [row.position for row in page_df.collect()] == list(range(101, 151))
    assert not left_behind()


def test_replay_removes_inbox_on_job_failure(spark, left_behind):
    def fail_on_start(stream):
        assert left_behind()
        raise InterruptedError

    with pytest.raises(InterruptedError):
        replay(SimpleNamespace(start=fail_on_start), spark.range(9), "id")
    assert not left_behind()


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        TemporaryFolder(spark, str(tmp_path))
